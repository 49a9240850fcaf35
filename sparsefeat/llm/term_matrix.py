"""A corpus as a sparse matrix: a row for each document, a column for each distinct word.

All words of the corpus are counted and numbered by falling frequency.  The matrix is a
table of shards in compressed sparse row form.  The numbers of the ``FREQUENT`` first words,
a broadcast of fixed size, are put in where the texts are read.  The rest of the dictionary
may be of any size: its words are looked up by a join and make shards of their own, with
other columns of the same rows.  A word common enough to burden one task is among the
frequent ones, so that join has no hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsefeat.config import write_table
from sparsefeat.llm.words import WHITE_SPACE, Alphabet, Block, blocks
from sparsefeat.operators.indexing import with_row_index

#: Words, told apart by case.
CASED = Alphabet.of(WHITE_SPACE, fold_case=False)
FREQUENT = 1 << 16
#: Entries of a shard of rare words, about.
SHARD = 200_000

_SHARD = pa.schema([("rows", pa.list_(pa.int64())), ("bounds", pa.list_(pa.int32())),
                    ("columns", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32()))])
_RARE = pa.list_(pa.struct([("row", pa.int64()), ("hash", pa.int64()), ("n", pa.int32())]))
SHARD_COLUMNS = "rows array<long>, bounds array<int>, columns array<long>, counts array<int>"


def _spelled(block: Block, at: np.ndarray) -> pa.Array:
    """Some of the block's words as strings."""
    lengths = block.ends[at] - block.starts[at]
    offsets = np.r_[0, np.cumsum(lengths)]
    places = np.repeat(block.starts[at] - offsets[:-1], lengths) + np.arange(offsets[-1])
    return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(block.data[places])).cast(pa.string())


def dictionary(documents: DataFrame, folder: str) -> DataFrame:
    """``hash``, ``n`` (occurrences) and ``column`` of every word, the most frequent first, from 0.

    The words themselves are in the table ``words`` of ``folder``, by ``hash``.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), CASED):
                hashes, first, n = np.unique(block.hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([_spelled(block, first), pa.array(hashes.view(np.int64)), pa.array(n)],
                                                 ["word", "hash", "n"])

    counts = (documents.select("text").mapInArrow(counted, "word string, hash long, n long")
              .groupBy("word", "hash").agg(F.sum("n").alias("n")))
    stored = write_table(counts, f"{folder}/words").select("hash", (-F.col("n")).alias("rarity"))
    return with_row_index(stored, ["rarity", "hash"], "column").select("hash", (-F.col("rarity")).alias("n"), "column")


def _compressed(rows: np.ndarray, columns: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Entries in the order of their rows as row names, bounds, columns and counts."""
    starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]][:len(rows)])
    return [rows[starts], np.r_[starts, len(rows)].astype(np.int32), columns, counts.astype(np.int32)]


def term_matrix(rows: DataFrame, words: DataFrame, folder: str) -> DataFrame:
    """Shards of the matrix of ``rows`` (``row``, ``text``) over a dictionary's ``words``.

    A shard has the names of its ``rows``, their ``bounds`` among the entries, and the
    ``columns`` and ``counts`` of the entries.  A row's entries may be in several shards; a
    text without words has none.
    """
    spark = rows.sparkSession
    head = words.filter(F.col("column") < FREQUENT).select("hash", "column").toArrow().sort_by("hash")
    frequent = spark.sparkContext.broadcast((head["hash"].to_numpy(), head["column"].to_numpy()))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, columns = frequent.value
        for batch in batches:
            names = batch.column("row").to_numpy()
            for block in blocks(batch.column("text"), CASED):
                word = block.hashes.view(np.int64)
                at = np.minimum(np.searchsorted(hashes, word), max(len(hashes) - 1, 0))
                known = hashes[at] == word if len(hashes) else np.zeros(len(word), dtype=bool)
                owner = np.repeat(np.arange(len(block)), np.diff(block.bounds))
                entries, counts = np.unique(owner[known] * FREQUENT + columns[at[known]], return_counts=True)
                order = np.lexsort((word[~known], owner[~known]))
                rare, of = word[~known][order], owner[~known][order]
                starts = np.flatnonzero(np.r_[True, (rare[1:] != rare[:-1]) | (of[1:] != of[:-1])][:len(rare)])
                other = pa.StructArray.from_arrays(
                    [pa.array(names[block.first + of[starts]]), pa.array(rare[starts]),
                     pa.array(np.diff(np.r_[starts, len(rare)]).astype(np.int32))], fields=list(_RARE.value_type))
                shard = _compressed(names[block.first + entries // FREQUENT], entries % FREQUENT, counts)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array([x], f.type) for x, f in zip(shard, _SHARD)),
                     pa.ListArray.from_arrays(pa.array([0, len(starts)], pa.int32()), other)], [*_SHARD.names, "rare"])

    shards = write_table(rows.select("row", "text").mapInArrow(
        encoded, f"{SHARD_COLUMNS}, rare array<struct<row: long, hash: long, n: int>>"), f"{folder}/frequent")
    tail = words.filter(F.col("column") >= FREQUENT)
    entries = tail.agg(F.sum("n")).first()[0]
    if not entries:
        return shards.drop("rare")

    def built(table: pa.Table) -> pa.Table:
        table = table.sort_by([("row", "ascending"), ("column", "ascending")])
        shard = _compressed(*(table[name].to_numpy() for name in ("row", "column", "n")))
        return pa.table([pa.array([x], f.type) for x, f in zip(shard, _SHARD)], schema=_SHARD)

    numbered = shards.select(F.inline("rare")).join(tail.select("hash", "column"), "hash")
    return shards.drop("rare").unionByName(
        numbered.groupBy(F.pmod(F.xxhash64("row"), F.lit(entries // SHARD + 1)).alias("shard"))
        .applyInArrow(lambda table: built(table), SHARD_COLUMNS))


def row_totals(matrix: DataFrame) -> DataFrame:
    """``row``, ``n_words`` (its sum) and ``n_distinct`` (its entries) of every row that has entries."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                bounds = np.array(shard["bounds"])
                sums = np.r_[0, np.cumsum(shard["counts"], dtype=np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(shard["rows"], pa.int64()), pa.array(np.diff(sums[bounds])),
                                                  pa.array(np.diff(bounds), pa.int64())], ["row", "n_words", "n_distinct"])

    return (matrix.select("rows", "bounds", "counts").mapInArrow(summed, "row long, n_words long, n_distinct long")
            .groupBy("row").agg(F.sum("n_words").alias("n_words"), F.sum("n_distinct").alias("n_distinct")))
