"""Find benchmark passages in a corpus with a distributed positional inverted index.

The corpus is indexed in shards of consecutive documents.  A shard keeps, for each
term, the sorted list of the places where it stands; a term that fills a third of
the corpus is thus spread over all shards.  A test window is found by taking the
places of its rarest term and intersecting them, shifted by the terms' offsets, with
the lists of its other terms from rare to common.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsefeat.config import run_dir, write_table
from sparsefeat.llm.words import ALPHANUMERIC, Block, blocks

WINDOW = 10
#: Terms that a proximity match needs, and how far from the rarest one they may stand.
NEAR_TERMS, NEAR_WORDS = 3, 20
#: The index leaves out terms whose slot in this many is empty in the test set.
SLOTS = 1 << 20
#: Windows that are searched in one pass; more test windows take more passes.
PASS_WINDOWS = 50_000

_INDEX = ("shard long, doc_ids array<long>, bounds binary, terms binary, starts binary, "
          "places binary")
_FOUND = ("shard long, row int, doc_id long, n_words long, spans array<struct<start:int,end:int>>, "
          "items array<long>, near array<long>")


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(SLOTS - 1)).astype(np.int64)


def test_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each ``window`` consecutive words of every item, as ``(item_id, terms)``.

    An item of fewer words, but not none, is one window.  A null text has no words.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, terms = [], []
            for block in blocks(batch.column("text"), ALPHANUMERIC):
                for i in range(len(block)):
                    words = block.hashes[block.bounds[i]:block.bounds[i + 1]].view(np.int64)
                    for at in range(max(len(words) - window + 1, min(len(words), 1))):
                        ids.append(batch.column("item_id")[block.first + i].as_py())
                        terms.append(words[at:at + window])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(terms, pa.list_(pa.int64()))],
                ["item_id", "terms"])

    return (items.select(F.col("item_id").cast("long"), "text")
            .mapInArrow(cut, "item_id long, terms array<long>").distinct())


def build_index(documents: DataFrame, windows: DataFrame, path: str) -> DataFrame:
    """Store the postings of all terms that may stand in ``windows`` as a table at ``path``.

    Whether a term may is told by a bitmap of fixed size, so the broadcast stays
    the same however large the test set is.
    """
    spark = documents.sparkSession
    filled = (windows.select(F.explode("terms").alias("t"))
              .select(F.col("t").bitwiseAND(SLOTS - 1).alias("slot")).distinct().toArrow())
    wanted = np.zeros(SLOTS, dtype=bool)
    wanted[filled["slot"].to_numpy()] = True
    shared = spark.sparkContext.broadcast(np.packbits(wanted))

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(shared.value).astype(bool)
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            for block in blocks(batch.column("text"), ALPHANUMERIC):
                yield _shard(block, batch.column("doc_id"), wanted, shard)
                shard += 1

    return write_table(documents.select(F.col("doc_id").cast("long"), "text")
                       .mapInArrow(postings, _INDEX), path)


def _shard(block: Block, doc_ids: pa.Array, wanted: np.ndarray, shard: int) -> pa.RecordBatch:
    places = np.flatnonzero(wanted[_slots(block.hashes)])
    terms = block.hashes[places].view(np.int64)
    order = np.argsort(terms, kind="stable")
    terms, starts = np.unique(terms[order], return_index=True)
    ids = doc_ids.slice(block.first, len(block))
    return pa.RecordBatch.from_arrays(
        [pa.array([shard], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
         *(pa.array([x.tobytes()], pa.binary())
           for x in (block.bounds.astype(np.int64), terms, np.r_[starts, len(order)].astype(np.int32),
                     places[order].astype(np.int32)))],
        ["shard", "doc_ids", "bounds", "terms", "starts", "places"])


def term_counts(index: DataFrame) -> DataFrame:
    """How often each indexed term stands in the corpus, as ``(term, n)``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [np.frombuffer(x.as_py(), np.int64) for x in batch.column("terms")]
            sizes = [np.diff(np.frombuffer(x.as_py(), np.int32)) for x in batch.column("starts")]
            if terms:
                known, at = np.unique(np.concatenate(terms), return_inverse=True)
                n = np.bincount(at, np.concatenate(sizes), len(known)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(n)], ["term", "n"])

    return (index.select("terms", "starts").mapInArrow(counted, "term long, n long")
            .groupBy("term").agg(F.sum("n").alias("n")))


@dataclass(frozen=True)
class _Windows:
    """Test windows with their terms in order of rarity; ``code`` numbers the terms."""

    items: pa.Array
    terms: np.ndarray     # sorted distinct terms
    code: np.ndarray      # window x rank -> number of the term, -1 beyond the window's end
    offset: np.ndarray    # window x rank -> where in the window the term stands
    length: np.ndarray


def _ranked(windows: pa.Table, counts: pa.Table, window: int) -> _Windows:
    """Windows that have a term which the corpus lacks can't occur and are left out."""
    order = np.argsort(counts["term"].to_numpy())
    terms, n = counts["term"].to_numpy()[order], counts["n"].to_numpy()[order]
    lists = windows["terms"].combine_chunks()
    length = np.diff(lists.offsets.to_numpy())
    flat = lists.values.to_numpy()
    at = np.minimum(np.searchsorted(terms, flat), max(len(terms) - 1, 0))
    code = np.full((len(length), window), -1, dtype=np.int64)
    inside = np.arange(window) < length[:, None]
    code[inside] = np.where(terms[at] == flat, at, -2) if len(terms) else -2
    rarity = np.where(inside, np.r_[n, 0, 0][code], np.iinfo(np.int64).max)
    offset = np.argsort(rarity, axis=1, kind="stable")
    kept = (code != -2).all(axis=1)
    return _Windows(windows["item_id"].combine_chunks().filter(pa.array(kept)), terms,
                    np.take_along_axis(code, offset, axis=1)[kept], offset[kept], length[kept])


def _search(row: dict, windows: _Windows) -> tuple[np.ndarray, ...]:
    """Windows and first words of all exact matches, then windows and words of proximity matches."""
    bounds, terms = np.frombuffer(row["bounds"], np.int64), np.frombuffer(row["terms"], np.int64)
    starts, places = np.frombuffer(row["starts"], np.int32), np.frombuffer(row["places"], np.int32)
    none = np.empty(0, np.int64)
    if not len(terms) or not len(windows.length):
        return none, none, none, none
    width = int(bounds[-1]) + 1
    keys = np.repeat(np.arange(len(terms)), np.diff(starts)) * width + places
    here = np.minimum(np.searchsorted(terms, windows.terms), len(terms) - 1)
    here = np.r_[np.where(terms[here] == windows.terms, here, -1), -1]  # the test terms' lists

    def nearest(rank: int, which: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The first place, at or after ``place``, of the windows' term of this rank."""
        number = here[windows.code[which, rank]]
        at = np.searchsorted(keys, number * width + place)
        found = np.r_[keys, -1][at] - number * width
        return np.where((number >= 0) & (found >= 0) & (found < width), found, width * 2)

    rarest = here[windows.code[:, 0]]
    which = np.flatnonzero(rarest >= 0)
    first, n = starts[rarest[which]], np.diff(starts)[rarest[which]]
    place = places[np.arange(n.sum()) + np.repeat(first - np.r_[0, np.cumsum(n)[:-1]], n)].astype(np.int64)
    which = np.repeat(which, n)
    text = np.searchsorted(bounds, place, side="right") - 1

    near, at = which, place
    low, high = np.maximum(bounds[text], place - NEAR_WORDS), np.minimum(bounds[text + 1], place + NEAR_WORDS + 1)
    for rank in range(1, min(NEAR_TERMS, windows.code.shape[1])):
        close = (nearest(rank, near, low) < high) | (windows.code[near, rank] < 0)
        near, at, low, high = near[close], at[close], low[close], high[close]

    begin = place - windows.offset[which, 0]
    whole = (begin >= bounds[text]) & (begin + windows.length[which] <= bounds[text + 1])
    which, begin = which[whole], begin[whole]
    for rank in range(1, windows.code.shape[1]):
        due = begin + windows.offset[which, rank]
        same = (windows.code[which, rank] < 0) | (nearest(rank, which, due) == due)
        which, begin = which[same], begin[same]
    return which, begin, near, at


def _found(row: dict, windows: _Windows) -> pa.RecordBatch:
    """One row for each document of a shard: merged spans of hit words and the matching items."""
    bounds, n_docs = np.frombuffer(row["bounds"], np.int64), len(row["doc_ids"])
    which, begin, near, at = _search(row, windows)
    edge = np.zeros(int(bounds[-1]) + 1, dtype=np.int32)
    np.add.at(edge, begin, 1)
    np.add.at(edge, begin + windows.length[which], -1)
    hit = np.r_[np.cumsum(edge) > 0, False]
    border = np.zeros(len(hit) + 1, dtype=bool)
    border[bounds] = True  # a span ends where its document does
    start = np.flatnonzero(hit & (~np.r_[False, hit[:-1]] | border[:-1]))
    end = np.flatnonzero(hit & (~np.r_[hit[1:], False] | border[1:])) + 1
    doc = np.searchsorted(bounds, start, side="right") - 1
    spans = pa.StructArray.from_arrays([pa.array((start - bounds[doc]).astype(np.int32)),
                                        pa.array((end - bounds[doc]).astype(np.int32))], ["start", "end"])

    def items(which: np.ndarray, place: np.ndarray) -> pa.Array:
        pairs = np.unique(np.c_[np.searchsorted(bounds, place, side="right") - 1, which], axis=0)
        cuts = np.searchsorted(pairs[:, 0], np.arange(n_docs + 1))
        return pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)),
                                        windows.items.take(pa.array(pairs[:, 1])))

    cuts = np.searchsorted(doc, np.arange(n_docs + 1))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(n_docs, row["shard"])), pa.array(np.arange(n_docs, dtype=np.int32)),
         pa.array(row["doc_ids"], pa.int64()), pa.array(np.diff(bounds)),
         pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), spans),
         items(which, begin), items(near, at)],
        ["shard", "row", "doc_id", "n_words", "spans", "items", "near"])


def find_passages(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Mark the words of every document that stand in a test window.

    Returns for each row of ``documents``: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any occurrence of a window), ``items`` (ids of the items found, as sorted
    strings), ``n_items``, and ``n_near`` (items whose rarest terms stand close
    together, in any order).  Null and empty texts have no words and no hits; an item
    without an id marks words and counts, but has no string.  With an empty test set
    nothing is hit.  Other columns are ignored.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "passages")
    windows = write_table(test_windows(items, window), f"{folder}/windows")
    index = build_index(documents, windows, f"{folder}/index")
    counts = write_table(term_counts(index), f"{folder}/counts")
    passes = max(1, -(-windows.count() // PASS_WINDOWS))
    found = None
    for i in range(passes):
        part = windows.filter(F.pmod(F.xxhash64("terms"), F.lit(passes)) == i)
        terms = part.select(F.explode("terms").alias("term")).distinct()
        ranked = _ranked(part.toArrow(), counts.join(terms, "term").toArrow(), window)
        shared = spark.sparkContext.broadcast(ranked)

        def searched(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    yield _found(batch.slice(row, 1).to_pylist()[0], shared.value)

        rows = index.mapInArrow(searched, _FOUND)
        found = rows if found is None else found.unionByName(rows)
    hits = (found.groupBy("shard", "row", "doc_id", "n_words")
            .agg(*(F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items", "near"))))
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, x: F.struct(F.greatest(a["end"], x["end"]).alias("end"),
                              (a["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(a["end"], x["start"])))
                              .alias("n")), lambda a: a["n"].cast("long"))
    names = F.array_sort(F.array_distinct(F.transform("items", lambda x: x.cast("string"))))
    return hits.select("doc_id", "n_words", covered.alias("n_hit"),
                       F.size(F.array_distinct("items")).cast("long").alias("n_items"),
                       F.array_compact(names).alias("items"),
                       F.size(F.array_distinct("near")).cast("long").alias("n_near"))
