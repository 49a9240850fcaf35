"""Look up the elements of lists in a table too wide for a task, once for each block of rows.

Most elements of sparse rows repeat.  Rows are therefore stored in blocks, and a block sends
each distinct element once to the join instead of one row for every occurrence.  What is
found comes back to the block, where it replaces all occurrences.  The rows of a block travel
packed, as one value, so that they are neither sorted nor converted one by one on the way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StructType

from sparsefeat.config import run_dir, write_table

#: Elements of a block; only a single longer list makes a larger one.
ELEMENTS_PER_BLOCK = 2_000_000
#: An element's number is that of its block, followed by so many bits for its place there.
PLACE_BITS = 28
#: A block's number is that of its partition, followed by so many bits for its place there.
BLOCK_BITS = 16


def _coded(flat: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A code for each element, -1 if any of its fields is null, and a place where each code stands."""
    columns = flat.flatten() if pa.types.is_struct(flat.type) else [flat]
    code, null = np.zeros(len(flat), dtype=np.int64), np.zeros(len(flat), dtype=bool)
    for column in columns:
        encoded = column.dictionary_encode()
        null |= encoded.indices.is_null().to_numpy(zero_copy_only=False)
        code = code * (len(encoded.dictionary) + 1) + encoded.indices.fill_null(0).to_numpy()
        code = pa.array(code).dictionary_encode().indices.to_numpy().astype(np.int64)
    known = pa.array(code, mask=null).dictionary_encode().indices
    codes = known.fill_null(-1).to_numpy()
    places = np.zeros(int(codes.max(initial=-1)) + 1, dtype=np.int64)
    coded = np.flatnonzero(codes >= 0)
    places[codes[coded]] = coded
    return codes, pa.array(places)


def _cut(batches: Iterator[pa.RecordBatch], lists: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``ELEMENTS_PER_BLOCK`` elements."""
    waiting, held = [], 0
    for batch in batches:
        ends = np.cumsum(batch.column(lists).value_lengths().fill_null(0).to_numpy(), dtype=np.int64) + held
        cuts = np.flatnonzero(np.diff(ends // ELEMENTS_PER_BLOCK, prepend=held // ELEMENTS_PER_BLOCK))
        start = 0
        for cut in cuts:
            waiting.append(batch.slice(start, cut - start))
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
            waiting, start = [], cut
        waiting.append(batch.slice(start))
        held = int(ends[-1]) if len(ends) else held
    if waiting:
        yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()


def _packed(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as out:
        out.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _blocks(rows: DataFrame, lists: str) -> DataFrame:
    """A row for each block: its rows, packed, with codes for the elements of ``lists``, and its distinct elements."""
    kept = [c for c in rows.columns if c != lists]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for at, batch in enumerate(_cut(batches, lists)):
            column = batch.column(lists)
            codes, places = _coded(column.flatten())
            ends = np.r_[0, np.cumsum(column.value_lengths().fill_null(0).to_numpy())].astype(np.int32)
            block = pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.ListArray.from_arrays(ends, pa.array(codes, pa.int32()))], [*kept, "_codes"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId() << BLOCK_BITS | at]), pa.array([_packed(block)]),
                 pa.ListArray.from_arrays(np.int32([0, len(places)]), column.flatten().take(places))],
                ["_block", "_rows", "_elements"])

    schema = StructType().add("_block", "long").add("_rows", "binary").add("_elements", rows.schema[lists].dataType)
    return rows.select(*kept, lists).mapInArrow(coded, schema)


@dataclass(frozen=True)
class Blocks:
    """Stored blocks of rows, which can be looked up in several tables; ``kept`` are the columns beside the lists."""
    table: DataFrame
    kept: StructType


def in_blocks(rows: DataFrame, lists: str) -> Blocks:
    """Store ``rows`` in blocks, ready for lookups of the elements of ``lists``."""
    return Blocks(write_table(_blocks(rows, lists), f"{run_dir(rows.sparkSession, 'blocks')}/rows"),
                  StructType([field for field in rows.schema if field.name != lists]))


def found_in_blocks(blocks: Blocks, fields: list[str], lookup: Callable[[DataFrame], DataFrame],
                    value: str, combine: Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray], pa.Array],
                    result: str, kind: DataType) -> DataFrame:
    """The rows of ``blocks`` with ``result`` (of type ``kind``) in place of their lists.

    ``lookup`` gets the distinct elements of each block, as ``fields`` and the number
    ``_row``, and adds ``value``, a null where it finds nothing; no element comes more often
    than there are blocks.  ``combine`` gets the rows of a block, which row each element found
    belongs to, its place among all elements, and its value.
    """
    elements = blocks.table.filter(F.size("_elements") > 0).select("_block", F.posexplode("_elements").alias("_at", "_e"))
    number = F.shiftleft("_block", PLACE_BITS).bitwiseOR(F.col("_at").cast("long")).alias("_row")
    plain = [F.col("_e").alias(fields[0])] if len(fields) == 1 else [F.col(f"_e.{name}") for name in fields]
    found = lookup(elements.select(number, *plain)).filter(F.col(value).isNotNull()).select(
        F.shiftright("_row", PLACE_BITS).alias("_block"), F.col("_row").bitwiseAND((1 << PLACE_BITS) - 1).alias("_at"), value)
    kept = blocks.kept.names

    def replaced(packed: pa.Table, table: pa.Table) -> pa.Table:
        block = pa.ipc.open_stream(packed["_rows"][0].as_buffer()).read_all()
        codes = block["_codes"].combine_chunks()
        at, values = table["_at"].to_numpy(), table[value].to_numpy()
        flat = codes.flatten().to_numpy()
        # The last place is for elements that have no code.
        known = np.zeros(max(flat.max(initial=-1), at.max(initial=-1)) + 2, dtype=bool)
        given = np.zeros(len(known), dtype=values.dtype)
        known[at], given[at] = True, values
        places = np.flatnonzero(known[flat])
        owners = np.repeat(np.arange(len(codes)), pc.list_value_length(codes).to_numpy())[places]
        return block.select(kept).append_column(result, combine(block, owners, places, given[flat[places]]))

    return (blocks.table.select("_block", "_rows").groupBy("_block").cogroup(found.groupBy("_block"))
            .applyInArrow(replaced, StructType([*blocks.kept]).add(result, kind)))
