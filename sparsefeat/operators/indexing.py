"""Gapless 0-based row numbers in a total order, without one big partition.

A global ``row_number()`` runs in a single task and
``monotonically_increasing_id()`` leaves gaps.  Instead the rows are
range-partitioned on the order key and sorted within partitions; each row
takes a per-partition position from ``monotonically_increasing_id`` (the
partition index sits in its upper bits).  The result is checkpointed, because
range bounds are sampled and must not change between the two passes.  The
per-partition row counts, one row per partition, give each partition its
offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparsefeat.config import materialize

_LOW_BITS = (1 << 33) - 1


def with_row_index(df: DataFrame, order_by: list[str], name: str = "row_index",
                   num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: 0-based position of the row in ``order_by`` order.

    The order key must be unique, so that the numbering does not depend on how
    the input is stored or partitioned.  Strings order by UTF-8 bytes.
    """
    # Without an explicit count, adaptive execution may merge adjacent ranges;
    # merged partitions keep their order, so the numbering is unchanged.
    ranged = (df.repartitionByRange(num_partitions, *order_by) if num_partitions
              else df.repartitionByRange(*order_by))
    ranged = (ranged
              .sortWithinPartitions(*order_by)
              .withColumn("_rix_pos", F.monotonically_increasing_id()))
    ranged = materialize(ranged)
    tagged = ranged.select(
        "*",
        F.shiftrightunsigned(F.col("_rix_pos"), 33).alias("_rix_part"),
        F.col("_rix_pos").bitwiseAND(F.lit(_LOW_BITS)).alias("_rix_local"))
    # One row per partition: the window and the broadcast are bounded by the
    # number of partitions.
    counts = tagged.groupBy("_rix_part").agg(F.count(F.lit(1)).alias("_rix_n"))
    before = Window.orderBy("_rix_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_rix_part", F.coalesce(F.sum("_rix_n").over(before), F.lit(0)).alias("_rix_offset"))
    return (tagged.join(F.broadcast(offsets), "_rix_part")
            .withColumn(name, F.col("_rix_offset") + F.col("_rix_local"))
            .drop("_rix_pos", "_rix_part", "_rix_local", "_rix_offset"))
