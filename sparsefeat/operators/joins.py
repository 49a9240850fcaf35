"""Lookup joins against dimension tables (dictionaries, weights) that stay safe under skew.

A dimension whose row count is known to be at most the broadcast limit is
broadcast, so hot keys cost nothing.  A larger one is joined with a shuffle.
Rows with a NULL in their key match nothing and stay out of that shuffle, and
keys holding more rows than an average shuffle partition (at most as many keys
as partitions, so a bounded set) are joined against a broadcast of just their
dimension rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsefeat.config import broadcast_rows, materialize, run_dir, write_table


def with_row_key(table: DataFrame, name: str) -> DataFrame:
    """``table`` with a number for each row that is the same whenever the table is read.

    It is a 64-bit hash of the row's file and place there.  A table that isn't read
    from files as it stands is stored first.
    """
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    try:
        return table.withColumn(name, place)
    except AnalysisException:
        return write_table(table, f"{run_dir(table.sparkSession, 'rows')}/rows").withColumn(name, place)


def lookup_join(facts: DataFrame, dim: DataFrame, keys: list[str], dim_rows: int,
                how: str = "left", even: bool = False) -> DataFrame:
    """Join ``facts`` to ``dim`` (unique on ``keys``), broadcasting only bounded sides.

    ``how`` is ``left`` or ``left_anti``; both keep the facts whose key has a NULL.  With
    ``even``, no key (nor NULL) has many facts, so none is looked for.
    """
    if how not in ("left", "left_anti"):
        raise ValueError(f"how must be 'left' or 'left_anti', got {how!r}")
    spark = facts.sparkSession
    if dim_rows <= broadcast_rows(spark):
        return facts.join(F.broadcast(dim), keys, how)
    if even:
        return facts.join(dim, keys, how)
    # Read three times below, so it is computed once and stored.
    facts = write_table(facts, run_dir(spark, "lookup"))
    incomplete = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    keyed = facts.filter(~incomplete)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot_limit = max(1, facts.count() // max(partitions, 1))
    # At most `partitions` keys can each exceed total / partitions rows.
    hot = materialize(keyed.groupBy(*keys).count().filter(F.col("count") > hot_limit)
                      .select(*keys, F.lit(True).alias("_hot")))
    tagged = keyed.join(F.broadcast(hot), keys, "left")
    hot_dim = dim.join(F.broadcast(hot.select(*keys)), keys, "left_semi")
    hot_part = tagged.filter(F.col("_hot")).drop("_hot").join(F.broadcast(hot_dim), keys, how)
    cold_part = tagged.filter(F.col("_hot").isNull()).drop("_hot").join(dim, keys, how)
    return (hot_part.unionByName(cold_part)
            .unionByName(facts.filter(incomplete), allowMissingColumns=True))
