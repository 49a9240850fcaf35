"""Access to a folder of Parquet input tables, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per key (copies of a delivered record are identical).

    An aggregate that carries the other columns as one struct, cheaper than dropping
    duplicates column by column.  Rows meet by key first: copies are few, so combining
    them before the shuffle would sort every row once more and save little.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.distinct()
    return (df.repartition(*keys).groupBy(*keys).agg(F.any_value(F.struct(*others)).alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]))
