"""Statistics over vector tables: stored entries, density and first rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def density_summary(vectors: DataFrame, dimension: int, encoding: str) -> DataFrame:
    """One row: encoding, dimension, rows, nnz and mean of ``nnz / dimension`` (true division)."""
    return vectors.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.size("indices")), F.lit(0)).cast("bigint").alias("nnz"),
        F.avg(F.size("indices").cast("double") / F.lit(float(dimension))).alias("mean_density"),
    ).select(F.lit(encoding).alias("encoding"), F.lit(int(dimension)).cast("bigint").alias("dimension"),
             "rows", "nnz", "mean_density")


def first_rows(df: DataFrame, group: str, order_by: list[str], n: int) -> DataFrame:
    """The first ``n`` rows of each group in ``order_by`` order, with their rank.

    The rank filter lets Spark cut each partition to ``n`` rows per group
    before the shuffle, so a large group is never sorted in one task.
    """
    w = Window.partitionBy(group).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n)


def weights_vector(models: DataFrame, model_weights: DataFrame) -> DataFrame:
    """Each model's weights as one canonical sparse vector (zero weights left out)."""
    nonzero = model_weights.filter(F.col("weight") != 0.0)
    grouped = nonzero.groupBy("model_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("idx").cast("int").alias("idx"),
                                             F.col("weight").alias("weight")))).alias("_e"))
    return (models.select("model_id", "intercept", F.col("num_features").cast("int").alias("size"))
            .join(grouped, "model_id", "left")
            .select("model_id", "intercept", "size",
                    F.coalesce(F.transform("_e", lambda e: e.getField("idx")),
                               F.array().cast("array<int>")).alias("indices"),
                    F.coalesce(F.transform("_e", lambda e: e.getField("weight")),
                               F.array().cast("array<double>")).alias("values")))
