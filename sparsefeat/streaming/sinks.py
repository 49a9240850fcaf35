"""Exactly-once table sinks for ``foreachBatch``.

Each micro-batch is written to its own ``_batch=<id>`` partition with dynamic
partition overwrite, so a batch replayed after a failure replaces its own
earlier, possibly partial, output and never adds rows twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "_batch"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN).parquet(path))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table that ``write_batch`` fills, with its batch column; empty before any row is written."""
    schema = f"{schema}, {BATCH_COLUMN} bigint"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def start_query(writer, spark: SparkSession, state_partitions: int | None = None):
    """Start a streaming query, optionally with its own number of state partitions.

    The number of state partitions is fixed when a query first starts and kept
    in its checkpoint; it is set only for the start, and the session setting
    is restored afterwards.
    """
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(int(state_partitions)))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)
