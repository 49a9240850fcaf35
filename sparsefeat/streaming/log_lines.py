"""Streaming jobs over click-log files as they land.

The landing folder receives Parquet files in the ``log_lines`` layout
(``file_name, line_no, line, received_at``), processed in arrival order.
Lines are de-duplicated on ``(file_name, line_no)`` across all micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparsefeat.operators.hashing import hash_features
from sparsefeat.operators.splits import line_key, random_split
from sparsefeat.plans.ingest import observations_of
from sparsefeat.sources.log_lines import LINE_KEY, parse_lines
from sparsefeat.streaming.sinks import (BATCH_COLUMN, read_batches, run_to_end, start_query,
                                        write_batch)

LOG_LINES_SCHEMA = "file_name string, line_no bigint, line string, received_at timestamp"
OBSERVATIONS_SCHEMA = ("file_name string, line_no bigint, split string, label double, "
                       "feats array<struct<feature_id: int, value: string>>, received_at timestamp")
VECTORS_SCHEMA = ("file_name string, line_no bigint, split string, label double, size int, "
                  "indices array<int>, values array<double>")
HASH_BUCKETS = 2**15


def read_log_stream(spark: SparkSession, landing_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct lines of the landing folder as a stream, oldest files first."""
    reader = spark.readStream.schema(LOG_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_dir).dropDuplicates(LINE_KEY)


def _start(stream: DataFrame, handler, checkpoint: str, name: str,
           state_partitions: int | None = None) -> StreamingQuery:
    writer = (stream.writeStream.queryName(name).foreachBatch(handler)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    return start_query(writer, stream.sparkSession, state_partitions)


def ingest_log_lines_stream(spark: SparkSession, landing_dir: str, table_dir: str,
                            checkpoint: str, max_files_per_trigger: int | None = None,
                            wait: bool = True,
                            state_partitions: int | None = None) -> StreamingQuery:
    """Upsert valid lines into ``table_dir/observations``; rejected lines into quarantine."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        valid, rejected = observations_of(batch)
        write_batch(valid, f"{table_dir}/observations", batch_id)
        write_batch(rejected, f"{table_dir}/quarantine", batch_id)
        batch.unpersist()

    query = _start(read_log_stream(spark, landing_dir, max_files_per_trigger), handle,
                   checkpoint, "ingest_log_lines_stream", state_partitions)
    if wait:
        run_to_end(query)
    return query


def stream_hash_records(spark: SparkSession, landing_dir: str, table_dir: str,
                        checkpoint: str, num_buckets: int = HASH_BUCKETS,
                        max_files_per_trigger: int | None = None,
                        wait: bool = True,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Write hashed vectors of every valid line to ``table_dir/vectors``, each once."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch).filter(F.col("valid"))
        lines = random_split(parsed, line_key())
        vectors = hash_features(lines, num_buckets, LINE_KEY, ("split", "label"))
        write_batch(vectors.select(*LINE_KEY, "split", "label", "size", "indices", "values"),
                    f"{table_dir}/vectors", batch_id)

    query = _start(read_log_stream(spark, landing_dir, max_files_per_trigger), handle,
                   checkpoint, "stream_hash_records", state_partitions)
    if wait:
        run_to_end(query)
    return query


def stream_split_counts(spark: SparkSession, landing_dir: str, table_dir: str,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        wait: bool = True,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Running rows and positives per split, kept as streaming aggregation state.

    Each trigger writes the complete current counts as its own batch of
    ``table_dir/counts``; ``read_counts`` returns the newest.
    """
    parsed = parse_lines(read_log_stream(spark, landing_dir, max_files_per_trigger))
    lines = random_split(parsed.filter(F.col("valid")), line_key())
    counts = lines.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("label") == 1.0, 1)).alias("positives"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{table_dir}/counts", batch_id)

    writer = (counts.writeStream.queryName("stream_split_counts").outputMode("complete")
              .foreachBatch(handle).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    query = start_query(writer, spark, state_partitions)
    if wait:
        run_to_end(query)
    return query


def read_observations(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_batches(spark, f"{table_dir}/observations", OBSERVATIONS_SCHEMA).drop(BATCH_COLUMN)


def read_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_batches(spark, f"{table_dir}/vectors", VECTORS_SCHEMA).drop(BATCH_COLUMN)


def read_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The counts of the newest trigger."""
    counts = read_batches(spark, f"{table_dir}/counts", "split string, rows bigint, positives bigint")
    newest = counts.agg(F.max(BATCH_COLUMN)).first()[0]
    return counts.filter(F.col(BATCH_COLUMN) == newest).drop(BATCH_COLUMN)
