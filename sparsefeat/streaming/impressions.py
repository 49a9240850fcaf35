"""Streaming jobs over impressions as they are logged.

The landing folder receives Parquet files in the ``impressions`` layout,
processed in arrival order.  Impressions are de-duplicated on ``imp_id``
across all micro-batches; there is no late-data cutoff.  Stored models,
weights and the vocab are validated once when the job starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparsefeat.functions.loss import log_loss
from sparsefeat.functions.time import utc_day
from sparsefeat.operators.dictionary import checked_dictionary
from sparsefeat.operators.scoring import require_valid_models, stored_model_scores
from sparsefeat.sources.impressions import observations_of_distinct
from sparsefeat.streaming.sinks import BATCH_COLUMN, read_batches, run_to_end, start_query, write_batch

KEY = ["imp_id"]


def read_impression_stream(spark: SparkSession, landing_dir: str, schema,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_dir).dropDuplicates(KEY)


def _start(stream: DataFrame, handler, checkpoint: str, name: str, wait: bool,
           state_partitions: int | None = None) -> StreamingQuery:
    writer = (stream.writeStream.queryName(name).foreachBatch(handler)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    query = start_query(writer, stream.sparkSession, state_partitions)
    if wait:
        run_to_end(query)
    return query


def ingest_impressions_stream(spark: SparkSession, landing_dir: str, schema, table_dir: str,
                              checkpoint: str, max_files_per_trigger: int | None = None,
                              wait: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Upsert observations (label, 39 pairs, event_time) keyed by imp_id."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        obs = observations_of_distinct(batch, ("event_time",))
        write_batch(obs.select("imp_id", "event_time", "label", "feats"),
                    f"{table_dir}/observations", batch_id)

    stream = read_impression_stream(spark, landing_dir, schema, max_files_per_trigger)
    return _start(stream, handle, checkpoint, "ingest_impressions_stream", wait, state_partitions)


class StoredModels:
    """Vocab, models and weights, validated once for a streaming job."""

    def __init__(self, vocab: DataFrame, models: DataFrame, model_weights: DataFrame):
        self.vocab = checked_dictionary(vocab)
        self.models = models
        self.weights = model_weights
        self.rows = require_valid_models(models, model_weights, self.vocab.size)
        self.weight_rows = model_weights.count()

    def score(self, obs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
        return stored_model_scores(obs, KEY, carry, self.vocab, self.models, self.weights,
                                   self.rows, self.weight_rows)


def stream_score_impressions(spark: SparkSession, landing_dir: str, schema, models: StoredModels,
                             table_dir: str, checkpoint: str,
                             max_files_per_trigger: int | None = None,
                             wait: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Write ``model_id, imp_id, p`` once per model and impression."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        scores = models.score(observations_of_distinct(batch))
        write_batch(scores.select("model_id", "imp_id", "p"), f"{table_dir}/scores", batch_id)

    stream = read_impression_stream(spark, landing_dir, schema, max_files_per_trigger)
    return _start(stream, handle, checkpoint, "stream_score_impressions", wait, state_partitions)


def stream_log_loss(spark: SparkSession, landing_dir: str, schema, models: StoredModels,
                    table_dir: str, checkpoint: str, max_files_per_trigger: int | None = None,
                    wait: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Per micro-batch partial sums of loss per model and event day.

    Each labelled imp_id enters exactly one batch, so the partial sums add up
    to the batch evaluation (``read_daily_loss``).
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        obs = observations_of_distinct(batch.filter(F.col("label").isNotNull()),
                                          ("event_time",))
        scores = models.score(obs, ("label", "event_time"))
        partial = scores.groupBy("model_id", utc_day(F.col("event_time")).alias("day")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("label") == 1.0, 1)).alias("positives"),
            F.sum("p").alias("expected_positives"),
            F.sum(log_loss(F.col("p"), F.col("label"))).alias("loss_sum"))
        write_batch(partial, f"{table_dir}/daily_partials", batch_id)

    stream = read_impression_stream(spark, landing_dir, schema, max_files_per_trigger)
    return _start(stream, handle, checkpoint, "stream_log_loss", wait, state_partitions)


def read_daily_loss(spark: SparkSession, table_dir: str) -> DataFrame:
    """Running per-model, per-day evaluation from the partial sums written so far."""
    partials = read_batches(spark, f"{table_dir}/daily_partials",
                            "model_id bigint, day date, rows bigint, positives bigint, "
                            "expected_positives double, loss_sum double")
    return partials.groupBy("model_id", "day").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("positives").cast("bigint").alias("positives"),
        F.sum("expected_positives").alias("expected_positives"),
        (F.sum("loss_sum") / F.sum("rows")).alias("model_loss"))


def read_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_batches(spark, f"{table_dir}/scores", "model_id bigint, imp_id bigint, p double").drop(BATCH_COLUMN)


def read_observations(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_batches(spark, f"{table_dir}/observations",
                        "imp_id bigint, event_time timestamp, label double, "
                        "feats array<struct<feature_id: int, value: string>>").drop(BATCH_COLUMN)
