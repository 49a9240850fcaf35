"""Streaming jobs over landed files: repeated deliveries, late files and a restart."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparsefeat.operators.splits import split_counts
from sparsefeat.plans.ingest import observations_of
from sparsefeat.sources.impressions import FEATURE_FIELDS
from sparsefeat.streaming import impressions as imp_stream
from sparsefeat.streaming import log_lines as log_stream

LOG_SCHEMA = "file_name string, line_no bigint, line string, received_at timestamp"


def _lines(file_name, day, n, start=1):
    # Made-up click-log lines for the test: label, two counts, one category.
    at = dt.datetime(2026, 9, day, 3, 0)
    return [(file_name, k, f"{k % 2}\t{k}\t\tc{k % 5}", at) for k in range(start, start + n)]


def _land(spark, rows, path, schema=LOG_SCHEMA):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)


@pytest.fixture()
def arrivals(spark):
    a = _lines("d=01/a.tsv", 1, 30) + [("d=01/a.tsv", 31, "label\ti1", dt.datetime(2026, 9, 1))]
    b = _lines("d=02/b.tsv", 2, 25)
    late = _lines("d=01/c.tsv", 5, 20)
    return a, b, late


def test_ingest_stream_restart_equals_batch(spark, scratch, arrivals):
    a, b, late = arrivals
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    _land(spark, a, f"{landing}/1")
    _land(spark, b + a[:5], f"{landing}/2")
    log_stream.ingest_log_lines_stream(spark, f"{landing}/*", out, ckpt, max_files_per_trigger=1)
    # Restart: a late file and a second delivery of lines already written.
    _land(spark, late + a[:10], f"{landing}/3")
    log_stream.ingest_log_lines_stream(spark, f"{landing}/*", out, ckpt, max_files_per_trigger=1)
    got = log_stream.read_observations(spark, out)
    want, rejected = observations_of(spark.createDataFrame(a + b + late, LOG_SCHEMA))
    cols = ["file_name", "line_no", "split", "label"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())
    assert spark.read.parquet(f"{out}/quarantine").count() == rejected.count() == 1


def test_streams_without_valid_lines_give_empty_tables(spark, scratch):
    # A made-up file that holds nothing but a header.
    _land(spark, [("d=01/h.tsv", 1, "label\ti1", dt.datetime(2026, 9, 1))], f"{scratch}/landing/1")
    assert log_stream.read_observations(spark, f"{scratch}/none").count() == 0
    log_stream.ingest_log_lines_stream(spark, f"{scratch}/landing/*", f"{scratch}/out", f"{scratch}/ck")
    assert log_stream.read_observations(spark, f"{scratch}/out").count() == 0
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == 1


def test_split_counts_and_hashing_streams_equal_batch(spark, scratch, arrivals):
    a, b, late = arrivals
    landing = f"{scratch}/landing"
    _land(spark, a, f"{landing}/1")
    _land(spark, b, f"{landing}/2")
    log_stream.stream_split_counts(spark, f"{landing}/*", f"{scratch}/c", f"{scratch}/cc")
    log_stream.stream_hash_records(spark, f"{landing}/*", f"{scratch}/h", f"{scratch}/hc",
                                   max_files_per_trigger=1)
    _land(spark, late + b[:3], f"{landing}/3")
    log_stream.stream_split_counts(spark, f"{landing}/*", f"{scratch}/c", f"{scratch}/cc")
    log_stream.stream_hash_records(spark, f"{landing}/*", f"{scratch}/h", f"{scratch}/hc",
                                   max_files_per_trigger=1)
    valid, _ = observations_of(spark.createDataFrame(a + b + late, LOG_SCHEMA))
    assert sorted(log_stream.read_counts(spark, f"{scratch}/c").collect()) == sorted(
        split_counts(valid).collect())
    vectors = log_stream.read_vectors(spark, f"{scratch}/h")
    assert vectors.count() == valid.count() == vectors.select("file_name", "line_no").distinct().count()


def test_impression_streams_equal_batch(spark, scratch, sf001):
    imps = spark.read.parquet(f"{sf001}/impressions.parquet")
    schema = imps.schema
    cut = imps.agg(F.expr("percentile_approx(logged_at, 0.5)")).first()[0]
    landing = f"{scratch}/landing"
    imps.filter(F.col("logged_at") <= cut).write.parquet(f"{landing}/1")
    models = imp_stream.StoredModels(spark.read.parquet(f"{sf001}/vocab.parquet"),
                                     spark.read.parquet(f"{sf001}/models.parquet"),
                                     spark.read.parquet(f"{sf001}/model_weights.parquet"))
    out = f"{scratch}/out"
    imp_stream.stream_log_loss(spark, f"{landing}/*", schema, models, out, f"{scratch}/ck")
    # Later files, and every impression of the first file delivered again.
    imps.filter(F.col("logged_at") > cut).write.parquet(f"{landing}/2")
    imps.filter(F.col("logged_at") <= cut).write.parquet(f"{landing}/3")
    imp_stream.stream_log_loss(spark, f"{landing}/*", schema, models, out, f"{scratch}/ck")
    got = {(r.model_id, r.day): r for r in imp_stream.read_daily_loss(spark, out).collect()}
    from sparsefeat.plans.impression_jobs import evaluate_stored_models
    want = {(r.model_id, r.day): r for r in evaluate_stored_models(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        assert got[k].rows == w.rows and got[k].positives == w.positives
        assert abs(got[k].model_loss - w.model_loss) < 1e-9
    assert len(FEATURE_FIELDS) == 39
