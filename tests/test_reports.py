"""Model reports, approximate profiles and idempotent ingestion on the test tables."""

import math

from pyspark.sql import functions as F

from sparsefeat.plans import impression_jobs as imp
from sparsefeat.plans import log_line_jobs as lines
from sparsefeat.plans import observation_jobs as rows
from sparsefeat.plans.ingest import ingest_lines
from sparsefeat.sources.impressions import impressions_to_observations
from sparsefeat.sources.tables import read_table


def test_events_report_matches_published_check(spark, sf001):
    got = {r.split: r for r in rows.events_hashed_report(spark, sf001).collect()}
    assert (got["train"].rows, got["validation"].rows, got["test"].rows) == (7957, 1008, 1035)
    assert math.isclose(got["train"].label_rate, 0.197311, abs_tol=1e-6)
    assert math.isclose(got["train"].intercept, -1.170617, abs_tol=1e-6)
    for split, loss in [("train", 0.493116), ("validation", 0.503941), ("test", 0.500053)]:
        assert math.isclose(got[split].model_loss, loss, abs_tol=1e-6)


def test_documents_model_beats_baseline_on_held_out_rows(spark, sf001):
    got = {r.split: r for r in rows.documents_quality_model(spark, sf001).collect()}
    assert set(got) == {"train", "held_out"}
    assert got["held_out"].rows >= 50
    assert got["held_out"].model_loss < got["held_out"].baseline_loss


def test_ctr_report_shape_and_consistency(spark, sf001):
    got = {r.split: r for r in lines.ctr_model_report(spark, sf001, iterations=5).collect()}
    counts = {r.split: r for r in lines.split_counts(spark, sf001).collect()}
    assert set(got) == {"train", "validation"}
    for split in got:
        assert got[split].rows == counts[split].rows
        assert math.isclose(got[split].label_rate, counts[split].positives / counts[split].rows)
    assert got["train"].invalid_lines == 6
    assert got["train"].dictionary_size == lines.fit_dictionary(spark, sf001).count()


def test_approximate_cardinality_within_five_percent(spark, sf001):
    approx = {r.feature_id: r for r in imp.approx_feature_cardinality(spark, sf001).collect()}
    obs = impressions_to_observations(read_table(spark, sf001, "impressions"))
    exact = {r.feature_id: r.n for r in obs.select(F.inline("feats")).groupBy("feature_id")
             .agg(F.count_distinct("value").alias("n")).collect()}
    assert set(approx) == set(range(39))
    for fid, n in exact.items():
        assert abs(approx[fid].distinct_estimate - n) <= 0.05 * n
        assert approx[fid].rows == obs.count()


def test_frequent_values_cover_every_value_above_one_percent(spark, sf001):
    got = {(r.feature_id, r.value) for r in imp.approx_frequent_values(spark, sf001).collect()}
    obs = impressions_to_observations(read_table(spark, sf001, "impressions"))
    n = obs.count()
    counts = obs.select(F.inline("feats")).groupBy("feature_id", "value").count().collect()
    for r in counts:
        if r["count"] >= 0.01 * n:
            assert (r.feature_id, r.value) in got
        if r["count"] < 0.005 * n:
            assert (r.feature_id, r.value) not in got


def test_ingestion_reruns_add_nothing_twice(spark, sf001, scratch):
    log = read_table(spark, sf001, "log_lines")
    files = [r.file_name for r in log.select("file_name").distinct().orderBy("file_name").collect()]
    first = log.filter(F.col("file_name").isin(files[:2]))
    table, quarantine = f"{scratch}/obs", f"{scratch}/quarantine"
    part = ingest_lines(first, table, quarantine).count()
    again = ingest_lines(first, table, quarantine).count()
    full = ingest_lines(log, table, quarantine)
    assert part == again
    assert full.count() == full.select("file_name", "line_no").distinct().count()
    assert full.count() == lines.split_counts(spark, sf001).agg(F.sum("rows")).first()[0]
    q = spark.read.parquet(quarantine)
    assert q.count() == q.select("file_name", "line_no").distinct().count() == 6


def test_feature_rows_report_fits_on_train_only(spark, sf001):
    got = {r.split: r for r in rows.feature_rows_model_report(spark, sf001).collect()}
    assert set(got) == {"train", "validation", "test"}
    assert got["train"].model_loss < got["train"].baseline_loss


def test_stored_model_jobs_fail_on_invalid_vocab(spark, data_root):
    import pytest

    from sparsefeat.operators.dictionary import InvalidDictionaryError
    with pytest.raises(InvalidDictionaryError):
        imp.score_impressions(spark, f"{data_root}/odd")
