"""Every job with an SQL statement of its result agrees with DuckDB on the sf0.01 tables."""

import pytest

from sparsefeat.plans import impression_jobs as imp
from sparsefeat.plans import log_line_jobs as lines
from sparsefeat.plans import observation_jobs as rows
from sparsefeat.plans.job_sql import JOB_SQL
from tests.compare import assert_same, duckdb_over

JOBS = {
    "read_records": lines.read_records, "with_row_index": lines.with_row_index,
    "parse_records": lines.parse_records, "random_split": lines.random_split,
    "split_counts": lines.split_counts, "base_rate": lines.base_rate,
    "baseline_log_loss": lines.baseline_log_loss, "distinct_features": lines.distinct_features,
    "feature_cardinality": lines.feature_cardinality, "fit_dictionary": lines.fit_dictionary,
    "dictionary_lookup": lines.dictionary_lookup, "unseen_pair_counts": lines.unseen_pair_counts,
    "nnz_total": lines.nnz_total, "head_summary": lines.head_summary,
    "hashed_density_report": lines.hashed_density_report,
    "hash_collision_report": lines.hash_collision_report,
    "line_quality_report": lines.line_quality_report, "quarantine_lines": lines.quarantine_lines,
    "ingest_log_lines": lines.ingest_log_lines,
    "build_hashed_training_set": lines.build_hashed_training_set,
    "build_one_hot_training_set": lines.build_one_hot_training_set,
    "one_hot_lines_with_vocab": lines.one_hot_lines_with_vocab,
    "score_log_lines": lines.score_log_lines,
    "impressions_to_observations": imp.impressions_to_observations,
    "approx_frequent_values": imp.approx_frequent_values, "load_dictionary": imp.load_dictionary,
    "vocab_coverage": imp.vocab_coverage, "one_hot": imp.one_hot,
    "hash_features": imp.hash_features, "impression_density": imp.impression_density,
    "model_check": imp.model_check, "sparse_vector": imp.sparse_vector,
    "dot_with_weights": imp.dot_with_weights, "score_impressions": imp.score_impressions,
    "impression_log_loss": imp.impression_log_loss,
    "evaluate_stored_models": imp.evaluate_stored_models,
    "feature_rows_to_observations": rows.feature_rows_to_observations,
    "hash_mapping": rows.hash_mapping, "bucket_comparison": rows.bucket_comparison,
    "one_hot_dataset": rows.one_hot_dataset,
}


@pytest.fixture(scope="module")
def con(sf001):
    return duckdb_over(sf001)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_its_sql(spark, sf001, con, name):
    assert_same(JOBS[name](spark, sf001), con, JOB_SQL[name], rel=1e-9)


def test_odd_tables_match_where_vocab_is_not_involved(spark, data_root):
    odd = f"{data_root}/odd"
    con = duckdb_over(odd)
    for name in ["parse_records", "split_counts", "fit_dictionary", "line_quality_report",
                 "quarantine_lines", "impressions_to_observations", "hash_features",
                 "feature_rows_to_observations", "one_hot_dataset", "load_dictionary"]:
        assert_same(JOBS[name](spark, odd), con, JOB_SQL[name], rel=1e-9)
