"""SQL statements of what the jobs return, by job name, for DuckDB over the input tables as views."""

from sparsefeat.plans import impression_sql as imps
from sparsefeat.plans import log_line_sql as lines
from sparsefeat.plans import observation_sql as rows

JOB_SQL: dict[str, str] = {
    "read_records": lines.READ_RECORDS_SQL,
    "with_row_index": lines.ROW_INDEX_SQL,
    "parse_records": lines.PARSED_RECORDS_SQL,
    "random_split": lines.LINE_SPLITS_SQL,
    "split_counts": lines.SPLIT_COUNTS_SQL,
    "base_rate": lines.BASE_RATE_SQL,
    "baseline_log_loss": lines.BASELINE_LOSS_SQL,
    "distinct_features": lines.TRAIN_FEATURES_SQL,
    "feature_cardinality": lines.TRAIN_CARDINALITY_SQL,
    "fit_dictionary": lines.TRAIN_DICTIONARY_SQL,
    "dictionary_lookup": lines.VALIDATION_LOOKUP_SQL,
    "unseen_pair_counts": lines.UNSEEN_PAIRS_SQL,
    "nnz_total": lines.NNZ_TOTAL_SQL,
    "head_summary": lines.HEAD_SUMMARY_SQL,
    "hashed_density_report": lines.HASHED_DENSITY_SQL,
    "hash_collision_report": lines.HASH_COLLISIONS_SQL,
    "line_quality_report": lines.LINE_QUALITY_SQL,
    "quarantine_lines": lines.QUARANTINE_SQL,
    "ingest_log_lines": lines.OBSERVATIONS_SQL,
    "ingest_log_lines_stream": lines.OBSERVATIONS_SQL,
    "build_hashed_training_set": lines.HASHED_TRAINING_SET_SQL,
    "stream_hash_records": lines.HASHED_TRAINING_SET_SQL,
    "stream_split_counts": lines.SPLIT_COUNTS_SQL,
    "build_one_hot_training_set": lines.ONE_HOT_TRAINING_SET_SQL,
    "one_hot_lines_with_vocab": lines.VOCAB_LINES_SQL,
    "score_log_lines": lines.LINE_SCORES_SQL,
    "impressions_to_observations": imps.IMPRESSION_OBSERVATIONS_SQL,
    "ingest_impressions_stream": imps.IMPRESSION_STREAM_TABLE_SQL,
    "approx_frequent_values": imps.FREQUENT_VALUES_SQL,
    "load_dictionary": imps.VOCAB_CHECK_SQL,
    "vocab_coverage": imps.VOCAB_COVERAGE_SQL,
    "one_hot": imps.VOCAB_ONE_HOT_SQL,
    "hash_features": imps.HASHED_IMPRESSIONS_SQL,
    "impression_density": imps.IMPRESSION_DENSITY_SQL,
    "model_check": imps.MODEL_CHECK_SQL,
    "sparse_vector": imps.MODEL_VECTORS_SQL,
    "dot_with_weights": imps.STORED_DOTS_SQL,
    "score_impressions": imps.STORED_SCORES_SQL,
    "stream_score_impressions": imps.STORED_SCORES_SQL,
    "impression_log_loss": imps.STORED_LOSSES_SQL,
    "evaluate_stored_models": imps.DAILY_EVALUATION_SQL,
    "stream_log_loss": imps.DAILY_EVALUATION_SQL,
    "feature_rows_to_observations": rows.ROW_ENTRIES_SQL,
    "hash_mapping": rows.ROW_TOKENS_SQL,
    "bucket_comparison": rows.BUCKET_COMPARISON_SQL,
    "one_hot_dataset": rows.ROWS_ONE_HOT_SQL,
}
