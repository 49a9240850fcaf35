"""SQL statement (DuckDB) for the jobs over raw click-log lines."""

from sparsefeat.plans.sql_parts import (LOG_LINES_CTE, hashed_vectors_cte, log_loss_sql,
                                        md5_bucket_any_sql, md5_bucket_sql, sigmoid_sql)

READ_RECORDS_SQL = f"""
WITH {LOG_LINES_CTE}
SELECT file_name, line_no, record, received_at FROM records
"""

ROW_INDEX_SQL = f"""
WITH {LOG_LINES_CTE}
SELECT file_name, line_no, row_number() OVER (ORDER BY file_name, line_no) - 1 AS row_index
FROM lines
"""

PARSED_RECORDS_SQL = f"""
WITH {LOG_LINES_CTE}
SELECT file_name, line_no, label, label IS NOT NULL AS valid, feats FROM parsed
"""

LINE_SPLITS_SQL = f"""
WITH {LOG_LINES_CTE}
SELECT file_name, line_no, split FROM valid
"""

SPLIT_COUNTS_SQL = f"""
WITH {LOG_LINES_CTE}
SELECT split, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS positives
FROM valid GROUP BY split
"""

BASE_RATE_SQL = f"""
WITH {LOG_LINES_CTE}
SELECT split, count(*) AS rows, avg(label) AS label_rate FROM valid GROUP BY split
"""

BASELINE_LOSS_SQL = f"""
WITH {LOG_LINES_CTE},
rate AS (SELECT avg(label) AS r FROM valid WHERE split = 'train')
SELECT split, count(*) AS rows, any_value(r) AS train_rate,
       avg({log_loss_sql('r', 'label')}) AS baseline_loss
FROM valid, rate GROUP BY split
"""

TRAIN_FEATURES_SQL = f"""
WITH {LOG_LINES_CTE}
SELECT feature_id, value, count(*) AS rows FROM entries WHERE split = 'train'
GROUP BY feature_id, value
"""

TRAIN_CARDINALITY_SQL = f"""
WITH {LOG_LINES_CTE}
SELECT feature_id, count(DISTINCT value) AS distinct_values, count(*) AS lines
FROM entries WHERE split = 'train' GROUP BY feature_id
"""

TRAIN_DICTIONARY_SQL = f"""
WITH {LOG_LINES_CTE}
SELECT feature_id, value, idx FROM train_dictionary
"""

VALIDATION_LOOKUP_SQL = f"""
WITH {LOG_LINES_CTE},
pairs AS (SELECT DISTINCT feature_id, value FROM entries WHERE split = 'validation')
SELECT p.feature_id, p.value, d.idx IS NOT NULL AS found, d.idx,
       (SELECT count(*) FROM train_dictionary) AS dictionary_size
FROM pairs p LEFT JOIN train_dictionary d USING (feature_id, value)
"""

UNSEEN_PAIRS_SQL = f"""
WITH {LOG_LINES_CTE},
per_line AS (
    SELECT v.file_name, v.line_no, v.split, len(v.feats) AS n_entries,
           (SELECT count(*) FROM entries e JOIN train_dictionary d USING (feature_id, value)
            WHERE e.file_name = v.file_name AND e.line_no = v.line_no) AS n_kept
    FROM valid v
)
SELECT split, count(*) AS rows, sum(n_entries)::BIGINT AS entries,
       sum(n_entries - n_kept)::BIGINT AS unseen, sum(n_kept)::BIGINT AS kept,
       count(*) FILTER (WHERE n_kept = 0) AS empty_rows
FROM per_line GROUP BY split
"""

ONE_HOT_VECTORS_CTE = """
one_hot_lists AS (
    SELECT e.file_name, e.line_no, list(d.idx ORDER BY d.idx) AS indices
    FROM entries e JOIN train_dictionary d USING (feature_id, value)
    GROUP BY e.file_name, e.line_no
)"""

NNZ_TOTAL_SQL = f"""
WITH {LOG_LINES_CTE},
{ONE_HOT_VECTORS_CTE.strip()},
{hashed_vectors_cte('entries', 'file_name, line_no', '', 32768).strip()}
SELECT v.split, count(*) AS rows, sum(len(v.feats))::BIGINT AS pairs,
       coalesce(sum(len(o.indices)), 0)::BIGINT AS one_hot_nnz,
       coalesce(sum(len(h.indices)), 0)::BIGINT AS hashed_nnz
FROM valid v LEFT JOIN one_hot_lists o USING (file_name, line_no)
LEFT JOIN hashed_lists h USING (file_name, line_no)
GROUP BY v.split
"""

HEAD_SUMMARY_SQL = f"""
WITH {LOG_LINES_CTE},
{hashed_vectors_cte('entries', 'file_name, line_no', '', 32768).strip()},
ranked AS (
    SELECT v.split, v.label, coalesce(len(h.indices), 0) AS nnz,
           row_number() OVER (PARTITION BY v.split ORDER BY v.file_name, v.line_no) AS rk
    FROM valid v LEFT JOIN hashed_lists h USING (file_name, line_no)
)
SELECT split, coalesce(sum(nnz) FILTER (WHERE rk <= 20), 0)::BIGINT AS nnz_first_20,
       count(*) FILTER (WHERE rk <= 100 AND label = 1) AS positives_first_100
FROM ranked GROUP BY split
"""

HASHED_DENSITY_SQL = f"""
WITH {LOG_LINES_CTE},
{ONE_HOT_VECTORS_CTE.strip()},
{hashed_vectors_cte('entries', 'file_name, line_no', '', 32768).strip()},
n AS (SELECT count(*) AS d FROM train_dictionary)
SELECT 'one_hot' AS encoding, any_value(n.d)::BIGINT AS dimension, count(*) AS rows,
       coalesce(sum(len(o.indices)), 0)::BIGINT AS nnz,
       avg(coalesce(len(o.indices), 0) / n.d) AS mean_density
FROM valid v LEFT JOIN one_hot_lists o USING (file_name, line_no), n
WHERE v.split = 'train'
UNION ALL
SELECT 'hashed', 32768, count(*), coalesce(sum(len(h.indices)), 0)::BIGINT,
       avg(coalesce(len(h.indices), 0) / 32768.0)
FROM valid v LEFT JOIN hashed_lists h USING (file_name, line_no)
WHERE v.split = 'train'
"""


def _collision_rows() -> str:
    parts = []
    for n in (4, 100, 1024, 32768, 262144):
        parts.append(f"""
SELECT {n} AS num_buckets,
       (SELECT count(*) FROM tokens) AS tokens,
       (SELECT count(DISTINCT {md5_bucket_sql('token', n)}) FROM tokens) AS used_buckets,
       (SELECT coalesce(sum(c), 0)::BIGINT FROM (
            SELECT count(*) AS c FROM tokens GROUP BY {md5_bucket_sql('token', n)}) WHERE c >= 2)
           AS shared_tokens,
       (SELECT count(*) FROM (
            SELECT file_name, line_no FROM line_tokens
            GROUP BY file_name, line_no
            HAVING count(DISTINCT {md5_bucket_sql('token', n)}) < count(*))) AS collided_lines""")
    return "\nUNION ALL".join(parts)


HASH_COLLISIONS_SQL = f"""
WITH {LOG_LINES_CTE},
line_tokens AS (
    SELECT DISTINCT file_name, line_no, value || feature_id::VARCHAR AS token
    FROM entries WHERE split = 'train'
),
tokens AS (SELECT DISTINCT token FROM line_tokens)
{_collision_rows()}
"""

LINE_QUALITY_SQL = f"""
WITH {LOG_LINES_CTE}
SELECT file_name, max(received_at) AS received_at, count(*) AS lines,
       count(*) FILTER (WHERE label IS NOT NULL) AS valid,
       count(*) FILTER (WHERE label IS NULL) AS invalid,
       count(*) FILTER (WHERE record = '') AS empty,
       min(len(f))::INTEGER AS min_fields, max(len(f))::INTEGER AS max_fields,
       count(*) FILTER (WHERE copies > 1) AS retried
FROM parsed GROUP BY file_name
"""

QUARANTINE_SQL = f"""
WITH {LOG_LINES_CTE}
SELECT file_name, line_no,
       CASE WHEN record = '' THEN 'empty' ELSE 'bad_label' END AS reason,
       f[1] AS label_text, line
FROM parsed WHERE label IS NULL
"""

OBSERVATIONS_SQL = f"""
WITH {LOG_LINES_CTE}
SELECT file_name, line_no, split, label, feats, received_at FROM valid
"""

HASHED_TRAINING_SET_SQL = f"""
WITH {LOG_LINES_CTE},
{hashed_vectors_cte('entries', 'file_name, line_no', '', 32768).strip()}
SELECT v.file_name, v.line_no, v.split, v.label, 32768 AS size,
       coalesce(h.indices, []::INTEGER[]) AS indices,
       coalesce(h."values", []::DOUBLE[]) AS "values"
FROM valid v LEFT JOIN hashed_lists h USING (file_name, line_no)
"""

ONE_HOT_TRAINING_SET_SQL = f"""
WITH {LOG_LINES_CTE},
{ONE_HOT_VECTORS_CTE.strip()}
SELECT v.file_name, v.line_no, v.split, v.label,
       (SELECT count(*) FROM train_dictionary)::INTEGER AS size,
       coalesce(o.indices, []::INTEGER[]) AS indices,
       list_transform(coalesce(o.indices, []::INTEGER[]), lambda x: 1.0::DOUBLE) AS "values"
FROM valid v LEFT JOIN one_hot_lists o USING (file_name, line_no)
"""

VOCAB_LINES_SQL = f"""
WITH {LOG_LINES_CTE},
vocab_entries AS (SELECT DISTINCT feature_id, value, idx::INTEGER AS idx FROM vocab),
found AS (
    SELECT e.file_name, e.line_no, list(v.idx ORDER BY v.idx) AS indices
    FROM entries e JOIN vocab_entries v USING (feature_id, value)
    GROUP BY e.file_name, e.line_no
)
SELECT l.file_name, l.line_no, l.label,
       (SELECT count(*) FROM vocab_entries)::INTEGER AS size,
       coalesce(f.indices, []::INTEGER[]) AS indices,
       list_transform(coalesce(f.indices, []::INTEGER[]), lambda x: 1.0::DOUBLE) AS "values"
FROM valid l LEFT JOIN found f USING (file_name, line_no)
"""

LINE_SCORES_SQL = f"""
WITH {LOG_LINES_CTE},
vocab_entries AS (SELECT DISTINCT feature_id, value, idx::INTEGER AS idx FROM vocab),
tokens AS (SELECT DISTINCT file_name, line_no, value || feature_id::VARCHAR AS token FROM entries),
model_entries AS (
    SELECT m.model_id, e.file_name, e.line_no, v.idx
    FROM entries e JOIN vocab_entries v USING (feature_id, value)
    CROSS JOIN (SELECT model_id FROM models WHERE encoding = 'one_hot') m
    UNION ALL
    SELECT m.model_id, t.file_name, t.line_no, {md5_bucket_any_sql('t.token', 'm.num_features')}
    FROM tokens t CROSS JOIN (SELECT model_id, num_features FROM models WHERE encoding = 'hashed') m
),
dots AS (
    SELECT e.model_id, e.file_name, e.line_no, sum(w.weight) AS dot
    FROM model_entries e LEFT JOIN model_weights w USING (model_id, idx)
    GROUP BY ALL
)
SELECT m.model_id, v.file_name, v.line_no,
       {sigmoid_sql('coalesce(d.dot, 0.0) + m.intercept')} AS p
FROM valid v CROSS JOIN models m
LEFT JOIN dots d ON d.model_id = m.model_id AND d.file_name = v.file_name AND d.line_no = v.line_no
"""
