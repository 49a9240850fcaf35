"""SQL statement (DuckDB) for the jobs over ragged feature rows."""

from sparsefeat.plans.sql_parts import md5_bucket_sql

FEATURE_ROWS_CTE = """
row_entries AS (
    SELECT DISTINCT row_id, p.feature_id AS feature_id, coalesce(p.value, '') AS value, label
    FROM (SELECT row_id, label, unnest(feats) AS p FROM feature_rows)
    WHERE p.feature_id IS NOT NULL
)
"""

ROW_ENTRIES_SQL = f"""
WITH {FEATURE_ROWS_CTE}
SELECT row_id, feature_id, value, label FROM row_entries
"""

ROW_TOKENS_SQL = f"""
WITH {FEATURE_ROWS_CTE},
t AS (SELECT DISTINCT row_id, value || feature_id::VARCHAR AS token FROM row_entries)
SELECT row_id, token, {md5_bucket_sql('token', 32768)} AS bucket FROM t
"""

BUCKET_COMPARISON_SQL = f"""
WITH {FEATURE_ROWS_CTE},
t AS (SELECT DISTINCT row_id, value || feature_id::VARCHAR AS token FROM row_entries)
SELECT row_id, 4 AS num_buckets, {md5_bucket_sql('token', 4)} AS bucket, count(*)::DOUBLE AS count
FROM t GROUP BY ALL
UNION ALL
SELECT row_id, 100, {md5_bucket_sql('token', 100)}, count(*)::DOUBLE FROM t GROUP BY ALL
"""

ROWS_ONE_HOT_SQL = f"""
WITH {FEATURE_ROWS_CTE},
dictionary AS (
    SELECT feature_id, value, (row_number() OVER (ORDER BY feature_id, value) - 1)::INTEGER AS idx
    FROM (SELECT DISTINCT feature_id, value FROM row_entries)
),
found AS (
    SELECT e.row_id, list(d.idx ORDER BY d.idx) AS indices
    FROM row_entries e JOIN dictionary d USING (feature_id, value) GROUP BY e.row_id
)
SELECT r.row_id, r.label, (SELECT count(*) FROM dictionary)::INTEGER AS size,
       coalesce(f.indices, []::INTEGER[]) AS indices,
       list_transform(coalesce(f.indices, []::INTEGER[]), lambda x: 1.0::DOUBLE) AS "values"
FROM feature_rows r LEFT JOIN found f USING (row_id)
"""
