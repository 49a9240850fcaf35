"""SQL statement (DuckDB) for the jobs over impressions, the vocab and stored models."""

from sparsefeat.plans.sql_parts import (IMPRESSIONS_CTE, STORED_DOTS_CTE, hashed_vectors_cte,
                                        log_loss_sql, sigmoid_sql)

IMPRESSION_OBSERVATIONS_SQL = f"""
WITH {IMPRESSIONS_CTE}
SELECT imp_id, label, feats FROM obs
"""

IMPRESSION_STREAM_TABLE_SQL = f"""
WITH {IMPRESSIONS_CTE}
SELECT imp_id, event_time, label, feats FROM obs
"""

FREQUENT_VALUES_SQL = f"""
WITH {IMPRESSIONS_CTE},
n AS (SELECT count(*) AS n FROM obs)
SELECT feature_id, value, count(*)::DOUBLE AS estimate, count(*) / any_value(n.n) AS share
FROM entries, n GROUP BY feature_id, value HAVING count(*) >= 0.01 * any_value(n.n)
"""

VOCAB_CHECK_SQL = """
WITH e AS (SELECT feature_id, value, idx, count(*) AS copies FROM vocab GROUP BY ALL),
s AS (
    SELECT sum(copies)::BIGINT AS rows, count(*) AS entries,
           count(DISTINCT (feature_id, value)) AS pairs, count(DISTINCT idx) AS indices,
           min(idx)::INTEGER AS min_idx, max(idx)::INTEGER AS max_idx FROM e
)
SELECT *, coalesce(pairs = entries AND indices = entries AND min_idx = 0
                   AND max_idx = entries - 1, false) AS valid FROM s
"""

VOCAB_COVERAGE_SQL = f"""
WITH {IMPRESSIONS_CTE}
SELECT e.feature_id, count(*) AS rows, count(v.idx) AS covered,
       count(v.idx) / count(*) AS coverage, count(DISTINCT e.value) AS distinct_values,
       count(DISTINCT CASE WHEN v.idx IS NOT NULL THEN e.value END) AS distinct_covered
FROM entries e LEFT JOIN vocab_entries v USING (feature_id, value)
GROUP BY e.feature_id
"""

VOCAB_ONE_HOT_SQL = f"""
WITH {IMPRESSIONS_CTE},
found AS (
    SELECT e.imp_id, list(v.idx ORDER BY v.idx) AS indices
    FROM entries e JOIN vocab_entries v USING (feature_id, value) GROUP BY e.imp_id
)
SELECT o.imp_id, o.label, (SELECT count(*) FROM vocab_entries)::INTEGER AS size,
       coalesce(f.indices, []::INTEGER[]) AS indices,
       list_transform(coalesce(f.indices, []::INTEGER[]), lambda x: 1.0::DOUBLE) AS "values"
FROM obs o LEFT JOIN found f USING (imp_id)
"""

HASHED_IMPRESSIONS_SQL = f"""
WITH {IMPRESSIONS_CTE},
{hashed_vectors_cte('entries', 'imp_id', '', 32768).strip()}
SELECT o.imp_id, o.label, 32768 AS size, coalesce(h.indices, []::INTEGER[]) AS indices,
       coalesce(h."values", []::DOUBLE[]) AS "values"
FROM obs o LEFT JOIN hashed_lists h USING (imp_id)
"""

IMPRESSION_DENSITY_SQL = f"""
WITH {IMPRESSIONS_CTE},
{hashed_vectors_cte('entries', 'imp_id', '', 32768).strip()},
found AS (
    SELECT e.imp_id, count(*) AS k FROM entries e JOIN vocab_entries v USING (feature_id, value)
    GROUP BY e.imp_id
),
d AS (SELECT count(*) AS d FROM vocab_entries)
SELECT 'one_hot' AS encoding, any_value(d.d)::BIGINT AS dimension, count(*) AS rows,
       coalesce(sum(f.k), 0)::BIGINT AS nnz, avg(coalesce(f.k, 0) / d.d) AS mean_density
FROM obs o LEFT JOIN found f USING (imp_id), d
UNION ALL
SELECT 'hashed', 32768, count(*), coalesce(sum(len(h.indices)), 0)::BIGINT,
       avg(coalesce(len(h.indices), 0) / 32768.0)
FROM obs o LEFT JOIN hashed_lists h USING (imp_id)
"""

MODEL_CHECK_SQL = """
WITH v AS (SELECT count(*) AS n FROM (SELECT DISTINCT feature_id, value, idx FROM vocab)),
s AS (
    SELECT w.model_id, count(*) AS weight_rows, count(DISTINCT w.idx) AS distinct_idx,
           count(*) FILTER (WHERE w.idx < 0 OR w.idx >= m.num_features) AS out_of_range,
           count(*) FILTER (WHERE w.weight <> 0) AS nonzero, max(abs(w.weight)) AS max_abs_weight
    FROM model_weights w JOIN models m USING (model_id) GROUP BY w.model_id
),
c AS (
    SELECT m.model_id, m.encoding, coalesce(s.weight_rows, 0) AS weight_rows,
           coalesce(s.distinct_idx, 0) AS distinct_idx, coalesce(s.out_of_range, 0) AS out_of_range,
           coalesce(s.nonzero, 0) AS nonzero, s.max_abs_weight,
           CASE WHEN m.encoding = 'hashed' THEN true
                ELSE m.encoding = 'one_hot' AND m.num_features = (SELECT n FROM v) END AS size_ok
    FROM models m LEFT JOIN s USING (model_id)
)
SELECT *, out_of_range = 0 AND distinct_idx = weight_rows AND size_ok AS valid FROM c
"""

MODEL_VECTORS_SQL = """
WITH nz AS (
    SELECT model_id, list(idx::INTEGER ORDER BY idx) AS indices, list(weight ORDER BY idx) AS "values"
    FROM model_weights WHERE weight <> 0 GROUP BY model_id
)
SELECT m.model_id, m.intercept, m.num_features::INTEGER AS size,
       coalesce(nz.indices, []::INTEGER[]) AS indices,
       coalesce(nz."values", []::DOUBLE[]) AS "values"
FROM models m LEFT JOIN nz USING (model_id)
"""

STORED_DOTS_SQL = f"""
WITH {IMPRESSIONS_CTE}, {STORED_DOTS_CTE}
SELECT model_id, imp_id, dot FROM stored_dots
"""

STORED_SCORES_SQL = f"""
WITH {IMPRESSIONS_CTE}, {STORED_DOTS_CTE}
SELECT model_id, imp_id, {sigmoid_sql('dot + intercept')} AS p FROM stored_dots
"""

STORED_LOSSES_SQL = f"""
WITH {IMPRESSIONS_CTE}, {STORED_DOTS_CTE},
scored AS (
    SELECT model_id, imp_id, label, {sigmoid_sql('dot + intercept')} AS p
    FROM stored_dots WHERE label IS NOT NULL
)
SELECT model_id, imp_id, label, p, {log_loss_sql('p', 'label')} AS loss FROM scored
"""

DAILY_EVALUATION_SQL = f"""
WITH {IMPRESSIONS_CTE}, {STORED_DOTS_CTE},
scored AS (
    SELECT model_id, label, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day,
           {sigmoid_sql('dot + intercept')} AS p
    FROM stored_dots WHERE label IS NOT NULL
)
SELECT model_id, day, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS positives,
       sum(p) AS expected_positives, avg({log_loss_sql('p', 'label')}) AS model_loss
FROM scored GROUP BY model_id, day
"""
