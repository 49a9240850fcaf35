"""Shared pieces of the SQL (DuckDB dialect) that state what the jobs return.

The statements run over the input tables registered as views under
their names.  They restate each job's result in plain SQL, so tests can
compare the Spark jobs with an independent computation.
"""

TWO_32 = 4294967296


def md5_bucket_sql(text_sql: str, num_buckets: int) -> str:
    """DuckDB expression: MD5 of ``text_sql`` as a 128-bit integer modulo ``num_buckets``."""
    digest = f"md5({text_sql})"
    words = [f"('0x' || substr({digest}, {offset}, 8))::BIGINT" for offset in (1, 9, 17, 25)]
    if TWO_32 % num_buckets == 0:
        return f"(({words[3]}) % {num_buckets})::INTEGER"
    r = f"({words[0]} % {num_buckets})"
    for word in words[1:]:
        r = f"(({r} * {TWO_32} + {word}) % {num_buckets})"
    return f"{r}::INTEGER"


def split_sql(key_sql: str, seed: int = 42) -> str:
    """DuckDB expression: train / validation / test from the seeded MD5 of the key."""
    u = f"(('0x' || substr(md5('{seed}:' || {key_sql}), 1, 8))::BIGINT / {TWO_32}.0)"
    return (f"CASE WHEN {u} < 0.8 THEN 'train' WHEN {u} < 0.9 THEN 'validation' "
            f"ELSE 'test' END")


def log_loss_sql(p: str, y: str) -> str:
    q = f"(CASE WHEN {p} = 1 THEN 1 - 1e-11 WHEN {p} = 0 THEN 1e-11 ELSE {p} END)"
    return (f"(CASE WHEN {y} = 1 THEN -ln({q}) WHEN {y} = 0 THEN -ln(1 - {q}) "
            f"ELSE 0.0 END)")


def sigmoid_sql(margin: str) -> str:
    return f"(1.0 / (1.0 + exp(-greatest(least({margin}, 20.0), -20.0))))"


# Distinct log lines parsed as comma records, with label, pairs and split.
LOG_LINES_CTE = r"""
lines AS (
    SELECT file_name, line_no, any_value(line) AS line, max(received_at) AS received_at,
           count(*) AS copies
    FROM log_lines GROUP BY file_name, line_no
),
records AS (
    SELECT *, replace(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1)
                           ELSE line END, chr(9), ',') AS record
    FROM lines
),
fielded AS (SELECT *, string_split(record, ',') AS f FROM records),
parsed AS (
    SELECT file_name, line_no, received_at, line, record, copies, f,
           CASE WHEN regexp_full_match(f[1], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                 AND TRY_CAST(f[1] AS DOUBLE) IN (0.0, 1.0)
                THEN TRY_CAST(f[1] AS DOUBLE) END AS label,
           list_transform(f[2:], lambda v, i: {'feature_id': (i - 1)::INTEGER, 'value': v}) AS feats
    FROM fielded
),
valid AS (
    SELECT file_name, line_no, received_at, label, feats,
           """ + split_sql("file_name || ':' || line_no::VARCHAR") + r""" AS split
    FROM parsed WHERE label IS NOT NULL
),
entries AS (
    SELECT file_name, line_no, split, label, p.feature_id AS feature_id, p.value AS value
    FROM (SELECT file_name, line_no, split, label, unnest(feats) AS p FROM valid)
),
train_dictionary AS (
    SELECT feature_id, value,
           (row_number() OVER (ORDER BY feature_id, value) - 1)::INTEGER AS idx
    FROM (SELECT DISTINCT feature_id, value FROM entries WHERE split = 'train')
)
"""


def hashed_vectors_cte(source: str, keys: str, carry: str, num_buckets: int,
                       name: str = "hashed") -> str:
    """CTE ``name``: keys, carry, size, indices, values of hashed count vectors.

    ``source`` has one row per (keys, feature_id, value); rows of ``base`` (the
    same keys with carry) without pairs get empty lists.
    """
    return f"""
{name}_tokens AS (
    SELECT DISTINCT {keys}, value || feature_id::VARCHAR AS token FROM {source}
),
{name}_buckets AS (
    SELECT {keys}, {md5_bucket_sql('token', num_buckets)} AS bucket, count(*)::DOUBLE AS cnt
    FROM {name}_tokens GROUP BY ALL
),
{name}_lists AS (
    SELECT {keys}, list(bucket ORDER BY bucket) AS indices, list(cnt ORDER BY bucket) AS "values"
    FROM {name}_buckets GROUP BY ALL
)"""


def md5_bucket_any_sql(text_sql: str, n_sql: str) -> str:
    """DuckDB expression: the same bucket with the bucket count as an SQL expression."""
    digest = f"md5({text_sql})"
    words = [f"('0x' || substr({digest}, {offset}, 8))::BIGINT" for offset in (1, 9, 17, 25)]
    r = f"({words[0]} % {n_sql})"
    for word in words[1:]:
        r = f"(({r} * {TWO_32} + {word}) % {n_sql})"
    return f"{r}::INTEGER"


def _impression_pairs() -> str:
    names = [f"i{k}" for k in range(1, 14)] + [f"c{k}" for k in range(1, 27)]
    items = ", ".join(f"{{'feature_id': {k}::INTEGER, 'value': coalesce({n}::VARCHAR, '')}}"
                      for k, n in enumerate(names))
    return f"[{items}]"


# One row per imp_id with its 39 pairs, long-form entries and the supplied vocab.
IMPRESSIONS_CTE = f"""
imps AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY imp_id) AS rn FROM impressions) WHERE rn = 1
),
obs AS (
    SELECT imp_id, label::DOUBLE AS label, event_time, {_impression_pairs()} AS feats FROM imps
),
entries AS (
    SELECT imp_id, label, event_time, p.feature_id AS feature_id, p.value AS value
    FROM (SELECT imp_id, label, event_time, unnest(feats) AS p FROM obs)
),
vocab_entries AS (SELECT DISTINCT feature_id, value, idx::INTEGER AS idx FROM vocab)
"""

# Dot product of every impression with every stored model.
STORED_DOTS_CTE = f"""
tokens AS (SELECT DISTINCT imp_id, value || feature_id::VARCHAR AS token FROM entries),
model_entries AS (
    SELECT m.model_id, e.imp_id, v.idx
    FROM entries e JOIN vocab_entries v USING (feature_id, value)
    CROSS JOIN (SELECT model_id FROM models WHERE encoding = 'one_hot') m
    UNION ALL
    SELECT m.model_id, t.imp_id, {md5_bucket_any_sql('t.token', 'm.num_features')} AS idx
    FROM tokens t CROSS JOIN (SELECT model_id, num_features FROM models WHERE encoding = 'hashed') m
),
model_dots AS (
    SELECT e.model_id, e.imp_id, sum(w.weight) AS dot
    FROM model_entries e LEFT JOIN model_weights w USING (model_id, idx)
    GROUP BY e.model_id, e.imp_id
),
stored_dots AS (
    SELECT m.model_id, o.imp_id, o.label, o.event_time, m.intercept,
           coalesce(d.dot, 0.0) AS dot
    FROM obs o CROSS JOIN models m
    LEFT JOIN model_dots d ON d.model_id = m.model_id AND d.imp_id = o.imp_id
)
"""
