"""Properties of the encoders over many generated rows."""

import hashlib
import random

from sparsefeat.operators.hashing import hash_features

SCHEMA = "row_id bigint, feats array<struct<feature_id:int, value:string>>"


def _rows(seed: int, n: int):
    rnd = random.Random(seed)
    alphabet = ["", "a", "b", "1", "11", "é", "é", "X", " a"]
    rows = []
    for i in range(n):
        pairs = {(rnd.randrange(0, 15), rnd.choice(alphabet) + rnd.choice(alphabet))
                 for _ in range(rnd.randrange(0, 25))}
        rows.append((i, sorted(pairs)))
    return rows


def test_hashed_vectors_are_canonical_and_count_distinct_tokens(spark):
    rows = _rows(11, 300)
    for n in (7, 128):
        got = {r.row_id: r for r in hash_features(
            spark.createDataFrame(rows, SCHEMA), n, ["row_id"], ()).collect()}
        for row_id, pairs in rows:
            tokens = {v + str(f) for f, v in pairs}
            want = {}
            for t in tokens:
                b = int(hashlib.md5(t.encode()).hexdigest(), 16) % n
                want[b] = want.get(b, 0.0) + 1.0
            r = got[row_id]
            assert r.indices == sorted(want) and r.values == [want[b] for b in sorted(want)]
            assert all(0 <= b < n for b in r.indices)
            assert sum(r.values) == len(tokens)


def test_pair_order_never_changes_a_vector(spark):
    rows = _rows(5, 100)
    shuffled = [(i, list(reversed(p))) for i, p in rows]
    a = sorted(tuple(r) for r in hash_features(
        spark.createDataFrame(rows, SCHEMA), 64, ["row_id"], ()).collect())
    b = sorted(tuple(r) for r in hash_features(
        spark.createDataFrame(shuffled, SCHEMA).repartition(7), 64, ["row_id"], ()).collect())
    assert a == b
