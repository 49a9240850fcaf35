"""Lookups inside tasks against the joins that serve larger tables."""

import numpy as np
import pyarrow as pa
import pytest

from sparsefeat.operators import local_tables
from sparsefeat.operators.dictionary import Dictionary
from sparsefeat.operators.onehot import one_hot
from sparsefeat.operators.scoring import dot_with_weights, stored_model_dots

PAIRS = [[(0, "a"), (1, "1:a"), (1, "x")], [(1, "x"), (0, "a"), (1, "x")], [(11, ""), (1, "1:"), (0, "A")], [], None]


@pytest.fixture()
def observations(spark):
    return spark.createDataFrame(list(enumerate(PAIRS)), "row long, feats array<struct<feature_id: int, value: string>>")


@pytest.fixture()
def dictionary(spark):
    known = [(0, "a", 3), (1, "x", 0), (11, "", 1), (1, "1:a", 2)]
    return Dictionary(spark.createDataFrame(known, "feature_id int, value string, idx int"), 4)


def both_ways(spark, build):
    found = []
    for limit in ("1000", "0"):
        spark.conf.set("sparsefeat.broadcast.maxRows", limit)
        try:
            df = build()
            found.append(sorted(map(tuple, df.collect())))
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert ("Exchange" in plan) == (limit == "0")
        finally:
            spark.conf.unset("sparsefeat.broadcast.maxRows")
    return found


def test_one_hot(spark, observations, dictionary):
    local, joined = both_ways(spark, lambda: one_hot(observations, dictionary, ["row"], ()).select("row", "indices"))
    assert local == joined == [(0, [0, 2, 3]), (1, [0, 3]), (2, [1]), (3, []), (4, [])]


def test_dot_with_weights(spark):
    vectors = spark.createDataFrame([(0, [0, 5], [2.0, 3.0]), (1, [7], [1.0]), (2, [], [])],
                                    "row long, indices array<int>, values array<double>")
    weights = spark.createDataFrame([(5, 0.5), (0, 10.0)], "idx int, weight double")
    local, joined = both_ways(spark, lambda: dot_with_weights(vectors, weights, 2, ["row"]))
    assert local == joined == [(0, 21.5), (1, 0.0), (2, 0.0)]


def test_stored_models(spark, observations, dictionary):
    models = spark.createDataFrame([(1, "one_hot", 4, 0.5), (2, "hashed", 7, -1.0), (3, "hashed", 16, 0.0)],
                                   "model_id long, encoding string, num_features int, intercept double")
    weights = spark.createDataFrame([(m, i, float(m * 10 + i)) for m, n in ((1, 4), (2, 7), (3, 9)) for i in range(n)],
                                    "model_id long, idx int, weight double")
    observations = observations.filter("row NOT IN (1, 4)")  # pairs are distinct and never missing here
    local, joined = both_ways(spark, lambda: stored_model_dots(observations, ["row"], (), dictionary, models, weights,
                                                               models.collect(), 20))
    assert local == joined and len(local) == 9


@pytest.mark.parametrize("equal", [False, True])
def test_pairs_are_told_apart_even_if_their_hashes_are_equal(monkeypatch, equal):
    if equal:
        monkeypatch.setattr(local_tables, "_hashes", lambda names: np.zeros(len(names), np.uint64))
    table = local_tables.PairTable(pa.array(["1:a", "1:b", "2:", "2:é"]), np.array([3, 0, 2, 1]))
    assert table.of(pa.array(["2:é", "x", None, "1:a", "2:", "1:a", "1:b", ""])).tolist() == [1, -1, -1, 3, 2, 3, 0, -1]
    assert local_tables.PairTable(pa.array([], pa.string()), np.array([], np.int64)).of(pa.array(["a"])).tolist() == [-1]
