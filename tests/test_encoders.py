"""Dictionaries, one-hot and hashed encoders, vectors and row numbering on literal rows."""

import pytest
from pyspark.sql import functions as F

from sparsefeat.functions.vectors import dense_dense_dot, dense_dot
from sparsefeat.operators.dictionary import (Dictionary, InvalidDictionaryError,
                                             checked_dictionary, dictionary_stats,
                                             distinct_features, fit_dictionary)
from sparsefeat.operators.hashing import bucket_comparison, hash_features
from sparsefeat.operators.indexing import with_row_index
from sparsefeat.operators.onehot import UnknownPairError, one_hot, one_hot_strict
from sparsefeat.operators.scoring import dot_with_weights
from sparsefeat.sources.feature_rows import feature_row_observations

OBS = [(0, [(0, "mouse"), (1, "black")]),
       (1, [(0, "cat"), (1, "tabby"), (2, "mouse")]),
       (2, [(0, "bear"), (1, "black"), (2, "salmon")])]
SCHEMA = "row_id bigint, feats array<struct<feature_id:int, value:string>>"
HAND_DICTIONARY = [(0, "bear", 0), (0, "cat", 1), (0, "mouse", 2), (1, "black", 3),
                   (1, "tabby", 4), (2, "mouse", 5), (2, "salmon", 6)]


@pytest.fixture(scope="module")
def obs(spark):
    return spark.createDataFrame(OBS, SCHEMA).withColumn("label", F.lit(1.0))


def test_fitted_dictionary_reproduces_hand_written_one(obs):
    fitted = fit_dictionary(distinct_features(obs, ["row_id"]))
    assert sorted(tuple(r) for r in fitted.collect()) == HAND_DICTIONARY


def test_row_index_is_gapless_at_any_partitioning(spark):
    df = spark.range(0, 5000).select(
        F.concat(F.lit("f"), (F.col("id") % 17).cast("string")).alias("file_name"),
        (F.col("id") * 7 % 5003).alias("line_no")).repartition(11)
    for parts in (None, 1, 3, 8):
        got = with_row_index(df, ["file_name", "line_no"], "i", parts).collect()
        ordered = sorted(got, key=lambda r: (r.file_name.encode(), r.line_no))
        assert [r.i for r in ordered] == list(range(5000))


def test_one_hot_vectors_and_order_invariance(spark, obs):
    dictionary = checked_dictionary(spark.createDataFrame(
        HAND_DICTIONARY, "feature_id int, value string, idx int"))
    assert dictionary.size == 7
    got = {r.row_id: (r.size, r.indices, r.values)
           for r in one_hot(obs, dictionary, ["row_id"]).collect()}
    assert got == {0: (7, [2, 3], [1.0, 1.0]), 1: (7, [1, 4, 5], [1.0] * 3),
                   2: (7, [0, 3, 6], [1.0] * 3)}
    reversed_row = spark.createDataFrame([(9, [(1, "black"), (0, "mouse")])], SCHEMA)
    assert one_hot(reversed_row, dictionary, ["row_id"], ()).first().indices == [2, 3]


def test_unknown_pairs_dropped_or_rejected(spark):
    dictionary = checked_dictionary(spark.createDataFrame(
        HAND_DICTIONARY, "feature_id int, value string, idx int"))
    rows = spark.createDataFrame([(0, [(0, "dog"), (1, "black")]), (1, [(0, "dog")]),
                                  (2, [])], SCHEMA)
    got = {r.row_id: r.indices for r in one_hot(rows, dictionary, ["row_id"], ()).collect()}
    assert got == {0: [3], 1: [], 2: []}
    with pytest.raises(UnknownPairError, match="dog"):
        one_hot_strict(rows, dictionary, ["row_id"], ())


def test_invalid_dictionary_is_rejected(spark):
    bad = spark.createDataFrame([(0, "a", 0), (0, "b", 0), (0, "a", 0)],
                                "feature_id int, value string, idx int")
    stats = dictionary_stats(bad).first()
    assert (stats.rows, stats.entries, stats.pairs, stats.indices, stats.valid) == (3, 2, 2, 1, False)
    with pytest.raises(InvalidDictionaryError):
        checked_dictionary(bad)


def test_hashed_vectors_count_distinct_tokens(spark, obs):
    got4 = {r.row_id: dict(zip(r.indices, r.values))
            for r in hash_features(obs, 4, ["row_id"], ()).collect()}
    assert got4 == {0: {2: 1.0, 3: 1.0}, 1: {0: 2.0, 2: 1.0}, 2: {0: 1.0, 1: 1.0, 2: 1.0}}
    got100 = {r.row_id: dict(zip(r.indices, r.values))
              for r in hash_features(obs, 100, ["row_id"], ()).collect()}
    assert got100[2] == {5: 1.0, 14: 1.0, 72: 1.0}
    twins = spark.createDataFrame([(7, [(2, "11"), (12, "1")])], SCHEMA)
    one = hash_features(twins, 100, ["row_id"], ()).first()
    assert (one.indices, one.values) == ([73], [1.0])


def test_bucket_comparison_example(obs):
    got = {(r.row_id, r.num_buckets, r.bucket): r["count"]
           for r in bucket_comparison(obs, [4, 100], ["row_id"]).collect()}
    assert got[(0, 4, 3)] == got[(0, 4, 2)] == got[(0, 100, 31)] == got[(0, 100, 14)] == 1.0
    assert got[(1, 4, 0)] == 2.0


def test_feature_rows_cleaning(spark):
    # Made-up ragged rows: repeats, NULL value, NULL id, accents in both Unicode forms.
    rows = spark.createDataFrame(
        [(1, 1.0, [(3, "x"), (3, "x"), (3, None), (None, "y"), (2, "é"), (2, "é")]),
         (2, None, None), (3, 0.0, [])],
        "row_id bigint, label double, feats array<struct<feature_id:int, value:string>>")
    got = {r.row_id: sorted((p.feature_id, p.value) for p in r.feats)
           for r in feature_row_observations(rows).collect()}
    assert got[1] == [(2, "é"), (2, "é"), (3, ""), (3, "x")]
    assert got[2] == [] and got[3] == []


def test_sparse_and_dense_dot_agree(spark):
    w = [0.4, 3.1, -1.4, -0.5]
    df = spark.createDataFrame(
        [(0, [0.0, 3.0, 0.0, 4.0], [1, 3], [3.0, 4.0]), (1, [0.0, 0.0, 0.0, 1.0], [3], [1.0])],
        "row_id bigint, dense array<double>, indices array<int>, values array<double>")
    wcol = F.array(*[F.lit(x) for x in w])
    rows = df.select("row_id", dense_dense_dot(F.col("dense"), wcol).alias("d"),
                     dense_dot(F.col("indices"), F.col("values"), wcol).alias("s")).collect()
    for r, want in zip(rows, [7.3, -0.5]):
        assert abs(r.d - want) < 1e-12 and abs(r.s - want) < 1e-12
    weights = spark.createDataFrame(list(enumerate(w)), "idx int, weight double")
    table = {r.row_id: r.dot for r in dot_with_weights(df, weights, 4, ["row_id"]).collect()}
    assert abs(table[0] - 7.3) < 1e-12 and abs(table[1] + 0.5) < 1e-12


def test_large_dictionary_join_splits_hot_keys(spark):
    spark.conf.set("sparsefeat.broadcast.maxRows", "0")
    try:
        dictionary = checked_dictionary(spark.createDataFrame(
            HAND_DICTIONARY, "feature_id int, value string, idx int"))
        hot = [(i, [(1, "black"), (0, "cat" if i % 2 else "bear")]) for i in range(400)]
        rows = spark.createDataFrame(hot + [(999, [(2, "salmon")])], SCHEMA)
        got = {r.row_id: r.indices for r in one_hot(rows, dictionary, ["row_id"], ()).collect()}
        assert got[0] == [0, 3] and got[1] == [1, 3] and got[999] == [6]
        assert len(got) == 401
    finally:
        spark.conf.unset("sparsefeat.broadcast.maxRows")


def test_hashing_plan_has_no_shuffle_or_python(spark, obs):
    plan = hash_features(obs, 32768, ["row_id"])._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_strict_encoding_succeeds_when_every_pair_is_known(spark, obs):
    dictionary = checked_dictionary(spark.createDataFrame(
        HAND_DICTIONARY, "feature_id int, value string, idx int"))
    strict = sorted(tuple(r) for r in one_hot_strict(obs, dictionary, ["row_id"]).collect())
    plain = sorted(tuple(r) for r in one_hot(obs, dictionary, ["row_id"]).collect())
    assert strict == plain and len(strict) == 3


def test_invalid_stored_models_are_refused(spark):
    from sparsefeat.operators.scoring import InvalidModelError, model_check, require_valid_models

    models = spark.createDataFrame(
        [(1, "one_hot", 7, 0.5), (2, "hashed", 4, -0.1), (3, "one_hot", 9, 0.0)],
        "model_id bigint, encoding string, num_features int, intercept double")
    weights = spark.createDataFrame(
        [(1, 0, 0.1), (1, 6, -0.2), (2, 3, 1.0), (2, 4, 2.0), (3, 1, 0.0)],
        "model_id bigint, idx int, weight double")
    got = {r.model_id: r for r in model_check(models, weights, 7).collect()}
    assert got[1].valid and got[1].nonzero == 2 and abs(got[1].max_abs_weight - 0.2) < 1e-12
    assert got[2].out_of_range == 1 and not got[2].valid
    assert not got[3].size_ok and not got[3].valid and got[3].nonzero == 0
    with pytest.raises(InvalidModelError):
        require_valid_models(models, weights, 7)
    assert len(require_valid_models(models.filter("model_id = 1"), weights, 7)) == 1
