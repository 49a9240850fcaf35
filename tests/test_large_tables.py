"""Lookups and stored-model scores are the same whether or not a table may be broadcast."""

import math

import pyarrow as pa
import pytest

from sparsefeat.llm.common import salted_join
from sparsefeat.operators import block_lookup, onehot
from sparsefeat.operators.dictionary import Dictionary
from sparsefeat.operators.joins import lookup_join
from sparsefeat.plans.log_line_jobs import score_log_lines


@pytest.fixture()
def no_broadcast(spark):
    spark.conf.set("sparsefeat.broadcast.maxRows", "0")
    yield
    spark.conf.unset("sparsefeat.broadcast.maxRows")


def test_lookup_keeps_hot_unknown_and_null_keys(spark, no_broadcast):
    facts = spark.createDataFrame(
        [(i, 1, "hot") for i in range(40)] + [(40, 2, "cold"), (41, 3, "unknown"),
                                              (42, None, None), (43, 1, None)],
        "n int, feature_id int, value string")
    dim = spark.createDataFrame([(1, "hot", 7), (2, "cold", 8)], "feature_id int, value string, idx int")
    keys = ["feature_id", "value"]
    found = {r["n"]: r["idx"] for r in lookup_join(facts, dim, keys, 2).collect()}
    assert found == {**{i: 7 for i in range(40)}, 40: 8, 41: None, 42: None, 43: None}
    missing = lookup_join(facts, dim, keys, 2, "left_anti")
    assert sorted(r["n"] for r in missing.collect()) == [41, 42, 43]


def _scores(spark, folder):
    return {(r["model_id"], r["file_name"], r["line_no"]): r["p"]
            for r in score_log_lines(spark, folder).collect()}


def test_stored_model_scores_without_broadcasts(spark, data_root):
    folder = f"{data_root}/sf0.001"
    want = _scores(spark, folder)
    spark.conf.set("sparsefeat.broadcast.maxRows", "0")
    try:
        got = _scores(spark, folder)
    finally:
        spark.conf.unset("sparsefeat.broadcast.maxRows")
    assert want and got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], abs_tol=1e-12) for k in want)


def test_entries_of_a_wide_encoding_carry_only_their_row(spark, no_broadcast, monkeypatch):
    sent = []
    monkeypatch.setattr(onehot, "lookup_join", lambda facts, *rest: sent.append(facts.columns) or lookup_join(facts, *rest))
    obs = spark.createDataFrame([("a", 1.0, [(1, "x"), (2, "y"), (1, "z")]), ("b", 0.0, []), ("c", None, [(2, None)]), ("d", 1.0, None)],
                                "name string, label double, feats array<struct<feature_id:int,value:string>>")
    table = spark.createDataFrame([(2, "y", 0), (1, "x", 1)], "feature_id int, value string, idx int")
    found = onehot.one_hot(obs, Dictionary(table, 2), ["name"]).orderBy("name").collect()
    assert [(r.name, r.label, r.indices) for r in found] == [("a", 1.0, [0, 1]), ("b", 0.0, []), ("c", None, []), ("d", 1.0, [])]
    assert sent == [["_row", "feature_id", "value"]]


def test_repeated_lookup_rows_are_not_broadcast(spark):
    rows = spark.range(100).withColumnRenamed("id", "n").selectExpr("n", "n % 3 AS k")
    joined = salted_join(rows, spark.createDataFrame([(0, "a"), (1, "b")], "k long, v string"), ["k"], "n")
    assert joined.filter("v IS NOT NULL").count() == 67
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()


def test_a_block_looks_up_each_distinct_pair_once(spark, no_broadcast, monkeypatch):
    sent = []
    monkeypatch.setattr(onehot, "lookup_join", lambda facts, *rest: sent.append(facts.count()) or lookup_join(facts, *rest))
    obs = spark.range(0, 100, 1, 1).selectExpr("id", "array(named_struct('feature_id', 1, 'value', 'x'), "
                                               "named_struct('feature_id', 2, 'value', string(id % 2))) AS feats")
    table = spark.createDataFrame([(1, "x", 0), (2, "1", 1)], "feature_id int, value string, idx int")
    found = onehot.one_hot(obs, Dictionary(table, 2), ["id"], ()).collect()
    assert {r.id: r.indices for r in found} == {i: [0, 1] if i % 2 else [0] for i in range(100)}
    assert sent == [3]


def test_blocks_hold_all_rows_in_order(monkeypatch):
    monkeypatch.setattr(block_lookup, "ELEMENTS_PER_BLOCK", 10)
    lists = [[1] * n for n in (3, 0, 9, 25, 1, 4, 4, 2)] + [None]
    batches = pa.table({"n": range(9), "x": pa.array(lists)}).to_batches(max_chunksize=4)
    cut = list(block_lookup._cut(iter(batches), "x"))
    assert [n for batch in cut for n in batch.column("n").to_pylist()] == list(range(9))
    assert all(len(batch.column("x").flatten()) < 10 + max(map(len, batch.column("x").drop_null().to_pylist())) for batch in cut)
    assert len(cut) > 2


def test_rows_of_a_block_travel_as_one(spark):
    rows = spark.range(0, 100, 1, 1).selectExpr("id", "array(id % 3, NULL) AS x")
    blocks = block_lookup._blocks(rows, "x").collect()
    assert [sorted(b["_elements"]) for b in blocks] == [[0, 1, 2]]
