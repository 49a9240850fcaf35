"""The gradient-descent trainer against literal values, a NumPy brute force and MLlib."""

import math

import numpy as np
import pyarrow as pa
import pytest

from sparsefeat.operators import logistic
from sparsefeat.operators.logistic import LogisticModel, TrainingDataError, _agreed, train_logistic

SCHEMA = "label double, indices array<int>, values array<double>"
F5 = [(1.0, [2, 3], [1.0, 1.0]), (0.0, [1, 4, 5], [1.0] * 3), (1.0, [0, 3, 6], [1.0] * 3)]


def dense(model):
    """The weights of a small model as one array."""
    out = np.zeros(model.size)
    for idx, weight in model.weights.collect():
        out[idx] = weight
    return out


def brute_force(rows, size, iterations, step, reg, reg_type, tol):
    """Dense NumPy restatement of the training rule, for comparison."""
    x = np.zeros((len(rows), size + 1))
    y = np.array([r[0] for r in rows])
    for k, (_, idx, val) in enumerate(rows):
        x[k, idx] += val
        x[k, size] = 1.0
    w = np.zeros(size + 1)
    w[size] = 1.0
    for t in range(1, iterations + 1):
        g = ((1 / (1 + np.exp(-(x @ w))) - y)[:, None] * x).mean(axis=0)
        eta = step / math.sqrt(t)
        if reg_type == "l2":
            new = w * (1 - eta * reg) - eta * g
        elif reg_type == "l1":
            v = w - eta * g
            new = np.sign(v) * np.maximum(np.abs(v) - eta * reg, 0)
        else:
            new = w - eta * g
        done = t > 1 and np.linalg.norm(new - w) < tol * max(np.linalg.norm(new), 1)
        w = new
        if done:
            break
    return w


def test_one_iteration_matches_published_check(spark):
    m = train_logistic(spark.createDataFrame(F5, SCHEMA), 7, iterations=1)
    assert math.isclose(m.intercept, 0.356070880, rel_tol=1e-8)
    weights = dense(m)
    assert math.isclose(weights[3], 1.792942809, rel_tol=1e-8)
    assert math.isclose(weights[0], 0.896471405, rel_tol=1e-8)


def test_fifty_iterations_match_mllib_values(spark):
    m = train_logistic(spark.createDataFrame(F5, SCHEMA), 7)
    want = [1.135586101, -2.493865466, 1.453247897, 2.588833998, -2.493865466, -2.493865466,
            1.135586101]
    assert np.allclose(dense(m), want, rtol=1e-7)
    assert math.isclose(m.intercept, 1.094841015, rel_tol=1e-7)


@pytest.mark.parametrize("reg_type", ["l2", "l1", None])
def test_matches_brute_force_on_random_sparse_rows(spark, reg_type):
    rng = np.random.default_rng(7)
    size, rows = 60, []
    for _ in range(400):
        idx = sorted(rng.choice(size, size=rng.integers(0, 8), replace=False).tolist())
        rows.append((float(rng.integers(0, 2)), idx, rng.uniform(0.5, 2.0, len(idx)).round(3).tolist()))
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    m = train_logistic(df, size, iterations=30, step=2.0, reg_param=0.01, reg_type=reg_type)
    want = brute_force(rows, size, 30, 2.0, 0.01, reg_type, 1e-3)
    assert np.allclose(dense(m), want[:size], atol=1e-10)
    assert math.isclose(m.intercept, want[size], abs_tol=1e-10)


def test_matches_mllib_sgd(spark):
    from pyspark.mllib.classification import LogisticRegressionWithSGD
    from pyspark.mllib.linalg import SparseVector
    from pyspark.mllib.regression import LabeledPoint

    rng = np.random.default_rng(3)
    size, rows = 40, []
    for _ in range(300):
        idx = sorted(rng.choice(size, size=5, replace=False).tolist())
        rows.append((float(rng.integers(0, 2)), idx, [1.0] * 5))
    points = spark.sparkContext.parallelize(
        [LabeledPoint(y, SparseVector(size, i, v)) for y, i, v in rows], 3)
    ref = LogisticRegressionWithSGD.train(points, iterations=20, step=10.0, regParam=1e-6,
                                          regType="l2", intercept=True)
    m = train_logistic(spark.createDataFrame(rows, SCHEMA), size, iterations=20)
    assert np.allclose(dense(m), ref.weights.toArray(), atol=1e-9)
    assert math.isclose(m.intercept, ref.intercept, abs_tol=1e-9)


def test_rejects_bad_labels_and_empty_input(spark):
    with pytest.raises(TrainingDataError):
        train_logistic(spark.createDataFrame([(2.0, [0], [1.0])], SCHEMA), 3)
    with pytest.raises(TrainingDataError):
        train_logistic(spark.createDataFrame([], SCHEMA), 3)
    with pytest.raises(TrainingDataError):
        train_logistic(spark.createDataFrame([(1.0, [5], [1.0])], SCHEMA), 3)


def test_model_table_round_trip(spark, scratch):
    m = train_logistic(spark.createDataFrame(F5, SCHEMA), 7, iterations=3)
    table = m.write(spark, f"{scratch}/model")
    back = LogisticModel.from_table(table)
    assert np.allclose(dense(back), dense(m)) and back.intercept == m.intercept
    assert table.filter("idx = -1").count() == 1 and table.count() == 8


def test_many_blocks_and_a_very_wide_model(spark, monkeypatch):
    monkeypatch.setattr("sparsefeat.operators.logistic.ENTRIES_PER_BLOCK", 3)
    wide = 2_000_000_000
    far = [(y, [i * 300_000_000 for i in idx], val) for y, idx, val in F5]
    m = train_logistic(spark.createDataFrame(far * 4 + [(0.0, [], [])], SCHEMA), wide, iterations=5)
    want = brute_force(F5 * 4 + [(0.0, [], [])], 7, 5, 10.0, 1e-6, "l2", 1e-3)
    got = dict(m.weights.collect())
    assert np.allclose([got[i * 300_000_000] for i in range(7)], want[:7], atol=1e-10)
    assert math.isclose(m.intercept, want[7], abs_tol=1e-10)


@pytest.fixture()
def no_broadcast(spark):
    """A session in which every dictionary and model counts as too large for one task."""
    spark.conf.set("sparsefeat.broadcast.maxRows", "0")
    yield
    spark.conf.unset("sparsefeat.broadcast.maxRows")


def made_up_rows(n, size):
    rng = np.random.default_rng(11)
    return [(float(rng.integers(0, 2)), sorted(rng.choice(size, 5, replace=False).tolist()), [1.0] * 5) for _ in range(n)]


def test_both_forms_give_the_same_weights(spark, monkeypatch, request):
    monkeypatch.setattr("sparsefeat.operators.logistic.ENTRIES_PER_BLOCK", 40)
    monkeypatch.setattr("sparsefeat.operators.logistic.DRIVER_VALUES", 50)
    monkeypatch.setattr("sparsefeat.operators.logistic.SLICE", 16)
    monkeypatch.setattr("sparsefeat.operators.logistic.FAN_IN", 2)
    df = spark.createDataFrame(made_up_rows(200, 40), SCHEMA)
    array = train_logistic(df, 40, iterations=6, reg_type="l1", reg_param=1e-3)
    request.getfixturevalue("no_broadcast")
    table = train_logistic(df, 40, iterations=6, reg_type="l1", reg_param=1e-3)
    assert np.allclose(dense(array), dense(table), atol=1e-10)
    assert math.isclose(array.intercept, table.intercept, abs_tol=1e-10)


@pytest.mark.parametrize("wide", [False, True])
def test_training_goes_on_from_a_saved_model(spark, scratch, request, wide):
    if wide:
        request.getfixturevalue("no_broadcast")
    df = spark.createDataFrame(made_up_rows(100, 12), SCHEMA)
    whole = train_logistic(df, 14, iterations=7, tol=0.0)
    half = train_logistic(df, 12, iterations=4, tol=0.0)
    saved = LogisticModel.from_table(half.write(spark, f"{scratch}/half"))
    rest = train_logistic(df, 14, iterations=3, tol=0.0, start=saved)
    assert rest.iterations == 7 and rest.size == 14
    assert np.allclose(dense(rest), dense(whole), atol=1e-12)
    assert math.isclose(rest.intercept, whole.intercept, abs_tol=1e-12)


def test_only_indices_of_several_parts_are_exchanged():
    asked = [(0, (1, np.array([2, 3, 9]))), (0, (0, np.array([1, 2]))), (0, (2, np.array([3])))]
    found = {(kind, part): [x.tolist() for x in rest] for _, (kind, part, *rest) in _agreed(iter(asked))}
    assert [found["places", part] for part in range(3)] == [[[0]], [[0, 1]], [[1]]]
    assert found["reply", 0] == [[False, True], [True, True]]
    assert found["reply", 1] == [[True, True, False], [False, True, True]]
    assert found["reply", 2] == [[True], [False]]


def test_no_more_partial_sums_than_tasks_that_run_at_once(spark, monkeypatch):
    merged, seen = logistic._merged, []
    monkeypatch.setattr(logistic, "ENTRIES_PER_BLOCK", 5)
    monkeypatch.setattr(logistic, "_merged", lambda partials, parts, width: seen.append(parts) or merged(partials, parts, width))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "100")
    try:
        train_logistic(spark.createDataFrame(made_up_rows(100, 12), SCHEMA), 12, iterations=1)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(seen) == 1 and seen[0] <= spark.sparkContext.defaultParallelism


def test_a_wide_model_is_never_one_array(spark, monkeypatch):
    monkeypatch.setattr(logistic, "_train_array", None)
    far = [(y, [i * 50_000 for i in idx], val) for y, idx, val in F5]
    m = train_logistic(spark.createDataFrame(far, SCHEMA), 300_001, iterations=1)
    assert math.isclose(m.intercept, 0.356070880, rel_tol=1e-8)


def test_values_take_the_fewest_bytes_that_hold_them():
    rows = [(1.0, [0, 2], [1.0, 3.0]), (0.0, [], []), (1.0, [1], [2.0])]
    for scale in (1.0, 0.5, -1.0, 200.0):
        scaled = [(y, idx, [v * scale for v in vals]) for y, idx, vals in rows]
        columns = [pa.array([r[0] for r in scaled]), pa.array([r[1] for r in scaled], pa.list_(pa.int32())),
                   pa.array([r[2] for r in scaled], pa.list_(pa.float64()))]
        block, = next(logistic._pack(iter([pa.RecordBatch.from_arrays(columns, ["y", "idx", "vals"])]))).to_pylist()
        assert len(block["vals"]) == (3 if scale == 1.0 else 24)
        g = logistic._gradient(*(block[name] for name in logistic.PACKED), np.zeros(4))
        assert g.tolist() == [-0.5, -0.5 * scale, -1.0 * scale, -1.5 * scale]
