"""The jobs around the trainer on a few made-up log lines, against a dense restatement."""

import datetime as dt
import math

import numpy as np
import pytest
from sparsefeat.plans import impression_jobs, log_line_jobs as jobs
from tests.test_logistic import brute_force

SHORT = {"iterations": 3, "step": 2.0}


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory):
    """A folder with 80 made-up lines, and what they hold as ``{line_no: (split, label, pairs)}``."""
    folder = str(tmp_path_factory.mktemp("log"))
    at = dt.datetime(2026, 9, 1)
    values = {k: (str(k % 5), f"c{k % 7}", f"d{k}" if k % 9 == 0 else "") for k in range(1, 81)}
    rows = [("a.tsv", k, "\t".join((str(int(k % 5 < 2)), *v)), at) for k, v in values.items()]
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string, received_at timestamp"
                          ).write.parquet(f"{folder}/log_lines.parquet")
    split = {r.line_no: r.split for r in jobs.random_split(spark, folder).collect()}
    return folder, {k: (split[k], float(k % 5 < 2), list(enumerate(v))) for k, v in values.items()}


def expected(lines, reg_type="l2"):
    """Dictionary, weights with the intercept last, and the click probability of each line."""
    pairs = sorted({p for split, _, feats in lines.values() if split == "train" for p in feats})
    known = {p: i for i, p in enumerate(pairs)}
    encoded = {k: [known[p] for p in feats if p in known] for k, (_, _, feats) in lines.items()}
    rows = [(lines[k][1], idx, [1.0] * len(idx)) for k, idx in encoded.items() if lines[k][0] == "train"]
    w = brute_force(rows, len(pairs), 3, 2.0, 1e-6, reg_type, 1e-3)
    return pairs, w, {k: 1 / (1 + math.exp(-(w[idx].sum() + w[-1]))) for k, idx in encoded.items()}


def loss(p, y):
    return -math.log(p if y else 1 - p)


@pytest.mark.parametrize("job, reg_type", [(jobs.train_logistic, "l2"), (jobs.train_logistic_l1, "l1"),
                                           (jobs.train_logistic_unregularized, None)])
def test_one_hot_models(spark, log, job, reg_type):
    folder, lines = log
    got = dict(job(spark, folder, **SHORT).collect())
    w = expected(lines, reg_type)[1]
    assert np.allclose([got[i] for i in [*range(len(w) - 1), -1]], w, atol=1e-10)


def test_predictions_and_their_totals(spark, log):
    folder, lines = log
    p = expected(lines)[2]
    got = {r.line_no: r for r in jobs.predict_proba(spark, folder, **SHORT).collect()}
    assert set(got) == set(lines) and all(abs(got[k].p - p[k]) < 1e-10 for k in p)
    for r in jobs.prediction_total(spark, folder, **SHORT).collect():
        own = [k for k in lines if lines[k][0] == r.split]
        assert (r.rows, r.positives) == (len(own), sum(lines[k][1] for k in own))
        assert abs(r.expected_positives - sum(p[k] for k in own)) < 1e-9


def test_lowest_weights_and_test_lines(spark, log):
    folder, lines = log
    pairs, w, p = expected(lines)
    low = sorted(jobs.lowest_weights(spark, folder, **SHORT).collect(), key=lambda r: r["rank"])
    assert np.allclose([r.weight for r in low], np.sort(w[:-1])[:5], atol=1e-10)
    assert all((r.feature_id, r.value) == pairs[r.idx] for r in low)
    got = jobs.test_split_evaluation(spark, folder, **SHORT).first()
    own = [k for k in lines if lines[k][0] == "test"]
    assert got.rows == len(own) > 0
    assert got.unseen == sum(pair not in pairs for k in own for pair in lines[k][2])
    assert abs(got.model_loss - np.mean([loss(p[k], lines[k][1]) for k in own])) < 1e-9


def test_hashed_model_and_report(spark, log):
    folder, lines = log
    vectors = {r.line_no: r for r in jobs.build_hashed_training_set(spark, folder).collect()}
    rows = [(r.label, r.indices, r["values"]) for r in vectors.values() if r.split == "train"]
    w = brute_force(rows, jobs.HASH_BUCKETS, 3, 2.0, 1e-6, "l2", 1e-3)
    got = dict(jobs.train_logistic_hashed(spark, folder, **SHORT).collect())
    assert np.allclose([got[i] for i in [*range(jobs.HASH_BUCKETS), -1]], w, atol=1e-10)
    for r in jobs.hashed_model_report(spark, folder, **SHORT).collect():
        own = [v for v in vectors.values() if v.split == r.split]
        losses = [loss(1 / (1 + math.exp(-(w[v.indices] @ v["values"] + w[-1]))), v.label) for v in own]
        assert r.rows == len(own) and abs(r.model_loss - np.mean(losses)) < 1e-9


def test_impressions_report_agrees_with_its_stored_model(spark, data_root, scratch):
    report = impression_jobs.impressions_model_report(spark, f"{data_root}/sf0.001", scratch, **SHORT).collect()
    w = dict(spark.read.parquet(f"{scratch}/model").select("idx", "weight").collect())
    vectors = spark.read.parquet(f"{scratch}/vectors").collect()
    assert {r.split for r in report} == {"train", "validation"}
    for r in report:
        own = [v for v in vectors if v.split == r.split]
        losses = [loss(1 / (1 + math.exp(-(sum(w[i] for i in v.indices) + w[-1]))), v.label) for v in own]
        assert r.rows == len(own) and abs(r.model_loss - np.mean(losses)) < 1e-9


@pytest.fixture()
def with_new_files(spark, log, tmp_path):
    """A folder with the made-up lines and two made-up files."""
    at = dt.datetime(2026, 9, 8)
    files = [(f"{name}.tsv", at, "\n".join(f"{int(k % 3 == 0)}\t{k % 4}\tc{k % 6}\t{name}{k % 11}" for k in range(40))) for name in "bc"]
    spark.createDataFrame(files, "file_name string, received_at timestamp, content string").write.parquet(f"{tmp_path}/log_files.parquet")
    spark.read.parquet(f"{log[0]}/log_lines.parquet").write.parquet(f"{tmp_path}/log_lines.parquet")
    return str(tmp_path)
