"""Column expressions: hash buckets, splits, parsing and losses on literal cases."""

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from sparsefeat.functions.hashing import bucket, token
from sparsefeat.functions.loss import clamped_sigmoid, log_loss
from sparsefeat.functions.records import fields, label_of, pairs_of, to_record
from sparsefeat.operators.splits import split_bounds, split_column

TOKEN_BUCKETS = [  # token, mod 4, mod 100, mod 32768
    ("mouse0", 3, 31, 26755), ("black1", 2, 14, 31698), ("cat0", 0, 40, 4172),
    ("tabby1", 0, 16, 7164), ("mouse2", 2, 62, 18270), ("bear0", 0, 72, 7712),
    ("salmon2", 1, 5, 18761), ("0", 2, 50, 25818), ("112", 1, 73, 4533), ("é3", 2, 10, 20966),
]


def test_md5_buckets_match_listed_values(spark):
    df = spark.createDataFrame([(t,) for t, *_ in TOKEN_BUCKETS], "t string")
    got = {r.t: (r.b4, r.b100, r.b32768) for r in df.select(
        "t", bucket(F.col("t"), 4).alias("b4"), bucket(F.col("t"), 100).alias("b100"),
        bucket(F.col("t"), 32768).alias("b32768")).collect()}
    for t, b4, b100, b32768 in TOKEN_BUCKETS:
        assert got[t] == (b4, b100, b32768)


@pytest.mark.parametrize("n", [1, 3, 100, 1000003, 2**31 - 1])
def test_md5_bucket_fold_equals_big_integer_modulo(spark, n):
    words = ["", "a", "zz9", "é3", "x" * 600, "112", "mouse0"]
    df = spark.createDataFrame([(w,) for w in words], "t string")
    got = {r.t: r.b for r in df.select("t", bucket(F.col("t"), n).alias("b")).collect()}
    for w in words:
        assert got[w] == int(hashlib.md5(w.encode()).hexdigest(), 16) % n


def test_tokens_join_value_and_id_without_separator(spark):
    df = spark.createDataFrame([(2, "11"), (12, "1"), (0, "")], "f int, v string")
    assert [r.t for r in df.select(token(F.col("f"), F.col("v")).alias("t")).collect()] == [
        "112", "112", "0"]


def test_split_bounds_are_exact_decimal_cuts():
    assert split_bounds([0.8, 0.1, 0.1]) == [0.8, 0.9, 1.0]
    assert split_bounds([2, 1, 1]) == [0.5, 0.75, 1.0]
    with pytest.raises(ValueError):
        split_bounds([0, 0])


def test_split_depends_only_on_key(spark):
    keys = [f"f{i % 7}:{i}" for i in range(2000)]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    one = {r.k: r.s for r in df.select("k", split_column(F.col("k")).alias("s")).collect()}
    many = {r.k: r.s for r in df.repartition(13).select(
        "k", split_column(F.col("k")).alias("s")).collect()}
    assert one == many
    for k in keys[:200]:
        u = int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) / 2**32
        want = "train" if u < 0.8 else "validation" if u < 0.9 else "test"
        assert one[k] == want
    share = sum(v == "train" for v in one.values()) / len(one)
    assert 0.75 < share < 0.85


def _parse(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    f = fields(to_record(F.col("line")))
    return df.select(label_of(F.element_at(f, 1)).alias("label"),
                     pairs_of(f).alias("feats")).collect()


def test_parsing_edge_cases(spark):
    rows = _parse(spark, ["1,,a,,", "1\t\ta\t\t", "1", "x,a", "1.0,b\r", "?,c", "", "0\tq,r"])
    as_pairs = [[(p.feature_id, p.value) for p in r.feats] for r in rows]
    assert rows[0].label == 1.0 and as_pairs[0] == [(0, ""), (1, "a"), (2, ""), (3, "")]
    assert as_pairs[1] == as_pairs[0]
    assert rows[2].label == 1.0 and as_pairs[2] == []
    assert rows[3].label is None
    assert rows[4].label == 1.0 and as_pairs[4] == [(0, "b")]
    assert rows[5].label is None and rows[6].label is None and as_pairs[6] == []
    # A comma inside a tab-separated field splits that field.
    assert as_pairs[7] == [(0, "q"), (1, "r")]


LOSSES = [(0.5, 1, 0.69314718056), (0.01, 0, 0.0100503358535), (0.01, 1, 4.60517018599),
          (0.0, 1, 25.3284360229), (1.0, 1, 1.00000008275e-11), (1.0, 0, 25.3284359402),
          (1e-15, 1, 34.5387763949), (0.5, 2, 0.0)]


def test_log_loss_cases(spark):
    df = spark.createDataFrame([(float(p), float(y), w) for p, y, w in LOSSES],
                               "p double, y double, want double")
    for r in df.select("want", log_loss(F.col("p"), F.col("y")).alias("got")).collect():
        assert math.isclose(r.got, r.want, rel_tol=1e-5) or r.got == r.want == 0.0


def test_log_loss_rejects_probability_outside_unit_interval(spark):
    df = spark.createDataFrame([(-0.1, 1.0)], "p double, y double")
    with pytest.raises(Exception, match="probability outside"):
        df.select(log_loss(F.col("p"), F.col("y"))).collect()


def test_margin_clamp(spark):
    df = spark.createDataFrame([(25.0,), (-25.0,), (None,), (0.0,)], "m double")
    got = [r.p for r in df.select(clamped_sigmoid(F.col("m")).alias("p")).collect()]
    assert math.isclose(got[0], 0.9999999979388463, rel_tol=1e-15)
    assert math.isclose(got[1], 2.0611536181902037e-09, rel_tol=1e-12)
    assert got[2] is None and got[3] == 0.5
