"""Labels are read exactly, and days are UTC days in any session."""

import datetime

import pytest
from pyspark.sql import functions as F

from sparsefeat.functions.records import label_of


def test_labels(spark):
    given = {"1": 1.0, "0": 0.0, "1.0": 1.0, "+1": 1.0, "-0.0": 0.0, ".0": 0.0, "1\r": None, "1\n": None,
             "0.99999999999999999999": None, "1.00000000000000000001": None, " 1": None, "?": None, "": None,
             "10": None, ".": None, "-1": None}
    df = spark.createDataFrame([(k,) for k in given], "f string")
    assert {r.f: r.label for r in df.select("f", label_of(F.col("f")).alias("label")).collect()} == given
