"""Dictionaries that grow without renumbering, and vectors built from other forms."""

import datetime

from pyspark.sql import functions as F

from sparsefeat.functions.vectors import from_dense, from_lists, from_map
from sparsefeat.operators.dictionary import Dictionary, extend_dictionary
from sparsefeat.plans.observation_jobs import vectors_from_dense

MONDAY, TUESDAY = datetime.date(2026, 9, 7), datetime.date(2026, 9, 8)


def test_days_in_one_run_or_one_by_one(spark):
    saved = Dictionary(spark.createDataFrame([(0, "b", 0), (1, "", 1)], "feature_id int, value string, idx int"), 2)
    arrived = spark.createDataFrame([(0, "a", TUESDAY), (1, "z", MONDAY), (0, "b", MONDAY), (1, "z", TUESDAY),
                                     (0, "é", TUESDAY), (0, "B", TUESDAY)], "feature_id int, value string, day date")
    expected = [(0, "b", 0, None), (1, "", 1, None), (1, "z", 2, MONDAY), (0, "B", 3, TUESDAY), (0, "a", 4, TUESDAY),
                (0, "é", 5, TUESDAY)]
    whole = extend_dictionary(saved, arrived)
    assert [tuple(r) for r in whole.orderBy("idx").collect()] == expected
    first = Dictionary(extend_dictionary(saved, arrived.filter(F.col("day") == MONDAY)), 3)
    both = Dictionary(extend_dictionary(first, arrived.filter(F.col("day") == TUESDAY)), 6)
    assert [tuple(r) for r in both.table.orderBy("idx").collect()] == expected
    assert extend_dictionary(both, arrived).count() == 6


def test_all_forms_give_the_same_vector(spark):
    given = spark.sql("""SELECT array(0D, 3D, -0D, 4D, NULL) AS dense, map(3, 4D, 1, 3D, 0, 0D) AS by_index,
                         array(3, 0, 1) AS indices, array(4D, 0D, 3D) AS values""")
    size = F.lit(5)
    for columns in (from_dense(F.col("dense")), from_map(size, F.col("by_index")),
                    from_lists(size, F.col("indices"), F.col("values"))):
        assert tuple(given.select(*columns).first()) == (5, [1, 3], [3.0, 4.0])
    missing = spark.sql("SELECT CAST(NULL AS array<float>) AS a, CAST(array() AS array<float>) AS b")
    assert tuple(missing.select(*from_dense(F.col("a")), *from_dense(F.col("b"))).first()) == (None, None, None, 0, [], [])


def test_vectors_of_a_table(spark, data_root):
    for row in vectors_from_dense(spark, f"{data_root}/sf0.001").limit(20).collect():
        assert row.size >= len(row.indices) == len(row["values"]) and row.indices == sorted(row.indices)
