"""Already-structured observations with ragged pair lists (``feature_rows``).

Pairs come in any order; a pair may repeat and one feature id may carry several
values.  Values are compared exactly: no trimming or Unicode normalisation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clean_pairs(feats: Column) -> Column:
    """Pairs with a feature id, a NULL value as ``''``, sorted; a NULL list gives []."""
    kept = F.filter(F.coalesce(feats, F.array()), lambda p: p.getField("feature_id").isNotNull())
    return F.sort_array(F.transform(
        kept, lambda p: F.struct(p.getField("feature_id").cast("int").alias("feature_id"),
                                 F.coalesce(p.getField("value"), F.lit("")).alias("value"))))


def drop_adjacent_repeats(sorted_col: str) -> Column:
    """Distinct elements of a sorted array column in O(n): keep each element unlike its predecessor."""
    arr = F.col(sorted_col)
    return F.filter(arr, lambda x, i: (i == 0) | (x != F.element_at(arr, i)))


def feature_row_observations(feature_rows: DataFrame) -> DataFrame:
    """``row_id, label, feats`` with distinct cleaned pairs; every row kept.

    ``row_id`` is unique in the table, so de-duplication happens inside each
    row's array and needs no shuffle.
    """
    sorted_pairs = feature_rows.select("row_id", F.col("label").cast("double").alias("label"),
                                       clean_pairs(F.col("feats")).alias("_sorted"))
    return sorted_pairs.select("row_id", "label", drop_adjacent_repeats("_sorted").alias("feats"))


def feature_rows_to_observations(feature_rows: DataFrame) -> DataFrame:
    """Long form: one row per distinct ``(row_id, feature_id, value)``."""
    return (feature_row_observations(feature_rows)
            .select("row_id", "label", F.explode("feats").alias("p"))
            .select("row_id", F.col("p.feature_id").alias("feature_id"),
                    F.col("p.value").alias("value"), "label"))
