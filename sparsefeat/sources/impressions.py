"""Structured impressions in the 39-field log-line layout.

Fields 0..12 are the count fields ``i1..i13`` in plain decimal and 13..38 the
categorical fields ``c1..c26`` as text.  A NULL field is the empty category.
Copies of one ``imp_id`` are identical, so one row per ``imp_id`` is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparsefeat.sources.tables import one_per_key

COUNT_FIELDS = [f"i{k}" for k in range(1, 14)]
CATEGORY_FIELDS = [f"c{k}" for k in range(1, 27)]
FEATURE_FIELDS = COUNT_FIELDS + CATEGORY_FIELDS
NUM_FIELDS = len(FEATURE_FIELDS)


def field_value(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def pairs_column() -> Column:
    """The 39 ``(feature_id, value)`` pairs in feature order."""
    return F.array(*[
        F.struct(F.lit(k).cast("int").alias("feature_id"), field_value(name).alias("value"))
        for k, name in enumerate(FEATURE_FIELDS)])


def distinct_impressions(impressions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``imp_id`` over the label, the feature fields and ``keep``."""
    return one_per_key(impressions.select("imp_id", "label", *keep, *FEATURE_FIELDS), ["imp_id"])


def impressions_to_observations(impressions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``imp_id, label double, feats`` with exactly 39 pairs, one row per imp_id."""
    return observations_of_distinct(distinct_impressions(impressions, keep), keep)


def observations_of_distinct(impressions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The same for impressions of which no copies are left."""
    return impressions.select(
        "imp_id", F.col("label").cast("double").alias("label"), *keep,
        pairs_column().alias("feats"))
