"""The shared ``events`` table shaped as a click log.

Each row is one observation, also when ``event_id`` repeats.  The label is 1
for a purchase.  Pairs, in plain decimal with NULL as ``''``: 0 ``user_id``;
1 hour of ``ts``; 2 day of month of ``ts``; 3 the first run of digits in
``props``; 4 ``''`` when ``value < 5``, else ``floor(value)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _text(c) -> F.Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def events_as_observations(events: DataFrame) -> DataFrame:
    value_bin = F.when(F.col("value") < 5, F.lit("")).otherwise(
        F.floor(F.col("value")).cast("bigint").cast("string"))
    parts = [
        _text(F.col("user_id")),
        _text(F.hour("ts")),
        _text(F.dayofmonth("ts")),
        F.coalesce(F.regexp_extract(F.col("props"), "([0-9]+)", 1), F.lit("")),
        F.coalesce(value_bin, F.lit("")),
    ]
    feats = F.array(*[F.struct(F.lit(k).cast("int").alias("feature_id"), v.alias("value"))
                      for k, v in enumerate(parts)])
    label = F.when(F.col("event_type") == "purchase", 1.0).otherwise(0.0)
    return events.select("event_id", label.alias("label"), feats.alias("feats"))
