"""Reports on how click data arrives and ages: late records, busy sites, stale dictionaries.

They set stream triggers, salting, broadcast limits and how often a dictionary is refitted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsefeat.config import materialize
from sparsefeat.functions.time import utc_day
from sparsefeat.operators.dictionary import PAIR
from sparsefeat.sources.impressions import impressions_to_observations
from sparsefeat.sources.log_lines import LINE_KEY
from sparsefeat.sources.tables import one_per_key, read_table

DAY_SECONDS = 86_400


def _arrivals(source: str, day: Column, arrived: Column) -> list[Column]:
    closed = (F.unix_date(day).cast("bigint") + 1) * DAY_SECONDS
    seconds = F.unix_seconds(arrived) - closed
    return [F.lit(source).alias("source"), day.alias("day"), F.when(seconds >= 0, seconds).alias("late")]


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and UTC day: records, those that came after the day had closed, and how late.

    A log line's day is the date in its file name.  Lateness counts whole seconds from
    the midnight that ends the day; a record without a day is never late.  The
    percentiles are exact and keep one counter for each distinct number of seconds.
    """
    imps = one_per_key(read_table(spark, data_dir, "impressions").select("imp_id", "event_time", "logged_at"),
                       ["imp_id"])
    lines = one_per_key(read_table(spark, data_dir, "log_lines").select(*LINE_KEY, "received_at"), LINE_KEY)
    named = F.try_to_date(F.regexp_extract("file_name", r"dt=(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
    both = (imps.select(*_arrivals("impressions", utc_day(F.col("event_time")), F.col("logged_at")))
            .unionByName(lines.select(*_arrivals("log_lines", named, F.col("received_at")))))
    return both.groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("rows"), F.count("late").alias("late_rows"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY late)").cast("bigint").alias("median_late_seconds"),
        F.expr("percentile_disc(0.99) WITHIN GROUP (ORDER BY late)").cast("bigint").alias("p99_late_seconds"),
        F.max("late").alias("max_late_seconds"))


def site_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: impressions, share of all impressions, labelled ones and click rate."""
    imps = one_per_key(read_table(spark, data_dir, "impressions").select("imp_id", "site_id", "label"), ["imp_id"])
    sites = materialize(imps.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("impressions"), F.count("label").alias("labelled"),
        F.avg("label").alias("click_rate")))
    total = sites.agg(F.sum("impressions")).first()[0] or 0
    return sites.select("site_id", "impressions", (F.col("impressions") / F.lit(total)).alias("share"),
                        "labelled", "click_rate")


def dictionary_staleness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of a day's entries a dictionary lacks that was fitted through an earlier day.

    A pair is unseen for every dictionary fitted before the pair's first day.  So entries
    are counted once by day and first day, which leaves a table no longer than the days
    squared, and each dictionary adds up its part of that.
    """
    imps = impressions_to_observations(read_table(spark, data_dir, "impressions"), ("event_time",))
    entries = (imps.select(utc_day(F.col("event_time")).alias("day"), F.inline("feats"))
               .groupBy(*PAIR, "day").agg(F.count(F.lit(1)).alias("n")))
    by_pair = entries.groupBy(*PAIR).agg(F.min("day").alias("first_day"),
                                         F.collect_list(F.struct("day", "n")).alias("_days"))
    counts = materialize(by_pair.select("first_day", F.inline("_days")).groupBy("day", "first_day")
                         .agg(F.sum("n").alias("n")))
    start = counts.agg(F.min("day")).first()[0]
    days = counts.groupBy("day").agg(F.sum("n").alias("entries"),
                                     F.collect_list(F.struct("first_day", "n")).alias("_new"))
    fitted = counts.select(F.col("day").alias("fitted_through")).distinct()
    unseen = F.expr("aggregate(filter(_new, x -> x.first_day > fitted_through), 0L, (s, x) -> s + x.n)")
    return (days.filter(F.col("day") > F.lit(start))
            .withColumn("fitted_through", F.explode(F.sequence(F.lit(start), F.date_sub("day", 1))))
            .join(fitted, "fitted_through")
            .select("fitted_through", "day", "entries", unseen.alias("unseen"))
            .withColumn("unseen_share", F.col("unseen") / F.col("entries")))
