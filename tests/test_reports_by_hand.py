"""Delivery reports, reading of files and ranking of models against plain restatements in SQL or Python."""

import datetime as dt
import random
from sparsefeat.plans import delivery_reports as reports
from sparsefeat.sources.log_lines import lines_of_files
from tests.compare import assert_same, duckdb_over

SITES = """
WITH i AS (SELECT DISTINCT imp_id, site_id, label FROM impressions)
SELECT site_id, count(*) AS impressions, count(*) / (SELECT count(*) FROM i) AS share,
       count(label) AS labelled, avg(label) AS click_rate
FROM i GROUP BY site_id"""

LATE = """
WITH r AS (
  SELECT DISTINCT 'impressions' AS source, imp_id::VARCHAR AS id, event_time::DATE AS day, logged_at AS arrived
  FROM impressions
  UNION ALL
  SELECT DISTINCT 'log_lines', file_name || ':' || line_no,
         try_cast(nullif(regexp_extract(file_name, 'dt=([0-9-]{10})', 1), '') AS DATE), received_at
  FROM log_lines),
l AS (SELECT source, day, floor(epoch(arrived::TIMESTAMP) - epoch((day + 1)::TIMESTAMP))::BIGINT AS s FROM r)
SELECT source, day, count(*) AS rows, count(*) FILTER (s >= 0) AS late_rows,
       quantile_disc(s, 0.5) FILTER (s >= 0) AS median_late_seconds,
       quantile_disc(s, 0.99) FILTER (s >= 0) AS p99_late_seconds,
       max(s) FILTER (s >= 0) AS max_late_seconds
FROM l GROUP BY ALL"""


def test_site_skew_and_late_arrivals(spark, sf001):
    con = duckdb_over(sf001)
    assert_same(reports.site_skew_report(spark, sf001), con, SITES)
    assert_same(reports.late_arrival_report(spark, sf001), con, LATE)


def test_lines_of_whole_files(spark):
    at = dt.datetime(2026, 9, 8)
    # Made-up file contents for the test.
    files = {"a": "1\tx\r\n0\ty\n", "b": "1\n\n\n", "c": "", "d": "no end", "e": None, "f": "\n"}
    rows = [(name, at, text) for name, text in files.items()] + [("a", at, files["a"])]
    got = lines_of_files(spark.createDataFrame(rows, "file_name string, received_at timestamp, content string"))
    assert sorted((r.file_name, r.line_no, r.line) for r in got.collect()) == [
        ("a", 1, "1\tx\r"), ("a", 2, "0\ty"), ("b", 1, "1"), ("b", 2, ""), ("b", 3, ""), ("d", 1, "no end"), ("f", 1, "")]
