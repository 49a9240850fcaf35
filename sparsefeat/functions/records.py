"""Parsing of delimited click-log lines as column expressions.

A line is the label, then the features, separated by commas or tabs.  Parsing
is a plain split: no header handling, quoting or trimming, and empty fields are
kept as the empty category ``''``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal spellings of 0 and of 1; \z, unlike $, admits no line end behind them.
ZERO = r"\A[+-]?(0+(\.0*)?|\.0+)\z"
ONE = r"\A[+]?0*1(\.0*)?\z"


def strip_one_cr(line: Column) -> Column:
    """The line without one trailing carriage return (CRLF files)."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def to_record(line: Column) -> Column:
    """Comma record: one trailing CR removed, every tab turned into a comma."""
    return F.translate(strip_one_cr(line), "\t", ",")


def fields(record: Column) -> Column:
    """All comma-separated fields, trailing empty ones included."""
    return F.split(record, ",", -1)


def label_of(field0: Column) -> Column:
    """Field 0 as a 0/1 label; NULL for anything else (header, '?', '')."""
    return F.when(field0.rlike(ZERO), F.lit(0.0)).when(field0.rlike(ONE), F.lit(1.0))


def pairs_of(fields_col: Column) -> Column:
    """Fields 1.. as ``struct(feature_id, value)`` with 0-based positions."""
    rest = F.slice(fields_col, 2, F.greatest(F.size(fields_col) - 1, F.lit(0)))
    return F.transform(
        rest, lambda v, i: F.struct(i.cast("int").alias("feature_id"), v.alias("value")))
