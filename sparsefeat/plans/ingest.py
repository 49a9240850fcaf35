"""Idempotent batch ingestion of click-log lines into an observation table.

Valid lines go to the observation table keyed by ``(file_name, line_no)`` with
their split, label, pairs and arrival time; invalid lines go to a quarantine
table with a reason.  A re-run on the same or a larger input appends only keys
the table does not hold yet, so no line is ever written twice or changed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsefeat.operators.splits import line_key, random_split
from sparsefeat.sources.log_lines import LINE_KEY, distinct_lines, parse_lines, rejected_lines

OBSERVATION_COLUMNS = [*LINE_KEY, "split", "label", "feats", "received_at"]


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def append_new_keys(df: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows of ``df`` whose key the table at ``path`` does not hold yet."""
    existing = read_if_exists(df.sparkSession, path)
    if existing is not None:
        df = df.join(existing.select(*keys), keys, "left_anti")
    df.write.mode("append").parquet(path)


def observations_of(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid observations with split, rejected lines with reason)`` of distinct lines."""
    valid = random_split(parse_lines(lines, ("received_at",)).filter(F.col("valid")), line_key())
    return valid.select(*OBSERVATION_COLUMNS), rejected_lines(lines)


def ingest_lines(log_lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Ingest ``log_lines``; return the observation table read back."""
    valid, rejected = observations_of(distinct_lines(log_lines.select(*LINE_KEY, "line", "received_at")))
    append_new_keys(valid, table_path, LINE_KEY)
    append_new_keys(rejected, quarantine_path, LINE_KEY)
    return log_lines.sparkSession.read.parquet(table_path).select(*OBSERVATION_COLUMNS)
