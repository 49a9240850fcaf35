"""Raw click-log lines: the ``log_lines`` table layout and raw text files.

Layout: ``file_name string, line_no bigint, line string, received_at timestamp``,
one row per physical line.  A line delivered twice appears as two identical rows
with the same ``(file_name, line_no)``; every reader here keeps one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparsefeat.sources.tables import one_per_key
from sparsefeat.functions.records import fields, label_of, pairs_of, strip_one_cr, to_record

LINE_KEY = ["file_name", "line_no"]


def distinct_lines(log_lines: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)``."""
    return one_per_key(log_lines, LINE_KEY)


def read_records(log_lines: DataFrame) -> DataFrame:
    """Comma records: one per distinct line, CR stripped and tabs turned into commas."""
    return distinct_lines(log_lines.select(*LINE_KEY, "line", "received_at")).select(
        *LINE_KEY, to_record(F.col("line")).alias("record"), "received_at")


def parse_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Label, validity and positional pairs of already distinct lines.

    Field 0 is the label; field ``k >= 1`` is the pair ``(k - 1, field k)``.
    """
    parsed = lines.select(*LINE_KEY, *keep, fields(to_record(F.col("line"))).alias("_f"))
    label = label_of(F.element_at(F.col("_f"), 1))
    return parsed.select(
        *LINE_KEY, label.alias("label"), label.isNotNull().alias("valid"),
        pairs_of(F.col("_f")).alias("feats"), *keep)


def parse_records(log_lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse every distinct line into label, valid flag and pairs."""
    return parse_lines(distinct_lines(log_lines.select(*LINE_KEY, "line", *keep)), keep)


def valid_observations(log_lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct lines with a 0/1 label, as observations keyed by ``(file_name, line_no)``."""
    return parse_records(log_lines, keep).filter(F.col("valid")).drop("valid")


def field_count(line: Column) -> Column:
    """Number of fields once tabs become commas: commas plus one."""
    return F.size(fields(to_record(line)))


def is_empty_line(line: Column) -> Column:
    """True for a line that is empty once one trailing CR is removed."""
    return strip_one_cr(line) == F.lit("")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """The invalid ones of some distinct lines: reason ('empty' or 'bad_label'), label text and raw line."""
    label_text = F.element_at(fields(to_record(F.col("line"))), 1)
    return (lines.filter(label_of(label_text).isNull())
            .select(*LINE_KEY,
                    F.when(is_empty_line(F.col("line")), F.lit("empty")).otherwise(F.lit("bad_label")).alias("reason"),
                    label_text.alias("label_text"), "line"))


def lines_of_files(log_files: DataFrame) -> DataFrame:
    """The ``log_lines`` layout of whole files: ``file_name string, received_at timestamp, content string``.

    Only a line feed ends a line, and nothing follows the last one in a file that ends
    with it.  A carriage return stays for the parser.  Of a file delivered twice, one
    copy is read; an empty or NULL content gives no lines.
    """
    files = one_per_key(log_files.select("file_name", "received_at", "content"), ["file_name"])
    ended = F.when(F.col("content").endswith("\n"), F.expr("left(content, length(content) - 1)")
                   ).otherwise(F.col("content"))
    return (files.filter(F.length("content") > 0)
            .select("file_name", "received_at", F.posexplode(F.split(ended, "\n", -1)).alias("_at", "line"))
            .select("file_name", (F.col("_at") + 1).cast("bigint").alias("line_no"), "line", "received_at"))


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered text files into the ``log_lines`` layout.

    Spark reads a large file in several pieces.  A line's number is its place in its
    piece plus the lines of the file's earlier pieces, so that no line is sorted or
    moved between tasks to be numbered.  ``received_at`` is the file's modification
    time.  Lines are split on ``\\n`` only, so a CRLF file keeps its carriage returns
    for the parser to remove.
    """
    piece = ["file_name", "_block"]
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_seq"),
                   F.col("value").alias("line"),
                   F.col("_metadata.file_modification_time").alias("received_at")))
    pieces = raw.groupBy(*piece).agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(*piece, (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1)
                           .alias("_shift"))
    return (raw.join(pieces, piece)
            .select("file_name", (F.col("_seq") + F.col("_shift")).alias("line_no"), "line", "received_at"))
