"""Prepare a corpus for training: five stages, each stored before the next one reads it.

``run`` applies ``STAGES`` to the table ``documents`` of a folder.  A stage takes what
its predecessor kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsefeat.config import run_dir, write_table
from sparsefeat.llm import decontamination, near_copies, pieces, queries, secrets, toxicity
from sparsefeat.llm.common import free_name, id_remainder, salted_join, without
from sparsefeat.operators.joins import with_row_key
from sparsefeat.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity reaches the cut; a quarter of the labels is left for evaluation."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"), id_remainder("doc_id", 4) != 2)
    return toxicity.keep_below(docs, model, queries.CUT)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, of each group that shares 80% of its five-word shingles.

    Rows are told apart by where they are stored, as ids may be missing or repeated.  Rows
    without any words are kept.
    """
    row = free_name(docs, "row")
    rows = with_row_key(docs, row)
    groups = near_copies.near_copies(rows.select(F.col(row).alias("doc_id"), "text")).withColumnRenamed("doc_id", "row")
    # Only rows of groups with several are looked at further.
    shared = groups.groupBy("component_id").agg(F.count("*").alias("n")).filter("n > 1").select("component_id")
    members = (salted_join(groups, shared, ["component_id"], "row", "inner")
               .join(rows.select(F.col(row).alias("row"), F.col("doc_id").alias("id")).hint("merge"), "row"))
    members = write_table(members, f"{run_dir(spark, 'near-copy-groups')}/members")
    first = F.min(F.struct(F.col("id").isNull().alias("nameless"), "id", "row")).alias("first")
    copies = (salted_join(members, members.groupBy("component_id").agg(first), ["component_id"], "row", "inner")
              .filter("row <> first.row").select(F.col("row").alias(row)))
    return without(rows, row, write_table(copies, f"{run_dir(spark, 'near-copy-groups')}/dropped")).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows that hold a passage of the benchmark, whatever their ids."""
    row = free_name(docs, "row")
    rows = with_row_key(docs, row)
    found = decontamination.find_passages(rows.select(F.col(row).alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    hit = found.filter(F.col("n_hit") > 0).select(F.col("doc_id").alias(row))
    return without(rows, row, write_table(hit, f"{run_dir(spark, 'contaminated')}/rows")).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret in the texts by a mask; all rows stay, and null and empty texts stay as they are.

    Each distinct text is scanned once, and what was found is written to a ledger of
    contents.
    """
    row, spans = free_name(docs, "row"), free_name(docs, "spans")
    rows = with_row_key(docs, row)
    found = secrets.find_secrets(rows.select(F.col(row).alias("path"), F.lit(1).alias("version"), F.col("text").alias("content")))
    found = write_table(found.filter(F.size("spans") > 0).select(F.col("path").alias(row), F.col("spans").alias(spans)),
                        f"{run_dir(spark, 'secrets')}/rows")
    holds = F.col(spans).isNotNull()
    masked = (rows.join(found, row, "left")
              .withColumn("text", F.when(holds, secrets.masked(F.col("text"), F.col(spans))).otherwise(F.col("text")))
              .withColumn("n_chars", F.when(holds, F.length("text").cast("long")).otherwise(F.col("n_chars"))))
    return masked.select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as subword pieces, ready for training."""
    return pieces.encode(docs, queries.piece_vocabulary(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("secrets", mask_secrets),
    ("subword pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
