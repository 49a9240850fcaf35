"""The corpus operators as jobs over a folder of tables, each with a compact result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsefeat.llm import (decontamination, filter_audit, licences, minhash, near_copies, neighbours, pages, pieces,
                            quality, secrets, toxicity, urls)
from sparsefeat.llm.common import id_remainder
from sparsefeat.sources.tables import read_table

#: A document counts as good, or as toxic, from this score on.
CUT = 0.3
#: The model file looked for in the folder that TOKENIZER_DIR names.
PIECE_MODEL = "piece_bpe_32k.model"


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share 90% of their three-word shingles, with their group's smallest id."""
    return near_copies.near_copies(read_table(spark, data_dir, "documents"), near_copies.Likeness(3, 90))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out from training."""
    documents, fold = read_table(spark, data_dir, "documents"), id_remainder("doc_id", 5)
    model = quality.fit(documents, read_table(spark, data_dir, "labels"), fold != 0)
    return _judged(quality.score(documents, model), fold == 0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out from training."""
    documents, fold = read_table(spark, data_dir, "documents"), id_remainder("doc_id", 4)
    model = toxicity.fit(documents, read_table(spark, data_dir, "labels"), fold != 2)
    return _judged(toxicity.score(documents, model), fold == 2)


def _judged(scores: DataFrame, held_out) -> DataFrame:
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= CUT).cast("int").alias("predicted"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in passages of the benchmark, and of which items."""
    found = decontamination.find_passages(read_table(spark, data_dir, "documents"),
                                          read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "n_near")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where secrets stand in every document, by kind."""
    versions = read_table(spark, data_dir, "documents").select(
        F.col("doc_id").alias("path"), F.lit(1).alias("version"), F.col("text").alias("content"))
    base = F.filter("spans", lambda s: s["rank"] < len(secrets.BASE_RULES))
    ranks = F.transform("spans", lambda s: s["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, i))).cast("long").alias(f"n_{rule.kind}")
              for i, rule in enumerate(secrets.BASE_RULES)]
    return secrets.find_secrets(versions).select(
        F.col("path").alias("doc_id"), *counts, F.sha2(secrets.span_text(base), 256).alias("base_sha256"),
        secrets.span_text(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest found neighbours of every fiftieth vector."""
    return neighbours.search(read_table(spark, data_dir, "embeddings"))


def piece_vocabulary(spark: SparkSession) -> pieces.Vocabulary:
    return pieces.Vocabulary.load(spark, f"file://{os.path.join(os.environ['TOKENIZER_DIR'], PIECE_MODEL)}")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as subword pieces, and whether they decode to the same text again."""
    return pieces.encode(read_table(spark, data_dir, "documents"), piece_vocabulary(spark))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and tags of every document."""
    return licences.scan(read_table(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by its host's reputation."""
    return urls.judge(read_table(spark, data_dir, "pages"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return pages.extract(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each language's documents, in every order."""
    return filter_audit.audit(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share 85% of their three-word shingles, and which one of each group to keep."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"), width=3, percent=85)
