"""Jobs over raw click-log lines (the ``log_lines`` table).

Valid lines are the distinct ``(file_name, line_no)`` lines whose first field
is a 0/1 label; they are split 0.8 / 0.1 / 0.1 by a seeded MD5 of
``file_name:line_no``.  The train dictionary is fitted on train lines only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparsefeat.config import run_dir, write_table
from sparsefeat.functions.loss import log_loss
from sparsefeat.functions.records import fields, label_of, pairs_of, to_record
from sparsefeat.operators import hashing as hashing_ops
from sparsefeat.operators.dictionary import checked_dictionary, dictionary_lookup as lookup
from sparsefeat.operators.dictionary import feature_cardinality as cardinality
from sparsefeat.operators.indexing import with_row_index as row_index
from sparsefeat.operators.logistic import LogisticModel, train_logistic as train
from sparsefeat.operators.metrics import label_rate
from sparsefeat.operators.scoring import predict_proba as predict
from sparsefeat.operators.scoring import require_valid_models, stored_model_scores
from sparsefeat.operators.splits import DEFAULT_SEED, DEFAULT_WEIGHTS, line_key, random_split as split_rows
from sparsefeat.operators.splits import split_counts as count_splits
from sparsefeat.operators.vectors import density_summary, first_rows
from sparsefeat.plans.click_log import (HASH_BUCKETS, SplitLines, hashed_lines, one_hot_lines,
                                        read_log_lines, train_dictionary)
from sparsefeat.plans.model_report import loss_report
from sparsefeat.sources import log_lines as src
from sparsefeat.sources.log_lines import LINE_KEY
from sparsefeat.sources.tables import read_table

COLLISION_SIZES = [4, 100, 1024, 32768, 262144]


# Parsing, numbering and splitting -------------------------------------------

def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One comma record per distinct line: CR stripped, tabs turned into commas."""
    return src.read_records(read_log_lines(spark, data_dir))


def with_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gapless 0-based row number of each distinct line in (file_name, line_no) order."""
    lines = src.distinct_lines(read_log_lines(spark, data_dir).select(*LINE_KEY))
    return row_index(lines, LINE_KEY, "row_index")


def parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, valid flag and positional pairs of every distinct line."""
    return src.parse_records(read_log_lines(spark, data_dir))


def random_split(spark: SparkSession, data_dir: str, weights=DEFAULT_WEIGHTS,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """Split of every valid line by seeded hash of its key."""
    return SplitLines.of(read_log_lines(spark, data_dir), weights, seed).lines.select(*LINE_KEY, "split")


def split_counts(spark: SparkSession, data_dir: str, weights=DEFAULT_WEIGHTS,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """Valid lines and positive labels per split."""
    return count_splits(SplitLines.of(read_log_lines(spark, data_dir), weights, seed).lines)


def base_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and positive-label rate per split."""
    lines = SplitLines.of(read_log_lines(spark, data_dir)).lines
    return lines.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                      F.avg("label").alias("label_rate"))


def baseline_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split, the mean loss of always predicting the train label rate."""
    lines = SplitLines.of(read_log_lines(spark, data_dir))
    rate = label_rate(lines.split("train"))
    return lines.lines.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(rate).alias("train_rate"),
        F.avg(log_loss(F.lit(rate), F.col("label"))).alias("baseline_loss"))


# Profiling and the dictionary -----------------------------------------------

def distinct_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pairs of the train lines with the number of train lines holding each."""
    return SplitLines.of(read_log_lines(spark, data_dir)).train_features()


def feature_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per position, distinct values ('' included) and lines in the train split."""
    features = SplitLines.of(read_log_lines(spark, data_dir)).train_features()
    return cardinality(features).select("feature_id", "distinct_values",
                                        F.col("lines").cast("bigint"))


def fit_dictionary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the train dictionary and write it as a table."""
    out = out_dir or run_dir(spark, "fit_dictionary")
    return train_dictionary(SplitLines.stored(read_log_lines(spark, data_dir)),
                            f"{out}/dictionary").table


def dictionary_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct validation pair looked up in the train dictionary."""
    lines = SplitLines.stored(read_log_lines(spark, data_dir))
    dictionary = train_dictionary(lines)
    pairs = (lines.split("validation").select(F.explode("feats").alias("_p"))
             .select("_p.feature_id", "_p.value"))
    return lookup(pairs, dictionary)


def unseen_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: lines, distinct entries, entries missing from the dictionary, kept, empty."""
    lines = SplitLines.stored(read_log_lines(spark, data_dir))
    dictionary = train_dictionary(lines)
    staged = lines.lines.withColumn("_entries", F.size("feats"))
    enc = one_hot_lines(staged, dictionary, ("split", "_entries"))
    return enc.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("_entries").cast("bigint").alias("entries"),
        F.sum(F.col("_entries") - F.size("indices")).cast("bigint").alias("unseen"),
        F.sum(F.size("indices")).cast("bigint").alias("kept"),
        F.count(F.when(F.size("indices") == 0, 1)).alias("empty_rows"))


def nnz_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: distinct pairs, one-hot non-zeros and hashed non-zeros."""
    lines = SplitLines.stored(read_log_lines(spark, data_dir))
    dictionary = train_dictionary(lines)
    indices = hashing_ops.hashed_indices(F.col("feats"), HASH_BUCKETS)
    staged = lines.lines.select(*LINE_KEY, "split", "feats",
                                F.size("feats").alias("_pairs"),
                                F.size(indices).alias("_hashed"))
    enc = one_hot_lines(staged, dictionary, ("split", "_pairs", "_hashed"))
    return enc.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("_pairs").cast("bigint").alias("pairs"),
        F.sum(F.size("indices")).cast("bigint").alias("one_hot_nnz"),
        F.sum("_hashed").cast("bigint").alias("hashed_nnz"))


def hash_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For several bucket counts, how distinct train tokens and train lines collide."""
    train_lines = SplitLines.stored(read_log_lines(spark, data_dir)).split("train")
    return hashing_ops.hash_collision_report(train_lines, COLLISION_SIZES)


def head_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: hashed non-zeros of the first 20 lines, positives of the first 100."""
    lines = src.distinct_lines(read_log_lines(spark, data_dir).select(*LINE_KEY, "line"))
    parts = fields(to_record(F.col("line")))
    labelled = lines.withColumn("label", label_of(F.element_at(parts, 1))).filter("label IS NOT NULL")
    head = (first_rows(split_rows(labelled, line_key()), "split", LINE_KEY, 100)
            .withColumn("feats", pairs_of(parts)))
    indices = hashing_ops.hashed_indices(F.col("feats"), HASH_BUCKETS)
    return head.groupBy("split").agg(
        F.coalesce(F.sum(F.when(F.col("_rank") <= 20, F.size(indices))), F.lit(0))
        .cast("bigint").alias("nnz_first_20"),
        F.count(F.when(F.col("label") == 1.0, 1)).alias("positives_first_100"))


def hashed_density_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density of the train vectors under the train dictionary and under hashing."""
    lines = SplitLines.stored(read_log_lines(spark, data_dir))
    dictionary = train_dictionary(lines)
    train_lines = lines.split("train")
    one_hot = density_summary(one_hot_lines(train_lines, dictionary, ()), dictionary.size,
                              "one_hot")
    hashed = density_summary(hashed_lines(train_lines, HASH_BUCKETS, ()), HASH_BUCKETS, "hashed")
    return one_hot.unionByName(hashed)


# Quality and ingestion ------------------------------------------------------

def line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, valid, invalid, empty and retried lines, range of field counts."""
    log = read_log_lines(spark, data_dir)
    per_line = log.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("_copies"), F.any_value("line").alias("line"),
        F.max("received_at").alias("received_at"))
    rec = to_record(F.col("line"))
    valid = label_of(F.element_at(fields(rec), 1)).isNotNull()
    staged = per_line.select("file_name", "received_at", "_copies", valid.alias("_valid"),
                             src.is_empty_line(F.col("line")).alias("_empty"),
                             F.size(fields(rec)).alias("_fields"))
    return staged.groupBy("file_name").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_valid"), 1)).alias("valid"),
        F.count(F.when(~F.col("_valid"), 1)).alias("invalid"),
        F.count(F.when(F.col("_empty"), 1)).alias("empty"),
        F.min("_fields").cast("int").alias("min_fields"),
        F.max("_fields").cast("int").alias("max_fields"),
        F.count(F.when(F.col("_copies") > 1, 1)).alias("retried"))


def quarantine_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the lines an ingestion must reject, with the reason."""
    out = out_dir or run_dir(spark, "quarantine_lines")
    lines = read_log_lines(spark, data_dir).select(*LINE_KEY, "line")
    return write_table(src.rejected_lines(src.distinct_lines(lines)), f"{out}/quarantine")


def ingest_log_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the log into an observation table and a quarantine; re-runs add nothing twice."""
    from sparsefeat.plans.ingest import ingest_lines

    out = out_dir or run_dir(spark, "ingest_log_lines")
    return ingest_lines(read_log_lines(spark, data_dir), f"{out}/observations",
                        f"{out}/quarantine")


# Training sets --------------------------------------------------------------

VECTOR_COLUMNS = [*LINE_KEY, "split", "label", "size", "indices", "values"]


def build_hashed_training_set(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Write labelled hashed count vectors (32,768 buckets) of every valid line."""
    out = out_dir or run_dir(spark, "build_hashed_training_set")
    lines = SplitLines.of(read_log_lines(spark, data_dir)).lines
    return write_table(hashed_lines(lines).select(*VECTOR_COLUMNS), f"{out}/vectors")


def build_one_hot_training_set(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Write the train dictionary and the one-hot vectors of every valid line."""
    out = out_dir or run_dir(spark, "build_one_hot_training_set")
    lines = SplitLines.stored(read_log_lines(spark, data_dir))
    dictionary = train_dictionary(lines, f"{out}/dictionary")
    return write_table(one_hot_lines(lines.lines, dictionary).select(*VECTOR_COLUMNS),
                       f"{out}/vectors")


# Training and evaluation ----------------------------------------------------
#
# ``training`` changes settings of the trainer, such as ``iterations`` or ``step``.

def _train_one_hot(spark, data_dir, out, reg_type="l2", iterations=50, step=10.0,
                   reg_param=1e-6, tol=1e-3):
    lines = SplitLines.stored(read_log_lines(spark, data_dir))
    dictionary = train_dictionary(lines, f"{out}/dictionary")
    counted = lines.lines.withColumn("n_pairs", F.size("feats"))
    vectors = write_table(one_hot_lines(counted, dictionary, ("split", "label", "n_pairs")), f"{out}/vectors")
    model = train(vectors.filter(F.col("split") == "train"), dictionary.size, iterations, step,
                  reg_param, reg_type, tol=tol, values=None)
    table = model.write(spark, f"{out}/model")
    return lines, dictionary, vectors, model, table


def _model_output(table: DataFrame) -> DataFrame:
    return table.select("idx", "weight")


def train_logistic(spark: SparkSession, data_dir: str, out_dir: str | None = None, **training) -> DataFrame:
    """Train on one-hot train vectors (50 iterations, step 10, L2 1e-6); write the model."""
    out = out_dir or run_dir(spark, "train_logistic")
    return _model_output(_train_one_hot(spark, data_dir, out, **training)[4])


def train_logistic_l1(spark: SparkSession, data_dir: str, out_dir: str | None = None, **training) -> DataFrame:
    """The one-hot model with L1 instead of L2 regularisation."""
    out = out_dir or run_dir(spark, "train_logistic_l1")
    return _model_output(_train_one_hot(spark, data_dir, out, reg_type="l1", **training)[4])


def train_logistic_unregularized(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None, **training) -> DataFrame:
    """The one-hot model without regularisation."""
    out = out_dir or run_dir(spark, "train_logistic_unregularized")
    return _model_output(_train_one_hot(spark, data_dir, out, reg_type=None, **training)[4])


def train_logistic_hashed(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None, **training) -> DataFrame:
    """Train on hashed train vectors (32,768 buckets); write the model."""
    out = out_dir or run_dir(spark, "train_logistic_hashed")
    lines = SplitLines.of(read_log_lines(spark, data_dir))
    model = train(hashed_lines(lines.split("train"), HASH_BUCKETS, ("label",)), HASH_BUCKETS, **training)
    return _model_output(model.write(spark, f"{out}/model"))


def _score(vectors: DataFrame, model: LogisticModel, table: DataFrame,
           carry: tuple[str, ...] = ("split", "label")) -> DataFrame:
    weights = table.filter(F.col("idx") >= 0)
    return predict(vectors, weights, model.size, model.intercept, LINE_KEY, carry)


def lowest_weights(spark: SparkSession, data_dir: str, out_dir: str | None = None, **training) -> DataFrame:
    """The five lowest one-hot weights with their pairs, and the intercept."""
    out = out_dir or run_dir(spark, "lowest_weights")
    _, dictionary, _, model, table = _train_one_hot(spark, data_dir, out, **training)
    low = (table.filter(F.col("idx") >= 0).orderBy("weight", "idx").limit(5)
           .withColumn("rank", F.row_number().over(Window.orderBy("weight", "idx"))))
    # The dictionary rows of the five weights: a broadcast of at most five rows.
    return (low.join(F.broadcast(dictionary.table.join(low.select("idx"), "idx", "left_semi")),
                     "idx", "left")
            .select(F.col("rank").cast("int"), "idx", "feature_id", "value", "weight",
                    F.lit(model.intercept).alias("intercept")))


def predict_proba(spark: SparkSession, data_dir: str, out_dir: str | None = None, **training) -> DataFrame:
    """Click probability of every valid line under the one-hot model."""
    out = out_dir or run_dir(spark, "predict_proba")
    _, _, vectors, model, table = _train_one_hot(spark, data_dir, out, **training)
    return _score(vectors, model, table)


def prediction_total(spark: SparkSession, data_dir: str, out_dir: str | None = None, **training) -> DataFrame:
    """Per split: sum of predicted probabilities against observed clicks."""
    out = out_dir or run_dir(spark, "prediction_total")
    _, _, vectors, model, table = _train_one_hot(spark, data_dir, out, **training)
    return _score(vectors, model, table).groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("p").alias("expected_positives"),
        F.count(F.when(F.col("label") == 1.0, 1)).alias("positives"))


def test_split_evaluation(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None, **training) -> DataFrame:
    """The one-hot model on the held-out test lines: unseen entries, model and baseline loss."""
    out = out_dir or run_dir(spark, "test_split_evaluation")
    lines, _, vectors, model, table = _train_one_hot(spark, data_dir, out, **training)
    rate = label_rate(lines.split("train"))
    test = (vectors.filter(F.col("split") == "test")
            .withColumn("unseen", F.col("n_pairs") - F.size("indices")))
    return _score(test, model, table, ("label", "unseen")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("unseen"), F.lit(0)).cast("bigint").alias("unseen"),
        F.avg(log_loss(F.col("p"), F.col("label"))).alias("model_loss"),
        F.avg(log_loss(F.lit(rate), F.col("label"))).alias("baseline_loss"))


def ctr_model_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     iterations: int = 50, step: float = 10.0, reg_param: float = 1e-6,
                     tol: float = 1e-3) -> DataFrame:
    """Split, fit the dictionary on train, one-hot encode, train, and compare with the baseline."""
    out = out_dir or run_dir(spark, "ctr_model_report")
    lines, dictionary, vectors, model, table = _train_one_hot(
        spark, data_dir, out, iterations=iterations, step=step, reg_param=reg_param, tol=tol)
    invalid = lines.invalid.count()
    rate = label_rate(lines.split("train"))
    scored = _score(vectors.filter(F.col("split").isin("train", "validation")), model, table)
    return loss_report(scored, rate).select(
        "split", "rows", "label_rate", "baseline_loss", "model_loss",
        F.lit(dictionary.size).cast("bigint").alias("dictionary_size"),
        F.lit(invalid).cast("bigint").alias("invalid_lines"))


def hashed_model_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, **training) -> DataFrame:
    """Train on hashed vectors and report baseline and model loss for every split."""
    out = out_dir or run_dir(spark, "hashed_model_report")
    lines = SplitLines.of(read_log_lines(spark, data_dir))
    vectors = write_table(hashed_lines(lines.lines), f"{out}/vectors")
    model = train(vectors.filter(F.col("split") == "train"), HASH_BUCKETS, **training)
    table = model.write(spark, f"{out}/model")
    rate = label_rate(vectors.filter(F.col("split") == "train"))
    return loss_report(_score(vectors, model, table), rate)


# Stored models and the supplied vocab ---------------------------------------

def one_hot_lines_with_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot vectors of every valid line under the supplied vocab."""
    vocab = checked_dictionary(read_table(spark, data_dir, "vocab"))
    lines = src.valid_observations(read_log_lines(spark, data_dir))
    return one_hot_lines(lines, vocab, ("label",)).select(
        *LINE_KEY, "label", "size", "indices", "values")


def score_log_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every valid line with every stored model and write the probabilities."""
    out = out_dir or run_dir(spark, "score_log_lines")
    vocab = checked_dictionary(read_table(spark, data_dir, "vocab"))
    models = read_table(spark, data_dir, "models")
    weights = read_table(spark, data_dir, "model_weights")
    rows = require_valid_models(models, weights, vocab.size)
    lines = src.valid_observations(read_log_lines(spark, data_dir))
    scores = stored_model_scores(lines, LINE_KEY, (), vocab, models, weights, rows)
    return write_table(scores.select("model_id", *LINE_KEY, "p"), f"{out}/scores")

