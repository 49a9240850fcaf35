"""Jobs over structured impressions, the supplied vocab and stored models.

Impressions are de-duplicated by ``imp_id`` (copies are identical) and shaped
into the 39 positional pairs of the log-line layout.  Stored models are either
``one_hot`` over the vocab indices or ``hashed`` over ``num_features`` buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsefeat.config import run_dir, spread, write_table
from sparsefeat.functions.loss import log_loss
from sparsefeat.functions.time import utc_day
from sparsefeat.operators.dictionary import (PAIR, Dictionary, checked_dictionary,
                                             dictionary_stats, distinct_features, fit_dictionary)
from sparsefeat.operators.hashing import hash_features as hash_vectors
from sparsefeat.operators.joins import lookup_join
from sparsefeat.operators.logistic import train_logistic
from sparsefeat.operators.metrics import label_rate
from sparsefeat.operators.onehot import one_hot as encode, one_hot_strict as encode_strict
from sparsefeat.operators.scoring import model_check as check_models
from sparsefeat.operators.scoring import predict_proba, require_valid_models, stored_model_dots
from sparsefeat.operators.scoring import stored_model_scores
from sparsefeat.operators.splits import random_split
from sparsefeat.operators.vectors import density_summary, weights_vector
from sparsefeat.plans.model_report import loss_report
from sparsefeat.sources import impressions as src
from sparsefeat.sources.tables import read_table

KEY = ["imp_id"]
HASH_BUCKETS = 2**15
VECTOR_COLUMNS = ["imp_id", "label", "size", "indices", "values"]


def _impressions(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return src.impressions_to_observations(read_table(spark, data_dir, "impressions"), keep)


def _vocab(spark: SparkSession, data_dir: str) -> Dictionary:
    return checked_dictionary(read_table(spark, data_dir, "vocab"))


def impressions_to_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per imp_id: label and the 39 positional pairs."""
    return _impressions(spark, data_dir)


# Profiling --------------------------------------------------------------------

def approx_feature_cardinality(spark: SparkSession, data_dir: str,
                               rsd: float = 0.01) -> DataFrame:
    """Approximate distinct values per field (HyperLogLog++), exact impression count.

    Copies of an impression are identical and do not change the distinct
    values, so the sketch reads the raw rows without de-duplication.  Each
    pair is folded to a 64-bit hash, and one sketch per feature id is built
    with partial aggregation: the shuffle carries a fixed-size sketch per
    partition and feature, whatever the number of distinct values.
    """
    imps = read_table(spark, data_dir, "impressions")
    rows = imps.select("imp_id").distinct().count()
    pairs = spread(imps.select(*src.FEATURE_FIELDS)).select(F.inline(src.pairs_column()))
    return pairs.groupBy("feature_id").agg(
        F.approx_count_distinct(F.xxhash64("value"), rsd).cast("double")
        .alias("distinct_estimate")).select(
        "feature_id", "distinct_estimate", F.lit(rows).cast("bigint").alias("rows"))


def approx_frequent_values(spark: SparkSession, data_dir: str,
                           min_share: float = 0.01) -> DataFrame:
    """Per field, values holding at least ``min_share`` of impressions, with counts.

    Counts are exact here (a word count with map-side combining, so hot
    values never concentrate in one task); every value at or above the share
    is returned, with ``estimate`` its count and ``share`` its fraction.
    """
    obs = _impressions(spark, data_dir)
    n = obs.count()
    counts = (obs.select(F.explode("feats").alias("_p"))
              .groupBy("_p.feature_id", "_p.value").agg(F.count(F.lit(1)).alias("_c")))
    floor = min_share * n
    return counts.filter(F.col("_c") >= F.lit(floor)).select(
        "feature_id", "value", F.col("_c").cast("double").alias("estimate"),
        (F.col("_c") / F.lit(float(max(n, 1)))).alias("share"))


# The supplied vocab -----------------------------------------------------------

def load_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation figures of the supplied vocab as a one-hot dictionary."""
    return dictionary_stats(read_table(spark, data_dir, "vocab"))


def vocab_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per field: share of impressions and of distinct values found in the vocab."""
    vocab = _vocab(spark, data_dir)
    obs = _impressions(spark, data_dir)
    rows = obs.count()
    values = (obs.select(F.explode("feats").alias("_p"))
              .groupBy("_p.feature_id", "_p.value").agg(F.count(F.lit(1)).alias("_c")))
    found = lookup_join(values, vocab.table, PAIR, vocab.size, "left")
    return found.groupBy("feature_id").agg(
        F.lit(rows).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("idx").isNotNull(), F.col("_c"))), F.lit(0))
        .cast("bigint").alias("covered"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.count("idx").alias("distinct_covered")).select(
        "feature_id", "rows", "covered",
        (F.col("covered") / F.col("rows")).alias("coverage"), "distinct_values",
        "distinct_covered")


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot vectors of every impression under the vocab; unknown pairs dropped."""
    return encode(_impressions(spark, data_dir), _vocab(spark, data_dir), KEY).select(
        *VECTOR_COLUMNS)


def one_hot_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``one_hot``, but fail naming a pair the vocab lacks."""
    return encode_strict(_impressions(spark, data_dir), _vocab(spark, data_dir), KEY).select(
        *VECTOR_COLUMNS)


def hash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed count vectors of 32,768 buckets, one per impression."""
    return hash_vectors(_impressions(spark, data_dir), HASH_BUCKETS, KEY).select(*VECTOR_COLUMNS)


def impression_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean density of impression vectors under the vocab and under hashing."""
    obs = _impressions(spark, data_dir)
    vocab = _vocab(spark, data_dir)
    one = density_summary(encode(obs, vocab, KEY, ()), vocab.size, "one_hot")
    hashed = density_summary(hash_vectors(obs, HASH_BUCKETS, KEY, ()), HASH_BUCKETS, "hashed")
    return one.unionByName(hashed)


# Stored models ----------------------------------------------------------------

def _stored(spark: SparkSession, data_dir: str):
    vocab = _vocab(spark, data_dir)
    models = read_table(spark, data_dir, "models")
    weights = read_table(spark, data_dir, "model_weights")
    return vocab, models, weights


def model_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored model: index range, repeated indices and size agreement."""
    vocab_size = dictionary_stats(read_table(spark, data_dir, "vocab")).first()["entries"]
    return check_models(read_table(spark, data_dir, "models"),
                        read_table(spark, data_dir, "model_weights"), vocab_size)


def sparse_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored model's weights as one canonical sparse vector."""
    models = read_table(spark, data_dir, "models")
    weights = read_table(spark, data_dir, "model_weights")
    bad = check_models(models, weights, -1).filter(
        (F.col("out_of_range") > 0) | (F.col("distinct_idx") != F.col("weight_rows"))).limit(1).collect()
    if bad:
        raise ValueError(f"model {bad[0]['model_id']} has an index outside its size or repeated")
    return weights_vector(models, weights)


def dot_with_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored model and impression, the dot product with the model's weights."""
    vocab, models, weights = _stored(spark, data_dir)
    rows = require_valid_models(models, weights, vocab.size)
    dots = stored_model_dots(_impressions(spark, data_dir), KEY, (), vocab, models, weights, rows)
    return dots.select("model_id", "imp_id", "dot")


def _scores(spark: SparkSession, data_dir: str, labelled: bool,
            keep: tuple[str, ...] = ()) -> DataFrame:
    vocab, models, weights = _stored(spark, data_dir)
    rows = require_valid_models(models, weights, vocab.size)
    obs = _impressions(spark, data_dir, keep)
    if labelled:
        obs = obs.filter(F.col("label").isNotNull())
    carry = ("label", *keep) if labelled else keep
    return stored_model_scores(obs, KEY, carry, vocab, models, weights, rows)


def score_impressions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate vocab and models, score every impression with every model, write the scores."""
    out = out_dir or run_dir(spark, "score_impressions")
    scores = _scores(spark, data_dir, labelled=False).select("model_id", "imp_id", "p")
    return write_table(scores, f"{out}/scores")


def labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """``model_id, imp_id, label, p`` of every stored model on the labelled impressions."""
    return _scores(spark, data_dir, labelled=True)


def impression_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored model and labelled impression: probability and log loss."""
    return labelled_scores(spark, data_dir).select("model_id", "imp_id", "label", "p",
                                                   log_loss(F.col("p"), F.col("label")).alias("loss"))


def daily_evaluation(scores: DataFrame) -> DataFrame:
    """Per model and event day: rows, positives, expected positives and mean loss."""
    return scores.groupBy("model_id", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("label") == 1.0, 1)).alias("positives"),
        F.sum("p").alias("expected_positives"),
        F.avg(log_loss(F.col("p"), F.col("label"))).alias("model_loss"))


def evaluate_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored model and UTC event day: log loss and calibration on labelled impressions."""
    scores = _scores(spark, data_dir, labelled=True, keep=("event_time",))
    return daily_evaluation(scores.withColumn("day", utc_day(F.col("event_time"))))


# Training on impressions --------------------------------------------------------

def impressions_model_report(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None, **training) -> DataFrame:
    """Split labelled impressions by imp_id, fit the dictionary on train, train and report."""
    out = out_dir or run_dir(spark, "impressions_model_report")
    obs = _impressions(spark, data_dir).filter(F.col("label").isNotNull())
    obs = write_table(random_split(obs, F.col("imp_id")), f"{out}/observations")
    train = obs.filter(F.col("split") == "train")
    table = write_table(fit_dictionary(distinct_features(train, KEY)), f"{out}/dictionary")
    dictionary = Dictionary(table, table.count())
    vectors = write_table(encode(obs.filter(F.col("split").isin("train", "validation")), dictionary, KEY,
                                 ("split", "label")), f"{out}/vectors")
    model = train_logistic(vectors.filter(F.col("split") == "train"), dictionary.size,
                           values=None, **training)
    model_table = model.write(spark, f"{out}/model")
    scored = predict_proba(vectors, model_table.filter(F.col("idx") >= 0), dictionary.size,
                           model.intercept, KEY, ("split", "label"))
    return loss_report(scored, label_rate(train)).withColumn(
        "dictionary_size", F.lit(dictionary.size).cast("bigint"))
