"""Jobs over ragged observations (``feature_rows``) and the shared tables.

``events`` and ``documents`` / ``labels`` are shaped as click-log style
observations so that the same split, encoders and trainer apply to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsefeat.config import materialize, run_dir, write_table
from sparsefeat.functions.vectors import from_dense
from sparsefeat.operators.dictionary import Dictionary, distinct_features, fit_dictionary
from sparsefeat.operators.hashing import bucket_comparison as compare_buckets
from sparsefeat.operators.hashing import hash_features, hash_mapping as map_tokens
from sparsefeat.operators.logistic import train_logistic
from sparsefeat.operators.metrics import label_rate
from sparsefeat.operators.onehot import one_hot
from sparsefeat.operators.scoring import predict_proba
from sparsefeat.operators.splits import random_split
from sparsefeat.plans.model_report import loss_report
from sparsefeat.sources.documents import documents_as_observations
from sparsefeat.sources.events import events_as_observations
from sparsefeat.sources.feature_rows import feature_row_observations
from sparsefeat.sources.feature_rows import feature_rows_to_observations as to_long
from sparsefeat.sources.tables import read_table

ROW_KEY = ["row_id"]
HASH_BUCKETS = 2**15


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_row_observations(read_table(spark, data_dir, "feature_rows"))


def feature_rows_to_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (row_id, feature_id, value) entries of the ragged pair lists."""
    return to_long(read_table(spark, data_dir, "feature_rows"))


def hash_mapping(spark: SparkSession, data_dir: str, num_buckets: int = HASH_BUCKETS) -> DataFrame:
    """Each row's distinct tokens and their buckets."""
    return map_tokens(_rows(spark, data_dir), num_buckets, ROW_KEY)


def bucket_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket counts of every row under 4 and under 100 buckets, side by side."""
    return compare_buckets(_rows(spark, data_dir), [4, 100], ROW_KEY)


def one_hot_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit a dictionary over all rows, write it, and one-hot encode every row."""
    out = out_dir or run_dir(spark, "one_hot_dataset")
    rows = _rows(spark, data_dir)
    table = write_table(fit_dictionary(distinct_features(rows, ROW_KEY)), f"{out}/dictionary")
    dictionary = Dictionary(table, table.count())
    return one_hot(rows, dictionary, ROW_KEY).select(
        "row_id", "label", "size", "indices", "values")


def fitted_model_report(obs: DataFrame, key: str, out: str, splits: tuple[str, ...],
                        step: float, iterations: int = 50, reg_param: float = 1e-6,
                        pool: dict | None = None) -> DataFrame:
    """Split labelled observations by ``key``, fit dictionary and model on train, report.

    ``pool`` renames splits before reporting (for example validation and test
    pooled as held-out rows).
    """
    split = random_split(obs.filter(F.col("label").isNotNull()), F.col(key))
    if pool:
        mapping = F.create_map(*[F.lit(x) for kv in pool.items() for x in kv])
        split = split.withColumn("split", F.coalesce(mapping[F.col("split")], F.col("split")))
    split = write_table(split, f"{out}/observations")
    train = split.filter(F.col("split") == "train")
    table = write_table(fit_dictionary(distinct_features(train, [key])), f"{out}/dictionary")
    dictionary = Dictionary(table, table.count())
    vectors = write_table(one_hot(split.filter(F.col("split").isin(*splits)), dictionary, [key],
                                  ("split", "label")), f"{out}/vectors")
    model = train_logistic(vectors.filter(F.col("split") == "train"), dictionary.size,
                           iterations, step, reg_param, values=None)
    model_table = model.write(spark=obs.sparkSession, path=f"{out}/model")
    scored = predict_proba(vectors, model_table.filter(F.col("idx") >= 0), dictionary.size,
                           model.intercept, [key], ("split", "label"))
    return loss_report(scored, label_rate(train))


def feature_rows_model_report(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """One-hot click model on labelled feature_rows, with baseline and model loss per split.

    The project's settings (50 iterations, step 10, L2 1e-6) apply; on the
    larger tables they give the lowest held-out loss among the steps tried.
    """
    out = out_dir or run_dir(spark, "feature_rows_model_report")
    return fitted_model_report(_rows(spark, data_dir), "row_id", out,
                               ("train", "validation", "test"), step=10.0)


def documents_quality_model(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Document quality from language, source, length class and words; train vs held-out."""
    out = out_dir or run_dir(spark, "documents_quality_model")
    obs = documents_as_observations(read_table(spark, data_dir, "documents"),
                                    read_table(spark, data_dir, "labels"))
    return fitted_model_report(obs, "doc_id", out, ("train", "held_out"), step=0.5,
                               pool={"validation": "held_out", "test": "held_out"})


def events_hashed_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         iterations: int = 10) -> DataFrame:
    """Hashed click model over events shaped as a click log, ten iterations, no early stop."""
    out = out_dir or run_dir(spark, "events_hashed_report")
    obs = random_split(events_as_observations(read_table(spark, data_dir, "events")),
                       F.col("event_id"))
    # Events have no unique key; a checkpoint fixes a generated row id for scoring.
    keyed = obs.withColumn("_row", F.monotonically_increasing_id())
    vectors = materialize(hash_features(keyed, HASH_BUCKETS, ["_row"], ("split", "label")))
    model = train_logistic(vectors.filter(F.col("split") == "train"), HASH_BUCKETS,
                           iterations=iterations, tol=0.0)
    table = model.write(spark, f"{out}/model")
    rate = label_rate(vectors.filter(F.col("split") == "train"))
    scored = predict_proba(vectors, table.filter(F.col("idx") >= 0), HASH_BUCKETS,
                           model.intercept, ["_row"], ("split", "label"))
    return loss_report(scored, rate).withColumn("intercept", F.lit(model.intercept))


def vectors_from_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dense lists of ``embeddings`` as sparse vectors, to be used beside encoded features."""
    size, indices, values = from_dense(F.col("embedding"))
    return read_table(spark, data_dir, "embeddings").select(
        "vec_id", size.alias("size"), indices.alias("indices"), values.alias("values"))
