"""Dot products, click probabilities and stored-model validation.

Weights within the broadcast limit go to every task, and each vector is scored
where it is, in one projection (see ``operators.local_tables``).  Under a wider
model, the distinct indices of each block of vectors are joined to the model's
weights, and the products are summed in the block (see ``operators.block_lookup``).  Either way an index without a
weight adds 0, and an empty vector gives a dot product of 0 and a margin equal
to the intercept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sparsefeat.config import broadcast_rows
from sparsefeat.functions.hashing import digest_bucket
from sparsefeat.functions.loss import clamped_sigmoid
from sparsefeat.operators.block_lookup import found_in_blocks, in_blocks
from sparsefeat.operators.dictionary import PAIR, Dictionary
from sparsefeat.operators.hashing import buckets_of, digests_of, tokens_of
from sparsefeat.operators.joins import lookup_join
from sparsefeat.operators.local_tables import fits, index_lookup, local_dot, local_model_dots


class InvalidModelError(ValueError):
    """A stored model does not fit its encoding."""


def dot_with_weights(vectors: DataFrame, weights: DataFrame, weight_rows: int,
                     keys: list[str], carry: tuple[str, ...] = ()) -> DataFrame:
    """``keys, carry, dot``: sparse vector times a weight table ``idx, weight``."""
    if fits(vectors, weight_rows):
        return vectors.select(*keys, *carry, local_dot(weights)(F.col("indices"), F.col("values")).alias("dot"))
    def summed(block: pa.Table, rows: np.ndarray, places: np.ndarray, weight: np.ndarray) -> pa.Array:
        values = block["values"].combine_chunks().flatten().to_numpy()[places]
        return pa.array(np.bincount(rows, weights=values * weight, minlength=len(block)), pa.float64())

    found = found_in_blocks(
        in_blocks(vectors.select(*keys, *carry, "values", "indices"), "indices"), ["idx"],
        lambda entries: lookup_join(entries, weights.select("idx", "weight"), ["idx"], weight_rows, "left", True),
        "weight", summed, "dot", DoubleType())
    return found.select(*keys, *carry, "dot")


def predict_proba(vectors: DataFrame, weights: DataFrame, weight_rows: int, intercept: float,
                  keys: list[str], carry: tuple[str, ...] = ()) -> DataFrame:
    """``keys, carry, p``: sigmoid of ``x.w + b`` with the margin clamped to [-20, 20]."""
    dots = dot_with_weights(vectors, weights, weight_rows, keys, carry)
    return dots.select(*keys, *carry,
                       clamped_sigmoid(F.col("dot") + F.lit(float(intercept))).alias("p"))


def model_check(models: DataFrame, model_weights: DataFrame, vocab_size: int) -> DataFrame:
    """Per model: weight rows, distinct and out-of-range indices, size agreement, validity."""
    sized = model_weights.join(models.select("model_id", "num_features"), "model_id")
    stats = sized.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("weight_rows"),
        F.count_distinct("idx").alias("distinct_idx"),
        F.count(F.when((F.col("idx") < 0) | (F.col("idx") >= F.col("num_features")), 1))
        .alias("out_of_range"),
        F.count(F.when(F.col("weight") != 0.0, 1)).alias("nonzero"),
        F.max(F.abs("weight")).alias("max_abs_weight"))
    size_ok = F.when(F.col("encoding") == "hashed", F.lit(True)).otherwise(
        (F.col("encoding") == "one_hot") & (F.col("num_features") == F.lit(int(vocab_size))))
    checked = models.select("model_id", "encoding", "num_features").join(stats, "model_id", "left")
    return checked.select(
        "model_id", "encoding",
        F.coalesce("weight_rows", F.lit(0)).cast("bigint").alias("weight_rows"),
        F.coalesce("distinct_idx", F.lit(0)).cast("bigint").alias("distinct_idx"),
        F.coalesce("out_of_range", F.lit(0)).cast("bigint").alias("out_of_range"),
        F.coalesce("nonzero", F.lit(0)).cast("bigint").alias("nonzero"),
        "max_abs_weight", size_ok.alias("size_ok")).withColumn(
        "valid", (F.col("out_of_range") == 0) & (F.col("distinct_idx") == F.col("weight_rows"))
        & F.col("size_ok"))


def require_valid_models(models: DataFrame, model_weights: DataFrame, vocab_size: int) -> list:
    """Raise ``InvalidModelError`` unless every model is valid; return the model rows."""
    bad = model_check(models, model_weights, vocab_size).filter(~F.col("valid")).limit(5).collect()
    if bad:
        raise InvalidModelError("invalid models: " + ", ".join(
            f"{r['model_id']} (out_of_range={r['out_of_range']}, rows={r['weight_rows']}, "
            f"distinct_idx={r['distinct_idx']}, size_ok={r['size_ok']})" for r in bad))
    return models.select("model_id", "encoding", "num_features", "intercept").collect()


def _encoding_key(encoding, num_features):
    return F.when(encoding == "one_hot", F.lit("one_hot")).otherwise(
        F.concat(F.lit("hashed:"), num_features.cast("string")))


def _bucket_entry(entry, n: int):
    def make(digest):
        null = F.lit(None)
        return entry(F.lit(f"hashed:{n}"), null, null, digest_bucket(digest, n))
    return make


def _local_model_dots(obs: DataFrame, keys: list[str], carry: tuple[str, ...], dictionary: Dictionary,
                      model_weights: DataFrame, model_rows: list) -> DataFrame:
    """As ``stored_model_dots``, with no shuffle: all lookups happen inside the tasks."""
    encodings = sorted({0 if r["encoding"] == "one_hot" else int(r["num_features"]) for r in model_rows})
    staged = obs.select(*keys, *carry, "feats", digests_of(tokens_of(F.col("feats"))).alias("_d"))
    staged = staged.select(*keys, *carry, *[
        (buckets_of(F.col("_d"), n) if n else index_lookup(dictionary)(F.col("feats"))).alias(f"_{n}")
        for n in encodings])
    models = [(r["model_id"], encodings.index(0 if r["encoding"] == "one_hot" else int(r["num_features"])))
              for r in model_rows]
    dots = local_model_dots(model_weights, models)(*[F.col(f"_{n}") for n in encodings])
    # One element for each stored model, in the order of ``model_rows``.
    known = F.array(*[F.struct(F.lit(r["model_id"]).alias("model_id"), F.lit(r["intercept"]).alias("intercept"))
                      for r in model_rows])
    return (staged.select(*keys, *carry, F.explode(F.arrays_zip(known.alias("model"), dots.alias("dot"))).alias("_m"))
            .select("_m.model.model_id", *keys, *carry, "_m.model.intercept", "_m.dot"))


def stored_model_dots(obs: DataFrame, keys: list[str], carry: tuple[str, ...],
                      dictionary: Dictionary, models: DataFrame, model_weights: DataFrame,
                      model_rows: list, weight_rows: int | None = None) -> DataFrame:
    """``model_id, keys, carry, intercept, dot`` for every model and observation.

    A one-hot model reads the dictionary index of each distinct pair found; a
    hashed model with ``N`` features reads bucket ``N`` of each distinct token.
    Where dictionary and weights are within the broadcast limit, all models
    are scored in one projection.  Otherwise each observation is still read
    once: its pairs, its bucketed tokens for every hashed size and one entry
    without an index per encoding (which keeps empty vectors scored) go into
    one array, exploded once and looked up in the dictionary once; hashed and
    index-less entries carry no pair and so never match it.
    """
    if weight_rows is None:
        weight_rows = model_weights.count()
    if model_rows and fits(obs, dictionary.size) and fits(obs, weight_rows):
        return _local_model_dots(obs, keys, carry, dictionary, model_weights, model_rows)
    hashed_sizes = sorted({int(r["num_features"]) for r in model_rows if r["encoding"] == "hashed"})
    has_one_hot = any(r["encoding"] == "one_hot" for r in model_rows)
    encodings = (["one_hot"] if has_one_hot else []) + [f"hashed:{n}" for n in hashed_sizes]

    def entry(enc, feature_id, value, idx):
        return F.struct(enc.alias("enc"), feature_id.cast("int").alias("feature_id"),
                        value.cast("string").alias("value"), idx.cast("int").alias("idx"))

    null = F.lit(None)
    parts = [F.array(*[entry(F.lit(e), null, null, null) for e in encodings])]
    if has_one_hot:
        parts.append(F.transform(F.col("feats"), lambda p: entry(
            F.lit("one_hot"), p.getField("feature_id"), p.getField("value"), null)))
    staged = obs.select(*keys, *carry, "feats")
    if hashed_sizes:
        staged = staged.withColumn("_d", F.transform(tokens_of(F.col("feats")), lambda t: F.md5(t)))
        for n in hashed_sizes:
            parts.append(F.transform(F.col("_d"), _bucket_entry(entry, n)))
    entries = (staged.select(*keys, *carry, F.explode(F.concat(*parts)).alias("_e"))
               .select(*keys, *carry, "_e.enc", "_e.feature_id", "_e.value",
                       F.col("_e.idx").alias("_idx")))
    if has_one_hot:
        found = lookup_join(entries, dictionary.table, PAIR, dictionary.size, "left")
        entries = found.withColumn("idx", F.coalesce("idx", "_idx"))
    else:
        entries = entries.withColumnRenamed("_idx", "idx")
    model_keys = models.select("model_id", "intercept",
                               _encoding_key(F.col("encoding"), F.col("num_features")).alias("enc"))
    # The model registry is collected above, so its row count is known here.
    if len(model_rows) <= broadcast_rows(obs.sparkSession):
        model_keys = F.broadcast(model_keys)
    per_model = entries.select(*keys, *carry, "enc", "idx").join(model_keys, "enc")
    weighted = lookup_join(per_model, model_weights.select("model_id", "idx", "weight"),
                           ["model_id", "idx"], weight_rows, "left")
    return weighted.groupBy("model_id", *keys, *carry, "intercept").agg(
        F.coalesce(F.sum("weight"), F.lit(0.0)).alias("dot"))


def stored_model_scores(obs: DataFrame, keys: list[str], carry: tuple[str, ...],
                        dictionary: Dictionary, models: DataFrame, model_weights: DataFrame,
                        model_rows: list, weight_rows: int | None = None) -> DataFrame:
    """``model_id, keys, carry, p`` with ``p = sigmoid(clamp(dot + intercept))``."""
    dots = stored_model_dots(obs, keys, carry, dictionary, models, model_weights, model_rows,
                             weight_rows)
    return dots.select("model_id", *keys, *carry,
                       clamped_sigmoid(F.col("dot") + F.col("intercept")).alias("p"))
