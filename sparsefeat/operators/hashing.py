"""Feature hashing: observations to count vectors of a fixed number of buckets.

Tokens are ``value || feature_id`` (see ``functions.hashing``).  A token that
occurs twice in one observation counts once; different tokens in one bucket add
up; there is no sign hash.  Nothing is fitted, so every row is encoded on its
own, in one projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparsefeat.functions.hashing import digest_bucket, token
from sparsefeat.functions.vectors import counts_of_sorted


def tokens_of(feats: Column) -> Column:
    """Distinct tokens of an observation's pairs."""
    return F.array_distinct(F.transform(
        F.coalesce(feats, F.array()),
        lambda p: token(p.getField("feature_id"), p.getField("value"))))


def digests_of(tokens: Column) -> Column:
    return F.transform(tokens, lambda t: F.md5(t))


def buckets_of(digests: Column, num_buckets: int) -> Column:
    """Ascending buckets of the digests, with repeats."""
    return F.sort_array(F.transform(digests, lambda d: digest_bucket(d, num_buckets)))


def hashed_indices(feats: Column, num_buckets: int) -> Column:
    """Ascending distinct buckets of ``feats`` (the indices of its hashed vector)."""
    return F.array_distinct(buckets_of(digests_of(tokens_of(feats)), num_buckets))


def hash_features(obs: DataFrame, num_buckets: int, keys: list[str],
                  carry: tuple[str, ...] = ("label",)) -> DataFrame:
    """``keys, carry, size, indices, values``: hashed count vectors, one per row."""
    staged = obs.select(*keys, *carry,
                        buckets_of(digests_of(tokens_of(F.col("feats"))), num_buckets).alias("_b"))
    indices, values = counts_of_sorted(F.col("_b"))
    return staged.select(*keys, *carry, F.lit(int(num_buckets)).alias("size"),
                         indices.alias("indices"), values.alias("values"))


def hash_mapping(obs: DataFrame, num_buckets: int, keys: list[str]) -> DataFrame:
    """One row per distinct ``(row, token)`` with its bucket."""
    return (obs.select(*keys, F.explode(tokens_of(F.col("feats"))).alias("token"))
            .select(*keys, "token", digest_bucket(F.md5("token"), num_buckets).alias("bucket")))


def _tag_with_size(n: int):
    def tag(e):
        return F.struct(F.lit(int(n)).alias("num_buckets"), e.getField("bucket").alias("bucket"),
                        e.getField("count").alias("count"))
    return tag


def bucket_comparison(obs: DataFrame, sizes: list[int], keys: list[str]) -> DataFrame:
    """One row per ``(row, num_buckets, bucket)`` holding tokens, with the token count."""
    # Sorted buckets are staged as columns: the count expressions read each
    # several times, and a column is not recomputed per read.
    staged = obs.select(*keys, digests_of(tokens_of(F.col("feats"))).alias("_d"))
    staged = staged.select(*keys, *[buckets_of(F.col("_d"), n).alias(f"_b{n}") for n in sizes])
    per_size = []
    for n in sizes:
        indices, values = counts_of_sorted(F.col(f"_b{n}"))
        per_size.append(F.transform(F.arrays_zip(indices.alias("bucket"), values.alias("count")),
                                    _tag_with_size(n)))
    return (staged.select(*keys, F.explode(F.concat(*per_size)).alias("_e"))
            .select(*keys, "_e.num_buckets", "_e.bucket", "_e.count"))


def hash_collision_report(obs: DataFrame, sizes: list[int]) -> DataFrame:
    """Per bucket count: tokens, used buckets, tokens sharing a bucket, collided rows."""
    staged = obs.select(tokens_of(F.col("feats")).alias("_t"))
    staged = staged.select("_t", digests_of(F.col("_t")).alias("_d"))
    # Per row: does any bucket hold two distinct tokens?  Narrow, no shuffle.
    collided = staged.agg(*[
        F.count(F.when(F.size(F.array_distinct(buckets_of(F.col("_d"), n))) < F.size("_t"), 1))
        .alias(f"c{n}") for n in sizes])
    tokens = staged.select(F.explode("_t").alias("token")).distinct()
    per_token = tokens.select(F.explode(F.array(*[
        F.struct(F.lit(int(n)).alias("num_buckets"),
                 digest_bucket(F.md5("token"), n).alias("bucket")) for n in sizes])).alias("_e"))
    per_bucket = per_token.groupBy("_e.num_buckets", "_e.bucket").agg(
        F.count(F.lit(1)).alias("_n"))
    summary = per_bucket.groupBy("num_buckets").agg(
        F.count(F.lit(1)).alias("used_buckets"),
        F.coalesce(F.sum(F.when(F.col("_n") >= 2, F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("shared_tokens"),
        F.sum("_n").cast("bigint").alias("tokens"))
    lines = collided.select(F.explode(F.array(*[
        F.struct(F.lit(int(n)).alias("num_buckets"), F.col(f"c{n}").alias("collided_lines"))
        for n in sizes])).alias("_c")).select("_c.*")
    # One row per bucket count: a broadcast bounded by len(sizes).
    return (summary.join(F.broadcast(lines), "num_buckets", "right")
            .select(F.col("num_buckets").cast("int"),
                    F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
                    F.coalesce("used_buckets", F.lit(0)).cast("bigint").alias("used_buckets"),
                    F.coalesce("shared_tokens", F.lit(0)).cast("bigint").alias("shared_tokens"),
                    F.col("collided_lines").cast("bigint")))
