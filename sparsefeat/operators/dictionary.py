"""One-hot dictionaries: profiling pairs, fitting, validating and looking up.

The key is the pair ``(feature_id, value)``: one value at two positions gets
two indices, and all features share one index space.  A fitted dictionary
numbers the distinct pairs ``0..n-1`` in ascending feature id, then value in
UTF-8 byte order, so the numbering is repeatable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsefeat.operators.indexing import with_row_index
from sparsefeat.operators.joins import lookup_join

PAIR = ["feature_id", "value"]


class InvalidDictionaryError(ValueError):
    """The dictionary does not map pairs one-to-one onto 0..n-1."""


def pair_entries(obs: DataFrame, keys: list[str], carry: tuple[str, ...] = ()) -> DataFrame:
    """Long form: one row per pair of each observation (pairs are distinct per row)."""
    return (obs.select(*keys, *carry, F.explode("feats").alias("_p"))
            .select(*keys, *carry, F.col("_p.feature_id").alias("feature_id"),
                    F.col("_p.value").alias("value")))


def distinct_features(obs: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct pairs with the number of observations holding each."""
    return pair_entries(obs, keys).groupBy(*PAIR).agg(F.count(F.lit(1)).alias("rows"))


def feature_cardinality(features: DataFrame) -> DataFrame:
    """Distinct values per position, from ``distinct_features`` of positional rows.

    With one value per position per row, the rows of a position's pairs add
    up to the number of rows having that position.
    """
    return (features.groupBy("feature_id")
            .agg(F.count(F.lit(1)).alias("distinct_values"), F.sum("rows").alias("lines")))


def fit_dictionary(features: DataFrame) -> DataFrame:
    """Number distinct pairs 0..n-1 by ``(feature_id, value)``."""
    return (with_row_index(features.select(*PAIR).distinct(), PAIR, "idx")
            .select(*PAIR, F.col("idx").cast("int").alias("idx")))


def extend_dictionary(saved: Dictionary, arrived: DataFrame) -> DataFrame:
    """``saved`` with the pairs of ``arrived`` (``feature_id``, ``value``, ``day``) that it lacks.

    Saved pairs keep their index, so earlier vectors and models stay valid.  New ones get
    the next indices, by the day on which they first came (``added_on``) and then by pair:
    one run over several days gives the same as a run for each.
    """
    first = arrived.groupBy(*PAIR).agg(F.min("day").alias("added_on"))
    new = lookup_join(first, saved.table.select(*PAIR), PAIR, saved.size, "left_anti")
    added = with_row_index(new, ["added_on", *PAIR], "_place").select(
        *PAIR, (F.col("_place") + saved.size).cast("int").alias("idx"), "added_on")
    known = saved.table if "added_on" in saved.table.columns else saved.table.withColumn(
        "added_on", F.lit(None).cast("date"))
    return known.select(*PAIR, "idx", "added_on").unionByName(added)


def dictionary_stats(vocab: DataFrame) -> DataFrame:
    """One row: rows, entries, pairs, indices, min_idx, max_idx, valid.

    Identical rows count once as an entry.
    """
    entries = vocab.groupBy("feature_id", "value", "idx").agg(F.count(F.lit(1)).alias("_copies"))
    stats = entries.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("feature_id", "value").alias("pairs"),
        F.count_distinct("idx").alias("indices"),
        F.min("idx").cast("int").alias("min_idx"),
        F.max("idx").cast("int").alias("max_idx"))
    valid = ((F.col("pairs") == F.col("entries")) & (F.col("indices") == F.col("entries"))
             & (F.col("min_idx") == 0) & (F.col("max_idx") == F.col("entries") - 1))
    return stats.select("rows", "entries", "pairs", "indices", "min_idx", "max_idx",
                        F.coalesce(valid, F.lit(False)).alias("valid"))


@dataclass(frozen=True)
class Dictionary:
    """A validated dictionary table and its size."""
    table: DataFrame
    size: int


def checked_dictionary(vocab: DataFrame) -> Dictionary:
    """Validate a supplied dictionary; raise when it is not one-to-one onto 0..n-1."""
    stats = dictionary_stats(vocab).first()
    if not stats["valid"]:
        raise InvalidDictionaryError(
            f"invalid dictionary: entries={stats['entries']} pairs={stats['pairs']} "
            f"indices={stats['indices']} min_idx={stats['min_idx']} max_idx={stats['max_idx']}")
    table = vocab.select("feature_id", "value", F.col("idx").cast("int").alias("idx")).distinct()
    return Dictionary(table, int(stats["entries"]))


def dictionary_lookup(pairs: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Membership and index of each distinct pair, with the dictionary size."""
    return (lookup_join(pairs.select(*PAIR).distinct(), dictionary.table, PAIR,
                        dictionary.size)
            .select(*PAIR, F.col("idx").isNotNull().alias("found"), "idx",
                    F.lit(dictionary.size).cast("bigint").alias("dictionary_size")))
