"""One-hot encoding against a dictionary.

Each observation becomes a vector of the dictionary's size with 1.0 at the
index of each distinct pair found.  ``one_hot`` drops unknown pairs and keeps
every observation (possibly with empty lists); ``one_hot_strict`` fails on the
first unknown pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from sparsefeat.functions.vectors import ones_like
from sparsefeat.operators.block_lookup import Blocks, found_in_blocks, in_blocks
from sparsefeat.operators.dictionary import PAIR, Dictionary
from sparsefeat.operators.joins import lookup_join
from sparsefeat.operators.local_tables import ascending, fits, index_lookup


class UnknownPairError(ValueError):
    """An observation holds a pair that the dictionary lacks."""


def pair_blocks(obs: DataFrame, keys: list[str], carry: tuple[str, ...] = ()) -> Blocks:
    """The observations in blocks, for any number of wide dictionaries."""
    return in_blocks(obs.select(*keys, *carry, "feats"), "feats")


def one_hot_indices(obs: DataFrame, dictionary: Dictionary, keys: list[str],
                    carry: tuple[str, ...] = (), blocks: Blocks | None = None) -> DataFrame:
    """``keys, carry, indices``: ascending indices of the observation's known pairs.

    With a dictionary within the broadcast limit this is one projection.  A larger one is
    joined with the distinct pairs of each block of observations.  ``blocks`` are those of
    ``obs`` (see ``pair_blocks``), for jobs that encode the same observations several times.
    """
    if fits(obs, dictionary.size):
        return obs.select(*keys, *carry, index_lookup(dictionary)(F.col("feats")).alias("indices"))
    return found_in_blocks(
        blocks or pair_blocks(obs, keys, carry), PAIR,
        lambda pairs: lookup_join(pairs.select("_row", *PAIR), dictionary.table.select(*PAIR, "idx"), PAIR, dictionary.size,
                                  "left", True),
        "idx", lambda block, rows, _, idx: ascending(rows, idx, len(block)), "indices",
        ArrayType(IntegerType()))


def one_hot(obs: DataFrame, dictionary: Dictionary, keys: list[str],
            carry: tuple[str, ...] = ("label",), blocks: Blocks | None = None) -> DataFrame:
    """``keys, carry, size, indices, values`` for every observation."""
    enc = one_hot_indices(obs, dictionary, keys, carry, blocks)
    return enc.select(*keys, *carry, F.lit(dictionary.size).cast("int").alias("size"),
                      "indices", ones_like(F.col("indices")).alias("values"))


def missing_pairs(obs: DataFrame, dictionary: Dictionary, keys: list[str]) -> DataFrame:
    entries = (obs.select(*keys, F.explode("feats").alias("_p"))
               .select(F.col("_p.feature_id").alias("feature_id"), F.col("_p.value").alias("value")))
    return lookup_join(entries, dictionary.table, PAIR, dictionary.size, "left_anti")


def one_hot_strict(obs: DataFrame, dictionary: Dictionary, keys: list[str],
                   carry: tuple[str, ...] = ("label",)) -> DataFrame:
    """As ``one_hot``, but raise ``UnknownPairError`` naming a pair the dictionary lacks."""
    first = missing_pairs(obs, dictionary, keys).limit(1).collect()
    if first:
        raise UnknownPairError(
            f"pair not in dictionary: (feature_id={first[0]['feature_id']}, "
            f"value={first[0]['value']!r})")
    return one_hot(obs, dictionary, keys, carry)
