"""Seeded, repeatable train / validation / test splits.

A row's split depends only on its key and the parameters:
``u = first 32 bits of MD5(seed + ':' + key) / 2^32`` is compared with
half-open ranges of the normalised weights, in the given order.  Unlike
``DataFrame.randomSplit`` the result does not change with partitioning.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparsefeat.functions.hashing import unit_hash

DEFAULT_SPLITS = ("train", "validation", "test")
DEFAULT_WEIGHTS = (0.8, 0.1, 0.1)
DEFAULT_SEED = 42


def split_bounds(weights) -> list[float]:
    """Upper bounds of the cumulative normalised weights, computed exactly."""
    exact = [Fraction(str(w)) for w in weights]
    if any(w < 0 for w in exact) or sum(exact) <= 0:
        raise ValueError(f"weights must be non-negative with a positive sum: {weights}")
    total = sum(exact)
    bounds, acc = [], Fraction(0)
    for w in exact:
        acc += w
        bounds.append(float(acc / total))
    return bounds


def split_column(key: Column, weights=DEFAULT_WEIGHTS, seed: int = DEFAULT_SEED,
                 names=DEFAULT_SPLITS) -> Column:
    """The split name of each row, from its key (cast to decimal text)."""
    if len(weights) != len(names):
        raise ValueError("one name per weight")
    u = unit_hash(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    bounds = split_bounds(weights)
    expr = None
    for name, bound in zip(names[:-1], bounds[:-1]):
        expr = (F.when(u < bound, F.lit(name)) if expr is None
                else expr.when(u < bound, F.lit(name)))
    last = F.lit(names[-1])
    return last if expr is None else expr.otherwise(last)


def line_key(file_name: str = "file_name", line_no: str = "line_no") -> Column:
    return F.concat(F.col(file_name), F.lit(":"), F.col(line_no).cast("string"))


def random_split(df: DataFrame, key: Column, weights=DEFAULT_WEIGHTS,
                 seed: int = DEFAULT_SEED, names=DEFAULT_SPLITS,
                 name: str = "split") -> DataFrame:
    return df.withColumn(name, split_column(key, weights, seed, names))


def split_counts(df: DataFrame, split: str = "split", label: str = "label") -> DataFrame:
    """Rows and label-1 rows per split that has rows."""
    return df.groupBy(split).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col(label) == 1.0, 1)).alias("positives"))
