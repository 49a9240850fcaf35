"""Dictionaries and weights that fit a task: looked up inside a projection, with no join and no shuffle.

A table within the session's broadcast limit is sent to every Python worker once.  Lists of
pairs or indices are then answered a batch at a time, and a row never leaves its partition.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparsefeat.config import broadcast_rows
from sparsefeat.llm.words import span_hashes, text_bytes
from sparsefeat.operators.dictionary import Dictionary


def fits(df: DataFrame, rows: int) -> bool:
    """Whether a table of so many rows may be sent to the tasks that work on ``df``."""
    return rows <= broadcast_rows(df.sparkSession)


def _pair_key(feature_id: Column, value: Column) -> Column:
    return F.concat(feature_id.cast("string"), F.lit(":"), value)


def _flat(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Length of each list, 0 for a null, and all their elements in one array."""
    return lists.value_lengths().fill_null(0).to_numpy(), lists.flatten()


def sorted_distinct(numbers: np.ndarray) -> np.ndarray:
    """As ``np.unique``, which takes many times as long where most numbers differ."""
    ordered = np.sort(numbers)
    return ordered[np.r_[True, ordered[1:] != ordered[:-1]]] if len(ordered) else ordered


def ascending(rows: np.ndarray, idx: np.ndarray, n: int) -> pa.Array:
    """The ascending distinct indices of each of ``n`` rows; ``rows`` tells whose each index is."""
    found = sorted_distinct(rows.astype(np.int64) << 32 | idx)
    ends = np.searchsorted(found, np.arange(n + 1) << 32)
    return pa.ListArray.from_arrays(ends.astype(np.int32), (found & 0xFFFFFFFF).astype(np.int32))


def _hashes(names: pa.Array) -> np.ndarray:
    data, ends = text_bytes(names)
    return span_hashes(data, ends[:-1], ends[1:], np.arange(256))


class PairTable:
    """The index of each known pair, in the order of their hashes: a batch costs the same however many are known."""

    def __init__(self, names: pa.Array, idx: np.ndarray) -> None:
        known = names.is_valid().to_numpy(zero_copy_only=False)
        self.null = idx[~known][0] if not known.all() else -1
        names, idx = names.drop_null(), idx[known]
        hashes = _hashes(names)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.names, self.idx = hashes[order], names.take(pa.array(order)), idx[order]

    def of(self, names: pa.Array) -> np.ndarray:
        """The index of each pair, -1 for unknown ones."""
        encoded = names.dictionary_encode()
        distinct = encoded.dictionary
        hashes = _hashes(distinct)
        found = np.full(len(distinct) + 1, -1, dtype=np.int64)
        found[-1] = self.null
        at, left = np.searchsorted(self.hashes, hashes), np.arange(len(distinct))
        while True:
            # Names with equal hashes stand side by side.
            left = left[at[left] < len(self.hashes)]
            left = left[self.hashes[at[left]] == hashes[left]]
            if not len(left):
                return found[encoded.indices.fill_null(len(distinct)).to_numpy()]
            same = pc.equal(self.names.take(pa.array(at[left])), distinct.take(pa.array(left))).to_numpy(zero_copy_only=False)
            found[left[same]] = self.idx[at[left[same]]]
            left = left[~same]
            at[left] += 1


def index_lookup(dictionary: Dictionary) -> Callable[[Column], Column]:
    """An expression for the ascending distinct indices of a list of pairs; unknown pairs are left out."""
    table = dictionary.table.select(_pair_key(F.col("feature_id"), F.col("value")).alias("key"), "idx").toArrow()
    known = dictionary.table.sparkSession.sparkContext.broadcast(
        PairTable(table["key"].combine_chunks(), table["idx"].to_numpy()))

    @F.arrow_udf("array<int>")
    def indices(keys: pa.Array) -> pa.Array:
        lengths, flat = _flat(keys)
        idx = known.value.of(flat)
        return ascending(np.repeat(np.arange(len(keys)), lengths)[idx >= 0], idx[idx >= 0], len(keys))

    return lambda feats: indices(F.transform(feats, lambda p: _pair_key(p["feature_id"], p["value"])))


class WeightTable:
    """Weights by index on the Spark driver; an index without a row weighs 0."""

    def __init__(self, idx: np.ndarray, weight: np.ndarray) -> None:
        order = np.argsort(idx, kind="stable")
        self.idx, self.weight = np.asarray(idx)[order], np.asarray(weight, dtype=np.float64)[order]

    def of(self, idx: np.ndarray) -> np.ndarray:
        if not len(self.idx):
            return np.zeros(len(idx))
        at = np.minimum(np.searchsorted(self.idx, idx), len(self.idx) - 1)
        return np.where(self.idx[at] == idx, self.weight[at], 0.0)

    def dots(self, indices: pa.Array, values: pa.Array | None = None) -> np.ndarray:
        """Dot product of each sparse vector with the weights; without ``values`` every entry is 1."""
        lengths, flat = _flat(indices)
        products = self.of(flat.to_numpy(zero_copy_only=False))
        if values is not None:
            products = products * _flat(values)[1].to_numpy(zero_copy_only=False)
        return np.bincount(np.repeat(np.arange(len(indices)), lengths), weights=products, minlength=len(indices))


def local_dot(weights: DataFrame) -> Callable[[Column, Column], Column]:
    """An expression for the dot product of ``indices`` and ``values`` with ``weights`` (``idx``, ``weight``)."""
    rows = weights.select("idx", "weight").toArrow()
    table = weights.sparkSession.sparkContext.broadcast(WeightTable(rows["idx"].to_numpy(), rows["weight"].to_numpy()))

    @F.arrow_udf("double")
    def dot(indices: pa.Array, values: pa.Array) -> pa.Array:
        return pa.array(table.value.dots(indices, values))

    return dot


def local_model_dots(model_weights: DataFrame, models: list[tuple[int, int]]) -> Callable[..., Column]:
    """An expression for the dot products with several models, as one list.

    ``models`` names each model and the position of its encoding among the expression's
    arguments, which are lists of indices with repeats; each occurrence counts 1.
    """
    rows = model_weights.select("model_id", "idx", "weight").toArrow()
    owner, idx, weight = (rows[name].to_numpy() for name in ("model_id", "idx", "weight"))
    tables = model_weights.sparkSession.sparkContext.broadcast(
        [(at, WeightTable(idx[owner == model], weight[owner == model])) for model, at in models])

    @F.arrow_udf("array<double>")
    def dots(*encodings: pa.Array) -> pa.Array:
        found = np.column_stack([table.dots(encodings[at]) for at, table in tables.value])
        ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
        return pa.ListArray.from_arrays(ends, found.ravel())

    return dots
