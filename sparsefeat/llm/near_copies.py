"""Join documents whose sets of word n-grams are nearly the same.

A global order of all n-grams is cut into slices.  Rotating the order so that it
begins with a slice makes the n-grams of that slice a document's prefix.  Two sets
that differ in no more than ``d`` n-grams have, of ``d + 1 + e`` slices, at least
``e + 1`` in common.  If one of them has no n-gram in up to ``e`` slices, they still have a
slice with n-grams in common, so empty slices count as a prefix only for the rare sets that
have more of them: candidates share a whole prefix under the first order.  Under every further
order, cut finely, they may differ in no more than ``d`` slices.  Only pairs that pass
under all orders are compared by their sets.

Equal sets are one node from the start.  Groups of candidates are compared in square
blocks of bounded size, and each block returns only as many links as keep its
documents together, so no group becomes one task and no group lists all its pairs.

All tables joined here grow with the documents, so none is broadcast: several at once, each just
below Spark's limit and larger once it is a hash table, would fill the memory of Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsefeat.config import run_dir, write_table
from sparsefeat.llm.common import Slots, salted_join
from sparsefeat.llm.components import connected_components
from sparsefeat.llm.words import SPACED, blocks, mix, window_hashes

#: Orders that thin out the candidates which the first order finds.
FURTHER_ORDERS = 2
#: Documents of a group that meet in one task are at most twice so many.
BLOCK = 400
#: Sizes up to this factor apart are sliced alike.
BAND = 1.25


@dataclass(frozen=True)
class Likeness:
    """``width`` words make an n-gram; sets are alike from ``percent`` of common n-grams on."""

    width: int = 5
    percent: int = 80

    def band(self, n: int) -> int:
        """Number of the size band; band ``b`` ends below ``BAND ** (b + 1)``."""
        b = int(np.log(n) / np.log(BAND))
        return b + 1 if n >= BAND ** (b + 1) else b - (n < BAND ** b)

    @lru_cache(maxsize=None)
    def slices(self, band: int) -> tuple[int, int]:
        """Number of slices for sets of the band, and how many of them may be empty without counting.

        The first is one more than the n-grams by which like sets can differ, and the second
        on top.  That is what the smallest sets of the band hardly ever have, if half as many
        slices again are enough for it.
        """
        most = int(np.ceil(BAND ** (band + 1))) - 1
        least = BAND ** band * self.percent / 100
        differ = 2 * most * (100 - self.percent) // (100 + self.percent) + 1
        spare = np.arange(differ // 2 + 1)
        expected = (differ + spare) * np.exp(-least / (differ + spare))
        enough = spare >= expected + 5 * np.sqrt(expected)
        chosen = int(spare[enough.argmax()] if enough.any() else spare[-1])
        return differ + chosen, chosen

    def bands(self, n: int) -> list[int]:
        """Bands in which a set of ``n`` n-grams can meet one like it."""
        band = self.band(n)
        longest = n * 100 // self.percent
        return list(range(band, self.band(longest) + 1))


def prefixes(ngrams: np.ndarray, slices: int, order: int) -> np.ndarray:
    """What the set holds in each slice of the order, as one number for each slice."""
    at = mix(ngrams + np.uint64(order * 0x51ED2701)) >> np.uint64(32)
    at = (at * np.uint64(slices)) >> np.uint64(32)
    sums = np.zeros(slices, dtype=np.uint64)
    np.add.at(sums, at.astype(np.int64), mix(ngrams ^ np.uint64(0xA5A5A5A5A5A5)))
    return sums


def _keys(ngrams: np.ndarray, like: Likeness) -> np.ndarray:
    out = []
    for band in like.bands(len(ngrams)):
        slices, spare = like.slices(band)
        found = prefixes(ngrams, slices, 0)
        keys = mix(found + mix(np.arange(len(found), dtype=np.uint64) + np.uint64((band + 1) << 40)))
        empty = found == 0
        out.append(keys[~empty] if np.count_nonzero(empty) <= spare else keys)
    return np.concatenate(out)


def _name(ngrams: np.ndarray) -> int | None:
    """A number that tells a set from all others; the empty set has none."""
    if not len(ngrams):
        return None
    return int(mix(mix(ngrams).sum(keepdims=True) + np.uint64(len(ngrams))).view(np.int64)[0])


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    for block in blocks(texts, SPACED):
        hashes, bounds = window_hashes(block, width)
        for i in range(len(block)):
            yield np.unique(hashes[bounds[i]:bounds[i + 1]])


def _described(documents: DataFrame, like: Likeness) -> DataFrame:
    """Size and name of each document's set."""
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sizes, names = [], []
                for ngrams in _sets(part.column("text"), like.width):
                    sizes.append(len(ngrams))
                    names.append(_name(ngrams))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(names, pa.int64())],
                    ["doc_id", "n_shingles", "set"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        described, "doc_id long, n_shingles long, set long")


def _prefix_rows(documents: DataFrame, like: Likeness, among: Slots | None = None) -> DataFrame:
    """``(key, set)`` for every prefix of every set, or for those whose key may be ``among`` given ones.

    Prefixes take more room than texts, so they are worked out anew rather than stored.
    """
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                keys, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
                for ngrams in _sets(batch.column("text").slice(at, 500), like.width):
                    if len(ngrams):
                        keys.append(_keys(ngrams, like))
                        owners.append(np.full(len(keys[-1]), _name(ngrams)))
                found, owner = np.concatenate(keys).view(np.int64), np.concatenate(owners)
                if among is not None:
                    kept = among.may_hold(found)
                    found, owner = found[kept], owner[kept]
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(owner)], ["key", "set"])

    return documents.select("text").mapInArrow(listed, "key long, set long")


def _shared_prefixes(documents: DataFrame, like: Likeness, folder: str) -> DataFrame:
    """``(group, set, n)`` for prefixes that ``n`` sets have, more than one; equal groups are one."""
    repeated = write_table(_prefix_rows(documents, like).groupBy("key").count().filter(F.col("count") > 1).select("key"),
                           f"{folder}/keys")
    rows = write_table(_prefix_rows(documents, like, Slots(F.col("key"), repeated)).join(repeated.hint("merge"), "key").distinct(),
                       f"{folder}/prefixes")
    groups = (rows.groupBy("key").agg(F.count("*").alias("n"),
                                      F.sum(F.xxhash64("set").cast("decimal(38,0)")).alias("members"))
              .filter(F.col("n") > 1).groupBy("n", "members").agg(F.min("key").alias("key")))
    return rows.join(groups.select("key", "n").hint("merge"), "key").withColumnRenamed("key", "group")


def _meetings(members: DataFrame) -> DataFrame:
    """Which sets meet in which block: ``(group, i, j, set)`` for groups of ``n`` sets.

    Spark's estimate of the size leaves out that a set is listed for every block, so a broadcast
    is ruled out: of a large group, it would gather many times what the limit allows on the driver.
    """
    blocks_ = F.ceil(F.col("n") / BLOCK)
    return (members.withColumn("block", F.pmod(F.xxhash64("set", F.lit(1)), blocks_))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks_ - 1)))
            .select("group", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "set")
            .hint("merge"))


def parities(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Of each fine slice of an order, whether it holds an odd number of the set's n-grams.

    Where two sets' parities differ, the sets do.  The number of slices is a power of
    two near the set's size; halves can be laid over each other to get fewer.
    """
    slices = max(64, 1 << int(len(ngrams)).bit_length())
    at = (mix(ngrams + np.uint64(order * 0x51ED2701)) & np.uint64(slices - 1)).astype(np.int64)
    return np.packbits(np.bincount(at, minlength=slices).astype(np.uint8) & 1).view(np.uint64)


def _folded(found: list[np.ndarray]) -> np.ndarray:
    least = min(map(len, found))
    return np.stack([np.bitwise_xor.reduce(x.reshape(-1, least), axis=0) for x in found])


def _joined(n: int, partners) -> list[tuple[int, int]]:
    """As many of the pairs ``(i, j)``, ``j`` in ``partners(i, apart)``, as keep together what they connect."""
    group, out = np.arange(n), []
    for i in range(n - 1):
        apart = group != group[i]
        apart[:i] = False
        for j in partners(i, apart) if apart.any() else ():
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                out.append((i, int(j)))
    return out


def candidates(sizes: np.ndarray, orders: list[list[np.ndarray]], like: Likeness) -> list[tuple[int, int]]:
    """Pairs that connect all sets which pass as alike under every order."""
    folded = [_folded(order) for order in orders]

    def partners(i: int, apart: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(apart & (np.minimum(sizes, sizes[i]) * 100 >= np.maximum(sizes, sizes[i]) * like.percent))
        most = (sizes[at] + sizes[i]) * (100 - like.percent) // (100 + like.percent)
        for order in folded:
            near = np.bitwise_count(order[at] ^ order[i]).sum(axis=1) <= most
            at, most = at[near], most[near]
        return at

    return _joined(len(sizes), partners)


def links(sets: list[np.ndarray], like: Likeness) -> list[tuple[int, int]]:
    """Pairs that connect all sets which are alike, by comparing the sets themselves."""
    sizes = np.array([len(s) for s in sets])
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    known, ngrams = np.unique(np.concatenate(sets), return_inverse=True)
    mark = np.zeros(len(known), dtype=np.int64)

    def partners(i: int, apart: np.ndarray) -> np.ndarray:
        own = ngrams[starts[i]:starts[i] + sizes[i]]
        mark[own] = 1
        common = np.add.reduceat(mark[ngrams], starts)
        mark[own] = 0
        return np.flatnonzero(apart & (common * 100 >= (sizes + sizes[i] - common) * like.percent))

    return _joined(len(sets), partners)


def _spark_schema(fields: list[tuple[str, pa.DataType]]) -> str:
    names = {pa.int64(): "long", pa.binary(): "binary", pa.list_(pa.binary()): "array<binary>"}
    return ", ".join(["set long", *(f"{name} {names[kind]}" for name, kind in fields)])


def _ngrams(documents: DataFrame, sets: DataFrame, chosen_sets: DataFrame, width: int, describe,
            schema: list[tuple[str, pa.DataType]]) -> DataFrame:
    """``describe`` of each chosen set's n-grams, taken from one document for each set."""
    first = (sets.join(chosen_sets.select("set").distinct().hint("merge"), "set", "left_semi")
             .groupBy("set").agg(F.min("doc_id").alias("doc_id")))
    wanted = Slots(F.col("doc_id"), first)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(wanted.may_hold(batch.column("doc_id").to_numpy())))

    fields = pa.schema([("set", pa.int64()), *schema])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                # Where an id is repeated with another text, that text's set has another name.
                found = [(name, s) for name, s in zip(part.column("set").to_pylist(),
                                                      _sets(part.column("text"), width)) if _name(s) == name]
                yield pa.RecordBatch.from_pylist([{"set": name, **describe(s)} for name, s in found], schema=fields)

    texts = (documents.select(F.col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
             .mapInArrow(chosen, "doc_id long, text string").join(first.hint("merge"), "doc_id"))
    return texts.select("set", "text").mapInArrow(hashed, _spark_schema(schema))


def _edges(meetings: DataFrame, described: DataFrame, compare) -> DataFrame:
    """What ``compare`` connects in each block, as edges ``(a, b)`` between sets."""
    def connected(key: tuple, table: pa.Table) -> pa.Table:
        names, once = np.unique(table["set"].to_numpy(), return_index=True)
        found = compare(table.take(pa.array(once)))
        return pa.table({"a": pa.array([names[i] for i, _ in found], pa.int64()),
                         "b": pa.array([names[j] for _, j in found], pa.int64())})

    return (meetings.join(described, "set").groupBy("group", "i", "j")
            .applyInArrow(connected, "a long, b long"))


def near_copies(documents: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """Each row of ``documents`` with the group of near copies that it belongs to.

    Returns ``doc_id``, ``n_shingles`` (size of its set) and ``component_id``, the smallest
    ``doc_id`` that links lead to, its own included.  Words are what stands between white
    space, with A-Z in lower case; a text of fewer words than an n-gram takes is one
    n-gram.  A null text or one without words has an empty set and is linked with
    nothing.  Repeated rows are in the same group, a row without an id is grouped only
    with equal sets, and other columns are ignored.  Sets are told apart by 64-bit hashes.
    """
    folder = run_dir(documents.sparkSession, "near-copies")
    sets = write_table(_described(documents, like), f"{folder}/sets")
    shared = write_table(_shared_prefixes(documents, like, folder), f"{folder}/shared")
    orders = _ngrams(documents, sets, shared, like.width, lambda s: {
        "n": len(s), "orders": [parities(s, k).tobytes() for k in range(1, FURTHER_ORDERS + 1)]},
        [("n", pa.int64()), ("orders", pa.list_(pa.binary()))])
    passed = _edges(_meetings(shared), orders, lambda table: candidates(
        table["n"].to_numpy(), [[np.frombuffer(x[k], np.uint64) for x in table["orders"].to_pylist()]
                                for k in range(FURTHER_ORDERS)], like))
    clusters = connected_components(write_table(passed, f"{folder}/candidates"))
    clusters = clusters.withColumnsRenamed({"node": "set", "component": "group"})
    sizes = clusters.groupBy("group").agg(F.count("*").alias("n"))
    together = _meetings(salted_join(clusters, sizes, ["group"], "set"))
    ngrams = _ngrams(documents, sets, clusters, like.width, lambda s: {"ngrams": s.tobytes()},
                     [("ngrams", pa.binary())])
    edges = _edges(together, ngrams, lambda table: links(
        [np.frombuffer(x.as_py(), np.uint64) for x in table["ngrams"]], like))
    components = connected_components(write_table(edges, f"{folder}/links"))
    least = sets.filter("set IS NOT NULL").groupBy("set").agg(F.min("doc_id").alias("least"))
    named = (least.join(components.withColumnRenamed("node", "set").hint("merge"), "set", "left")
             .withColumn("component", F.coalesce("component", "set")))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = salted_join(named.select("set", "component"), smallest, ["component"], "set").select("set", "component_id")
    return (salted_join(sets.select("doc_id", "n_shingles", "set"), classes, ["set"], "doc_id")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
