"""Sets of word n-grams: describe them, confirm which candidates are alike, and name their groups.

Searches for near copies differ in how they come by candidates.  They share what follows:
candidates are groups of sets, and a group may hold a large part of all documents.  Its
members are first compared with one centre, the same for all groups that overlap, so pairs
grow with the members and not with their square.  A group whose members are still apart
after that is settled exactly: those outside its largest part are compared with all others,
block by block, and only links that connect something new leave a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparsefeat.config import write_table
from sparsefeat.llm.common import Slots, salted_join
from sparsefeat.llm.components import connected_components
from sparsefeat.llm.words import SPACED, blocks, mix, window_hashes

#: Members that meet the same copy of their centre.
STAR = 1000
#: Documents of a group that meet in one task are at most about twice so many.
BLOCK = 400


@dataclass(frozen=True)
class Sets:
    """Some texts' sets of n-grams: the sorted hashes of set ``i`` are ``ngrams[bounds[i]:bounds[i + 1]]``."""

    ngrams: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The set that each n-gram belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes())

    def names(self) -> pa.Array:
        """A number for each set that tells it from all others; empty sets have none."""
        sums = np.r_[np.uint64(0), np.cumsum(mix(self.ngrams))]
        names = mix(sums[self.bounds[1:]] - sums[self.bounds[:-1]] + self.sizes().astype(np.uint64))
        return pa.array(names.view(np.int64), mask=self.sizes() == 0)


def ngram_sets(texts: pa.Array, width: int) -> Iterator[Sets]:
    """The sets of ``width``-word n-grams of all texts, block by block."""
    for block in blocks(texts, SPACED):
        hashes, bounds = window_hashes(block, width)
        for start, end in zip(bounds[:-1], bounds[1:]):
            hashes[start:end].sort()
        once = np.ones(len(hashes), dtype=bool)
        np.not_equal(hashes[1:], hashes[:-1], out=once[1:])
        once[bounds[:-1][np.diff(bounds) > 0]] = True
        yield Sets(hashes[once], np.r_[0, np.cumsum(once)][bounds])


def described(rows: DataFrame, width: int, keys: Callable[[Sets], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``row``, ``doc_id``, ``n_shingles``, ``set`` (its name) and ``keys`` of each document's set.

    ``keys`` gives the numbers under which sets look for partners, and how many each set has.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for sets in ngram_sets(batch.column("text"), width):
                part = batch.slice(row, len(sets.bounds) - 1)
                found, counts = keys(sets)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("doc_id"), pa.array(sets.sizes(), pa.int64()), sets.names(),
                     pa.ListArray.from_arrays(np.r_[0, np.cumsum(counts)].astype(np.int32), found.view(np.int64))],
                    ["row", "doc_id", "n_shingles", "set", "keys"])
                row += part.num_rows

    return rows.select("row", F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        describe, "row long, doc_id long, n_shingles long, set long, keys array<long>")


def candidate_groups(sets: DataFrame) -> DataFrame:
    """``(group, centre, set)`` for every key that several sets have; equal groups are one.

    ``sets`` holds ``set`` and ``keys``.  A group's centre is its smallest set, so groups
    that overlap mostly have the same one.
    """
    keyed = (sets.filter("set IS NOT NULL").groupBy("set").agg(F.any_value("keys").alias("keys"))
             .select("set", F.explode("keys").alias("key")))
    members = F.sum(F.xxhash64("set").cast("decimal(38,0)")).alias("members")
    groups = (keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("set").alias("centre"), members)
              .filter(F.col("n") > 1).groupBy("n", "centre", "members").agg(F.min("key").alias("key")))
    return salted_join(keyed, groups.select("key", "centre"), ["key"], "set", "inner").withColumnRenamed("key", "group")


def ngrams_of(rows: DataFrame, sets: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``(set, ngrams)`` of each ``wanted`` set, from one of the rows that have it."""
    first = (sets.select("set", "row").join(wanted.select("set").distinct(), "set", "left_semi")
             .groupBy("set").agg(F.min("row").alias("row")))
    chosen = Slots(F.col("row"), first)

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(chosen.may_hold(batch.column("row").to_numpy())))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for sets in ngram_sets(batch.column("text"), width):
                part = batch.column("set").slice(row, len(sets.bounds) - 1)
                ngrams = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(part), [None, pa.py_buffer(sets.bounds * 8), pa.py_buffer(sets.ngrams)])
                yield pa.RecordBatch.from_arrays([part, ngrams.cast(pa.binary())], ["set", "ngrams"])
                row += len(part)

    return (rows.select("row", "text").mapInArrow(possible, "row long, text string").join(first, "row")
            .select("set", "text").mapInArrow(listed, "set long, ngrams binary"))


def alike(common: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of sizes ``a`` and ``b`` with so many n-grams in common are alike."""
    return common * 100 >= (a + b - common) * percent


def star_links(groups: DataFrame, ngrams: DataFrame, percent: int) -> DataFrame:
    """``(a, b)`` for members ``b`` of the groups that are like their centre ``a``."""
    pairs = groups.filter(F.col("set") != F.col("centre")).select(F.col("centre").alias("a"), F.col("set").alias("b")).distinct()
    copies = pairs.groupBy("a").agg(F.ceil(F.count("*") / STAR).alias("copies"))
    centres = (copies.join(ngrams.withColumnsRenamed({"set": "a", "ngrams": "of_a"}), "a")
               .withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1))).drop("copies"))
    dealt = (salted_join(pairs, copies, ["a"], "b")
             .select("a", "b", F.pmod(F.xxhash64("b"), F.col("copies")).alias("copy")))

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = np.zeros(batch.num_rows, dtype=bool)
            for i, (x, y) in enumerate(zip(batch.column("of_a"), batch.column("of_b"))):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                if min(len(x), len(y)) * 100 >= max(len(x), len(y)) * percent:
                    both = np.sort(np.concatenate([x, y]), kind="stable")
                    kept[i] = alike(np.count_nonzero(both[1:] == both[:-1]), len(x), len(y), percent)
            yield batch.select(["a", "b"]).filter(pa.array(kept))

    return (dealt.join(ngrams.withColumnsRenamed({"set": "b", "ngrams": "of_b"}), "b").join(centres, ["a", "copy"])
            .select("a", "b", "of_a", "of_b").mapInArrow(confirmed, "a long, b long"))


def connecting(sets: list[np.ndarray], parts: np.ndarray, outside: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of like sets that join ``parts``, one of each pair being ``outside``; redundant ones are left out."""
    sizes = np.array([len(s) for s in sets])
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    known, ngrams = np.unique(np.concatenate(sets), return_inverse=True)
    mark, parts, found = np.zeros(len(known), dtype=np.int64), parts.copy(), []
    for i in np.flatnonzero(outside):
        if (parts == parts[i]).all():
            break
        own = ngrams[starts[i]:starts[i] + sizes[i]]
        mark[own] = 1
        common = np.add.reduceat(mark[ngrams], starts)
        mark[own] = 0
        for j in np.flatnonzero(alike(common, sizes, sizes[i], percent) & (parts != parts[i])):
            if parts[j] != parts[i]:
                parts[parts == parts[j]] = parts[i]
                found.append((i, int(j)))
    return found


def remaining_links(groups: DataFrame, parts: DataFrame, ngrams: DataFrame, percent: int) -> DataFrame | None:
    """Links between members of a group that ``parts`` (``node``, ``component``) keep apart, if there are such groups."""
    members = (groups.select("group", "set").join(parts.withColumnRenamed("node", "set"), "set", "left")
               .select("group", "set", F.coalesce("component", "set").alias("part")))
    shares = members.groupBy("group", "part").agg(F.count("*").alias("n"))
    apart = (shares.groupBy("group").agg(F.max(F.struct("n", "part")).alias("most"), F.sum("n").alias("n"))
             .filter(F.col("n") > F.col("most.n"))
             .select("group", F.col("most.part").alias("main"), F.ceil(F.col("n") / BLOCK).alias("columns"),
                     F.ceil((F.col("n") - F.col("most.n")) / BLOCK).alias("rows")))
    if apart.isEmpty():
        return None
    inside = salted_join(members, apart, ["group"], "set", "inner").withColumn("outside", F.col("part") != F.col("main"))

    def dealt(to: str) -> Column:
        return F.pmod(F.xxhash64("set", F.lit(to)), F.col(to))

    def every(to: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(to) - 1))

    kept = ["group", "set", "part"]
    met = (inside.select(*kept, F.lit(False).alias("outside"), dealt("columns").alias("column"), "rows")
           .select(*kept, "outside", "column", every("rows").alias("row"))
           .unionByName(inside.filter("outside").select(*kept, "outside", dealt("rows").alias("row"), "columns")
                        .select(*kept, "outside", "row", every("columns").alias("column"))))

    def connected(table: pa.Table) -> pa.Table:
        table = table.sort_by([("set", "ascending"), ("outside", "descending")])
        names = table["set"].to_numpy()
        table = table.filter(pa.array(np.r_[True, names[1:] != names[:-1]]))
        names = table["set"].to_numpy()
        found = connecting([np.frombuffer(x.as_buffer(), np.uint64) for x in table["ngrams"]],
                           table["part"].to_numpy(), table["outside"].to_numpy(), percent)
        return pa.table({"a": pa.array([names[i] for i, _ in found], pa.int64()),
                         "b": pa.array([names[j] for _, j in found], pa.int64())})

    return met.join(ngrams, "set").groupBy("group", "row", "column").applyInArrow(connected, "a long, b long")


def grouped_documents(sets: DataFrame, parts: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id among all documents of the same part."""
    least = sets.filter("set IS NOT NULL").groupBy("set").agg(F.min("doc_id").alias("least"))
    named = (least.join(parts.withColumnRenamed("node", "set"), "set", "left")
             .select("set", "least", F.coalesce("component", "set").alias("component")))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = salted_join(named.select("set", "component"), smallest, ["component"], "set").select("set", "component_id")
    return (salted_join(sets.select("row", "doc_id", "n_shingles", "set"), classes, ["set"], "row")
            .select("row", "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def group_alike(rows: DataFrame, width: int, percent: int, keys: Callable[[Sets], tuple[np.ndarray, np.ndarray]],
                folder: str) -> DataFrame:
    """Group the documents in ``rows`` (``row``, ``doc_id``, ``text``) whose sets are alike.

    Sets that are alike have to share one of their ``keys``.  Intermediate tables go to ``folder``.
    """
    sets = write_table(described(rows, width, keys), f"{folder}/sets")
    groups = write_table(candidate_groups(sets), f"{folder}/groups")
    ngrams = write_table(ngrams_of(rows, sets, groups, width), f"{folder}/ngrams")
    parts = connected_components(write_table(star_links(groups, ngrams, percent), f"{folder}/stars"))
    more = remaining_links(groups, parts, ngrams, percent)
    if more is not None:
        parts = connected_components(write_table(more, f"{folder}/remaining").unionByName(
            parts.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    return grouped_documents(sets, parts)
