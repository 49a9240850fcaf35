"""Nearest neighbours by cosine with multi-probe, p-stable locality-sensitive hashing.

A table cuts unit vectors into cells by random projections, each divided into steps
of equal width.  A query visits its own cell and then the cells next to it, in the
order in which its distances to the cells' borders make success likely.  What the
tables yield together is ranked again by exact distance.  A query that finds too few
is compared with all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from sparsefeat.config import run_dir, write_table
from sparsefeat.llm.words import mix


@dataclass(frozen=True)
class Settings:
    tables: int = 16
    projections: int = 8
    width: float = 1.7        # of a projection's steps, for vectors of length one
    probes: int = 120         # cells that a query visits in each table
    seed: int = 11
    pass_queries: int = 2048  # queries that are sent to all tasks at once; more take more passes
    rows: int = 2048          # vectors that a task compares at once


@dataclass(frozen=True)
class Hashing:
    """The random projections; a cell is told by one number for each table."""

    directions: np.ndarray    # dimensions x (tables * projections)
    shifts: np.ndarray
    settings: Settings

    @staticmethod
    def draw(dimensions: int, settings: Settings) -> Hashing:
        rng = np.random.default_rng(settings.seed)
        n = settings.tables * settings.projections
        return Hashing(rng.normal(size=(dimensions, n)), rng.uniform(0, settings.width, n), settings)

    def _steps(self, unit: np.ndarray) -> np.ndarray:
        s = self.settings
        return ((unit @ self.directions + self.shifts) / s.width).reshape(len(unit), s.tables, s.projections)

    def _cells(self, steps: np.ndarray) -> np.ndarray:
        factors = mix(np.arange(1, steps.shape[-1] + 1, dtype=np.uint64))
        return mix((steps.astype(np.int64).view(np.uint64) * factors).sum(axis=-1, dtype=np.uint64))

    def cells(self, unit: np.ndarray) -> np.ndarray:
        """The cell of each vector in each table."""
        return self._cells(np.floor(self._steps(unit)))

    def probes(self, unit: np.ndarray) -> np.ndarray:
        """Query x table x probe: the cells to visit, best first.

        Stepping over a border costs its squared distance; a set of steps costs the
        sum.  The cheapest sets are the likeliest to hold a near neighbour.
        """
        steps = self._steps(unit)
        own = np.floor(steps)
        below = steps - own
        k = self.settings.projections
        moves = [((), ())] + [(which, signs) for n in (1, 2, 3) for which in combinations(range(k), n)
                              for signs in np.ndindex(*[2] * n)]
        shift = np.zeros((len(moves), k))
        for i, (which, signs) in enumerate(moves):
            shift[i, list(which)] = [1 if s else -1 for s in signs]
        cells = np.empty((*own.shape[:2], min(self.settings.probes, len(moves))), dtype=np.uint64)
        for at in range(0, len(unit), 128):
            part = below[at:at + 128]
            cost = (1 - part) ** 2 @ (shift.T > 0) + part ** 2 @ (shift.T < 0)
            best = np.argsort(cost, axis=-1, kind="stable")[..., :cells.shape[2]]
            cells[at:at + 128] = self._cells(own[at:at + 128, :, None, :] + shift[best])
        return cells


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector that has a direction."""
    plain = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
    finite = ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return plain.filter(F.col("vec_id").isNotNull() & finite & F.exists("v", lambda x: x != 0))


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, dimensions)


def _nearest(queries: tuple, ids: np.ndarray, vectors: np.ndarray, hashing: Hashing | None, k: int) -> list:
    """The best ``k`` of these vectors for each query, among those in a visited cell or, without ``hashing``, all."""
    query_ids, query_vectors, query_norms, probes = queries
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    seen = np.full((len(query_ids), len(ids)), hashing is None)
    cells = None if hashing is None else hashing.cells(vectors / norms[:, None])
    for table, (cell, query) in enumerate(probes):
        low = np.searchsorted(cell, cells[:, table])
        n = np.searchsorted(cell, cells[:, table], side="right") - low
        at = np.arange(n.sum()) + np.repeat(low - np.r_[0, np.cumsum(n)[:-1]], n)
        seen[query[at], np.repeat(np.arange(len(ids)), n)] = True
    seen &= query_ids[:, None] != ids
    query, row = np.nonzero(seen)
    score = np.empty(len(query))
    for a in range(0, len(query), 1 << 17):
        q, r = query[a:a + (1 << 17)], row[a:a + (1 << 17)]
        score[a:a + (1 << 17)] = np.einsum("ij,ij->i", query_vectors[q], vectors[r]) / (query_norms[q] * norms[r])
    return _best([query_ids[query], ids[row], score], k)


def _compare(usable: DataFrame, asked: DataFrame, dimensions: int, k: int, settings: Settings,
             hashing: Hashing | None) -> DataFrame | None:
    """The ``k`` nearest rows for each asked one with their rank, or None if nothing is asked.

    Without ``hashing``, each asked row is compared with all others.
    """
    found = None
    passes = max(1, -(-asked.count() * 5 // (settings.pass_queries * 4)))
    for i in range(passes):
        part = asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == i).toArrow().combine_chunks()
        if not part.num_rows:
            continue
        q = _matrix(part["v"].combine_chunks(), dimensions)
        norms = np.sqrt(np.einsum("ij,ij->i", q, q))
        tables = []
        if hashing is not None:
            cells = hashing.probes(q / norms[:, None])
            for table in range(settings.tables):
                cell = cells[:, table].ravel()
                order = np.argsort(cell)
                tables.append((cell[order], np.repeat(np.arange(len(q), dtype=np.int32), cells.shape[2])[order]))
        shared = usable.sparkSession.sparkContext.broadcast((part["vec_id"].to_numpy(), q, norms, tables))

        def compared(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            best = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
            for batch in batches:
                for at in range(0, batch.num_rows, settings.rows):
                    rows = batch.slice(at, settings.rows)
                    new = _nearest(shared.value, rows.column("vec_id").to_numpy(),
                                   _matrix(rows.column("v"), dimensions), hashing, k)
                    best = _best([np.concatenate(x) for x in zip(best, new)], k)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["query_id", "vec_id", "score"])

        rows = usable.mapInArrow(compared, "query_id long, vec_id long, score double")
        found = rows if found is None else found.unionByName(rows)
    if found is None:
        return None
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def search(vectors: DataFrame, every: int = 50, k: int = 5, settings: Settings = Settings()) -> DataFrame:
    """The ``k`` nearest found rows for each row whose ``vec_id`` is divisible by ``every``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine in double
    precision; ties go to the smaller ``vec_id``.  A row whose cells hold fewer than ``k``
    others is compared with all, so it gets fewer only if there are no more.  Rows whose
    id or vector is null, or whose vector is zero, of another length than most or holds a
    null or non-finite component, take no part.  A row never finds rows of its own id;
    rows repeated with the same id and vector count once.
    """
    spark = vectors.sparkSession
    usable = _usable(vectors)
    length = usable.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    nothing = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if length is None:
        return nothing
    dimensions = length["n"]
    usable = usable.filter(F.size("v") == dimensions)
    asked = usable.filter(F.col("vec_id") % every == 0).dropDuplicates(["vec_id"])
    found = _compare(usable, asked, dimensions, k, settings, Hashing.draw(dimensions, settings))
    if found is None:
        return nothing
    found = write_table(found, f"{run_dir(spark, 'neighbours')}/found")
    full = found.filter(F.col("rank") == k).select("query_id")
    short = asked.join(full, asked["vec_id"] == full["query_id"], "left_anti")
    rest = _compare(usable, short, dimensions, k, settings, None)
    return found if rest is None else found.join(full, "query_id", "left_semi").unionByName(rest)


def _best(rows: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The best ``k`` rows of each query; repeated rows count once."""
    query, ids, score = rows
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    fresh = np.ones(len(query), dtype=bool)
    fresh[1:] = (query[1:] != query[:-1]) | (ids[1:] != ids[:-1]) | (score[1:] != score[:-1])
    query, ids, score = query[fresh], ids[fresh], score[fresh]
    top = np.arange(len(query)) - np.searchsorted(query, query) < k
    return [query[top], ids[top], score[top]]
