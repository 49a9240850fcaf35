"""Binary logistic regression by deterministic full-batch gradient descent.

With the intercept as one more weight on a constant feature 1, starting from
``w = 0`` and intercept 1.0::

    for t = 1..T:
        g   = mean over rows of (sigmoid(x.w) - y) * x        (no margin clamp)
        eta = step / sqrt(t)
        l2:   w = w * (1 - eta * reg) - eta * g
        l1:   v = w - eta * g;  w = sign(v) * max(|v| - eta * reg, 0)
        none: w = w - eta * g
        stop when t > 1 and |w - w_prev| < tol * max(|w|, 1)   (L2 norms)

The intercept is regularised like every other weight.

The training vectors are packed once into blocks of bounded size.  A narrow
model is an array on the Spark driver: each iteration sends it to all tasks,
every task adds up the gradient of its blocks, and the partial sums are merged
in a tree, so that neither a task nor the driver receives many of them.  There
are no more tasks than can run at once, unless their blocks would be too many,
as each of them returns a sum for every index.

For a wider model, the rows are dealt to as many parts as can run at once, and
each part keeps the weights of the indices that occur in it.  Only partial sums
of indices that occur in several parts are exchanged, as arrays in an order agreed
on once; most indices of a wide model are rare and never leave their part.  The
driver sees only the intercept and two norms.  Both forms give the same weights.

Training can go on from an earlier model: the number of its iterations is
saved with it and counts on.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsefeat.config import broadcast_rows, checkpoint_dir, run_dir, write_table
from sparsefeat.operators.local_tables import sorted_distinct

INTERCEPT_IDX = -1
# Stored entries of a block; only a single longer vector makes a larger one.
ENTRIES_PER_BLOCK = 500_000
# Partial sums of a model are cut into slices of so many weights.
SLICE = 1 << 16
# So many partial sums are added in one task of the tree.
FAN_IN = 16
# A model of more indices is kept in parts: as an array, it would go to and from every task each time.
ARRAY_VALUES = 1 << 18
# The driver adds up the rest once it is no more than so many numbers.
DRIVER_VALUES = 1 << 18
# A part has at most so many blocks.
BLOCKS_PER_PART = 120
# So many iterations of a wide model can be lost with an executor.
CHECKPOINT_EVERY = 10
PARTIAL_SCHEMA = "slice int, part int, g binary"
BLOCK_SCHEMA = ("rows long, bad long, lo int, hi int, known binary, "
                "labels binary, lengths binary, positions binary, vals binary")


class TrainingDataError(ValueError):
    """Training rows are missing or carry a label other than 0 and 1."""


@dataclass
class LogisticModel:
    """A trained model: ``weights`` holds ``idx, weight``; an index without a row weighs 0.

    ``iterations`` counts those of earlier models that training went on from.
    """
    weights: DataFrame
    intercept: float
    size: int
    iterations: int

    def write(self, spark: SparkSession, path: str) -> DataFrame:
        """Write ``idx, weight, size, iterations``, a row per index and ``idx = -1`` for the intercept."""
        every = spark.range(self.size).select(F.col("id").cast("int").alias("idx"))
        table = (every.join(self.weights, "idx", "left")
                 .select("idx", F.coalesce("weight", F.lit(0.0)).alias("weight"))
                 .unionByName(spark.range(1).select(F.lit(INTERCEPT_IDX).alias("idx"),
                                                    F.lit(self.intercept).alias("weight"))))
        return write_table(table.withColumns({"size": F.lit(self.size).cast("int"),
                                              "iterations": F.lit(self.iterations).cast("int")}), path)

    @classmethod
    def from_table(cls, table: DataFrame) -> LogisticModel:
        """The model that ``write`` stored as ``table``."""
        head = table.filter(F.col("idx") == INTERCEPT_IDX).first()
        if head is None:
            raise ValueError("model table has no intercept row (idx = -1)")
        weights = table.filter(F.col("idx") >= 0).select("idx", "weight")
        return cls(weights, head["weight"], head["size"], head["iterations"])


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Length of each list and all their elements in one array."""
    lengths = np.diff(lists.offsets.to_numpy())
    return lengths, lists.flatten().to_numpy(zero_copy_only=False)


def _compact(vals: np.ndarray) -> bytes | None:
    """The values in one byte each if these hold them exactly, and nothing if all are 1."""
    with np.errstate(invalid="ignore"):
        small = vals.astype(np.uint8)
    if not np.array_equal(small, vals):
        return vals.tobytes()
    return None if (small == 1).all() else small.tobytes()


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack training rows into blocks whose indices are positions in the block's ``known`` list."""
    schema = pa.schema([("rows", pa.int64()), ("bad", pa.int64()), ("lo", pa.int32()),
                        ("hi", pa.int32()), ("known", pa.binary()),
                        ("labels", pa.binary()), ("lengths", pa.binary()),
                        ("positions", pa.binary()), ("vals", pa.binary())])
    for batch in batches:
        ends = np.cumsum(np.diff(batch.column(1).offsets.to_numpy()), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // ENTRIES_PER_BLOCK)) + 1
        for start, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
            if start == stop:
                continue
            part = batch.slice(start, stop - start)
            labels = part.column(0).to_numpy(zero_copy_only=False).astype(np.float64)
            lengths, flat = _flat(part.column(1))
            known, positions = np.unique(flat.astype(np.int32), return_inverse=True)
            vals = _compact(_flat(part.column(2))[1].astype(np.float64)) if part.num_columns > 2 else None
            yield pa.RecordBatch.from_pylist([{
                "rows": len(labels), "bad": int((~np.isin(labels, (0.0, 1.0))).sum()),
                "lo": int(known[0]) if len(known) else None,
                "hi": int(known[-1]) if len(known) else None,
                # The intercept comes first, as the smallest index.
                "known": np.r_[np.int32(INTERCEPT_IDX), known].tobytes(), "labels": labels.tobytes(),
                "lengths": lengths.astype(np.int32).tobytes(),
                "positions": (positions + 1).astype(np.min_scalar_type(len(known))).tobytes(), "vals": vals}], schema=schema)


def _gradient(labels: bytes, lengths: bytes, positions: bytes, vals: bytes | None, w: np.ndarray) -> np.ndarray:
    """Sum of ``(sigmoid(x.w) - y) * x`` over a block, for each index known in it; ``w`` holds their weights."""
    y, sizes = np.frombuffer(labels), np.frombuffer(lengths, np.int32)
    ends = np.cumsum(sizes, dtype=np.int64)
    entries = int(ends[-1]) if len(ends) else 0
    # Positions and values have the fewest bytes that hold them.
    at = np.frombuffer(positions, f"u{len(positions) // entries}" if entries else "u1")
    products = w[at]
    if vals is not None:
        vals = np.frombuffer(vals, "u1" if len(vals) == entries else "f8")
        products *= vals
    margin, filled = np.full(len(y), w[0]), sizes > 0
    if entries:
        margin[filled] += np.add.reduceat(products, (ends - sizes)[filled])
    with np.errstate(over="ignore"):
        residual = 1.0 / (1.0 + np.exp(-margin)) - y
    pulls = np.repeat(residual, sizes)
    g = np.bincount(at, weights=pulls if vals is None else pulls * vals, minlength=len(w))
    g[0] = residual.sum()
    return g


PACKED = ("labels", "lengths", "positions", "vals")


def _partial_sums(weights: Broadcast) -> Callable:
    """A function that adds up the gradients of a task's blocks, in slices."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = weights.value
        total = np.zeros(len(w))
        for batch in batches:
            for i in range(batch.num_rows):
                # The intercept is the last weight and has index -1.
                known = np.frombuffer(batch.column("known")[i].as_py(), np.int32)
                total[known] += _gradient(*(batch.column(name)[i].as_py() for name in PACKED), w[known])
        for start in range(0, len(total), SLICE):
            yield pa.RecordBatch.from_arrays(
                [pa.array([start // SLICE], pa.int32()), pa.array([TaskContext.get().partitionId()], pa.int32()),
                 pa.array([total[start:start + SLICE].tobytes()])], ["slice", "part", "g"])
    return summed


def _added(key: tuple, table: pa.Table) -> pa.Table:
    total = np.sum([np.frombuffer(g.as_buffer()) for g in table["g"]], axis=0)
    return pa.table({"slice": pa.array([key[0].as_py()], pa.int32()), "part": pa.array([key[1].as_py()], pa.int32()),
                     "g": pa.array([total.tobytes()])})


def _merged(partials: DataFrame, parts: int, width: int) -> np.ndarray:
    """The sum of the partial sums of ``parts`` tasks."""
    while parts > 1 and parts * width > DRIVER_VALUES:
        parts = -(-parts // FAN_IN)
        partials = (partials.withColumn("to", F.pmod("part", F.lit(parts)).cast("int")).groupBy("slice", "to")
                    .applyInArrow(_added, PARTIAL_SCHEMA))
    total = np.zeros(width)
    for row in partials.toArrow().to_pylist():
        part = np.frombuffer(row["g"])
        total[row["slice"] * SLICE:row["slice"] * SLICE + len(part)] += part
    return total


@dataclass(frozen=True)
class Rule:
    """How weights follow the gradient, and when they have settled."""
    step: float
    reg_param: float
    reg_type: str | None
    intercept: bool
    tol: float

    def __post_init__(self) -> None:
        if self.reg_type not in ("l2", "l1", None):
            raise ValueError(f"reg_type must be 'l2', 'l1' or None, got {self.reg_type!r}")

    def updated(self, w, g, eta, of):
        """The next weights, of columns (``of`` is ``F``) or arrays (``np``)."""
        if self.reg_type == "l2":
            return w * (eta * -self.reg_param + 1.0) - g * eta
        moved = w - g * eta
        if self.reg_type is None:
            return moved
        size = of.abs(moved) - eta * self.reg_param
        sign, positive = (of.sign(moved), np.maximum(size, 0.0) if of is np else F.greatest(size, F.lit(0.0)))
        return sign * positive

    def settled(self, change: float, norm: float) -> bool:
        return change < self.tol * max(norm, 1.0)


def _checked(blocks: DataFrame, size: int) -> tuple[int, int]:
    """Number of training rows and of blocks, once labels and indices are known to be valid."""
    check = blocks.agg(F.sum("rows").alias("n"), F.count("*").alias("blocks"), F.sum("bad").alias("bad"),
                       F.min("lo").alias("lo"), F.max("hi").alias("hi")).first()
    if not check["n"]:
        raise TrainingDataError("no training rows")
    if check["bad"]:
        raise TrainingDataError(f"{check['bad']} training rows have a label other than 0 or 1")
    if check["hi"] is not None and (check["hi"] >= size or check["lo"] < 0):
        raise TrainingDataError(f"vector index outside [0, {size})")
    return check["n"], check["blocks"]


def _parts(spark: SparkSession, blocks: int) -> int:
    """How many tasks share the blocks: as many as can run at once, or more if each would get too many."""
    return max(min(blocks, spark.sparkContext.defaultParallelism), -(-blocks // BLOCKS_PER_PART))


def _train_array(blocks: DataFrame, n: int, parts: int, start: LogisticModel, iterations: int,
                 rule: Rule) -> LogisticModel:
    """Train with the weights as one array, which every task receives."""
    spark = blocks.sparkSession
    known = start.weights.toArrow()
    w = np.zeros(start.size + 1)
    w[known["idx"].to_numpy()] = known["weight"].to_numpy()
    w[INTERCEPT_IDX] = start.intercept
    blocks = blocks.select("known", *PACKED).repartition(parts).persist(StorageLevel.MEMORY_AND_DISK)
    t = start.iterations
    try:
        for t in range(start.iterations + 1, start.iterations + iterations + 1):
            sent = spark.sparkContext.broadcast(w)
            partials = blocks.mapInArrow(_partial_sums(sent), PARTIAL_SCHEMA)
            g = _merged(partials, parts, len(w)) / n
            sent.unpersist()
            new = rule.updated(w, g, rule.step / math.sqrt(t), np)
            if not rule.intercept:
                new[INTERCEPT_IDX] = 0.0
            change, w = float(np.linalg.norm(new - w)), new
            if t > start.iterations + (start.iterations == 0) and rule.settled(change, float(np.linalg.norm(w))):
                break
    finally:
        blocks.unpersist()
    table = pa.table({"idx": pa.array(np.arange(start.size), pa.int32()), "weight": pa.array(w[:-1])})
    return LogisticModel(spark.createDataFrame(table), float(w[INTERCEPT_IDX]), start.size, t)


def _part(number: int) -> int:
    """A part's number is that of its partition."""
    return number


def _of_kind(rows: RDD, kind: str) -> RDD:
    """Those of the rows ``(part, (kind, ...))`` that are of one kind."""
    return rows.filter(lambda row: row[1][0] == kind)


def _laid_out(rows: Iterator[tuple]) -> Iterator[tuple]:
    """All indices of a part with their first weights, and its blocks with indices as positions among them."""
    blocks, starts, part = [], [], None
    for part, (kind, known, *rest) in rows:
        (blocks if kind == "block" else starts).append((np.frombuffer(known, np.int32), *rest))
    if part is None:
        return
    known = sorted_distinct(np.concatenate([idx for idx, *_ in blocks + starts]))
    first = np.zeros(len(known))
    for idx, weight in starts:
        first[np.searchsorted(known, idx)] = np.frombuffer(weight)
    yield part, ("known", known, first)
    for idx, *packed in blocks:
        yield part, ("block", np.searchsorted(known, idx).astype(np.int32), *packed)


def _by_owner(known: np.ndarray, parts: int) -> list[np.ndarray]:
    """Positions of the indices whose sums each part adds up for all."""
    owner = known % parts
    order = np.argsort(owner, kind="stable").astype(np.int32)
    return np.split(order, np.searchsorted(owner[order], np.arange(1, parts)))


def _agreed(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Which indices of an owner several parts have, and where each part's sums belong among these."""
    asked, owner = {}, None
    for owner, (part, idx) in rows:
        asked[part] = idx
    if owner is None:
        return
    known, first, n = np.unique(np.concatenate([asked[part] for part in sorted(asked)]), return_index=True,
                                return_counts=True)
    place, start = np.cumsum(n > 1) - 1, 0
    for part in sorted(asked):
        at = np.searchsorted(known, asked[part])
        shared = n[at] > 1
        yield owner, ("places", part, place[at[shared]].astype(np.int32))
        # An index counts in the first part that has it.
        yield owner, ("reply", part, shared, first[at] == start + np.arange(len(at)))
        start += len(at)


def _ready(parts: int) -> Callable:
    """What a part exchanges with each owner; its first weights are the first sums."""
    def ready(rows: Iterator[tuple]) -> Iterator[tuple]:
        replies, part = {}, None
        for part, (kind, *row) in rows:
            if kind == "reply":
                replies[row[0]] = row[1:]
            else:
                known, first = row
        if part is None:
            return
        shared, counted = {}, np.zeros(len(known), dtype=bool)
        for owner, at in enumerate(_by_owner(known, parts)):
            if owner in replies:
                several, counted[at] = replies[owner]
                shared[owner] = at[several]
        yield part, ("layout", known, shared, counted)
        yield part, ("state", np.zeros(len(known)), first)
        for owner, at in shared.items():
            yield part, ("sums", owner, first[at])
    return ready


def _added_up(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The sums of all parts for the indices of one owner, for each part that has them."""
    places, sums, owner = {}, {}, None
    for owner, (kind, part, values) in rows:
        (places if kind == "places" else sums)[part] = values
    total = np.zeros(max((int(at.max()) + 1 for at in places.values() if len(at)), default=0))
    for part in sorted(sums):
        total[places[part]] += sums[part]
    for part in sums:
        yield part, ("total", owner, total[places[part]])


def _turn(eta: float | None, n: int, rule: Rule) -> Callable:
    """A part's next weights from the sums of all parts, and its own sums under them.

    Without ``eta`` the sums are the first weights themselves.
    """
    def turned(rows: Iterator[tuple]) -> Iterator[tuple]:
        totals, part = {}, None
        # Totals, state and layout come before the blocks.
        for part, (kind, *row) in rows:
            if kind == "total":
                totals[row[0]] = row[1]
            elif kind == "state":
                old, sums = row
            elif kind == "layout":
                known, shared, counted = row
                for owner, total in totals.items():
                    sums[shared[owner]] = total
                w = sums if eta is None else rule.updated(old, sums / n, eta, np)
                if not rule.intercept:
                    w[known == INTERCEPT_IDX] = 0.0
                yield part, ("norms", float(np.square(w - old)[counted].sum()), float(np.square(w)[counted].sum()))
                sums = np.zeros(len(w))
            elif kind == "block":
                at, *packed = row
                sums[at] += _gradient(*packed, w[at])
        if part is not None:
            yield part, ("state", w, sums)
            for owner, at in shared.items():
                yield part, ("sums", owner, sums[at])
    return turned


def _weights(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The weights that count in a part, packed in slices."""
    for _, (kind, *row) in rows:
        if kind == "state":
            w = row[0]
        elif kind == "layout":
            idx, weight = row[0][row[2]], w[row[2]]
            for at in range(0, len(idx), SLICE):
                yield idx[at:at + SLICE].tobytes(), weight[at:at + SLICE].tobytes()


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for idx, weight in zip(*(column.to_pylist() for column in batch.columns)):
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(idx, np.int32)), pa.array(np.frombuffer(weight))],
                                             ["idx", "weight"])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_arrays([pa.array([column.to_numpy().tobytes()]) for column in batch.columns],
                                             ["idx", "weight"])


def _train_parts(stored: DataFrame, n: int, start: LogisticModel, iterations: int, rule: Rule,
                 folder: str) -> LogisticModel:
    """Train with each weight in the parts that use it."""
    spark = stored.sparkSession
    sc = spark.sparkContext
    checkpoint_dir(spark)
    # One number for each block.
    numbers = sorted(row["block"] for row in stored.select("block").collect())
    parts = _parts(spark, len(numbers))
    part_of = {block: at % parts for at, block in enumerate(numbers)}
    kept = []

    def keep(rows: RDD) -> RDD:
        kept.append(rows.persist(StorageLevel.MEMORY_AND_DISK))
        return rows

    def dealt(rows: RDD) -> RDD:
        return rows.partitionBy(parts, _part)

    def together(step: Callable, *rows: RDD) -> RDD:
        """``step`` of each part's rows; all ``rows`` are dealt alike, so that none of them moves."""
        return sc.union(list(rows)).mapPartitions(step, preservesPartitioning=True)

    def exchanged(turn: RDD) -> RDD:
        sums = dealt(_of_kind(turn, "sums").map(lambda row: (row[1][1], ("sums", row[0], row[1][2]))))
        return dealt(together(_added_up, places, sums).map(lambda row: row))

    try:
        blocks = stored.select("block", "known", *PACKED).rdd.map(lambda r: (part_of[r[0]], ("block", *r[1:])))
        begin = (start.weights.select(F.col("idx").cast("int"), "weight").mapInArrow(_packed, "idx binary, weight binary")
                 .rdd.map(lambda r: (zlib.crc32(r[0]) % parts, ("start", *r))))
        bias = sc.parallelize([(0, ("start", np.int32([INTERCEPT_IDX]).tobytes(), np.float64([start.intercept]).tobytes()))], 1)
        laid_out = keep(together(_laid_out, dealt(sc.union([blocks, begin, bias]))))
        known, blocks = keep(_of_kind(laid_out, "known")), keep(_of_kind(laid_out, "block"))
        agreed = keep(together(_agreed, dealt(known.flatMap(lambda row: [
            (owner, (row[0], row[1][1][at])) for owner, at in enumerate(_by_owner(row[1][1], parts)) if len(at)]))))
        places = keep(_of_kind(agreed, "places"))
        replies = dealt(_of_kind(agreed, "reply").map(lambda row: (row[1][1], ("reply", row[0], *row[1][2:]))))
        turn = keep(together(_ready(parts), replies, known))
        layout = keep(_of_kind(turn, "layout"))
        for rows in (blocks, places, layout):
            rows.count()
        laid_out.unpersist()
        t = start.iterations
        for t in range(start.iterations, start.iterations + iterations + 1):
            eta = rule.step / math.sqrt(t) if t > start.iterations else None
            last, turn = turn, keep(together(_turn(eta, n, rule), exchanged(turn), _of_kind(turn, "state"), layout, blocks))
            if (t - start.iterations) % CHECKPOINT_EVERY == CHECKPOINT_EVERY - 1:
                turn.checkpoint()
            norms = _of_kind(turn, "norms").map(lambda row: row[1][1:]).collect()
            last.unpersist()
            change, norm = (math.sqrt(sum(values)) for values in zip(*norms))
            if t > start.iterations + (start.iterations == 0) and rule.settled(change, norm):
                break
        weights = write_table(spark.createDataFrame(together(_weights, _of_kind(turn, "state"), layout), "idx binary, weight binary")
                              .mapInArrow(_unpacked, "idx int, weight double"), f"{folder}/weights")
        intercept = weights.filter(F.col("idx") == INTERCEPT_IDX).first()["weight"]
        return LogisticModel(weights.filter(F.col("idx") != INTERCEPT_IDX), intercept, start.size, t)
    finally:
        for rows in kept:
            rows.unpersist()


def train_logistic(df: DataFrame, size: int, iterations: int = 50, step: float = 10.0,
                   reg_param: float = 1e-6, reg_type: str | None = "l2",
                   intercept: bool = True, tol: float = 1e-3, label: str = "label",
                   indices: str = "indices", values: str | None = "values",
                   start: LogisticModel | None = None) -> LogisticModel:
    """Train on ``label`` (0/1) and sparse vectors ``indices`` / ``values`` of ``size``.

    ``values=None`` means every stored entry is 1.0 (one-hot vectors).  With ``start``,
    at most ``iterations`` more are done from that model, whose vectors may be shorter:
    further indices begin at 0.  The stop rule then holds from the first of them.
    """
    spark, rule = df.sparkSession, Rule(step, reg_param, reg_type, intercept, tol)
    folder = run_dir(spark, "logistic-training")
    cols = [F.col(label).cast("double").alias("label"), F.col(indices).alias("indices")]
    if values is not None:
        cols.append(F.col(values).alias("values"))
    # Stored, so that a block holds the same rows whenever it is read again.
    stored = write_table(df.select(*cols).mapInArrow(_pack, BLOCK_SCHEMA)
                         .withColumn("block", F.monotonically_increasing_id()), f"{folder}/blocks")
    n, blocks = _checked(stored, size)
    if start is None:
        start = LogisticModel(spark.createDataFrame([], "idx int, weight double"), 1.0 if intercept else 0.0, size, 0)
    start = replace(start, size=size)
    if size <= min(ARRAY_VALUES, broadcast_rows(spark)):
        return _train_array(stored, n, _parts(spark, blocks), start, iterations, rule)
    return _train_parts(stored, n, start, iterations, rule, folder)
