"""Pieces shared by the corpus operators: inputs, hold-outs, sampling and skew-proof joins."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


SALTS = 32
SLOTS = 1 << 22


def id_remainder(column: str, modulus: int) -> Column:
    """``crc32`` of the id's decimal text, modulo ``modulus``: a fixed fold for each document."""
    return F.pmod(F.crc32(F.col(column).cast("string")), F.lit(modulus))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column,
                    max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled documents as ``(doc_id, text, label)``, picked by a hash.

    ``usable`` says which rows of ``labels`` may be learned from.  The sample is
    uniform and the same in every run, and its fixed size bounds both the
    broadcast of its ids and what the trainer reads.
    """
    picked = (labels.select("doc_id", F.col(label).cast("double").alias("label"))
              .filter(usable & F.col("doc_id").isNotNull() & F.col("label").isin(0.0, 1.0))
              .groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def free_name(table: DataFrame, name: str) -> str:
    """``name``, or one like it that ``table`` has no column for."""
    while name.lower() in map(str.lower, table.columns):
        name = f"_{name}"
    return name


def parted(table: DataFrame, key: str, chosen: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``table`` whose ``key`` may be among those of ``chosen``, and the rows whose key surely isn't.

    Only the former, hardly more than there are in ``chosen``, have to be sent to a join with it.
    """
    known = Slots(F.col(key), chosen)

    @F.arrow_udf("boolean")
    def suspect(keys: pa.Array) -> pa.Array:
        return pa.array(known.may_hold(keys.to_numpy()))

    return table.filter(suspect(key)), table.filter(~suspect(key))


def without(table: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """The rows of ``table`` whose ``key`` isn't among those of ``dropped``, a table of just that column."""
    suspects, others = parted(table, key, dropped)
    return others.unionByName(suspects.join(dropped.hint("merge"), key, "left_anti"))


def salted_join(rows: DataFrame, lookup: DataFrame, keys: list[str], spread_by: str,
                how: str = "left") -> DataFrame:
    """Join ``rows`` to ``lookup`` (unique on ``keys``) with every key's rows dealt to many tasks.

    Each lookup row is repeated for every salt, so that a key which holds a large
    part of ``rows`` is worked on by ``SALTS`` tasks instead of one.  Spark's estimate of
    the lookup's size leaves out the repeats, so a broadcast is ruled out: it would gather
    ``SALTS`` times what the limit allows on the driver.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(SALTS)))
    copies = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"),
                                                             F.lit(SALTS - 1).cast("long"))))
    return salted.join(copies.hint("merge"), [*keys, "_salt"], how).drop("_salt")


class Slots:
    """Tells which numbers are surely not among given ones, in the same half megabyte for any number of them.

    Rows that can't find a partner are thus dropped before a shuffle; the join behind it
    stays exact.  Numbers share a slot if their last 22 bits agree.
    """

    def __init__(self, numbers: Column, rows: DataFrame) -> None:
        filled = rows.select(numbers.bitwiseAND(SLOTS - 1).cast("int").alias("slot")).distinct().toArrow()
        full = np.zeros(SLOTS, dtype=bool)
        full[filled["slot"].drop_null().to_numpy()] = True
        self._bits = rows.sparkSession.sparkContext.broadcast(np.packbits(full))

    def may_hold(self, numbers: np.ndarray) -> np.ndarray:
        slot = numbers & (SLOTS - 1)
        return (self._bits.value[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 > 0
