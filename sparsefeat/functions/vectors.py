"""Sparse vectors as plain columns: ``size int``, ``indices array<int>``, ``values array<double>``.

Indices are strictly ascending and lie in ``[0, size)``.  Plain columns keep
the vectors readable by SQL and round-trip through Parquet; two vectors are
equal exactly when the three columns are equal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ones_like(indices: Column) -> Column:
    return F.array_repeat(F.lit(1.0), F.size(indices))


def counts_of_sorted(sorted_values: Column) -> tuple[Column, Column]:
    """For an ascending array with repeats, its distinct values and their counts.

    In a sorted array the count of ``v`` is ``last - first + 1``, with both
    positions found by ``array_position`` on the array and its reverse.
    ``sorted_values`` should be a column reference: it is read once per
    distinct value.
    """
    k = F.size(sorted_values)
    rev = F.reverse(sorted_values)
    distinct = F.array_distinct(sorted_values)
    counts = F.transform(
        distinct,
        lambda v: (k - F.array_position(rev, v) - F.array_position(sorted_values, v) + 2)
        .cast("double"))
    return distinct, counts


def from_entries(size: Column, entries: Column) -> tuple[Column, Column, Column]:
    """Canonical vector columns from an array of ``struct(idx, value)`` entries.

    Entries are sorted by index and zero values dropped.
    """
    kept = F.sort_array(F.filter(entries, lambda e: e.getField("value") != 0.0))
    return (size.cast("int"),
            F.transform(kept, lambda e: e.getField("idx").cast("int")),
            F.transform(kept, lambda e: e.getField("value").cast("double")))


def from_dense(dense: Column) -> tuple[Column, Column, Column]:
    """Vector columns of a dense list of numbers: NULL elements count as 0, and a NULL list gives NULLs."""
    entries = F.transform(dense, lambda x, i: F.struct(i.alias("idx"), x.cast("double").alias("value")))
    return from_entries(F.when(dense.isNotNull(), F.size(dense)), entries)


def from_map(size: Column, values: Column) -> tuple[Column, Column, Column]:
    """Vector columns of a map from index to value."""
    return from_entries(size, F.transform(F.map_entries(values), lambda e: F.struct(
        e["key"].alias("idx"), e["value"].alias("value"))))


def from_lists(size: Column, indices: Column, values: Column) -> tuple[Column, Column, Column]:
    """Vector columns of parallel lists of indices and values, in any order."""
    return from_entries(size, F.arrays_zip(indices.alias("idx"), values.alias("value")))


def dense_dot(indices: Column, values: Column, dense: Column) -> Column:
    """Dot product of a sparse vector with a dense ``array<double>`` column."""
    products = F.zip_with(indices, values,
                          lambda i, v: v * F.element_at(dense, i + 1))
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def dense_dense_dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0),
                       lambda acc, x: acc + x)
