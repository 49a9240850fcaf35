"""Connected components of an edge table, computed by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsefeat.config import materialize
from sparsefeat.llm.common import salted_join


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (``a``, ``b``); the component is its smallest node.

    In each round every node hands its smallest neighbour to its other neighbours, first
    to the larger ones and then to the smaller ones.  Distances shrink exponentially,
    and each component ends as a star around its smallest node.  A node with very many
    neighbours is dealt to many tasks.
    """
    edges = materialize(_directed(edges))
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _directed(_with_least(both).filter(F.col("b") > F.col("a")).select("b", "least"))
        edges = materialize(_directed(_with_least(edges).select("b", "least").unionByName(
            edges.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("b"), "least"))))
        last, state = state, _state(edges)
        if last == state:
            break
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _directed(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller node."""
    a, b = (F.col(c) for c in edges.columns)
    return edges.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()


def _with_least(edges: DataFrame) -> DataFrame:
    """Each edge with the smallest of its first node and that node's neighbours."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return salted_join(edges, least, ["a"], "b", "inner")


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)
