"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (longs ``a``, ``b``);
    the component is its smallest node.

    Each round first points the larger neighbours of every node, then the
    smaller ones, to the smallest neighbour, until the links no longer change:
    then each node points to its component. The number of rounds grows with
    the logarithm of the longest path. Each round's links are stored in the
    shared folder.
    """
    edges = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct())
    before = None
    while (state := _state(edges)) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _star(both, F.col("b") > F.col("a"))
        edges = stored(_star(edges, F.lit(True)))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _star(edges: DataFrame, moved) -> DataFrame:
    """Links from the neighbours ``b`` chosen by ``moved``, and from ``a``, to
    the smallest of ``a`` and its neighbours."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a").alias("at"), F.least("a", "low").alias("low"))
    neighbours = edges.where(moved).join(lowest, F.col("a") == F.col("at")).select("b", "low")
    return (neighbours.unionByName(lowest.select(F.col("at").alias("b"), "low"))
            .where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
