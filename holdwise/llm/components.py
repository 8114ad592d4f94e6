"""Connected components of a link table, as repeated Spark aggregations and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable over ``links`` (columns a, b, never null).

    Alternating stars: each node first moves its larger neighbours to its
    smallest neighbour, then its smaller ones. Links stay linear in number,
    and the number of passes grows with the logarithm of a component's
    width. Every pass is written out, so a lost executor costs one pass.
    Minima are combined before the shuffle, and a node with very many links
    meets its minimum in an ordinary join, which Spark can split.
    """
    edges = written(_ordered(links), "links")
    state = _fingerprint(edges)
    while True:
        edges = written(_small_star(_large_star(edges)), "links")
        new = _fingerprint(edges)
        if new == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = new


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, larger node first; links of a node to itself go."""
    return (links.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return (both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _ordered(moved.union(low.select("a", F.col("low").alias("b"))))
