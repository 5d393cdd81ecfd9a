"""Connected components of a graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalflow.session import store


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy(F.col("u").alias("n")).agg(F.min("v").alias("m"))
    larger = both.filter("v > u")
    return larger.join(least, F.col("u") == F.col("n")).select(F.col("v").alias("u"), F.least("u", "m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy(F.col("u").alias("n")).agg(F.min("v").alias("m"))
    moved = edges.join(least, F.col("u") == F.col("n")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select(F.col("n").alias("u"), F.col("m").alias("v"))).filter("u > v")


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every linked node but the smallest.

    Nodes without links and each component's smallest node have no row.
    Every step writes its edges to the shared folder, so a lost executor
    costs one step at most. A node's links are never gathered: smallest
    neighbours are partial aggregates, and joins may split large nodes.
    """
    larger, smaller = F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    edges = store(links.select(larger, smaller).filter("u > v").distinct(), "components")
    state = None
    while True:
        edges = store(_small_star(_large_star(edges)).distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
