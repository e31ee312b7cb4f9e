"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.sinks.storage import Scratch


def components(edges: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the smallest node that can be reached.

    Large-star and small-star steps by turns: each node's larger neighbours, then its smaller ones,
    are linked to the smallest of them, until every node hangs on its component's smallest.  Steps
    are few even for long chains.  Each step is one grouping and one join over the edges; its edges
    are stored, so no lineage builds up, and only a count and a checksum reach the driver."""
    held = scratch.store(edges.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), f"{name}-0")
    seen, step = None, 0
    while True:
        mark = held.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if mark == seen or not mark["n"]:
            return held.select(F.col("a").alias("node"), F.col("b").alias("component")).union(held.select("b", "b").distinct())
        seen, step = mark, step + 1
        both = held.union(held.select("b", "a"))
        least = both.groupBy(F.col("a").alias("u")).agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, F.col("a") == F.col("u")).select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        small_least = large.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        # a node's smaller neighbours and the node itself are linked to the smallest
        small = large.join(small_least, F.col("a") == F.col("u"))
        linked = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("a", F.col("m").alias("b"))).where("a <> b").distinct()
        held = scratch.store(linked, f"{name}-{step}")
        if step > 1:
            scratch.drop(f"{name}-{step - 2}")
