"""Connected components of a graph held as a table of edges, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import saved


def _stars(edges: DataFrame, upward: bool) -> DataFrame:
    """Links the neighbours of each node, and the node itself, to the smallest of them.

    ``upward`` looks at all neighbours and moves the larger ones; otherwise at the smaller ones and moves them all.
    """
    pairs = edges.union(edges.select("low", "high")) if upward else edges
    least = pairs.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    least = least.select("node", F.least("least", "node").alias("least"))
    moved = pairs.join(least, pairs["high"] == least["node"])
    if upward:
        moved = moved.where(F.col("low") > F.col("high")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = moved.select(F.col("low").alias("high"), F.col("least").alias("low")).union(least.select("node", "least"))
    return moved.where(F.col("high") != F.col("low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (two columns of one type): ``root`` is the smallest node it reaches.

    Edges stay distributed and are stored after each round; the number of rounds grows with the logarithm of the
    longest chain. Self loops, repeated and reversed edges do no harm; nodes without an edge are not returned.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    links = saved(edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(a != b).distinct())
    state = None
    while True:
        links = saved(_stars(_stars(links, upward=True), upward=False))
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if seen == state:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                links.select("low", "low").distinct()
            )
        state = seen
