"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of links (a, b); the root is the least node of its component.

    Each pass hangs every node's neighbours on the least node near it, first the
    larger neighbours, then the smaller, until all hang on their root. A pass
    moves at most one row per link, and its result is checkpointed, so a lost
    executor costs no earlier pass.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("near")).select("a", F.least("a", "near").alias("root"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        near = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(near, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).union(near.select("a", "root"))
        edges = smaller.where("a <> b").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b")).distinct()
