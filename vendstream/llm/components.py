"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendstream.llm.tables import stored


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Hook every vertex's neighbours - the larger ones, or the smaller ones
    and itself - onto the smallest vertex next to it."""
    if larger:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        moved = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return moved.filter("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every vertex
    of ``links`` (a, b) that is not the smallest itself.

    Alternates large and small stars: each pass shortens every path to the
    smallest vertex, so the number of passes grows with the logarithm of the
    longest path. Each pass is an aggregate and a join; no neighbour list is
    ever gathered in one place."""
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a > b").distinct(), "links")
    state = None
    while True:
        edges = stored(_to_smallest(_to_smallest(edges, larger=True), larger=False), "stars")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = now
