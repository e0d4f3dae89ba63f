"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfx.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every vertex in ``edges`` (a, b: long) the smallest vertex that it is connected to.

    Returns vertex, component; vertices without an edge to another vertex don't appear.
    Alternates the large-star and small-star steps: each vertex hands its larger neighbours,
    then its smaller ones, to the smallest vertex it knows, until all edges are stars.
    The rows never outnumber the first edges by more than a vertex each, and what a vertex
    gathers is a minimum, which Spark computes before it shuffles.  Each round is written to the
    shared folder, so plans don't grow and lost executors cost one round at most.
    """
    edges = staged(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        # Large star: every larger neighbour of a vertex is linked to the vertex's smallest one.
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Small star: a vertex's smaller neighbours, and itself, are linked to the smallest of them.
        large = staged(large.where("a != b").distinct(), "large_star")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = staged(small.where("a != b").distinct(), "small_star")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
        before = now
