"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, over to the smallest node it knows. Each
    step is a minimum per node and a join, so a node with very many links is
    combined before the shuffle and split by the skew join. The number of rows
    never grows. Links of a node with itself and links holding null are ignored.
    """
    edges = stored(_down(links), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least"))
        larger = edges.select(F.col("low").alias("high"), F.col("high").alias("node")).join(
            least.select("high", F.least("high", "least").alias("least")), "high"
        )
        handed = _down(larger.select(F.col("node").alias("a"), F.col("least").alias("b")))
        smallest = handed.groupBy("high").agg(F.min("low").alias("least"))
        lower = handed.join(smallest, "high").where("low <> least").select(F.col("low").alias("a"), F.col("least").alias("b"))
        edges = stored(_down(lower.unionByName(smallest.select(F.col("high").alias("a"), F.col("least").alias("b")))), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    tops = edges.select(F.col("low").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(tops)


def _down(links: DataFrame) -> DataFrame:
    return (
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
