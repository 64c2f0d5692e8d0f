"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's neighbours on the smallest node among itself and its neighbours.

    ``edges`` has (a, b) with a > b. With ``larger`` each node looks at all its
    neighbours and moves the larger ones; otherwise it looks at the smaller ones only.
    """
    seen = edges.union(edges.select("b", "a")) if larger else edges
    lowest = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = seen.join(lowest, "a")
    if larger:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", "low"))
    return moved.filter("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); root is the component's smallest node.

    Alternates large-star and small-star steps until the edges stay the same, which takes
    few steps even for long chains. A step costs one row per edge; a node with very many
    neighbours is aggregated before it is joined. Edges with a NULL end are ignored.
    """
    links = (
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .filter("a > b")
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        links = _stars(_stars(links, larger=True), larger=False).checkpoint()
    members = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return members.union(links.select("b", "b").distinct())
