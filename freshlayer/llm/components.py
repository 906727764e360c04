"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshlayer.llm.storage import stored


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Hang the neighbours of each node on the smallest of them and the node itself.

    ``larger``: of each node, the larger neighbours; else the smaller ones and the
    node.  The smallest is found by an aggregate that begins before the shuffle and
    goes back to the neighbours by a join whose large partitions can be split, so a
    node with very many neighbours is no task of its own."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    hung = both.join(least, both.a == least.node)
    if larger:
        new = hung.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        new = hung.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select(F.col("node").alias("a"), F.col("least").alias("b"))
        )
    return new.where("a <> b").distinct()


def components(links: DataFrame, most_rounds: int = 60) -> DataFrame:
    """``node, component``: for each node of ``links`` (``a``, ``b``, integers) the
    smallest node that it is connected with.

    Links may come in either direction and repeat; links of a node with itself and
    links with a null end are left out.  Each round turns every neighbourhood into
    stars around smaller nodes, first the larger neighbours, then the smaller ones,
    until nothing changes; the number of rounds grows with the logarithm of a
    component's length.
    """
    links = links.where("a <> b").select(
        F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b")
    ).distinct()
    links, before = stored(links, "links"), None
    for _ in range(most_rounds):
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        links = stored(_stars(_stars(links, True), False), "links")
    raise RuntimeError(f"components did not settle in {most_rounds} rounds")
