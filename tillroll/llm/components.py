"""Connected components of a graph held as a table of links.

Each round joins every node to the smallest node around it, first among the
larger neighbours and then among the smaller ones, which shortens all paths
until each component is a star around its smallest node. Links stay in staged
tables; only their number and a checksum reach Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import stage


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _star(links: DataFrame, smaller: bool) -> DataFrame:
    """Hang neighbours of each node on the smallest of them, or on the node.

    With ``smaller`` a node's smaller neighbours and the node itself are hung
    on the smallest; otherwise its larger neighbours."""
    around = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")) if smaller else _both_ways(links)
    least = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    hung = around.join(least, "u")
    if smaller:
        moved = hung.select(F.col("v").alias("u"), F.col("m").alias("v"))
        moved = moved.unionByName(least.select("u", F.col("m").alias("v")))
    else:
        moved = hung.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.where("u != v").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(u, v)``: the smallest node
    that can be reached. Loops and links with a null end are ignored."""
    links = links.where("u != v").select("u", "v")
    before = None
    while True:
        links = stage(_star(_star(links, smaller=False), smaller=True), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
