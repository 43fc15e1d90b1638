"""Connected components of a link table, as joins and grouping that Spark shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicstat.llm.frames import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Every neighbour above a node is linked to the node's smallest neighbour instead."""
    both = links.select("u", "v").union(links.select("v", "u"))
    smallest = F.least("u", F.min("v").over(Window.partitionBy("u")))
    return both.select("u", "v", smallest.alias("m")).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are all linked to the smallest of them."""
    near = links.withColumn("m", F.min("v").over(Window.partitionBy("u")))
    moved = near.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(near.select("u", F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``; the component is its smallest node.

    ``links`` has two columns of ids, in any order, repeats and self-links
    allowed. The links are rewired round by round until each node points
    straight at the smallest node it can reach; the number of rounds grows
    with the logarithm of the component size. No component is ever held in
    one place.
    """
    a, b = links.columns
    current = stored(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(),
        "links",
    )
    before = None
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                current.select("v", "v").distinct()
            )
        before = mark
        current = stored(_small_star(_large_star(current)), "links")
