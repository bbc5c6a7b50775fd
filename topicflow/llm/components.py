"""Connected components of links, by alternating star operations.

Each round hangs every node on the smallest node it knows of, first for its
larger neighbours, then for its smaller ones. Links stay distributed, and
rounds grow with the logarithm of the longest chain.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.session import stage


def _settled(star: DataFrame) -> bool:
    """Whether every node has one root, and no root hangs on another."""
    ends = star.select("node", F.lit(1).alias("n")).unionByName(star.select(F.col("root").alias("node"), F.lit(0).alias("n")).distinct())
    return ends.groupBy("node").agg(F.count("*").alias("times")).where("times > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the smallest, ``root``, of each
    component. ``links`` has two columns of ids; order, repeats and links of a
    node to itself don't matter."""
    a, b = links.columns
    star = stage(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                 .where("node != root").distinct(), "links")
    while not _settled(star):
        both = star.unionByName(star.select(F.col("root").alias("node"), F.col("node").alias("root")))
        # the smallest neighbours are written so that the join can split a node with very many links
        least = stage(both.groupBy("node").agg(F.min(F.least("node", "root")).alias("least")), "least")
        large = (both.where("root > node").join(least, "node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).where("node != root").distinct())
        large = stage(large, "links")
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (large.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
                 .where("node != root"))
        star = stage(small.unionByName(least.withColumnRenamed("least", "root")).distinct(), "links")
    return star
