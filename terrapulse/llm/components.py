"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapulse.llm.texts import store


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with over any number of ``a``-``b`` links.

    Roots themselves have no row. Each turn ties every node's larger neighbours, then its
    smaller ones, to its smallest neighbour, which keeps components and halves distances;
    the turns end when all that is left are stars around the roots: no node has two links to
    smaller ones, or a smaller and a larger neighbour. A node with very many links is only
    ever aggregated or joined, never gathered.
    """
    edges = store(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    while True:
        ends = edges.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("root", F.lit(0), F.lit(1)))
        if ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0").isEmpty():
            return edges
        both = edges.union(edges.select("root", "node")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("least"))
        larger = both.join(least, "node").where("near > node").select(F.col("near").alias("node"), F.col("least").alias("root")).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        tied = larger.join(least, "node")
        smaller = tied.where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = store(smaller.union(least.toDF("node", "root")).distinct(), "links")
