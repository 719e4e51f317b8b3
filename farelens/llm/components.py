"""Connected components of a graph of links, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.storage import stored


def _settled(edges: DataFrame) -> bool:
    """Whether every node has either one smaller neighbour or larger ones only."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")).union(edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger")).where("smaller + larger > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``node``, ``component``.

    ``links`` has ``a`` and ``b`` of one integer type.  Every round joins each node's
    larger neighbours, then its smaller ones, to its smallest neighbour, which
    at least halves paths; it ends when all links lead to a component's smallest node.
    Components found earlier can be part of the links, as (``node``, ``component``).
    """
    both = links.where("a != b").select("a", "b")
    edges = stored(both.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _settled(edges):
        around = edges.union(edges.select("b", "a"))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        edges = stored(small.where("a != b").distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
