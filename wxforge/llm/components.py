"""Connected components of a link table, for links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxforge.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (node long, other long); a component is named by its smallest node.

    Every pass moves each node's links to the smallest node seen next to it, first
    among all its neighbours, then among the smaller ones, until each component is
    a star around its smallest node.  Each pass is checkpointed, so that a lost
    executor costs one pass.  Minima are combined before shuffling; no
    neighbourhood is ever collected.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = _downwards(links.select(F.col("node").alias("high"), F.col("other").alias("low"))).checkpoint()
    before = None
    while (state := edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        edges = _downwards(_to_smallest(both).where("other > node").select(F.col("other").alias("high"), "low"))
        least = _to_smallest(edges)
        edges = _downwards(least.select(F.col("other").alias("high"), "low")
                           .unionByName(least.select(F.col("node").alias("high"), "low"))).checkpoint()
    stars = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.unionByName(edges.select("low").distinct().select(F.col("low").alias("node"), F.col("low").alias("component")))


def _downwards(edges: DataFrame) -> DataFrame:
    """Distinct links from a larger to a smaller node."""
    return edges.select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")).where("high > low").distinct()


def _to_smallest(edges: DataFrame) -> DataFrame:
    """(node, other, low): each link of a node beside the smallest of the node and its neighbours."""
    smallest = edges.groupBy("high").agg(F.least(F.first("high"), F.min("low")).alias("least"))
    return (edges.join(smallest, "high")
            .select(F.col("high").alias("node"), F.col("low").alias("other"), F.col("least").alias("low")))
