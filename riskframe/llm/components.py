"""Connected components of link tables, on one batch and across a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import checkpoint_root


def local_components(n: int, a: np.ndarray, b: np.ndarray, labels: np.ndarray | None = None) -> np.ndarray:
    """Smallest index reachable from each of ``n`` nodes over the links ``a``-``b``.

    ``labels`` carries the result for earlier links of the same nodes on.
    """
    labels = np.arange(n) if labels is None else labels
    while True:
        x, y = labels[a], labels[b]
        low, high = np.minimum(x, y), np.maximum(x, y)
        open_links = low != high
        if not open_links.any():
            return labels
        np.minimum.at(labels, high[open_links], low[open_links])
        while True:
            jumped = labels[labels]
            if (jumped == labels).all():
                break
            labels = jumped


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the node's smallest neighbour."""
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("node", "least").alias("least"))
    return (both.join(least, "node").where("other > node")
            .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    return (links.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
            .union(least.select("high", F.col("least").alias("low"))).where("high <> low").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: ``links(a, b)`` to ``(node, component)``.

    ``component`` is the smallest node reachable. Large-star and small-star
    steps alternate until every node points at its smallest one; they only
    take minima per node and join on it, so no component is ever gathered in
    one place. Every step's links are checkpointed. Links that are null or
    tie a node to itself are ignored; nodes without links don't appear.
    """
    spark = links.sparkSession
    checkpoint_root(spark)
    links = links.toDF("a", "b").where("a <> b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    mark = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if seen == mark or not seen[0]:
            return links.select(F.inline(F.array(*(
                F.struct(F.col(c).alias("node"), F.col("low").alias("component")) for c in ("high", "low"))))).distinct()
        mark = seen
        links = _small_star(_large_star(links)).checkpoint()
