"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for edges ``a``, ``b``.

    Each round gives a node the smallest label among its neighbours and then
    that label's own label, so labels travel twice as far every round.  Rounds
    end when none changes.  Every round is checkpointed to the shared folder:
    lost executors cost a round at most and the plan stays short.
    """
    links = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = links.filter("a != b").distinct().checkpoint()
    labels = links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component"))
    labels = labels.checkpoint()
    while True:
        near = (links.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("via"))
        ahead = labels.select(F.col("node").alias("via"), F.col("component").alias("ahead"))
        moved = lower.join(ahead, "via", "left").select(
            "node", "before", F.least("via", F.coalesce("ahead", "via")).alias("component")).checkpoint()
        labels = moved.select("node", "component")
        if moved.filter("component != before").isEmpty():
            return labels
