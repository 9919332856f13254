"""Connected components of a link table, computed with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapline.llm.common import stage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Each step takes the smallest label among a node's neighbours and then the label of that label,
    which halves the remaining distance to the smallest node. Every step is written to shared
    storage, so a lost executor repeats one step at most.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stage(both.distinct(), "links")
    labels = stage(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("label")), "labels")
    while True:
        near = (
            both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        )
        lowered = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("label").alias("before"), F.least("label", "near").alias("label")
        )
        lowered = stage(lowered, "labels-lowered")
        jump = lowered.select(F.col("node").alias("via"), F.col("label").alias("further"))
        following = stage(
            lowered.join(jump, lowered["label"] == jump["via"]).select("node", "before", F.least("label", "further").alias("label")),
            "labels",
        )
        done = following.where(F.col("label") < F.col("before")).isEmpty()
        labels = following.select("node", "label")
        if done:
            return labels.select("node", F.col("label").alias("component"))
