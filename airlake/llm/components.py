"""Connected components of a table of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.llm.storage import Scratch


def components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Label every node of ``links`` (``a``, ``b``) with the smallest node it is connected to.

    Each round takes the smallest label among a node's neighbours and then that
    label's own label, so long chains shorten by half. Returns ``node`` and ``label``.
    """
    both = scratch.write(f"{name}-links", links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = scratch.write(f"{name}-0", both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")))
    step = 0
    while True:
        step += 1
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select("node", F.col("label").alias("was"), F.least("label", "near").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("label").alias("beyond"))
        lower = lower.join(jump, "via").select("node", "was", F.least("via", "beyond").alias("label"))
        new = scratch.write(f"{name}-{step}", lower)
        scratch.drop(f"{name}-{step - 1}")
        labels = new.select("node", "label")
        if not new.where("label <> was").take(1):
            return labels
