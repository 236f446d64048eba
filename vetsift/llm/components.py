"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetsift.session import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links`` (columns ``a`` and ``b``): the smallest id that
    can be reached from it.

    Each round every id takes the smallest label among its neighbours and then its label's own label,
    so the number of rounds grows with the logarithm of the longest path. It ends when no label
    changes. Rounds are joins and grouped minimums, and each is checkpointed.
    """
    edges = materialise(
        links.select("a", "b").union(links.select("b", "a")).toDF("a", "b").filter("a <> b").distinct()
    )
    labels = materialise(edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        offered = (
            edges.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("offer"))
        )
        lowered = labels.join(offered, "id").select(
            "id", F.least("component", "offer").alias("label"), F.col("component").alias("old")
        )
        own = labels.select(F.col("id").alias("label"), F.col("component").alias("further"))
        step = materialise(
            lowered.join(own, "label", "left").select(
                "id", F.least("label", F.coalesce("further", "label")).alias("component"), "old"
            )
        )
        if step.filter("component < old").isEmpty():
            return step.select("id", "component")
        labels = step.select("id", "component")
