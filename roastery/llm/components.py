"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    In each round a node takes the smallest label among its neighbours and then
    the label of that label, so labels travel twice as far each time. Rounds are
    written to the shared folder, and end when no label changes.
    """
    both = staged(edges.select("a", "b").where("a != b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")).where("a != b")).distinct(), "edges")
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        seen = both.join(labels, F.col("b") == F.col("node")).select(F.col("a").alias("node"), "component")
        nearest = seen.unionByName(labels).groupBy("node").agg(F.min("component").alias("near"))
        of = labels.select(F.col("node").alias("_of"), F.col("component").alias("_next"))
        new = staged(nearest.join(of, F.col("near") == F.col("_of"), "left").join(labels, "node").select(
            "node", F.least("near", "_next").alias("component"), (F.least("near", "_next") != F.col("component")).alias("changed")), "labels")
        labels = new.select("node", "component")
        if new.where("changed").isEmpty():
            return labels
