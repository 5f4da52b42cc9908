"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (a, b).

    Each pass points every node at its smallest neighbour and contracts the
    graph to the nodes pointed at, so a few passes suffice whatever the size
    of a component; no component is gathered in one place.
    """
    left = materialize(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    labels = left.select(F.explode(F.array("a", "b")).alias("node")).distinct().select("node", F.col("node").alias("component"))
    while not left.isEmpty():
        smallest = materialize(
            left.unionAll(left.select("b", "a")).groupBy("a").agg(F.min("b").alias("b"))
            .select(F.col("a").alias("old"), F.least("a", "b").alias("new")), "edges")
        labels = materialize(
            labels.join(smallest, F.col("component") == F.col("old"), "left")
            .select("node", F.coalesce("new", "component").alias("component")), "edges")
        ends = [smallest.select(F.col("old").alias(c), F.col("new").alias(f"new_{c}")) for c in "ab"]
        moved = left.join(ends[0], "a").join(ends[1], "b").where("new_a <> new_b")
        left = materialize(moved.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(), "edges")
    return labels
