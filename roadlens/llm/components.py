"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of the edges (x, y); the least node names a component.

    Every round takes the least label among a node's neighbours and then that
    label's own label, so labels travel twice as far from round to round.
    """
    both = materialize(
        edges.select("x", "y").union(edges.select(F.col("y"), F.col("x"))).distinct(), "edges"
    )
    labels = materialize(
        both.groupBy(F.col("x").alias("node")).agg(F.least(F.first("x"), F.min("y")).alias("label")),
        "labels",
    )
    while True:
        near = (
            both.join(labels, both["y"] == labels["node"])
            .groupBy("x")
            .agg(F.min("label").alias("near"))
        )
        nearer = labels.join(near, labels["node"] == near["x"]).select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("to")
        )
        following = labels.select(F.col("node").alias("to"), F.col("label").alias("further"))
        labels = materialize(
            nearer.join(following, "to").select(
                "node", F.least("to", "further").alias("label"), "old"
            ),
            "labels",
        )
        if labels.where("label <> old").isEmpty():
            return labels.select("node", F.col("label").alias("component"))
        labels = labels.drop("old")
