"""Connected components of a large graph, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.batches import stored


def component_labels(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges (a, b)``: the smallest node it is connected to.

    Each round points every node at the smallest label among its neighbours'
    and then at that label's own label, until nothing changes; the rounds grow
    with the logarithm of the longest path. Neighbours' labels are reduced in
    every task before the shuffle, so a node with very many edges is no hot spot.
    Edges with a null end are ignored.
    """
    edges = edges.select("a", "b").where("a is not null and b is not null and a <> b")
    links = stored(edges.union(edges.select("b", "a")).distinct(), "links")
    labels = stored(links.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels")
    while True:
        near = (links.join(labels, links.b == labels.node).groupBy("a").agg(F.min("label").alias("near")))
        step = labels.join(near, labels.node == near.a).select("node", "label", F.least("label", "near").alias("new"))
        jump = labels.select(F.col("node").alias("to"), F.col("label").alias("further"))
        moved = stored(step.join(jump, F.col("new") == F.col("to"), "left").select(
            "node", F.least("new", "further").alias("label"), (F.least("new", "further") < F.col("label")).alias("moved")), "labels")
        labels = moved.select("node", "label")
        if moved.where("moved").isEmpty():
            return labels.withColumnRenamed("label", "component")
