"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidelake.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node of the component of every node; ``edges`` has long columns a and b.

    In each round a node joins its smallest neighbour, chains of such steps are shortened, and the
    edges between joined nodes shrink to one. Loops count as nodes without neighbours, null ends
    are ignored, and no edges give an empty table (node, component).
    """
    edges = edges.where("a is not null and b is not null")
    both = edges.union(edges.select("b", "a")).toDF("node", "near")
    parents = stored(both.groupBy("node").agg(F.least("node", F.min("near")).alias("parent")), "parents")
    edges, labels = stored(edges.where("a <> b").distinct(), "edges"), None
    while True:
        for _ in range(2):
            above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("top"))
            parents = stored(parents.join(above, "parent").select("node", F.col("top").alias("parent")), "parents")
        if labels is None:
            labels = parents.toDF("node", "component")
        else:
            step = parents.toDF("component", "top")
            labels = stored(labels.join(step, "component", "left")
                            .select("node", F.coalesce("top", "component").alias("component")), "labels")
        edges = edges.join(parents.toDF("a", "top_a"), "a").join(parents.toDF("b", "top_b"), "b")
        edges = stored(edges.where("top_a <> top_b").select(
            F.greatest("top_a", "top_b").alias("a"), F.least("top_a", "top_b").alias("b")).distinct(), "edges")
        if edges.isEmpty():
            return labels
        both = edges.union(edges.select("b", "a")).toDF("node", "near")
        parents = stored(both.groupBy("node").agg(F.least("node", F.min("near")).alias("parent")), "parents")
