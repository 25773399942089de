"""Connected components of an undirected graph that may be as large as the corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.storage.scratch import materialize


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `label`, the root (smallest node) of its component.

    `input_edges` has the columns `node` and `other`. In each iteration, a node's smallest neighbour
    becomes its parent and inherits its other edges to smaller nodes, and every edge is redirected
    to its smaller endpoint's parent. This halves path lengths until only stars remain. High-degree
    nodes only go through partial aggregation and plain joins, where Spark splits skewed keys.
    """
    edges = _materialize_edges(
        input_edges, F.col("node"), F.col("other"), moved=F.lit(True)
    )
    while not edges.filter("moved").isEmpty():
        parents = materialize(edges.groupBy("node").agg(F.min("label").alias("parent")))
        edges_with_parents = edges.join(parents, "node").join(
            parents.toDF("label", "above"), "label", "left"
        )
        is_parent = F.col("label") == F.col("parent")
        src = F.when(is_parent, F.col("node")).otherwise(F.col("parent"))
        moved = ~is_parent | F.col("above").isNotNull()
        edges = _materialize_edges(
            edges_with_parents, src, F.coalesce("above", "label"), moved
        )
    return edges.drop("moved")


def _materialize_edges(
    df: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    endpoints = F.greatest(src, dst), F.least(src, dst)
    edges = (
        df.filter(src != dst).select(*endpoints, moved).toDF("node", "label", "moved")
    )
    return materialize(
        edges.groupBy("node", "label").agg(F.max("moved").alias("moved"))
    )
