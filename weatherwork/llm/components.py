"""Connected components of the near-duplicate graph."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherwork.llm.frames import shuffle_join_lookup
from weatherwork.workspace import checkpoint, checkpoint_with_metrics


def find_local_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an edge list and the smallest node reachable from each.

    Tasks emit this instead of their edges, so a dense component produces only one row per node.
    """
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parents]


def find_roots(edges_df: DataFrame) -> DataFrame:
    """Map each non-root node of the edges (`node`, `other`) to its smallest reachable node, `root`.

    Each iteration sets every node's parent to its smallest neighbour and rewires every edge
    to its endpoints' parents, until only star graphs remain (Liu and Tarjan, 2019). The edge
    count never grows, parents are pre-aggregated, and no step collects an adjacency list.
    """
    edges_df = _orient_edges(edges_df, F.col("node"), F.col("other"))
    edges_df = checkpoint(edges_df.distinct())
    while True:
        parents_df = checkpoint(
            edges_df.groupBy("node").agg(F.min("root").alias("parent"))
        )
        joined_df = shuffle_join_lookup(
            shuffle_join_lookup(edges_df, parents_df, "node"),
            parents_df.toDF("root", "above"),
            "root",
        )
        is_parent_edge = F.col("root") == F.col("parent")
        rewired_df = _orient_edges(
            joined_df,
            F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent")),
            F.coalesce("above", "root"),
            (~is_parent_edge | F.col("above").isNotNull()).alias("moved"),
        )
        edges_df, metrics = checkpoint_with_metrics(
            rewired_df.groupBy("node", "root").agg(F.bool_or("moved").alias("moved")),
            moved=F.count_if("moved"),
        )
        edges_df = edges_df.drop("moved")
        if not metrics["moved"]:
            return edges_df


def with_component_min(
    nodes_df: DataFrame, edges_df: DataFrame, value_col: str
) -> DataFrame:
    """Add `smallest`, the minimum of `value_col` within each connected component.

    `nodes_df` must be materialised and have one row per `node`.
    """
    components_df = shuffle_join_lookup(
        nodes_df, find_roots(edges_df), "node"
    ).withColumn("root", F.coalesce("root", "node"))
    components_df = checkpoint(components_df)
    min_values_df = checkpoint(
        components_df.groupBy("root").agg(F.min(value_col).alias("smallest"))
    )
    return shuffle_join_lookup(components_df, min_values_df, "root").drop("root")


def _orient_edges(
    df: DataFrame, src: Column, dst: Column, *extra_cols: Column
) -> DataFrame:
    """Direct edges from the larger endpoint (`node`) to the smaller (`root`); drop self-loops."""
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    edges_df = df.select(*endpoints, *extra_cols)
    return edges_df.where(F.col("node") != F.col("root"))
