"""Connected components of an edge list, using hooking and shortcutting (Liu and Tarjan, 2019)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    when,
)

from epitally.llm.shuffles import checkpoint


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for every node except the smallest in each component.

    ``edges`` has two id columns, in either order, and may contain duplicates and self-loops. In
    each iteration a node takes its smallest neighbour as parent, shortcuts to its grandparent, and
    moves its other edges to their endpoints' parents, so long chains shrink geometrically. Edges
    are deduplicated before each shuffle, and adaptive query execution handles join skew caused by
    high-degree parents.
    """
    src, dst = map(col, edges.columns)
    nodes = _group_smaller_neighbors(edges, src, dst, lit(True))
    while not nodes.filter("moved").isEmpty():
        parent = array_min("smaller")
        parents = nodes.select(col("node").alias("neighbor"), parent.alias("next"))
        neighbors = nodes.select(
            "node", parent.alias("parent"), explode("smaller").alias("neighbor")
        )
        is_parent_edge = col("neighbor") == col("parent")
        nodes = _group_smaller_neighbors(
            neighbors.join(parents, "neighbor", "left"),
            when(is_parent_edge, col("node")).otherwise(col("parent")),
            coalesce("next", "neighbor"),
            ~is_parent_edge | col("next").isNotNull(),
        )
    return nodes.select(
        col("node").alias("doc_id"), array_min("smaller").alias("component_id")
    )


def _group_smaller_neighbors(
    edges: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    return checkpoint(
        edges.filter(src != dst)
        .groupBy(greatest(src, dst).alias("node"))
        .agg(collect_set(least(src, dst)).alias("smaller"), F.max(moved).alias("moved"))
    )
