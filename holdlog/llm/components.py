"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each edge points from a `node`
to a `parent` with a smaller ID. No step increases the edge count, and each iteration halves chain lengths.
Neighbours are aggregated to their minimum rather than collected, and joins on high-degree nodes are salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from holdlog.operators.joins import join_by_key
from holdlog.storage.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root `node` in the two-column `edge_list` to its component's minimum node, as `parent`."""
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("parent")
    )
    edges = materialize(edges.where(col("node") != col("parent")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_large_star(_small_star(edges), edges).distinct())
    return edges


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's minimum parent and attach its other parents to that minimum."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return _with_min_parent(edges, "node", edges).select(
        child.alias("node"), col("least").alias("parent")
    )


def _large_star(edges: DataFrame, materialized_edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    return _with_min_parent(edges, "parent", materialized_edges).select(
        "node", coalesce("least", "parent").alias("parent")
    )


def _with_min_parent(
    edges: DataFrame, join_key: str, materialized_edges: DataFrame
) -> DataFrame:
    """Add the `join_key` node's minimum parent as `least`, sampling this iteration's `materialized_edges` for hot keys."""
    min_parents = edges.groupBy(col("node").alias(join_key)).agg(
        F.min("parent").alias("least")
    )
    return join_by_key(
        edges, min_parents, [join_key], "left", typical_rows=materialized_edges
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree one."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("edges")
    )
    return degrees.where((col("is_child") == 1) & (col("edges") > 1)).isEmpty()
