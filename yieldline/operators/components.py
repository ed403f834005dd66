"""Connected components by randomised contraction, after Bögeholz, Brand and Todor (2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from yieldline.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in the undirected edges (``a``, ``b``).

    Each iteration assigns random priorities to the nodes, and each node follows the lowest
    priorities for up to two hops. Nodes with the same target are merged. A star contracts in one
    iteration and a chain shrinks by a constant fraction, so the iteration count is logarithmic.
    No task ever holds a node's adjacency list. Nodes with only self-loops are omitted.
    """
    edges_df = _normalize_edges(edges_df)
    contractions: list[DataFrame] = []
    while not edges_df.isEmpty():
        mapping_df = _pick_contraction_targets(edges_df, seed=len(contractions))
        for endpoint in ("a", "b"):
            edges_df = _relabel_nodes(edges_df, endpoint, mapping_df)
        edges_df = _normalize_edges(edges_df)
        contractions.append(mapping_df)

    labels_df = edges_df.select(col("a").alias("node"), col("b").alias("component"))
    for mapping_df in reversed(contractions):
        labels_df = _relabel_nodes(mapping_df, "component", labels_df)
    return labels_df


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return materialize(
        edges_df.filter(col("a") != col("b")).select(*endpoints).distinct()
    )


def _pick_contraction_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-priority neighbour, or to that neighbour's target if lower."""

    def random_priority(column: str) -> Column:
        return xxhash64(lit(seed), column)

    symmetric_edges_df = edges_df.union(edges_df.select("b", "a")).toDF(
        "node", "neighbour"
    )
    min_neighbour = min_by("neighbour", random_priority("neighbour")).alias("component")
    hops_df = materialize(symmetric_edges_df.groupBy("node").agg(min_neighbour))
    return _relabel_nodes(
        hops_df,
        "component",
        hops_df.filter(random_priority("component") < random_priority("node")),
    )


def _relabel_nodes(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Relabel the nodes in ``column`` using ``mapping_df``, leaving unmapped nodes unchanged."""
    return (
        df.join(mapping_df.toDF(column, "_moved"), column, "left")
        .withColumn(column, coalesce("_moved", column))
        .select(*df.columns)
    )
