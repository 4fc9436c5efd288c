"""Group linked near-duplicates into connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadworthy.toolkit.graph import find_connected_components
from roadworthy.toolkit.joins import lookup_join
from roadworthy.toolkit.scratch import ScratchDir


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an edge list and the minimum node in each one's component.

    Tasks emit these instead of the original edges: they preserve connectivity with one row per node.
    """
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[roots]


def with_connected_components(nodes_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Add ``group``, the minimum node in the connected component of each row's ``node``."""
    joined_df = lookup_join(
        nodes_df, find_connected_components(links_df), ["node"], "left", measure=True
    )
    return joined_df.withColumn("group", F.coalesce("component", "node")).drop(
        "component"
    )


def with_component_id(df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Add ``component_id``, the minimum ``id`` in each row's ``group``."""
    df = scratch.stage(df)
    duplicate_groups_df = (
        df.groupBy("group")
        .agg(F.min("id").alias("component_id"), F.count("*").alias("size"))
        .where(F.col("size") > 1)
        .drop("size")
    )
    joined_df = lookup_join(
        df, scratch.stage(duplicate_groups_df), ["group"], "left", measure=True
    )
    return joined_df.withColumn("component_id", F.coalesce("component_id", "id"))
