"""Two graph algorithms whose iteration count is logarithmic in the graph depth.

Node IDs are numeric. Each iteration is materialized to scratch space, which truncates the lineage
and allows recovery from the last iteration when an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadworthy.session import map_concurrently
from roadworthy.toolkit.joins import lookup_join
from roadworthy.toolkit.scratch import checkpoint, scratch_space


def distances(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each reachable ``node`` and its ``distance``, computed by pointer doubling.

    ``sources`` has ``node`` and ``distance``. ``edges`` has ``node``, ``target`` and ``length``,
    with at most one row per node, and may contain cycles. Paths from different sources must not
    intersect.
    """
    spark = sources.sparkSession
    with scratch_space(spark) as scratch:
        visited, edges = map_concurrently(spark, scratch.stage, [sources, edges])
        while True:
            frontier = (
                visited.join(edges, "node")
                .groupBy(F.col("target").alias("node"))
                .agg(F.min(F.col("distance") + F.col("length")).alias("distance"))
                .join(visited, "node", "left_anti")
            )
            next_hops = edges.select("node", "target", "length").toDF(
                "target", "beyond", "further"
            )
            doubled_edges = lookup_join(edges, next_hops, ["target"]).select(
                "node",
                F.col("beyond").alias("target"),
                (F.col("length") + F.col("further")).alias("length"),
            )
            frontier, edges = map_concurrently(
                spark, scratch.stage, [frontier, doubled_edges]
            )
            if frontier.isEmpty():
                return checkpoint(visited)
            visited = visited.unionByName(frontier)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``, omitting that node's own row.

    ``edges`` has two columns of node IDs. Implements Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014): large-star and small-star steps rewire the edges until each
    component is a star centred on its minimum node.
    """
    node_columns = edges.columns
    edges = edges.select(
        F.greatest(*node_columns).alias("high"), F.least(*node_columns).alias("low")
    )
    with scratch_space(edges.sparkSession) as scratch:
        edges = scratch.stage(edges.where("high != low").distinct())
        while True:
            rewired = _small_star(_large_star(edges))
            distinct_edges = rewired.groupBy("high", "low").agg(
                F.bool_or("moved").alias("moved")
            )
            edges = scratch.stage(distinct_edges)
            if edges.where("moved").isEmpty():
                return checkpoint(edges.select("high", "low").toDF("node", "component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's minimum neighbour, if it is lower."""
    return _with_min_neighbour(edges, of="low").select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.isnotnull("least").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to its minimum neighbour."""
    is_min_neighbour = F.col("low") == F.col("least")
    return _with_min_neighbour(edges, of="high").select(
        F.when(is_min_neighbour, F.col("high")).otherwise(F.col("low")).alias("high"),
        F.col("least").alias("low"),
        (F.col("moved") | ~is_min_neighbour).alias("moved"),
    )


def _with_min_neighbour(edges: DataFrame, of: str) -> DataFrame:
    min_neighbours = edges.groupBy(F.col("high").alias(of)).agg(
        F.min("low").alias("least")
    )
    return lookup_join(edges, min_neighbours, [of], "left")
