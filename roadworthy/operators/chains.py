"""Traverse the ``prev`` and ``next`` links between samples, to any depth.

Nearly every link points to the next sample in time. A single sort therefore groups the samples
into contiguous runs (the ``strand`` column), and the graph algorithms only process the few links
between runs. Sorting by time is only an optimisation: incorrect timestamps produce more runs but
do not change the results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadworthy.toolkit import graph
from roadworthy.toolkit.frames import union_by_name
from roadworthy.toolkit.joins import lookup_join
from roadworthy.toolkit.ordering import BLOCK, SORT_INDEX, sort_into_blocks
from roadworthy.toolkit.scratch import checkpoint


def _link_or_null(column: str) -> Column:
    """Return the link column, replacing the empty string that marks a chain's end with null."""
    return F.nullif(F.col(column), F.lit(""))


def _index_contiguous_runs(samples: DataFrame) -> DataFrame:
    """Assign each sample a ``node`` ID so that IDs are consecutive within each run (``strand``).

    ``loose_prev`` and ``loose_next`` hold links that do not point to the adjacent sample in the run.
    """
    blocks = sort_into_blocks(samples, ["scene_token", "timestamp", "token"])
    time_window = Window.partitionBy(BLOCK, "scene_token").orderBy(SORT_INDEX)
    continues_run = (
        F.lag(_link_or_null("next")).over(time_window).eqNullSafe(F.col("token"))
    )
    predecessor = F.when(F.col("follows"), F.lag("token").over(time_window))
    return checkpoint(
        blocks.withColumn("follows", continues_run).select(
            "token",
            "scene_token",
            "timestamp",
            F.col(SORT_INDEX).alias("node"),
            F.max(F.when(~F.col("follows"), F.col(SORT_INDEX)))
            .over(time_window)
            .alias("strand"),
            _link_or_null("next").alias("next"),
            F.nullif(_link_or_null("next"), F.lead("token").over(time_window)).alias(
                "loose_next"
            ),
            F.nullif(_link_or_null("prev"), predecessor).alias("loose_prev"),
        )
    )


def chain_segments(samples: DataFrame) -> DataFrame:
    """Return one row per connected component, following links both ways and across scenes."""
    nodes = _index_contiguous_runs(samples)
    links = nodes.select(
        "strand", F.explode(F.array("loose_prev", "loose_next")).alias("token")
    )
    targets = nodes.select("token", F.col("strand").alias("other_strand"))
    edges = lookup_join(links.dropna(), targets, ["token"]).drop("token")
    components = graph.find_connected_components(edges).withColumnRenamed(
        "node", "strand"
    )

    run_stats = nodes.groupBy("strand", "scene_token").agg(
        F.min("token").alias("token"),
        F.count("*").alias("samples"),
        F.min("timestamp").alias("start"),
        F.max("timestamp").alias("end"),
    )
    return (
        run_stats.join(components, "strand", "left")
        .groupBy(F.coalesce("component", "strand").alias("segment"))
        .agg(
            F.min("token").alias("segment_token"),
            F.sum("samples").alias("sample_count"),
            F.count_distinct("scene_token").alias("scene_count"),
            F.min("start").alias("start_timestamp"),
            F.max("end").alias("end_timestamp"),
        )
        .drop("segment")
    )


def traverse_chains(scenes: DataFrame, samples: DataFrame) -> DataFrame:
    """Number each scene's samples by following ``next`` from its declared first sample.

    The last row of each traversal has a ``stop_reason``: the chain's ``end``, a ``dangling`` link,
    a link to a sample outside the scene (``other_scene``) or a ``cycle``.
    """
    join_keys = ["scene_token", "token"]

    def get_declared_samples(token_col: Column) -> DataFrame:
        return scenes.select("token", token_col).toDF(*join_keys)

    nodes = _index_contiguous_runs(samples.where(F.col("scene_token").isNotNull()))
    visited = checkpoint(
        _get_reachable_samples(
            nodes, get_declared_samples(_link_or_null("first_sample_token"))
        )
    )
    declared_last = get_declared_samples(F.col("last_sample_token")).withColumn(
        "declared", F.lit(True)
    )
    return (
        visited.join(_get_terminal_samples(visited, samples), join_keys, "left")
        .join(declared_last, join_keys, "left")
        .select(
            "scene_token",
            F.col("token").alias("sample_token"),
            "position",
            "stop_reason",
            F.col("declared").isNotNull().alias("is_declared_last"),
        )
    )


def _get_reachable_samples(nodes: DataFrame, first_samples: DataFrame) -> DataFrame:
    """Return the samples reachable from ``first_samples``, with their ``position`` and ``next``."""
    join_keys = ["scene_token", "token"]
    node = F.col("node")
    # A traversal jumps into a run from the scene header or a run's last node, then follows it to the end.
    exits = nodes.where(F.col("loose_next").isNotNull()).select(
        "scene_token", F.col("next").alias("token"), "strand", node.alias("exit")
    )
    targets = nodes.select(
        *join_keys, node.alias("target"), F.col("strand").alias("target_strand")
    )
    jumps = checkpoint(
        lookup_join(union_by_name([exits, first_samples]), targets, join_keys).drop(
            *join_keys
        )
    )

    start_nodes = jumps.where(F.col("exit").isNull()).select(
        F.col("target").alias("node"), F.lit(1).cast("long").alias("distance")
    )
    entry_nodes = (
        jumps.select("target", "target_strand").distinct().toDF("node", "strand")
    )
    edges = entry_nodes.join(jumps, "strand").select(
        node, "target", (F.col("exit") - node + 1).alias("length")
    )
    run_window = Window.partitionBy("strand").orderBy(node)
    position = node + F.min(F.col("distance") - node).over(run_window)
    return (
        nodes.join(graph.distances(start_nodes, edges), "node", "left")
        .select(*join_keys, "next", position.alias("position"))
        .where(F.col("position").isNotNull())
    )


def _get_terminal_samples(visited: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the last sample of each traversal, with its ``stop_reason``."""
    last_samples = (
        visited.groupBy("scene_token")
        .agg(F.max(F.struct("position", "token", "next")).alias("last"))
        .select("scene_token", "last.token", "last.next")
    )
    targets = samples.select(
        F.col("token").alias("next"), F.struct("scene_token").alias("target")
    )
    stop_reason = (
        F.when(F.col("next").isNull(), "end")
        .when(F.col("target").isNull(), "dangling")
        .when(F.col("target.scene_token") == F.col("scene_token"), "cycle")
        .otherwise("other_scene")
    )
    return lookup_join(last_samples, targets, ["next"], "left").select(
        "scene_token", "token", stop_reason.alias("stop_reason")
    )
