"""Scalability tests: key skew, single-partition bottlenecks, column pruning and predicate pushdown."""

import random
import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import functions as F

from roadworthy.plans import (
    analysis,
    audits,
    extensions,
    reporting,
    runs,
    scores,
    validation,
)
from roadworthy.schemas import INT, STRING, build_schema
from roadworthy.session import session_settings
from roadworthy.toolkit import joins, ordering
from roadworthy.toolkit.frames import create_small_dataframe
from roadworthy.toolkit.joins import lookup_join
from roadworthy.toolkit.periods import overlay
from tests.compare import assert_same_rows
from tests.plans import plan_tree, recorded_plans, get_downstream_nodes


def get_query_plan(df) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_max_partition_share(df, partition_col) -> float:
    sizes = [row["count"] for row in df.groupBy(partition_col).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_distributes_skewed_key_and_preserves_rows(spark, at_scale, how):
    id_col = F.col("id")
    key = F.when(id_col % 10 < 7, 0).when(id_col % 10 < 9, id_col)
    facts_df = spark.range(3_000, numPartitions=40).select(key.alias("key"))
    lookup_df = spark.range(2_000).select(
        id_col.alias("key"), (id_col * 2).alias("value")
    )
    joined_df = lookup_join(facts_df, lookup_df, ["key"], how)
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key", how).collect())
    assert get_max_partition_share(joined_df, F.spark_partition_id()) < 0.35


def test_small_lookup_table_is_broadcast_without_shuffle(spark):
    plan = get_query_plan(lookup_join(spark.range(10**12), spark.range(100), ["id"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(("rows", "broadcast"), [(100, True), (1_000, False)])
def test_lookup_is_broadcast_when_measured_size_is_within_limit(
    spark, at_scale, monkeypatch, rows, broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    plan = get_query_plan(
        lookup_join(spark.range(5_000), spark.range(rows), ["id"], measure=True)
    )
    assert ("BroadcastHashJoin" in plan) == broadcast


def test_prefilter_reduces_shuffle_when_keys_exceed_broadcast_limit(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 100)
    candidates_df = joins.prefilter(df, keys_df)
    assert not joins.fits_broadcast(keys_df) and "SortMergeJoin" not in get_query_plan(
        candidates_df
    )
    assert 1_000 < candidates_df.count() < 5_000
    assert_same_rows(joins.semi_join(df, keys_df), keys_df.collect())


def test_ranking_shuffles_once_and_splits_skewed_group(spark, at_scale):
    df = spark.range(5_000).withColumn("scene", F.least("id", F.lit(500)))
    rank = ordering.count_before(F.lit(True))
    with recorded_plans(spark) as plans:
        ranked_df = ordering.with_running_aggregates(df, ["scene"], ["id"], n=rank)
    lines = "\n".join([*plans, plan_tree(ranked_df)]).splitlines()
    shuffle_inputs = [
        child for line, child in zip(lines, lines[1:]) if " Exchange " in line
    ]
    assert sum("Aggregate" not in child for child in shuffle_inputs) == 1
    assert (
        get_max_partition_share(ranked_df.where("n >= 0"), F.spark_partition_id()) < 0.5
    )


def test_overlay_splits_periods_only_at_changes_to_same_key(spark):
    periods = [("still", 0, None, 1), *((f"key {n}", n, None, 1) for n in range(300))]
    periods += [
        ("busy", 0, None, 1),
        ("busy", 10, 20, 2),
        ("busy", 15, 15, 4),
        ("gone", 3, 7, 8),
    ]
    df = create_small_dataframe(
        spark, periods, build_schema(key=STRING, since=INT, until=INT, value=INT)
    )
    expected = [
        *periods[:301],
        ("busy", 0, 10, 1),
        ("busy", 10, 20, 3),
        ("busy", 20, None, 1),
    ]
    assert_same_rows(
        overlay(df, ["key"], {"value": F.sum("value")}), [*expected, periods[-1]]
    )


def test_skewed_group_is_split_into_blocks(spark, at_scale):
    df = spark.range(5_000).withColumn("scene", F.least("id", F.lit(500)))
    assert (
        get_max_partition_share(
            ordering.sort_into_blocks(df, ["scene", "id"]), ordering.BLOCK
        )
        < 0.3
    )


def test_running_aggregates_span_block_boundaries(spark, at_scale):
    rng = random.Random(3)
    sizes = {"a": 1, "b": 150, "c": 2, "d": 40, "e": 7}
    groups = {
        name: [rng.choice([None, None, rng.randrange(1_000)]) for _ in range(size)]
        for name, size in sizes.items()
    }
    groups["b"][:90] = [None] * 90

    def drop_nulls(values):
        return [value for value in values if value is not None]

    expected = [
        (
            name,
            step,
            value,
            sum(other > 500 for other in drop_nulls(values[:step])),
            sum(other > 500 for other in drop_nulls(values)),
            min(drop_nulls(values), default=None),
            max(drop_nulls(values[:step]), default=None),
            min(drop_nulls(values[step + 1 :]), default=None),
        )
        for name, values in groups.items()
        for step, value in enumerate(values)
    ]
    shuffled_rows = [row[:3] for row in rng.sample(expected, len(expected))]
    value = F.col("value")
    actual_df = ordering.with_running_aggregates(
        create_small_dataframe(
            spark, shuffled_rows, build_schema(name=STRING, step=INT, value=INT)
        ),
        ["name"],
        ["step"],
        earlier=ordering.count_before(value > 500),
        overall=ordering.count_in_group(value > 500),
        least=ordering.min_in_group(value),
        peak=ordering.max_before(value),
        floor=ordering.min_after(value),
    )
    assert_same_rows(actual_df, expected)


def test_positions_have_no_gaps_between_blocks(spark, at_scale):
    ranked_df = ordering.with_position(spark.range(1_000), [F.desc("id")])
    assert [tuple(row) for row in ranked_df.collect()] == [
        (n + 1, 999 - n) for n in range(1_000)
    ]


def test_scoring_joins_each_table_once_and_prunes_unused_columns(spark, fleet_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(scores.readiness_score(spark, fleet_dir))
    schemas = re.findall(r"ReadSchema: (.*)", plan)
    assert len(schemas) == 4
    assert not re.search(
        "filename|ego_pose|description|instance_token|prev", " ".join(schemas)
    )
    assert plan.count("hashpartitioning") == 5


def get_job_query_plans(job, spark, data_dir) -> list[str]:
    with recorded_plans(spark) as plans:
        plans.append(plan_tree(job(spark, data_dir)))
    return plans


@pytest.mark.parametrize(
    ("job", "scans"),
    [(scores.readiness_score, [2, 2]), (extensions.extended_readiness_score, [5, 3])],
    ids=["default", "extended"],
)
def test_fact_table_scan_counts_including_eager_scan_for_names(
    spark, fleet_dir, job, scans
):
    plans = get_job_query_plans(job, spark, fleet_dir)
    fact_tables = ("/sensor_data.parquet", "/annotations.parquet")
    assert [len(get_downstream_nodes(plans, table)) for table in fact_tables] == scans


def test_modality_filter_is_pushed_down(spark, fleet_dir):
    plan = get_query_plan(validation.check_timestamp_alignment(spark, fleet_dir))
    assert re.search(r"PushedFilters: .*In\(modality, \[camera,lidar\]\)", plan)


@pytest.mark.parametrize(
    "job",
    [
        reporting.leaderboard,
        analysis.reweighted_scores,
        analysis.daily_readiness_trend,
        audits.dropped_frame_gaps,
        audits.misfiled_captures,
        audits.ghost_tracks,
        extensions.extended_readiness_score,
        runs.score_history,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_single_partition_bottleneck_cross_join_or_python_udf(
    spark, fleet_dir, job
):
    plans = get_job_query_plans(job, spark, fleet_dir)
    assert get_downstream_nodes(plans, "/samples.parquet")
    plan = "\n".join(plans)
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InPandas|InArrow", plan
    )
    # Only a global aggregate's partial results (one row per task) may be shuffled to a single partition.
    for child in re.findall("SinglePartition.*\n(.*)", plan):
        assert re.search(r"Aggregate\(keys?=\[\], functions=\[partial_", child)
