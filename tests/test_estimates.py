"""Compare approximate aggregates with exact results and test sigma clipping boundaries."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from roadworthy.plans import extensions, scores_sql, tuning, tuning_sql
from tests.compare import assert_same_rows, sql_rows
from tests.fleets import make_rows


def assert_quantiles_within_rank_error(estimates, values, percents, rank_error):
    groups = defaultdict(list)
    for group, value in sorted(values, key=lambda pair: pair[1]):
        groups[group].append(value)
    assert {row[:2] for row in estimates} == {
        (g, percent) for g in groups for percent in percents
    }
    for group, percent, count, estimate in estimates:
        sorted_values = groups[group]
        assert count == len(sorted_values) and estimate in sorted_values
        assert (
            bisect_left(sorted_values, estimate)
            <= (percent / 100 + rank_error) * count + 1
        )
        assert (
            bisect_right(sorted_values, estimate)
            >= (percent / 100 - rank_error) * count - 1
        )


def test_approx_sync_quantiles(spark, larger_fleet_dir, messy_dir, empty_dir):
    deltas_sql = " UNION ALL ".join(
        f"SELECT '{scope}', span / 1000 FROM ({spans_sql}) WHERE sample_token IS NOT NULL"
        for scope, spans_sql in tuning_sql.SPANS_BY_SCOPE.items()
    )
    for data_dir in (larger_fleet_dir, messy_dir, empty_dir):
        estimates = tuning.approx_sync_quantiles(spark, data_dir).collect()
        assert_quantiles_within_rank_error(
            estimates, sql_rows(deltas_sql, data_dir), (1, 5, 25, 50, 75, 95, 99), 0.001
        )


def test_approx_lidar_hit_quantiles(spark, larger_fleet_dir, messy_dir, empty_dir):
    hits_sql = (
        "SELECT category_name, num_lidar_pts FROM annotations WHERE num_lidar_pts >= 0"
    )
    for data_dir in (larger_fleet_dir, messy_dir, empty_dir):
        estimates = tuning.approx_lidar_hit_quantiles(spark, data_dir).collect()
        assert_quantiles_within_rank_error(
            estimates, sql_rows(hits_sql, data_dir), (10, 25, 50, 75, 90), 0.005
        )


def test_approx_distinct_objects(spark, larger_fleet_dir, messy_dir, empty_dir):
    counts_sql = f"""
        SELECT category_name, count(*), count(DISTINCT instance_token),
               count(DISTINCT sample_token), count(DISTINCT scene_token)
        FROM ({scores_sql.ANNOTATIONS_IN_SCENES}) WHERE category_name IS NOT NULL
        GROUP BY ROLLUP (category_name) HAVING count(*) > 0
    """
    for data_dir in (larger_fleet_dir, messy_dir, empty_dir):
        exact_counts = {row[0]: row[1:] for row in sql_rows(counts_sql, data_dir)}
        estimates = extensions.approx_distinct_objects(spark, data_dir).collect()
        assert len(estimates) == len(exact_counts)
        for category, annotation_count, *distinct_counts in estimates:
            assert annotation_count == exact_counts[category][0]
            for estimate, expected in zip(
                distinct_counts, exact_counts[category][1:], strict=True
            ):
                assert abs(estimate - expected) <= max(0.05 * expected, 2)


def test_delta_at_exactly_three_sigma_is_not_clipped(spark, folder_with):
    spans = [10_100] * 9 + [20_100, 2**62]
    records = [
        (f"s{n}", "lidar", time) for n, span in enumerate(spans) for time in (0, span)
    ]
    data_dir = folder_with(
        sensor_data=make_rows("sample_token modality timestamp", *records)
    )
    rounds_df = tuning.clipped_sync_threshold(spark, data_dir)
    assert_same_rows(rounds_df.where("round_no > 1"), [(2, 10, 11.1, 3.0, 20.1, 0)])
