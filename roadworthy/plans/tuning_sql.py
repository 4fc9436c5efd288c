"""DuckDB SQL equivalents of the jobs in ``tuning`` that can be expressed in SQL."""

from roadworthy.plans.scores_sql import (
    ANNOTATIONS_IN_SCENES,
    BAND,
    COMBINED,
    MERGE_DIMENSIONS,
    READINESS_SCORE,
)
from roadworthy.plans.validation_sql import ALL_SENSOR_SPANS, CAMERA_LIDAR_SPANS

SPANS_BY_SCOPE = {"camera_lidar": CAMERA_LIDAR_SPANS, "all_sensors": ALL_SENSOR_SPANS}

SYNC_DELTA_PROFILE = " UNION ALL ".join(f"""
    SELECT '{scope}' AS scope, count(*) AS sample_count, min(span / 1000) AS min_delta_ms,
           avg(span / 1000) AS mean_delta_ms, max(span / 1000) AS max_delta_ms
    FROM ({spans}) WHERE sample_token IS NOT NULL
    """ for scope, spans in SPANS_BY_SCOPE.items())

SYNC_THRESHOLD_SWEEP = " UNION ALL ".join(
    f"""
    SELECT '{scope}' AS scope, {threshold_ms} AS threshold_ms,
           coalesce(sum(checked), 0)::BIGINT AS sample_count,
           coalesce(sum(passed), 0)::BIGINT AS samples_within, count(*) AS scene_count,
           avg(greatest(0, 1 - mean / {threshold_ms}) * 100) AS mean_d3,
           count(*) FILTER (mean >= {threshold_ms}) AS zero_scenes
    FROM (
        SELECT count(*) AS checked, count(*) FILTER (span <= {threshold_ms} * 1000) AS passed,
               sum(span) / 1000 / count(*) AS mean
        FROM ({spans}) JOIN samples ON token = sample_token
        WHERE scene_token IS NOT NULL GROUP BY scene_token
    )
    """
    for scope, spans in SPANS_BY_SCOPE.items()
    for threshold_ms in range(10, 121, 10)
)

RETIRED_DIMENSIONS = f"""
SELECT d.* REPLACE (coalesce(retired, 0) AS d3_timestamp_alignment)
FROM ({MERGE_DIMENSIONS}) d
LEFT JOIN (
    SELECT scene_token, greatest(0, 1 - sum(span) / 1000 / count(*) / 50) * 100 AS retired
    FROM ({ALL_SENSOR_SPANS}) JOIN samples ON token = sample_token GROUP BY scene_token
) USING (scene_token)
"""

COMPARE_SYNC_DESIGNS = f"""
SELECT scene_token, c.d3_timestamp_alignment AS current_d3, r.d3_timestamp_alignment AS retired_d3,
       c.drs_score AS current_drs, r.drs_score AS retired_drs,
       {BAND.format(score="c.drs_score")} AS current_band,
       {BAND.format(score="r.drs_score")} AS retired_band
FROM ({READINESS_SCORE}) c
JOIN ({COMBINED.format(dimensions=RETIRED_DIMENSIONS)}) r USING (scene_token)
"""

CLIPPED_SYNC_THRESHOLD = f"""
WITH RECURSIVE steps AS (
    SELECT 1 AS round_no, list(span / 1000) AS deltas
    FROM ({CAMERA_LIDAR_SPANS}) WHERE sample_token IS NOT NULL HAVING count(*) > 0
    UNION ALL
    SELECT round_no + 1, list_filter(deltas, lambda delta: delta <= threshold)
    FROM (SELECT *, list_avg(deltas) + 3 * list_stddev_pop(deltas) AS threshold FROM steps)
    WHERE list_max(deltas) > threshold AND list_max(deltas) > list_min(deltas)
)
SELECT round_no, len(deltas) AS sample_count, list_avg(deltas) AS mean_ms,
       list_stddev_pop(deltas) AS stddev_ms, mean_ms + 3 * stddev_ms AS threshold_ms,
       coalesce(len(deltas) - lead(len(deltas)) OVER (ORDER BY round_no), 0) AS removed_samples
FROM steps
"""

LIDAR_THRESHOLD_SWEEP = f"""
SELECT scene_token, min_lidar_points, count(*) AS total_annotations,
       count(*) FILTER (num_lidar_pts >= min_lidar_points OR num_radar_pts > 0)
           AS valid_annotations,
       valid_annotations / count(*)
           * (1 - count(*) FILTER (num_lidar_pts = 0 AND num_radar_pts = 0) / count(*)) * 100
           AS d4_annotation_validity
FROM (SELECT *, unnest([1, 2, 5, 10]) AS min_lidar_points FROM ({ANNOTATIONS_IN_SCENES}))
GROUP BY scene_token, min_lidar_points
"""
