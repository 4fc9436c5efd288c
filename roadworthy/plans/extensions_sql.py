"""DuckDB reference queries for the ``extensions`` jobs that can be expressed in SQL."""

from roadworthy.plans.scores_sql import (
    ANNOTATIONS_IN_SCENES,
    BAND,
    MERGE_DIMENSIONS,
    READINESS_SCORE,
)

CAMERA_OFFSETS = """
SELECT s.scene_token, d.channel, l.lidar_time, d.timestamp::HUGEINT - l.lidar_time AS offset_us
FROM sensor_data d
JOIN samples s ON s.token = d.sample_token
JOIN (
    SELECT sample_token, min(timestamp) AS lidar_time
    FROM sensor_data WHERE modality = 'lidar' GROUP BY ALL
) l USING (sample_token)
WHERE d.modality = 'camera' AND d.channel IS NOT NULL AND s.scene_token IS NOT NULL
  AND offset_us IS NOT NULL
"""

MEDIAN_OFFSET_SYNC = f"""
SELECT scene_token, count(*) AS camera_records, min(residual) AS min_residual_ms,
       max(residual) AS max_residual_ms, avg(abs(residual)) AS mean_abs_residual_ms,
       greatest(0, 1 - mean_abs_residual_ms / 60) * 100 AS d3_corrected
FROM (
    SELECT scene_token,
           (offset_us - median(offset_us) OVER (PARTITION BY scene_token, channel)) / 1000
               AS residual
    FROM ({CAMERA_OFFSETS})
)
GROUP BY scene_token
"""

CLOCK_DRIFT_FIT = f"""
SELECT scene_token, channel, count(*) AS camera_records, avg(offset_us) / 1000 AS mean_offset_ms,
       regr_slope(offset_us / 1000, (lidar_time::HUGEINT - began) / 1e6) AS drift_ms_per_second
FROM (
    SELECT *, min(lidar_time) OVER (PARTITION BY scene_token, channel) AS began
    FROM ({CAMERA_OFFSETS})
)
GROUP BY scene_token, channel HAVING count(DISTINCT lidar_time) >= 3
"""

RARITY_WEIGHTED_DIVERSITY = f"""
WITH weights AS (
    SELECT category_name, count(*) AS uses, ln(1 + sum(count(*)) OVER () / count(*)) AS weight
    FROM annotations WHERE category_name IN (SELECT name FROM raw_category) GROUP BY category_name
)
SELECT scene_token, count(weight) AS listed_categories,
       coalesce(100 * sum(weight) / (SELECT sum(weight) FROM weights), 0) AS rarity_score,
       first(category_name ORDER BY uses, category_name) FILTER (uses > 0) AS rarest_category
FROM (SELECT DISTINCT scene_token, category_name FROM ({ANNOTATIONS_IN_SCENES}))
LEFT JOIN weights USING (category_name)
GROUP BY scene_token
"""

RADAR_QUALITY = f"""
WITH per_sample AS (
    SELECT s.scene_token, least(count(DISTINCT d.channel), 5) AS radars,
           sum(abs(d.timestamp::HUGEINT - s.timestamp)) AS offsets,
           count(d.timestamp::HUGEINT - s.timestamp) AS timed
    FROM samples s LEFT JOIN sensor_data d ON d.sample_token = s.token AND d.modality = 'radar'
    WHERE s.scene_token IS NOT NULL GROUP BY s.scene_token, s.token
), labels AS (
    SELECT scene_token, count(*) FILTER (num_radar_pts > 0) / count(*) AS confirmed,
           count(*) FILTER (num_radar_pts > 0 AND num_lidar_pts = 0) AS radar_only
    FROM ({ANNOTATIONS_IN_SCENES}) GROUP BY scene_token
)
SELECT scene_token, sum(radars) / count(*) / 5 * 100 AS radar_coverage,
       sum(offsets) / 1000 / sum(timed) AS mean_abs_offset_ms,
       max(confirmed) AS radar_confirmed_ratio,
       coalesce(max(radar_only), 0) AS radar_only_annotations
FROM per_sample LEFT JOIN labels USING (scene_token) GROUP BY scene_token
"""

EXTENDED_READINESS_SCORE = f"""
WITH unrounded AS (
    SELECT scene_token, d1_sensor_coverage, d2_frame_completeness,
           coalesce(m.d3_corrected, 0) AS d3_corrected, d4_annotation_validity,
           coalesce(rarity_score, 0) AS d5_rarity,
           radar_coverage * 0.5e0 + greatest(0, 1 - mean_abs_offset_ms / 60) * 100 * 0.3e0
               + coalesce(radar_confirmed_ratio * 100, 0) * 0.2e0 AS d6_radar
    FROM ({MERGE_DIMENSIONS})
    LEFT JOIN ({MEDIAN_OFFSET_SYNC}) m USING (scene_token)
    LEFT JOIN ({RARITY_WEIGHTED_DIVERSITY}) USING (scene_token)
    LEFT JOIN ({RADAR_QUALITY}) USING (scene_token)
), rounded AS (
    SELECT scene_token, printf('%.1f', COLUMNS(* EXCLUDE (scene_token)))::DOUBLE
    FROM (
        SELECT *, d1_sensor_coverage * 0.2e0 + d2_frame_completeness * 0.2e0 + d3_corrected * 0.2e0
                  + d4_annotation_validity * 0.2e0 + d5_rarity * 0.1e0 + d6_radar * 0.1e0
                  AS extended_score
        FROM unrounded
    )
)
SELECT rounded.*, drs_score, printf('%.1f', extended_score - drs_score)::DOUBLE AS score_change,
       {BAND.format(score="extended_score")} AS readiness_band
FROM rounded JOIN ({READINESS_SCORE}) USING (scene_token)
"""
