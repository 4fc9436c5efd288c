"""DuckDB SQL equivalents of the jobs in ``reporting``."""

from roadworthy.config import DIMENSIONS
from roadworthy.plans import scores_sql, validation_sql
from roadworthy.plans.scores_sql import BAND, READINESS_SCORE

DIMENSION_COLUMNS = ", ".join(DIMENSIONS)

READINESS_BAND = f"""
SELECT *, {BAND.format(score="drs_score")} AS readiness_band FROM ({READINESS_SCORE})
"""

DASHBOARD_REPORT = f"""
SELECT row_number() OVER (ORDER BY drs_score DESC, scene_token) AS position, scene_token,
       c.name AS scene_name, c.description, {DIMENSION_COLUMNS}, drs_score, readiness_band
FROM ({READINESS_BAND}) r LEFT JOIN scenes c ON c.token = r.scene_token
"""

LABEL_SCENES = f"""
SELECT scene_token, {DIMENSION_COLUMNS}, drs_score, scene_name, description FROM ({DASHBOARD_REPORT})
"""

RANKED_SCORES = f"""
SELECT position, scene_token, left(scene_token, 8) AS short_token, {DIMENSION_COLUMNS}, drs_score
FROM ({DASHBOARD_REPORT})
"""

LEADERBOARD = f"""
SELECT position, scene_token, scene_name, description, drs_score, readiness_band
FROM ({DASHBOARD_REPORT})
"""

ANNOTATION_QUALITY = f"""
SELECT position, scene_token, scene_name, d4_annotation_validity, d5_scene_diversity
FROM ({DASHBOARD_REPORT})
"""

SCENE_DETAIL = f"""
SELECT scene_name, scene_token, description, {DIMENSION_COLUMNS}, drs_score, readiness_band,
       count(*) OVER (PARTITION BY scene_name) AS scenes_with_name
FROM ({DASHBOARD_REPORT}) WHERE scene_name IS NOT NULL
QUALIFY position = min(position) OVER (PARTITION BY scene_name)
"""

SUBSCORE_BREAKDOWN = f"""
SELECT scene_token, scene_name, unnest([1, 2, 3, 4, 5]) AS ordinal,
       unnest(['Sensor Coverage', 'Frame Completeness', 'Timestamp Alignment',
               'Annotation Validity', 'Scene Diversity']) AS dimension,
       unnest([{DIMENSION_COLUMNS}]) AS score
FROM ({DASHBOARD_REPORT})
"""

DATASET_OVERVIEW = f"""
SELECT count(*) AS scene_count,
       printf('%.1f', sum(round(drs_score * 10)) / 10 / count(*))::DOUBLE AS mean_drs,
       min(drs_score) AS min_drs, max(drs_score) AS max_drs,
       printf('%.1f', max_drs - min_drs)::DOUBLE AS score_spread,
       max_drs - min_drs < 10 AS clusters_tightly
FROM ({READINESS_SCORE})
"""

SCORES_BY_DIMENSION = f"""
SELECT drs_score, unnest({list(DIMENSIONS)}) AS dimension, unnest([{DIMENSION_COLUMNS}]) AS score,
       unnest([0.25e0, 0.25e0, 0.2e0, 0.2e0, 0.1e0]) AS weight, scene_token
FROM ({READINESS_SCORE})
"""

DIMENSION_RANGES = f"""
SELECT dimension, min(score) AS min_score, max(score) AS max_score,
       printf('%.1f', max_score - min_score)::DOUBLE AS score_spread,
       count(*) FILTER (score < 0 OR score > 100) AS scenes_out_of_bounds,
       scenes_out_of_bounds = 0 AS within_bounds
FROM ({SCORES_BY_DIMENSION}) GROUP BY dimension
"""

SCENE_DRILLDOWN = f"""
SELECT b.*,
       [channels_present, actual_samples, mean_sync_delta_ms, coalesce(valid_annotations, 0),
        coalesce(distinct_categories, 0)][ordinal] AS observed,
       [12, expected_samples, 60, coalesce(total_annotations, 0), 23][ordinal] AS compared_with,
       CASE ordinal WHEN 4 THEN coalesce(v.ghost_annotations, 0) END AS ghost_annotations,
       drs_score, readiness_band
FROM ({SUBSCORE_BREAKDOWN}) b
JOIN ({SCENE_DETAIL}) USING (scene_token)
JOIN ({scores_sql.SENSOR_COVERAGE}) USING (scene_token)
LEFT JOIN ({validation_sql.CHECK_FRAME_COMPLETENESS}) USING (scene_token)
LEFT JOIN ({scores_sql.TIMESTAMP_ALIGNMENT}) USING (scene_token)
LEFT JOIN ({validation_sql.CHECK_ANNOTATION_VALIDITY}) v USING (scene_token)
LEFT JOIN ({scores_sql.SCENE_DIVERSITY}) USING (scene_token)
WHERE b.scene_name IN ('test-track', 'clip-0000006', 'clip-0000041')
"""
