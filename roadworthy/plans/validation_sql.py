"""DuckDB SQL equivalents of the jobs in ``validation``."""

MODALITY_FILTER = "SELECT * FROM sensor_data WHERE modality IN ('camera', 'lidar')"

# Query template: timestamp span in microseconds per sample token in {records}.
SPANS = """
SELECT sample_token, max(timestamp)::HUGEINT - min(timestamp) AS span
FROM ({records}) WHERE timestamp IS NOT NULL GROUP BY sample_token
"""
CAMERA_LIDAR_SPANS = SPANS.format(records=MODALITY_FILTER)
ALL_SENSOR_SPANS = SPANS.format(records="SELECT * FROM sensor_data")

CHECK_TIMESTAMP_ALIGNMENT = f"""
SELECT sample_token, span / 1000 AS sync_delta_ms, span <= 60000 AS within_threshold
FROM ({CAMERA_LIDAR_SPANS})
"""

SYNC_ALL_SENSORS = f"""
SELECT sample_token, span / 1000 AS sync_delta_ms, span <= 60000 AS within_threshold
FROM ({ALL_SENSOR_SPANS})
"""

CHECK_FRAME_COMPLETENESS = """
SELECT c.token AS scene_token, c.nbr_samples AS actual_samples,
       (max(s.timestamp)::HUGEINT - min(s.timestamp)) / 1e6 * 2 AS expected_samples,
       (max(s.timestamp)::HUGEINT - min(s.timestamp)) / 1e6 AS duration_seconds
FROM scenes c JOIN samples s ON s.scene_token = c.token
GROUP BY c.token, c.nbr_samples
"""

CHECK_ANNOTATION_VALIDITY = """
SELECT s.scene_token, count(*) AS total_annotations,
       count(*) FILTER (a.valid_flag) AS valid_annotations,
       count(*) FILTER (a.num_lidar_pts = 0 AND a.num_radar_pts = 0) AS ghost_annotations,
       ghost_annotations / total_annotations AS ghost_ratio
FROM annotations a JOIN samples s ON s.token = a.sample_token
GROUP BY s.scene_token
"""

SCENE_SAMPLES = """
SELECT s.scene_token, c.nbr_samples, s.token AS sample_token, s.timestamp
FROM scenes c JOIN samples s ON s.scene_token = c.token
"""

ATTACH_SCENE = """
SELECT d.*, s.scene_token FROM sensor_data d JOIN samples s ON s.token = d.sample_token
"""

SYNC_WITH_SCENE = f"""
SELECT a.*, s.scene_token
FROM ({CHECK_TIMESTAMP_ALIGNMENT}) a LEFT JOIN samples s ON s.token = a.sample_token
"""

ALL_SCENE_TOKENS = """
SELECT token AS scene_token FROM scenes
UNION SELECT scene_token FROM samples WHERE scene_token IS NOT NULL
"""

VALIDATE_STORE = f"""
WITH timing AS (
    SELECT scene_token, count(*) AS checked, count(*) FILTER (NOT within_threshold) AS failed,
           max(sync_delta_ms) AS worst_sync_delta_ms
    FROM ({SYNC_WITH_SCENE}) GROUP BY scene_token
)
SELECT scene_token, actual_samples, expected_samples,
       coalesce(checked, 0) AS checked_samples, coalesce(failed, 0) AS out_of_sync_samples,
       worst_sync_delta_ms,
       coalesce(total_annotations, 0) AS total_annotations,
       coalesce(valid_annotations, 0) AS valid_annotations,
       coalesce(ghost_annotations, 0) AS ghost_annotations
FROM ({ALL_SCENE_TOKENS})
LEFT JOIN ({CHECK_FRAME_COMPLETENESS}) USING (scene_token)
LEFT JOIN timing USING (scene_token)
LEFT JOIN ({CHECK_ANNOTATION_VALIDITY}) USING (scene_token)
"""
