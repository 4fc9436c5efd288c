"""DuckDB SQL for the expected output of each streaming job after replaying a full export."""

from roadworthy.plans.loads_sql import ACCEPTED, LOADED, NEWEST
from roadworthy.plans.runs_sql import BANDS_AFTER_LOAD

SENSOR_INGEST = LOADED["sensor_data"]

READINESS_SCORES = BANDS_AFTER_LOAD

SYNC_ALERTS = f"""
SELECT sample_token, (max(timestamp)::HUGEINT - min(timestamp)) / 1000 AS sync_delta_ms,
       count(*) AS record_count, first(channel ORDER BY timestamp, token) AS earliest_channel,
       first(channel ORDER BY timestamp DESC, token) AS latest_channel
FROM ({NEWEST.format(rows=ACCEPTED["sensor_data"])})
WHERE modality IN ('camera', 'lidar') AND sample_token IS NOT NULL AND timestamp IS NOT NULL
GROUP BY sample_token HAVING sync_delta_ms > 60
"""

ANNOTATION_VALIDITY = f"""
SELECT category_name, count(*) AS total_annotations,
       count(*) FILTER (valid_flag) AS valid_annotations,
       count(*) FILTER (num_lidar_pts = 0 AND num_radar_pts = 0) AS ghost_annotations,
       ghost_annotations / total_annotations AS ghost_ratio
FROM ({NEWEST.format(rows=ACCEPTED["annotations"])}) GROUP BY category_name
"""

CHANNEL_ACTIVITY = """
SELECT d.timestamp - (d.timestamp % 60000000 + 60000000) % 60000000 AS window_start, s.channel,
       count(*) AS captures, count(*) FILTER (d.is_key_frame) AS keyframes,
       min(d.timestamp) AS first_timestamp, max(d.timestamp) AS last_timestamp
FROM (SELECT DISTINCT * FROM raw_sample_data) d
JOIN raw_calibrated_sensor c ON c.token = d.calibrated_sensor_token
JOIN raw_sensor s ON s.token = c.sensor_token
WHERE d.timestamp IS NOT NULL GROUP BY ALL
"""

RECORDING_SESSIONS = """
WITH moments AS (
    SELECT DISTINCT scene_token, timestamp FROM raw_sample
    WHERE scene_token IS NOT NULL AND timestamp IS NOT NULL
), gaps AS (
    SELECT *, timestamp::HUGEINT
              - lag(timestamp) OVER (PARTITION BY scene_token ORDER BY timestamp) AS gap
    FROM moments
), numbered AS (
    SELECT *, count(*) FILTER (gap >= 750000)
              OVER (PARTITION BY scene_token ORDER BY timestamp) AS stretch
    FROM gaps
)
SELECT scene_token, min(timestamp) AS start_timestamp, max(timestamp) AS end_timestamp,
       count(*) AS frame_count
FROM numbered GROUP BY scene_token, stretch
"""

EARLY_CAPTURES = """
WITH captures AS (
    SELECT sample_token, min(delivery) AS first_capture_delivery,
           count(DISTINCT (delivery, row_no)) AS capture_rows
    FROM raw_sample_data
    WHERE is_key_frame AND sample_token IS NOT NULL
      AND sample_token NOT IN (SELECT token FROM samples)
    GROUP BY sample_token
), arrivals AS (
    SELECT token AS sample_token, min(delivery) AS sample_delivery FROM raw_sample GROUP BY token
)
SELECT sample_token, CASE WHEN sample_delivery IS NULL THEN 'waiting' ELSE 'resolved' END AS status,
       first_capture_delivery, sample_delivery, capture_rows
FROM captures LEFT JOIN arrivals USING (sample_token)
WHERE sample_delivery IS NULL OR sample_delivery > first_capture_delivery
"""
