"""DuckDB reference queries for the ``exports`` jobs."""

from roadworthy.schemas import EXPORT_SCHEMAS, STRING

VALIDATED_CAPTURES = """
SELECT d.*, s.channel, s.modality,
       CASE WHEN d.token IS NULL THEN 'null_token'
            WHEN c.token IS NULL THEN 'unknown_calibration'
            WHEN s.token IS NULL THEN 'unknown_sensor' END AS reason
FROM raw_sample_data d
LEFT JOIN raw_calibrated_sensor c ON c.token = d.calibrated_sensor_token
LEFT JOIN raw_sensor s ON s.token = c.sensor_token
WHERE d.is_key_frame
"""

VALIDATED_ANNOTATIONS = """
SELECT a.*, c.name AS category_name, a.num_lidar_pts > 0 OR a.num_radar_pts > 0 AS valid_flag,
       CASE WHEN a.token IS NULL THEN 'null_token'
            WHEN i.token IS NULL THEN 'unknown_instance'
            WHEN c.token IS NULL THEN 'unknown_category'
            WHEN valid_flag IS NULL THEN 'unknown_validity' END AS reason
FROM raw_sample_annotation a
LEFT JOIN raw_instance i ON i.token = a.instance_token
LEFT JOIN raw_category c ON c.token = i.category_token
"""

FLATTEN_SCENES = "SELECT * EXCLUDE (outcome) FROM raw_scene WHERE token IS NOT NULL"

FLATTEN_SAMPLES = "SELECT * FROM raw_sample WHERE token IS NOT NULL"

FLATTEN_SENSOR_DATA = f"""
SELECT token, sample_token, channel, modality, timestamp, is_key_frame, ego_pose_token, filename,
       delivery, row_no
FROM ({VALIDATED_CAPTURES}) WHERE reason IS NULL
"""

FLATTEN_ANNOTATIONS = f"""
SELECT token, sample_token, instance_token, category_name, num_lidar_pts, num_radar_pts,
       valid_flag, visibility_token, delivery, row_no
FROM ({VALIDATED_ANNOTATIONS}) WHERE reason IS NULL
"""

KEYFRAME_FILTER = "SELECT * FROM raw_sample_data WHERE is_key_frame"

ANNOTATION_FLAGS = """
SELECT *, num_lidar_pts > 0 OR num_radar_pts > 0 AS valid_flag,
       coalesce(num_lidar_pts = 0 AND num_radar_pts = 0, false) AS is_ghost
FROM raw_sample_annotation
"""

INGEST_REJECTS = f"""
SELECT 'raw_scene' AS table_name, delivery, row_no, token, 'null_token' AS reason
FROM raw_scene WHERE token IS NULL
UNION ALL
SELECT 'raw_sample', delivery, row_no, token, 'null_token' FROM raw_sample WHERE token IS NULL
UNION ALL
SELECT 'raw_sample_data', delivery, row_no, token, reason
FROM ({VALIDATED_CAPTURES}) WHERE reason IS NOT NULL
UNION ALL
SELECT 'raw_sample_annotation', delivery, row_no, token, reason
FROM ({VALIDATED_ANNOTATIONS}) WHERE reason IS NOT NULL
"""

FIELD_PROFILES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
           count(*) - count(v) AS null_count, count(DISTINCT v) AS distinct_count,
           CASE WHEN {field.dataType == STRING}
                THEN coalesce(sum(strlen(v::VARCHAR)), 0)::BIGINT END AS total_bytes
    FROM (SELECT "{field.name}" AS v FROM {table})
    """ for table, schema in EXPORT_SCHEMAS.items() for field in schema)

READ_METADATA = (
    f"SELECT unnest(['array', 'lines']) AS layout, * FROM ({FIELD_PROFILES})"
)
