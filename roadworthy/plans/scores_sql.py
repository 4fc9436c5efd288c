"""DuckDB SQL equivalents of the jobs in ``scores``.

Weights use scientific notation so they are parsed as doubles. Rounding uses ``printf``, which
rounds the exact binary floating-point value.
"""

from roadworthy.plans import validation_sql as checks

SENSOR_COVERAGE = f"""
SELECT scene_token, count(DISTINCT channel) AS channels_present,
       channels_present / 12 * 100 AS d1_sensor_coverage
FROM ({checks.ATTACH_SCENE}) WHERE scene_token IS NOT NULL GROUP BY scene_token
"""

FRAME_COMPLETENESS = f"""
SELECT scene_token,
       CASE WHEN expected_samples > 0 AND actual_samples IS NOT NULL
            THEN least(actual_samples / expected_samples * 100, 100)
            ELSE 0 END AS d2_frame_completeness
FROM ({checks.CHECK_FRAME_COMPLETENESS})
"""

SPANS_IN_SCENES = f"""
SELECT s.scene_token, p.span
FROM ({checks.CAMERA_LIDAR_SPANS}) p JOIN samples s ON s.token = p.sample_token
WHERE s.scene_token IS NOT NULL
"""

TIMESTAMP_ALIGNMENT = f"""
SELECT scene_token, count(*) AS checked_samples, sum(span) / 1000 / count(*) AS mean_sync_delta_ms,
       greatest(0, 1 - mean_sync_delta_ms / 60) * 100 AS d3_timestamp_alignment
FROM ({SPANS_IN_SCENES}) GROUP BY scene_token
"""

TIMESTAMP_ALIGNMENT_PER_SAMPLE = f"""
SELECT scene_token, count(*) AS checked_samples,
       avg(greatest(0, 1 - span / 1000 / 60) * 100) AS d3_per_sample,
       greatest(0, 1 - sum(span) / 1000 / count(*) / 60) * 100 AS d3_timestamp_alignment
FROM ({SPANS_IN_SCENES}) GROUP BY scene_token
"""

ANNOTATION_VALIDITY = f"""
SELECT scene_token,
       valid_annotations / total_annotations * (1 - ghost_ratio) * 100 AS d4_annotation_validity
FROM ({checks.CHECK_ANNOTATION_VALIDITY}) WHERE scene_token IS NOT NULL
"""

ANNOTATIONS_IN_SCENES = """
SELECT a.*, s.scene_token, s.timestamp
FROM annotations a JOIN samples s ON s.token = a.sample_token WHERE s.scene_token IS NOT NULL
"""

SCENE_DIVERSITY = f"""
SELECT scene_token, count(DISTINCT category_name) AS distinct_categories,
       least(distinct_categories / 23 * 100, 100) AS d5_scene_diversity
FROM ({ANNOTATIONS_IN_SCENES}) GROUP BY scene_token
"""

MERGE_DIMENSIONS = f"""
SELECT scene_token, d1_sensor_coverage,
       coalesce(d2_frame_completeness, 0) AS d2_frame_completeness,
       coalesce(d3_timestamp_alignment, 0) AS d3_timestamp_alignment,
       coalesce(d4_annotation_validity, 0) AS d4_annotation_validity,
       coalesce(d5_scene_diversity, 0) AS d5_scene_diversity
FROM ({SENSOR_COVERAGE})
LEFT JOIN ({FRAME_COMPLETENESS}) USING (scene_token)
LEFT JOIN ({TIMESTAMP_ALIGNMENT}) USING (scene_token)
LEFT JOIN ({ANNOTATION_VALIDITY}) USING (scene_token)
LEFT JOIN ({SCENE_DIVERSITY}) USING (scene_token)
"""

# Template: compute the six rounded scores from the five unrounded {dimensions}.
COMBINED = """
SELECT scene_token, printf('%.1f', COLUMNS(* EXCLUDE (scene_token)))::DOUBLE
FROM (
    SELECT *, d1_sensor_coverage * 0.25e0 + d2_frame_completeness * 0.25e0
              + d3_timestamp_alignment * 0.2e0 + d4_annotation_validity * 0.2e0
              + d5_scene_diversity * 0.1e0 AS drs_score
    FROM ({dimensions})
)
"""

READINESS_SCORE = COMBINED.format(dimensions=MERGE_DIMENSIONS)

# Template: map {score} to its readiness band.
BAND = """
CASE WHEN {score} >= 90 THEN 'Excellent' WHEN {score} >= 76 THEN 'Good'
     WHEN {score} >= 61 THEN 'Marginal' WHEN {score} >= 41 THEN 'Needs Repair' ELSE 'Reject' END
"""

BAND_COUNTS = """
count(*) FILTER (drs_score >= 90) AS excellent,
count(*) FILTER (drs_score >= 76 AND drs_score < 90) AS good,
count(*) FILTER (drs_score >= 61 AND drs_score < 76) AS marginal,
count(*) FILTER (drs_score >= 41 AND drs_score < 61) AS needs_repair,
count(*) FILTER (drs_score < 41) AS reject
"""
