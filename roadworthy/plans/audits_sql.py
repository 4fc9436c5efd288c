"""DuckDB reference queries for the ``audits`` jobs that can be expressed in SQL."""

from roadworthy.plans import scores_sql, validation_sql

ORPHAN_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}.{column}' AS reference, count(*) AS row_count,
           count(*) FILTER (v IS NULL OR v = '') AS blank_rows,
           count(*) FILTER (v <> '' AND t.token IS NULL) AS orphan_rows,
           count(DISTINCT v) FILTER (v <> '' AND t.token IS NULL) AS missing_tokens
    FROM (SELECT "{column}" AS v FROM {table}) LEFT JOIN {referenced_table} t ON t.token = v
    """
    for table, column, referenced_table in [
        ("samples", "scene_token", "scenes"),
        ("samples", "prev", "samples"),
        ("samples", "next", "samples"),
        ("scenes", "first_sample_token", "samples"),
        ("scenes", "last_sample_token", "samples"),
        ("sensor_data", "sample_token", "samples"),
        ("annotations", "sample_token", "samples"),
    ]
)

# Each query returns the scenes that pass a check; all other scenes are flagged with that reason.
PASSING_SCENES_BY_REASON = {
    "no_scene_row": "SELECT token AS scene_token FROM scenes",
    "no_declared_count": f"""
        ({validation_sql.ALL_SCENE_TOKENS}) EXCEPT SELECT token FROM scenes WHERE nbr_samples IS NULL
    """,
    "no_samples": "SELECT * FROM samples",
    "no_duration": """
        SELECT scene_token FROM samples GROUP BY ALL HAVING count(DISTINCT timestamp) > 1
    """,
    "no_sensor_records": validation_sql.ATTACH_SCENE,
    "no_sync_records": scores_sql.SPANS_IN_SCENES,
    "no_annotations": scores_sql.ANNOTATIONS_IN_SCENES,
}

MISSING_DIMENSION_AUDIT = " UNION ALL ".join(f"""
    SELECT scene_token, '{reason}' AS reason,
           scene_token IN (SELECT scene_token FROM ({scores_sql.SENSOR_COVERAGE})) AS scored
    FROM ({validation_sql.ALL_SCENE_TOKENS}) ANTI JOIN ({passing_scenes_sql}) USING (scene_token)
    """ for reason, passing_scenes_sql in PASSING_SCENES_BY_REASON.items())

SCENE_HEADER_AUDIT = """
WITH observed AS (
    SELECT c.token AS scene_token, c.nbr_samples AS declared_samples,
           count(s.token) AS stored_samples,
           min(s.timestamp) AS earliest, max(s.timestamp) AS latest,
           max(s.timestamp) FILTER (s.token = c.first_sample_token) AS first_time,
           max(s.timestamp) FILTER (s.token = c.last_sample_token) AS last_time,
           (latest::HUGEINT - earliest) / 1e6 * 2 AS expected
    FROM scenes c LEFT JOIN samples s ON s.scene_token = c.token
    GROUP BY c.token, c.nbr_samples
)
SELECT scene_token, declared_samples, stored_samples,
       (declared_samples = stored_samples) IS TRUE AS count_matches,
       (first_time = earliest) IS TRUE AS first_matches,
       (last_time = latest) IS TRUE AS last_matches,
       CASE WHEN expected > 0 AND declared_samples IS NOT NULL
            THEN least(declared_samples / expected * 100, 100) ELSE 0 END AS d2_declared,
       CASE WHEN expected > 0
            THEN least(stored_samples / expected * 100, 100) ELSE 0 END AS d2_counted
FROM observed
"""

TIMELINE = """
SELECT token, scene_token, timestamp,
       row_number() OVER (PARTITION BY scene_token ORDER BY timestamp, token) AS frame
FROM samples WHERE scene_token IS NOT NULL AND timestamp IS NOT NULL
"""

DROPPED_FRAME_GAPS = f"""
WITH timeline AS ({TIMELINE})
SELECT a.scene_token, a.token AS before_token, b.token AS after_token, a.timestamp AS gap_start,
       (b.timestamp::HUGEINT - a.timestamp) / 1000 AS gap_ms,
       ((b.timestamp::HUGEINT - a.timestamp + 250000) // 500000 - 1)::BIGINT AS missing_frames
FROM timeline a JOIN timeline b ON b.scene_token = a.scene_token AND b.frame = a.frame + 1
WHERE missing_frames >= 1
"""

OUT_OF_SYNC_RUNS = f"""
SELECT scene_token, arg_min(token, frame) AS first_sample_token,
       arg_max(token, frame) AS last_sample_token, count(*) AS sample_count,
       avg(span) / 1000 AS mean_delta_ms, max(span) / 1000 AS max_delta_ms
FROM (
    SELECT *, frame - row_number() OVER (PARTITION BY scene_token ORDER BY frame) AS run
    FROM ({TIMELINE}) JOIN ({validation_sql.CAMERA_LIDAR_SPANS}) ON sample_token = token
    WHERE span > 60000
)
GROUP BY scene_token, run
"""

MISFILED_CAPTURES = f"""
WITH timeline AS ({TIMELINE}),
moments AS (SELECT scene_token, timestamp, min(token) AS token FROM timeline GROUP BY ALL),
captures AS (
    SELECT d.token, s.scene_token, d.sample_token, d.timestamp,
           d.timestamp::HUGEINT - s.timestamp AS own
    FROM sensor_data d JOIN timeline s ON s.token = d.sample_token WHERE d.timestamp IS NOT NULL
), neighbours AS (
    SELECT c.*, m.token AS neighbour, c.timestamp::HUGEINT - m.timestamp AS other
    FROM captures c
    ASOF JOIN moments m ON m.scene_token = c.scene_token AND c.timestamp >= m.timestamp
    UNION ALL
    SELECT c.*, m.token, c.timestamp::HUGEINT - m.timestamp
    FROM captures c
    ASOF JOIN moments m ON m.scene_token = c.scene_token AND c.timestamp < m.timestamp
)
SELECT token, scene_token, sample_token, neighbour AS nearest_sample_token,
       own / 1000 AS own_offset_ms, other / 1000 AS nearest_offset_ms
FROM neighbours WHERE abs(other) < abs(own)
QUALIFY row_number() OVER (PARTITION BY token ORDER BY abs(other), other DESC) = 1
"""

CHANNEL_COUNTS = """
SELECT d.channel, count(*) AS record_count, count(DISTINCT s.token) AS samples_covered,
       (SELECT count(*) FROM samples) AS total_samples
FROM sensor_data d LEFT JOIN samples s ON s.token = d.sample_token GROUP BY d.channel
"""

# Query template: record count for each sample in {samples} and each channel in its scene.
SAMPLE_CHANNEL_COUNTS = """
WITH called AS ({samples}),
heard AS (
    SELECT s.scene_token, s.token, d.channel, count(*) AS records
    FROM called s JOIN sensor_data d ON d.sample_token = s.token
    WHERE d.channel IN (SELECT channel FROM raw_sensor) GROUP BY ALL
)
SELECT called.*, channel, coalesce(records, 0) AS records
FROM called
JOIN (SELECT DISTINCT scene_token, channel FROM heard) USING (scene_token)
LEFT JOIN heard USING (token, channel)
"""

SAMPLE_CHANNEL_AUDIT = f"""
SELECT token AS sample_token, scene_token, count(*) FILTER (records > 0) AS channels_present,
       coalesce(list(channel ORDER BY channel) FILTER (records = 0), []) AS missing_channels,
       coalesce(list(channel ORDER BY channel) FILTER (records > 1), []) AS repeated_channels
FROM ({SAMPLE_CHANNEL_COUNTS.format(samples="SELECT * FROM samples")})
GROUP BY token, scene_token HAVING bool_or(records <> 1)
"""

CHANNEL_OUTAGES = f"""
SELECT scene_token, channel, arg_min(token, frame) AS first_sample_token,
       arg_max(token, frame) AS last_sample_token, count(*) AS sample_count,
       (max(timestamp)::HUGEINT - min(timestamp)) / 1e6 AS duration_seconds
FROM (
    SELECT *, frame - row_number() OVER (PARTITION BY scene_token, channel ORDER BY frame) AS run
    FROM ({SAMPLE_CHANNEL_COUNTS.format(samples=TIMELINE)}) WHERE records = 0
)
GROUP BY scene_token, channel, run
"""

GHOST_BREAKDOWN = """
SELECT ['cell', 'category', 'visibility', 'total'][grouping(category_name, visibility_token) + 1]
           AS level,
       category_name, visibility_token, count(*) AS total_annotations,
       count(*) FILTER (valid_flag) AS valid_annotations,
       count(*) FILTER (ghost) AS ghost_annotations,
       count(*) FILTER (ghost AND valid_flag) + count(*) FILTER (hit AND NOT valid_flag)
           AS flag_conflicts,
       ghost_annotations / total_annotations AS ghost_ratio
FROM (
    SELECT *, num_lidar_pts = 0 AND num_radar_pts = 0 AS ghost,
           num_lidar_pts > 0 OR num_radar_pts > 0 AS hit
    FROM annotations
)
GROUP BY CUBE (category_name, visibility_token) HAVING count(*) > 0
"""

GHOST_TRACKS = f"""
WITH tracked AS (
    SELECT *, (num_lidar_pts = 0 AND num_radar_pts = 0) IS TRUE AS ghost,
           row_number() OVER (
               PARTITION BY scene_token, instance_token ORDER BY timestamp, token) AS step
    FROM ({scores_sql.ANNOTATIONS_IN_SCENES})
    WHERE instance_token IS NOT NULL AND timestamp IS NOT NULL
)
SELECT scene_token, instance_token, count(*) AS total_annotations,
       count(*) FILTER (ghost) AS ghost_annotations, max(step - last_real) AS longest_ghost_run,
       bool_or(num_lidar_pts > 0 OR num_radar_pts > 0) IS TRUE AS ever_confirmed
FROM (
    SELECT *, max(CASE WHEN ghost THEN 0 ELSE step END) OVER (
                  PARTITION BY scene_token, instance_token ORDER BY step) AS last_real
    FROM tracked
)
GROUP BY scene_token, instance_token HAVING ghost_annotations > 0
"""

# Recursion depth is capped at the scene's sample count; only each sample's first visit is kept.
SAMPLE_CHAIN_WALK = """
WITH RECURSIVE sized AS (
    SELECT *, count(*) OVER (PARTITION BY scene_token) AS size FROM samples
), walk AS (
    SELECT s.scene_token, s.token, s.next, 1::BIGINT AS step
    FROM scenes c JOIN samples s ON s.token = c.first_sample_token AND s.scene_token = c.token
    WHERE s.token <> ''
    UNION ALL
    SELECT s.scene_token, s.token, s.next, w.step + 1
    FROM walk w JOIN sized s ON s.token = w.next AND s.scene_token = w.scene_token
    WHERE s.token <> '' AND w.step < s.size
), visited AS (
    SELECT scene_token, token, next, min(step) AS position FROM walk GROUP BY ALL
)
SELECT v.scene_token, v.token AS sample_token, v.position,
       CASE WHEN v.position < max(v.position) OVER (PARTITION BY v.scene_token) THEN NULL
            WHEN v.next IS NULL OR v.next = '' THEN 'end'
            WHEN t.token IS NULL THEN 'dangling'
            WHEN t.scene_token IS DISTINCT FROM v.scene_token THEN 'other_scene'
            ELSE 'cycle' END AS stop_reason,
       (v.token = c.last_sample_token) IS TRUE AS is_declared_last
FROM visited v JOIN scenes c ON c.token = v.scene_token LEFT JOIN samples t ON t.token = v.next
"""

# Connected components via label propagation: pass each token to linked samples with larger tokens.
SAMPLE_CHAIN_SEGMENTS = """
WITH RECURSIVE links AS (
    SELECT token AS a, b FROM (SELECT token, unnest([prev, next]) AS b FROM samples)
    WHERE b <> '' AND b IN (SELECT token FROM samples)
), neighbours AS (
    SELECT * FROM (SELECT a, b FROM links UNION SELECT b, a FROM links)
), spread AS (
    SELECT token, token AS label FROM samples
    UNION
    SELECT n.b, s.label FROM spread s JOIN neighbours n ON n.a = s.token WHERE s.label < n.b
)
SELECT segment_token, count(*) AS sample_count, count(DISTINCT scene_token) AS scene_count,
       min(timestamp) AS start_timestamp, max(timestamp) AS end_timestamp
FROM samples JOIN (SELECT token, min(label) AS segment_token FROM spread GROUP BY ALL) USING (token)
GROUP BY segment_token
"""
