"""DuckDB reference queries for the ``curation`` jobs."""

from roadworthy.plans.audits_sql import MISFILED_CAPTURES
from roadworthy.plans.reporting_sql import READINESS_BAND
from roadworthy.plans.scores_sql import ANNOTATIONS_IN_SCENES, READINESS_SCORE
from roadworthy.plans.validation_sql import ATTACH_SCENE, ALL_SCENE_TOKENS

PUBLISH_READY_SCENES = f"""
SELECT scene_token,
       CASE WHEN drs_score >= 76 THEN 'published' WHEN drs_score < 76 THEN 'held'
            ELSE 'unscored' END AS status,
       drs_score,
       count(*) FILTER (drs_score >= 76 AND kind = 'header') AS header_rows,
       count(*) FILTER (drs_score >= 76 AND kind = 'sample') AS sample_rows,
       count(*) FILTER (drs_score >= 76 AND kind = 'sensor') AS sensor_rows,
       count(*) FILTER (drs_score >= 76 AND kind = 'annotation') AS annotation_rows
FROM ({ALL_SCENE_TOKENS})
LEFT JOIN ({READINESS_SCORE}) USING (scene_token)
LEFT JOIN (
    SELECT token AS scene_token, 'header' AS kind FROM scenes
    UNION ALL SELECT scene_token, 'sample' FROM samples
    UNION ALL SELECT scene_token, 'sensor' FROM ({ATTACH_SCENE})
    UNION ALL SELECT scene_token, 'annotation' FROM ({ANNOTATIONS_IN_SCENES})
) USING (scene_token)
GROUP BY scene_token, drs_score
"""

IS_GHOST = "coalesce(num_lidar_pts = 0 AND num_radar_pts = 0, false)"
CORRECTED_VALID_FLAG = "coalesce(num_lidar_pts > 0 OR num_radar_pts > 0, valid_flag)"

BANDS_AFTER_REPAIR = f"""
WITH scenes AS (
    SELECT * REPLACE ((SELECT count(*) FROM samples WHERE scene_token = c.token) AS nbr_samples)
    FROM scenes c
), sensor_data AS (
    SELECT r.* REPLACE (coalesce(nearest_sample_token, r.sample_token) AS sample_token)
    FROM sensor_data r LEFT JOIN ({MISFILED_CAPTURES}) USING (token)
), annotations AS (
    SELECT * REPLACE ({CORRECTED_VALID_FLAG} AS valid_flag) FROM annotations WHERE NOT {IS_GHOST}
)
{READINESS_BAND}
"""

REPAIR_AND_RESCORE = f"""
SELECT scene_token, coalesce(refiled, 0) AS refiled_records, coalesce(ghosts, 0) AS removed_ghosts,
       coalesce(flags, 0) AS corrected_flags,
       c.token IS NOT NULL AND nbr_samples IS DISTINCT FROM counted AS header_corrected,
       o.drs_score AS old_drs, n.drs_score AS new_drs,
       o.readiness_band AS old_band, n.readiness_band AS new_band
FROM ({READINESS_BAND}) o
JOIN ({BANDS_AFTER_REPAIR}) n USING (scene_token)
JOIN (SELECT scene_token, count(*) AS counted FROM samples GROUP BY ALL) USING (scene_token)
LEFT JOIN (
    SELECT scene_token, count(*) AS refiled FROM ({MISFILED_CAPTURES}) GROUP BY ALL
) USING (scene_token)
LEFT JOIN (
    SELECT scene_token, count(*) FILTER ({IS_GHOST}) AS ghosts,
           count(*) FILTER (NOT {IS_GHOST} AND {CORRECTED_VALID_FLAG} IS DISTINCT FROM valid_flag) AS flags
    FROM ({ANNOTATIONS_IN_SCENES}) GROUP BY ALL
) USING (scene_token)
LEFT JOIN scenes c ON c.token = scene_token
"""
