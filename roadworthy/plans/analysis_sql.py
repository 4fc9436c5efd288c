"""DuckDB reference queries for the ``analysis`` jobs that can be expressed in SQL."""

from roadworthy.plans.loads_sql import NEWEST
from roadworthy.plans.reporting_sql import SCORES_BY_DIMENSION
from roadworthy.plans.scores_sql import (
    BAND,
    BAND_COUNTS,
    MERGE_DIMENSIONS,
    READINESS_SCORE,
)

REWEIGHTED_SCORES = f"""
WITH profiles AS (
    SELECT *, unnest(['default', 'equal', 'timing', 'annotation']) AS profile,
           unnest([[0.25e0, 0.25e0, 0.2e0, 0.2e0, 0.1e0],
                   [0.2e0, 0.2e0, 0.2e0, 0.2e0, 0.2e0],
                   [0.2e0, 0.2e0, 0.4e0, 0.1e0, 0.1e0],
                   [0.15e0, 0.15e0, 0.1e0, 0.4e0, 0.2e0]]) AS w
    FROM ({MERGE_DIMENSIONS})
), scored AS (
    SELECT profile, scene_token,
           printf('%.1f', d1_sensor_coverage * w[1] + d2_frame_completeness * w[2]
                          + d3_timestamp_alignment * w[3] + d4_annotation_validity * w[4]
                          + d5_scene_diversity * w[5])::DOUBLE AS drs_score
    FROM profiles
), ranked AS (
    SELECT *, {BAND.format(score="drs_score")} AS readiness_band,
           row_number() OVER (PARTITION BY profile ORDER BY drs_score DESC, scene_token) AS position
    FROM scored
)
SELECT r.*, d.position - r.position AS places_gained
FROM ranked r JOIN ranked d ON d.scene_token = r.scene_token AND d.profile = 'default'
"""

SCORE_LOSS_ATTRIBUTION = f"""
WITH losses AS (
    SELECT *, weight::DECIMAL(3, 2) * greatest(0, 100 - score::DECIMAL(20, 1)) AS loss
    FROM ({SCORES_BY_DIMENSION})
)
SELECT scene_token, drs_score, sum(loss)::DOUBLE AS total_loss, max(loss)::DOUBLE AS largest_loss,
       first(dimension ORDER BY loss DESC, dimension) FILTER (loss > 0) AS weakest_dimension,
       (drs_score::DECIMAL(20, 1) + max(loss))::DOUBLE AS repaired_drs,
       {BAND.format(score="repaired_drs")} AS repaired_band
FROM losses GROUP BY scene_token, drs_score
"""

DIMENSION_INFLUENCE = f"""
SELECT dimension, avg(score) AS mean_score, stddev_pop(score) AS stddev_score,
       CASE WHEN count(DISTINCT score) > 1 AND count(DISTINCT drs_score) > 1
            THEN corr(score, drs_score) END AS drs_correlation,
       CASE WHEN count(DISTINCT drs_score) > 1
            THEN weight * covar_pop(score, drs_score) / var_pop(drs_score) END AS variance_share
FROM ({SCORES_BY_DIMENSION}) GROUP BY dimension, weight
"""

LOG_READINESS = f"""
SELECT c.log_token, count(*) AS scene_count, avg(d1_sensor_coverage) AS mean_d1,
       avg(d2_frame_completeness) AS mean_d2, avg(d3_timestamp_alignment) AS mean_d3,
       avg(d4_annotation_validity) AS mean_d4, avg(d5_scene_diversity) AS mean_d5,
       avg(drs_score) AS mean_drs, min(drs_score) AS min_drs,
       first(scene_token ORDER BY drs_score, scene_token) AS worst_scene_token, {BAND_COUNTS}
FROM ({READINESS_SCORE}) r LEFT JOIN scenes c ON c.token = r.scene_token
GROUP BY c.log_token
"""

DAILY_READINESS_TREND = f"""
WITH dated AS (
    SELECT drs_score, DATE '1970-01-01' + (started // 86400000000)::INTEGER AS recording_date
    FROM ({READINESS_SCORE})
    JOIN (SELECT scene_token, min(timestamp) AS started FROM samples GROUP BY ALL)
    USING (scene_token)
    WHERE started >= 0 AND started < epoch_us(TIMESTAMP '10000-01-01')
)
SELECT DISTINCT recording_date, count(*) OVER same_day AS scene_count,
       sum(round(drs_score * 10)) OVER same_day / 10 / scene_count AS mean_drs,
       count(*) FILTER (drs_score >= 76) OVER same_day AS good_or_better,
       count(*) OVER last_week AS trailing_scenes,
       sum(round(drs_score * 10)) OVER last_week / 10 / trailing_scenes AS trailing_mean_drs
FROM dated
WINDOW same_day AS (PARTITION BY recording_date),
       last_week AS (ORDER BY recording_date RANGE INTERVAL 6 DAYS PRECEDING)
"""

SCORES_WITH_OUTCOMES = f"""
SELECT r.*, h.outcome
FROM ({READINESS_SCORE}) r
JOIN ({NEWEST.format(rows="SELECT * FROM raw_scene")}) h ON h.token = r.scene_token
WHERE isfinite(h.outcome)
"""

SCORE_OUTCOME_VALIDATION = " UNION ALL ".join(
    f"""
    SELECT '{cohort}' AS cohort, count(*) AS scene_count, avg(drs_score) AS mean_drs,
           avg(outcome) AS mean_outcome, stddev_samp(outcome) AS stddev_outcome,
           CASE WHEN count(DISTINCT drs_score) > 1 AND count(DISTINCT outcome) > 1
                THEN corr(drs_score, outcome) END AS correlation
    FROM ({SCORES_WITH_OUTCOMES}) WHERE {condition}
    """
    for cohort, condition in {
        "above_80": "drs_score > 80",
        "up_to_80": "drs_score <= 80",
        "all": "true",
    }.items()
)
