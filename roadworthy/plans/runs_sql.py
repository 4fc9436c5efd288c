"""DuckDB SQL equivalents of the jobs in ``runs``.

To score the store after a load, CTEs shadow the four stored tables with their post-load contents.
"""

from roadworthy.plans.loads_sql import ACCEPTED, LOADED, NEWEST
from roadworthy.plans.reporting_sql import RANKED_SCORES, READINESS_BAND
from roadworthy.plans.scores_sql import BAND_COUNTS, READINESS_SCORE
from roadworthy.schemas import FEED_SCHEMAS, STORE_SCHEMAS

LOADED_STORE = ", ".join(f"{table} AS ({query})" for table, query in LOADED.items())
FRESH_STORE = ", ".join(
    f"{table} AS ({NEWEST.format(rows=query)})" for table, query in ACCEPTED.items()
)

INGEST_AND_SCORE = (
    f"WITH {LOADED_STORE} SELECT * EXCLUDE (short_token) FROM ({RANKED_SCORES})"
)

FIRST_LOAD_AND_SCORE = f"WITH {FRESH_STORE} {READINESS_SCORE}"

BANDS_AFTER_LOAD = f"WITH {LOADED_STORE} {READINESS_BAND}"

INCREMENTAL_RESCORE = f"""
SELECT coalesce(o.scene_token, n.scene_token) AS scene_token,
       CASE WHEN o.scene_token IS NULL THEN 'added'
            WHEN n.scene_token IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       o.drs_score AS old_drs, n.drs_score AS new_drs,
       o.readiness_band AS old_band, n.readiness_band AS new_band
FROM ({READINESS_BAND}) o FULL JOIN ({BANDS_AFTER_LOAD}) n ON o.scene_token = n.scene_token
WHERE o IS DISTINCT FROM n
"""

DELIVERY_CHANGE_LOG = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, delivery, sum(copies)::BIGINT AS accepted_rows,
           count(*) FILTER (edition = 1) AS inserted,
           count(*) FILTER (edition > 1 AND content IS DISTINCT FROM earlier) AS changed,
           count(*) FILTER (edition > 1 AND content IS NOT DISTINCT FROM earlier) AS unchanged
    FROM (
        SELECT *, row_number() OVER history AS edition, lag(content) OVER history AS earlier
        FROM (
            SELECT token, delivery, struct_pack({", ".join(STORE_SCHEMAS[table].names)}) AS content,
                   count(*) OVER (PARTITION BY token, delivery) AS copies
            FROM (SELECT * FROM {table} UNION ALL BY NAME ({accepted}))
            QUALIFY row_number() OVER (PARTITION BY token, delivery ORDER BY row_no DESC) = 1
        )
        WINDOW history AS (PARTITION BY token ORDER BY delivery NULLS FIRST)
    )
    WHERE delivery IS NOT NULL GROUP BY delivery
    """ for table, accepted in ACCEPTED.items())

DELIVERIES = " UNION ".join(
    f"SELECT delivery AS cutoff FROM {feed}" for feed in FEED_SCHEMAS
)

# One store snapshot per delivery, with tokens prefixed by delivery number to keep them distinct.
STORES_BY_DELIVERY = ", ".join(
    f"""
    {table} AS (
        SELECT * REPLACE ({", ".join(f"cutoff || ':' || {key} AS {key}" for key in keys)})
        FROM (SELECT * FROM {table} UNION ALL BY NAME ({ACCEPTED[table]}))
        JOIN ({DELIVERIES}) ON delivery IS NULL OR delivery <= cutoff
        QUALIFY row_number() OVER (
            PARTITION BY cutoff, token ORDER BY delivery DESC NULLS LAST, row_no DESC) = 1
    )
    """
    for table, keys in {
        "scenes": ["token"],
        "samples": ["token", "scene_token"],
        "sensor_data": ["sample_token"],
        "annotations": ["sample_token"],
    }.items()
)

SCORE_HISTORY = f"""
WITH {STORES_BY_DELIVERY}
SELECT cutoff AS delivery, count(drs_score) AS scene_count, avg(drs_score) AS mean_drs,
       min(drs_score) AS min_drs, max(drs_score) AS max_drs, {BAND_COUNTS}
FROM ({DELIVERIES})
LEFT JOIN ({READINESS_SCORE}) ON split_part(scene_token, ':', 1) = cutoff::VARCHAR
GROUP BY cutoff
"""
