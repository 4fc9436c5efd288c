"""DuckDB SQL equivalents of the jobs in ``loads``."""

from roadworthy.plans import exports_sql
from roadworthy.schemas import FEED_BY_TABLE

ACCEPTED = {
    "scenes": exports_sql.FLATTEN_SCENES,
    "samples": exports_sql.FLATTEN_SAMPLES,
    "sensor_data": exports_sql.FLATTEN_SENSOR_DATA,
    "annotations": exports_sql.FLATTEN_ANNOTATIONS,
}

# Template: deduplicate {rows} by token, keeping the latest in load order. Nulls sort as oldest.
NEWEST = """
SELECT * FROM ({rows})
QUALIFY row_number() OVER (PARTITION BY token ORDER BY delivery DESC NULLS LAST, row_no DESC) = 1
"""

LOADED = {
    table: NEWEST.format(rows=f"SELECT * FROM {table} UNION ALL BY NAME ({accepted})")
    for table, accepted in ACCEPTED.items()
}

UPSERT_SCENES = f"SELECT * EXCLUDE (delivery, row_no) FROM ({LOADED['scenes']})"
UPSERT_SAMPLES = f"SELECT * EXCLUDE (delivery, row_no) FROM ({LOADED['samples']})"
UPSERT_SENSOR_DATA = (
    f"SELECT * EXCLUDE (delivery, row_no) FROM ({LOADED['sensor_data']})"
)
UPSERT_ANNOTATIONS = (
    f"SELECT * EXCLUDE (delivery, row_no) FROM ({LOADED['annotations']})"
)

TABLE_SIZES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in ACCEPTED
)

SCENE_OF_EACH_SAMPLE = "SELECT token, scene_token FROM samples"

LOAD_STORE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name,
           (SELECT count(*) FROM {table}) AS rows_before,
           (SELECT count(*) FROM {feed}) AS raw_rows,
           (SELECT count(*) FROM raw_sample_data
            WHERE is_key_frame IS NOT TRUE AND '{table}' = 'sensor_data') AS skipped_rows,
           (SELECT count(*) FROM ({exports_sql.INGEST_REJECTS}) r
            WHERE r.table_name = '{feed}') AS rejected_rows,
           count(DISTINCT token) FILTER (token NOT IN (SELECT token FROM {table})) AS inserted,
           count(DISTINCT token) FILTER (token IN (SELECT token FROM {table})) AS replaced,
           (SELECT count(*) FROM ({LOADED[table]})) AS rows_after
    FROM ({ACCEPTED[table]})
    """ for table, feed in FEED_BY_TABLE.items())

CONTROL_TOTAL_EXPRESSIONS = {
    "scenes": "nbr_samples",
    "samples": "(timestamp % 1000000 + 1000000) % 1000000",
    "sensor_data": "(timestamp % 1000000 + 1000000) % 1000000",
    "annotations": "num_lidar_pts",
}

CONTROL_TOTALS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT token) AS distinct_tokens,
           coalesce(sum({control_expr}), 0)::BIGINT AS control_total
    FROM ({LOADED[table]})
    """ for table, control_expr in CONTROL_TOTAL_EXPRESSIONS.items())
