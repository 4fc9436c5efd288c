"""Explicit schemas for the store and export tables. Schemas are never inferred.

A scene is a driving clip and a sample is one of its keyframes. Each sample has sensor
records and annotations. Timestamps are microseconds since the Unix epoch (UTC).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from roadworthy.config import SCORES

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of the base schemas, followed by extra nullable columns."""
    fields = [field for schema in base_schemas for field in schema]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


STORE_SCHEMAS = {
    "scenes": build_schema(
        token=STRING,
        name=STRING,
        description=STRING,
        nbr_samples=INT,
        log_token=STRING,
        first_sample_token=STRING,
        last_sample_token=STRING,
    ),
    "samples": build_schema(
        token=STRING, scene_token=STRING, timestamp=BIGINT, prev=STRING, next=STRING
    ),
    "sensor_data": build_schema(
        token=STRING,
        sample_token=STRING,
        channel=STRING,
        modality=STRING,
        timestamp=BIGINT,
        is_key_frame=BOOLEAN,
        ego_pose_token=STRING,
        filename=STRING,
    ),
    "annotations": build_schema(
        token=STRING,
        sample_token=STRING,
        instance_token=STRING,
        category_name=STRING,
        num_lidar_pts=INT,
        num_radar_pts=INT,
        valid_flag=BOOLEAN,
        visibility_token=STRING,
    ),
}

SCORE_TABLE_SCHEMA = build_schema(scene_token=STRING, **dict.fromkeys(SCORES, DOUBLE))

# Every feed row carries its delivery number and its position within that delivery.
LOAD_ORDER_SCHEMA = build_schema(delivery=BIGINT, row_no=BIGINT)
LOAD_ORDER = tuple(LOAD_ORDER_SCHEMA.names)

FEED_SCHEMAS = {
    "raw_scene": build_schema(STORE_SCHEMAS["scenes"], LOAD_ORDER_SCHEMA),
    "raw_sample": build_schema(STORE_SCHEMAS["samples"], LOAD_ORDER_SCHEMA),
    "raw_sample_data": build_schema(
        build_schema(
            token=STRING,
            sample_token=STRING,
            calibrated_sensor_token=STRING,
            timestamp=BIGINT,
            is_key_frame=BOOLEAN,
            ego_pose_token=STRING,
            filename=STRING,
        ),
        LOAD_ORDER_SCHEMA,
    ),
    "raw_sample_annotation": build_schema(
        build_schema(
            token=STRING,
            sample_token=STRING,
            instance_token=STRING,
            num_lidar_pts=INT,
            num_radar_pts=INT,
            visibility_token=STRING,
        ),
        LOAD_ORDER_SCHEMA,
    ),
}

LOOKUP_SCHEMAS = {
    "raw_calibrated_sensor": build_schema(token=STRING, sensor_token=STRING),
    "raw_sensor": build_schema(token=STRING, channel=STRING, modality=STRING),
    "raw_instance": build_schema(token=STRING, category_token=STRING),
    "raw_category": build_schema(token=STRING, name=STRING),
}

# Lookup tables that list the valid channel and category names.
CATALOGUES = ("raw_sensor", "raw_category")

EXPORT_SCHEMAS = FEED_SCHEMAS | LOOKUP_SCHEMAS
TABLE_SCHEMAS = STORE_SCHEMAS | EXPORT_SCHEMAS

# Source feed for each store table.
FEED_BY_TABLE = {
    "scenes": "raw_scene",
    "samples": "raw_sample",
    "sensor_data": "raw_sample_data",
    "annotations": "raw_sample_annotation",
}

# Scene headers may also include the outcome of a model trial. Loads do not persist it.
TRIAL_REPORT_SCHEMA = build_schema(
    build_schema(token=STRING, outcome=DOUBLE), LOAD_ORDER_SCHEMA
)


def get_parent_keys(columns: list[str]) -> list[str]:
    """Return the foreign keys in ``columns`` that reference a parent scene or sample."""
    return [name for name in ("scene_token", "sample_token") if name in columns]
