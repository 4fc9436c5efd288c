"""Jobs that read, flatten and validate an export without loading it into a store."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from roadworthy.config import DEFAULT, ScoringConfig
from roadworthy.operators import ingest
from roadworthy.operators.profile import profile_fields
from roadworthy.schemas import EXPORT_SCHEMAS, STORE_SCHEMAS
from roadworthy.session import map_concurrently
from roadworthy.sources.json_export import LAYOUTS, export_as_json, read_export
from roadworthy.sources.parquet import read_parquet
from roadworthy.sources.quarantine import Quarantine
from roadworthy.toolkit.scratch import checkpoint, new_output_path, scratch_space

log = logging.getLogger(__name__)


def read_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export as JSON in both layouts, read both back and profile every field.

    Matching statistics across both layouts and the source show the JSON round trip is lossless.
    """
    with scratch_space(spark) as scratch:
        root = scratch.path

        def write_layout(layout: str) -> None:
            export_as_json(
                spark, data_dir, root, version=layout, layout=layout, gzip=True
            )

        map_concurrently(spark, write_layout, LAYOUTS)
        exports = {
            layout: read_export(spark, root, version=layout, layout=layout)
            for layout in LAYOUTS
        }
        tables = {
            (layout, table): exports[layout][table]
            for layout in LAYOUTS
            for table in EXPORT_SCHEMAS
        }
        return checkpoint(profile_fields(tables, ["layout", "table_name"]))


def ingest_rejects(
    spark: SparkSession,
    data_dir: str,
    config: ScoringConfig = DEFAULT,
    quarantine_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine and list raw rows that fail validation. If ``strict``, raise on any instead."""
    export = read_parquet(spark, data_dir)
    results = map_concurrently(
        spark, lambda table: ingest.validate_feed(table, export, config), STORE_SCHEMAS
    )
    if strict:
        ingest.require_no_rejected_rows(results)
    quarantine = Quarantine(
        spark, quarantine_dir or new_output_path(spark, "quarantine")
    )
    map_concurrently(
        spark, lambda result: quarantine.add(result.feed, result.rejected), results
    )
    return quarantine.listing()


def _flatten(
    spark: SparkSession, data_dir: str, table: str, config: ScoringConfig
) -> DataFrame:
    result = ingest.validate_feed(table, read_parquet(spark, data_dir), config)
    quarantine = Quarantine(spark, new_output_path(spark, "quarantine"))
    quarantine.add(result.feed, result.rejected)
    if rejected_count := quarantine.read(result.feed).count():
        log.warning(
            "%d rows of %s were rejected; see %s",
            rejected_count,
            result.feed,
            quarantine.path,
        )
    return result.accepted


def flatten_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of the valid scene headers and quarantine rejected rows."""
    return _flatten(spark, data_dir, "scenes", DEFAULT)


def flatten_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of the valid samples and quarantine rejected rows."""
    return _flatten(spark, data_dir, "samples", DEFAULT)


def flatten_sensor_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keyframe captures with their channel and modality, and quarantine rejected rows."""
    return _flatten(spark, data_dir, "sensor_data", DEFAULT)


def flatten_annotations(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Return annotations with their category and validity flag, and quarantine rejected rows."""
    return _flatten(spark, data_dir, "annotations", config)


def keyframe_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter raw captures to keyframes, which are the candidates for loading."""
    return ingest.filter_keyframes(read_parquet(spark, data_dir).raw_sample_data)


def annotation_flags(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Return all raw annotations with validity (sensor-confirmed) and ghost flags."""
    return ingest.with_flags(
        read_parquet(spark, data_dir).raw_sample_annotation, config
    )
