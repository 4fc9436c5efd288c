"""Data integrity audits for issues that the store accepts and scoring silently ignores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadworthy.config import DEFAULT, ScoringConfig
from roadworthy.dataset import Dataset
from roadworthy.functions.numbers import total
from roadworthy.functions.scores import completeness_score
from roadworthy.functions.shapes import explode_records
from roadworthy.functions.timing import US_PER_SECOND, time_span_us
from roadworthy.operators.checks import declared_sample_counts
from roadworthy.operators.rollup import (
    get_samples_with_scene,
    roll_up,
    build_additive_facts,
)
from roadworthy.operators.scoring import build_capture_facts
from roadworthy.toolkit.frames import union_by_name

# Maps each foreign key column to the primary key it references.
FOREIGN_KEYS = {
    "samples.scene_token": "scenes.token",
    "samples.prev": "samples.token",
    "samples.next": "samples.token",
    "scenes.first_sample_token": "samples.token",
    "scenes.last_sample_token": "samples.token",
    "sensor_data.sample_token": "samples.token",
    "annotations.sample_token": "samples.token",
}


def orphan_audit(tables: Dataset) -> DataFrame:
    """Count the rows with a blank or orphaned reference for each foreign key.

    A single aggregation counts the occurrences of each value in every foreign and primary key
    column, so all seven foreign keys are checked without a join.
    """
    columns = list(dict.fromkeys([*FOREIGN_KEYS, *FOREIGN_KEYS.values()]))
    value = F.col("value")

    def select_key_values(column: str) -> DataFrame:
        table, name = column.split(".")
        origin = F.lit(columns.index(column))
        return tables[table].select(F.col(name).alias("value"), origin.alias("origin"))

    column_counts = F.array(
        *(F.count_if(F.col("origin") == index) for index in range(len(columns)))
    )
    occurrences = (
        union_by_name(map(select_key_values, columns))
        .groupBy(value)
        .agg(column_counts.alias("uses"))
    )

    def build_key_metrics(foreign_key: str, primary_key: str) -> dict:
        row_count = F.col("uses")[columns.index(foreign_key)]
        is_orphan = (
            (value != "")
            & (row_count > 0)
            & (F.col("uses")[columns.index(primary_key)] == 0)
        )
        return {
            "reference": foreign_key,
            "row_count": total(row_count),
            "blank_rows": total(F.when(value.isNull() | (value == ""), row_count)),
            "orphan_rows": total(F.when(is_orphan, row_count)),
            "missing_tokens": F.count_if(is_orphan),
        }

    return occurrences.agg(
        explode_records(build_key_metrics(*pair) for pair in FOREIGN_KEYS.items())
    )


def audit_missing_dimensions(
    tables: Dataset, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Return one row per scene and type of missing data, flagging scenes that are still scored."""
    scene_metrics = roll_up(
        tables.samples,
        build_capture_facts(tables.sensor_data, config),
        build_additive_facts(tables.annotations, {"annotations": F.count("*")}),
        samples_stored=F.count("*"),
        duration=time_span_us(F.col("sample_time")),
    )
    headers = declared_sample_counts(tables.scenes).withColumn("headers", F.lit(1))

    def is_missing(metric: str) -> Column:
        return F.coalesce(metric, F.lit(0)) == 0

    reasons = {
        "no_scene_row": is_missing("headers"),
        "no_declared_count": ~is_missing("headers") & F.col("nbr_samples").isNull(),
        "no_samples": is_missing("samples_stored"),
        "no_duration": is_missing("duration"),
        "no_sensor_records": is_missing("sensor_records"),
        "no_sync_records": is_missing("checked_samples"),
        "no_annotations": is_missing("annotations"),
    }
    matched_reasons = F.array(
        *(F.when(condition, reason) for reason, condition in reasons.items())
    )
    return (
        scene_metrics.join(headers, "scene_token", "full")
        .select(
            "scene_token",
            F.explode(matched_reasons).alias("reason"),
            (~is_missing("sensor_records")).alias("scored"),
        )
        .where(F.col("reason").isNotNull())
    )


def audit_scene_headers(
    scenes: DataFrame, samples: DataFrame, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Check each scene header's sample count and first and last sample against the stored samples.

    Frame completeness is reported for both the declared count and the stored count.
    """
    first, last, sample = map(
        F.col, ("first_sample_token", "last_sample_token", "sample_token")
    )
    declared_endpoints = scenes.withColumn(
        "sample_token", F.explode(F.array_distinct(F.array(first, last)))
    ).select(
        F.col("token").alias("scene_token"),
        sample,
        (sample == first).alias("is_first"),
        (sample == last).alias("is_last"),
    )
    time = F.col("sample_time")
    observed = (
        get_samples_with_scene(samples)
        .join(declared_endpoints, ["scene_token", "sample_token"], "left")
        .groupBy("scene_token")
        .agg(
            F.count("*").alias("stored_samples"),
            (F.min(F.when(F.col("is_first"), time)) == F.min(time)).alias(
                "first_matches"
            ),
            (F.max(F.when(F.col("is_last"), time)) == F.max(time)).alias(
                "last_matches"
            ),
            (time_span_us(time) / US_PER_SECOND * config.capture_hz).alias("expected"),
        )
    )
    declared_count = F.col("nbr_samples")
    stored_count = F.col("stored_samples")
    return (
        declared_sample_counts(scenes)
        .join(observed, "scene_token", "left")
        .fillna({"stored_samples": 0, "first_matches": False, "last_matches": False})
        .select(
            "scene_token",
            declared_count.alias("declared_samples"),
            stored_count,
            declared_count.eqNullSafe(stored_count).alias("count_matches"),
            "first_matches",
            "last_matches",
            completeness_score(declared_count, F.col("expected")).alias("d2_declared"),
            completeness_score(stored_count, F.col("expected")).alias("d2_counted"),
        )
    )
