"""Validation and transformation of an export's feeds into rows of the stored tables.

Each feed row is validated independently. It is accepted, rejected with a reason, or skipped if
it is a non-keyframe capture. A row that references an unknown sample or scene is accepted,
because that sample or scene may arrive in a later delivery.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import starmap, zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadworthy.config import DEFAULT, ScoringConfig
from roadworthy.dataset import Dataset
from roadworthy.functions.hits import is_confirmed, is_ghost
from roadworthy.functions.numbers import total
from roadworthy.schemas import FEED_SCHEMAS, FEED_BY_TABLE, LOAD_ORDER, STORE_SCHEMAS
from roadworthy.session import map_concurrently
from roadworthy.toolkit.frames import union_by_name
from roadworthy.toolkit.joins import (
    KeyFilter,
    fits_broadcast,
    is_small,
    lookup_join,
    enrich_by_distinct_key,
)

LOAD_COUNTS = (
    "rows_before",
    "raw_rows",
    "skipped_rows",
    "rejected_rows",
    "inserted",
    "replaced",
    "rows_after",
)


class RejectedRowsError(ValueError):
    """Raised when a strict load encounters rows that fail validation."""


@dataclass(frozen=True)
class ValidatedFeed:
    """Flattened rows for one target table, each with a rejection ``reason`` (null if valid)."""

    table: str
    rows: DataFrame

    @property
    def feed(self) -> str:
        """The name of the source feed."""
        return FEED_BY_TABLE[self.table]

    @property
    def accepted(self) -> DataFrame:
        """The valid rows, with the target table's columns followed by the load order columns."""
        columns = [*STORE_SCHEMAS[self.table].names, *LOAD_ORDER]
        return self.rows.where(F.col("reason").isNull()).select(*columns)

    @property
    def rejected(self) -> DataFrame:
        """The invalid rows, with the original feed columns followed by the rejection reason."""
        columns = [*FEED_SCHEMAS[self.feed].names, "reason"]
        return self.rows.where(F.col("reason").isNotNull()).select(*columns)


def filter_keyframes(captures: DataFrame) -> DataFrame:
    """Return the captures that are flagged as keyframes."""
    return captures.where(F.col("is_key_frame"))


def with_flags(annotations: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """Add ``valid_flag`` (null if it cannot be determined) and ``is_ghost``."""
    return annotations.withColumns(
        {"valid_flag": is_confirmed(config.min_lidar_points), "is_ghost": is_ghost()}
    )


def with_sensor(captures: DataFrame, lookups: Dataset) -> DataFrame:
    """Add ``channel``, ``modality``, and the ``unknown_calibration`` and ``unknown_sensor`` flags."""
    join_key = "calibrated_sensor_token"
    calibrations = lookups.raw_calibrated_sensor

    def enrich(df: DataFrame) -> DataFrame:
        with_calibration = _join_lookup(
            df, join_key, calibrations, "unknown_calibration"
        )
        enriched = _join_lookup(
            with_calibration, "sensor_token", lookups.raw_sensor, "unknown_sensor"
        )
        return enriched.drop("sensor_token")

    if fits_broadcast(calibrations):
        return enrich(captures)
    return enrich_by_distinct_key(captures, join_key, enrich)


def with_category(annotations: DataFrame, lookups: Dataset) -> DataFrame:
    """Add ``category_name`` and the ``unknown_instance`` and ``unknown_category`` flags."""
    join_key = "instance_token"
    instances = lookups.raw_instance

    def enrich(df: DataFrame) -> DataFrame:
        with_instance = _join_lookup(df, join_key, instances, "unknown_instance")
        enriched = _join_lookup(
            with_instance, "category_token", lookups.raw_category, "unknown_category"
        )
        return enriched.drop("category_token").withColumnRenamed(
            "name", "category_name"
        )

    if fits_broadcast(instances):
        return enrich(annotations)
    return enrich_by_distinct_key(annotations, join_key, enrich)


def _join_lookup(
    df: DataFrame, join_key: str, lookup: DataFrame, unmatched_col: str
) -> DataFrame:
    """Left join ``join_key`` to the lookup's token, flagging unmatched rows in ``unmatched_col``."""
    keyed_lookup = lookup.withColumnRenamed("token", join_key).withColumn(
        unmatched_col, F.lit(False)
    )
    # Check the size of the original lookup, so a stream does it once rather than per micro-batch.
    if fits_broadcast(lookup):
        return df.join(F.broadcast(keyed_lookup), join_key, "left").fillna(
            {unmatched_col: True}
        )
    return lookup_join(df, keyed_lookup, [join_key], "left").fillna(
        {unmatched_col: True}
    )


def _first_rejection_reason(*flags: str) -> Column:
    """Return ``null_token`` if the token is null, otherwise the name of the first true flag."""
    reasons = (F.when(F.col(flag), flag) for flag in flags)
    return F.coalesce(F.when(F.col("token").isNull(), "null_token"), *reasons)


def validate_rows(
    table: str, df: DataFrame, lookups: Dataset, config: ScoringConfig = DEFAULT
) -> ValidatedFeed:
    """Flatten and validate feed rows for a target table."""
    if table == "sensor_data":
        df = with_sensor(filter_keyframes(df), lookups)
        reason = _first_rejection_reason("unknown_calibration", "unknown_sensor")
    elif table == "annotations":
        df = with_flags(with_category(df, lookups), config)
        df = df.withColumn("unknown_validity", F.col("valid_flag").isNull())
        reason = _first_rejection_reason(
            "unknown_instance", "unknown_category", "unknown_validity"
        )
    else:
        reason = _first_rejection_reason()
    columns = dict.fromkeys(
        [*FEED_SCHEMAS[FEED_BY_TABLE[table]].names, *STORE_SCHEMAS[table].names]
    )
    return ValidatedFeed(table, df.select(*columns, reason.alias("reason")))


def validate_feed(
    table: str, export: Dataset, config: ScoringConfig = DEFAULT
) -> ValidatedFeed:
    """Flatten and validate an export's entire feed for a target table."""
    return validate_rows(table, export[FEED_BY_TABLE[table]], export, config)


def require_no_rejected_rows(feeds: Iterable[ValidatedFeed]) -> None:
    """Raise ``RejectedRowsError``, with counts by feed and reason, if any row is rejected."""
    rejected = union_by_name(
        validated.rejected.withColumn("feed", F.lit(validated.feed))
        for validated in feeds
    )
    counts = sorted(rejected.groupBy("feed", "reason").count().collect())
    if counts:
        details = ", ".join(
            f"{count} {reason} in {feed}" for feed, reason, count in counts
        )
        raise RejectedRowsError(f"the export has rows that cannot be stored: {details}")


def reconcile_load_counts(
    export: Dataset,
    feeds: Iterable[ValidatedFeed],
    before: Dataset,
    after: Dataset,
    accepted_tokens: Iterable[DataFrame] = (),
) -> DataFrame:
    """Return each table's raw row counts by outcome and its size before and after the load.

    Accepted tokens that did not grow the table count as replacements, so no stored token is read.
    ``accepted_tokens`` holds each feed's distinct accepted tokens, if the merge has already
    deduplicated them.
    """
    one = F.lit(1)

    def reconcile_feed(feed: ValidatedFeed, tokens: DataFrame | None) -> DataFrame:
        if tokens is None:
            tokens = feed.accepted.select("token").distinct()
        is_capture = feed.table == "sensor_data"
        skipped = (
            (~F.col("is_key_frame").eqNullSafe(True)).cast("int")
            if is_capture
            else F.lit(0)
        )
        indicator_dfs = [
            before[feed.table].select(one.alias("rows_before")),
            export[feed.feed].select(
                one.alias("raw_rows"), skipped.alias("skipped_rows")
            ),
            feed.rejected.select(one.alias("rejected_rows")),
            tokens.select(one.alias("sent")),
            after[feed.table].select(one.alias("rows_after")),
        ]
        inserted = F.col("rows_after") - F.col("rows_before")
        return (
            union_by_name(indicator_dfs)
            .agg(
                *(
                    total(name).alias(name)
                    for df in indicator_dfs
                    for name in df.columns
                )
            )
            .withColumns({"inserted": inserted, "replaced": F.col("sent") - inserted})
            .select(F.lit(feed.table).alias("table_name"), *LOAD_COUNTS)
        )

    return union_by_name(starmap(reconcile_feed, zip_longest(feeds, accepted_tokens)))


def control_totals(tables: Dataset) -> DataFrame:
    """Return row and token counts and a checksum per table, to compare two copies of a store."""
    microseconds = F.pmod("timestamp", F.lit(1_000_000))
    checksum_exprs = {
        "scenes": F.col("nbr_samples"),
        "samples": microseconds,
        "sensor_data": microseconds,
        "annotations": F.col("num_lidar_pts"),
    }

    def compute_totals(table: str) -> DataFrame:
        tokens = tables[table].select("token")
        duplicate_filter = (
            KeyFilter() if is_small(tokens) else KeyFilter.of_repeats(tokens, pack=True)
        )
        control_values = tables[table].select(
            F.lit(1).alias("row"), checksum_exprs[table].alias("control")
        )
        return union_by_name([control_values, duplicate_filter.distinct(tokens)]).agg(
            F.lit(table).alias("table_name"),
            F.count("row").alias("row_count"),
            F.count("token").alias("distinct_tokens"),
            total("control").alias("control_total"),
        )

    return union_by_name(
        map_concurrently(tables.scenes.sparkSession, compute_totals, checksum_exprs)
    )
