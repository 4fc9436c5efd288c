"""Per-delivery change and score history, computed without replaying the deliveries.

A token has at most one version per delivery, plus the initially stored version. Window
partitions by token therefore stay small, however often the token was re-sent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadworthy.config import DEFAULT, ScoringConfig
from roadworthy.dataset import Dataset
from roadworthy.functions.hits import ANNOTATION_COUNTS, annotation_counts
from roadworthy.functions.numbers import to_tenths, total
from roadworthy.functions.scores import band_counts
from roadworthy.functions.shapes import explode_records, alias_columns
from roadworthy.functions.timing import US_PER_MS, elapsed_us, has_modality
from roadworthy.operators.merge import Overlap, find_overlap
from roadworthy.operators.scoring import combine, with_dimensions
from roadworthy.schemas import FEED_SCHEMAS, LOAD_ORDER, STORE_SCHEMAS
from roadworthy.session import map_concurrently, run_concurrently
from roadworthy.toolkit.files import PARQUET_CODEC
from roadworthy.toolkit.frames import union_by_name
from roadworthy.toolkit.joins import lookup_join
from roadworthy.toolkit.ordering import with_position
from roadworthy.toolkit.periods import PERIOD_COLUMNS, overlay
from roadworthy.toolkit.scratch import ScratchDir, checkpoint, scratch_space
from roadworthy.toolkit.vocabulary import Vocabulary


def get_distinct_deliveries(
    export: Dataset, feeds: Sequence[str] = tuple(FEED_SCHEMAS)
) -> DataFrame:
    """Return the distinct ``delivery`` values in an export's feeds."""
    return union_by_name(export[feed].select("delivery") for feed in feeds).distinct()


def _get_row_versions(stored: DataFrame, overlap: Overlap) -> DataFrame:
    """Return the latest ``row`` and the ``sent`` count per conflicting token and ``delivery``.

    The stored version has a null ``delivery``.
    """
    row_struct = F.struct(*(name for name in stored.columns if name != "token"))
    stored_versions = overlap.sieve.likely(stored).select(
        "token", row_struct.alias("row")
    )
    delivered_versions = overlap.contested.groupBy("token", "delivery").agg(
        F.max_by(row_struct, "row_no").alias("row"), F.count("*").alias("sent")
    )
    return union_by_name([stored_versions, delivered_versions])


def _delivery_order_window() -> WindowSpec:
    return Window.partitionBy("token").orderBy(F.asc_nulls_first("delivery"))


def change_log(stored: Dataset, accepted: Dataset) -> DataFrame:
    """Count inserted, changed and unchanged tokens per table and delivery."""
    previous_row = F.col("earlier")

    def count_changes(table: str) -> DataFrame:
        overlap = find_overlap(stored[table], accepted[table])
        versions = _get_row_versions(stored[table], overlap).withColumn(
            "earlier", F.lag("row").over(_delivery_order_window())
        )
        return (
            union_by_name(
                [versions, overlap.fresh.select("delivery", F.lit(1).alias("sent"))]
            )
            .where(F.col("delivery").isNotNull())
            .groupBy(F.lit(table).alias("table_name"), "delivery")
            .agg(
                F.sum("sent").alias("accepted_rows"),
                F.count_if(previous_row.isNull()).alias("inserted"),
                F.count_if(previous_row != F.col("row")).alias("changed"),
                F.count_if(previous_row == F.col("row")).alias("unchanged"),
            )
        )

    return union_by_name(
        map_concurrently(stored.samples.sparkSession, count_changes, STORE_SCHEMAS)
    )


def score_history(
    stored: Dataset,
    accepted: Dataset,
    deliveries: DataFrame,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Summarise the scores as of the end of each of the ``deliveries``.

    Each row has a validity period, measured in deliveries. Samples are aggregated and scenes are
    scored only at period boundaries, so the cost scales with the number of changes. Only the
    scene count per score is expanded to every delivery.
    """
    deliveries = with_position(deliveries, ["delivery"])
    first_delivery, delivery_count = deliveries.agg(
        F.min("delivery"), F.count("*")
    ).first()
    score = F.col("drs_score")
    scene_count = F.col("scenes")
    with scratch_space(deliveries.sparkSession, PARQUET_CODEC) as scratch:
        metrics = _VersionedStore(
            stored, accepted, first_delivery or 0, scratch
        ).measure_scenes(config)
        scores = combine(with_dimensions(metrics, config), config)
        return checkpoint(
            union_by_name(
                [_count_scenes_by_score(scores, deliveries, delivery_count), deliveries]
            )
            .groupBy("position")
            .agg(
                F.max("delivery").alias("delivery"),
                total(scene_count).alias("scene_count"),
                F.try_divide(
                    F.sum(to_tenths(score) * scene_count) / 10, F.sum(scene_count)
                ).alias("mean_drs"),
                F.min(score).alias("min_drs"),
                F.max(score).alias("max_drs"),
                *band_counts(score, config.band_cutoffs, scene_count),
            )
            .drop("position")
        )


def _count_scenes_by_score(
    scores: DataFrame, deliveries: DataFrame, delivery_count: int
) -> DataFrame:
    """Count ``scenes`` per ``drs_score`` and delivery ``position``."""
    deltas = [
        {"delivery": F.col("since"), "step": 1},
        {"delivery": F.col("until"), "step": -1},
    ]
    running_window = Window.partitionBy("drs_score").orderBy("position")
    last_position = (
        F.lead("position", default=delivery_count + 1).over(running_window) - 1
    )
    return (
        scores.select("drs_score", explode_records(deltas))
        .groupBy("drs_score", "delivery")
        .agg(F.sum("step").alias("step"))
        .join(deliveries, "delivery")
        .withColumns(
            {"scenes": F.sum("step").over(running_window), "last": last_position}
        )
        .where(F.col("scenes") > 0)
        .select(
            "drs_score",
            "scenes",
            F.explode(F.sequence("position", "last")).alias("position"),
        )
    )


@dataclass(frozen=True)
class _VersionedStore:
    """The store from the ``first`` delivery on, as row versions with validity periods (SCD Type 2)."""

    stored: Dataset
    accepted: Dataset
    first: int
    scratch: ScratchDir

    def measure_scenes(self, config: ScoringConfig) -> DataFrame:
        """Compute the dimensions' input metrics per scene and period in which they are constant."""
        sync_time = F.when(has_modality(config.sync_modalities), F.col("timestamp"))
        timing_aggs = {
            "sensor_records": F.count("*"),
            "first": F.min(sync_time),
            "last": F.max(sync_time),
        }
        hit_columns = ("num_lidar_pts", "num_radar_pts", "valid_flag")
        headers, samples, (captures, channels), (labels, categories) = run_concurrently(
            self.scratch.spark,
            lambda: self._rows("scenes", "scene_token", "nbr_samples"),
            lambda: self._rows("samples", "sample_token", "scene_token", "timestamp"),
            lambda: self._totals(
                "sensor_data", "channel", ("modality", "timestamp"), timing_aggs
            ),
            lambda: self._totals(
                "annotations", "category_name", hit_columns, annotation_counts()
            ),
        )
        shared_aggs = {
            name: F.sum(name) for name in ("sensor_records", *ANNOTATION_COUNTS)
        }
        shared_aggs |= channels.merged() | categories.merged()

        sample_aggs = {name: F.max(name) for name in ("scene_token", "timestamp")}
        sample_aggs["span"] = elapsed_us(F.min("first"), F.max("last"))
        # Pre-aggregate samples with the same validity period before the scene-level overlay.
        period_totals = (
            overlay(
                union_by_name([samples, captures, labels]),
                ["sample_token"],
                shared_aggs | sample_aggs,
            )
            .dropna(subset="scene_token")
            .groupBy("scene_token", *PERIOD_COLUMNS)
            .agg(
                *alias_columns(shared_aggs),
                F.sum("span").alias("spans"),
                F.count("span").alias("checked"),
                F.min("timestamp").alias("started"),
                F.max("timestamp").alias("ended"),
            )
        )
        scene_dfs = [headers, self.scratch.stage(period_totals)]
        scene_aggs = {
            "nbr_samples": F.max("nbr_samples"),
            "duration_us": elapsed_us(F.min("started"), F.max("ended")),
            "mean_sync_delta_ms": F.try_divide(
                F.sum("spans") / US_PER_MS, F.sum("checked")
            ),
        }
        counts = {
            "channels_present": channels.size(),
            "distinct_categories": categories.size(),
        }
        for count_col, facts, vocabulary in zip(
            list(counts), (captures, labels), (channels, categories)
        ):
            if not vocabulary.complete:
                scene_dfs.append(
                    self._rare_names(facts, vocabulary, samples).withColumn(
                        count_col, F.lit(1)
                    )
                )
                scene_aggs[count_col] = total(count_col)
                counts[count_col] += F.col(count_col)
        return overlay(
            union_by_name(scene_dfs), ["scene_token"], shared_aggs | scene_aggs
        ).withColumns(counts)

    def _rare_names(
        self, facts: DataFrame, names: Vocabulary, samples: DataFrame
    ) -> DataFrame:
        """Return non-overlapping validity periods for each scene and out-of-vocabulary name."""
        out_of_vocab = facts.dropna(subset=names.column).select(
            "sample_token", names.column, *PERIOD_COLUMNS
        )
        sample_periods = samples.withColumnsRenamed(
            {"since": "placed_since", "until": "placed_until"}
        )
        since = F.greatest("since", "placed_since")
        until = F.least("until", "placed_until")
        group_keys = ["scene_token", names.column]
        intersections = (
            lookup_join(
                out_of_vocab,
                sample_periods.dropna(subset="scene_token"),
                ["sample_token"],
            )
            .where(until.isNull() | (since < until))
            .select(*group_keys, since.alias("since"), until.alias("until"))
        )
        periods = overlay(
            self.scratch.stage(intersections.distinct()),
            group_keys,
            {"periods": F.count("*")},
        )
        return self.scratch.stage(periods.select("scene_token", *PERIOD_COLUMNS))

    def _rows(self, table: str, token_alias: str, *columns: str) -> DataFrame:
        periods = self._periods(*self._inputs(table, columns))
        return self.scratch.stage(periods.withColumnRenamed("token", token_alias))

    def _totals(
        self, table: str, name: str, columns: Sequence[str], aggs: Mapping[str, Column]
    ) -> tuple[DataFrame, Vocabulary]:
        """Return the aggregates and name set per sample and period, along with the vocabulary."""
        inputs = self._inputs(table, ("sample_token", name, *columns))
        vocabulary = Vocabulary.of(union_by_name(inputs), name)
        out_of_vocab_name = F.when(vocabulary.has_no_bit(), F.col(name)).alias(name)
        aggregated = (
            self._periods(*inputs)
            .groupBy("sample_token", *PERIOD_COLUMNS, out_of_vocab_name)
            .agg(*alias_columns(aggs), *alias_columns(vocabulary.gathered()))
        )
        return self.scratch.stage(aggregated), vocabulary

    def _inputs(
        self, table: str, columns: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        accepted = self.accepted[table].select("token", *columns, *LOAD_ORDER)
        return self.stored[table].select("token", *columns), self.scratch.stage(
            accepted
        )

    def _periods(self, stored: DataFrame, accepted: DataFrame) -> DataFrame:
        """Return every row version with its validity period, measured in deliveries.

        A delivery that changes none of the given columns does not start a new period.
        """
        since = F.coalesce("delivery", F.lit(self.first))
        overlap = find_overlap(stored, accepted)
        single_version = union_by_name([overlap.sieve.others(stored), overlap.fresh])
        until = F.lead("delivery").over(_delivery_order_window()).alias("until")
        versioned = (
            _get_row_versions(stored, overlap)
            .withColumn("earlier", F.lag("row").over(_delivery_order_window()))
            .where(
                F.col("delivery").isNull() | ~F.col("row").eqNullSafe(F.col("earlier"))
            )
            .select("token", "row.*", "delivery", until)
        )
        return union_by_name([single_version, versioned]).select(
            *stored.columns, since.alias("since"), "until"
        )
