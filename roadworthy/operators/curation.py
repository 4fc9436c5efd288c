"""Dataset curation based on scores and audits: scene selection and data repair."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadworthy.dataset import Dataset
from roadworthy.functions.hits import is_confirmed, is_ghost
from roadworthy.functions.numbers import total
from roadworthy.operators.rollup import roll_up, build_additive_facts
from roadworthy.operators.timeline import find_misfiled_captures
from roadworthy.toolkit.frames import union_by_name
from roadworthy.toolkit.joins import lookup_join, semi_join
from roadworthy.toolkit.scratch import ScratchDir

ROW_COUNTS = ("header_rows", "sample_rows", "sensor_rows", "annotation_rows")
REPAIR_COUNTS = ("refiled_records", "removed_ghosts", "corrected_flags")


def select_scenes(
    tables: Dataset, scene_tokens: DataFrame, scratch: ScratchDir
) -> Dataset:
    """Filter every table to the given distinct ``scene_token`` values, leaving rows unchanged."""
    samples = scratch.stage(
        lookup_join(tables.samples, scene_tokens, ["scene_token"], measure=True)
    )
    sample_tokens = samples.select(F.col("token").alias("sample_token"))
    return Dataset.of(
        scenes=semi_join(tables.scenes, scene_tokens.toDF("token")),
        samples=samples,
        sensor_data=lookup_join(
            tables.sensor_data, sample_tokens, ["sample_token"], measure=True
        ),
        annotations=lookup_join(
            tables.annotations, sample_tokens, ["sample_token"], measure=True
        ),
    )


def build_manifest(
    source: Dataset, scores: DataFrame, published: Dataset, min_score: float
) -> DataFrame:
    """Return the status and published row counts of every scene referenced in the source."""
    row_count = F.count("*")
    scene_dfs = [
        source.scenes.select(F.col("token").alias("scene_token")),
        source.samples.select("scene_token").dropna(),
        scores.select("scene_token", "drs_score"),
        published.scenes.select(
            F.col("token").alias("scene_token"), F.lit(1).alias("header_rows")
        ),
        roll_up(
            published.samples,
            build_additive_facts(published.sensor_data, {"sensor_rows": row_count}),
            build_additive_facts(published.annotations, {"annotation_rows": row_count}),
            sample_rows=row_count,
        ),
    ]
    score = F.max("drs_score")
    status = F.when(score >= min_score, "published").when(score < min_score, "held")
    return (
        union_by_name(scene_dfs)
        .groupBy("scene_token")
        .agg(
            status.otherwise("unscored").alias("status"),
            score.alias("drs_score"),
            *(total(name).alias(name) for name in ROW_COUNTS),
        )
    )


class RepairResult(NamedTuple):
    """The repaired ``tables``, the removed ``ghosts``, and a per-scene summary of ``changes``."""

    tables: Dataset
    ghosts: DataFrame
    changes: DataFrame


def repair_dataset(tables: Dataset, scratch: ScratchDir) -> RepairResult:
    """Reassign misfiled captures, drop ghost annotations, and fix validity flags and sample counts.

    A flag is left unchanged when the hit counts are inconclusive. The repair is idempotent.
    """
    misfiled = scratch.stage(find_misfiled_captures(tables.samples, tables.sensor_data))
    reassignments = misfiled.select("token", "nearest_sample_token")
    sensor_data = lookup_join(
        tables.sensor_data, reassignments, ["token"], "left", measure=True
    ).withColumn("sample_token", F.coalesce("nearest_sample_token", "sample_token"))

    corrected_flag = F.coalesce(is_confirmed(), "valid_flag")
    annotations = tables.annotations.where(~is_ghost()).withColumn(
        "valid_flag", corrected_flag
    )
    annotation_repair_counts = {
        "removed_ghosts": F.count_if(is_ghost()),
        "corrected_flags": F.count_if(
            ~is_ghost() & ~corrected_flag.eqNullSafe(F.col("valid_flag"))
        ),
    }
    scene_stats = scratch.stage(
        roll_up(
            tables.samples,
            build_additive_facts(misfiled, {"refiled_records": F.count("*")}),
            build_additive_facts(tables.annotations, annotation_repair_counts),
            counted=F.count("*").cast("int"),
        ).fillna(0, REPAIR_COUNTS)
    )

    sample_counts = scene_stats.select(F.col("scene_token").alias("token"), "counted")
    headers = tables.scenes.join(sample_counts, "token", "left").fillna({"counted": 0})
    header_corrections = headers.select(
        F.col("token").alias("scene_token"),
        (~F.col("nbr_samples").eqNullSafe(F.col("counted"))).alias("header_corrected"),
    )
    changes = scene_stats.drop("counted").join(
        header_corrections, "scene_token", "left"
    )
    return RepairResult(
        Dataset.of(
            scenes=headers.withColumn("nbr_samples", F.col("counted")).drop("counted"),
            samples=tables.samples,
            sensor_data=sensor_data.drop("nearest_sample_token"),
            annotations=annotations,
        ),
        ghosts=tables.annotations.where(is_ghost()),
        changes=changes.fillna({"header_corrected": False}),
    )
