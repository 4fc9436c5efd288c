"""Aggregate sensor records and annotations per scene.

Fact rows reference only their sample, so they are joined to scenes through ``samples``. They are
pre-aggregated to one row per sample, which shrinks the shuffle and makes the join key unique on
both sides regardless of how many fact rows a sample has.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadworthy.functions.shapes import alias_columns
from roadworthy.toolkit.joins import lookup_join
from roadworthy.toolkit.scratch import checkpoint
from roadworthy.toolkit.vocabulary import Vocabulary


@dataclass(frozen=True)
class FactSpec:
    """The aggregations to compute over one fact table.

    Attributes:
        rows: Fact rows with a ``sample_token``.
        per_sample: Aggregates over the rows of a sample.
        per_scene: Aggregates over the ``per_sample`` values of a scene. Those values are null for
            a sample without rows.
        distinct: Distinct counts per scene, each based on a set of names in ``per_sample``.
    """

    rows: DataFrame
    per_sample: Mapping[str, Column]
    per_scene: Mapping[str, Column]
    distinct: Mapping[str, Vocabulary] = field(default_factory=dict)

    def also(self, **extra: Mapping) -> FactSpec:
        """Return a copy with additional ``per_sample``, ``per_scene`` or ``distinct`` entries."""
        return replace(
            self, **{name: {**getattr(self, name), **extra[name]} for name in extra}
        )

    def counting_distinct(self, column: str, name: str) -> FactSpec:
        """Return a copy that adds a string column's exact distinct count per scene as ``name``."""
        vocabulary = Vocabulary.of(self.rows, column)
        return self.also(per_sample=vocabulary.gathered(), distinct={name: vocabulary})


def build_additive_facts(df: DataFrame, counts: Mapping[str, Column]) -> FactSpec:
    """Build a spec whose per-sample values are summed per scene."""
    return FactSpec(df, counts, {name: F.sum(name) for name in counts})


def get_samples_with_scene(samples: DataFrame) -> DataFrame:
    """Return ``sample_token``, ``scene_token`` and ``sample_time`` where the scene token is set."""
    return samples.where(F.col("scene_token").isNotNull()).select(
        F.col("token").alias("sample_token"),
        "scene_token",
        F.col("timestamp").alias("sample_time"),
    )


def get_timestamped_samples(samples: DataFrame) -> DataFrame:
    """Return the rows of ``get_samples_with_scene`` that have a timestamp."""
    return get_samples_with_scene(samples).where(F.col("sample_time").isNotNull())


def roll_up(
    samples: DataFrame, *facts: FactSpec, **extra_aggregates: Column
) -> DataFrame:
    """Aggregate all ``facts`` into one row per scene that has a sample.

    ``extra_aggregates`` are computed over the scene's rows from ``get_samples_with_scene``.
    """
    scene_samples = get_samples_with_scene(samples)

    joined = scene_samples
    per_scene = dict(extra_aggregates)
    for fact in facts:
        sample_metrics = fact.rows.groupBy("sample_token").agg(
            *alias_columns(fact.per_sample)
        )
        joined = joined.join(sample_metrics, "sample_token", "left")
        per_scene.update(fact.per_scene)
        for vocabulary in fact.distinct.values():
            per_scene.update(vocabulary.merged())
    scenes = joined.groupBy("scene_token").agg(*alias_columns(per_scene))

    for fact in facts:
        for name, vocabulary in fact.distinct.items():
            distinct_count = vocabulary.size()
            if not vocabulary.complete:
                out_of_vocab = get_out_of_vocabulary_names(
                    fact.rows, vocabulary, scene_samples, "scene_token"
                )
                out_of_vocab = out_of_vocab.groupBy("scene_token").agg(
                    F.count("*").alias("_rare")
                )
                scenes = scenes.join(out_of_vocab, "scene_token", "left")
                distinct_count += F.coalesce("_rare", F.lit(0))
            scenes = scenes.withColumn(name, distinct_count).drop(
                "_rare", *vocabulary.words
            )
    return scenes


def get_distinct_names(
    facts: DataFrame, column: str, samples: DataFrame, per: str
) -> DataFrame:
    """Return the distinct pairs of a sample's ``per`` and its facts' ``column``, including nulls.

    ``samples`` must have one row per ``sample_token``. Facts with no matching sample are dropped.
    """
    vocabulary = Vocabulary.of(facts, column)
    null_if_any = F.array_repeat(
        F.lit(None).cast("string"), F.col("_unnamed").cast("int")
    )
    pairs = (
        facts.groupBy("sample_token")
        .agg(
            *alias_columns(vocabulary.gathered()),
            F.bool_or(F.isnull(column)).alias("_unnamed"),
        )
        .join(samples, "sample_token")
        .groupBy(per)
        .agg(
            *alias_columns(vocabulary.merged()), F.bool_or("_unnamed").alias("_unnamed")
        )
        .select(
            per, F.explode(F.concat(vocabulary.members(), null_if_any)).alias(column)
        )
    )
    if vocabulary.complete:
        return pairs
    return pairs.union(get_out_of_vocabulary_names(facts, vocabulary, samples, per))


def get_out_of_vocabulary_names(
    facts: DataFrame, vocabulary: Vocabulary, samples: DataFrame, per: str
) -> DataFrame:
    """Return the ``get_distinct_names`` pairs for names that are not in the vocabulary."""
    out_of_vocab = (
        facts.where(vocabulary.has_no_bit())
        .select("sample_token", vocabulary.column)
        .distinct()
    )
    joined = lookup_join(checkpoint(out_of_vocab), samples, ["sample_token"])
    return joined.select(per, vocabulary.column).distinct()
