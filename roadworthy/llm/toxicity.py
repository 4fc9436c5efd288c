"""Toxicity classification with one multilingual network and per-language decision thresholds.

The score depends only on the text. Because the network performs better on some languages than
others, the flagging threshold is calibrated per language, using all labelled documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadworthy.llm.columns import unique_column_name, with_kernel_columns
from roadworthy.llm.training import (
    TrainingSettings,
    get_unambiguous_labels,
    draw_training_sample,
)
from roadworthy.llm.word_network import WordNetwork
from roadworthy.toolkit.joins import lookup_join, prefilter
from roadworthy.toolkit.scratch import checkpoint

DEFAULT_TRAINING_SETTINGS = TrainingSettings(
    max_rows=12_000, max_bytes=32 * 2**20, steps=400
)
DEFAULT_THRESHOLD = 0.3
# Candidate thresholds are multiples of 1 / THRESHOLD_STEPS.
THRESHOLD_STEPS = 100


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    doc_id: str = "doc_id",
    text: str = "text",
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> WordNetwork:
    """Train a classifier on a sample of the documents labelled 1 (toxic) or 0 in ``labels``.

    Null, conflicting and unmatched labels are ignored, and texts are deduplicated. With only one
    class, the model always predicts the smoothed toxic rate; with no labels, it predicts 0.5.
    """
    sample = draw_training_sample(
        docs, get_unambiguous_labels(labels, label, doc_id), settings, doc_id, text
    )
    return WordNetwork.fit(sample, settings)


def score_toxicity(
    docs: DataFrame, network: WordNetwork, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that a document is toxic based only on its text.

    Null text is treated as empty. Texts are never truncated, and identical texts get identical
    scores. Empty input returns no rows. An existing ``score`` column is replaced.
    """
    return with_kernel_columns(
        docs, text, "score double", lambda texts: [network.predict(texts)]
    )


def calibrate_thresholds(
    docs: DataFrame,
    labels: DataFrame,
    network: WordNetwork,
    label: str = "toxic",
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Score all labelled documents and calibrate each language with ``select_best_thresholds``."""
    valid_labels = checkpoint(get_unambiguous_labels(labels, label, doc_id))
    candidate_docs = prefilter(
        docs.select(doc_id, lang, text).toDF("id", "lang", "text"),
        valid_labels.select("id"),
    )
    return checkpoint(
        select_best_thresholds(
            score_toxicity(candidate_docs, network)
            .drop("text")
            .join(valid_labels, "id")
        )
    )


def select_best_thresholds(
    scored: DataFrame, default: float = DEFAULT_THRESHOLD, min_examples: int = 20
) -> DataFrame:
    """Select the best-F1 ``threshold`` per language from ``lang``, ``score`` and ``label``.

    Ties go to the threshold closest to ``default``. A language is omitted if it is null or has
    fewer than ``min_examples`` of either class.
    """
    score_bin = F.col("step")
    classes = {"toxic": 1, "clean": 0}
    histogram = F.map_from_entries(
        F.collect_list(F.struct(score_bin, F.struct(*classes)))
    )
    candidates = (
        scored.dropna(subset="lang")
        .groupBy("lang", F.floor(F.col("score") * THRESHOLD_STEPS).alias("step"))
        .agg(
            *(
                F.count_if(F.col("label") == label).alias(name)
                for name, label in classes.items()
            )
        )
        .groupBy("lang")
        .agg(
            histogram.alias("histogram"),
            *(F.sum(name).alias(f"all_{name}") for name in classes),
        )
        .where(F.least("all_toxic", "all_clean") >= min_examples)
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(THRESHOLD_STEPS))))
    )
    descending_window = Window.partitionBy("lang").orderBy(F.desc("step"))
    true_positives, false_positives = (
        F.sum(F.col("histogram")[score_bin][name]).over(descending_window)
        for name in classes
    )
    threshold = score_bin / THRESHOLD_STEPS
    ranking_key = F.struct("f1", -F.abs(threshold - default), threshold)
    return (
        candidates.withColumn(
            "f1",
            F.try_divide(
                2 * true_positives,
                true_positives + false_positives + F.col("all_toxic"),
            ),
        )
        .groupBy("lang")
        .agg(F.max_by(threshold, ranking_key).alias("threshold"))
    )


def flag_toxic(
    docs: DataFrame,
    network: WordNetwork,
    thresholds: DataFrame,
    text: str = "text",
    lang: str = "lang",
    default: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add the ``score``, the language's ``threshold``, and whether the document is ``flagged``.

    The threshold is inclusive. Null or uncalibrated languages fall back to ``default``.
    Existing output columns are replaced; others are kept.
    """
    join_key = unique_column_name(docs, "language")
    threshold_col = unique_column_name(docs, "calibrated")
    keyed = docs.withColumn(join_key, F.col(lang))
    keyed = lookup_join(
        keyed,
        thresholds.toDF(join_key, threshold_col),
        [join_key],
        "left",
        measure=True,
    )
    threshold = F.coalesce(threshold_col, F.lit(default))
    output_columns = {"threshold": threshold, "flagged": F.col("score") >= threshold}
    return (
        score_toxicity(keyed, network, text)
        .withColumns(output_columns)
        .drop(join_key, threshold_col)
    )
