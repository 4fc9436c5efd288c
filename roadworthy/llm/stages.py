"""Cleaning pipeline stages. Each takes documents and returns the input for the next stage.

Classifiers are trained on the labelled documents in the corpus ``folder``, regardless of what
earlier stages removed, and then score every input document. All stages except mixing return rows
unchanged, including extra columns. Null text is treated as empty, duplicate rows are processed
independently unless a stage says otherwise, and empty input returns no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadworthy.llm.decontamination import find_overlaps, is_contaminated
from roadworthy.llm.domains import (
    DomainClassifier,
    train_domain_classifier,
    with_posteriors,
)
from roadworthy.llm.mixing import (
    fit_mixture,
    explode_copies,
    tempered_weights,
    with_sampling_rates,
)
from roadworthy.llm.quality import score_quality, train_quality
from roadworthy.llm.simhash import drop_near_duplicates
from roadworthy.llm.tables import read_table
from roadworthy.llm.toxicity import calibrate_thresholds, flag_toxic, train_toxicity
from roadworthy.llm.training import is_held_out
from roadworthy.toolkit.joins import semi_join
from roadworthy.toolkit.scratch import scratch_space

# (number of folds, fold held out from training) for each label.
QUALITY_FOLD = (5, 0)
TOXICITY_FOLD = (4, 2)
MIN_QUALITY = 0.3
# Target share of the total word count for each language in the mix.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def judge_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add a quality ``score`` using a network trained on the corpus labels."""
    labels = read_table(spark, folder, "labels").where(
        ~is_held_out("doc_id", *QUALITY_FOLD)
    )
    return score_quality(
        docs, train_quality(read_table(spark, folder, "documents"), labels)
    )


def judge_toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add ``score``, ``threshold`` and ``flagged``, training and calibrating on corpus labels."""
    labels = read_table(spark, folder, "labels").where(
        ~is_held_out("doc_id", *TOXICITY_FOLD)
    )
    corpus = read_table(spark, folder, "documents")
    network = train_toxicity(corpus, labels)
    return flag_toxic(docs, network, calibrate_thresholds(corpus, labels, network))


def train_corpus_domain_classifier(
    spark: SparkSession, folder: str, domain: str, weights: Mapping[str, float]
) -> DomainClassifier:
    """Train a text classifier for the ``domain`` column on the corpus's labelled documents."""
    ids = read_table(spark, folder, "labels").select("doc_id")
    labelled = semi_join(read_table(spark, folder, "documents"), ids)
    return train_domain_classifier(labelled, list(weights), domain)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents whose quality score is below ``MIN_QUALITY``."""
    return _apply_filter(
        docs,
        lambda df: judge_quality(spark, df, folder).where(
            F.col("score") >= MIN_QUALITY
        ),
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents whose toxicity score is at or above their language's threshold."""
    return _apply_filter(
        docs, lambda df: judge_toxicity(spark, df, folder).where(~F.col("flagged"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents in which benchmark passages make up at least 5% of the words."""
    benchmark = read_table(spark, folder, "benchmark")
    return _apply_filter(
        docs, lambda df: find_overlaps(df, benchmark).where(~is_contaminated())
    )


def mix_to_weights(
    spark: SparkSession,
    docs: DataFrame,
    folder: str,
    domain: str = "lang",
    weights: Mapping[str, float] = LANGUAGE_WEIGHTS,
) -> DataFrame:
    """Downsample and upsample documents to match the domain weights and reduce source imbalance.

    Each row gets its document's sampling ``rate`` and a ``copy`` index, replacing any existing
    columns with those names.
    """
    classifier = train_corpus_domain_classifier(spark, folder, domain, weights)
    classified = with_posteriors(_wrap_rows(docs), classifier)
    with scratch_space(spark) as scratch:
        doc_stats = scratch.stage(classified.select("source", "n_words", "posteriors"))
        mixture = fit_mixture(doc_stats, weights, tempered_weights(doc_stats))
    resampled = explode_copies(with_sampling_rates(classified, mixture))
    row = F.col("row").withField("rate", F.col("rate")).withField("copy", F.col("copy"))
    return resampled.select(row.alias("row")).select("row.*")


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select operator inputs and nest the original ``row`` to avoid output column collisions."""
    return docs.select("doc_id", "text", "lang", "source", F.struct("*").alias("row"))


def _apply_filter(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return filter_fn(_wrap_rows(docs)).select("row.*")
