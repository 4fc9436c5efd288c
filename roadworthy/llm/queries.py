"""Queries that run each operator on a full table in a corpus folder, with production settings."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadworthy.functions.shapes import array_literal
from roadworthy.llm import stages
from roadworthy.llm.decontamination import (
    find_overlaps,
    is_contaminated,
    overlap_word_count,
)
from roadworthy.llm.domains import with_posteriors
from roadworthy.llm.embedding_dedup import find_near_duplicate_vectors
from roadworthy.llm.html_text import extract_main_text
from roadworthy.llm.licenses import BASE_NOTICES, scan_licenses
from roadworthy.llm.mixing import fit_mixture, tempered_weights, with_sampling_rates
from roadworthy.llm.simhash import find_near_duplicate_groups
from roadworthy.llm.tables import read_table
from roadworthy.llm.token_counts import count_tokens, read_pieces
from roadworthy.llm.toxicity import DEFAULT_THRESHOLD
from roadworthy.llm.training import is_held_out
from roadworthy.llm.url_filter import apply_url_rules
from roadworthy.toolkit.frames import create_small_dataframe
from roadworthy.toolkit.scratch import checkpoint

# URL rules as (verdict, host, path).
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
TOKENIZER_FILE = "piece_bpe_32k.model"


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Link and group near-duplicate vectors with the same label and cosine similarity >= 0.98."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark and the items it matches."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_overlaps(docs, benchmark).select(
        "doc_id",
        "n_words",
        overlap_word_count().alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's licenses and the positions of the four most common notices."""

    def format_labels(findings: Column) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(F.flatten(findings["labels"]))), ","
        )

    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*BASE_NOTICES)
    )
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_findings).cast("long").alias("n_base"),
        F.array_min(base_findings["word"]).alias("first_word"),
        F.array_max(base_findings["word"]).alias("last_word"),
        format_labels(base_findings).alias("base_labels"),
        format_labels(F.col("findings")).alias("labels"),
        "score",
        "permitted",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and apply the default and per-language thresholds."""
    scored_df = stages.judge_toxicity(
        spark, read_table(spark, folder, "documents"), folder
    )
    report_cols = _prediction_report(stages.TOXICITY_FOLD, DEFAULT_THRESHOLD)
    return scored_df.select(*report_cols, "threshold", "flagged")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether it meets the minimum quality threshold."""
    scored_df = stages.judge_quality(
        spark, read_table(spark, folder, "documents"), folder
    )
    return scored_df.select(
        *_prediction_report(stages.QUALITY_FOLD, stages.MIN_QUALITY)
    )


def _prediction_report(fold: tuple[int, int], threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return [
        "doc_id",
        is_held_out("doc_id", *fold).alias("held_out"),
        "score",
        predicted,
    ]


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's SimHash over 4-word shingles and group within Hamming distance 4."""
    return find_near_duplicate_groups(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    schema = StructType.fromDDL("verdict string, host string, path string")
    verdicts_df = apply_url_rules(
        read_table(spark, folder, "pages"),
        create_small_dataframe(spark, URL_RULES, schema),
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def token_counts(
    spark: SparkSession, folder: str, model_file: str | None = None
) -> DataFrame:
    """Count the tokens in each document. The default model is read from ``$TOKENIZER_DIR``."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts_df = count_tokens(
        read_table(spark, folder, "documents"), read_pieces(model_file)
    )
    return counts_df.select(
        "doc_id", "source", "n_pre_tokens", "n_tokens", "log_probability"
    )


def mixing_rates(
    spark: SparkSession,
    folder: str,
    domain: str = "lang",
    weights: Mapping[str, float] = stages.LANGUAGE_WEIGHTS,
) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and number of copies.

    Domains use the given ``weights``; sources are weighted by the square root of their word count.
    """
    classifier = stages.train_corpus_domain_classifier(spark, folder, domain, weights)
    classified_df = with_posteriors(read_table(spark, folder, "documents"), classifier)
    classified_df = checkpoint(
        classified_df.select("doc_id", "source", "n_words", "posteriors")
    )
    domain_names = array_literal(weights, "string")
    mixture = fit_mixture(classified_df, weights, tempered_weights(classified_df))
    top_domain_position = F.array_position("posteriors", F.array_max("posteriors"))
    return with_sampling_rates(classified_df, mixture).select(
        "doc_id",
        "source",
        "n_words",
        F.get(domain_names, (top_domain_position - 1).cast("int")).alias("domain"),
        F.map_from_arrays(domain_names, F.slice("posteriors", 1, len(weights))).alias(
            "posteriors"
        ),
        "rate",
        "copies",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted_df = extract_main_text(read_table(spark, folder, "pages"))
    return extracted_df.select("page_id", "url", "text", "n_chars")
