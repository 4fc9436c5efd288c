import random
from contextlib import nullcontext

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadworthy.llm.domains import train_domain_classifier, with_posteriors
from roadworthy.llm.mixing import (
    fit_mixture,
    explode_copies,
    tempered_weights,
    with_sampling_rates,
)
from roadworthy.toolkit.scratch import checkpoint
from tests.llm.corpora import prose
from tests.running import large_scale_paths

SCHEMA = "doc_id long, n_words long, posteriors array<double>"
DIALECTS = {"a": ["ba", "ce", "di"], "b": ["xo", "yu", "zi"], "c": ["qe", "wa", "ry"]}


@pytest.fixture(scope="module")
def soft(spark):
    """Build documents with soft assignments to three domains, skewed towards the first."""
    rng = np.random.default_rng(13)
    posteriors = np.pad(rng.dirichlet([0.9, 0.3, 0.2], 4000), [(0, 0), (0, 1)])
    tokens = rng.integers(0, 500, len(posteriors))
    rows = zip(range(len(tokens)), tokens.tolist(), posteriors.tolist())
    return (
        checkpoint(spark.createDataFrame(rows, SCHEMA).coalesce(2)),
        tokens,
        posteriors,
    )


def collect_rates(docs, mixture):
    return np.array(
        with_sampling_rates(docs, mixture).orderBy("doc_id").select("rate").collect()
    ).ravel()


def test_posteriors_are_confident_for_single_domain_texts_and_split_for_mixed(
    spark, documents
):
    rng = random.Random(14)
    rows = [(prose(rng, 50, DIALECTS[domain]), domain) for domain in "abc" * 30]
    labelled_df = spark.createDataFrame(
        [*rows, (None, "a"), ("ba", None)], ["text", "domain"]
    )
    classifier = train_domain_classifier(labelled_df, ["a", "b", "absent"])
    texts = [
        prose(rng, 100_000, DIALECTS["a"]),
        "qe wa ry",
        "ba ce di xo yu zi",
        None,
        "",
    ]
    docs = documents(texts).withColumn("posteriors", F.lit("?"))
    actual = with_posteriors(docs, classifier).collect()
    assert [row.n_words for row in actual] == [100_000, 3, 6, 0, 0]
    expected = [
        [1, 0, 0, 0],
        [0, 0, 0, 1],
        [0.5, 0.5, 0, 0],
        *[[1 / 3, 1 / 3, 0, 1 / 3]] * 2,
    ]
    assert np.abs(np.array([row.posteriors for row in actual]) - expected).max() < 0.05


def test_feasible_targets_are_met_in_expectation_and_after_sampling(soft):
    docs, tokens, posteriors = soft
    mixture = fit_mixture(docs, {"a": 3, "b": 4, "c": 3}, total_tokens=400_000)
    rates_df = with_sampling_rates(docs, mixture)
    rates, copies = np.array(
        rates_df.orderBy("doc_id").select("rate", "copies").collect()
    ).T
    targets = [120_000, 160_000, 120_000, 0]
    assert rates.min() == 0 and mixture.steps > 1
    assert rates * tokens @ posteriors == pytest.approx(targets, abs=400)
    assert copies * tokens @ posteriors == pytest.approx(targets, rel=0.05)
    assert np.abs(copies - rates).max() < 1
    assert (
        explode_copies(rates_df).select("doc_id", "copy").distinct().count()
        == copies.sum()
    )


def test_rates_minimize_deviation_from_one_when_no_bounds_are_active(soft):
    docs, tokens, posteriors = soft
    mixture = fit_mixture(docs, {"a": 0.55, "b": 0.25, "c": 0.2})
    rates = np.array(docs.orderBy("doc_id").select(mixture.rate).collect()).ravel()
    residual = mixture.targets - tokens @ posteriors
    min_norm_solution = np.linalg.lstsq(posteriors.T * np.sqrt(tokens), residual)[0]
    assert (rates - 1) * np.sqrt(tokens) == pytest.approx(min_norm_solution, abs=1e-3)


def test_source_and_domain_weights_are_met_jointly(soft):
    docs, tokens, posteriors = soft
    source_names = ["hot"] * 7 + ["small", "unnamed", None]
    docs = docs.withColumn("source", F.lit(source_names)[F.col("doc_id") % 10])
    sources = np.maximum(np.arange(len(tokens)) % 10 - 6, 0)
    source_sizes = np.bincount(sources, tokens)
    source_weights = dict(tempered_weights(docs).collect())
    assert source_weights == pytest.approx(
        dict(zip(source_names[6:9], np.sqrt(source_sizes)))
    )

    mixture = fit_mixture(docs, {"a": 2, "b": 1, "c": 1}, {"hot": 3, "small": 1})
    weighted_tokens = collect_rates(docs, mixture) * tokens
    assert weighted_tokens @ posteriors / tokens.sum() == pytest.approx(
        [0.5, 0.25, 0.25, 0], abs=1e-3
    )
    listed_total = source_sizes[:2].sum()
    other_total = source_sizes[2:].sum()
    by_source = np.bincount(np.minimum(sources, 2), weighted_tokens)
    assert by_source == pytest.approx(
        [0.75 * listed_total, 0.25 * listed_total, other_total], rel=0.005
    )


@pytest.mark.parametrize("salted", [False, True])
def test_per_source_targets_are_met_with_many_small_sources(spark, salted):
    sources = np.concatenate([np.zeros(1000, int), np.repeat(np.arange(1, 1001), 2)])
    tokens = np.tile([70, 30], 1500)
    posteriors = np.tile(np.eye(2, 3), (1500, 1))
    rows = zip(range(3000), tokens.tolist(), posteriors.tolist(), sources.tolist())
    docs = checkpoint(spark.createDataFrame(rows, f"{SCHEMA}, source long"))
    with large_scale_paths(spark, nothing_fits=True) if salted else nullcontext():
        mixture = fit_mixture(docs, {"a": 1, "b": 1}, tempered_weights(docs))
        weighted_tokens = collect_rates(docs, mixture) * tokens
    sqrt_sizes = np.sqrt(np.bincount(sources, tokens))
    assert np.bincount(sources, weighted_tokens) / tokens.sum() == pytest.approx(
        sqrt_sizes / sqrt_sizes.sum(), rel=1e-3
    )
    assert weighted_tokens @ posteriors / tokens.sum() == pytest.approx(
        [0.5, 0.5, 0], abs=1e-4
    )
    assert with_sampling_rates(docs, mixture).columns == [
        *docs.columns,
        "rate",
        "copies",
    ]


def test_rare_domain_is_upsampled_to_its_target(spark, caplog):
    rows = [
        (1, 990, [1.0, 0.0, 0.0]),
        (2, 10, [0.0, 1.0, 0.0]),
        (3, 0, [0.0, 1.0, 0.0]),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixture = fit_mixture(docs, {"a": 1, "b": 1})
    assert mixture.expected == pytest.approx([500, 500, 0], abs=0.1)
    assert collect_rates(docs, mixture) == pytest.approx([500 / 990, 50, 1], rel=1e-3)
    assert (
        explode_copies(with_sampling_rates(docs, mixture)).where("doc_id = 2").count()
        == 50
    )
    assert "instead of" not in caplog.text


def test_conflicting_targets_do_not_inflate_total_tokens(spark, caplog):
    rows = [(1, 450, [1.0, 0.0, 0.0], "x"), (2, 450, [0.99, 0.01, 0.0], "x")]
    rows += [(3, 100, [0.0, 1.0, 0.0], "y")]
    docs = checkpoint(spark.createDataFrame(rows, f"{SCHEMA}, source string"))
    mixture = fit_mixture(docs, {"a": 1, "b": 1}, tempered_weights(docs))
    assert mixture.expected.sum() == pytest.approx(1000, rel=0.1)
    assert 250 < mixture.expected[1] < 500 and "instead of" in caplog.text


def test_infeasible_targets_are_approximated_with_a_warning(spark, caplog):
    rows = [(1, 990, [1.0, 0.0, 0.0]), (2, 10, [0.0, 1.0, 0.0])]
    mixture = fit_mixture(
        spark.createDataFrame(rows, SCHEMA), {"a": 1, "b": 1}, max_rate=4.0
    )
    assert mixture.expected == pytest.approx([500, 40, 0], abs=0.1)
    assert "instead of" in caplog.text


def test_edge_case_rows_missing_domains_and_column_name_collisions(spark):
    rows = [(1, 150, [1.0, 0.0, 0.0, 0.0])] * 2 + [(None, 100, [0.0, 1.0, 0.0, 0.0])]
    rows += [
        (3, 70, [0.0, 0.0, 0.0, 1.0]),
        (4, None, [0.0, 1.0, 0.0, 0.0]),
        (5, 9, None),
    ]
    colliding_cols = dict.fromkeys(["rate", "copies", "tokens", "class"], F.lit("?"))
    docs = spark.createDataFrame(rows, SCHEMA).withColumns(colliding_cols)
    actual = with_sampling_rates(
        docs, fit_mixture(docs, {"a": 1, "b": 1, "absent": 5})
    ).collect()
    assert [row.rate for row in actual] == pytest.approx(
        [2 / 3, 2 / 3, 2, 1, 2, 1], abs=1e-3
    )


def test_rates_default_to_one_for_empty_input(documents):
    classifier = train_domain_classifier(
        documents([]).withColumn("domain", F.lit("a")), ["a"]
    )
    for texts in ([], ["some words"]):
        docs = with_posteriors(documents(texts), classifier)
        rates_df = with_sampling_rates(docs, fit_mixture(docs, {"a": 1}))
        assert [row.copies for row in rates_df.collect()] == [1] * len(texts)
