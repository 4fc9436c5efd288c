import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadworthy.llm.quality import ByteNetwork, score_quality, train_quality
from roadworthy.llm.toxicity import (
    select_best_thresholds,
    flag_toxic,
    score_toxicity,
    train_toxicity,
)
from roadworthy.llm.training import (
    TrainingSample,
    TrainingSettings,
    get_unambiguous_labels,
    draw_training_sample,
)
from roadworthy.llm.word_network import LEARNED, POOLING_TOP_K, HashedTexts, WordNetwork
from tests.llm.corpora import INSULTS, insulting, junk, prose

FAST_TRAINING_SETTINGS = TrainingSettings(
    max_rows=1000, max_bytes=2**20, steps=150, learning_rate=0.02
)


def make_training_sample(make_negative, make_positive, seed=10, each=150):
    rng = random.Random(seed)
    texts = [
        make_text(rng, rng.randint(5, 90)).encode()
        for make_text in (make_negative, make_positive) * each
    ]
    return TrainingSample(texts, np.array([0, 1] * each), Counter({0: each, 1: each}))


def cross_entropy(network, texts, labels):
    scores = network.predict(texts)
    return -np.log(np.where(labels, scores, 1 - scores)).mean()


def assert_gradient_matches_loss(gradient, weights, loss_fn):
    """Assert that the finite-difference slope of the loss along the gradient equals its norm."""
    norm = np.linalg.norm(gradient)
    step = 1e-3 * gradient / norm
    weights += step
    loss_plus = loss_fn()
    weights -= 2 * step
    loss_minus = loss_fn()
    weights += step
    assert (loss_plus - loss_minus) / 2e-3 == pytest.approx(norm, rel=0.05)


@pytest.fixture(scope="module")
def byte_network():
    return ByteNetwork.fit(make_training_sample(junk, prose), FAST_TRAINING_SETTINGS)


@pytest.fixture(scope="module")
def word_network():
    return WordNetwork.fit(
        make_training_sample(prose, insulting), FAST_TRAINING_SETTINGS
    )


def test_byte_network_gradients_match_finite_differences():
    sample = make_training_sample(junk, prose)
    network = ByteNetwork.fit(sample, replace(FAST_TRAINING_SETTINGS, steps=3))
    batch = sample.texts[:20], sample.labels[:20]
    for name, gradient in network.gradients(*batch).items():
        assert_gradient_matches_loss(
            gradient, network.weights[name], lambda: cross_entropy(network, *batch)
        )


def test_word_network_gradients_match_finite_differences():
    sample = make_training_sample(prose, insulting)
    network = WordNetwork.fit(sample, replace(FAST_TRAINING_SETTINGS, steps=3))
    network.table[:] = np.random.default_rng(0).normal(size=network.table.shape)
    batch = sample.texts[:20], sample.labels[:20]
    embedding_ids = network.strongest(HashedTexts.of(batch[0]))
    gradients, embedding_grads = network.gradients(
        network.embed(embedding_ids), batch[1]
    )
    gradients["table"] = np.zeros((len(network.table), LEARNED))
    np.add.at(gradients["table"], embedding_ids, embedding_grads)
    for name, weights in (network.weights | {"table": network.table}).items():
        assert_gradient_matches_loss(
            gradients[name], weights, lambda: cross_entropy(network, *batch)
        )


def test_networks_classify_held_out_texts(byte_network, word_network):
    for network, generators in (
        (byte_network, (junk, prose)),
        (word_network, (prose, insulting)),
    ):
        held_out = make_training_sample(*generators, seed=11)
        assert np.array_equal(network.predict(held_out.texts) >= 0.3, held_out.labels)


def test_wider_filters_learn_word_order():
    def with_phrase(phrase):
        return lambda rng, num_words: f"{prose(rng, 3)} {phrase} {prose(rng, 3)}"

    generators = with_phrase("lost get"), with_phrase("get lost")
    # No single word is predictive, and the embeddings need many examples to overcome weight decay.
    network = WordNetwork.fit(
        make_training_sample(*generators, each=1500),
        replace(FAST_TRAINING_SETTINGS, steps=400),
    )
    held_out = make_training_sample(*generators, seed=11)
    assert ((network.predict(held_out.texts) >= 0.5) == held_out.labels).mean() > 0.95


@pytest.mark.parametrize("words", [0, 1, 50, 8191, 20_000])
def test_pooling_selects_top_k_activations_over_full_text(word_network, words):
    hashed = HashedTexts.of([prose(random.Random(words), words).encode()])
    filters = word_network.weights["filters"]
    window_embeddings = word_network.embed(hashed.rows[hashed.windows[0]])
    expected = np.sort(np.einsum("nwe,fwe->nf", window_embeddings, filters), axis=0)[
        ::-1
    ][:POOLING_TOP_K]
    pooled = word_network.embed(word_network.strongest(hashed)[0])
    assert np.einsum("pfwe,fwe->pf", pooled, filters) == pytest.approx(
        expected, abs=1e-4
    )


def test_distinguishes_single_from_repeated_ambiguous_word():
    def with_ambiguous_words(count):
        return lambda rng, num_words: " pest ".join(
            prose(rng, 8) for _ in range(count + 1)
        )

    def make_clean_text(rng, num_words):
        return with_ambiguous_words(rng.random() < 0.4)(rng, num_words)

    network = WordNetwork.fit(
        make_training_sample(make_clean_text, with_ambiguous_words(3), each=1500),
        FAST_TRAINING_SETTINGS,
    )
    held_out = make_training_sample(
        with_ambiguous_words(1), with_ambiguous_words(3), seed=11
    )
    assert ((network.predict(held_out.texts) >= 0.5) == held_out.labels).mean() > 0.95


def test_long_texts_are_scored_without_truncation(byte_network, word_network):
    rng = random.Random(12)
    text = prose(rng, 100_000)
    clean_score, noisy_score = byte_network.predict(
        [text.encode(), f"{text} {junk(rng, 5)}".encode()]
    )
    assert noisy_score < clean_score and clean_score > 0.3
    clean_score, toxic_score = word_network.predict(
        [text.encode(), f"{text} {INSULTS[0]}".encode()]
    )
    assert clean_score < 0.3 < toxic_score


def test_edge_case_scores_are_independent_of_batching(
    documents, byte_network, word_network
):
    texts = [None, "", "é" * 128, "x" * 257, "😀 " * 999, "x" * 257]
    docs_df = (
        documents(texts)
        .coalesce(1)
        .withColumns({"score": F.lit("?"), "fields": F.lit(1)})
    )
    for score_fn, network in (
        (score_quality, byte_network),
        (score_toxicity, word_network),
    ):
        scores = [row.score for row in score_fn(docs_df, network).collect()]
        unbatched = [network.predict([(text or "").encode()])[0] for text in texts]
        assert scores == pytest.approx(unbatched, rel=1e-4) and all(
            0 <= s <= 1 for s in scores
        )
        assert score_fn(docs_df.limit(0), network).count() == 0


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = spark.range(2000).selectExpr("id AS doc_id", "lpad(id, 10, 'x') AS text")
    labels_df = spark.range(2000).selectExpr("id", "int(id < 30) AS label")
    row_limited = replace(FAST_TRAINING_SETTINGS, max_rows=100)
    byte_limited = replace(FAST_TRAINING_SETTINGS, max_bytes=400)
    sample = draw_training_sample(docs_df, labels_df, row_limited, "doc_id", "text")
    assert (Counter(sample.labels), sample.population) == (
        {0: 50, 1: 30},
        {0: 1970, 1: 30},
    )
    assert (
        draw_training_sample(
            docs_df.repartition(3), labels_df, row_limited, "doc_id", "text"
        ).texts
        == sample.texts
    )
    assert Counter(
        draw_training_sample(docs_df, labels_df, byte_limited, "doc_id", "text").labels
    ) == {0: 20, 1: 20}


@pytest.mark.parametrize("train", [train_quality, train_toxicity])
def test_predicts_smoothed_prior_when_a_class_is_missing(spark, documents, train):
    rows = [
        (0, 1),
        (0, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 0),
        (4, 7),
        (99, 0),
    ]
    labels_df = spark.createDataFrame(rows, "doc_id long, mark int").coalesce(1)
    docs_df = (
        documents(["a", None, "c", "d", "e"]).coalesce(1).withColumn("label", F.lit(0))
    )
    assert sorted(get_unambiguous_labels(labels_df, "mark", "doc_id").collect()) == [
        (0, 1),
        (1, 1),
        (99, 0),
    ]
    assert train(docs_df, labels_df, "mark").predict([b"a", b""]) == pytest.approx(
        [0.75, 0.75]
    )
    assert train(docs_df.limit(0), labels_df.limit(0), "mark").predict(
        [b"a"]
    ) == pytest.approx([0.5])


def test_selects_best_threshold_nearest_default_per_language(spark):
    scores = {
        "shy": (0.02, 0.155),
        "loud": (0.605, 1.0),
        "clear": (0.0, 0.9),
        None: (0.6, 0.9),
    }
    rows = [
        (lang, pair[label], label) for lang, pair in scores.items() for label in (0, 1)
    ] * 20
    rows += [("rare", 0.6, 0), ("rare", 0.9, 1), ("loud", 0.1, 1)]
    thresholds_df = select_best_thresholds(
        spark.createDataFrame(rows, ["lang", "score", "label"])
    )
    assert dict(thresholds_df.collect()) == {"shy": 0.15, "loud": 0.61, "clear": 0.3}


def test_language_affects_threshold_but_not_score(spark, word_network):
    docs_df = spark.createDataFrame(
        [("strict",), ("other",), (None,)], "lang string"
    ).withColumns(
        {"text": F.lit("ba ce"), "language": F.lit(1), "threshold": F.lit("?")}
    )
    thresholds_df = spark.createDataFrame(
        [("strict", 0.0)], "lang string, threshold double"
    )
    flagged = flag_toxic(docs_df, word_network, thresholds_df).collect()
    assert len({(row.score, row.language) for row in flagged}) == 1
    expected = {("strict", 0.0, True), ("other", 0.3, False), (None, 0.3, False)}
    assert {(row.lang, row.threshold, row.flagged) for row in flagged} == expected
