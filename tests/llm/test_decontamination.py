import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadworthy.llm.decontamination import (
    find_overlaps,
    is_contaminated,
    remove_spans,
    overlap_word_count,
)
from roadworthy.llm.fm_index import FmIndex, build_suffix_array
from tests.llm.corpora import prose, split_words

SEQUENCES = st.lists(st.integers(1, 3), max_size=200)


@pytest.fixture
def benchmark_of(spark):
    return lambda items: spark.createDataFrame(
        items, "item_id long, text string"
    ).coalesce(1)


@settings(deadline=None, database=None)
@given(SEQUENCES, st.sampled_from([3, 255, 256, 2**30]))
def test_suffixes_are_sorted(symbols, alphabet):
    symbols = [*symbols, 0]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert list(build_suffix_array(np.array(symbols), alphabet)) == expected


@settings(deadline=None, database=None)
@given(SEQUENCES, st.lists(st.integers(1, 4), min_size=1, max_size=4))
def test_fm_index_locates_every_occurrence(symbols, phrase):
    index = FmIndex(np.array(symbols, int), 4)
    length = np.array([len(phrase)])
    (low,), (high,) = index.search(np.array(phrase), length, length)
    expected = [
        pos for pos in range(len(symbols)) if symbols[pos : pos + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(low, high))) == expected


def overlap_by_brute_force(text, items, window):
    words, matched, item_ids = split_words(text), set(), set()
    for item_id, item in items:
        item = split_words(item)
        n = min(window, len(item))
        ngrams = {tuple(item[pos : pos + n]) for pos in range(len(item) - n + 1)} - {()}
        for pos in range(len(words) - n + 1):
            if tuple(words[pos : pos + n]) in ngrams:
                matched |= set(range(pos, pos + n))
                item_ids |= {str(item_id)} - {"None"}
    starts = sorted(matched - {pos + 1 for pos in matched})
    ends = sorted({pos + 1 for pos in matched} - matched)
    return len(words), list(zip(starts, ends)), sorted(item_ids)


@pytest.mark.parametrize("limits", [{}, {"shard_bytes": 300, "block_bytes": 150}])
def test_overlaps_match_brute_force_across_shard_and_block_sizes(
    documents, benchmark_of, limits
):
    rng = random.Random(1)

    def make_text(num_words):
        return " ".join(
            rng.choices(["a", "B,", "b", "é", "É", "7.", "x_y"], k=num_words)
        )

    items = [(index * 3, make_text(rng.randint(3, 9))) for index in range(20)]
    items += [
        (None, make_text(6)),
        (3, make_text(7)),
        items[0],
        (100, ""),
        (101, None),
        (102, "?!"),
    ]
    texts = [make_text(rng.randint(1, 60)) for _ in range(60)] + [
        None,
        "",
        "...",
        items[1][1],
    ] * 2
    overlaps = find_overlaps(
        documents(texts), benchmark_of(items), window=4, **limits
    ).collect()
    assert len(overlaps) == len(texts)
    for row in overlaps:
        spans = [(span.start_word, span.end_word) for span in row.spans]
        assert (row.n_words, spans, row.item_ids) == overlap_by_brute_force(
            row.text, items, 4
        )
        for span in row.spans:
            passage = row.text.encode()[span.start_byte : span.end_byte].decode()
            assert (
                split_words(passage)
                == split_words(row.text)[span.start_word : span.end_word]
            )


def test_matches_do_not_cross_document_boundaries(documents, benchmark_of):
    docs_df = documents(["zero one", "two three"]).coalesce(1)
    assert [
        row.spans
        for row in find_overlaps(docs_df, benchmark_of([(1, "one two")])).collect()
    ] == [
        [],
        [],
    ]


def test_flags_five_percent_overlap_and_removes_spans(documents, benchmark_of):
    texts = ["Ça: THE answer! " + "x " * 37, "the answer " + "x " * 39, None]
    overlaps_df = find_overlaps(documents(texts), benchmark_of([(1, "the answer")]))
    assert overlaps_df.select(
        is_contaminated(), F.left(remove_spans(), F.lit(7))
    ).collect() == [
        (True, "Ça: ! x"),
        (False, " x x x "),
        (False, None),
    ]


def test_long_and_repetitive_texts_are_searched_without_truncation(
    documents, benchmark_of
):
    item = " ".join(f"w{index}" for index in range(20))
    texts = [f"{prose(random.Random(2), 200_000)} {item}", "la " * 50_000]
    benchmark_df = benchmark_of([(1, item), (2, "la " * 30)])
    overlaps_df = find_overlaps(documents(texts), benchmark_df, shard_bytes=1000)
    assert overlaps_df.select("n_words", overlap_word_count()).collect() == [
        (200_020, 20),
        (50_000, 50_000),
    ]


def test_handles_empty_tables_and_column_name_collisions(documents, benchmark_of):
    benchmark_df = benchmark_of([(1, "a"), (2, "b")])
    assert find_overlaps(documents([]), benchmark_df).count() == 0
    assert find_overlaps(documents(["a"]), benchmark_of([])).first()[2:] == (1, [], [])
    docs_df = documents(["a b c"]).withColumns(
        dict.fromkeys(["spans", "earlier", "fields"], F.lit(7))
    )
    overlaps_df = find_overlaps(docs_df, benchmark_df, block_bytes=1)
    assert overlaps_df.select(overlap_word_count(), "earlier", "fields").collect() == [
        (2, 7, 7)
    ]
