import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from roadworthy.llm.queries import TOKENIZER_FILE
from roadworthy.llm.token_counts import BYTE_PENALTY, count_tokens, read_pieces

PIECES = {
    " ": -2,
    "  ": -3,
    "a": -2,
    "b": -3,
    " a": -4,
    "ab": -5,
    "aba": -6,
    "bbbb": -1,
    "é": -2,
}


def best_segmentation(text):
    """Return the token count and log probability of the best segmentation.

    This reference implementation runs Viterbi on the full text, without pre-tokenization or a trie.
    """
    data = f" {text}".encode() if text else b""
    scores = {bytes([byte]): min(PIECES.values()) - BYTE_PENALTY for byte in range(256)}
    scores |= {piece.encode(): score for piece, score in PIECES.items()}
    best = [(0, 0)]
    for end in range(1, len(data) + 1):
        starts = [
            start for start in range(max(end - 4, 0), end) if data[start:end] in scores
        ]
        best.append(
            max((best[i][0] + scores[data[i:end]], best[i][1] - 1) for i in starts)
        )
    return -best[-1][1], best[-1][0]


@pytest.mark.parametrize("shard_bytes", [50, 1000, 2**20])
def test_counts_match_full_text_viterbi(documents, shard_bytes):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices("aabbb  é\n😀\x00", k=rng.randrange(40)))
        for _ in range(200)
    ]
    texts += [None, "", " ", "a ", " a", "ab" * 100_000, "ab aba " * 20_000] * 2
    actual = count_tokens(documents(texts), PIECES, shard_bytes=shard_bytes).collect()
    assert len(actual) == len(texts)
    for row in actual:
        assert (row.n_tokens, row.log_probability) == best_segmentation(row.text)
        assert row.n_pre_tokens == (
            len(re.findall(" +", f" {row.text}")) if row.text else 0
        )


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary")
def test_counts_match_huggingface_unigram_tokenizer(spark, fleet_dir):
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer = Tokenizer(Unigram([*pieces.items(), ("\n", -50.0)]))
    for row in count_tokens(
        spark.read.parquet(f"{fleet_dir}/documents.parquet"), pieces
    ).collect():
        assert row.n_tokens == len(tokenizer.encode(f" {row.text}"))


def test_empty_input_and_column_name_collisions(documents):
    assert count_tokens(documents([]), PIECES).count() == 0
    docs = documents(["aba", None]).withColumns(
        {"n_tokens": F.lit("?"), "fields": F.lit(7)}
    )
    assert count_tokens(docs, PIECES).select("n_tokens", "fields").collect() == [
        (2, 7),
        (0, 7),
    ]
