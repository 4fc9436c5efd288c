"""Token counting with a unigram model, without materialising the tokens.

Each task builds a trie of the distinct pre-tokens in a shard of documents. The best segmentation
of a prefix doesn't depend on what follows it, so its Viterbi score and token count are computed
once per trie node. A document's count is the sum of the counts at its pre-tokens' terminal nodes.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from roadworthy.llm.arrays import sizes_to_offsets
from roadworthy.llm.columns import with_kernel_columns
from roadworthy.llm.words import SPACE, distinct, flatten, split_at_offsets

SHARD_BYTES = 4 * 1024 * 1024
MAX_PIECES = 1_000_000
# Log-probability penalty of a byte-fallback token relative to the rarest piece, in nats.
BYTE_PENALTY = 10.0
# Scores are quantised to multiples of this so that sums and tie comparisons are exact.
SCORE_UNIT = 2.0**-20

TOKEN_COUNTS_SCHEMA = "n_pre_tokens long, n_tokens long, log_probability double"

_DEAD, _START = 0, 1
# With this many active pre-tokens or fewer, vectorisation costs more than it saves.
_SCALAR_FALLBACK_THRESHOLD = 16


@dataclass(frozen=True)
class UnigramModel:
    """Pieces and their log-probabilities, stored as an automaton with a state per piece prefix."""

    edges: np.ndarray
    targets: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(cls, pieces: Mapping[str, float]) -> UnigramModel:
        """Build the model, adding a low-probability fallback for each out-of-vocabulary byte."""
        if len(pieces) > MAX_PIECES:
            raise ValueError(
                f"a vocabulary may have {MAX_PIECES} pieces, not {len(pieces)}"
            )
        fallback_score = min(pieces.values(), default=0.0) - BYTE_PENALTY
        piece_scores = {bytes([byte]): fallback_score for byte in range(256)}
        piece_scores |= {piece.encode(): score for piece, score in pieces.items()}
        targets, scores = {}, [-math.inf, -math.inf]
        for piece, score in piece_scores.items():
            state = _START
            for byte in piece:
                state = targets.setdefault(state * 256 + byte, len(scores))
                if state == len(scores):
                    scores.append(-math.inf)
            scores[state] = round(score / SCORE_UNIT) * SCORE_UNIT
        edges = sorted(targets)
        return cls(
            np.array(edges),
            np.array([targets[edge] for edge in edges]),
            np.array(scores),
        )

    def steps(self) -> dict[int, tuple[int, float]]:
        """Return the transition table, mapping each edge to its target state and target score."""
        targets = zip(self.targets.tolist(), self.scores[self.targets].tolist())
        return dict(zip(self.edges.tolist(), targets))

    def advance(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Advance each row of states by that row's input byte."""
        is_active = states != _DEAD
        edge_keys = (states * 256 + next_bytes[:, None])[is_active]
        edge_indices = np.searchsorted(self.edges, edge_keys, "right") - 1
        next_states = np.full_like(states, _DEAD)
        next_states[is_active] = np.where(
            self.edges[edge_indices] == edge_keys, self.targets[edge_indices], _DEAD
        )
        return next_states


def read_pieces(model_file: str) -> dict[str, float]:
    """Read the non-special pieces of a SentencePiece model and their log-probabilities.

    Unigram models store log-probabilities directly. BPE models store integer merge ranks, so
    their pieces are assigned Zipf probabilities. Token counts then reflect the most likely
    segmentation, which is usually slightly shorter than the one produced by BPE merges.
    """
    model = SentencePieceProcessor(model_file=model_file)
    special_checks = model.is_control, model.is_unknown, model.is_byte, model.is_unused
    ids = [
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    ]
    scores = np.array([model.get_score(i) for i in ids])
    if np.array_equal(scores, scores.round()):
        zipf = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(zipf / zipf.sum())
    return {
        model.id_to_piece(i).replace("▁", " "): s for i, s in zip(ids, scores.tolist())
    }


def count_tokens(
    docs: DataFrame,
    pieces: Mapping[str, float],
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add ``n_pre_tokens`` and the best segmentation's ``n_tokens`` and ``log_probability``.

    As in SentencePiece, each text is prefixed with a space, and a pre-token is a run of spaces
    plus everything up to the next space. Out-of-vocabulary text falls back to one token per byte.
    Ties between equally likely segmentations go to the one with the fewest tokens.

    Null or empty text has 0 tokens. Texts and pre-tokens are never truncated, and duplicate rows
    are counted independently. ``shard_bytes`` sets the text size per trie and doesn't affect the
    result. Empty input returns no rows. Existing output columns are replaced; others are kept.
    """
    return with_kernel_columns(
        docs,
        text,
        TOKEN_COUNTS_SCHEMA,
        partial(_count_shard_tokens, UnigramModel.of(pieces)),
        shard_bytes,
    )


def _count_shard_tokens(model: UnigramModel, texts: list[bytes]) -> tuple:
    texts = [b" " + text if text else text for text in texts]
    joined = b"".join(texts)
    text_offsets = sizes_to_offsets([len(text) for text in texts])
    is_space = np.frombuffer(joined, np.uint8) == SPACE
    can_start = np.append(True, ~is_space)
    can_start[text_offsets] = True
    starts = np.flatnonzero(is_space & can_start[:-1])

    pre_tokens, pre_token_ids = distinct(split_at_offsets(joined, starts))
    counts, scores = _segment_pre_tokens(model, pre_tokens)
    n_pre_tokens = np.diff(np.searchsorted(starts, text_offsets))
    sum_per_text = partial(
        np.bincount,
        np.repeat(np.arange(len(texts)), n_pre_tokens),
        minlength=len(texts),
    )
    return (
        n_pre_tokens,
        sum_per_text(counts[pre_token_ids]).astype(np.int64),
        sum_per_text(scores[pre_token_ids]),
    )


def _segment_pre_tokens(
    model: UnigramModel, pre_tokens: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pre-token's token count and score, building the trie one level at a time.

    Each node in a level has a row of partial matches: column ``k`` is the piece that started ``k``
    bytes earlier, with its automaton state and the best score and token count at that ancestor.
    """
    data, offsets = flatten(pre_tokens)
    final_counts = np.zeros(len(pre_tokens), np.int64)
    final_scores = np.zeros(len(pre_tokens))
    active_ids = np.arange(len(pre_tokens))
    cursors = offsets[:-1]
    nodes = np.zeros(len(active_ids), np.int64)
    states = np.array([[_START]])
    scores = np.zeros((1, 1))
    counts = np.zeros((1, 1), np.int32)
    while len(active_ids) > _SCALAR_FALLBACK_THRESHOLD:
        edges, nodes = np.unique(nodes * 256 + data[cursors], return_inverse=True)
        parents = edges >> 8
        states = model.advance(states[parents], edges & 255)
        width = np.flatnonzero(states.any(axis=0))[-1] + 1
        states = states[:, :width]
        scores = scores[parents, :width]
        counts = counts[parents, :width]

        candidate_scores = scores + model.scores[states]
        best_scores = candidate_scores.max(axis=1, keepdims=True)
        best_counts = (
            np.where(candidate_scores == best_scores, counts, len(data)).min(
                axis=1, keepdims=True
            )
            + 1
        )
        states = np.concatenate([np.full(best_scores.shape, _START), states], axis=1)
        scores = np.concatenate([best_scores, scores], axis=1)
        counts = np.concatenate([best_counts, counts], axis=1)

        final_counts[active_ids], final_scores[active_ids] = (
            best_counts[nodes, 0],
            best_scores[nodes, 0],
        )
        has_next = cursors + 1 < offsets[active_ids + 1]
        active_ids = active_ids[has_next]
        nodes = nodes[has_next]
        cursors = cursors[has_next] + 1

    transitions = model.steps()
    for pre_token_id, node, cursor in zip(active_ids, nodes, cursors):
        partial_matches = zip(
            states[node].tolist(), scores[node].tolist(), counts[node].tolist()
        )
        suffix = data[cursor : offsets[pre_token_id + 1]].tobytes()
        final_scores[pre_token_id], final_counts[pre_token_id] = _segment_suffix(
            transitions, list(partial_matches), suffix
        )
    return final_counts, final_scores


def _segment_suffix(
    transitions: dict, partial_matches: list[tuple], suffix: bytes
) -> tuple[float, int]:
    """Segment the rest of one pre-token byte by byte and return its final score and token count."""
    for byte in suffix:
        next_matches, best = [], (math.inf, 0)
        for state, score, count in partial_matches:
            if transition := transitions.get(state * 256 + byte):
                next_matches.append((transition[0], score, count))
                best = min(best, (-score - transition[1], count + 1))
        partial_matches = [(_START, -best[0], best[1]), *next_matches]
    return partial_matches[0][1:]
