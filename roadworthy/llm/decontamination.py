"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards and builds an FM-index per shard. Benchmark phrases are
sent to the tasks, so the corpus is never shuffled and common passages do not cause key skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadworthy.llm.arrays import run_start_mask, concat_ranges
from roadworthy.llm.columns import unique_column_name, utf8_bytes, with_kernel_columns
from roadworthy.llm.fm_index import FmIndex
from roadworthy.llm.words import Words, distinct
from roadworthy.toolkit.scratch import checkpoint

SHARD_BYTES = 3 * 1024 * 1024
BENCHMARK_BLOCK_BYTES = 8 * 1024 * 1024

OVERLAP_SCHEMA = """
    n_words long,
    spans array<struct<start_word: long, end_word: long, start_byte: int, end_byte: int>>,
    item_ids array<string>
"""

# FM-index symbols: document boundary, out-of-vocabulary word, and the shard's first word ID.
_BOUNDARY, _ABSENT, _FIRST_WORD = 1, 2, 3


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, the contaminated ``spans`` and the matching benchmark ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text`` columns. An item's phrases are its word n-grams of
    length ``window``, or the whole item if it is shorter. Overlapping or adjacent matches are
    merged into one span with zero-based, end-exclusive word and UTF-8 byte offsets. Item IDs are
    returned as sorted, distinct strings. At most ``block_bytes`` of items, or a single oversized
    item, are sent to the executors at once; a larger benchmark takes one pass per block and
    produces the same result.

    Null or empty documents have no words or spans, and null or empty items match nothing. An item
    with a null ID produces spans but is omitted from ``item_ids``. Duplicate documents are checked
    independently, and items that share an ID are reported once. A text longer than ``shard_bytes``
    gets its own shard. An empty benchmark produces no spans, and an empty corpus produces no rows.
    Existing columns with the same name as an output column are replaced; all others are preserved.
    """
    previous_col = unique_column_name(docs, "earlier")
    overlaps = None
    for items in _iter_benchmark_blocks(benchmark, block_bytes):
        search = partial(_search_shard, _Phrases.of(items, window))
        if overlaps is None:
            overlaps = with_kernel_columns(
                docs, text, OVERLAP_SCHEMA, search, shard_bytes
            )
            continue
        checkpointed = checkpoint(overlaps).withColumn(
            previous_col, F.struct("spans", "item_ids")
        )
        merged_columns = {
            "spans": _merge_spans(F.concat(f"{previous_col}.spans", "spans")),
            "item_ids": F.sort_array(
                F.array_union(f"{previous_col}.item_ids", "item_ids")
            ),
        }
        overlaps = with_kernel_columns(
            checkpointed, text, OVERLAP_SCHEMA, search, shard_bytes
        )
        overlaps = overlaps.withColumns(merged_columns).drop(previous_col)
    return overlaps


def overlap_word_count() -> Column:
    """Count the words covered by a document's ``spans``."""
    return F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.start_word,
    )


def is_contaminated(inverse_threshold: int = 20) -> Column:
    """Check whether ``spans`` is non-empty and covers at least ``1 / inverse_threshold`` of words."""
    return (F.size("spans") > 0) & (
        inverse_threshold * overlap_word_count() >= F.col("n_words")
    )


def remove_spans(text: str = "text") -> Column:
    """Return the text with its ``spans`` removed, preserving nulls."""
    raw = F.col(text).cast("binary")
    starts = F.array_prepend("spans.end_byte", 0)
    ends = F.array_append("spans.start_byte", F.length(raw))
    segments = F.zip_with(
        starts, ends, lambda a, b: F.substring(raw, a + 1, b - a).cast("string")
    )
    return F.when(raw.isNotNull(), F.array_join(segments, ""))


@dataclass(frozen=True)
class _Phrases:
    """Benchmark n-grams, stored as ranges of ``words``, which holds indices into ``vocabulary``."""

    vocabulary: pa.Array
    words: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]

    @classmethod
    def of(cls, items: list[tuple[str | None, bytes]], window: int) -> _Phrases:
        words = Words.of([text for _, text in items])
        lengths = np.minimum(words.counts, window)
        phrase_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        return cls(
            *distinct(words.values),
            ends=concat_ranges(words.bounds[:-1] + lengths, phrase_counts),
            lengths=np.repeat(lengths, phrase_counts),
            items=np.repeat(np.arange(len(items)), phrase_counts),
            item_ids=[item_id for item_id, _ in items],
        )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple]]:
    """Yield benchmark items in size-limited blocks, or one empty block if there are no items."""
    block, size = [], 0
    items = benchmark.select(F.col("item_id").cast("string"), utf8_bytes("text"))
    for item_id, text in items.toLocalIterator():
        item_bytes = len(item_id or "") + len(text) + 1
        if block and size + item_bytes > block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, bytes(text)))
        size += item_bytes
    yield block


def _search_shard(phrases: _Phrases, texts: list[bytes]) -> tuple:
    words = Words.of(texts)
    vocabulary, word_ids = distinct(words.values)
    symbols = np.insert(word_ids + _FIRST_WORD, words.bounds[1:], _BOUNDARY)
    index = FmIndex(symbols, len(vocabulary) + _FIRST_WORD)

    symbol_map = pc.add(
        pc.index_in(phrases.vocabulary, vocabulary), _FIRST_WORD
    ).fill_null(_ABSENT)
    low, high = index.search(
        symbol_map.to_numpy()[phrases.words], phrases.ends, phrases.lengths
    )
    has_match = low < high
    # Identical phrases map to the same index rows. Deduplicate so each is located only once.
    matches, phrase_to_match = np.unique(
        np.stack([low, high - low, phrases.lengths], axis=1)[has_match],
        axis=0,
        return_inverse=True,
    )
    first_rows, counts, lengths = matches.T
    match_indices = np.repeat(np.arange(len(matches)), counts)
    positions = index.locate(concat_ranges(first_rows, counts))
    doc_indices = np.searchsorted(np.flatnonzero(symbols == _BOUNDARY), positions)
    starts = positions - doc_indices

    item_ids_by_match = [set() for _ in matches]
    for match_index, item_index in zip(
        phrase_to_match.ravel(), phrases.items[has_match]
    ):
        item_ids_by_match[match_index].add(phrases.item_ids[item_index])
    item_ids_by_doc = [set() for _ in texts]
    for doc_index, match_index in set(
        zip(doc_indices.tolist(), match_indices.tolist())
    ):
        item_ids_by_doc[doc_index] |= item_ids_by_match[match_index]
    spans = _build_spans(words, doc_indices, starts, starts + lengths[match_indices])
    return words.counts, spans, [sorted(ids - {None}) for ids in item_ids_by_doc]


def _build_spans(
    words: Words, doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[list]:
    """Merge matches, given as shard-level word ranges, into per-document spans."""
    order = np.argsort(starts)
    doc_indices = doc_indices[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = run_start_mask(doc_indices) | (starts > np.roll(max_ends, 1))
    doc_indices = doc_indices[is_start]
    starts = starts[is_start]
    ends = max_ends[np.roll(is_start, -1)]
    offsets = words.bounds[doc_indices]
    fields = (
        starts - offsets,
        ends - offsets,
        words.start_byte(starts),
        words.end_byte(ends - 1),
    )
    spans = [[] for _ in words.counts]
    for doc_index, span in zip(doc_indices, zip(*fields)):
        spans[doc_index].append(span)
    return spans


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans from different benchmark blocks."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        merged_span = last.withField("end_word", span.end_word).withField(
            "end_byte", span.end_byte
        )
        updated_spans = F.array_append(F.slice(acc, 1, F.size(acc) - 1), merged_span)
        return (
            F.when(span.end_word <= last.end_word, acc)
            .when(span.start_word <= last.end_word, updated_spans)
            .otherwise(F.array_append(acc, span))
        )

    return F.aggregate(F.sort_array(spans), F.slice(spans, 1, 0), merge_span)
