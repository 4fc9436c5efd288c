"""Vectorised word tokenisation for batches of texts.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased, so
tokenisation is independent of locale and Unicode version and works directly on UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadworthy.llm.arrays import sizes_to_offsets, splitmix64_mix, concat_ranges

SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else SPACE for b in range(256)
).lower()


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order. Text ``i`` starts at word index ``bounds[i]``."""

    values: pa.Array
    bounds: np.ndarray
    # Byte offsets into the joined texts: each word's start and end, and each text's start.
    extents: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> Words:
        """Split UTF-8 texts into words."""
        joined = b" ".join([b"", *texts, b""]).translate(_NORMALIZATION_TABLE)
        is_word_byte = np.frombuffer(joined, np.uint8) != SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        words_and_separators = split_at_offsets(joined, boundaries)
        text_offsets = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        return cls(
            values=words_and_separators.take(np.arange(0, len(boundaries), 2)),
            bounds=np.searchsorted(boundaries[::2], text_offsets),
            extents=boundaries.reshape(-1, 2),
            origins=text_offsets,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def start_byte(self, word_indices: np.ndarray) -> np.ndarray:
        """Return each word's start byte offset within its text."""
        return self.extents[word_indices, 0] - self.origins[self.text_of(word_indices)]

    def end_byte(self, word_indices: np.ndarray) -> np.ndarray:
        """Return each word's exclusive end byte offset within its text."""
        return self.extents[word_indices, 1] - self.origins[self.text_of(word_indices)]

    def spaced(self) -> list[bytes]:
        """Return each text's words joined by single spaces."""
        word_lists = pa.LargeListArray.from_arrays(self.bounds, self.values)
        return pc.binary_join(
            word_lists, pa.scalar(b" ", pa.large_binary())
        ).to_pylist()


def split_at_offsets(data: bytes, starts: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` from each start offset to the next, or to the end."""
    buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode an array, returning the distinct values and each element's index."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes of a large-binary array and the offsets of its values."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_words(
    words: pa.Array, n_buckets: int, prefix_lengths: Sequence[int | None] = (None,)
) -> np.ndarray:
    """Return a hash bucket per word and prefix length in bytes; None hashes the whole word.

    Each column has its own hash function, so a length may be given more than once.
    """
    data, offsets = flatten(words)
    starts, lengths = offsets[:-1], np.diff(offsets)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        splitmix64_mix((concat_ranges(1, lengths) * 256 + data).astype(np.uint64)),
        out=prefix_sums[1:],
    )
    columns = []
    for salt, prefix_length in enumerate(prefix_lengths):
        ends = starts + (
            lengths if prefix_length is None else np.minimum(lengths, prefix_length)
        )
        columns.append(
            splitmix64_mix(prefix_sums[ends] - prefix_sums[starts] + salt) % n_buckets
        )
    return np.stack(columns, axis=1).astype(np.int32)
