"""Bloom filter cascade for exact membership tests over a known key universe (Larisch et al., 2017).

The first level stores the member keys, the second stores the first level's false positives, the
third stores the members that pass the second, and so on until a level has no false positives.
Spark computes each level's keys and bits; only the final bit arrays are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from roadworthy.llm.arrays import sizes_to_offsets, splitmix64_mix
from roadworthy.llm.words import distinct
from roadworthy.toolkit.scratch import scratch_space

# These settings give a false positive rate of about 1 in 2,000 per level.
BITS_PER_KEY = 16
NUM_HASHES = 8
MAX_BYTES = 64 * 1024 * 1024


class CascadeTooLargeError(Exception):
    """Raised when the cascade would be too large to send to every executor."""


@dataclass(frozen=True)
class BloomFilter:
    """Bloom filter for one cascade level. Each level uses its own hash seed."""

    seed: int
    words: np.ndarray

    def passes(self, keys: pa.Array) -> np.ndarray:
        """Return a boolean mask of the keys that the filter might contain."""
        keys, inverse_indices = distinct(keys)
        bits = _bit_positions(keys, self.seed, len(self.words))
        return ((self.words[bits >> 6] >> (bits & 63)) & 1).all(axis=1)[inverse_indices]


@dataclass(frozen=True)
class BloomCascade:
    """Membership filter that is exact within its key universe. Other keys may be misclassified."""

    levels: tuple[BloomFilter, ...]

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return a membership mask. A key is a member if it passes an odd number of levels."""
        is_member = np.zeros(len(keys), bool)
        active_indices = np.arange(len(keys))
        for level in self.levels:
            active_indices = active_indices[level.passes(keys.take(active_indices))]
            is_member[active_indices] ^= True
        return is_member

    def listed_among(self, keys: Column) -> Column:
        """Filter an array column to its member keys. Arrays and their elements must be non-null."""

        def filter_members(arrays: pa.Array) -> pa.Array:
            flat_keys = arrays.flatten()
            mask = self.contains(flat_keys)
            offsets = sizes_to_offsets(mask)[
                sizes_to_offsets(arrays.value_lengths().to_numpy())
            ]
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32), flat_keys.filter(mask)
            )

        # Mark the UDF nondeterministic so Spark does not inline it into every dependent expression.
        return F.arrow_udf(filter_members, "array<string>").asNondeterministic()(keys)


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int = MAX_BYTES
) -> BloomCascade:
    """Build a cascade for ``members``. Both inputs have one string column; duplicates are allowed.

    The universe is scanned once, and only the keys that pass the first level are shuffled.
    Raises ``CascadeTooLargeError`` before collecting a level that would bring the total size above
    ``max_bytes``.
    """
    levels: list[BloomFilter] = []
    with scratch_space(members.sparkSession) as scratch:
        included_keys = scratch.stage(members.toDF("key").dropna().distinct())
        excluded_keys = universe.toDF("key").dropna()
        while key_count := included_keys.count():
            size = key_count * BITS_PER_KEY // 64 + 1
            if 8 * size + sum(level.words.nbytes for level in levels) > max_bytes:
                raise CascadeTooLargeError(
                    f"level {len(levels) + 1} has {key_count} keys"
                )
            levels.append(_build_bloom_filter(included_keys, len(levels), size))
            false_positives = _apply_bloom_filter(excluded_keys, levels[-1]).distinct()
            if len(levels) == 1:
                false_positives = false_positives.subtract(included_keys)
            included_keys, excluded_keys = scratch.stage(false_positives), included_keys
    return BloomCascade(tuple(levels))


def _bit_positions(keys: pa.Array, seed: int, size: int) -> np.ndarray:
    """Compute each key's bit positions in a filter of ``size`` 64-bit words."""
    values = keys.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    digests = np.frombuffer(
        b"".join([xxh3_128_digest(key, seed) for key in values]), "<u8"
    )
    hashes = digests[::2, None] + digests[1::2, None] * np.arange(
        NUM_HASHES, dtype=np.uint64
    )
    return (splitmix64_mix(hashes) % (64 * size)).astype(np.int64)


def _build_bloom_filter(keys: DataFrame, seed: int, size: int) -> BloomFilter:
    def compute_bitmasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = _bit_positions(batch["key"], seed, size).ravel()
            yield pa.record_batch({"word": bits >> 6, "bits": 1 << (bits & 63)})

    bitmasks = keys.mapInArrow(compute_bitmasks, "word long, bits long")
    nonzero_words = (
        bitmasks.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    words = np.zeros(size, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return BloomFilter(seed, words)


def _apply_bloom_filter(keys: DataFrame, level: BloomFilter) -> DataFrame:
    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch.filter(level.passes(batch["key"])) for batch in batches)

    return keys.mapInArrow(filter_batches, "key string")
