"""Link 64-bit fingerprints by Hamming distance using meet-in-the-middle ball hashing.

Two fingerprints are within a given distance if and only if some variant is within half that
distance of both. Each fingerprint therefore emits its whole half-radius Hamming ball, and equal
variants are grouped together.

A ball of radius 2 has 2,081 variants, too many to shuffle individually. The partition key is the
*cell*, which is the variant XOR-folded to a few bits. Folding is linear, so the flip masks that
share a cell are the same for all fingerprints. Each such *bundle* of variants is shuffled as one
row, holding the fingerprint and bundle id, and unpacked after the shuffle. Every bit affects the
cell, which reduces skew by spreading similar fingerprints over many cells.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadworthy.functions.shapes import array_literal
from roadworthy.llm.arrays import sizes_to_offsets, run_start_mask, concat_ranges
from roadworthy.llm.groups import to_star_edges

FINGERPRINT_BITS = 64
VARIANTS_PER_CELL = 1_000_000
# Fingerprint rows are small but expand into many bundles, so repartition before exploding them.
BUNDLES_PER_TASK = 2_000_000


@dataclass(frozen=True)
class _HammingBall:
    """All flip masks of up to ``radius`` bits, bundled by their XOR cell offset in ``moves``."""

    moves: list[int]
    bounds: np.ndarray
    flips: np.ndarray

    @classmethod
    def of(cls, radius: int, cell_bits: int) -> _HammingBall:
        bundles = defaultdict(list)
        for num_flips in range(radius + 1):
            for bits in combinations(range(FINGERPRINT_BITS), num_flips):
                cell_offset = reduce(xor, (1 << bit % cell_bits for bit in bits), 0)
                bundles[cell_offset].append(sum(1 << bit for bit in bits))
        flip_masks = np.array(list(chain.from_iterable(bundles.values())), np.uint64)
        return cls(
            list(bundles),
            sizes_to_offsets([len(bundle) for bundle in bundles.values()]),
            flip_masks,
        )

    def unpack(self, fingerprints: np.ndarray, bundle_ids: np.ndarray) -> tuple:
        """Return all variants in the given bundles and the source fingerprint of each."""
        sizes = np.diff(self.bounds)[bundle_ids]
        sources = np.repeat(fingerprints, sizes)
        return (
            sources ^ self.flips[concat_ranges(self.bounds[bundle_ids], sizes)],
            sources,
        )


def find_hamming_links(
    fingerprints_df: DataFrame,
    max_distance: int,
    variants_per_cell: int = VARIANTS_PER_CELL,
) -> DataFrame:
    """Return links that directly or transitively connect fingerprints within ``max_distance`` bits.

    ``fingerprints_df`` has one column of distinct longs and is read twice. Every link is verified.
    ``variants_per_cell`` sets the target cell size and does not affect connectivity.
    """
    radius = math.ceil(max_distance / 2)
    num_fingerprints = fingerprints_df.count()
    num_variants = num_fingerprints * sum(
        math.comb(FINGERPRINT_BITS, num_flips) for num_flips in range(radius + 1)
    )
    cell_bits = max(1, (num_variants // variants_per_cell).bit_length())
    ball = _HammingBall.of(radius, cell_bits)
    num_partitions = int(
        fingerprints_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_tasks = min(
        num_fingerprints * len(ball.moves) // BUNDLES_PER_TASK + 1, num_partitions
    )

    def find_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cell in _group_batches_by_cell(batches):
            fingerprints = cell["fingerprint"].to_numpy().view(np.uint64)
            pairs = _find_collision_pairs(
                *ball.unpack(fingerprints, cell["bundle"].to_numpy())
            )
            is_match = np.bitwise_count(pairs[0] ^ pairs[1]) <= max_distance
            nodes, hubs = to_star_edges(*pairs[:, is_match].view(np.int64))
            if len(nodes):
                yield pa.record_batch({"node": nodes, "hub": hubs}).filter(
                    nodes != hubs
                )

    cell_offsets = F.posexplode(array_literal(ball.moves, "bigint")).alias(
        "bundle", "move"
    )
    return (
        fingerprints_df.toDF("fingerprint")
        .repartition(num_tasks, "fingerprint")
        .withColumn("home", _xor_fold(F.col("fingerprint"), cell_bits))
        .select("*", cell_offsets)
        .select(
            F.col("home").bitwiseXOR(F.col("move")).alias("cell"),
            "fingerprint",
            "bundle",
        )
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(find_partition_links, "node long, hub long")
    )


def _xor_fold(value: Column, num_bits: int) -> Column:
    parts = [
        F.shiftrightunsigned(value, shift)
        for shift in range(0, FINGERPRINT_BITS, num_bits)
    ]
    return reduce(lambda acc, x: acc.bitwiseXOR(x), parts).bitwiseAND(
        (1 << num_bits) - 1
    )


def _group_batches_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per cell from batches that are sorted by cell."""
    buffer, current_cell = [], None
    for batch in batches:
        cells = batch["cell"].to_numpy()
        starts = np.flatnonzero(run_start_mask(cells))
        for start, end in zip(starts, [*starts[1:], len(cells)]):
            if buffer and cells[start] != current_cell:
                yield pa.Table.from_batches(buffer)
                buffer = []
            buffer.append(batch[start:end])
            current_cell = cells[start]
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_collision_pairs(variants: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Pair each fingerprint that shares a variant with the fingerprint nearest to that variant.

    If two fingerprints are within the distance threshold via a variant, both are also within it
    of the nearest one. These pairs therefore give the same connectivity as comparing all pairs.
    """
    # Nearly all variants are unique. Filter them out cheaply with a sort and a low-bit lookup table.
    sorted_variants = np.sort(variants)
    has_collision = np.zeros(1 << 16, bool)
    has_collision[
        sorted_variants[~run_start_mask(sorted_variants)].astype(np.uint16)
    ] = True
    candidate_indices = np.flatnonzero(has_collision[variants.astype(np.uint16)])
    variants = variants[candidate_indices]
    fingerprints = fingerprints[candidate_indices]

    sort_order = np.lexsort(
        [fingerprints, np.bitwise_count(variants ^ fingerprints), variants]
    )
    is_run_start = run_start_mask(variants[sort_order])
    fingerprints = fingerprints[sort_order]
    nearest = fingerprints[is_run_start][np.cumsum(is_run_start) - 1]
    return np.stack([fingerprints[~is_run_start], nearest[~is_run_start]])
