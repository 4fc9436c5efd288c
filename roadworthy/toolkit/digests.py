"""Duplicate key detection that shuffles four bytes per key, regardless of key length.

Hash digests are partitioned into ranges, and the number of ranges scales with the key count. As a
result, neither the memory needed per range nor the hash collision rate grows with table size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGE_WIDTH = 2**32
OFFSET_TYPE = "<u4"
# At this many keys per range, about one key in 8,600 has a hash collision.
KEYS_PER_RANGE = 500_000
# Number of digests a task buffers before packing them.
KEYS_PER_BLOCK = 1_000_000


def hash_keys(keys: DataFrame) -> Column:
    """Hash the key columns, including nulls, into a hash space sized for the key count."""
    num_ranges = keys.count() // KEYS_PER_RANGE + 1
    return F.pmod(F.xxhash64(*keys.columns), F.lit(num_ranges * RANGE_WIDTH))


def packed(digests: DataFrame) -> DataFrame:
    """Pack digests into one row per block and range: the starting ``_digest`` and ``_offsets``.

    Each block keeps at most two copies of a digest, which bounds the output for hot keys.
    """

    def pack_block(block: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(block), return_counts=True)
        range_ids, offsets = np.divmod(
            np.repeat(values, np.minimum(counts, 2)), RANGE_WIDTH
        )
        range_ids, start_indices = np.unique(range_ids, return_index=True)
        buffers = [
            chunk.tobytes()
            for chunk in np.split(offsets.astype(OFFSET_TYPE), start_indices[1:])
        ]
        return pa.RecordBatch.from_pydict(
            {"_digest": range_ids * RANGE_WIDTH, "_offsets": buffers}
        )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, num_rows = [], 0
        for batch in batches:
            block.append(batch.column(0).to_numpy())
            num_rows += batch.num_rows
            if num_rows >= KEYS_PER_BLOCK:
                yield pack_block(block)
                block, num_rows = [], 0
        if num_rows:
            yield pack_block(block)

    return digests.mapInArrow(pack_blocks, "_digest long, _offsets binary")


def repeated_digests(digests: DataFrame) -> DataFrame:
    """Return the duplicate values in a DataFrame with a single ``_digest`` column."""

    def find_duplicates(group: pa.Table) -> pa.Table:
        offsets = np.frombuffer(b"".join(group["_offsets"].to_pylist()), OFFSET_TYPE)
        offsets, counts = np.unique(offsets, return_counts=True)
        range_start = group["_digest"][0].as_py()
        return pa.table({"_digest": range_start + offsets[counts > 1].astype(np.int64)})

    return (
        packed(digests).groupBy("_digest").applyInArrow(find_duplicates, "_digest long")
    )
