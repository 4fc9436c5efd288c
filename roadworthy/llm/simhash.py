"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002).

Texts are read once. Fingerprints are deduplicated before comparison, so a group of exact
duplicates costs the same as one document, regardless of its size.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roadworthy.llm.arrays import iter_blocks
from roadworthy.llm.columns import unique_column_name, with_kernel_columns
from roadworthy.llm.groups import with_component_id, with_connected_components
from roadworthy.llm.hamming import FINGERPRINT_BITS, find_hamming_links
from roadworthy.toolkit.joins import broadcast_if_it_fits
from roadworthy.toolkit.scratch import ScratchDir, checkpoint, scratch_space

SEED = 42


def compute_fingerprint(text: bytes, shingle_size: int = 4) -> int:
    """Return the SimHash as a signed long: the bitwise majority of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts.
    A text under ``shingle_size`` words forms a single shingle, and one with no words returns zero.
    """
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_size, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for block in iter_blocks(hashes, 1 << 15):
        bit_counts += (
            np.unpackbits(block.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(0, np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = 4,
    max_distance: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. Each connected
    component is identified by its smallest document id. Other columns are ignored.

    Null, empty and blank texts have fingerprint zero and are linked as usual. Tied bits are 0.
    Texts are never truncated and duplicate rows are preserved. Rows with a null id are still
    linked; ``component_id`` is null only if no member has an id. Empty input returns no rows.
    """
    texts_df = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    with scratch_space(docs.sparkSession) as scratch:
        components = with_component_id(
            _assign_fingerprint_groups(texts_df, shingle_size, max_distance, scratch),
            scratch,
        )
        fingerprint_hex = F.lower(F.lpad(F.hex("node"), 16, "0"))
        return checkpoint(
            components.select(
                F.col("id").alias(doc_id),
                fingerprint_hex.alias("fingerprint"),
                "component_id",
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 4,
    max_distance: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept, with nulls last and ties broken by a hash of the text.
    If both are equal, the choice is arbitrary. Empty input returns no rows.
    """
    key_col = unique_column_name(docs, "row_key")
    keyed = docs.withColumn(key_col, F.concat_ws(":", F.col(doc_id), F.xxhash64(text)))
    texts_df = keyed.select(
        key_col, F.col(doc_id).alias("id"), F.col(text).alias("text")
    )
    with scratch_space(docs.sparkSession) as scratch:
        grouped = _assign_fingerprint_groups(
            texts_df, shingle_size, max_distance, scratch
        )
        members = scratch.stage(grouped.groupBy("group", "id", key_col).count())
        first_member = F.min(F.struct(F.isnull("id"), "id", key_col, "count")).alias(
            "first"
        )
        canonical = scratch.stage(
            members.groupBy("group").agg(first_member).select("first.*")
        )
        keys_to_deduplicate = checkpoint(
            canonical.where(F.col("count") > 1).select(key_col)
        )
        unique_canonical = canonical.where(F.col("count") == 1)
        excluded_keys = checkpoint(
            members.join(unique_canonical, key_col, "left_anti").select(key_col)
        )

    result = keyed.join(broadcast_if_it_fits(excluded_keys), key_col, "left_anti")
    if not keys_to_deduplicate.isEmpty():
        deduplicated = keyed.join(
            broadcast_if_it_fits(keys_to_deduplicate), key_col, "left_semi"
        ).dropDuplicates([key_col])
        result = result.union(deduplicated)
    return result.drop(key_col)


def _assign_fingerprint_groups(
    df: DataFrame, shingle_size: int, max_distance: int, scratch: ScratchDir
) -> DataFrame:
    """Replace ``text`` with its fingerprint (``node``) and connected component (``group``)."""

    def fingerprint_batch(texts: list[bytes]) -> list[list[int]]:
        return [[compute_fingerprint(text, shingle_size) for text in texts]]

    members = scratch.stage(
        with_kernel_columns(df, "text", "node long", fingerprint_batch).drop("text")
    )
    nodes = scratch.stage(members.select("node").distinct())
    return with_connected_components(members, find_hamming_links(nodes, max_distance))
