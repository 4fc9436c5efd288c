"""Skew-resistant joins and size-checked broadcasts.

Fleet data is skewed: recorders replay one self-test keyframe, most drives use the factory
calibration and the test track is one very large scene. The operators pre-aggregate facts before
joining wherever possible. ``lookup_join`` is for the joins that need every row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadworthy.functions.numbers import total
from roadworthy.toolkit.digests import hash_keys, repeated_digests
from roadworthy.toolkit.scratch import checkpoint

MAX_BROADCAST_BYTES = 256 * 1024 * 1024
MAX_BROADCAST_HEAP_SHARE = 1 / 32
# Per-row overhead of a broadcast hash table.
BROADCAST_BYTES_PER_ROW = 64
BLOOM_BITS_PER_KEY = 3
BLOOM_WORDS_PER_ROW = 16
# Target ratio of the keys' broadcast size to the Bloom filter size, subject to the broadcast limit.
BLOOM_COMPRESSION_RATIO = 16
# At this ratio, the false positive rate is about 10%.
MAX_BLOOM_COMPRESSION_RATIO = 64
# Size budget for the bucket of key digests that each fact row is compared against.
BYTES_PER_HASH_BUCKET = 8_192

ROWS_PER_SLICE = 250_000
ESTIMATE_FRACTION = 0.001
MAX_SALTED_KEYS = 1_000

# A DataFrame's file list is fixed when it is created, so its measured size can be cached.
_measured_bytes: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def estimate_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a Spark job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_small(rows: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast threshold."""
    return estimate_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def get_broadcast_limit(spark: SparkSession) -> float:
    """Return the byte limit for a measured broadcast, or -1 if the session disables broadcasts."""
    if spark._jconf.autoBroadcastJoinThreshold() < 0:
        return -1
    spark_context = spark._jsc.sc()
    heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    if not spark_context.isLocal():
        heap_bytes = min(heap_bytes, spark_context.executorMemory() * 1024 * 1024)
    return min(MAX_BROADCAST_BYTES, heap_bytes * MAX_BROADCAST_HEAP_SHARE)


def get_key_filter_limit(spark: SparkSession) -> float:
    """Return the maximum ``broadcast_bytes`` of keys for which a ``KeyFilter`` stays selective."""
    return get_broadcast_limit(spark) * MAX_BLOOM_COMPRESSION_RATIO


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a flat DataFrame passes ``is_small`` or measures within the broadcast limit.

    A broadcast of that size is worthwhile when it avoids shuffling a fact table.
    """
    if is_small(rows):
        return True
    limit = get_broadcast_limit(rows.sparkSession)
    return limit >= 0 and broadcast_bytes(rows) <= limit


def broadcast_bytes(rows: DataFrame) -> int:
    """Measure the broadcast size of a flat DataFrame in bytes."""
    if rows not in _measured_bytes:
        _measured_bytes[rows] = rows.agg(total(_row_bytes(rows.columns))).first()[0]
    return _measured_bytes[rows]


def _row_bytes(columns: Sequence[str]) -> Column:
    return F.octet_length(F.concat_ws("", *columns)) + BROADCAST_BYTES_PER_ROW


def broadcast_if_it_fits(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint if the keys fit; otherwise leave them to a shuffle join."""
    return F.broadcast(keys) if fits_broadcast(keys) else keys


@dataclass(frozen=True)
class KeyFilter:
    """Splits rows into possible matches and non-matches for a set of keys, without a shuffle.

    Rows with equal keys always get the same result. Without a ``mesh``, every row may match.

    Attributes:
        mesh: The keys, digests or Bloom filter to broadcast.
        on: The columns or condition for joining rows to ``mesh``.
    """

    mesh: DataFrame | None = None
    on: Column | list[str] | None = None

    @classmethod
    def of(cls, keys: DataFrame, schema: StructType | None = None) -> KeyFilter:
        """Build an exact filter if the keys can be broadcast, or a Bloom filter otherwise."""
        return (
            cls(keys, keys.columns)
            if fits_broadcast(keys)
            else cls.hashed(keys, schema)
        )

    @classmethod
    def hashed(cls, keys: DataFrame, schema: StructType | None = None) -> KeyFilter:
        """Build a Bloom filter of the keys, including nulls, for rows with the given ``schema``.

        The filter always fits the broadcast limit. It stays selective for about 30 times as many
        keys as could be broadcast directly; beyond that, the false positive rate rises.
        """
        schema = schema or keys.schema
        digest = F.xxhash64(
            *(F.col(key).try_cast(schema[key].dataType) for key in keys.columns)
        )
        return cls._bloom(keys, digest, digest)

    @classmethod
    def of_repeats(cls, keys: DataFrame, pack: bool = False) -> KeyFilter:
        """Build a filter of the duplicate keys, for rows with the same key types.

        Only digests are shuffled, regardless of key length. Colliding keys also pass ``likely``.
        With ``pack``, Python workers first pack the digests into four bytes each.
        """
        digest = hash_keys(keys)
        stored_digest = F.col("_digest")
        find_duplicates = repeated_digests if pack else repeated
        digests = checkpoint(find_duplicates(keys.select(digest.alias("_digest"))))
        if fits_broadcast(digests):
            return cls(digests, digest == stored_digest)
        return cls._bloom(
            digests, F.xxhash64(stored_digest), F.xxhash64(digest), distinct=True
        )

    @classmethod
    def _bloom(
        cls,
        keys: DataFrame,
        build_digest: Column,
        probe_digest: Column,
        distinct: bool = False,
    ) -> KeyFilter:
        """Build a Bloom filter from 64-bit digest expressions for the build and probe sides.

        Keys known to be ``distinct`` are evenly distributed, so they are repartitioned by block
        before aggregation. This avoids shuffling a nearly empty partial filter per partition.
        """
        limit = get_broadcast_limit(keys.sparkSession)
        row_bytes = BROADCAST_BYTES_PER_ROW + _array_bytes(BLOOM_WORDS_PER_ROW)
        if limit < row_bytes:
            return cls()
        num_blocks = max(
            int(
                min(limit, broadcast_bytes(keys) / BLOOM_COMPRESSION_RATIO) // row_bytes
            ),
            1,
        )

        block, word, mask = _bloom_position(build_digest, num_blocks)
        word_masks = (
            F.when(F.col("_word") == n, F.col("_bits"))
            for n in range(BLOOM_WORDS_PER_ROW)
        )
        keys_with_block = keys.withColumn("_line", block)
        bloom_filter = (
            (keys_with_block.repartition("_line") if distinct else keys_with_block)
            .select("_line", word.alias("_word"), mask.alias("_bits"))
            .groupBy("_line")
            .agg(
                F.array(
                    *(F.bit_or(word_mask.otherwise(0)) for word_mask in word_masks)
                ).alias("_bits")
            )
        )
        block, word, mask = _bloom_position(probe_digest, num_blocks)
        might_contain = (block == F.col("_line")) & (
            F.col("_bits")[word].bitwiseAND(mask) == mask
        )
        return cls(checkpoint(bloom_filter), might_contain)

    def likely(self, rows: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus false positives if the filter is not exact."""
        if self.mesh is None:
            return rows
        return rows.join(F.broadcast(self.mesh), self.on, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows that cannot match: the complement of ``likely``."""
        if self.mesh is None:
            return rows.where(F.lit(False))
        return rows.join(F.broadcast(self.mesh), self.on, "left_anti")

    def distinct(self, keys: DataFrame) -> DataFrame:
        """Deduplicate by shuffling only the ``likely`` keys, which must include all duplicates."""
        return self.others(keys).union(self.likely(keys).distinct())


def _bloom_position(digest: Column, num_blocks: int) -> tuple[Column, Column, Column]:
    """Return the Bloom filter block index, word index and bit mask for a digest."""
    offsets = (
        F.shiftright(digest, 6 * n).bitwiseAND(63)
        for n in range(BLOOM_BITS_PER_KEY + 1)
    )
    word, *offsets = (offset.cast("int") for offset in offsets)
    block = F.pmod(
        F.shiftright(digest, 6 * (BLOOM_BITS_PER_KEY + 1)), F.lit(num_blocks)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in offsets
    )
    return (
        block,
        word % BLOOM_WORDS_PER_ROW,
        reduce(lambda left, right: left.bitwiseOR(right), masks),
    )


def repeated(keys: DataFrame) -> DataFrame:
    """Return the keys that occur more than once."""
    return keys.groupBy(*keys.columns).count().where(F.col("count") > 1).drop("count")


def _array_bytes(length: Column | int) -> Column | int:
    """Return the size in bytes of an array of 64-bit values within a row."""
    return 8 * length + 16


def prefilter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop rows that cannot match the join keys before a join, without shuffling the rows."""
    return KeyFilter.of(keys, rows.schema).likely(rows)


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return exactly the rows with a matching key, shuffling only those that pass ``prefilter``."""
    candidates = prefilter(rows, keys)
    if fits_broadcast(keys):
        return candidates
    return candidates.join(keys.distinct(), keys.columns, "left_semi")


def enrich_by_distinct_key(
    facts: DataFrame, key: str, enrich: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``enrich(facts)`` for joins whose added columns depend only on the ``key`` column.

    Only the distinct keys are enriched. Their digests are grouped by the added values into a lookup
    table, which is far smaller than the joined tables when those values have low cardinality. The
    lookup table is broadcast, so the facts are not shuffled and keep their order. Falls back to
    enriching the facts directly if the lookup table is too large or there is a hash collision.
    """
    limit = get_broadcast_limit(facts.sparkSession)
    if limit < BYTES_PER_HASH_BUCKET or is_small(facts):
        return enrich(facts)
    digest = F.xxhash64(key)
    keys = checkpoint(facts.select(key).distinct())
    num_keys, num_digests = keys.agg(F.count("*"), F.count_distinct(digest)).first()
    if num_digests < num_keys or _array_bytes(num_keys) > limit:
        return enrich(facts)

    bucket = F.pmod(digest, F.lit(int(limit // BYTES_PER_HASH_BUCKET)))
    enriched_keys = enrich(keys)
    added_columns = [name for name in enriched_keys.columns if name != key]
    lookup = enriched_keys.groupBy(bucket.alias("_bucket"), *added_columns)
    lookup = checkpoint(lookup.agg(F.collect_list(digest).alias("_digests")))
    row_bytes = _row_bytes(added_columns) + _array_bytes(F.size("_digests"))
    if lookup.agg(total(row_bytes)).first()[0] > limit:
        return enrich(facts)
    join_condition = (bucket == F.col("_bucket")) & F.array_contains("_digests", digest)
    return facts.join(F.broadcast(lookup), join_condition, "left").drop(
        "_bucket", "_digests"
    )


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    measure: bool = False,
) -> DataFrame:
    """Join each fact row to its row in the lookup ``table``, using an inner or left join.

    A small table is broadcast. Otherwise both sides are shuffled, with hot keys salted and their
    lookup rows replicated to every salt bucket. Either way, the result matches a plain join.

    Set ``measure`` for a table that is cheap to read, to use its measured size over the estimate.
    """
    join_keys = list(on)
    if measure and fits_broadcast(table):
        return facts.join(F.broadcast(table), join_keys, how)
    digest = F.xxhash64(*join_keys)
    hot_keys = (
        {}
        if is_small(table) or is_small(facts)
        else _estimate_salt_buckets(facts, digest)
    )
    if not hot_keys:
        return facts.join(table, join_keys, how)

    bucket_counts = F.create_map(
        *(F.lit(n).cast("long") for entry in hot_keys.items() for n in entry)
    )
    num_buckets = F.when(digest.isin(*hot_keys), bucket_counts[digest]).otherwise(1)
    # Salting by input partition also spreads identical rows and is deterministic on task retry.
    salted_facts = facts.withColumn(
        "_slice", F.pmod(F.spark_partition_id(), num_buckets)
    )
    replicated_table = table.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_facts.join(replicated_table, [*join_keys, "_slice"], how).drop(
        "_slice"
    )


def _estimate_salt_buckets(facts: DataFrame, digest: Column) -> dict[int, int]:
    """Estimate the number of salt buckets for each hot key from a sample.

    The estimate affects only how evenly the join is distributed. Other keys are not salted.
    """
    sampled_rows_per_bucket = ROWS_PER_SLICE * ESTIMATE_FRACTION
    hot_key_counts = (
        facts.sample(ESTIMATE_FRACTION, seed=0)
        .groupBy(digest)
        .count()
        .where(F.col("count") > 2 * sampled_rows_per_bucket)
        .orderBy(F.desc("count"))
        .take(MAX_SALTED_KEYS)
    )
    return {
        key: math.ceil(count / sampled_rows_per_bucket) for key, count in hot_key_counts
    }
