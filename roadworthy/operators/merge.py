"""Upsert incoming rows into stored tables, keeping the latest version of each token."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadworthy.functions.shapes import explode_records
from roadworthy.schemas import LOAD_ORDER, get_parent_keys
from roadworthy.toolkit.frames import union_by_name
from roadworthy.toolkit.joins import (
    BROADCAST_BYTES_PER_ROW,
    KeyFilter,
    broadcast_bytes,
    estimate_bytes,
    fits_broadcast,
    is_small,
    semi_join,
    prefilter,
    repeated,
    get_key_filter_limit,
)
from roadworthy.toolkit.scratch import ScratchDir, checkpoint

# For very large loads, sample 1 in N tokens to estimate whether the conflicts fit in a key filter.
OVERLAP_SAMPLING_DIVISOR = 1_000


def _version(df: DataFrame) -> Column:
    """Pack every column except the token into a struct that sorts by load order."""
    value_columns = [name for name in df.columns if name not in ("token", *LOAD_ORDER)]
    return F.struct(*LOAD_ORDER, *value_columns)


def get_latest_records(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest row by load order for each combination of token and ``extra_keys``.

    Uses an aggregation so that heavily duplicated tokens are reduced before the shuffle.
    """
    latest = F.max(_version(df)).alias("_last")
    return (
        df.groupBy("token", *extra_keys)
        .agg(latest)
        .select("token", "_last.*")
        .select(*df.columns)
    )


class Overlap(NamedTuple):
    """Accepted rows, split by whether their token may conflict with another row.

    Attributes:
        fresh: Rows whose token is neither already stored nor duplicated in the batch.
        contested: All other rows.
        sieve: Key filter that matches every stored row whose token is in the batch, and no
            token in ``fresh``.
    """

    fresh: DataFrame
    contested: DataFrame
    sieve: KeyFilter


def find_overlap(stored: DataFrame, accepted: DataFrame) -> Overlap:
    """Separate possible updates and duplicates from new rows, using only the token column.

    Conflicts are usually rare, so a key filter on their tokens lets nearly all other rows skip the
    shuffle, which also keeps each sample's records together. If there are too many conflicts for
    a key filter, or the batch is small, all rows are returned as ``contested``.
    """
    stored_keys = stored.select("token")
    incoming_keys = accepted.select("token")
    if is_small(accepted) or not _conflict_keys_may_fit(stored_keys, incoming_keys):
        key_filter = KeyFilter.of(incoming_keys) if is_small(accepted) else KeyFilter()
        return Overlap(accepted.where(F.lit(False)), accepted, key_filter)

    key_filter = _build_conflict_filter(stored_keys, incoming_keys)
    return Overlap(key_filter.others(accepted), key_filter.likely(accepted), key_filter)


def _build_conflict_filter(
    stored_keys: DataFrame, incoming_keys: DataFrame, pack: bool = False
) -> KeyFilter:
    """Build a key filter that matches every incoming token that is already stored or duplicated."""
    if get_key_filter_limit(incoming_keys.sparkSession) < 0:
        return KeyFilter()
    if estimate_bytes(stored_keys) > 10 * estimate_bytes(incoming_keys):
        stored_keys = prefilter(stored_keys, incoming_keys)
    return KeyFilter.of_repeats(stored_keys.union(incoming_keys), pack)


def _conflict_keys_may_fit(stored_keys: DataFrame, incoming_keys: DataFrame) -> bool:
    """Estimate whether the conflicting tokens fit in a key filter, without shuffling all tokens."""
    limit = get_key_filter_limit(incoming_keys.sparkSession)
    if limit < 0 or estimate_bytes(incoming_keys) <= limit:
        return limit >= 0
    sampled_keys = stored_keys.union(incoming_keys).where(
        F.xxhash64("token") % OVERLAP_SAMPLING_DIVISOR == 0
    )
    return (
        broadcast_bytes(repeated(sampled_keys)) + BROADCAST_BYTES_PER_ROW
    ) * OVERLAP_SAMPLING_DIVISOR <= limit


class UpsertPlan(NamedTuple):
    """The table after an upsert (``rows``) and the distinct incoming tokens (``sent``)."""

    rows: DataFrame
    sent: DataFrame


def upsert(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """Upsert the latest accepted row for each token into ``stored`` and return all rows."""
    return plan_upsert(stored, accepted).rows


def plan_upsert(stored: DataFrame, accepted: DataFrame) -> UpsertPlan:
    """Plan an ``upsert``, also returning the distinct incoming tokens.

    Both inputs include the load order columns. Most tokens occur at most once in the batch, and
    their rows are kept or dropped without a shuffle. Only tokens with a repeated hash are compared
    as strings, and only the rows that a key filter cannot resolve are shuffled, once.
    """
    stored_keys = stored.select("token")
    incoming_keys = accepted.select("token")
    if is_small(accepted):
        return UpsertPlan(
            union_by_name(
                [
                    KeyFilter.of(incoming_keys).others(stored),
                    get_latest_records(accepted),
                ]
            ),
            incoming_keys.distinct(),
        )

    empty = stored.where(F.lit(False))
    conflict_filter = _build_conflict_filter(stored_keys, incoming_keys, pack=True)
    if conflict_filter.mesh is None:
        duplicate_filter = KeyFilter()
        retained_by_filter = empty
        retained_by_join = stored.join(incoming_keys.distinct(), "token", "anti")
    else:
        token_counts = _count_conflicting_tokens(
            conflict_filter.likely(stored_keys), conflict_filter.likely(incoming_keys)
        )
        duplicate_filter = KeyFilter.of(
            token_counts.where(F.col("times") > 1).select("token")
        )
        retained_by_filter, retained_by_join = _get_retained_rows(
            stored, conflict_filter, token_counts
        )
    shuffled = union_by_name(
        [retained_by_join, get_latest_records(duplicate_filter.likely(accepted))]
    )
    shuffled = shuffled.sortWithinPartitions(*get_parent_keys(stored.columns), "token")
    return UpsertPlan(
        union_by_name(
            [retained_by_filter, duplicate_filter.others(accepted), shuffled]
        ),
        duplicate_filter.distinct(incoming_keys),
    )


def _count_conflicting_tokens(
    stored_keys: DataFrame, incoming_keys: DataFrame
) -> DataFrame:
    """Return the tokens that are ``stored`` or duplicated, with their batch count as ``times``."""
    tagged_keys = union_by_name(
        [stored_keys, incoming_keys.withColumn("sent", F.lit(True))]
    )
    counts = tagged_keys.groupBy("token").agg(
        F.count("sent").alias("times"), F.bool_or(F.isnull("sent")).alias("stored")
    )
    return checkpoint(counts.where(F.col("stored") | (F.col("times") > 1)))


def _get_retained_rows(
    stored: DataFrame, conflict_filter: KeyFilter, token_counts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the stored rows that are not replaced, as (retained by filter, retained by join).

    The conflict filter's false positive rate rises on very large loads. Once false positives
    outnumber replaced rows, a filter on the replaced tokens is used to avoid shuffling them.
    """
    empty = stored.where(F.lit(False))
    is_incoming = F.col("times") > 0
    replaced_keys = token_counts.where(F.col("stored") & is_incoming).select("token")
    if fits_broadcast(replaced_keys):
        return KeyFilter.of(replaced_keys).others(stored), empty
    false_positives = token_counts.where(~is_incoming).select("token")
    if broadcast_bytes(false_positives) <= broadcast_bytes(replaced_keys):
        candidates = conflict_filter.likely(stored)
        retained_by_join = union_by_name(
            [
                semi_join(candidates, false_positives),
                candidates.where(F.isnull("token")),
            ]
        )
        return conflict_filter.others(stored), retained_by_join
    key_filter = KeyFilter.hashed(replaced_keys)
    return key_filter.others(stored), key_filter.likely(stored).join(
        replaced_keys, "token", "anti"
    )


def changes(
    stored: DataFrame,
    accepted: DataFrame,
    scratch: ScratchDir,
    only_newer: bool = False,
) -> DataFrame:
    """Return an upsert's change set: the added rows and the rows they replace (``withdrawn``).

    The stored table is scanned once for rows whose token may be in the batch; the remaining work
    scales with the batch. With ``only_newer``, a row must be later in load order than the one it
    replaces, and a stored row without a load order counts as the oldest.
    """
    return get_changes_from_candidates(
        prefilter(stored, accepted.select("token")), accepted, scratch, only_newer
    )


def get_changes_from_candidates(
    candidates: DataFrame,
    accepted: DataFrame,
    scratch: ScratchDir,
    only_newer: bool = False,
) -> DataFrame:
    """Compute ``changes`` from a subset of stored rows that includes all with an incoming token."""
    existing = _stage_if_reused(candidates, accepted, scratch)
    overlap = find_overlap(existing, accepted)
    version = _version(accepted)
    old = F.col("old")
    new = F.col("new")
    old_order, new_order = (
        F.array(*(row[name] for name in LOAD_ORDER)) for row in (old, new)
    )
    if not is_small(accepted):
        existing = overlap.sieve.likely(existing)
    versions = [
        existing.withColumn("old", version),
        overlap.contested.withColumn("new", version),
    ]
    resolved_changes = (
        union_by_name(versions)
        .groupBy("token")
        .agg(F.max(old).alias("old"), F.max(new).alias("new"))
        .where(new.isNotNull())
        .where(new_order > old_order if only_newer else ~new.eqNullSafe(old))
        .select(
            "token",
            explode_records(
                [dict(row=new, withdrawn=False), dict(row=old, withdrawn=True)]
            ),
        )
        .dropna(subset="row")
        .select("token", "row.*", "withdrawn")
    )
    return union_by_name(
        [overlap.fresh.withColumn("withdrawn", F.lit(False)), resolved_changes]
    )


def get_latest_per_delivery(
    stored: DataFrame, accepted: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return the latest row per token and delivery, and whether it ``replaces`` an earlier one."""
    stored_keys = _stage_if_reused(
        replaced(stored.select("token"), accepted), accepted, scratch
    )
    overlap = find_overlap(stored_keys, accepted)
    delivery_window = Window.partitionBy("token").orderBy(F.asc_nulls_first("delivery"))
    deduplicated = (
        union_by_name([stored_keys, get_latest_records(overlap.contested, "delivery")])
        .withColumn("replaces", F.row_number().over(delivery_window) > 1)
        .dropna(subset="delivery")
    )
    return union_by_name(
        [overlap.fresh.withColumn("replaces", F.lit(False)), deduplicated]
    )


def replaced(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the stored rows that an upsert of the accepted rows would replace."""
    return semi_join(stored, accepted.select("token"))


def _stage_if_reused(
    stored: DataFrame, accepted: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return the stored rows, staging them first if ``find_overlap`` will also read them."""
    read_once = is_small(accepted) or get_key_filter_limit(stored.sparkSession) < 0
    return stored if read_once else scratch.stage(stored)


def merge_aggregates(
    totals: DataFrame,
    incoming: DataFrame,
    key_columns: Sequence[str],
    **agg_funcs: Callable[[str], Column],
) -> DataFrame:
    """Return updated totals for the incoming keys. ``agg_funcs`` gives each column's aggregate."""
    return (
        union_by_name([incoming.withColumn("_touched", F.lit(True)), totals])
        .groupBy(*key_columns)
        .agg(
            *(
                agg_func(name).alias(name)
                for name, agg_func in {**agg_funcs, "_touched": F.bool_or}.items()
            )
        )
        .where("_touched")
        .drop("_touched")
    )
