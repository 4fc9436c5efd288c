"""Skew-resistant row numbering and running aggregates.

A plain window sends all rows of a group to one task, which fails on a scene that holds a third
of the data. This module range-partitions the rows into blocks of similar size, regardless of
group boundaries. Windows then run within a block, and the few groups that span multiple blocks
are corrected using per-block aggregates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from roadworthy.functions.shapes import array_literal, alias_columns
from roadworthy.toolkit import joins
from roadworthy.toolkit.scratch import checkpoint

BLOCK = "_block"
SORT_INDEX = "_slot"
SORT_KEY = "_place"

# Number of rows to sample per block when choosing block boundaries.
SAMPLES_PER_BLOCK = 20
MAX_BLOCKS = 4_096


def sort_into_blocks(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort the rows and add the ``BLOCK`` and ``SORT_INDEX`` columns.

    Sort indices are unique, increase with the sort order and are consecutive within a block. The
    checkpoint fixes the block boundaries, which could change if the shuffle were recomputed.
    """
    index_cols = {
        BLOCK: F.spark_partition_id(),
        SORT_INDEX: F.monotonically_increasing_id(),
    }
    return checkpoint(df.orderBy(*order).withColumns(index_cols))


def with_position(
    df: DataFrame, order: Sequence[Column | str], name: str = "position"
) -> DataFrame:
    """Sort the rows and add a 1-based row number as the first column."""
    blocked_df = sort_into_blocks(df, order)
    block_stats = sorted(
        blocked_df.groupBy(BLOCK).agg(F.min(SORT_INDEX), F.count("*")).collect()
    )
    offsets = [0] * (block_stats[-1][BLOCK] + 1 if block_stats else 1)
    position = 1
    for block, first_index, row_count in block_stats:
        offsets[block] = position - first_index
        position += row_count
    offset = array_literal(offsets, "bigint")[F.col(BLOCK)]
    return blocked_df.select((F.col(SORT_INDEX) + offset).alias(name), *df.columns)


def _preceding_frame(window: WindowSpec, *order: Column | str) -> WindowSpec:
    return window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def _following_frame(window: WindowSpec, *order: Column | str) -> WindowSpec:
    # Spark recomputes an unbounded following frame for every row, so reverse the sort instead.
    return window.orderBy(*map(F.desc, order)).rowsBetween(
        Window.unboundedPreceding, -1
    )


def _unbounded_frame(window: WindowSpec, *order: Column | str) -> WindowSpec:
    return window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a window frame within a row's group.

    ``combine`` merges the cross-block aggregate with the within-block aggregate.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    frame: Callable[..., WindowSpec]
    combine: Callable[[Column, Column], Column]

    def over(
        self, window: WindowSpec, order: Sequence, cross_block: Column | None = None
    ) -> Column:
        """Aggregate over ``window`` and merge in the ``cross_block`` aggregate, if any."""
        within_block = self.aggregate(self.value).over(self.frame(window, *order))
        return self.combine(F.lit(cross_block), within_block)


def count_before(condition: Column) -> RunningAggregate:
    """Count the preceding rows in the group that meet the condition."""
    return RunningAggregate(
        condition.cast("long"), F.sum, _preceding_frame, _null_safe_add
    )


def count_in_group(condition: Column) -> RunningAggregate:
    """Count all rows in the group that meet the condition."""
    return RunningAggregate(
        F.when(condition, 1).otherwise(0), F.sum, _unbounded_frame, F.coalesce
    )


def min_in_group(value: Column) -> RunningAggregate:
    """Compute the minimum over the whole group."""
    return RunningAggregate(value, F.min, _unbounded_frame, F.coalesce)


def max_before(value: Column) -> RunningAggregate:
    """Compute the maximum over the preceding rows in the group, or null if there are none."""
    return RunningAggregate(value, F.max, _preceding_frame, F.greatest)


def min_after(value: Column) -> RunningAggregate:
    """Compute the minimum over the following rows in the group, or null if there are none."""
    return RunningAggregate(value, F.min, _following_frame, F.least)


def _with_block(df: DataFrame, row_count: int) -> DataFrame:
    """Add a ``BLOCK`` column that assigns each row to a range of ``SORT_KEY`` values.

    The boundaries are sampled and embedded in the plan as a literal. This avoids a shuffle and,
    unlike a range repartition, gives the same boundaries wherever the result is used.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = min(
        math.ceil(row_count / joins.ROWS_PER_SLICE), 4 * num_partitions, MAX_BLOCKS
    )
    sample_size = SAMPLES_PER_BLOCK * num_blocks
    sample_df = (
        df.select(SORT_KEY)
        .sample(min(sample_size / row_count, 1.0), seed=0)
        .orderBy(SORT_KEY)
    )
    json_keys = [
        key for (key,) in sample_df.select(F.to_json(SORT_KEY)).take(2 * sample_size)
    ]
    step = max(len(json_keys) // num_blocks, 1)
    json_keys = json_keys[step::step]
    bounds = F.from_json(
        F.lit(f"[{','.join(json_keys)}]"), ArrayType(df.schema[SORT_KEY].dataType)
    )

    # Binary search over the boundaries, with one projection per step.
    df = df.withColumn(BLOCK, F.lit(0))
    for power in reversed(range(len(json_keys).bit_length())):
        candidate = F.col(BLOCK) + 2**power
        should_advance = F.get(bounds, candidate - 1) <= F.col(SORT_KEY)
        df = df.withColumn(
            BLOCK, F.when(should_advance, candidate).otherwise(F.col(BLOCK))
        )
    return df


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over each group's rows in ascending ``order``, shuffling them once.

    Group keys must not be null. Rows with equal sort keys stay in the same block.
    """
    # Checkpoint so that sampling and the per-block aggregates do not recompute the input.
    df = checkpoint(df)
    row_count = df.count()
    group_window = Window.partitionBy(*group_cols)
    if row_count <= joins.ROWS_PER_SLICE:
        return df.withColumns(
            {name: agg.over(group_window, order) for name, agg in aggs.items()}
        )

    blocked_df = _with_block(
        df.withColumn(SORT_KEY, F.struct(*group_cols, *order)), row_count
    )
    partition_cols = [BLOCK, *group_cols]
    block_aggs, cross_block_aggs, results = {}, {}, {}
    for name, agg in aggs.items():
        block_aggs[name] = agg.aggregate(agg.value)
        cross_block_aggs[name] = agg.aggregate(F.col(name)).over(
            agg.frame(group_window, BLOCK)
        )
        results[name] = agg.over(
            Window.partitionBy(*partition_cols), order, F.col("_across")[name]
        )

    # Only a block's first and last groups can span blocks, so this has at most two rows per block.
    cross_block_df = (
        blocked_df.groupBy(*partition_cols)
        .agg(*alias_columns(block_aggs))
        .select(
            *partition_cols,
            F.struct(*alias_columns(cross_block_aggs)).alias("_across"),
            F.count("*").over(_unbounded_frame(group_window, BLOCK)).alias("_parts"),
        )
        .where(F.col("_parts") > 1)
    )
    return blocked_df.join(F.broadcast(cross_block_df), partition_cols, "left").select(
        *df.columns, *alias_columns(results)
    )
