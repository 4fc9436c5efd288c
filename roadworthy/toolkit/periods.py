"""Rows with a half-open validity interval ``[since, until)``, open-ended if ``until`` is null."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadworthy.functions.shapes import alias_columns

PERIOD_COLUMNS = ("since", "until")


def overlay(rows: DataFrame, key: list[str], totals: Mapping[str, Column]) -> DataFrame:
    """Split each key's intervals at every boundary and aggregate the rows valid in each segment.

    A row is duplicated only for the boundaries of its own key. ``rows`` is read twice.
    """
    start = F.col("_start")
    rows = rows.where(~F.col("since").eqNullSafe(F.col("until")))
    segments_df = (
        rows.select(*key, F.explode(F.array(*PERIOD_COLUMNS)).alias("_start"))
        .dropna()
        .distinct()
        .withColumn("_end", F.lead(start).over(Window.partitionBy(*key).orderBy(start)))
    )
    return (
        rows.join(segments_df, key)
        .where(
            (F.col("since") <= start) & (F.isnull("until") | (start < F.col("until")))
        )
        .groupBy(*key, "_start", "_end")
        .agg(*alias_columns(totals))
        .withColumnsRenamed({"_start": "since", "_end": "until"})
    )
