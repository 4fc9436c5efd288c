"""Quarantine tables that store complete rejected rows and their rejection reasons for repair."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadworthy.schemas import FEED_SCHEMAS, LOAD_ORDER, STRING, build_schema
from roadworthy.sources.table import VersionedTable
from roadworthy.toolkit.frames import union_by_name
from roadworthy.toolkit.joins import prefilter


class Quarantine:
    """One append-only table of rejected rows per feed."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._tables = {
            feed: VersionedTable(
                spark, f"{path}/{feed}", build_schema(schema, reason=STRING), key=()
            )
            for feed, schema in FEED_SCHEMAS.items()
        }

    def add(self, feed: str, rejected_df: DataFrame) -> None:
        """Append a feed's rejected rows, skipping any already quarantined by an earlier load."""
        table = self._tables[feed]
        if table.exists():
            existing_df = prefilter(
                table.read(), rejected_df.select(*LOAD_ORDER)
            ).distinct()
            join_conditions = [
                rejected_df[name].eqNullSafe(existing_df[name])
                for name in existing_df.columns
            ]
            rejected_df = rejected_df.join(existing_df, join_conditions, "left_anti")
        table.patch(insert=rejected_df)

    def read(self, feed: str) -> DataFrame:
        """Return all rows ever rejected from a feed."""
        return self._tables[feed].read()

    def listing(self, feeds: Iterable[str] = tuple(FEED_SCHEMAS)) -> DataFrame:
        """Return the feed name, load order, token and rejection reason of each rejected row."""
        return union_by_name(
            self.read(feed).select(
                F.lit(feed).alias("table_name"), *LOAD_ORDER, "token", "reason"
            )
            for feed in feeds
        )
