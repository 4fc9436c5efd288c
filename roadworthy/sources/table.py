"""A versioned, merge-on-read Parquet table built from immutable files.

Plain Parquet has no ``MERGE``, and overwriting a folder while reading it destroys the data. Each
write therefore goes to a new numbered folder and is committed by Spark's ``_SUCCESS`` marker. A
failed write leaves the table unchanged, and concurrent readers are unaffected::

    sensor_data/
        00000001-full/                 full snapshot
        00000002-patch-delivery-7/     rows to update or insert, by key

Only one writer at a time is supported.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadworthy.schemas import INT, STRING, build_schema
from roadworthy.toolkit import files
from roadworthy.toolkit.frames import create_small_dataframe, union_by_name
from roadworthy.toolkit.joins import (
    KeyFilter,
    broadcast_bytes,
    estimate_bytes,
    fits_broadcast,
    get_key_filter_limit,
)

# Patches slow down reads, so a table is compacted once they reach a fraction of its size. This
# keeps compaction cost proportional to the incoming data volume, regardless of table size.
REWRITE_SHARE = 0.1
MIN_PATCHES = 8
MAX_PATCHES = 1_000

_FOLDER_NAME = re.compile(r"(\d{8})-(full|patch)(?:-([\w.-]+))?")


class Version(NamedTuple):
    """A single write to a table. The optional label is its idempotency key."""

    number: int
    kind: str
    label: str | None
    path: str

    @property
    def is_rewrite(self) -> bool:
        """Whether this write was a compaction, which changes no data."""
        return self.kind == "full" and (self.label or "").startswith("rewrite-")


class Changes(NamedTuple):
    """The rows inserted by an ``exchange`` call and the rows they replaced."""

    added: DataFrame
    withdrawn: DataFrame


class _SnapshotPaths(NamedTuple):
    """Paths of the latest full version, if any, and of the patches written after it."""

    full: list[str]
    patches: list[str]


def _is_not_tombstone() -> Column:
    return ~F.col("_action").eqNullSafe("remove")


class VersionedTable:
    """A table stored as a sequence of versions in one folder.

    Args:
        key: Primary key columns. If empty, patches are append-only.
        base: Path to Parquet data used as the base snapshot until the first full write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = ("token",),
        base: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self.base = base
        self._patch_schema = build_schema(schema, _action=STRING, _version=INT)
        self._complete: set[str] = set()

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return self.base is not None or bool(self.versions())

    def versions(self, before: str | None = None) -> list[Version]:
        """List committed versions, oldest first, up to but excluding the one labelled ``before``."""
        committed = filter(self._is_complete, self._attempts())
        return list(
            takewhile(lambda version: not before or version.label != before, committed)
        )

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(version.label == label for version in self.versions())

    def last_change(self, before: str | None = None) -> Version | None:
        """Return the latest entry in ``versions`` that is not a compaction, if any."""
        return next(
            (
                version
                for version in reversed(self.versions(before))
                if not version.is_rewrite
            ),
            None,
        )

    def latest_label(self) -> str | None:
        """Return the label of ``last_change``, or None if it is missing or unlabelled."""
        version = self.last_change()
        return version.label if version else None

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the one just before the write labelled ``before``.

        Later writes are not visible in the result.
        """
        return self._read(self.versions(before), KeyFilter())

    def likely(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching the given keys, possibly with false positives.

        Patches are applied only to these rows, regardless of how many others they replace.
        """
        return self._read(self.versions(), KeyFilter.of(keys_df, self.schema))

    def changes(self, label: str) -> Changes:
        """Return the changes from the ``exchange`` with this label, if any. Reads only its patch."""
        patch_paths = [
            version.path for version in self.versions() if version.label == label
        ]
        patch_df = self._scan(patch_paths, self._patch_schema)
        added_df = patch_df.where(_is_not_tombstone())
        retracted_df = patch_df.where(~_is_not_tombstone())
        return Changes(
            added_df.select(*self.schema.names), retracted_df.select(*self.schema.names)
        )

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.replace(self.read())

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Replace the table's contents with ``rows``, which may be derived from the table itself."""
        self._write(rows.select(*self._quoted_names()), "full", label)

    def patch(
        self,
        label: str | None = None,
        *,
        remove: DataFrame | None = None,
        upsert: DataFrame | None = None,
        insert: DataFrame | None = None,
        replaces: Column | bool = True,
    ) -> None:
        """Write deletes, upserts and inserts as a patch. Added rows must be unique by key.

        Rows whose key is known to be unused add no merge cost on read. Pass them in ``insert``, or
        in ``upsert`` with ``replaces`` evaluating to false.
        """
        actions = [
            (remove, self.key, F.lit("remove")),
            (
                upsert,
                self.schema.names,
                F.when(F.lit(replaces), "upsert").otherwise("insert"),
            ),
            (insert, self.schema.names, F.lit("insert")),
        ]
        change_dfs = [
            df.select(*columns, action.alias("_action"))
            for df, columns, action in actions
            if df is not None
        ]
        self._write_patch(union_by_name(change_dfs), label)

    def exchange(self, label: str | None, rows: DataFrame) -> None:
        """Write rows flagged ``withdrawn`` as full-row tombstones and insert the rest."""
        action = F.when(F.col("withdrawn"), "remove").otherwise("insert")
        self._write_patch(
            rows.select(*self.schema.names, action.alias("_action")), label
        )

    def rewrite(self, *sort_columns: str) -> None:
        """Compact the table into one full version, optionally sorted, without changing its data."""
        df = self.read().orderBy(*sort_columns) if sort_columns else self.read()
        self.replace(df, f"rewrite-{self._next_number()}")

    def settle(self) -> None:
        """Compact the table if enough rows have been replaced to make reads expensive.

        When the replaced keys are too large to broadcast, every read shuffles the matching rows.
        This is tolerated for a few patches, unless the keys also exceed the key filter limit, in
        which case reads would shuffle the other rows as well.
        """
        full, patches = self._layers(self.versions())
        upper_layers = (full + patches)[1:]
        if not upper_layers or fits_broadcast(
            delete_keys_df := self._ousting(upper_layers)
        ):
            return
        if len(patches) >= MIN_PATCHES or broadcast_bytes(
            delete_keys_df
        ) > get_key_filter_limit(self.spark):
            self.rewrite()

    def superseded(self) -> list[str]:
        """List the folders that ``read`` no longer needs. Deleting them is left to the operator."""
        full_versions = [
            version.number for version in self.versions() if version.kind == "full"
        ]
        return [
            attempt.path
            for attempt in self._attempts()
            if attempt.number < max(full_versions, default=0)
        ]

    def _is_due_for_rewrite(self) -> bool:
        layers = self._layers(self.versions())
        if len(layers.patches) < MIN_PATCHES:
            return False
        full_bytes, patch_bytes = (
            estimate_bytes(self._scan(paths, self.schema)) for paths in layers
        )
        return (
            patch_bytes >= REWRITE_SHARE * full_bytes
            or len(layers.patches) >= MAX_PATCHES
        )

    def _read(self, versions: list[Version], key_filter: KeyFilter) -> DataFrame:
        full, patches = self._layers(versions)
        if not patches:
            return key_filter.likely(self._scan(full, self.schema)).select(
                *self._quoted_names()
            )

        layers = full + patches
        read_layers = self._current if self.key and layers[1:] else self._rows_in
        return read_layers(layers, key_filter).select(*self.schema.names)

    def _quoted_names(self) -> list[str]:
        return [f"`{name.replace('`', '``')}`" for name in self.schema.names]

    def _rows_in(self, layers: list[str], key_filter: KeyFilter) -> DataFrame:
        return key_filter.likely(
            self._scan(layers, self._patch_schema).where(_is_not_tombstone())
        )

    def _current(self, layers: list[str], key_filter: KeyFilter) -> DataFrame:
        """Return rows not superseded by a later layer. Only possibly affected rows are shuffled."""

        def drop_superseded(df: DataFrame, delete_keys_df: DataFrame) -> DataFrame:
            key_conditions = [
                df[name].eqNullSafe(delete_keys_df[name]) for name in self.key
            ]
            is_newer = delete_keys_df["_version"] > F.coalesce(df["_version"], F.lit(0))
            return df.join(delete_keys_df, [*key_conditions, is_newer], "left_anti")

        delete_keys_df = key_filter.likely(self._ousting(layers[1:]))
        if fits_broadcast(delete_keys_df):
            return drop_superseded(
                self._rows_in(layers, key_filter), F.broadcast(delete_keys_df)
            )
        delete_filter = KeyFilter.hashed(delete_keys_df.select(*self.key))
        older_df = self._rows_in(layers[:-1], key_filter)
        retained_df = drop_superseded(delete_filter.likely(older_df), delete_keys_df)
        return union_by_name(
            [
                delete_filter.others(older_df),
                retained_df,
                self._rows_in(layers[-1:], key_filter),
            ]
        )

    def _ousting(self, patches: list[str]) -> DataFrame:
        """Return the keys deleted or replaced by the patches, each with its ``_version``."""
        changes_df = self._scan(patches, self._patch_schema).where(
            F.col("_action") != "insert"
        )
        return changes_df.select(*self.key, "_version")

    def _write_patch(self, rows: DataFrame, label: str | None) -> None:
        if self._is_due_for_rewrite():
            self.rewrite()
        self._write(rows, "patch", label)

    def _write(self, rows: DataFrame, kind: str, label: str | None) -> None:
        """Write the next version, unless one with the same label is already committed."""
        if label is not None and self.has(label):
            return
        number = self._next_number()
        folder_name = (
            f"{number:08d}-{kind}" if label is None else f"{number:08d}-{kind}-{label}"
        )
        if not _FOLDER_NAME.fullmatch(folder_name):
            raise ValueError(
                f"a label may hold only letters, digits, '.', '_' and '-': {label!r}"
            )
        if kind == "patch":
            rows = rows.withColumn("_version", F.lit(number))
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/{folder_name}", compression=files.PARQUET_CODEC)

    def _next_number(self) -> int:
        return max((attempt.number for attempt in self._attempts()), default=0) + 1

    def _attempts(self) -> list[Version]:
        matches = map(_FOLDER_NAME.fullmatch, files.list_names(self.spark, self.path))
        return [
            Version(int(m[1]), m[2], m[3], f"{self.path}/{m[0]}") for m in matches if m
        ]

    def _is_complete(self, version: Version) -> bool:
        path = version.path
        if path not in self._complete and files.exists(self.spark, f"{path}/_SUCCESS"):
            self._complete.add(path)
        return path in self._complete

    def _layers(self, versions: list[Version]) -> _SnapshotPaths:
        full = [self.base] if self.base else []
        patches = []
        for version in versions:
            if version.kind == "full":
                full, patches = [version.path], []
            else:
                patches.append(version.path)
        return _SnapshotPaths(full, patches)

    def _scan(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)
