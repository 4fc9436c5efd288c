"""The store: four versioned tables holding all loaded data, plus their quarantine."""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadworthy.config import ScoringConfig
from roadworthy.dataset import Dataset
from roadworthy.schemas import (
    CATALOGUES,
    LOAD_ORDER_SCHEMA,
    SCORE_TABLE_SCHEMA,
    STORE_SCHEMAS,
    TABLE_SCHEMAS,
    get_parent_keys,
    build_schema,
)
from roadworthy.session import map_concurrently
from roadworthy.sources.parquet import table_path
from roadworthy.sources.quarantine import Quarantine
from roadworthy.sources.table import VersionedTable
from roadworthy.toolkit import files
from roadworthy.toolkit.scratch import new_output_path

_ORIGIN_MARKER = "_ORIGIN"


class Store:
    """A store rooted at a single folder.

    A plain folder of ``<table>.parquet`` entries is also a valid store, with those as initial data.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self.quarantine = Quarantine(spark, f"{path}/quarantine")
        marker_path = f"{path}/{_ORIGIN_MARKER}"
        self._origin = (
            files.read_text_file(spark, marker_path)
            if files.exists(spark, marker_path)
            else path
        )

    @classmethod
    def copy_of(
        cls, spark: SparkSession, folder: str, path: str | None = None
    ) -> Store:
        """Create a store as a shallow clone of the store tables in a plain Parquet folder.

        The clone references the source files until a table is rewritten, so no data is copied and
        the source is never modified. ``path`` defaults to a new location in the shared folder.
        """
        path = _require_unused_path(spark, path)
        if not any(
            files.exists(spark, table_path(folder, name)) for name in STORE_SCHEMAS
        ):
            raise FileNotFoundError(f"{folder} holds none of the stored tables")
        if any(files.exists(spark, f"{folder}/{name}") for name in STORE_SCHEMAS):
            raise ValueError(
                f"{folder} has been loaded into, so its plain tables are out of date"
            )
        files.write_text_file(
            spark, f"{path}/{_ORIGIN_MARKER}", files.to_absolute_path(spark, folder)
        )
        return cls(spark, path)

    @classmethod
    def holding(cls, tables: Dataset, path: str | None = None) -> Store:
        """Write the four tables as a new store, under the shared folder if ``path`` is omitted."""
        spark = tables.scenes.sparkSession
        store = cls(spark, _require_unused_path(spark, path))
        null_load_order = {
            field.name: F.lit(None).cast(field.dataType) for field in LOAD_ORDER_SCHEMA
        }

        def write_table(name: str) -> None:
            store.table(name).replace(tables[name].withColumns(null_load_order))

        map_concurrently(spark, write_table, STORE_SCHEMAS)
        return store

    def exists(self) -> bool:
        """Return whether any of the four tables has been created."""
        return any(self.table(name).exists() for name in STORE_SCHEMAS)

    def table(self, name: str) -> VersionedTable:
        """Return a writable handle to the named table.

        Store tables record each row's load order regardless of the writer, so streams can detect
        stale versions that arrive late. The load order is null for the store's initial rows.
        """
        schema = (
            build_schema(TABLE_SCHEMAS[name], LOAD_ORDER_SCHEMA)
            if name in STORE_SCHEMAS
            else TABLE_SCHEMAS[name]
        )
        origin_path = table_path(self._origin, name)
        base = origin_path if files.exists(self.spark, origin_path) else None
        return VersionedTable(self.spark, f"{self.path}/{name}", schema, base=base)

    def rows(self, name: str) -> DataFrame:
        """Return a table's current rows, with only its declared columns."""
        return self.table(name).read().select(*TABLE_SCHEMAS[name].names)

    def scores(self) -> VersionedTable:
        """Return the score table maintained by incremental loads and streams."""
        return VersionedTable(
            self.spark, f"{self.path}/scores", SCORE_TABLE_SCHEMA, key=["scene_token"]
        )

    def state_label(self, config: ScoringConfig, before: str | None = None) -> str:
        """Return a fingerprint of the four tables' latest changes and the scoring config.

        Scores written with this label can later be checked for staleness.
        """
        latest_versions = (
            self.table(name).last_change(before) for name in STORE_SCHEMAS
        )
        version_numbers = [
            version.number if version else 0 for version in latest_versions
        ]
        return (
            f"state-{sha256(repr((version_numbers, config)).encode()).hexdigest()[:16]}"
        )

    def create(self) -> None:
        """Create any missing tables, leaving existing ones unchanged."""
        map_concurrently(
            self.spark, lambda name: self.table(name).create(), STORE_SCHEMAS
        )

    def keep_catalogues(
        self, export: Dataset, names: Sequence[str] = CATALOGUES
    ) -> None:
        """Upsert an export's sensors and categories, which some audits use to validate names."""
        map_concurrently(
            self.spark, lambda name: self.table(name).patch(upsert=export[name]), names
        )

    def read(self) -> Dataset:
        """Return a snapshot of the four tables. Later writes are not visible in it."""
        return Dataset.of(
            **dict(
                zip(
                    STORE_SCHEMAS,
                    map_concurrently(self.spark, self.rows, STORE_SCHEMAS),
                )
            )
        )

    def compact(self) -> list[str]:
        """Rewrite the tables sorted by parent key and token, and return the superseded folders.

        Scoring is fastest when a sample's fact rows are co-located, because they can then be
        aggregated before the first shuffle. Patches and very large loads degrade that locality.
        """

        def compact_table(name: str) -> list[str]:
            table = self.table(name)
            table.rewrite(*get_parent_keys(table.schema.names), "token")
            return table.superseded()

        return [
            path
            for paths in map_concurrently(self.spark, compact_table, STORE_SCHEMAS)
            for path in paths
        ]


def _require_unused_path(spark: SparkSession, path: str | None) -> str:
    path = path or new_output_path(spark, "store")
    if files.list_names(spark, path):
        raise FileExistsError(
            f"cannot start a store in {path}: the folder is not empty"
        )
    return path


def open_dataset(spark: SparkSession, folder: str) -> Dataset:
    """Read a folder containing a store, plain ``<table>.parquet`` entries, or both."""
    store = Store(spark, folder)

    def read_table(name: str) -> DataFrame:
        if not store.table(name).exists():
            raise FileNotFoundError(f"there is no table {name} in {folder}")
        return store.rows(name)

    return Dataset(read_table)
