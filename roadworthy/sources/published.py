"""Publish result tables to a folder that can be reused across runs.

Each run writes a new numbered version of a table, and the latest committed version is current. A
failed run leaves the previous result in place, and nothing under the folder is ever deleted.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadworthy.dataset import Dataset
from roadworthy.session import map_concurrently
from roadworthy.sources.table import VersionedTable
from roadworthy.toolkit import files
from roadworthy.toolkit.scratch import new_output_path

log = logging.getLogger(__name__)


def publish(
    spark: SparkSession, folder: str | None, results: Mapping[str, DataFrame]
) -> Dataset:
    """Write a new version of each table and return a dataset that reads them back.

    If no ``folder`` is given, create one under the shared folder and log its path as a warning.
    """
    level, folder = (
        logging.INFO if folder else logging.WARNING
    ), folder or new_output_path(spark, "out")
    tables = {
        name: VersionedTable(spark, f"{folder}/{name}", results[name].schema)
        for name in results
    }
    map_concurrently(spark, lambda name: tables[name].replace(results[name]), tables)
    log.log(level, "wrote %s to %s", ", ".join(tables), folder)
    return Dataset(lambda name: tables[name].read())


def get_published_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map each table published in ``folder`` to the Parquet path of its current version."""
    names = files.list_names(spark, folder)
    latest_versions = (
        VersionedTable(spark, f"{folder}/{name}", StructType()).last_change()
        for name in names
    )
    return {
        name: version.path for name, version in zip(names, latest_versions) if version
    }


def read_published(spark: SparkSession, folder: str) -> Dataset:
    """Read the current version of each table published in ``folder``."""
    paths = get_published_paths(spark, folder)
    return Dataset(lambda name: spark.read.parquet(paths[name]))
