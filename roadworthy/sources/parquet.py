"""Read plain Parquet folders with one ``<table>.parquet`` entry per table."""

from __future__ import annotations

from pyspark.sql import SparkSession

from roadworthy.dataset import Dataset
from roadworthy.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Return a table's Parquet path, which may be a single file or a folder of part files."""
    return f"{folder}/{name}.parquet"


def read_parquet(spark: SparkSession, folder: str) -> Dataset:
    """Read the ``<table>.parquet`` entries in a folder with their declared schemas."""
    return Dataset(
        lambda name: spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            table_path(folder, name)
        )
    )
