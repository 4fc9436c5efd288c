"""Source-agnostic collection of the named tables used by operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from roadworthy.schemas import TABLE_SCHEMAS


class Dataset:
    """Named tables, opened lazily so that a job only requires the tables it reads."""

    scenes: DataFrame
    samples: DataFrame
    sensor_data: DataFrame
    annotations: DataFrame
    raw_scene: DataFrame
    raw_sample: DataFrame
    raw_sample_data: DataFrame
    raw_sample_annotation: DataFrame
    raw_calibrated_sensor: DataFrame
    raw_sensor: DataFrame
    raw_instance: DataFrame
    raw_category: DataFrame

    def __init__(self, open_table: Callable[[str], DataFrame]) -> None:
        self._open_table = cache(open_table)

    @classmethod
    def of(cls, **tables: DataFrame) -> Dataset:
        """Create a dataset from existing DataFrames."""
        return cls(tables.__getitem__)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return self[name]
