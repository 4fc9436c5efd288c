"""Helpers for adding computed columns to a DataFrame while preserving its other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from roadworthy.llm.arrays import sizes_to_offsets

CHUNK_BYTES = 1024 * 1024
BATCH_BYTES = 6_000_000
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Takes UTF-8 texts and returns result columns, each with one value per text.
Kernel = Callable[[list[bytes]], Iterable[Sequence]]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: F.col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def utf8_bytes(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(text_col), F.lit("")).cast("binary")


def hash_to_unit_interval(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in ``[0, 1)``."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2**53


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES`` unless the session already sets a limit.

    Each task holds several off-heap copies of a batch, and Spark's default is ten times as large.
    The setting is not restored because plans are evaluated lazily, after they are returned.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def with_kernel_columns(
    df: DataFrame,
    text_col: str,
    schema: str,
    kernel: Kernel,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to the full texts in ``text_col`` and add the columns in ``schema``.

    Only the text column is serialized to Python, and no shuffle is needed. To bound memory usage,
    each kernel call receives at most ``chunk_bytes`` of text, or a single oversized text.
    """
    limit_arrow_batch_size(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)

    def run_kernel(batch: pa.Array) -> pa.Array:
        result_chunks = [pa.array([], arrow_type)]
        for chunk in chunk_by_bytes(batch, chunk_bytes):
            results = kernel(batch[chunk].to_pylist())
            columns = [
                pa.array(values, field.type)
                for values, field in zip(results, arrow_type)
            ]
            result_chunks.append(
                pa.StructArray.from_arrays(columns, fields=list(arrow_type))
            )
        return pa.concat_arrays(result_chunks)

    # Mark the UDF nondeterministic so Spark does not rerun the kernel for a filter on its result.
    return with_struct_fields(
        df,
        F.arrow_udf(run_kernel, return_type).asNondeterministic()(utf8_bytes(text_col)),
    )


def chunk_by_bytes(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices covering at most ``chunk_bytes`` each. An oversized text gets its own slice."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + chunk_bytes, "right") - 1,
        )
        yield slice(start, end)
        start = end
