"""Read and write JSON metadata exports.

Each export version is stored in ``<root>/<version>``. It contains ``scene.json``,
``sample.json``, ``sample_data.json`` and so on, each a single file or a folder of part files, in
one of two layouts:

``array``
    Each file is one JSON array. Files are not splittable, so large tables need many part files.
``lines``
    One object per line (JSON Lines). Files of any size can be split across tasks.

Part files may be gzipped, which makes them unsplittable in either layout.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from roadworthy.dataset import Dataset
from roadworthy.schemas import (
    BIGINT,
    BOOLEAN,
    EXPORT_SCHEMAS,
    FEED_SCHEMAS,
    STRING,
    build_schema,
)
from roadworthy.session import map_concurrently
from roadworthy.sources.parquet import table_path
from roadworthy.toolkit import files
from roadworthy.toolkit.frames import create_small_dataframe
from roadworthy.toolkit.joins import lookup_join

LAYOUTS = ("array", "lines")
# An array is parsed in one piece, so roll over to a new file at this size.
CHARACTERS_PER_ARRAY = 16_000_000
# Gzipped files are not splittable, so roll over to a new file after this many lines.
LINES_PER_GZIP = 50_000

# A generated row number packs a file block index (high bits) and a position within it (low bits).
_BLOCKS, _PLACES = 2**31, 2**32

_STRICT_JSON_OPTIONS = {"mode": "FAILFAST", "allowSingleQuotes": "false"}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def _path(root: str, version: str, table: str) -> str:
    return f"{root}/{version}/{table.removeprefix('raw_')}.json"


def _check_layout(layout: str) -> None:
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}, got {layout!r}")


def read_export(
    spark: SparkSession,
    root: str,
    version: str,
    layout: str | None = None,
    delivery: int | None = None,
) -> Dataset:
    """Read the eight tables of an export with their declared schemas.

    Undeclared fields are ignored and missing fields are read as null. A missing table raises
    immediately. Malformed JSON fails the job that reads it, as does any file that does not fully
    match ``layout``. By default, the layout is detected from one of the table's files.

    If ``delivery`` is given, feed rows without a load order get that delivery and a row number
    ordered by file name and position in the file, so the last row for each token takes precedence.
    """
    if layout is not None:
        _check_layout(layout)
    paths = {table: _path(root, version, table) for table in EXPORT_SCHEMAS}
    missing = [path for path in paths.values() if not files.exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"the export lacks {', '.join(missing)}")

    def read_table(table: str) -> DataFrame:
        is_array = (layout or _detect_layout(spark, paths[table])) == "array"
        df = _parse_json(
            spark.read.text(paths[table], wholetext=is_array),
            EXPORT_SCHEMAS[table],
            is_array,
        )
        if delivery is not None and table in FEED_SCHEMAS:
            df = _with_row_numbers(df).fillna({"delivery": delivery})
        return df.select(*EXPORT_SCHEMAS[table].names)

    return Dataset(read_table)


def _parse_json(text_df: DataFrame, schema: StructType, is_array: bool) -> DataFrame:
    """Parse whole files or lines into records with ``_file``, ``_block`` and ``_place`` columns.

    Spark's parser ignores trailing content after the first value. To detect it, each input is
    wrapped in an object ending in a sentinel field that is only reached if all of the input is
    parsed. The wrapper's field names are randomised so the input cannot spoof them.
    """
    records_field = f"rows_{uuid4().hex[:8]}"
    sentinel_field = f"end_{uuid4().hex[:8]}"
    prefix, suffix = ("", "") if is_array else ("[", "]")
    text = F.ltrim("value", F.lit("\ufeff \t\r\n"))
    wrapped = F.concat(
        F.lit(f'{{"{records_field}":{prefix}'),
        text,
        F.lit(f'{suffix},"{sentinel_field}":true}}'),
    )
    wrapper_schema = build_schema(
        **{records_field: ArrayType(schema), sentinel_field: BOOLEAN}
    )
    parsed_df = text_df.where(text != "").select(
        F.from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS).alias("parsed"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        (F.monotonically_increasing_id() % _PLACES).alias("line"),
    )

    records = F.col("parsed")[records_field]
    if is_array:
        expected = "one array of objects"
        matches_layout = F.forall(records, lambda row: row.isNotNull())
    else:
        expected = "one object per line"
        matches_layout = (F.size(records) == 1) & F.isnotnull(F.get(records, 0))
    is_valid = F.col("parsed")[sentinel_field] & matches_layout
    error = F.raise_error(
        F.format_string(f"MALFORMED_RECORD: %s must hold {expected}", "_file")
    )
    position = F.col("pos" if is_array else "line").alias("_place")
    return parsed_df.select(
        "*", F.posexplode(F.when(is_valid, records).otherwise(error))
    ).select("col.*", "_file", "_block", position)


def _with_row_numbers(rows: DataFrame) -> DataFrame:
    """Fill null ``row_no`` values in file, block and position order, regardless of partitioning."""
    spark = rows.sparkSession
    paths = sorted(rows.inputFiles())
    blocks_per_file = _BLOCKS // max(len(paths), 1)
    # A URI without a host can appear as either scheme:///path or scheme:/path.
    block_offsets = [
        (uri, file_index * blocks_per_file)
        for file_index, path in enumerate(paths)
        for uri in {path, path.replace(":///", ":/", 1)}
    ]
    block_offsets = create_small_dataframe(
        spark, block_offsets, build_schema(_file=STRING, _first_block=BIGINT)
    )

    # Lower bound on the split size Spark uses when reading files.
    min_split_bytes = min(
        spark._jconf.filesMaxPartitionBytes(), spark._jconf.filesOpenCostInBytes()
    )
    block_index = F.floor(F.col("_block") / max(min_split_bytes, 1))
    row_offset = F.when(
        block_index < blocks_per_file, (block_index + F.col("_first_block")) * _PLACES
    )
    error = F.raise_error(F.format_string("cannot number the rows of %s", "_file"))
    return lookup_join(rows, block_offsets, ["_file"], "left", measure=True).withColumn(
        "row_no", F.coalesce("row_no", row_offset + F.col("_place"), error)
    )


def _detect_layout(spark: SparkSession, path: str) -> str:
    """Detect the layout from the text preceding the first object in one of the files."""
    chunks_df = spark.read.text(path, lineSep="{")
    first_chunk = chunks_df.where(F.col("_metadata.file_block_start") == 0).first()
    return "array" if first_chunk and "[" in first_chunk.value else "lines"


def write_export(
    export: Dataset, root: str, version: str, layout: str = "lines", gzip: bool = False
) -> None:
    """Write the eight tables as a new export version. Existing data is never overwritten."""
    _check_layout(layout)
    options = {**_GZIP_OPTIONS, "maxRecordsPerFile": LINES_PER_GZIP} if gzip else {}

    def write_table(table: str) -> None:
        if layout == "lines":
            export[table].write.options(**options).json(_path(root, version, table))
        else:
            _write_arrays(
                export[table],
                _path(root, version, table),
                CHARACTERS_PER_ARRAY,
                options,
            )

    map_concurrently(export.raw_scene.sparkSession, write_table, EXPORT_SCHEMAS)


def export_as_json(
    spark: SparkSession,
    folder: str,
    root: str,
    version: str,
    layout: str = "lines",
    gzip: bool = False,
) -> None:
    """Convert the export in a Parquet folder to JSON, including undeclared fields."""
    export = Dataset(lambda name: spark.read.parquet(table_path(folder, name)))
    write_export(export, root, version, layout, gzip)


def _write_arrays(
    rows: DataFrame, path: str, characters_per_array: int, options: dict
) -> None:
    """Write one JSON array per file. Spark only writes JSON Lines, so tasks build the arrays."""

    def to_json_array(objects: pa.Array) -> pa.RecordBatch:
        body = pc.binary_join(
            pa.ListArray.from_arrays([0, len(objects)], objects), ",\n"
        )
        return pa.record_batch(
            {"value": pc.binary_join_element_wise("[", body, "]", "\n")}
        )

    def chunk_into_arrays(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = pa.array([], pa.string())
        for batch in batches:
            buffer = pa.concat_arrays([buffer, batch[0].cast(pa.string())])
            while True:
                cumulative_sizes = np.cumsum(pc.binary_length(buffer))
                split_index = (
                    np.searchsorted(cumulative_sizes, characters_per_array) + 1
                )
                if split_index >= len(buffer):
                    break
                yield to_json_array(buffer[:split_index])
                buffer = buffer[split_index:]
        yield to_json_array(buffer)

    arrays_df = rows.select(F.to_json(F.struct("*"))).mapInArrow(
        chunk_into_arrays, "value string"
    )
    arrays_df.write.options(**options).option("maxRecordsPerFile", 1).text(path)
