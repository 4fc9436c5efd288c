"""Exact per-field statistics for validating a table after a format conversion."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadworthy.functions.numbers import total
from roadworthy.schemas import BOOLEAN, INT, STRING, build_schema
from roadworthy.toolkit.frames import create_small_dataframe, union_by_name


def profile_fields(
    tables: Mapping[tuple[str, ...], DataFrame], label_columns: Sequence[str]
) -> DataFrame:
    """Return the row, null and distinct counts and total string bytes for each field of each table.

    The keys of ``tables`` populate ``label_columns`` in the output. Each table is read once,
    and all fields share one shuffle.
    """
    fields, unpivoted_tables = [], []
    for key, df in tables.items():
        string_values = F.array(*(F.col(name).cast("string") for name in df.columns))
        unpivoted = df.select(F.posexplode(string_values).alias("field", "value"))
        unpivoted_tables.append(
            unpivoted.withColumn("field", F.col("field") + len(fields))
        )
        for field in df.schema:
            fields.append((len(fields), *key, field.name, field.dataType == STRING))
    label_types = dict.fromkeys([*label_columns, "column_name"], STRING)
    spark = unpivoted_tables[0].sparkSession
    field_metadata = create_small_dataframe(
        spark, fields, build_schema(field=INT, **label_types, is_text=BOOLEAN)
    )

    value, count = F.col("value"), F.col("count")
    field_stats = (
        union_by_name(unpivoted_tables)
        .groupBy("field", value)
        .count()
        .groupBy("field")
        .agg(
            total(count).alias("row_count"),
            total(F.when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            total(count * F.octet_length(value)).alias("bytes"),
        )
    )
    return (
        field_metadata.join(field_stats, "field", "left")
        .fillna(0)
        .withColumn("total_bytes", F.when(F.col("is_text"), F.col("bytes")))
        .drop("field", "is_text", "bytes")
    )
