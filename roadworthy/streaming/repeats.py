"""Two deduplication strategies that handle any number of duplicates, however late they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadworthy.operators.merge import merge_aggregates
from roadworthy.schemas import BIGINT, LOAD_ORDER, build_schema
from roadworthy.sources.table import VersionedTable
from roadworthy.toolkit.joins import broadcast_if_it_fits, prefilter

# Bitmap of the row numbers seen in each delivery, stored as one 64-bit word per row.
SEEN_ROWS_SCHEMA = build_schema(delivery=BIGINT, word=BIGINT, bits=BIGINT)

# Maximum number of tasks that the duplicates of one row are spread across.
NUM_SALT_BUCKETS = 64


def deduplicate_stream(stream: DataFrame, *columns: str) -> DataFrame:
    """Emit each distinct value of a feed's ``columns`` once, in the first batch that contains it.

    A single deduplication would send all duplicates of a value to one task. To avoid that skew,
    rows are first salted by load order and deduplicated within each salt bucket.
    """
    salted = stream.select(
        *columns, F.pmod(F.hash(*LOAD_ORDER), F.lit(NUM_SALT_BUCKETS))
    )
    return salted.dropDuplicates().select(*columns).dropDuplicates()


def deduplicate_batch(
    batch: DataFrame, seen_table: VersionedTable, label: str
) -> DataFrame:
    """Record each ``(delivery, row_no)`` in ``seen_table`` and return the previously unseen rows.

    Uses one bit per row, as there are too many captures to keep a state store entry for each.
    """
    key_columns = ["delivery", "word"]
    bit_index = F.pmod("row_no", F.lit(64)).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    rows = batch.withColumn("word", F.shiftright("row_no", 6))
    seen_bits = prefilter(
        seen_table.read(before=label), batch.select("delivery").distinct()
    )
    batch_bits = rows.select(*key_columns, bit_mask.alias("bits"))
    seen_table.patch(
        label,
        upsert=merge_aggregates(seen_bits, batch_bits, key_columns, bits=F.bit_or),
    )
    return (
        rows.distinct()
        .join(broadcast_if_it_fits(seen_bits), key_columns, "left")
        .where(F.col("bits").isNull() | (F.getbit("bits", bit_index) == 0))
        .select(*batch.columns)
    )
