"""Helpers for aliasing columns, building literals and unpivoting columns into rows."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key."""
    return [column.alias(name) for name, column in columns.items()]


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal from one JSON string, avoiding the per-element calls of ``lit``."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Explode records into one row each. Values may be column expressions or literals."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return F.inline(F.array(*structs))
