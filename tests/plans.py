"""Helpers for inspecting physical plans, including those of a job's intermediate actions."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

from roadworthy.session import session_settings


def plan_tree(df: DataFrame) -> str:
    """Return the physical plan as a string with one node per line."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Record the physical plan of every write, checkpoint and other action in a ``with`` block."""
    plans, df_class = [], type(spark.range(0))

    def record_plan(action):
        def wrapper(df, *args, **kwargs):
            plans.append(plan_tree(df))
            return action(df, *args, **kwargs)

        return wrapper

    full_path_settings = {"spark.sql.maxMetadataStringLength": "10000"}
    with session_settings(
        spark, full_path_settings
    ), pytest.MonkeyPatch.context() as patch:
        for name in (
            "checkpoint",
            "collect",
            "count",
            "isEmpty",
            "toArrow",
            "approxQuantile",
        ):
            patch.setattr(df_class, name, record_plan(getattr(df_class, name)))
        patch.setattr(df_class, "write", property(record_plan(df_class.write.fget)))
        yield plans


def get_downstream_nodes(plans: list[str], path: str) -> list[list[str]]:
    """Return the downstream plan nodes for each file scan of ``path``, nearest first."""
    nodes_per_scan = []
    for plan in plans:
        ancestors: dict[int, str] = {}
        for line in filter(str.strip, plan.splitlines()):
            depth = re.match(r"[ :+-]*", line).end()
            ancestors = {
                level: node for level, node in ancestors.items() if level < depth
            }
            if "FileScan" in line and path in line:
                nodes_per_scan.append(list(reversed(ancestors.values())))
            ancestors[depth] = line[depth:]
    return nodes_per_scan


def shuffles(route: list[str]) -> int:
    """Count the shuffle exchanges in a list of plan nodes."""
    return sum(node.startswith("Exchange ") for node in route)
