"""Test helpers for forcing large-scale code paths and running jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from roadworthy.session import session_settings
from roadworthy.sources import table
from roadworthy.toolkit import joins, vocabulary


@contextmanager
def large_scale_paths(
    spark: SparkSession, nothing_fits: bool = False
) -> Iterator[None]:
    """Force small test tables through the code paths used for large tables.

    Tables are broadcast only after a size check, sorts produce many partitions, hot keys are
    salted, most names fall outside the bitmask vocabulary and patched tables are compacted.
    With ``nothing_fits``, size-checked broadcasts are disabled too.
    """
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1" if nothing_fits else "0",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "5",
    }
    with session_settings(spark, settings), pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "ROWS_PER_SLICE", 5)
        patch.setattr(joins, "ESTIMATE_FRACTION", 1.0)
        patch.setattr(joins, "MAX_SALTED_KEYS", 3)
        patch.setattr(table, "MIN_PATCHES", 1)
        patch.setattr(vocabulary, "MAX_NAMES", 3)
        yield


def run_jobs_concurrently(
    request: pytest.FixtureRequest, run_job: Callable
) -> dict[object, Future]:
    """Call ``run_job(job)`` for each selected test using the fixture and return futures by job.

    Query planning dominates the runtime on small tables, so running jobs serially would be slow.
    """
    selected = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    jobs = [test.callspec.params["job"] for test in selected]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {job: pool.submit(run_job, job) for job in jobs}
