from __future__ import annotations

import os
from pathlib import Path

import pytest

from roadworthy.session import build_session
from tests import fleets
from tests.running import large_scale_paths


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "3",
            "spark.driver.memory": "4g",
            # Thousands of tiny jobs run faster without the optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.sql.codegen.cache.maxEntries": "2000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def at_scale(spark):
    with large_scale_paths(spark):
        yield


def sample_data(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def fleet_dir() -> str:
    """A small, realistic fleet dataset."""
    return sample_data("sf0.001")


@pytest.fixture(scope="session")
def larger_fleet_dir() -> str:
    """A fleet dataset with enough scenes for statistics."""
    return sample_data("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """A fleet dataset with every kind of data quality issue."""
    return fleets.write_tables(
        tmp_path_factory.mktemp("messy"), **fleets.make_messy_fleet(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A dataset in which every table is empty."""
    return fleets.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory) -> str:
    """Five scenes whose scores can be calculated by hand."""
    return fleets.write_tables(
        tmp_path_factory.mktemp("worked"), **fleets.worked_example()
    )


@pytest.fixture
def folder_with(tmp_path_factory):
    """Return a data directory factory. Omitted tables are empty and omitted columns are null."""
    return lambda **tables: fleets.write_tables(
        tmp_path_factory.mktemp("data"), **tables
    )
