"""Tests for versioned Parquet table updates and job scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from roadworthy.schemas import INT, STRING, build_schema
from roadworthy.sources import table as table_module
from roadworthy.sources.table import VersionedTable
from roadworthy.toolkit.frames import create_small_dataframe
from roadworthy.toolkit.scratch import scratch_space, get_checkpoint_dir
from tests.compare import assert_same_rows

SCHEMA = build_schema(token=STRING, value=INT)


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_small_dataframe(spark, pairs, SCHEMA)


@pytest.fixture
def table(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path / "table"), SCHEMA)
    table.replace(rows(("x", 1), ("y", 2)))
    return table


def test_create_preserves_existing_rows(table):
    table.create()
    assert_same_rows(table.read(), [("x", 1), ("y", 2)])


def test_patch_inserts_upserts_and_deletes_by_key(table, rows):
    table.patch("first", upsert=rows(("y", None), (None, 4)), insert=rows(("z", 3)))
    deleted_df = rows(("x", 0), ("z", 0))
    table.patch(
        "second", remove=deleted_df, upsert=rows((None, 5)), insert=rows(("z", 6))
    )
    assert_same_rows(table.read(), [("y", None), ("z", 6), (None, 5)])
    assert_same_rows(
        table.read(before="second"), [("x", 1), ("y", None), ("z", 3), (None, 4)]
    )


def test_exchange_reports_changes_without_table_scan(table, rows):
    inserted_df = rows(("x", 5), ("z", 6))
    deleted_df = rows(("x", 1))
    table.exchange(
        "swap",
        inserted_df.union(deleted_df).withColumn("withdrawn", F.col("value") == 1),
    )
    table.rewrite()
    assert_same_rows(table.read(), [("x", 5), ("y", 2), ("z", 6)])
    for actual_df, expected_df in zip(table.changes("swap"), (inserted_df, deleted_df)):
        assert_same_rows(actual_df, expected_df.collect())
        assert all("patch-swap" in file for file in actual_df.inputFiles())
    assert table.latest_label() == "swap"


def test_patch_is_idempotent_per_label(table, rows):
    table.patch("batch-0", upsert=rows(("x", 10)))
    table.patch("batch-0", upsert=rows(("x", 20)))
    assert_same_rows(table.read(), [("x", 10), ("y", 2)])


def test_rejects_path_traversal_in_label(table, rows):
    with pytest.raises(ValueError, match="label"):
        table.patch("../elsewhere", insert=rows())


def test_failed_write_preserves_data_and_allows_retry(table, rows):
    failing_df = table.read().withColumn(
        "value", F.raise_error("disk full").cast("int")
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df, "load")
    assert_same_rows(table.read(), [("x", 1), ("y", 2)])
    table.replace(table.read().union(rows(("z", 3))), "load")
    assert_same_rows(table.read(), [("x", 1), ("y", 2), ("z", 3)])


def test_ignores_uncommitted_files(table, rows):
    marker_option = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    rows(("x", 99)).write.option(marker_option, False).parquet(
        f"{table.path}/00000002-full-load"
    )
    assert not table.has("load")
    table.patch("load", insert=rows(("z", 3)))
    assert_same_rows(table.read(), [("x", 1), ("y", 2), ("z", 3)])


def test_snapshot_is_isolated_from_later_writes(table, rows):
    snapshot_df = table.read()
    table.replace(rows())
    assert_same_rows(snapshot_df, [("x", 1), ("y", 2)])


def test_compacts_accumulated_patches(table, rows, monkeypatch):
    monkeypatch.setattr(table_module, "MIN_PATCHES", 2)
    for step in range(4):
        table.patch(f"step-{step}", upsert=rows(("x", step)), remove=rows(("y", 0)))
    kinds = [version.kind for version in table.versions()]
    assert kinds == ["full", "patch", "patch", "full", "patch", "patch"]
    assert_same_rows(table.read(), [("x", 3)])


def test_small_patches_do_not_compact_large_table(spark, table, rows, monkeypatch):
    monkeypatch.setattr(table_module, "MIN_PATCHES", 1)
    table.replace(
        spark.range(20_000).selectExpr("md5(string(id)) AS token", "1 AS value")
    )
    for step in range(3):
        table.patch(upsert=rows(("x", step)))
    assert [version.kind for version in table.versions()[2:]] == ["patch"] * 3


def test_scratch_space_removes_only_its_own_directory(spark, rows):
    with scratch_space(spark) as outer:
        staged_df = outer.stage(rows(("x", 1)))
        with scratch_space(spark) as inner:
            inner.stage(rows(("y", 2)))
        assert inner.path.startswith(get_checkpoint_dir(spark))
        assert not Path(inner.path.removeprefix("file:")).exists()
        assert_same_rows(staged_df, [("x", 1)])


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_replace_supports_special_characters_in_column_names(spark, tmp_path, rows):
    df = rows(("x", 1)).toDF("meta.url", "back`tick")
    table = VersionedTable(spark, str(tmp_path), df.schema)
    table.replace(df)
    assert table.read().collect() == df.collect() and table.read().columns == df.columns
