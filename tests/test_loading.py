"""Tests for reading and loading exports: upserts, quarantined rows, and failure recovery."""

import json
import shutil
from dataclasses import replace
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from roadworthy.config import DEFAULT
from roadworthy.dataset import Dataset
from roadworthy.operators import incremental
from roadworthy.operators.ingest import RejectedRowsError
from roadworthy.operators.merge import replaced
from roadworthy.operators.scoring import score_scenes
from roadworthy.plans import exports, exports_sql, loads, loads_sql, runs, runs_sql
from roadworthy.schemas import EXPORT_SCHEMAS, FEED_SCHEMAS, STORE_SCHEMAS
from roadworthy.session import session_settings
from roadworthy.sources import json_export
from roadworthy.sources.parquet import read_parquet
from roadworthy.sources.store import Store, open_dataset
from roadworthy.toolkit.frames import union_by_name
from tests.compare import assert_matches_sql, assert_same_rows
from tests.fleets import make_messy_fleet, make_rows, write_plain_export
from tests.plans import plan_tree, recorded_plans, get_downstream_nodes, shuffles
from tests.running import large_scale_paths

UPSERT_SQL_BY_TABLE = {
    "scenes": loads_sql.UPSERT_SCENES,
    "samples": loads_sql.UPSERT_SAMPLES,
    "sensor_data": loads_sql.UPSERT_SENSOR_DATA,
    "annotations": loads_sql.UPSERT_ANNOTATIONS,
}


@pytest.fixture
def store(spark, messy_dir, tmp_path):
    return Store.copy_of(spark, messy_dir, str(tmp_path / "store"))


@pytest.fixture
def export(spark, messy_dir):
    return read_parquet(spark, messy_dir)


def assert_fully_loaded(store, data_dir):
    for name, sql in UPSERT_SQL_BY_TABLE.items():
        assert_matches_sql(open_dataset(store.spark, store.path)[name], sql, data_dir)


def filter_deliveries(export, condition):
    return Dataset(
        lambda name: (
            export[name].where(condition) if name in FEED_SCHEMAS else export[name]
        )
    )


@pytest.mark.parametrize("layout", json_export.LAYOUTS)
def test_json_round_trip_with_detected_layout(
    spark, export, tmp_path, layout, monkeypatch
):
    monkeypatch.setattr(json_export, "CHARACTERS_PER_ARRAY", 5_000)
    json_export.write_export(export, str(tmp_path), "v1", layout)
    read_back = json_export.read_export(spark, str(tmp_path), "v1")
    for name in EXPORT_SCHEMAS:
        assert_same_rows(read_back[name], export[name].collect())
    if layout == "array":
        arrays = [json.loads(part.read_text()) for part in tmp_path.glob("v1/*/part-*")]
        assert all(isinstance(array, list) for array in arrays)
        sizes = [
            len(part.read_text())
            for part in tmp_path.glob("v1/sample_data.json/part-*")
        ]
        assert 5_000 <= max(sizes) < 5_500


def test_export_without_load_order_uses_file_order(spark, tmp_path):
    write_plain_export(tmp_path / "v1")
    for _ in range(2):
        result = runs.ingest(spark, str(tmp_path), "v1", str(tmp_path / "store"))
        assert_same_rows(
            result.ranking, [(1, "A", 16.7, 100.0, 50.0, 100.0, 4.3, 59.6)]
        )
        assert (result.scene_count, result.mean_drs) == (1, 59.6)
    assert (
        open_dataset(spark, str(tmp_path / "store")).scenes.first().name == "corrected"
    )


def test_missing_table_error_includes_file_name(spark, tmp_path):
    write_plain_export(tmp_path / "v1", without="instance")
    with pytest.raises(FileNotFoundError, match="instance.json"):
        json_export.read_export(spark, str(tmp_path), "v1")


# Intentionally malformed inputs: truncated JSON, type mismatches, or trailing content after a value.
@pytest.mark.parametrize(
    ("text", "layout"),
    [
        ('[{"token": "a1"}, {"tok', None),
        ('{"token": "a1", "timestamp": "noon"}', None),
        ('[{"token":"a"}] ,{"token":"b"}, oops {{{', None),
        ('[{"token":"a"}]\n[{"token":"b"}]', None),
        ('[{"token":"a"}]} [{"token":"b"}]', None),
        ('[{"token":"a"}, null]', None),
        ('{"token":"a"}\n{"token":"b"}{"token":"c"}', None),
        ('{"token":"a"},{"token":"b"}', None),
        ('{"token":"a"},null', None),
        ('{"token":"d"} junk', None),
        ('{"token":"a"}\n{"token":"b"}', "array"),
    ],
)
def test_malformed_json_fails_before_writing_to_store(spark, tmp_path, text, layout):
    write_plain_export(tmp_path / "v1")
    (tmp_path / "v1" / "sample.json").write_text(text)
    export = json_export.read_export(spark, str(tmp_path), "v1", layout, delivery=0)
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        export.raw_sample.count()
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        runs.ingest(spark, str(tmp_path), "v1", str(tmp_path / "store"), layout=layout)
    assert not (tmp_path / "store").exists()


def create_export_with_scene_parts(spark, root, *parts):
    write_plain_export(root / "v1", without="scene")
    (root / "v1" / "scene.json").mkdir()
    for index, text in enumerate(parts):
        (root / "v1" / "scene.json" / f"part {index}é.json").write_text(text)
    return json_export.read_export(spark, str(root), "v1", delivery=0)


@pytest.mark.parametrize("lines", [1, 30])
def test_rejects_directory_with_mixed_layouts(spark, tmp_path, lines):
    parts = '[{"token": "a"}, {"token": "b"}]', '{"token": "c"}\n' * lines
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        create_export_with_scene_parts(spark, tmp_path, *parts).raw_scene.count()


@pytest.mark.parametrize("layout", json_export.LAYOUTS)
def test_row_numbers_follow_file_name_and_position_regardless_of_file_size(
    spark, tmp_path, layout
):
    token_ranges = range(2), range(2, 300), range(300, 340)
    parts = [
        [{"token": f"{number:03}"} for number in token_range]
        for token_range in token_ranges
    ]
    serialize = (
        json.dumps
        if layout == "array"
        else lambda part: "\r\n\n".join(map(json.dumps, part))
    )
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.files.openCostInBytes": "100",
    }
    with session_settings(spark, split_conf):
        export = create_export_with_scene_parts(
            spark, tmp_path, *(f"\ufeff{serialize(p)}" for p in parts)
        )
        rows = sorted(export.raw_scene.select("row_no", "token").collect())
    assert [int(row.token) for row in rows] == list(
        range(len({row.row_no for row in rows}))
    )
    assert len(rows) == 340


def test_load_is_idempotent_and_leaves_source_unchanged(store, export, messy_dir):
    source_paths = sorted(Path(messy_dir).rglob("*"))
    for _ in range(2):
        loads.load_export(store, export)
        assert_fully_loaded(store, messy_dir)
        assert_matches_sql(
            store.quarantine.listing(), exports_sql.INGEST_REJECTS, messy_dir
        )
    assert sorted(Path(messy_dir).rglob("*")) == source_paths


def test_second_load_inserts_no_rows(spark, store, messy_dir):
    loads.load_store(spark, messy_dir, store_dir=store.path)
    for row in loads.load_store(spark, messy_dir, store_dir=store.path).collect():
        assert (
            row.inserted == 0 and row.replaced > 0 and row.rows_after == row.rows_before
        )


def test_rejected_rows_are_quarantined_with_all_columns(store, export, messy_dir):
    loads.load_export(store, export, tables=["sensor_data"])
    rejected_rows_sql = f"""
        SELECT * EXCLUDE (channel, modality) FROM ({exports_sql.VALIDATED_CAPTURES})
        WHERE reason IS NOT NULL
    """
    assert_matches_sql(
        store.quarantine.read("raw_sample_data"), rejected_rows_sql, messy_dir
    )


def test_strict_mode_fails_before_any_write(spark, export, messy_dir, tmp_path):
    with pytest.raises(
        RejectedRowsError, match=r"\d+ unknown_sensor in raw_sample_data"
    ):
        loads.load_export(Store(spark, str(tmp_path / "store")), export, strict=True)
    with pytest.raises(RejectedRowsError):
        exports.ingest_rejects(
            spark, messy_dir, quarantine_dir=str(tmp_path / "q"), strict=True
        )
    assert not list(tmp_path.iterdir())


def test_lidar_threshold_determines_valid_flag_on_load(spark, folder_with):
    point_counts = make_rows(
        "num_lidar_pts num_radar_pts", (4, 0), (5, 0), (None, 1), (4, None)
    )
    config = replace(DEFAULT, min_lidar_points=5)
    flagged_df = exports.annotation_flags(
        spark, folder_with(raw_sample_annotation=point_counts), config
    )
    assert [row.valid_flag for row in sorted(flagged_df.collect())] == [
        False,
        True,
        True,
        None,
    ]


def test_load_resumes_after_repeated_interruptions(spark, store, export, messy_dir):
    for stop_point in [(-1, "scenes"), (3, "annotations"), (10, "sensor_data")]:
        with pytest.raises(loads.LoadStopped):
            loads.load_deliveries(
                Store(spark, store.path),
                export,
                "v1",
                should_stop=lambda *step: step == stop_point,
            )
        delivery, name = stop_point
        assert not any(
            f"v1-delivery-{delivery}-" in v.path for v in store.table(name).versions()
        )
        assert (
            export[name].join(store.table(name).read(), "token", "left_anti").isEmpty()
        )
    loads.load_deliveries(Store(spark, store.path), export, "v1")
    assert_fully_loaded(store, messy_dir)
    assert_matches_sql(
        store.quarantine.listing(), exports_sql.INGEST_REJECTS, messy_dir
    )
    assert [len(store.table(name).versions()) for name in STORE_SCHEMAS] == [4, 4, 4, 4]


def test_deliveries_are_skipped_only_if_unchanged_since_last_load(
    spark, folder_with, tmp_path
):
    store = Store(spark, str(tmp_path / "store"))

    def load_scenes(*scene_rows):
        data_dir = folder_with(
            raw_scene=make_rows("delivery row_no token name", *scene_rows)
        )
        deliveries = loads.load_deliveries(store, read_parquet(spark, data_dir), "v1")
        return deliveries, dict(store.rows("scenes").select("token", "name").collect())

    initial = [(1, 1, "A", "draft"), (1, 2, "B", "typo"), (2, 1, "A", "final")]
    assert load_scenes(*initial) == (([1, 2], []), {"A": "final", "B": "typo"})
    versions = store.table("scenes").versions()
    assert (
        load_scenes(*initial[::-1])[0] == ([], [1, 2])
        and store.table("scenes").versions() == versions
    )
    assert load_scenes(initial[0], (1, 2, "B", "mended"), initial[2])[1] == {
        "A": "final",
        "B": "mended",
    }
    assert load_scenes(*initial) == (([1, 2], []), {"A": "final", "B": "typo"})
    assert load_scenes(*initial, (3, 1, "B", "new")) == (
        ([3], [1, 2]),
        {"A": "final", "B": "new"},
    )


def test_empty_export_writes_no_table_versions(store, export):
    empty_export = filter_deliveries(export, F.lit(False))
    loads.load_export(store, empty_export)
    loads.load_deliveries(store, empty_export, "v1")
    runs.load_and_rescore(store, empty_export)
    assert [store.table(name).versions() for name in STORE_SCHEMAS] == [[]] * 4


def test_small_export_is_written_as_patch(spark, fleet_dir, folder_with):
    store = Store.copy_of(spark, fleet_dir)
    row_count = store.rows("samples").count()
    token = store.rows("samples").first().token
    updates = make_rows(
        "delivery row_no token", (1, 1, token), (1, 2, "new"), (1, 3, "new")
    )
    with pytest.MonkeyPatch.context() as monkeypatch:
        # The table is so small that even two rows would otherwise trigger a full rewrite.
        monkeypatch.setattr(loads, "REWRITE_SHARE", 1)
        counts_df = loads.load_store(
            spark, folder_with(raw_sample=updates), store_dir=store.path
        )
    assert counts_df.where("table_name = 'samples'").first()[1:] == (
        row_count,
        3,
        0,
        0,
        1,
        1,
        row_count + 1,
    )
    (version,) = store.table("samples").versions()
    assert version.kind == "patch" and spark.read.parquet(version.path).count() == 3


def test_load_without_broadcast_shuffles_target_table_once(spark, store, export):
    with large_scale_paths(spark, nothing_fits=True), recorded_plans(spark) as plans:
        loads.load_export(store, export, tables=["sensor_data"])
    assert [
        shuffles(nodes) for nodes in get_downstream_nodes(plans, "/sensor_data.parquet")
    ] == [1]


def test_read_after_resumed_load_requires_no_shuffle(spark, store, export, messy_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with pytest.raises(loads.LoadStopped):
            loads.load_deliveries(
                store, export, "v1", should_stop=lambda delivery, _: delivery == 10
            )
        loads.load_deliveries(store, export, "v1")
        assert not any(
            "Exchange" in plan_tree(store.rows(name)) for name in STORE_SCHEMAS
        )
    assert_fully_loaded(store, messy_dir)


def test_score_history_matches_rescoring_after_each_of_many_deliveries(
    spark, folder_with
):
    fleet = make_messy_fleet(seed=7)
    for feed in FEED_SCHEMAS:
        load_order = (
            {"delivery": index * 37 % 211, "row_no": index} for index in count()
        )
        fleet[feed] = [
            row | order_fields for row, order_fields in zip(fleet[feed], load_order)
        ]
    data_dir = folder_with(**fleet)
    history_df = runs.score_history(spark, data_dir)
    assert history_df.count() > 200
    assert_matches_sql(history_df, runs_sql.SCORE_HISTORY, data_dir)


@pytest.mark.parametrize("present", [[], ["samples"]])
@pytest.mark.parametrize("in_place", [False, True])
def test_creates_missing_tables(spark, worked_dir, tmp_path, present, in_place):
    for name in present:
        shutil.copytree(f"{worked_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    counts_df = loads.create_tables(spark, str(tmp_path), in_place)
    assert_same_rows(
        counts_df, [(name, 10 if name in present else 0) for name in STORE_SCHEMAS]
    )
    existing_tables = [
        name
        for name in STORE_SCHEMAS
        if Store(spark, str(tmp_path)).table(name).exists()
    ]
    assert existing_tables == (list(STORE_SCHEMAS) if in_place else present)


def test_compaction_preserves_rows_and_supersedes_old_versions(
    store, export, messy_dir
):
    loads.load_deliveries(store, export, "v1")
    old_paths = [
        version.path
        for name in STORE_SCHEMAS
        for version in store.table(name).versions()
    ]
    assert store.compact() == old_paths
    assert_fully_loaded(store, messy_dir)
    active_files = [
        file for name in STORE_SCHEMAS for file in store.read()[name].inputFiles()
    ]
    assert not any(path in file for path in old_paths for file in active_files)


def test_reassigned_row_affects_only_old_and_new_scenes(spark, worked_dir, folder_with):
    existing = read_parquet(spark, worked_dir)
    updates = read_parquet(
        spark, folder_with(annotations=[{"token": "row-0", "sample_token": "c1"}])
    )
    changes = Dataset(
        lambda name: union_by_name(
            [updates[name], replaced(existing[name], updates[name])]
        )
    )
    assert_same_rows(
        incremental.find_affected_scenes(changes, existing.samples), [("A",), ("C",)]
    )


def test_incremental_scores_match_full_recompute_after_load_without_rescoring(
    store, export
):
    delivery = F.col("delivery")
    runs.load_and_rescore(store, filter_deliveries(export, delivery == -1))
    loads.load_export(store, filter_deliveries(export, delivery == 2))
    runs.load_and_rescore(store, filter_deliveries(export, F.lit(False)))
    assert_same_rows(store.scores().read(), score_scenes(store.read()).collect())
    runs.load_and_rescore(store, filter_deliveries(export, delivery > 2))
    assert_same_rows(store.scores().read(), score_scenes(store.read()).collect())
    kinds = [version.kind for version in store.scores().versions()]
    assert kinds == ["full", "patch", "full", "patch", "patch"]


def test_invalid_store_path_is_not_treated_as_empty_store(
    spark, store, messy_dir, tmp_path
):
    with pytest.raises(FileNotFoundError):
        score_scenes(open_dataset(spark, str(tmp_path / "stroe")))
    with pytest.raises(FileNotFoundError):
        Store.copy_of(spark, str(tmp_path / "stroe"))
    with pytest.raises(FileExistsError):
        Store.copy_of(spark, messy_dir, store.path)


def test_parquet_directory_loaded_in_place_is_rejected_as_copy_source(
    spark, folder_with
):
    scene_row = {"token": "A", "name": "new", "delivery": 1, "row_no": 1}
    data_dir = folder_with(
        scenes=make_rows("token name", ("A", "old")), raw_scene=[scene_row]
    )
    loads.load_export(
        Store(spark, data_dir), read_parquet(spark, data_dir), tables=["scenes"]
    )
    assert open_dataset(spark, data_dir).scenes.first().name == "new"
    with pytest.raises(ValueError, match="out of date"):
        Store.copy_of(spark, data_dir)
