"""Test that loads limit shuffles and writes when tokens and lookups are too large to broadcast."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadworthy.dataset import Dataset
from roadworthy.operators import history, ingest, merge
from roadworthy.plans import exports, exports_sql, loads, loads_sql, runs, runs_sql
from roadworthy.session import session_settings
from roadworthy.sources import json_export, table
from roadworthy.sources.parquet import read_parquet
from roadworthy.sources.store import Store
from roadworthy.streaming import replay, replay_sql
from roadworthy.streaming.ingestion import ReadinessScores
from roadworthy.toolkit import digests, joins
from roadworthy.toolkit.files import PARQUET_CODEC
from roadworthy.toolkit.scratch import scratch_space
from tests.compare import assert_matches_sql, assert_same_rows
from tests.fleets import SENSORS, make_rows, write_tables
from tests.plans import plan_tree, recorded_plans, get_downstream_nodes, shuffles


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory) -> str:
    """Write a synthetic fleet: 600 stored captures, 200 updates and 400 inserts (50 duplicated)."""
    incoming_ids = [*range(400, 1_000), *range(950, 1_000)]
    return write_tables(
        tmp_path_factory.mktemp("busy"),
        samples=make_rows(
            "token scene_token", *((f"m{n}", f"scene {n % 5}") for n in range(40))
        ),
        sensor_data=make_rows(
            "token sample_token channel modality timestamp",
            *((f"t{n}", f"m{n % 40}", "lidar", "lidar", n) for n in range(600)),
        ),
        raw_sensor=SENSORS,
        raw_calibrated_sensor=make_rows(
            "token sensor_token",
            *((f"c{n}", f"s{n % 2}" if n else None) for n in range(200)),
        ),
        raw_sample_data=make_rows(
            "delivery row_no token sample_token calibrated_sensor_token timestamp is_key_frame",
            *(
                (
                    i % 2,
                    i,
                    f"t{n}",
                    f"m{i % 37}",
                    f"c{n % 203}" if i else None,
                    i * 99,
                    True,
                )
                for i, n in enumerate(incoming_ids)
            ),
        ),
    )


@pytest.fixture(autouse=True)
def room_for_150_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "0"}):
        yield


def assert_prefiltered_before_shuffle(plans):
    """Assert that multi-column sensor_data scans reach a broadcast join before any shuffle."""
    masked_plans = [
        re.sub(r"FileScan parquet \[(\w+#\d+)?\]", "OneColumn", plan) for plan in plans
    ]
    paths = get_downstream_nodes(masked_plans, "/sensor_data.parquet")
    assert paths
    for path in paths:
        first_join_or_exchange = next(
            node for node in path if "Join" in node or "Exchange" in node
        )
        assert "BroadcastHashJoin" in first_join_or_exchange


def get_compression_codecs(directory) -> set[str]:
    parts = map(
        pq.read_metadata, Path(directory.removeprefix("file:")).rglob("part-*.parquet")
    )
    return {part.row_group(0).column(0).compression for part in parts if part.num_rows}


def test_key_filter_splits_all_rows_with_few_false_positives_for_many_keys(spark):
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 25)
    key_filter = joins.KeyFilter.of(keys_df)
    candidates, excluded = (
        {n for (n,) in filter_fn(df).collect()}
        for filter_fn in (key_filter.likely, key_filter.others)
    )
    assert excluded == set(range(100_000)) - candidates
    assert candidates >= set(range(0, 100_000, 25)) and len(candidates) < 8_000


def test_large_lookup_does_not_shuffle_feed(spark, busy_dir):
    accepted_df = ingest.validate_feed(
        "sensor_data", read_parquet(spark, busy_dir)
    ).accepted
    paths = get_downstream_nodes([plan_tree(accepted_df)], "/raw_sample_data.parquet")
    assert [shuffles(path) for path in paths] == [0]
    assert_matches_sql(accepted_df, exports_sql.FLATTEN_SENSOR_DATA, busy_dir)


def test_enrich_by_distinct_key_handles_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda key: F.col(key) % 7)
    doubled_df = joins.enrich_by_distinct_key(
        spark.range(20), "id", lambda df: df.selectExpr("*", "id * 2")
    )
    assert_same_rows(doubled_df, [(n, 2 * n) for n in range(20)])


def test_repeated_load_prefilters_previously_written_table(spark, busy_dir):
    store = Store.copy_of(spark, busy_dir)
    export = read_parquet(spark, busy_dir)
    loads.load_export(store, export, tables=["sensor_data"])
    with recorded_plans(spark) as plans:
        loads.load_export(store, export, tables=["sensor_data"])
    assert 0 in map(shuffles, get_downstream_nodes(plans, "/sensor_data/00000001-full"))
    assert_matches_sql(
        store.rows("sensor_data"), loads_sql.UPSERT_SENSOR_DATA, busy_dir
    )
    with scratch_space(spark, PARQUET_CODEC) as scratch:
        scratch.stage(export.raw_sample_data)
        assert (
            get_compression_codecs(store.path)
            == get_compression_codecs(scratch.path)
            == {"ZSTD"}
        )


@pytest.mark.parametrize("layout", json_export.LAYOUTS)
def test_gzipped_export_round_trips(spark, busy_dir, tmp_path, monkeypatch, layout):
    monkeypatch.setattr(json_export, "LINES_PER_GZIP", 50)
    export = read_parquet(spark, busy_dir)
    json_export.write_export(export, str(tmp_path), "v1", layout, gzip=True)
    assert {part.suffix for part in tmp_path.rglob("part-*")} == {".gz"}
    read_back = json_export.read_export(spark, str(tmp_path), "v1")
    assert_same_rows(read_back.raw_sample_data, export.raw_sample_data.collect())


def get_write_kinds(store) -> list[str]:
    return [version.kind for version in store.table("sensor_data").versions()]


def test_resumed_load_avoids_full_table_shuffle_and_rewrite(
    spark, busy_dir, monkeypatch
):
    store = Store.copy_of(spark, busy_dir)
    export = read_parquet(spark, busy_dir)
    with recorded_plans(spark) as plans:
        with pytest.raises(loads.LoadStopped):
            loads.load_deliveries(
                store, export, "v1", should_stop=lambda delivery, _: delivery == 1
            )
        loads.load_deliveries(store, export, "v1")
        assert_matches_sql(
            store.rows("sensor_data"), loads_sql.UPSERT_SENSOR_DATA, busy_dir
        )
    assert_prefiltered_before_shuffle(plans)
    assert get_write_kinds(store) == ["patch", "patch"]

    monkeypatch.setattr(table, "MIN_PATCHES", 2)
    store.table("sensor_data").settle()
    assert get_write_kinds(store) == ["patch", "patch", "full"]


def test_rescore_after_many_updates_writes_only_changes(spark, busy_dir):
    store = Store.copy_of(spark, busy_dir)
    score_changes_df = runs.load_and_rescore(store, read_parquet(spark, busy_dir))
    assert get_write_kinds(store) == ["patch"]
    assert_matches_sql(score_changes_df, runs_sql.INCREMENTAL_RESCORE, busy_dir)


def test_streaming_scores_use_zstd_landing_files_and_avoid_table_rewrites(
    spark, busy_dir
):
    class CodecCheckingScores(ReadinessScores):
        def start(self, landing, **options):
            assert get_compression_codecs(landing) == {"ZSTD"}
            return super().start(landing, **options)

    store = Store.copy_of(spark, busy_dir)
    export = read_parquet(spark, busy_dir)
    scores_df = replay.replay(CodecCheckingScores(spark, store.path, export), export)
    assert get_write_kinds(store) == ["patch"] * replay.NUM_REPLAY_BATCHES
    assert_matches_sql(scores_df, replay_sql.READINESS_SCORES, busy_dir)


@pytest.fixture
def json_suffixes(monkeypatch) -> set[str]:
    """Record the suffixes of all files exported during a test."""
    suffixes = set()
    original_write_export = json_export.write_export

    def write_export_spy(export, root, version, *args):
        original_write_export(export, root, version, *args)
        export_dir = Path(root.removeprefix("file:"), version)
        suffixes.update(part.suffix for part in export_dir.rglob("part-*"))

    monkeypatch.setattr(json_export, "write_export", write_export_spy)
    return suffixes


def test_ingest_and_score_reads_gzipped_json_and_prefilters_store(
    spark, busy_dir, json_suffixes
):
    with recorded_plans(spark) as plans:
        ranking_df = runs.ingest_and_score(spark, busy_dir)
    assert json_suffixes == {".gz"}
    assert_prefiltered_before_shuffle(plans)
    assert_matches_sql(ranking_df, runs_sql.INGEST_AND_SCORE, busy_dir)


def assert_prefilters_and_matches_sql(spark, job, sql, data_dir):
    with recorded_plans(spark) as plans:
        assert_matches_sql(job(spark, data_dir), sql, data_dir)
    assert_prefiltered_before_shuffle(plans)


def test_streaming_sensor_ingest_avoids_full_target_shuffle(spark, busy_dir):
    job = replay.stream_sensor_ingest
    sql = replay_sql.SENSOR_INGEST
    assert_prefilters_and_matches_sql(spark, job, sql, busy_dir)


def test_change_log_shuffles_only_overlapping_rows(spark, busy_dir):
    job = runs.delivery_change_log
    sql = runs_sql.DELIVERY_CHANGE_LOG
    assert_prefilters_and_matches_sql(spark, job, sql, busy_dir)


def test_both_layouts_are_profiled_from_gzipped_files(spark, busy_dir, json_suffixes):
    assert_matches_sql(
        exports.read_metadata(spark, busy_dir), exports_sql.READ_METADATA, busy_dir
    )
    assert json_suffixes == {".gz"}


def test_score_history_shuffles_only_overlapping_rows(spark, busy_dir):
    job = runs.score_history
    sql = runs_sql.SCORE_HISTORY
    assert_prefilters_and_matches_sql(spark, job, sql, busy_dir)


def test_full_load_shuffles_only_overlapping_rows(spark, busy_dir):
    job = loads.load_all
    sql = loads_sql.CONTROL_TOTALS
    assert_prefilters_and_matches_sql(spark, job, sql, busy_dir)


def test_load_store_shuffles_only_overlapping_rows(spark, busy_dir):
    job, sql = loads.load_store, loads_sql.LOAD_STORE
    assert_prefilters_and_matches_sql(spark, job, sql, busy_dir)


@pytest.mark.parametrize("room", [10_000, 250], ids=["sharp sieve", "vague sieve"])
def test_upsert_preserves_key_filter_false_positives(
    spark, busy_dir, monkeypatch, room
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", room)
    job = loads.upsert_sensor_data
    sql = loads_sql.UPSERT_SENSOR_DATA
    assert_prefilters_and_matches_sql(spark, job, sql, busy_dir)


@pytest.mark.parametrize("room", [10_000, 250], ids=["sharp sieve", "vague sieve"])
def test_patch_finds_replaced_rows_without_shuffle(spark, busy_dir, monkeypatch, room):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", room)
    store = Store.copy_of(spark, busy_dir)
    target = store.table("sensor_data")
    accepted_df = ingest.validate_feed(
        "sensor_data", read_parquet(spark, busy_dir)
    ).accepted
    with scratch_space(spark) as scratch, recorded_plans(spark) as plans:
        target.exchange(
            "load", merge.changes(target.read(), scratch.stage(accepted_df), scratch)
        )
    assert list(map(shuffles, get_downstream_nodes(plans, "/sensor_data.parquet"))) == [
        0
    ]
    assert_matches_sql(
        store.rows("sensor_data"), loads_sql.UPSERT_SENSOR_DATA, busy_dir
    )


def test_micro_batch_does_not_shuffle_previously_replaced_rows(spark, busy_dir):
    with recorded_plans(spark) as plans:
        target_df = replay.stream_sensor_ingest(spark, busy_dir)
    assert (
        list(map(shuffles, get_downstream_nodes(plans, "/sensor_data.parquet")))
        == [0] * replay.NUM_REPLAY_BATCHES
    )
    assert_matches_sql(target_df, replay_sql.SENSOR_INGEST, busy_dir)


@pytest.mark.parametrize("count", [10, 900], ids=["few keys", "many keys"])
def test_prefiltering_patched_table_returns_current_rows(spark, tmp_path, count):
    def make_version_df(num_rows, version):
        return spark.range(num_rows).withColumn("edition", F.lit(version))

    patched = table.VersionedTable(
        spark, str(tmp_path), make_version_df(0, 0).schema, key=["id"]
    )
    patched.replace(make_version_df(2_000, 0))
    patched.patch(upsert=make_version_df(500, 1))
    patched.patch(upsert=make_version_df(5, 2), remove=spark.range(5, 8))
    candidates = patched.likely(spark.range(count)).collect()
    current = patched.read().collect()
    assert len(set(candidates)) == len(candidates) < 1_200
    assert {row for row in current if row.id < count} <= set(candidates) <= set(current)


def get_shuffle_keys(plans) -> set[str]:
    return set(re.findall(r"Exchange hashpartitioning\((\w+)", "\n".join(plans)))


@pytest.fixture
def colliding_digests(monkeypatch):
    xxhash64 = F.xxhash64
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: xxhash64(xxhash64(*columns) % 500)
    )


def test_find_overlap_shuffles_by_token_hash(spark, busy_dir):
    data = read_parquet(spark, busy_dir)
    with recorded_plans(spark) as plans:
        merge.find_overlap(data.sensor_data, data.raw_sample_data)
    assert get_shuffle_keys(plans) - {"_line"} == {"_digest"}


def test_change_log_handles_hash_collisions(spark, busy_dir, colliding_digests):
    change_log_df = runs.delivery_change_log(spark, busy_dir)
    assert_matches_sql(change_log_df, runs_sql.DELIVERY_CHANGE_LOG, busy_dir)


def test_unchanged_redelivery_does_not_start_new_history_period(
    spark, folder_with, monkeypatch
):
    # One synthetic sample appears in five deliveries; only the third and fifth change its scene.
    records = (
        (delivery, 1, "m", scene, 7) for delivery, scene in enumerate("aabba", start=1)
    )
    data_dir = folder_with(
        samples=make_rows("token scene_token timestamp", ("m", "a", 7)),
        raw_sample=make_rows("delivery row_no token scene_token timestamp", *records),
    )
    periods, original_overlay = [], history.overlay

    def overlay_spy(rows, key, totals):
        if key == ["sample_token"]:
            periods.extend(rows.select("since", "until", "scene_token").collect())
        return original_overlay(rows, key, totals)

    monkeypatch.setattr(history, "overlay", overlay_spy)
    assert_matches_sql(
        runs.score_history(spark, data_dir), runs_sql.SCORE_HISTORY, data_dir
    )
    assert sorted(periods) == [(1, 3, "a"), (3, 5, "b"), (5, None, "a")]


def test_control_totals_compare_only_tokens_with_same_hash(
    spark, busy_dir, colliding_digests
):
    data = read_parquet(spark, busy_dir)
    tables = Dataset(
        lambda name: data.raw_sample_data if name == "sensor_data" else data[name]
    )
    totals_df = ingest.control_totals(tables)
    paths = get_downstream_nodes([plan_tree(totals_df)], "/raw_sample_data.parquet")
    [token_shuffle_path] = [path for path in paths if "token" in get_shuffle_keys(path)]
    assert any("BroadcastHashJoin" in node for node in token_shuffle_path)
    assert ("sensor_data", 650, 600, 99 * sum(range(650))) in totals_df.collect()


def test_load_summary_does_not_reshuffle_all_incoming_tokens(spark, busy_dir):
    with recorded_plans(spark) as plans:
        summary_df = loads.load_store(spark, busy_dir)
    staged_paths = get_downstream_nodes(plans[-1:], "/scratch-")
    anti_join_paths = [
        path for path in staged_paths if any("LeftAnti" in node for node in path)
    ]
    assert [get_shuffle_keys(path) for path in anti_join_paths] == [set()]
    assert_matches_sql(summary_df, loads_sql.LOAD_STORE, busy_dir)


def test_upsert_with_saturated_key_filter_does_not_shuffle_stored_rows(spark, busy_dir):
    # Synthetic captures: 20 updates, plus enough inserts to far exceed the key filter's capacity.
    stored_df = Store.copy_of(spark, busy_dir).table("sensor_data").read()
    stored_df = stored_df.select("token", "sample_token", "delivery", "row_no")
    accepted_df = spark.range(580, 100_000).selectExpr(
        "concat('t', id) AS token",
        "'new' AS sample_token",
        "1L AS delivery",
        "id AS row_no",
    )
    merged_df = merge.upsert(stored_df, accepted_df)
    assert list(
        map(
            shuffles,
            get_downstream_nodes([plan_tree(merged_df)], "/sensor_data.parquet"),
        )
    ) == [0]
    assert_same_rows(merged_df.groupBy("delivery").count(), [(None, 580), (1, 99_420)])


def test_insert_heavy_upsert_applies_all_updates(spark):
    def make_captures(start, end, delivery):
        return spark.range(start, end).selectExpr(
            "string(id) AS token",
            "'m' AS sample_token",
            f"{delivery}L AS delivery",
            "id AS row_no",
        )

    accepted_df = make_captures(9_000, 60_000, 1).union(
        make_captures(59_000, 60_000, 2)
    )
    merged_df = merge.upsert(make_captures(0, 10_000, 0), accepted_df)
    stats_df = merged_df.groupBy("delivery").agg(
        F.count("*"), F.min("row_no"), F.max("row_no")
    )
    assert_same_rows(
        stats_df,
        [(0, 9_000, 0, 8_999), (1, 50_000, 9_000, 58_999), (2, 1_000, 59_000, 59_999)],
    )


def test_full_load_prefilters_tokens_before_shuffle(spark, busy_dir):
    with recorded_plans(spark) as plans:
        assert_matches_sql(
            loads.load_all(spark, busy_dir), loads_sql.CONTROL_TOTALS, busy_dir
        )
    shuffle_paths = [
        path
        for path in get_downstream_nodes(plans, "/scratch-")
        if get_shuffle_keys(path)
    ]
    unfiltered_paths = [
        path for path in shuffle_paths if not any("LeftSemi" in node for node in path)
    ]
    assert unfiltered_paths and all(
        get_shuffle_keys(path) == {"_digest"} for path in unfiltered_paths
    )


def test_upsert_handles_hash_collisions(spark, busy_dir, colliding_digests):
    merged_df = loads.upsert_sensor_data(spark, busy_dir)
    assert_matches_sql(merged_df, loads_sql.UPSERT_SENSOR_DATA, busy_dir)


def test_upsert_preserves_stored_rows_with_duplicate_or_null_tokens(spark):
    def make_captures(num_rows, token_expr, delivery):
        return spark.range(num_rows).selectExpr(
            f"string({token_expr}) AS token", f"{delivery}L AS delivery", "id AS row_no"
        )

    stored_df = make_captures(1_004, "CASE WHEN id < 1002 THEN least(id, 1000) END", 0)
    merged_df = merge.upsert(stored_df, make_captures(1_000, "id", 1))
    unmatched_rows = [
        ("1000", 0, 1_000),
        ("1000", 0, 1_001),
        (None, 0, 1_002),
        (None, 0, 1_003),
    ]
    assert_same_rows(merged_df, unmatched_rows + [(str(n), 1, n) for n in range(1_000)])


def test_packed_hashes_use_four_bytes_and_cap_hot_keys_at_two_per_block(spark):
    keys_df = spark.range(0, 30_000, 1, 1).selectExpr("string(least(id, 999)) AS token")
    packed_rows = digests.packed(keys_df.select(digests.hash_keys(keys_df))).collect()
    assert [len(offsets) for _, offsets in packed_rows] == [4 * (999 + 2)]


@pytest.mark.parametrize("repeats", [0, 20, 1_000], ids=["none", "listed", "hashed"])
@pytest.mark.parametrize("pack", [False, True], ids=["plain", "packed"])
def test_finds_duplicate_keys_across_blocks_and_ranges(
    spark, monkeypatch, repeats, pack
):
    monkeypatch.setattr(digests, "KEYS_PER_RANGE", 3_000)
    monkeypatch.setattr(digests, "KEYS_PER_BLOCK", 10_000)
    keys_df = spark.range(0, 50_000 + repeats, 1, 2).selectExpr("id % 50000 AS id")
    candidates = {
        n
        for (n,) in joins.KeyFilter.of_repeats(keys_df, pack).likely(keys_df).collect()
    }
    assert candidates >= set(range(repeats)) and len(candidates) <= 1.5 * repeats


def test_find_overlap_does_not_use_python_udfs(spark, busy_dir):
    data = read_parquet(spark, busy_dir)
    with recorded_plans(spark) as plans:
        merge.find_overlap(data.sensor_data, data.raw_sample_data)
    assert plans and not re.search("EvalPython|InPandas|InArrow", "\n".join(plans))
