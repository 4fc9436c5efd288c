"""End-to-end CLI tests, from export ingestion to reporting."""

import json

import pytest

from roadworthy import cli
from roadworthy.plans.runs_sql import FIRST_LOAD_AND_SCORE
from roadworthy.schemas import FEED_SCHEMAS
from roadworthy.sources.parquet import read_parquet
from roadworthy.sources.store import Store
from tests.compare import assert_matches_sql
from tests.fleets import write_plain_export


def test_ingest_then_report_validate_and_query(spark, tmp_path, capsys):
    write_plain_export(tmp_path / "v1")
    store_dir = str(tmp_path / "store")
    assert cli.main(["ingest", str(tmp_path), "v1", store_dir, "--strict"]) == 0
    assert "1 scenes scored; mean DRS 59.6" in capsys.readouterr().out

    config = tmp_path / "two-sensors.json"
    config.write_text(json.dumps({"expected_channels": 2, "weights": [1, 0, 0, 0, 0]}))
    assert (
        cli.main(
            ["report", store_dir, str(tmp_path / "report"), "--config", str(config)]
        )
        == 0
    )
    assert "Excellent" in capsys.readouterr().out

    assert cli.main(["validate", store_dir, str(tmp_path / "checks")]) == 0
    assert cli.main(["query", "channel_outages", store_dir]) == 0
    assert "cam_front" in capsys.readouterr().out
    assert cli.main(["sql", store_dir, "SELECT name FROM scenes"]) == 0
    assert "corrected" in capsys.readouterr().out
    assert (
        cli.main(
            ["query", "dropped_frame_gaps", store_dir, "--out", str(tmp_path / "gaps")]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "gaps")).first().missing_frames == 1


def test_load_then_compact_and_rescore(spark, tmp_path, capsys):
    write_plain_export(tmp_path / "v1")
    store_dir = str(tmp_path / "store")
    for _ in range(2):
        assert cli.main(["load", str(tmp_path), "v1", store_dir]) == 0
    assert cli.main(["compact", store_dir]) == 0
    assert capsys.readouterr().out.count("patch-v1-delivery-0") == 4

    write_plain_export(tmp_path / "v2")
    (tmp_path / "v2" / "scene.json").write_text('[{"token": "A", "nbr_samples": 1}]')
    assert cli.main(["rescore", str(tmp_path), "v2", store_dir]) == 0
    assert "|A|changed|59.6|47.1|" in capsys.readouterr().out.replace(" ", "")


def test_create_refresh_twice_then_explain_publish_and_repair(spark, tmp_path, capsys):
    write_plain_export(tmp_path / "v1")
    store_dir = str(tmp_path / "store")
    output_dir = str(tmp_path / "out")
    assert cli.main(["create", store_dir]) == 0
    for name in ("before", "after"):
        (tmp_path / "v1" / "scene.json").write_text(
            json.dumps([{"token": "A", "name": name}])
        )
        assert cli.main(["refresh", str(tmp_path), "v1", store_dir, output_dir]) == 0
        paths = dict(
            line.split(": ") for line in capsys.readouterr().out.splitlines()[-7:]
        )
        assert spark.read.parquet(paths["leaderboard"]).select(
            "scene_name"
        ).collect() == [(name,)]

    assert cli.main(["scene", store_dir, "after"]) == 0
    assert "|TimestampAlignment|50.0|30.0|60.0|" in capsys.readouterr().out.replace(
        " ", ""
    )
    assert cli.main(["repair", store_dir, str(tmp_path / "mended")]) == 0
    assert "|true|34.6|59.6|" in capsys.readouterr().out.replace(" ", "")
    published_dir = str(tmp_path / "ready")
    assert (
        cli.main(
            ["publish", str(tmp_path / "mended"), published_dir, "--min-score", "59.6"]
        )
        == 0
    )
    assert Store(spark, published_dir).rows("sensor_data").count() == 2


def test_stream_into_new_store(spark, messy_dir, tmp_path):
    export = read_parquet(spark, messy_dir)
    store_dir = str(tmp_path / "store")
    landing_dir = str(tmp_path / "landing")
    for feed in FEED_SCHEMAS:
        export[feed].write.parquet(f"{landing_dir}/{feed}")
    assert (
        cli.main(["stream", "readiness-scores", landing_dir, messy_dir, store_dir]) == 0
    )
    assert_matches_sql(
        Store(spark, store_dir).scores().read(), FIRST_LOAD_AND_SCORE, messy_dir
    )


def test_missing_export_reports_error(spark, tmp_path, capsys):
    assert cli.main(["ingest", str(tmp_path), "v9", str(tmp_path / "store")]) == 1
    assert "the export lacks" in capsys.readouterr().err


def test_rejects_unknown_config_key(tmp_path, capsys):
    config = tmp_path / "typo.json"
    config.write_text('{"sync_treshold_ms": 50}')
    with pytest.raises(SystemExit):
        cli.main(["query", "leaderboard", "store", "--config", str(config)])
    assert "sync_treshold_ms" in capsys.readouterr().err
