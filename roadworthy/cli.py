"""Command-line interface: ``python -m roadworthy <command>``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from roadworthy.config import DEFAULT, ScoringConfig
from roadworthy.dataset import Dataset
from roadworthy.operators.ingest import RejectedRowsError
from roadworthy.operators.reports import build_leaderboard, build_ranked_scores
from roadworthy.plans import (
    analysis,
    audits,
    curation,
    extensions,
    loads,
    reporting,
    runs,
    scores,
    tuning,
    validation,
)
from roadworthy.schemas import STORE_SCHEMAS
from roadworthy.session import build_session
from roadworthy.sources.json_export import LAYOUTS, read_export
from roadworthy.sources.published import get_published_paths
from roadworthy.sources.store import Store, open_dataset
from roadworthy.streaming.corrections import AnnotationValidity, SyncAlerts
from roadworthy.streaming.ingestion import ReadinessScores, SensorIngest
from roadworthy.streaming.monitors import (
    ChannelActivity,
    EarlyCaptures,
    RecordingSessions,
)

# Registry of jobs that query a store without ingesting data.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (validation, scores, reporting, analysis, audits, tuning, extensions)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

STREAMING_JOBS = {
    job.name: job
    for job in (
        SensorIngest,
        ReadinessScores,
        SyncAlerts,
        AnnotationValidity,
        ChannelActivity,
        RecordingSessions,
        EarlyCaptures,
    )
}


def read_config(path: str) -> ScoringConfig:
    """Read the scoring config from a JSON file, using defaults for omitted parameters."""
    try:
        params = dict(json.loads(Path(path).read_text()))
        tuples = {
            name: tuple(value)
            for name, value in params.items()
            if isinstance(value, list)
        }
        return ScoringConfig(**(params | tuples))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    result = runs.ingest(
        spark,
        args.export_root,
        args.version,
        args.store,
        args.config,
        args.strict,
        args.layout,
    )
    build_ranked_scores(result.ranking).drop("scene_token").show(args.show)
    print(f"{result.scene_count} scenes scored; mean DRS {result.mean_drs}")


def _read_export(spark: SparkSession, args: argparse.Namespace) -> Dataset:
    return read_export(spark, args.export_root, args.version, args.layout, delivery=0)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    store = Store(spark, args.store)
    export = _read_export(spark, args)
    deliveries = loads.load_deliveries(store, export, args.version, args.config)
    store.keep_catalogues(export)
    print(
        f"Deliveries loaded: {deliveries.loaded}; skipped as unchanged: {deliveries.skipped}"
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    path_args = args.export_root, args.version, args.store, args.out
    _print_locations(runs.refresh(spark, *path_args, args.config, args.layout))


def _create(spark: SparkSession, args: argparse.Namespace) -> None:
    loads.create_tables(spark, args.store, in_place=True).show()


def _rescore(spark: SparkSession, args: argparse.Namespace) -> None:
    store = Store(spark, args.store)
    export = _read_export(spark, args)
    runs.load_and_rescore(store, export, args.config).show(args.show)
    store.keep_catalogues(export)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    print("No longer needed:", *Store(spark, args.store).compact(), sep="\n")


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    scorecards = reporting.dashboard_report(spark, args.store, args.config, args.out)
    build_leaderboard(scorecards).show(args.show)
    _print_locations(get_published_paths(spark, args.out))


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    validation.validate_store(spark, args.store, args.config, args.out).show(args.show)
    _print_locations(get_published_paths(spark, args.out))


def _print_locations(paths: dict[str, str]) -> None:
    print(*(f"{name}: {path}" for name, path in paths.items()), sep="\n")


def _scene(spark: SparkSession, args: argparse.Namespace) -> None:
    reporting.scene_drilldown(spark, args.store, args.config, args.names).show(
        args.show
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    scenes = curation.publish_ready_scenes(
        spark, args.store, args.config, args.to, args.min_score
    )
    scenes.groupBy("status").count().show()


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    curation.repair_and_rescore(spark, args.store, args.config, args.to).show(args.show)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    job = QUERIES[args.name]
    accepts_config = "config" in inspect.signature(job).parameters
    result = (
        job(spark, args.store, args.config)
        if accepts_config
        else job(spark, args.store)
    )
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    tables = open_dataset(spark, args.store)
    for name in STORE_SCHEMAS:
        tables[name].createOrReplaceTempView(name)
    spark.sql(args.statement).show(args.show)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job = STREAMING_JOBS[args.name](
        spark, args.folder, open_dataset(spark, args.static), args.config
    )
    job.start(args.landing, args.interval, args.max_files).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. The selected subcommand's handler is stored in ``run``."""
    parser = argparse.ArgumentParser(
        prog="roadworthy", description="Score driving data."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=summary, description=summary)
        sub.set_defaults(run=handler)
        sub.add_argument(
            "--config", type=read_config, default=DEFAULT, help="parameters as JSON"
        )
        sub.add_argument("--show", type=int, default=20, help="number of rows to print")
        return sub

    ingest = add_command(
        "ingest", _ingest, "load a JSON export, then score and rank all scenes"
    )
    ingest.add_argument(
        "--strict", action="store_true", help="stop if any row is rejected"
    )
    load = add_command(
        "load", _load, "load an export delivery by delivery; run again to resume"
    )
    rescore = add_command(
        "rescore", _rescore, "load an export and list the scores that it moved"
    )
    refresh = add_command(
        "refresh", _refresh, "load an export, then publish checks and reports"
    )
    for sub in (ingest, load, rescore, refresh):
        sub.add_argument("export_root")
        sub.add_argument("version")
        sub.add_argument("store")
        sub.add_argument("--layout", choices=LAYOUTS, help="detected if not given")

    create = add_command(
        "create", _create, "create whichever of a store's tables are absent"
    )
    compact = add_command("compact", _compact, "rewrite a store for fast reading")
    report = add_command("report", _report, "publish the four dashboard tables")
    validate = add_command(
        "validate", _validate, "run the three checks and publish their results"
    )
    scene = add_command(
        "scene", _scene, "explain the scores of some scenes, scoring no others"
    )
    publish = add_command(
        "publish", _publish, "copy the scenes that are ready to a new store"
    )
    repair = add_command(
        "repair", _repair, "write a repaired copy of a store and compare the scores"
    )
    for sub in (create, compact, report, validate, scene, publish, repair):
        sub.add_argument("store")
    for sub in (refresh, report, validate):
        sub.add_argument(
            "out", help="the folder of the tables; earlier ones are replaced"
        )
    for sub in (publish, repair):
        sub.add_argument("to", help="an empty folder for the new store")
    scene.add_argument("names", nargs="+", metavar="name")
    publish.add_argument(
        "--min-score", type=float, help="by default where the band Good begins"
    )

    query = add_command("query", _query, "run any one check, report or audit")
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of %(choices)s"
    )
    query.add_argument("store")
    query.add_argument("--out", help="write all rows to this new Parquet folder")

    sql = add_command("sql", _sql, "run Spark SQL over the four stored tables")
    sql.add_argument("store")
    sql.add_argument("statement")

    stream = add_command("stream", _stream, "follow a landing folder")
    stream.add_argument("name", choices=sorted(STREAMING_JOBS))
    stream.add_argument("landing", help="holds one folder of Parquet files per feed")
    stream.add_argument(
        "static", help="holds the lookups, and for early-captures the samples"
    )
    stream.add_argument("folder", help="for the job's tables and progress")
    stream.add_argument(
        "--interval", help="keep running, with a batch every e.g. '1 minute'"
    )
    stream.add_argument("--max-files", type=int, help="files per feed and batch")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (FileNotFoundError, FileExistsError, RejectedRowsError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
