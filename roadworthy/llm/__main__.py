"""Run one operator on a corpus directory: ``python -m roadworthy.llm <job> <corpus> <out>``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from roadworthy.llm import queries
from roadworthy.session import build_session
from roadworthy.sources.published import get_published_paths, publish

JOBS = [
    queries.embedding_groups,
    queries.benchmark_overlap,
    queries.license_scan,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.simhash_groups,
    queries.url_verdicts,
    queries.token_counts,
    queries.mixing_rates,
    queries.page_texts,
]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, publish its output to supersede the previous version, and print the path."""
    parser = argparse.ArgumentParser(
        "roadworthy.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="job")
    for job in JOBS:
        sub = subparsers.add_parser(job.__name__, help=job.__doc__.splitlines()[0])
        sub.add_argument("corpus", help="the folder of the corpus's Parquet tables")
        sub.add_argument("out", help="the folder of the results")
        sub.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    publish(spark, args.out, {args.name: args.job(spark, args.corpus)})
    print(get_published_paths(spark, args.out)[args.name])


if __name__ == "__main__":
    main()
