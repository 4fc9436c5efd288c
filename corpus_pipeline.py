"""From raw documents to a training mix: filter, deduplicate, decontaminate and reweight."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roadworthy.llm import stages
from roadworthy.llm.tables import read_table
from roadworthy.session import build_session
from roadworthy.sources.published import get_published_paths, publish
from roadworthy.toolkit.scratch import new_output_path

STAGES = [
    ("quality", stages.keep_good_quality),
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("decontamination", stages.drop_contaminated),
    ("mixing", stages.mix_to_weights),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    after: str | None = None,
) -> DataFrame:
    """Run all pipeline stages on a corpus directory and return the training mix.

    Each stage's output is published as Parquet under ``out_dir`` (by default a new directory in
    ``spark.checkpoint.dir``) and read back by the next stage. Rerunning with the same directory
    writes new versions without overwriting existing ones.

    To resume a failed run or rerun only the later stages, set ``after`` to the last stage to skip.
    Its latest complete output in ``out_dir`` is reused as is.
    """
    out_dir = out_dir or new_output_path(spark, "corpus")
    tables = {
        name: f"{index}-{name}" for index, (name, _) in enumerate(STAGES, start=1)
    }
    if after is None:
        docs = read_table(spark, sf_dir, "documents")
        start_index = 0
    elif path := get_published_paths(spark, out_dir).get(tables[after]):
        docs = spark.read.parquet(path)
        start_index = list(tables).index(after) + 1
    else:
        raise FileNotFoundError(
            f"{out_dir} holds no complete result of the stage {after}"
        )
    for name, stage in STAGES[start_index:]:
        docs = publish(spark, out_dir, {tables[name]: stage(spark, docs, sf_dir)})[
            tables[name]
        ]
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("corpus", help="the folder of the corpus's Parquet tables")
    parser.add_argument("out", help="the folder of the stages' results")
    parser.add_argument(
        "--after", choices=dict(STAGES), help="go on from this stage's last result"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    run(spark, args.corpus, args.out, args.after)
    for path in get_published_paths(spark, args.out).values():
        print(f"{spark.read.parquet(path).count()} rows in {path}")


if __name__ == "__main__":
    main()
