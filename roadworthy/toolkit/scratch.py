"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing is held on an executor's own disk, so losing an executor costs only its running tasks.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from roadworthy.toolkit import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="roadworthy-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, for output with no explicit location."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly materialize the DataFrame and truncate its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@dataclass(frozen=True)
class ScratchDir:
    """A directory of intermediate tables that is deleted when its ``with`` block exits."""

    spark: SparkSession
    path: str
    codec: str | None = None

    def stage(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Write the rows to Parquet, optionally partitioned, and read them back.

        Unlike a checkpoint, the result supports column pruning and gives the planner accurate
        size statistics, which determine downstream join strategies.
        """
        path = f"{self.path}/{uuid4().hex}"
        rows.write.parquet(
            path, partitionBy=list(partition_by) or None, compression=self.codec
        )
        return self.spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_space(
    spark: SparkSession, codec: str | None = None
) -> Iterator[ScratchDir]:
    """Create a scratch directory and delete it on exit.

    Its tables are compressed with ``codec``, which defaults to the session's codec.
    """
    path = new_output_path(spark, "scratch")
    file_system, hadoop_path = files.locate(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield ScratchDir(spark, path, codec)
    finally:
        file_system.delete(hadoop_path, True)
