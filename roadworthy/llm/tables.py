"""Corpus tables, each stored as a ``<name>.parquet`` file or directory in the corpus folder.

* ``documents``: doc_id, text, lang, source, n_chars
* ``labels``: doc_id, quality, toxic; binary (0 or 1) labels for a subset of the documents
* ``benchmark``: item_id, text
* ``embeddings``: vec_id, embedding, label
* ``pages``: page_id, url, html
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadworthy.sources.parquet import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from a corpus folder, including any extra columns."""
    return spark.read.parquet(table_path(folder, name))
