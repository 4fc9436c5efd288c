"""Test queries on a realistic corpus against reference SQL, held-out labels and HTML structure."""

import html
import re
import zlib

import duckdb
import pandas as pd
import pytest

from roadworthy.llm import queries, queries_sql
from roadworthy.llm.__main__ import main
from roadworthy.llm.stages import LANGUAGE_WEIGHTS
from tests.compare import DUCKDB_TO_SPARK_TYPE, assert_same_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.embedding_groups, queries_sql.EMBEDDING_GROUPS),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.license_scan, queries_sql.BASE_LICENSE_NOTICES),
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_queries_match_reference_sql(spark, corpus_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql)
        actual = query(spark, corpus_dir).select(*expected.columns)
        assert [*dict(actual.dtypes).values()] == [
            DUCKDB_TO_SPARK_TYPE[str(t)] for t in expected.types
        ]
        assert_same_rows(actual, expected.fetchall())


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.quality_scores, "quality", 5, 0),
        (queries.toxicity_scores, "toxic", 4, 2),
    ],
)
def test_accuracy_on_held_out_labels(
    spark, larger_fleet_dir, query, label, folds, fold
):
    scores = query(spark, larger_fleet_dir).toPandas()
    assert len(scores) == len(pd.read_parquet(f"{larger_fleet_dir}/documents.parquet"))
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % n) % folds == fold for n in scores.doc_id
    ]
    assert list(scores.predicted) == list(scores.score >= 0.3)
    test_set = scores[scores.held_out].merge(
        pd.read_parquet(f"{larger_fleet_dir}/labels.parquet")
    )
    is_correct = test_set.predicted == test_set[label]
    assert (
        is_correct.mean() > 0.96
        and is_correct.groupby(test_set[label]).mean().min() > 0.8
    )


def test_mixture_matches_target_weights_by_true_language_and_source(spark, corpus_dir):
    rates = queries.mixing_rates(spark, corpus_dir).toPandas()
    rates = rates.merge(pd.read_parquet(f"{corpus_dir}/documents.parquet"))
    shares = rates.rate * rates.n_words / rates.n_words.sum()
    assert shares.groupby(rates.lang).sum().to_dict() == pytest.approx(
        LANGUAGE_WEIGHTS, abs=0.01
    )
    sqrt_sizes = rates.groupby("source").n_words.sum() ** 0.5
    assert [*shares.groupby(rates.source).sum()] == pytest.approx(
        [*sqrt_sizes / sqrt_sizes.sum()], abs=1e-3
    )


def test_cli_can_be_rerun_and_prints_output_path(spark, corpus_dir, tmp_path, capsys):
    for _ in range(2):
        main(["page_texts", corpus_dir, str(tmp_path)])
    first_path, second_path = capsys.readouterr().out.splitlines()
    assert first_path != second_path
    assert_same_rows(
        spark.read.parquet(second_path), queries.page_texts(spark, corpus_dir).collect()
    )


def test_page_texts_match_article_blocks(spark, corpus_dir):
    pages = pd.read_parquet(f"{corpus_dir}/pages.parquet")
    expected = []
    for page_id, url, page in pages.itertuples(index=False):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, corpus_dir), expected)
