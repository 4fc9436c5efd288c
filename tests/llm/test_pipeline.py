"""Per-stage and end-to-end pipeline tests on a synthetic corpus with known defects."""

import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadworthy.llm import stages
from roadworthy.llm.training import is_held_out
from roadworthy.sources.published import get_published_paths
from tests.llm.corpora import insulting, junk, prose

BENCHMARK_ITEM = prose(random.Random(15), 30)
CLEAN = range(200)
JUNK = range(200, 300)
TOXIC = range(300, 400)
COPIES = [400, 401]
CONTAMINATED = 402
BARELY_TOUCHED = 403


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rng = random.Random(16)
    path = tmp_path_factory.mktemp("corpus")
    generators = [prose] * len(CLEAN) + [junk] * len(JUNK) + [insulting] * len(TOXIC)
    texts = [prose(rng, 3000)] + [
        generate(rng, rng.randint(10, 60)) for generate in generators[1:]
    ]
    texts += [
        texts[1],
        f"{texts[0]} ba",
        f"{prose(rng, 50)} {BENCHMARK_ITEM}",
        f"{BENCHMARK_ITEM} {prose(rng, 900)}",
    ]
    docs = pd.DataFrame(
        {"doc_id": range(len(texts)), "text": texts, "lang": "en", "source": "web"}
    )
    docs.assign(n_chars=docs.text.str.len()).to_parquet(path / "documents.parquet")
    ids = docs.doc_id[: len(generators)]
    labels = pd.DataFrame(
        {"doc_id": ids, "quality": ~ids.isin(JUNK), "toxic": ids.isin(TOXIC)}
    )
    labels.astype(int).to_parquet(path / "labels.parquet")
    pd.DataFrame({"item_id": [1], "text": [BENCHMARK_ITEM]}).to_parquet(
        path / "benchmark.parquet"
    )
    return str(path)


def test_each_stage_removes_only_the_documents_it_targets(spark, folder, tmp_path):
    mixed_df = corpus_pipeline.run(spark, folder, str(tmp_path))
    before = pd.read_parquet(f"{folder}/documents.parquet")
    paths = get_published_paths(spark, str(tmp_path)).values()
    assert len(paths) == len(corpus_pipeline.STAGES)
    for path, removed_ids in zip(paths, [JUNK, TOXIC, COPIES, [CONTAMINATED]]):
        after = pd.read_parquet(path).sort_values("doc_id", ignore_index=True)
        assert after.equals(
            before[~before.doc_id.isin(removed_ids)].reset_index(drop=True)
        ), path
        before = after
    assert mixed_df.columns == [*before.columns, "rate", "copy"]
    assert sorted(row.doc_id for row in mixed_df.collect()) == [*CLEAN, BARELY_TOUCHED]


def test_pipeline_can_resume_after_failure_and_rerun_after_success(
    spark, folder, tmp_path, monkeypatch, capsys
):
    def patch_stages(**conditions):
        def make_filter_stage(condition):
            return lambda spark, docs, folder: docs.where(condition)

        filters = [
            (name, make_filter_stage(condition))
            for name, condition in conditions.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", filters)

    out_dir = str(tmp_path)
    failing_condition = "isnull(assert_true(doc_id < 0, 'power cut'))"
    patch_stages(few="doc_id < 10", even=failing_condition, last="true")
    with pytest.raises(Exception, match="power cut"):
        corpus_pipeline.run(spark, folder, out_dir)
    with pytest.raises(FileNotFoundError, match="stage even"):
        corpus_pipeline.run(spark, folder, out_dir, after="even")

    patch_stages(few=failing_condition, even="doc_id % 2 = 0", last="true")
    corpus_pipeline.main([folder, out_dir, "--after", "few"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        "10",
        "5",
        "5",
    ]

    patch_stages(few="doc_id < 4", even="doc_id % 2 = 0", last="true")
    assert sorted(
        row.doc_id for row in corpus_pipeline.run(spark, folder, out_dir).collect()
    ) == [0, 2]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_column_collisions_and_empty_input(
    spark, folder, name, stage
):
    rng = random.Random(17)
    duplicate_text = prose(rng, 40)
    long_text = prose(rng, 100_000)
    null_id_text = prose(rng, 40)
    rows = [
        (1, duplicate_text, "en"),
        (1, duplicate_text, "en"),
        (2, long_text, None),
        (None, null_id_text, "xx"),
    ]
    colliding_cols = [
        "score",
        "flagged",
        "threshold",
        "row",
        "spans",
        "n_words",
        "posteriors",
        "copies",
    ]
    docs = spark.createDataFrame(
        [*rows, (3, None, None), (4, "", "en")], "doc_id long, text string, lang string"
    ).withColumns(
        dict.fromkeys([*colliding_cols, "source", "rate", "copy"], F.lit("mine"))
    )

    result_df = stage(spark, docs, folder)
    result_rows = result_df.collect()
    assert result_df.columns == docs.columns
    assert {row[column] for row in result_rows for column in colliding_cols} == {"mine"}
    counts = Counter(row.text for row in result_rows)
    assert (counts[long_text], counts[null_id_text]) == (1, 1)
    if name == "near_duplicates":
        assert (counts[duplicate_text], counts[None], counts[""]) == (1, 1, 0)
    else:
        assert counts[duplicate_text] == 2 and counts[None] == counts[""]
    assert stage(spark, docs.limit(0), folder).count() == 0


@pytest.mark.parametrize(
    ("judge", "label", "fold"),
    [
        (stages.judge_quality, "quality", stages.QUALITY_FOLD),
        (stages.judge_toxicity, "toxic", stages.TOXICITY_FOLD),
    ],
)
def test_held_out_labels_are_excluded_from_training(
    spark, folder, tmp_path, judge, label, fold
):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    held_out_df = spark.read.parquet(f"{folder}/labels.parquet").where(
        is_held_out("doc_id", *fold)
    )
    held_out_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert held_out_df.select(label).distinct().count() == 2
    assert {row.score for row in judge(spark, docs, str(tmp_path)).collect()} == {0.5}
