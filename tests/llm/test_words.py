import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from roadworthy.llm.columns import chunk_by_bytes, with_kernel_columns
from roadworthy.llm.words import Words, hash_words
from tests.llm.corpora import split_words
from tests.plans import plan_tree


@settings(deadline=None, database=None)
@given(st.lists(st.text("aZ9_ .\n\x00é\u0130😀"), max_size=5))
def test_tokenization_matches_reference_regex(texts):
    words = Words.of([text.encode() for text in texts])
    assert [joined.decode() for joined in words.spaced()] == [
        " ".join(split_words(t)) for t in texts
    ]
    assert list(words.counts) == [len(split_words(text)) for text in texts]


def test_inflected_forms_share_only_the_stem_hash_bucket():
    words = Words.of([b"walked walking klawed"]).values
    walked, walking, anagram = hash_words(words, 2**20, [None, 4])
    assert walked[1] == walking[1]
    assert len({walked[0], walking[0], *anagram, walked[1]}) == 5


def test_chunks_are_size_bounded_but_never_split_a_text():
    texts = pa.array([b"ab", b"cd", b"too long", b"", b"e"])
    assert [len(texts[chunk]) for chunk in chunk_by_bytes(texts, 4)] == [2, 1, 2]


def test_filter_on_kernel_output_evaluates_udf_once_and_prunes_unused_columns(
    spark, corpus_dir
):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    lengths_df = with_kernel_columns(
        docs, "text", "a int, b int", lambda texts: [list(map(len, texts))] * 2
    )
    plan = plan_tree(lengths_df.where("a > 0").select("doc_id", "b"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
