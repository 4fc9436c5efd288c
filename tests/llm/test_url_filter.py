import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadworthy.llm import bloom_cascade
from roadworthy.llm.bloom_cascade import CascadeTooLargeError, build_cascade
from roadworthy.llm.url_filter import apply_url_rules

RULES_SCHEMA = "verdict string, host string, path string"


def test_cascade_is_exact_despite_high_false_positive_rate_per_level(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom_cascade, "BITS_PER_KEY", 6)
    universe_df = spark.range(20_000).select(F.col("id").cast("string"))
    members_df = spark.range(0, 30_000, 10).select(F.col("id").cast("string"))
    cascade = build_cascade(members_df, universe_df)
    assert len(cascade.levels) > 3
    is_member = cascade.contains(pa.array(map(str, range(20_000))))
    assert list(is_member.nonzero()[0]) == list(range(0, 20_000, 10))
    with pytest.raises(CascadeTooLargeError):
        build_cascade(members_df, universe_df, max_bytes=1000)


@pytest.mark.parametrize("max_cascade_bytes", [2**20, 80])
def test_verdicts_match_brute_force(spark, max_cascade_bytes):
    rng = random.Random(8)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))
        return host, rng.choice(
            ["", "/" + "".join(rng.choices("x/é ", k=rng.randrange(4)))]
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(60)
    ]
    url_parts = [generate_host_and_path() for _ in range(500)]
    pages = spark.createDataFrame(
        [(f"http://{h.upper()}{p}?q=/x",) for h, p in url_parts], ["url"]
    )
    rules_df = spark.createDataFrame(rules, RULES_SCHEMA).coalesce(1)
    actual = apply_url_rules(
        pages, rules_df, max_cascade_bytes=max_cascade_bytes
    ).collect()
    assert [(row.host, row.path) for row in actual] == url_parts
    for row in actual:
        matching_rules = [
            (len(host + path), verdict, host + path)
            for verdict, host, path in rules
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert (row.verdict, row.rule) == max(
            matching_rules, default=(0, "allow", None)
        )[1:]


def test_edge_case_urls_and_rules_with_column_name_collisions(spark):
    rules = [
        ("allow", "ORG", "/"),
        ("allow", "a.org", None),
        ("block", "a.org", ""),
    ] * 2
    rules += [
        (None, "net", ""),
        ("allow", None, ""),
        ("allow", "ne", "t"),
        ("allow", "", ""),
    ]
    long_host = "b." * 50_000 + "org"
    expected = {
        None: ("", "", None, "block"),
        "b.org/x": ("", "", None, "block"),
        "x://É.ORG/P#f://net": ("É.org", "/P", "org/", "allow"),
        "http://b.org?x/": ("b.org", "", None, "block"),
        "http://a.org/\n": ("a.org", "/\n", "a.org", "block"),
        "http://net": ("net", "", None, "block"),
        f"://{long_host}/": (long_host, "/", "org/", "allow"),
    }
    colliding_cols = dict.fromkeys(
        ["host", "verdict", "fitting", "candidates", "key"], F.lit(1)
    )
    pages = spark.createDataFrame(zip([*expected] * 2), "url string").withColumns(
        colliding_cols
    )
    actual = apply_url_rules(
        pages, spark.createDataFrame(rules, RULES_SCHEMA), default="block"
    ).collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in actual] == [
        *expected.values()
    ] * 2
    assert {(row.fitting, row.candidates, row.key) for row in actual} == {(1, 1, 1)}


def test_empty_input(spark):
    pages = spark.createDataFrame([("http://a.org/",)], "url string")
    rules = spark.createDataFrame([("block", "org", "")], RULES_SCHEMA)
    assert apply_url_rules(pages.limit(0), rules).count() == 0
    assert apply_url_rules(pages, rules.limit(0)).first()[-2:] == (None, "allow")
