import random

import pytest
from pyspark.sql import functions as F

from roadworthy.llm.license_expressions import LicenseTerm, evaluate, parse
from roadworthy.llm.licenses import NOTICES, scan_licenses
from tests.llm.corpora import split_words

# All license notices and SPDX tags here are test data; none applies to this file.
SPDX_TAG = "SPDX-License-" + "Identifier:"


def test_operator_precedence():
    assert parse("a OR b AND c+ WITH e */") == [
        LicenseTerm("a"),
        LicenseTerm("b"),
        LicenseTerm("c+", "e"),
        "and",
        "or",
    ]
    assert parse("((a or b)) and c-1.0.") == [
        LicenseTerm("a"),
        LicenseTerm("b"),
        "or",
        LicenseTerm("c-1.0"),
        "and",
    ]


@pytest.mark.parametrize(
    "line",
    [
        "",
        "or a",
        "a or",
        "(a",
        "(a b)",
        "()",
        "a with e with f",
        "(a or b) with e",
        "é",
    ],
)
def test_rejects_malformed_expressions(line):
    assert parse(line) is None


def test_random_expressions_match_python_eval():
    rng = random.Random(3)

    def generate_expr(depth):
        if not depth:
            return rng.choice(["0", "1"])
        parts = (
            generate_expr(rng.randrange(depth)),
            rng.choice(["and", "or"]),
            generate_expr(depth - 1),
        )
        return rng.choice(["{} {} {}", "({} {} {})"]).format(*parts)

    for line in (generate_expr(6) for _ in range(300)):
        assert evaluate(parse(line), lambda term: term.license == "1") == eval(line)


def test_deep_nesting_does_not_hit_recursion_limit():
    assert parse("(" * 50_000 + "mit" + ")" * 50_000) == [LicenseTerm("mit")]


def test_finds_every_occurrence_of_notice_phrases(documents):
    rng = random.Random(4)
    parts = [
        "CC",
        "by",
        "-",
        "NC",
        "cc by",
        "MIT\nLicense",
        "licenses",
        "apache",
        "license",
        "éCC",
    ]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(100)]
    for row in scan_licenses(documents(texts)).collect():
        words = split_words(row.text)
        expected = [
            (start, phrase)
            for start in range(len(words))
            for phrase in NOTICES
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        assert [(finding.word, finding.phrase) for finding in row.findings] == expected
        assert row.n_words == len(words) and 0 <= row.score <= 1


def test_applies_policy_to_notices_and_spdx_expressions(documents):
    expected = {
        "Licensed under CC BY 4.0": (["cc-by"], True),
        "Licensed under CC BY-NC 4.0": (["cc-by", "cc-by-nc"], False),
        f"é /* {SPDX_TAG} GPL-3.0-only OR MIT */": (["gpl-3.0-only", "mit"], True),
        f"{SPDX_TAG} GPL-3.0-only AND (MIT OR ISC)": (
            ["gpl-3.0-only", "isc", "mit"],
            False,
        ),
        f"{SPDX_TAG} GPL-2.0 WITH Classpath-exception-2.0": (["gpl-2.0"], True),
        f"{SPDX_TAG} BSD-3-Clause\nand then {SPDX_TAG} Apache-2.0": (
            ["bsd-3-clause", "apache-2.0"],
            True,
        ),
        f"{SPDX_TAG} (MIT": (["unreadable-tag"], False),
        "": ([], None),
        None: ([], None),
    }
    for row in scan_licenses(documents([*expected] * 2)).collect():
        labels = [label for finding in row.findings for label in finding.labels]
        assert (labels, row.permitted) == expected[row.text]
        assert (row.score > 0) == bool(labels)


def test_long_texts_empty_input_and_column_name_collisions(documents):
    docs = documents(["word " * 500_000 + "MIT License"]).withColumn(
        "score", F.lit("high")
    )
    row = scan_licenses(docs.withColumn("fields", F.lit(1))).first()
    assert (row.findings[0].word, row.score, row.fields) == (500_000, 0.8, 1)
    assert scan_licenses(documents([])).count() == 0
