"""Detect license declarations in documents and check them against a license policy.

A single Aho-Corasick automaton matches all notice phrases and ``SPDX-License-Identifier`` tags in
one pass over a text's words. The SPDX expression after each tag is parsed and evaluated.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from roadworthy.llm.columns import with_kernel_columns
from roadworthy.llm.license_expressions import LicenseTerm, evaluate, parse
from roadworthy.llm.words import Words

SPDX_TAG = "spdx license identifier"
UNREADABLE_TAG_LABEL = "unreadable-tag"

# Notice phrase -> label. BASE_NOTICES covers the four most common licenses; NOTICES extends it.
BASE_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
NOTICES = BASE_NOTICES | {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "isc license": "isc",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

# Confidence that a document declares license terms, given one finding of each kind.
CONFIDENCE = {"tag": 0.99, "notice": 0.8}

SCAN_SCHEMA = """
    n_words long,
    findings array<struct<
        word: long, kind: string, phrase: string, labels: array<string>, permitted: boolean
    >>,
    permitted boolean,
    score double
"""


@dataclass(frozen=True)
class LicensePolicy:
    """License allowlist, as regexes that must fully match lowercase labels and SPDX identifiers."""

    licenses: str = (
        r"(mit|apache|0?bsd|isc|zlib|unlicense|cc0|cc-by|public-domain)(-[\d.]+(-clause)?)?\+?"
    )
    # SPDX exceptions that make any license acceptable.
    exceptions: str = r"(classpath|gcc|llvm)-exception(-[\d.]+)?"

    def accepts(self, term: LicenseTerm) -> bool:
        """Return whether the term's license or its exception is on the allowlist."""
        exception_allowed = term.exception and re.fullmatch(
            self.exceptions, term.exception
        )
        return bool(exception_allowed or re.fullmatch(self.licenses, term.license))


class LicenseFinding(NamedTuple):
    """A matched license notice or SPDX tag, with the index of its first word."""

    word: int
    kind: str
    phrase: str
    labels: list[str]
    permitted: bool


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    notices: Mapping[str, str] = NOTICES,
    policy: LicensePolicy = LicensePolicy(),
) -> DataFrame:
    """Scan for licenses and add ``n_words``, ``findings``, ``permitted`` and ``score``.

    Phrases match consecutive words, ignoring case and punctuation. Findings are listed in text
    order and may overlap. A tag's labels are the identifiers in its SPDX expression; an unparsable
    tag is labeled ``unreadable-tag`` and is not permitted. A document is ``permitted`` if the
    policy accepts all its findings, counting only the longest when several start at the same word.
    ``score`` is the confidence, from 0 to 1, that the document declares any license terms.

    With no findings, as for null or empty text, ``permitted`` is null and ``score`` is 0. Texts are
    never truncated, and duplicate rows are scanned independently. Empty input yields empty output.
    Existing columns with the output names are overwritten; all others are preserved.
    """
    phrases = [*notices, SPDX_TAG]
    automaton = ahocorasick.Automaton()
    for phrase, normalized in zip(
        phrases, Words.of([phrase.encode() for phrase in phrases]).spaced()
    ):
        automaton.add_word(
            _pad_with_spaces(normalized),
            (len(normalized.split()), phrase, notices.get(phrase)),
        )
    automaton.make_automaton()
    return with_kernel_columns(
        docs, text, SCAN_SCHEMA, partial(_scan, automaton, policy)
    )


def _pad_with_spaces(normalized: bytes) -> str:
    """Decode to one character per byte and pad with spaces so that only whole words match."""
    return f" {normalized.decode('latin-1')} "


def _scan(
    automaton: ahocorasick.Automaton, policy: LicensePolicy, texts: list[bytes]
) -> tuple:
    words = Words.of(texts)
    results = []
    for text, normalized, word_offset in zip(texts, words.spaced(), words.bounds):
        findings, expression_end = [], len(text)
        # Iterate in reverse so that each tag's expression is bounded by the start of the next tag.
        for word_index, length, phrase, label in sorted(
            _iter_matches(automaton, normalized), reverse=True
        ):
            if phrase == SPDX_TAG:
                after_tag = text[
                    words.end_byte(
                        word_offset + word_index + length - 1
                    ) : expression_end
                ]
                findings.append(_parse_spdx_tag(word_index, after_tag, policy))
                expression_end = words.start_byte(word_offset + word_index)
            else:
                accepted = policy.accepts(LicenseTerm(label))
                findings.append(
                    LicenseFinding(word_index, "notice", phrase, [label], accepted)
                )
        findings.reverse()
        longest_matches = {finding.word: finding for finding in findings}.values()
        permitted = (
            all(finding.permitted for finding in longest_matches) if findings else None
        )
        false_positive_prob = math.prod(
            1 - CONFIDENCE[finding.kind] for finding in longest_matches
        )
        results.append((findings, permitted, 1.0 - false_positive_prob))
    return words.counts, *zip(*results)


def _iter_matches(
    automaton: ahocorasick.Automaton, normalized: bytes
) -> Iterator[tuple]:
    """Yield the first word index, word count, phrase and label of each match."""
    padded = _pad_with_spaces(normalized)
    words_seen = prev_end = 0
    for end, (length, phrase, label) in automaton.iter(padded):
        words_seen += padded.count(" ", prev_end, end)
        prev_end = end
        yield words_seen - length, length, phrase, label


def _parse_spdx_tag(
    word_index: int, after_tag: bytes, policy: LicensePolicy
) -> LicenseFinding:
    postfix = parse(
        after_tag.partition(b"\n")[0].decode(errors="replace").lstrip(":=\"' \t")
    )
    if postfix is None:
        return LicenseFinding(
            word_index, "tag", SPDX_TAG, [UNREADABLE_TAG_LABEL], False
        )
    labels = sorted(
        {token.license for token in postfix if isinstance(token, LicenseTerm)}
    )
    return LicenseFinding(
        word_index, "tag", SPDX_TAG, labels, evaluate(postfix, policy.accepts)
    )
