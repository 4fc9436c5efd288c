"""Synthetic text generators and reference implementations for testing the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()
# Made-up words used as placeholders for insults.
INSULTS = "zorblax quixnerd vrumple".split()


def prose(rng: random.Random, words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate text from random words of one to three syllables."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )


def junk(rng: random.Random, words: int) -> str:
    """Generate low-quality text with symbol noise between the words."""
    return prose(rng, words).replace(" ", rng.choice(["### ", "$$$ ", "!! "]))


def insulting(rng: random.Random, words: int) -> str:
    """Generate text with two insults at random positions."""
    tokens = prose(rng, words).split() + rng.choices(INSULTS, k=2)
    return " ".join(rng.sample(tokens, len(tokens)))


def split_words(text: str | None) -> list[str]:
    """Tokenize text with a regular expression, lowercasing only ASCII letters."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest node ID in each node's connected component. IDs start at 0."""
    labels, edges = list(range(num_nodes)), list(edges)
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
