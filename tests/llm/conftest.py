from __future__ import annotations

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus_dir(fleet_dir) -> str:
    """A corpus of 1,000 documents."""
    return str(Path(fleet_dir).with_name("sf0.01"))


@pytest.fixture
def documents(spark):
    """Return a factory that builds a DataFrame of texts, with ``doc_id`` starting at 0."""
    return lambda texts: spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    )
