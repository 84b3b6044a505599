"""Fixtures for the corpus tests."""

import pytest

from mainsight.llm.corpus import Corpus


@pytest.fixture(scope="session")
def samples(spark, data_dir) -> Corpus:
    """Return the 1,000-document sample corpus."""
    return Corpus(spark, str(data_dir / "sf0.01"))


@pytest.fixture(scope="session")
def sample_texts(samples) -> dict[int, str]:
    """Return the sample texts, keyed and sorted by document ID."""
    return dict(sorted(samples.documents.select("doc_id", "text").collect()))
