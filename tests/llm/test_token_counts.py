"""Tests for prefix token counts, checked by encoding every prefix with sentencepiece."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array
from sentencepiece import SentencePieceProcessor

from mainsight.llm import queries, token_counts
from mainsight.llm.vocabulary import vocabulary_path
from tests.builders import collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, with_conflicting_columns


@pytest.fixture(scope="module")
def model():
    return vocabulary_path(queries.PIECE_VOCABULARY)


@pytest.fixture(scope="module")
def count(model):
    tokenizer = SentencePieceProcessor(model_file=str(model))
    return lambda text: len(tokenizer.encode(text or ""))


@pytest.fixture(scope="module")
def counter(model):
    return token_counts.PrefixCounter(model)


@settings(deadline=None, database=None, max_examples=500)
@given(st.text() | st.text("aeinst  ▁-=.);'\r\n1é①", max_size=120))
def test_prefix_counts_match_reference(counter, count, text):
    expected = [count(text[:length]) for length in range(len(text) + 1)]
    assert counter.count(pa.array([text])).to_pylist() == [expected]


def test_counts_tokens_for_edge_case_and_duplicate_rows(spark, model, count):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "n_tokens", "prefix_tokens"
    )
    counts_df = token_counts.with_prefix_counts(docs.union(docs), model)

    assert counts_df.columns == docs.columns
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == sorted(
        2 * [*enumerate(map(count, EDGE_CASE_TEXTS))]
    )
    assert token_counts.with_prefix_counts(documents(spark, []), model).collect() == []


def test_token_budget_lookups_handle_non_monotonic_prefix_counts(spark, model, count):
    text = "The international understanding grows."
    counts = [count(text[:length]) for length in range(len(text) + 1)]
    limits = range(-1, len(text) + 2)
    result_df = token_counts.with_prefix_counts(documents(spark, [text]), model).select(
        array(*map(token_counts.tokens_in_prefix, limits)),
        array(*map(token_counts.longest_prefix_within, limits)),
    )

    assert counts != sorted(counts)
    assert tuple(result_df.first()) == (
        [count(text[: max(limit, 0)]) for limit in limits],
        [
            max((n for n, c in enumerate(counts) if c <= limit), default=None)
            for limit in limits
        ],
    )


def test_sample_corpus_token_counts_match_reference(samples, sample_texts, count):
    rows = queries.token_budgets(samples.spark, samples.location).collect()

    assert len(rows) == len(sample_texts) and any(row.over_limit for row in rows)
    for doc_id, n_bytes, n_tokens, over_limit, prefix_length in rows:
        text = sample_texts[doc_id]
        assert (n_bytes, n_tokens, over_limit) == (
            len(text.encode()),
            count(text),
            n_tokens > 4096,
        )
        assert count(text[:prefix_length]) <= 4096 and (
            not over_limit or count(text[: prefix_length + 1]) > 4096
        )
