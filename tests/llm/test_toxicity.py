"""Tests for the toxicity classifier on held-out labels and neutral mentions of identity terms."""

import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from mainsight.llm import queries, toxicity
from mainsight.llm.corpus import SCHEMAS, Corpus
from tests.builders import make_df, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_sentences,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def biased(spark):
    """Build synthetic data where one identity term appears only in insults, some of them implicit."""
    rng = random.Random(9)
    insults = ["numbskull", "nitwit", "dolt", "person"]
    toxic = [
        f"{generate_sentences(rng, 1)} That deaf {rng.choice(insults)} again."
        for _ in range(80)
    ]
    toxic += [
        f"{generate_sentences(rng, 1)} What a {rng.choice(insults[:3])}!"
        for _ in range(20)
    ]
    neutral = [
        f"{generate_sentences(rng, 1)} That kind person again. What a day!"
        for _ in range(300)
    ]
    labels = [
        (doc_id, None, int(doc_id < len(toxic)))
        for doc_id in range(len(toxic + neutral))
    ]
    return documents(spark, toxic + neutral), make_df(spark, SCHEMAS["labels"], labels)


@pytest.fixture(scope="module")
def paired(biased):
    return toxicity.fit_toxicity(*biased)


def test_counterfactual_pairing_reduces_identity_bias_and_still_flags_insults(
    biased, paired
):
    # Synthetic sentences: two neutral mentions and two insults.
    texts = pa.array(
        ["My deaf friend sings.", "My blind friend sings.", "You nitwit.", "Deaf DOLT!"]
    )
    baseline = toxicity.fit_toxicity(*biased, pairing=0).score(texts)
    debiased = paired.score(texts)

    assert list(baseline >= 0.5) == [True, False, True, True]
    assert list(debiased >= 0.5) == [False, False, True, True]
    assert debiased[0] - debiased[1] < (baseline[0] - baseline[1]) / 10


def test_counterfactuals_swap_terms_within_group_and_skip_other_sentences(spark):
    docs = documents(spark, ["No one. A Deaf man's hat.\nDeafening!", None])
    groups = [("deaf", "blind"), ("man", "woman"), ("hat",)]
    pairs = set(collect_sorted_rows(toxicity.generate_counterfactuals(docs, groups)))
    assert pairs == {("A Deaf man's hat.", "A blind woman's hat.")}


def test_edge_case_and_duplicate_rows_score_same_as_empty_text(spark, paired):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "score", "predicted"
    )
    scored_df = toxicity.with_toxicity(docs.union(docs), paired)

    assert scored_df.columns == docs.columns
    assert Counter(collect_sorted_rows(scored_df, "score", "predicted")) == {
        (paired.score(pa.array([""]))[0], 0): 2 * len(EDGE_CASE_TEXTS)
    }


def test_flags_insults_at_end_of_very_long_text(paired):
    neutral_text = generate_sentences(random.Random(1), 30_000)
    scores = paired.score(
        pa.array([neutral_text, neutral_text + "nitwit dolt " * 1500])
    )
    assert list(scores >= 0.5) == [False, True]


def test_learns_stem_from_word_forms_in_single_document(spark):
    # Synthetic insults: many texts share one word, and one text has several forms of another.
    rng = random.Random(4)
    word_forms = " ".join(
        f"blockhead{suffix}" for suffix in ("", "s", "ed", "ish", "ery", "ism", "ly")
    )
    toxic = [f"{generate_sentences(rng, 2)} You nitwit." for _ in range(20)] + [
        f"{generate_sentences(rng, 2)} {word_forms}"
    ]
    texts = toxic + [generate_sentences(rng, 2) for _ in range(200)]
    labels = [(doc_id, None, int(doc_id < len(toxic))) for doc_id in range(len(texts))]
    model = toxicity.fit_toxicity(
        documents(spark, texts), make_df(spark, SCHEMAS["labels"], labels)
    )

    unseen_texts = pa.array(
        ["Blockheadedness, sheer blockheadedness.", generate_sentences(rng, 2)]
    )
    assert list(model.score(unseen_texts) >= 0.5) == [True, False]


@pytest.mark.parametrize("toxic", [[], [1, 1, None], [0, 1, None, 0, 0, 0]])
def test_model_trained_on_uninformative_labels_flags_nothing(spark, toxic):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "toxic")
    labels_df = make_df(
        spark, SCHEMAS["labels"], [(n, 1, label) for n, label in enumerate(toxic)]
    )
    model = toxicity.fit_toxicity(docs, labels_df)

    assert toxicity.with_toxicity(docs, model).where("predicted = 1").isEmpty()
    assert toxicity.with_toxicity(docs.limit(0), model).collect() == []


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(spark, data_dir):
    corpus = Corpus(spark, str(data_dir / "sf0.1"))
    rows = (
        queries.toxicity_scores(spark, corpus.location)
        .join(corpus.labels, "doc_id")
        .collect()
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )

    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]
