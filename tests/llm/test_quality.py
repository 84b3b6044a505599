"""Tests for text quality metrics against a Python reference, and learned rules on held-out labels."""

import random
import re
from collections import Counter

import numpy as np
import pandas as pd

from mainsight.llm import quality, queries
from mainsight.llm.corpus import SCHEMAS, Corpus
from mainsight.llm.decision_list import Rule, Threshold, learn_rules
from mainsight.llm.sampling import sample_labelled_docs
from tests.builders import collect_column, make_df, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    generate_words,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_metrics(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len({*lines}),
        len(repeated),
        failed,
    )


def test_metrics_match_reference_for_edge_case_and_duplicate_rows(spark):
    rng = random.Random(5)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(["a ", "a ", "#\n", "\n", " "], k=n)) for n in range(150)
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "kept", "n_words", "rejected_by"
    )
    quality_df = quality.with_quality(docs.union(docs), [])

    assert collect_sorted_rows(quality_df, "doc_id", *BASE_COLUMNS) == sorted(
        2 * [(n, *reference_quality_metrics(t)) for n, t in enumerate(texts)]
    )
    assert quality_df.where("kept = base_failed").isEmpty()


def test_reports_first_matching_rule_and_accepts_values_at_threshold(spark):
    words = [
        f"{word}{i}" for i, word in enumerate(generate_words(random.Random(6), 20))
    ]
    word_lists = [
        words[:19],
        words * 2,
        words,
        [w + "#" for w in words],
        [w.upper() + "##" for w in words],
    ]
    rules = [
        Rule(
            (
                Threshold("symbols_per_word", True, 1.0),
                Threshold("words_per_line", False, 50.0),
            )
        ),
        Rule((Threshold("upper_word_share", True, 0.5),)),
    ]
    quality_df = quality.with_quality(
        documents(spark, map(" ".join, word_lists)), rules
    )

    assert collect_column(quality_df, "rejected_by", ["doc_id"]) == [
        "n_words < 20",
        "repeat_word_share > 0.3",
        None,
        None,
        "symbols_per_word > 1.0 AND words_per_line < 50.0",
    ]


def test_recovers_true_conjunctions_despite_label_noise():
    rng = np.random.default_rng(7)
    features = pd.DataFrame(rng.random((6000, 5)), columns=[*"abcde"])
    y_true = features.eval("a > 0.6 and b < 0.3 or c > 0.9")
    noisy_examples = features.assign(bad=y_true ^ (rng.random(len(y_true)) < 0.03))
    rules = learn_rules(noisy_examples[:3000], "bad")

    assert {
        frozenset(threshold.statistic for threshold in rule.thresholds)
        for rule in rules[:2]
    } == {
        frozenset("ab"),
        frozenset("c"),
    }
    assert (np.any([rule.covers(features) for rule in rules], axis=0) == y_true)[
        3000:
    ].mean() > 0.99


def test_learns_no_rules_from_random_labels():
    rng = np.random.default_rng(8)
    features = pd.DataFrame(rng.random((3000, 10))).add_prefix("x")
    assert learn_rules(features.assign(bad=rng.random(3000) < 0.03), "bad") == []


def test_learns_no_rules_without_valid_labels(spark):
    labels_df = make_df(
        spark, SCHEMAS["labels"], [(None, 0), (1, None), (2, 5), (99, 0)]
    )
    assert (
        quality.learn_quality_rules(documents(spark, EDGE_CASE_TEXTS), labels_df) == []
    )
    assert quality.learn_quality_rules(documents(spark, []), labels_df.limit(0)) == []
    assert quality.with_quality(documents(spark, []), []).collect() == []


def test_sample_is_bounded_and_keeps_minority_class(spark):
    labels_df = make_df(
        spark, SCHEMAS["labels"], [(n, int(n > 2)) for n in range(100)] * 2
    )
    sample_df = sample_labelled_docs(
        documents(spark, map(str, range(100))), labels_df, "quality", 20
    )
    assert Counter(collect_sorted_rows(sample_df, "label")) == {
        (False,): 3,
        (True,): 10,
    }


def test_sample_corpus_metrics_match_reference(samples, sample_texts):
    quality_df = queries.quality_verdicts(samples.spark, samples.location)
    assert collect_sorted_rows(quality_df, "doc_id", *BASE_COLUMNS) == [
        (n, *reference_quality_metrics(t)) for n, t in sample_texts.items()
    ]


def test_learned_rules_generalize_to_held_out_documents(spark, data_dir):
    corpus = Corpus(spark, str(data_dir / "sf0.1"))
    rules = quality.learn_quality_rules(
        corpus.documents, corpus.labels.where("doc_id % 2 = 0")
    )
    held_out_df = corpus.documents.join(corpus.labels.where("doc_id % 2 = 1"), "doc_id")
    confusion_matrix = Counter(
        collect_sorted_rows(
            quality.with_quality(held_out_df, rules).where("NOT base_failed"),
            "quality",
            "kept",
        )
    )

    assert 1 <= len(rules) <= 6
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > 3 * confusion_matrix[0, True]
