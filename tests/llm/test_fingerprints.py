"""Tests for winnowing, checked against a reference rolling hash and a brute-force window scan."""

import random

import pytest
from pyspark.sql.functions import struct
from xxhash import xxh64_intdigest

from mainsight.llm import fingerprints
from tests.builders import collect_column, make_df, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    generate_words,
)
from tests.recorder import get_physical_plan

MASK = 2**64 - 1


def reference_rolling_hashes(tokens, k):
    """Compute k-gram hashes incrementally: remove the oldest token, rotate, and add the next."""

    def rotate_left(value, shift):
        return (value << shift % 64 | value >> -shift % 64) & MASK

    token_hashes = [xxh64_intdigest(token.encode(), 42) for token in tokens]
    state = 0
    hashes = []
    for i, token_hash in enumerate(token_hashes):
        if i >= k:
            state = rotate_left(state ^ token_hashes[i - k], -1)
        state ^= rotate_left(token_hash, min(i, k - 1))
        hashes.append(state - (state >> 63 << 64))
    return hashes[min(k, len(hashes)) - 1 :]


def reference_winnow(tokens, k, window):
    hashes = reference_rolling_hashes(tokens, k)
    windows = [
        range(len(hashes))[start:][:window]
        for start in range(max(len(hashes) - window + 1, 1))
    ]
    selected = {
        min(indices, key=lambda i: (hashes[i] >> 32, -i))
        for indices in windows
        if indices
    }
    return [(i, hashes[i]) for i in sorted(selected)]


def compare_pairs(spark, pairs):
    df = make_df(
        spark,
        "id int, a string, b string",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    fingerprinted_df = fingerprints.with_fingerprint(
        fingerprints.with_fingerprint(df, "a", "a"), "b", "b"
    )
    comparison = struct(
        fingerprints.jaccard_similarity("a", "b"),
        fingerprints.matched_positions("a", "b"),
    )
    return [
        tuple(row)
        for row in collect_column(
            fingerprinted_df.withColumn("both", comparison), "both", ["id"]
        )
    ]


@pytest.mark.parametrize("k, window", [(1, 1), (4, 8), (5, 3), (7, 6)])
def test_selects_rightmost_minimum_hash_in_each_window(spark, k, window):
    rng = random.Random(k)
    token_lists = [
        rng.choices("abc"[:vocab_size], k=length)
        for length in range(25)
        for vocab_size in (1, 2, 3)
    ]
    token_lists.append(generate_words(rng, 3000))
    fingerprinted_df = fingerprints.with_fingerprint(
        documents(spark, map(" ".join, token_lists)), k=k, window=window
    )
    assert collect_column(fingerprinted_df, "fingerprint", ["doc_id"]) == [
        reference_winnow(t, k, window) for t in token_lists
    ]


def test_locates_shared_passage_at_guarantee_threshold(spark):
    rng = random.Random(3)
    starts = [rng.randrange(30) for _ in range(200)]

    def embed_passage(passage, start, suffix):
        filler = [word + suffix for word in generate_words(rng, 40)]
        return " ".join(filler[:start] + passage + filler[start:])

    passages = [generate_words(rng, 4 + 8 - 1) for _ in starts]
    pairs = [
        (embed_passage(p, start, "x"), embed_passage(p, 7, "y").upper())
        for p, start in zip(passages, starts)
    ]
    for start, (similarity, positions) in zip(starts, compare_pairs(spark, pairs)):
        assert 0 < similarity < 1
        assert positions and all(
            start <= position <= start + 7 for position in positions
        )


def test_similarity_is_1_for_identical_and_0_for_unrelated_texts(spark):
    pairs = [(text, text) for text in EDGE_CASE_TEXTS] + [
        (None, ""),
        ("", "one"),
        ("?!", "…"),
        ("a b", "c d"),
    ]
    similarities = [similarity for similarity, _ in compare_pairs(spark, pairs)]
    assert similarities == [1] * (len(EDGE_CASE_TEXTS) + 1) + [0] * 3


def test_fingerprints_all_non_empty_texts_without_python_udf_or_shuffle(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "fingerprint")
    fingerprinted_df = fingerprints.with_fingerprint(
        docs.checkpoint(), tokens=fingerprints.CHARACTER_PATTERN
    )

    assert fingerprinted_df.columns == docs.columns
    no_fingerprint_df = fingerprinted_df.where(
        fingerprints.format_fingerprint("fingerprint") == ""
    )
    assert collect_sorted_rows(no_fingerprint_df, "doc_id") == [(0,), (1,)]
    assert "Python" not in get_physical_plan(
        fingerprinted_df
    ) and "Exchange" not in get_physical_plan(fingerprinted_df)
    assert fingerprints.with_fingerprint(documents(spark, [])).collect() == []
