"""Tests for sequence packing, checked against tokenizers and a brute-force split point search."""

import random
import zlib
from itertools import accumulate, combinations, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mainsight.llm import packing, queries
from mainsight.llm.corpus import SCHEMAS
from mainsight.llm.vocabulary import vocabulary_path
from mainsight.llm.word_encoder import WordEncoder
from mainsight.llm.words import WordCache
from tests.builders import make_df, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_sentences,
    with_conflicting_columns,
)

SHORT_LAYOUT = packing.PackingConfig(length=100, inner_penalty=1000, stride=16)


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_path(queries.WORD_VOCABULARY)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(str(vocabulary))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return WordEncoder(vocabulary)


def group_by_sequence(pieces_df, max_length):
    """Group pieces by sequence, asserting they are contiguous from 0 and fit in `max_length`."""
    sorted_pieces = sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    sequences = [
        list(group)
        for _, group in groupby(sorted_pieces, lambda piece: piece.sequence_id)
    ]
    for seq in sequences:
        *offsets, total = accumulate((piece.length for piece in seq), initial=0)
        assert [piece.offset for piece in seq] == offsets and total <= max_length
    return sequences


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.text("aAtsé É.,!'\n<|>1́", max_size=60), max_size=4, min_size=1
    )
)
def test_word_encoder_matches_reference(encoder, ids_of, texts):
    assert encoder.encode(pa.array(texts), 1).ids.tolist() == [
        n for t in texts for n in ids_of(t)
    ]


def test_word_cache_returns_correct_ids_after_eviction():
    def to_code_points(words):
        return pa.array(
            [[*map(ord, word)] for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache, rng = WordCache(limit=8), random.Random(1)
    for _ in range(50):
        words = pa.array([str(number) for number in rng.sample(range(30), 6)])
        assert cache.look_up(words, to_code_points) == to_code_points(words)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_split_points_minimize_cost(steps):
    positions = [*accumulate((step for step, _ in steps), initial=0)]
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    def compute_cost(splits):
        return sum(
            10 - (b - a) + penalties[b] if b - a <= 10 else np.inf
            for a, b in pairwise(splits)
        )

    candidates = (
        splits
        for n in range(len(positions))
        for splits in combinations(positions[1:-1], n)
    )
    split_points = packing.choose_split_points(positions, [*penalties.values()], 10)
    assert (split_points[0], split_points[-1]) == (0, positions[-1])
    assert compute_cost(split_points) == min(
        compute_cost([0, *splits, positions[-1]]) for splits in candidates
    )


def test_packs_edge_case_rows_in_order_without_losing_tokens(spark, vocabulary, ids_of):
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        (99, "a repeated row"),
        (99, "a repeated row"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, SCHEMAS["documents"], rows[::-1]), "start", "ids"
    )
    pieces_df = packing.pack_documents(
        docs, vocabulary, 1, SHORT_LAYOUT, block_bytes=300
    )
    packed_ids = b"".join(
        piece.ids for seq in group_by_sequence(pieces_df, 100) for piece in seq
    )

    assert np.frombuffer(packed_ids, "<u4").tolist() == [
        n for _, text in rows for n in ids_of(text)
    ]
    assert packing.pack_documents(documents(spark, []), vocabulary, 1).collect() == []


def test_splits_at_sentence_boundaries_regardless_of_partitioning(
    spark, vocabulary, ids_of
):
    rng = random.Random(2)
    docs = documents(
        spark, [generate_sentences(rng, rng.randint(1, 30)) for _ in range(40)]
    )
    pieces_df, repartitioned_pieces_df = (
        packing.pack_documents(df, vocabulary, 1, SHORT_LAYOUT, block_bytes=5000)
        for df in (docs, docs.repartition(7))
    )
    last_token_ids = {
        int.from_bytes(seq[-1].ids[-4:], "little")
        for seq in group_by_sequence(pieces_df, 100)
    }

    assert last_token_ids == set(ids_of("."))
    assert collect_sorted_rows(pieces_df) == collect_sorted_rows(
        repartitioned_pieces_df
    )


def test_build_sequences_concatenates_and_pads_pieces(spark, vocabulary, ids_of):
    pieces_df = packing.pack_documents(
        documents(spark, ["one", None, "two words"]), vocabulary, 1
    )
    (row,) = packing.build_sequences(pieces_df, pad_id=7, length=8).collect()
    assert np.frombuffer(row.ids, "<u4").tolist() == [
        *ids_of("one"),
        1,
        *ids_of("two words"),
        7,
        7,
    ]


def test_packs_sample_corpus_losslessly_with_little_padding(
    samples, sample_texts, ids_of
):
    sequences = group_by_sequence(
        queries.packed_pieces(samples.spark, samples.location), 2048
    )
    pieces = [piece for seq in sequences for piece in seq]

    assert sum(piece.length for piece in pieces) > 0.98 * 2048 * len(sequences)
    pieces_by_doc = [
        (doc_id, [*group])
        for doc_id, group in groupby(pieces, lambda piece: piece.doc_id)
    ]
    assert [doc_id for doc_id, _ in pieces_by_doc] == list(sample_texts)
    for doc_id, doc_pieces in pieces_by_doc:
        ids = np.array(ids_of(sample_texts[doc_id]), "<u4")
        assert [(p.start, p.length, p.ids_crc32, p.doc_tokens) for p in doc_pieces] == [
            (a, b - a, zlib.crc32(ids[a:b]), len(ids))
            for a, b in pairwise(
                [0, *(piece.start for piece in doc_pieces[1:]), len(ids)]
            )
        ]
