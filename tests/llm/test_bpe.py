"""Tests for the backtracking BPE encoder and the decoder, checked against the tokenizers library."""

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mainsight.llm import bpe, queries
from mainsight.llm.vocabulary import vocabulary_path
from tests.builders import collect_column, make_df, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, with_conflicting_columns

TEXTS = st.text() | st.text("aeinst -=.'\n1é", max_size=200)


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_path(queries.BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_file(str(vocabulary))


@pytest.fixture(scope="module")
def codec(vocabulary):
    return bpe.ByteCodec(vocabulary)


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=500)
@given(TEXTS)
def test_encoding_matches_reference_and_round_trips(codec, library, text):
    ids = codec.encode(pa.array([text]))
    assert ids.to_pylist() == [encode_with_reference(library, text)]
    assert codec.decode(ids).to_pylist() == [text]


def test_encoding_of_very_long_word_matches_reference(codec, library):
    word = "abababbaaa" * 10_000
    assert codec.encode(pa.array([word])).to_pylist() == [
        encode_with_reference(library, word)
    ]


def test_edge_case_and_duplicate_rows_round_trip(spark, vocabulary, library):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "ids", "decoded")
    decoded_df = bpe.decode(bpe.encode(docs.union(docs), vocabulary), vocabulary)

    assert decoded_df.columns == docs.columns
    assert collect_sorted_rows(decoded_df, "doc_id", "ids", "decoded", "salt") == [
        (doc_id, encode_with_reference(library, text), text or "", "extra")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        for _ in range(2)
    ]


def test_decoding_of_invalid_and_unknown_ids_matches_reference(
    spark, vocabulary, library
):
    id_lists = [
        [],
        [127],
        [158, 222, 64],
        [50256, 64],
        [64, 60_000],
        [-1, None, 65],
        None,
    ]
    df = make_df(spark, "doc_id bigint, ids array<int>", enumerate(id_lists))
    filtered_id_lists = (
        [n for n in ids or [] if n is not None and n >= 0] for ids in id_lists
    )
    expected = [
        library.decode(ids, skip_special_tokens=False) for ids in filtered_id_lists
    ]
    assert collect_column(bpe.decode(df, vocabulary), "decoded", ["doc_id"]) == expected


def test_invalid_utf8_decodes_to_replacement_character(spark, vocabulary):
    # Synthetic invalid UTF-8: a lone continuation byte between two letters.
    malformed_df = spark.sql("SELECT string(x'618062') AS text")
    assert bpe.round_trip(malformed_df, vocabulary).first().decoded == "a�b"


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert bpe.round_trip(documents(spark, []), vocabulary).collect() == []


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteCodec(vocabulary_path(queries.WORD_VOCABULARY))


def test_sample_corpus_digests_match_reference(samples, sample_texts, library):
    def compute_digests(text):
        ids = encode_with_reference(library, text)
        parts = (
            ",".join(map(str, ids)),
            library.decode(ids, skip_special_tokens=False),
        )
        return len(ids), *(sha256(part.encode()).hexdigest() for part in parts)

    result_df = queries.bpe_round_trip(samples.spark, samples.location)
    assert collect_sorted_rows(result_df) == [
        (doc_id, *compute_digests(text)) for doc_id, text in sample_texts.items()
    ]
