"""Exact token counts for every prefix of a text, computed in a single pass.

A prefix's tokens need not be a prefix of the full text's tokens, and appending a character can even
reduce the count. However, exactly one of the tokens that could end a prefix is compatible with the
last token of the shorter prefix preceding it, so the count is that shorter prefix's count plus one.
With all counts stored, truncation and token budget queries are array lookups with no re-encoding.
"""

import re
from array import array
from functools import cached_property
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    element_at,
    get,
    greatest,
    least,
    lit,
    size,
    transform,
    when,
)
from sentencepiece import SentencePieceProcessor

from mainsight.llm.batches import (
    BoundedCache,
    unpack_int_lists,
    to_python_strings,
    sanitize_text,
    with_kernel_columns,
)
from mainsight.llm.vocabulary import MergeTable

# SentencePiece encodes a space as "▁". No piece spans two matches of this pattern.
_WORD_PATTERN = re.compile("▁*(?:[A-Za-zÀ-ÖØ-öø-ÿ]++(?=[!-@])|[^▁\n]+)|▁+|\n")

# Any normalisation or trimming would alter this text.
_PROBE_TEXT = " Aﬁ①é\t  \x01 "


def with_prefix_counts(
    docs: DataFrame, model_path: Path | str, text_col: str = "text"
) -> DataFrame:
    """Add `n_tokens` and `prefix_tokens`, where entry `n` counts tokens in the first `n` code points.

    Counts match the sentencepiece library without BOS and EOS tokens. Requires a BPE model with
    byte fallback and no normalisation. Null or empty text has 0 tokens and prefix counts `[0]`.
    """
    counter = docs.sparkSession.sparkContext.broadcast(PrefixCounter(model_path))
    docs_with_counts = with_kernel_columns(
        docs,
        sanitize_text(text_col),
        lambda texts: {"prefix_tokens": counter.value.count(texts)},
        {"prefix_tokens": "array<int>"},
    )
    return docs_with_counts.withColumn(
        "n_tokens", element_at("prefix_tokens", -1).cast("long")
    )


def tokens_in_prefix(n_chars: Column | int, counts: str = "prefix_tokens") -> Column:
    """Return the token count of the first `n_chars` code points, or of the full text if null."""
    return get(counts, greatest(least(lit(n_chars), size(counts) - 1), lit(0)))


def longest_prefix_within(
    max_tokens: Column | int, counts: str = "prefix_tokens"
) -> Column:
    """Return the code point length of the longest prefix within `max_tokens`; null if none fits."""
    valid_lengths = transform(
        counts, lambda count, n_chars: when(count <= max_tokens, n_chars)
    )
    full_text_fits = element_at(counts, -1) <= max_tokens
    return when(full_text_fits, size(counts) - 1).otherwise(array_max(valid_lengths))


class PrefixCounter:
    """Prefix token counter for a SentencePiece BPE model. Tables are built lazily, once per worker."""

    def __init__(self, model_path: Path | str):
        model = SentencePieceProcessor(model_file=str(model_path))
        reserved_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        self._scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in reserved_checks)
        }
        self._characters = {piece for piece in self._scores if len(piece) == 1}
        if not (
            model.normalize(_PROBE_TEXT) == f" {_PROBE_TEXT}".replace(" ", "▁")
            and model.is_byte(model.piece_to_id("<0x00>"))
            and all(score.is_integer() for score in self._scores.values())
            and all(
                _WORD_PATTERN.match(p)[0] == p and {*p} <= self._characters
                for p in self._scores
            )
        ):
            raise ValueError(
                f"{model_path} is not a BPE model with byte fallback that keeps text as is"
            )

    def count(self, texts: pa.Array) -> pa.ListArray:
        """Return the token count of every prefix of each text."""
        return unpack_int_lists(
            [self._count_text(text) for text in to_python_strings(texts)]
        )

    @cached_property
    def _table(self) -> MergeTable:
        ranks = {
            (piece[:split], piece[split:]): -score
            for piece, score in self._scores.items()
            for split in range(1, len(piece))
            if piece[:split] in self._scores and piece[split:] in self._scores
        }
        return MergeTable(self._scores, ranks)

    @cached_property
    def _word_steps(self) -> BoundedCache:
        return BoundedCache(self._count_word)

    def _count_text(self, text: str) -> bytes:
        words = _WORD_PATTERN.findall(f" {text}".replace(" ", "▁"))
        deltas = np.frombuffer(
            b"".join(map(self._word_steps.__getitem__, words)), np.int32
        )
        counts = deltas.cumsum(dtype=np.int32)
        # The model prepends a space only to non-empty text, so the empty prefix has no tokens.
        counts[0] = 0
        return counts.tobytes()

    def _count_word(self, word: str) -> bytes:
        """Return the token count delta for each character of a word."""
        if self._characters.issuperset(word):
            return self._count_known(word)
        # Out-of-vocabulary characters fall back to one token per byte and are never merged.
        return b"".join(
            (
                self._count_known("".join(chars))
                if in_vocab
                else array("i", (len(c.encode()) for c in chars))
            )
            for in_vocab, chars in groupby(word, self._characters.__contains__)
        )

    def _count_known(self, word: str) -> bytes:
        compatible = self._table.compatible
        last_pieces = [""]
        counts = [0]
        deltas = array("i")
        for end_idx, piece in self._table.automaton.iter(word):
            if end_idx == len(deltas) and compatible[last_pieces[-len(piece)]][piece]:
                count = counts[-len(piece)] + 1
                deltas.append(count - counts[-1])
                counts.append(count)
                last_pieces.append(piece)
        return deltas.tobytes()
