"""Cached word-level tokenization. Encoding only unseen words is a tenth of the work of full texts."""

import string
from array import array
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from mainsight.llm.batches import (
    build_binary_array,
    build_list_array,
    lengths_to_offsets,
    to_python_strings,
)
from mainsight.llm.words import Words, WordCache

# Sentence terminators, and the closing punctuation that may follow them within a word.
_SENTENCE_TERMINATORS = pa.array([*".!?…。！？"])
_CLOSING_PUNCTUATION = "\"')]”’»"

# Used to check that a tokenizer drops whitespace, lowercases and splits off punctuation.
_PROBE_TEXT = "  The Élan,\tit's\n\nUNREAD!! 42 x²."


@dataclass(frozen=True)
class TokenBatch:
    """Concatenated token ids for a batch of documents, with document and sentence-end offsets."""

    ids: np.ndarray
    doc_offsets: np.ndarray
    sentence_ends: np.ndarray


class WordEncoder:
    """Caching encoder for a `tokenizers` file that encodes words regardless of case and context."""

    def __init__(self, path: Path | str):
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = WordCache()
        expected = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if self.encode(pa.array([_PROBE_TEXT]), 0).ids.tolist() != [*expected, 0]:
            raise ValueError(f"{path} does not encode word by word in lower case")
        self._known = WordCache()

    def encode(self, texts: pa.Array, eos_id: int) -> TokenBatch:
        """Encode texts to token ids, appending `eos_id` after each text."""
        words = Words.of(texts)
        parts = pc.dictionary_encode(_split_trailing_punctuation(words.distinct))
        part_tokens = self._known.look_up(parts.dictionary, self._tokenize).take(
            parts.indices
        )
        word_tokens = build_list_array(
            part_tokens.values, part_tokens.offsets.to_numpy()[::2]
        ).take(words.codes)
        word_offsets = word_tokens.offsets.to_numpy().astype(np.int64)
        text_offsets = word_offsets[words.offsets]
        last_chars = pc.utf8_slice_codeunits(
            pc.utf8_rtrim(words.distinct, _CLOSING_PUNCTUATION), -1
        )
        end_word_indices = np.flatnonzero(
            np.asarray(pc.is_in(last_chars, _SENTENCE_TERMINATORS))[words.codes]
        )
        return TokenBatch(
            ids=np.insert(word_tokens.values.to_numpy(), text_offsets[1:], eos_id),
            doc_offsets=text_offsets + np.arange(len(text_offsets)),
            sentence_ends=word_offsets[end_word_indices + 1]
            + words.owners[end_word_indices],
        )

    @cached_property
    def _merges_only(self) -> Tokenizer:
        return Tokenizer(self._tokenizer.model)

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words. Plain a-z words skip normalization and pre-tokenization, halving the work."""
        is_plain = np.asarray(pc.match_substring_regex(words, "^[a-z]*$"))
        groups = (self._merges_only, is_plain), (self._tokenizer, ~is_plain)
        ids = pa.concat_arrays(
            [_encode_words(words.filter(mask), tokenizer) for tokenizer, mask in groups]
        )
        return ids.take(np.argsort(np.argsort(~is_plain, kind="stable")))


def _encode_words(words: pa.Array, tokenizer: Tokenizer) -> pa.ListArray:
    ids, counts = array("i"), []
    for batch in batched(to_python_strings(words), 256):
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.extend(encoding.ids)
        counts += np.bincount(
            array("i", encoding.word_ids), minlength=len(batch)
        ).tolist()
    return build_list_array(np.asarray(ids), lengths_to_offsets(counts))


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two parts: its lowercased letters and its trailing punctuation.

    Words that do not match this pattern are left unchanged, with an empty second part.
    """
    is_splittable = pc.match_substring_regex(words, r"^\pL+[[:punct:]]*$")
    lowercased = pc.if_else(is_splittable, pc.ascii_lower(words), words)
    stems = pc.if_else(is_splittable, pc.ascii_rtrim(words, string.punctuation), words)
    offsets = np.repeat(lengths_to_offsets(pc.binary_length(words).to_numpy()), 2)[:-1]
    offsets[1::2] += pc.binary_length(stems).to_numpy()
    return build_binary_array(lowercased.buffers()[2] or b"", offsets).view(pa.string())
