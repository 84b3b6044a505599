"""Byte-level BPE with a backtracking encoder and an offset-table decoder.

At each position the encoder picks the longest token that is compatible with the previous token,
and backtracks if there is none. Exhausted positions are never searched again, so encoding takes
linear time even for a word that is megabytes long.
"""

import json
import re
import sys
from array import array
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from mainsight.llm.batches import (
    BoundedCache,
    build_binary_array,
    unpack_int_lists,
    lengths_to_offsets,
    to_python_strings,
    sanitize_text,
    with_kernel_columns,
)
from mainsight.llm.vocabulary import MergeTable, encode_byte_level, decode_byte_level

_ENCODED_COLUMNS = {"ids": "array<int>"}
_DECODED_COLUMNS = {"decoded": "string"}

# Byte-level pre-tokenization pattern; L, N and S are letters, numbers and whitespace.
_WORD_PATTERN_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHARACTER_CLASSES = {"L": r"\p{L}+", "N": r"\p{N}+", "S": r"\s+"}
_NON_BMP_PATTERN = re.compile(r"[^\x00-\uffff]")


def encode(
    docs: DataFrame, vocab_path: Path | str, text_col: str = "text"
) -> DataFrame:
    """Add token `ids` matching the tokenizers library's output for a byte-level vocabulary.

    Special tokens are not inserted, but any that appear in the text are encoded as their ids. Null
    or empty text produces an empty list.
    """
    codec = docs.sparkSession.sparkContext.broadcast(ByteCodec(vocab_path))
    return with_kernel_columns(
        docs,
        sanitize_text(text_col),
        lambda texts: {"ids": codec.value.encode(texts)},
        _ENCODED_COLUMNS,
    )


def decode(df: DataFrame, vocab_path: Path | str, ids_col: str = "ids") -> DataFrame:
    """Decode token ids, including special tokens, into a `decoded` column.

    Null lists are treated as empty, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    codec = df.sparkSession.sparkContext.broadcast(ByteCodec(vocab_path))
    id_lists = coalesce(ids_col, F.array())
    return with_kernel_columns(
        df,
        id_lists,
        lambda chunk: {"decoded": codec.value.decode(chunk)},
        _DECODED_COLUMNS,
    )


def round_trip(
    docs: DataFrame, vocab_path: Path | str, text_col: str = "text"
) -> DataFrame:
    """Encode and decode in a single pass, to check that tokenization is lossless."""
    codec = docs.sparkSession.sparkContext.broadcast(ByteCodec(vocab_path))

    def encode_and_decode(texts: pa.Array) -> dict[str, pa.Array]:
        ids = codec.value.encode(texts)
        return {"ids": ids, "decoded": codec.value.decode(ids)}

    return with_kernel_columns(
        docs,
        sanitize_text(text_col),
        encode_and_decode,
        _ENCODED_COLUMNS | _DECODED_COLUMNS,
    )


class ByteCodec:
    """Byte-level BPE encoder and decoder. Lookup tables are built lazily, once per worker."""

    def __init__(self, path: Path | str):
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or (pre_tokenizer["add_prefix_space"], pre_tokenizer.get("use_regex", True))
            != (False, True)
            or config["normalizer"]
            or any(map(model.get, ("dropout", "end_of_word_suffix", "ignore_merges")))
            or any(
                token["single_word"] or token["lstrip"] or token["rstrip"]
                for token in added_tokens
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        self._ids: dict[str, int] = model["vocab"]
        self._merges = [
            m if isinstance(m, str) else " ".join(m) for m in model["merges"]
        ]
        self._special = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special, key=len, reverse=True)
        self._at_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return unpack_int_lists(
            [self._encode_text(text) for text in to_python_strings(texts)]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = pc.fill_null(id_lists.flatten(), -1).to_numpy()
        empty_id = len(self._offset_table) - 1
        tokens = self._offset_table.take(
            np.where((ids < 0) | (ids > empty_id), empty_id, ids)
        )
        offsets = pa.array(
            lengths_to_offsets(pc.list_value_length(id_lists).to_numpy()), pa.int32()
        )
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")
        return pa.array(
            [text.decode(errors="replace") for text in to_python_strings(joined)],
            pa.string(),
        )

    @cached_property
    def _offset_table(self) -> pa.BinaryArray:
        """Token bytes in a single buffer, indexed by id. The last entry is an empty sentinel."""
        bytes_by_id = {
            token_id: decode_byte_level(token) for token, token_id in self._ids.items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        tokens = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)
        ]
        return build_binary_array(
            b"".join(tokens), lengths_to_offsets([len(token) for token in tokens])
        )

    @cached_property
    def _table(self) -> MergeTable:
        ranks = {
            tuple(merge.split(" ")): rank for rank, merge in enumerate(self._merges)
        }
        return MergeTable(self._ids, ranks)

    @cached_property
    def _word_ids(self) -> BoundedCache:
        return BoundedCache(self._encode_word)

    def _encode_text(self, text: str) -> bytes:
        word_pattern = _compile_word_pattern(
            sys.maxunicode if _NON_BMP_PATTERN.search(text) else 0xFFFF
        )
        return b"".join(
            (
                array("i", [self._special[part]]).tobytes()
                if part in self._special
                else b"".join(
                    map(self._word_ids.__getitem__, word_pattern.findall(part))
                )
            )
            for part in self._at_special.split(text)
        )

    def _encode_word(self, word: str) -> bytes:
        symbols = encode_byte_level(word)
        compatible = self._table.compatible
        # Remaining candidate tokens at each position, longest last. Each is tried at most once.
        candidates = [[] for _ in symbols]
        for end, token in self._table.automaton.iter(symbols):
            candidates[end + 1 - len(token)].append(token)
        tokens, position = [""], 0
        while position < len(symbols):
            if not candidates[position]:
                position -= len(tokens.pop())
            elif compatible[tokens[-1]][token := candidates[position].pop()]:
                tokens.append(token)
                position += len(token)
        return array("i", [self._ids[token] for token in tokens[1:]]).tobytes()


@cache
def _compile_word_pattern(max_code_point: int) -> re.Pattern:
    """Compile the pre-tokenization regex for characters up to `max_code_point`.

    Character classes limited to the Basic Multilingual Plane match much faster. They are derived
    from the tokenizers library, so both agree on newly added Unicode characters.
    """
    code_points = (*range(0xD800), *range(0xE000, max_code_point + 1))
    characters = "".join(map(chr, code_points))

    def build_ranges(pattern: str) -> str:
        runs = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(
            characters
        )
        return "".join(f"{run[0]}-{run[-1]}" for run, _ in runs)

    return re.compile(
        _WORD_PATTERN_TEMPLATE.format(
            **{
                name: build_ranges(char_class)
                for name, char_class in _CHARACTER_CLASSES.items()
            }
        )
    )
