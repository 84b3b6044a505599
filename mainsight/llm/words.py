"""Vectorized word splitting, hashing and caching for chunks of texts."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from mainsight.llm.batches import MAX_CACHE_SIZE, lengths_to_offsets, to_python_strings

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a chunk, so string operations run only on the `distinct` words.

    The words of text `i` are `codes[offsets[i] : offsets[i + 1]]`.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, word_lists: pa.ListArray) -> "Words":
        """Build from one list of words per text, dropping empty strings."""
        encoded = pc.dictionary_encode(word_lists.flatten())
        offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
        words = cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)
        return words.where(pc.not_equal(words.distinct, ""))

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def where(self, mask: pa.BooleanArray) -> "Words":
        """Filter words by `mask`, which has one entry per distinct word."""
        word_mask = np.asarray(mask)[self.codes]
        return Words(
            self.distinct,
            self.codes[word_mask],
            lengths_to_offsets(word_mask)[self.offsets],
        )

    def rewritten(self, transform: Callable[[pa.Array], pa.Array]) -> "Words":
        """Apply a string `transform` to the words and drop any that become empty."""
        encoded = pc.dictionary_encode(transform(self.distinct))
        words = Words(
            encoded.dictionary, encoded.indices.to_numpy()[self.codes], self.offsets
        )
        return words.where(pc.not_equal(words.distinct, ""))

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(lengths_to_offsets(word_values)[self.offsets])

    def window_hashes(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hash and length of the n-gram starting at each word.

        Each n-gram has `window_size` words, or fewer at the end of a text.
        """
        word_hashes = np.pad(hash_strings(self.distinct)[self.codes], (0, window_size))
        lengths = np.minimum(
            self.offsets[1:][self.owners] - np.arange(len(self.codes)), window_size
        )
        hashes = np.zeros(len(lengths), np.uint64)
        for shift in range(window_size):
            hashes *= _GOLDEN
            np.add(
                hashes,
                word_hashes[shift : shift + len(hashes)],
                out=hashes,
                where=shift < lengths,
            )
        return mix64(hashes), lengths


class WordCache:
    """Cache that maps each word to a list of numbers and resets once it exceeds `limit` words.

    Implemented as an array-backed, direct-mapped hash table: on a collision, the new word evicts
    the old one. This takes a third of the time and memory of a dict.
    """

    def __init__(self, limit: int = MAX_CACHE_SIZE):
        self._limit = limit
        self._words = pa.array([], pa.string())

    def look_up(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.ListArray:
        """Return the list for each word, computing all cache misses in one batch."""
        if not 0 < len(self._words) <= self._limit:
            self._words = pa.array([""])
            self._lists = compute(self._words)
            self._entries = np.zeros(4 * self._limit, np.int32)
        slots = hash_strings(words) % len(self._entries)
        entries = self._entries[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(entries), words))
        entries[misses] = self._entries[slots[misses]] = len(self._words) + np.arange(
            len(misses)
        )
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._lists = pa.concat_arrays([self._lists, compute(words.take(misses))])
        return self._lists.take(entries)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is deterministic across machines."""
    encoded = to_python_strings(strings.cast(pa.large_binary()))
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ values >> 30) * _MIX_1
    values = (values ^ values >> 27) * _MIX_2
    return values ^ values >> 31
