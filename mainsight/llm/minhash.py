"""Shingle sets and their b-bit MinHash sketches (Li and König, 2010)."""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    lit,
    shiftrightunsigned,
    zip_with,
)
from xxhash import xxh3_128_digest

from mainsight.llm.batches import (
    build_list_array,
    lengths_to_offsets,
    sanitize_text,
    with_kernel_columns,
)
from mainsight.llm.words import Words, mix64

_SKETCH_COLUMNS = {
    "n_shingles": "bigint",
    "digest": "binary",
    "signature": "array<bigint>",
    "bands": "array<bigint>",
}


@dataclass(frozen=True)
class MinHash:
    """Builds sketches for finding sets with a Jaccard similarity of at least `percent`.

    Text is split on ASCII whitespace, and ASCII letters are lowercased. Its shingle set holds the
    64-bit hash of each distinct sequence of `shingle_words` consecutive words. A shorter text forms
    a single shingle, and a text with no words has an empty set.

    The band and hash counts are derived from `miss_chance`, which bounds two false negative
    probabilities for a pair exactly at the threshold: sharing no LSH band, and having an estimate
    below `least_estimate`. Both are much lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    bits: int = 2
    miss_chance: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent < 100
            or self.bits not in (1, 2, 4, 8)
        ):
            raise ValueError(
                "need a word per shingle, 1 to 99 percent, and 1, 2, 4 or 8 bits"
            )

    @property
    def band_width(self) -> int:
        """Maximum hashes per band for a collision probability of at least 0.3 at the threshold."""
        return max(1, int(math.log(0.3, self.percent / 100)))

    @property
    def n_bands(self) -> int:
        """Number of LSH band keys per set."""
        return math.ceil(
            math.log(self.miss_chance, 1 - (self.percent / 100) ** self.band_width)
        )

    @property
    def n_hashes(self) -> int:
        """Number of hashes needed for all bands, rounded up to fill whole 64-bit words."""
        return (
            math.ceil(self.n_bands * self.band_width * self.bits / 64) * 64 // self.bits
        )

    @property
    def least_estimate(self) -> float:
        """Minimum estimated similarity for a pair to be verified, from a binomial quantile."""
        n, collision_prob = self.n_hashes, 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.percent / 100
        cdf = accumulate(
            math.comb(n, m) * match_prob**m * (1 - match_prob) ** (n - m)
            for m in range(n + 1)
        )
        min_matches = sum(probability <= self.miss_chance for probability in cdf)
        return self._corrected(min_matches - 0.5)

    def estimate(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity from two signatures, correcting for b-bit hash collisions."""
        low_bit_mask = sum(1 << shift for shift in range(0, 64, self.bits))

        def count_mismatches(a: Column, b: Column) -> Column:
            diff_bits = a.bitwiseXOR(b)
            if self.bits == 1:
                return bit_count(diff_bits)
            for level in range(self.bits.bit_length() - 1):
                diff_bits = diff_bits.bitwiseOR(
                    shiftrightunsigned(diff_bits, 1 << level)
                )
            return bit_count(diff_bits.bitwiseAND(low_bit_mask))

        n_mismatches = aggregate(
            zip_with(left, right, count_mismatches), lit(0), lambda acc, x: acc + x
        )
        return self._corrected(self.n_hashes - n_mismatches)

    def with_sketch(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add each shingle set's size, `digest`, packed `signature` and LSH keys (`bands`)."""
        return with_kernel_columns(
            docs, sanitize_text(text_col), self._sketch, _SKETCH_COLUMNS
        )

    def with_shingles(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a `shingles` column containing each document's full shingle set."""

        def kernel(texts: pa.Array) -> dict[str, pa.Array]:
            shingles, offsets = self._sets(texts)
            return {"shingles": build_list_array(shingles.view(np.int64), offsets)}

        return with_kernel_columns(
            docs, sanitize_text(text_col), kernel, {"shingles": "array<bigint>"}
        )

    def _corrected(self, n_matches: Column | float) -> Column | float:
        collision_prob = 0.5**self.bits
        return (n_matches / self.n_hashes - collision_prob) / (1 - collision_prob)

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, deduplicated shingles in one flat array, and their offsets."""
        words = Words.of(pc.ascii_lower(texts))
        hashes, lengths = words.window_hashes(self.shingle_words)
        is_complete = (
            lengths == np.minimum(words.counts, self.shingle_words)[words.owners]
        )
        hashes = hashes[is_complete]
        offsets = lengths_to_offsets(is_complete)[words.offsets]
        for start, end in pairwise(offsets):
            hashes[start:end].sort()
        is_first_occurrence = np.diff(words.owners[is_complete], prepend=-1) != 0
        is_first_occurrence[1:] |= hashes[1:] != hashes[:-1]
        return (
            hashes[is_first_occurrence],
            lengths_to_offsets(is_first_occurrence)[offsets],
        )

    def _sketch(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        shingles, offsets = self._sets(texts)
        non_empty = np.flatnonzero(np.diff(offsets))
        hashes32 = shingles.astype(np.uint32) | 1
        seeds = mix64(np.arange(1, self.n_hashes + 1, dtype=np.uint64))
        min_hashes = np.zeros((len(texts), self.n_hashes), np.uint64)
        for i, multiplier in enumerate(seeds.astype(np.uint32) | 1):
            min_hashes[non_empty, i] = np.minimum.reduceat(
                hashes32 * multiplier, offsets[non_empty]
            )
        # A product's low bits do not reflect its high bits, so mix before truncating to b bits.
        min_hashes = mix64(min_hashes ^ seeds)
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        packed = (
            (min_hashes & 2**self.bits - 1).reshape(-1, len(shifts)) << shifts
        ).sum(axis=1)
        bands = (
            min_hashes[:, : self.n_bands * self.band_width]
            .reshape(-1, self.band_width)
            .sum(axis=1)
        )

        def split_by_text(values: np.ndarray) -> pa.Array:
            width = len(values) // len(texts)
            return build_list_array(
                values.view(np.int64), width * np.arange(len(texts) + 1)
            )

        return {
            "n_shingles": np.diff(offsets),
            "digest": pa.array(
                [
                    xxh3_128_digest(shingles[start:end])
                    for start, end in pairwise(offsets)
                ]
            ),
            "signature": split_by_text(packed),
            "bands": split_by_text(bands),
        }
