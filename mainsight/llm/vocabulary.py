"""Byte-pair encoding (BPE) vocabulary utilities shared by the encoder and the token counter.

Both rely on one property: a token sequence is the BPE encoding of its text if and only if every
adjacent pair is the encoding of its own text. Neither therefore needs to apply merges to a text.
Instead, they match tokens with an Aho-Corasick automaton and check which ones can be adjacent.
"""

import os
from collections.abc import Iterable, Mapping
from functools import partial
from itertools import pairwise
from math import inf
from pathlib import Path

import ahocorasick

from mainsight.llm.batches import BoundedCache

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the remaining bytes, in
# order, to code points starting at 256.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_TO_CODE_POINT = {
    byte: 256 + n for n, byte in enumerate(sorted({*range(256)} - _PRINTABLE_BYTES))
}
_CODE_POINT_TO_BYTE = {
    code_point: byte for byte, code_point in _BYTE_TO_CODE_POINT.items()
}

# The token compatibility cache is cleared after this many pairs (about 50 MB).
_MAX_PAIRS = 1 << 20


def vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`.

    Only the submitting machine reads the file; executors receive its content by broadcast.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def encode_byte_level(text: str) -> str:
    """Map the UTF-8 bytes of `text` to the byte-level BPE alphabet."""
    return text.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)


def decode_byte_level(token: str) -> bytes:
    """Decode a byte-level BPE token to raw bytes."""
    return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


class MergeTable:
    """A token-matching `automaton` and pairwise compatibility table for a BPE vocabulary.

    `compatible[left][right]` is computed lazily, since few token pairs ever occur. The empty string
    represents the start of a text.
    """

    def __init__(self, tokens: Iterable[str], ranks: Mapping[tuple[str, str], float]):
        """Build the table. Pairs with lower `ranks` merge first, with ties going to the leftmost."""
        self._ranks = ranks
        self._edges = BoundedCache(self._edge_history)
        self._n_pairs = 0
        self.compatible = BoundedCache(
            lambda left: BoundedCache(partial(self._stay_apart, left))
        )
        self.automaton = ahocorasick.Automaton()
        for token in tokens:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()

    def _edge_history(self, token: str) -> list[tuple[float, str, str]]:
        """Merge `token` in isolation, recording (next rank, first symbol, last symbol) per step."""
        symbols, history = list(token) or [""], []
        while True:
            ranks = [self._ranks.get(pair, inf) for pair in pairwise(symbols)]
            rank = min(ranks, default=inf)
            history.append((rank, symbols[0], symbols[-1]))
            if rank == inf:
                return history
            index = ranks.index(rank)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def _stay_apart(self, left_token: str, right_token: str) -> bool:
        """Return whether both tokens fully form without a merge crossing their boundary."""
        self._n_pairs += 1
        if self._n_pairs % _MAX_PAIRS == 0:
            self.compatible.clear()
        left_steps = iter(self._edges[left_token])
        right_steps = iter(self._edges[right_token])
        (left_rank, _, left), (right_rank, right, _) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_rank = self._ranks.get((left, right), inf)
            if left_rank > boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == inf:
                return left == left_token and right == right_token
            if left_rank <= right_rank:
                left_rank, _, left = next(left_steps)
            else:
                right_rank, right, _ = next(right_steps)
