"""Order-preserving packing of documents into training sequences, split at text boundaries.

Each candidate split point has a penalty: zero at a document boundary, moderate at a sentence
boundary, and highest mid-sentence. The minimum cost of ending a sequence at a position is its
penalty plus the lowest sum of cost and padding over all candidates at most one sequence earlier.
This is a sliding-window minimum, which a monotonic queue maintains in constant time per candidate.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from mainsight.llm.batches import (
    CHUNK_SIZE,
    build_binary_array,
    lengths_to_offsets,
    prepare_workers,
    iter_rows,
    sanitize_text,
)
from mainsight.llm.ordering import KeyOrder
from mainsight.llm.word_encoder import TokenBatch, WordEncoder
from mainsight.operators.joins import spread

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, ids binary"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and split penalties, with penalties measured in padding tokens.

    A sentence can be split every `stride` tokens, so long sentences can always be packed.
    """

    length: int = 2048
    sentence_penalty: int = 24
    inner_penalty: int = 64
    stride: int = 64


def pack_documents(
    docs: DataFrame,
    vocab_path: Path | str,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
    block_bytes: int = 2 * CHUNK_SIZE,
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and pack the tokens in `doc_id` order.

    Returns one row per piece, the part of a document that falls in a single sequence: its `start`
    within the document's `doc_tokens`, its `length`, its `offset` in the sequence, and its `ids`
    as little-endian 32-bit integers. `sequence_id` increases monotonically but has gaps.

    Each block of about `block_bytes` of text is packed optimally on its own, wasting less than one
    sequence per block. Block boundaries are independent of the input partitioning.

    Null or empty text yields only the EOS token. Null ids sort first. Rows with duplicate ids are
    all packed, consecutively. Other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    encoder = docs.sparkSession.sparkContext.broadcast(WordEncoder(vocab_path))
    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    sort_key = struct("doc_id", xxhash64("text").alias("tie_break"))
    key_ranges = KeyOrder(texts, sort_key, octet_length("text") + 1).runs(
        size=block_bytes
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for range_id, rows in groupby(iter_rows(batches), itemgetter(0)):
            sequence_id = range_id << 32
            for doc_ids, block in _iter_blocks(rows, block_bytes):
                tokens = encoder.value.encode(block, eos_id)
                splits = choose_split_points(
                    *_find_candidate_splits(tokens, config), config.length
                )
                yield _build_pieces_batch(doc_ids, tokens, splits, sequence_id)
                sequence_id += len(splits) - 1

    bucketed = texts.select(
        key_ranges.number_of(sort_key).alias("run"), "doc_id", "text"
    )
    sorted_docs = spread(bucketed, "run").sortWithinPartitions("run", "doc_id", "text")
    return sorted_docs.mapInArrow(pack_partition, PIECES_SCHEMA)


def build_sequences(
    pieces: DataFrame, pad_id: int, length: int = PackingConfig.length
) -> DataFrame:
    """Build training rows from pieces: `sequence_id`, `n_tokens`, and `ids` padded to `length`."""
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    concatenated = aggregate(ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(concatenated, 4 * length, lit(pad_id.to_bytes(4, "little")))
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), padded.alias("ids")
    )


def choose_split_points(
    positions: list[int], penalties: list[int], length: int
) -> np.ndarray:
    """Return the split points, including both endpoints, that minimise padding plus penalties.

    `positions` must increase in steps of at most `length`. Ties go to the later split.
    """
    # Entries are ranked by cost plus position, so their order is the same for all later positions.
    queue = deque([(positions[0], positions[0])])
    predecessors = {}
    for position, penalty in zip(positions[1:], penalties[1:]):
        while queue[0][1] < position - length:
            queue.popleft()
        min_rank, predecessors[position] = queue[0]
        rank = min_rank + length + penalty
        while queue[-1][0] >= rank:
            queue.pop()
        queue.append((rank, position))
    splits = [positions[-1]]
    while splits[-1] in predecessors:
        splits.append(predecessors[splits[-1]])
    return np.array(splits[::-1])


def _iter_blocks(
    rows: Iterator[tuple], block_size: int
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield a key range's ids and texts in blocks. In a very large corpus, a range has several."""
    doc_ids, texts, buffered_size = [], [], 0
    for _, doc_id, text in rows:
        if buffered_size >= block_size:
            yield pa.array(doc_ids, pa.int64()), pa.array(texts)
            doc_ids, texts, buffered_size = [], [], 0
        doc_ids.append(doc_id)
        texts.append(text)
        buffered_size += len(text) + 1
    yield pa.array(doc_ids, pa.int64()), pa.array(texts)


def _find_candidate_splits(
    tokens: TokenBatch, config: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return the candidate split positions and their penalties."""
    penalties = np.full(len(tokens.ids) + 1, -1)
    penalties[tokens.sentence_ends] = config.sentence_penalty
    penalties[tokens.doc_offsets] = 0
    bounds = np.flatnonzero(penalties >= 0)
    stride = min(config.stride, config.length)
    n_inner = (np.diff(bounds) - 1) // stride
    stride_idx = (
        1
        + np.arange(n_inner.sum())
        - np.repeat(lengths_to_offsets(n_inner)[:-1], n_inner)
    )
    penalties[np.repeat(bounds[:-1], n_inner) + stride_idx * stride] = (
        config.inner_penalty
    )
    positions = np.flatnonzero(penalties >= 0)
    return positions.tolist(), penalties[positions].tolist()


def _build_pieces_batch(
    doc_ids: pa.Array, tokens: TokenBatch, splits: np.ndarray, first_sequence_id: int
) -> pa.RecordBatch:
    bounds = np.union1d(splits, tokens.doc_offsets)
    starts = bounds[:-1]
    doc_idx = np.searchsorted(tokens.doc_offsets, starts, "right") - 1
    sequence_idx = np.searchsorted(splits, starts, "right") - 1
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": starts - tokens.doc_offsets[doc_idx],
            "length": np.diff(bounds),
            "doc_tokens": np.diff(tokens.doc_offsets)[doc_idx],
            "sequence_id": first_sequence_id + sequence_idx,
            "offset": starts - splits[sequence_idx],
            "ids": build_binary_array(tokens.ids.astype("<u4"), 4 * bounds),
        }
    )
