"""Helpers for applying vectorized kernels to a column in bounded-size chunks."""

from collections.abc import Buffer, Callable, Hashable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from mainsight.sources.workspace import ship_package

# Target input size per kernel call. Kernels use about 20x their input size in memory.
CHUNK_SIZE = 1 << 20

# Maximum number of tokenized words cached per worker (about 150 MB).
MAX_CACHE_SIZE = 1 << 20

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Kernel = Callable[[pa.Array], dict[str, pa.Array | np.ndarray]]


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to Python workers and limit the Arrow batch size to a few chunks.

    Spark's default 64 MB batch is buffered off-heap several times per task. An explicitly
    configured batch size is left unchanged. The batch size does not affect results.
    """
    ship_package(spark)
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, 4 * CHUNK_SIZE)


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def with_kernel_columns(
    df: DataFrame, input_col: Column, kernel: Kernel, columns: dict[str, str]
) -> DataFrame:
    """Apply `kernel` to chunks of `input_col` and add its output `columns` (name to type).

    `input_col` must contain non-null strings or arrays. It is the only column sent to Python.
    """

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_with_memory_release(batches):
            for result in map(kernel, iter_chunks(batch)):
                yield pa.StructArray.from_arrays(
                    [result[name] for name in columns], list(columns)
                )

    prepare_workers(df.sparkSession)
    schema = ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each reference.
    result_col = arrow_udf(apply_kernel, schema).asNondeterministic()(input_col)
    return with_struct_fields(df, result_col, columns)


def with_struct_fields(
    df: DataFrame, struct: Column, names: Iterable[str]
) -> DataFrame:
    """Add fields of a struct as columns, evaluating the struct once."""
    temp_col = "_" * (1 + max(map(len, df.columns)))
    fields = {name: col(temp_col)[name] for name in names}
    return df.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)


def iter_with_memory_release[Batch](batches: Iterable[Batch]) -> Iterator[Batch]:
    """Yield batches, releasing unused memory to the OS before and after each one.

    Workers are reused across tasks, so allocators would otherwise retain the peak memory of every
    operator that has run in the worker.
    """
    _release_memory()
    for batch in batches:
        yield batch
        _release_memory()


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_chunks(values: pa.Array, chunk_size: int = CHUNK_SIZE) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most `chunk_size` bytes or elements, plus one final value."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    chunk_ids = lengths_to_offsets(length_fn(values).to_numpy())[:-1] // chunk_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    for start, end in pairwise([*starts, len(values)]):
        yield values[start:end]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples, converting only a small slice to Python objects at a time."""
    for batch in iter_with_memory_release(batches):
        for start in range(0, batch.num_rows, 256):
            yield from zip(*batch.slice(start, 256).to_pydict().values())


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.cumulative_sum(np.asarray(lengths, np.int64), include_initial=True)


def build_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def build_binary_array(data: Buffer, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from a byte buffer and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_int_lists(packed: list[bytes]) -> pa.ListArray:
    """Unpack each byte string into a list of 32-bit integers."""
    lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
    return build_list_array(
        np.frombuffer(b"".join(packed), np.int32), lengths_to_offsets(lengths)
    )


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert Arrow strings to Python strings. Going through NumPy is several times faster."""
    return texts.to_numpy(zero_copy_only=False).tolist()


class BoundedCache(dict):
    """Memoization cache that is cleared when a new entry would exceed `limit`."""

    __slots__ = ("_compute", "_limit")

    def __init__(self, compute: Callable, limit: int = MAX_CACHE_SIZE):
        self._compute = compute
        self._limit = limit

    def __missing__(self, key: Hashable):
        if len(self) >= self._limit:
            self.clear()
        result = self[key] = self._compute(key)
        return result
