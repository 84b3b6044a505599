"""Hilbert curve sharding in pure Spark SQL, so that a filter on any of the clustering columns
skips most files.

Each dimension is quantised into equal-frequency buckets. The curve visits every cell of the
resulting grid, always moving to an adjacent one, so a range of it preserves locality in every
dimension. Only the dimensions are sorted to find the boundaries. The full rows are shuffled once,
to their output file.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from mainsight.llm.ordering import MAX_RUNS, KeyOrder
from mainsight.operators.joins import get_conf_bytes
from mainsight.sources.workspace import snapshot

_LAYOUT_COLUMNS = ("curve", "shard", "run", "slot")


def write_shards(
    docs: DataFrame,
    path: str,
    dimensions: Sequence[str],
    n_shards: int,
    balance_by: Literal["rows", "bytes"] = "rows",
    bits: int = 8,
    file_bytes: int | None = None,
) -> DataFrame:
    """Write documents to a new directory as `n_shards` Hilbert index ranges, and read them back.

    Adds `curve`, `shard`, `run` and `slot`, the row's consecutive index within its shard. A run is
    one file with about `file_bytes` of text, defaulting to `spark.sql.files.maxPartitionBytes`.
    When balancing by `rows`, shard row counts differ by at most one. When balancing by `bytes`,
    each shard's total `text_size` is within one document of an equal share.

    Null dimension values sort first. Ties on the Hilbert index are broken by text hash, then by
    `doc_id`. Rows that tie on all of these stay in one shard, even if that unbalances the shards.
    """
    if balance_by not in ("rows", "bytes") or not 0 < n_shards <= MAX_RUNS:
        raise ValueError(f"need the law 'rows' or 'bytes', and 1 to {MAX_RUNS} shards")
    if 1 << bits > MAX_RUNS or not 0 < bits * len(dimensions) < 64:
        raise ValueError("need at most 16 bits for a dimension, and 1 to 63 for all")
    spark = docs.sparkSession
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    keyed_docs = docs.select(
        struct(
            *[docs[f"`{name}`"] for name in docs.drop(*_LAYOUT_COLUMNS).columns]
        ).alias("row"),
        struct(xxhash64("text").alias("text"), "doc_id").alias("tie_break"),
        text_size().alias("size"),
        *[col(name).alias(axis) for name, axis in zip(dimensions, axes)],
    )
    doc_keys = snapshot(keyed_docs.drop("row"))
    coordinates = {axis: _rank_coordinate(doc_keys, axis, bits) for axis in axes}
    sort_key = struct("curve", "tie_break")
    key_order = KeyOrder(
        with_hilbert_index(doc_keys, coordinates, bits), sort_key, col("size")
    )
    balance_metrics = {
        "rows": ("rows_before", key_order.n_rows),
        "bytes": ("size_before + size div 2", key_order.size),
    }
    offset_sql, total = balance_metrics[balance_by]
    key_ranges = key_order.runs(
        expr(
            f"int(cast({offset_sql} AS decimal(20)) * {n_shards} div {max(total, 1)})"
        ),
        file_bytes or get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes"),
    )
    run_start = key_ranges.start(col("run"))
    run_window = Window.partitionBy("shard", "run").orderBy("curve", "tie_break")
    sharded = (
        with_hilbert_index(keyed_docs, coordinates, bits)
        .select(
            "row", "curve", "tie_break", key_ranges.number_of(sort_key).alias("run")
        )
        .withColumn("shard", run_start["label"])
        .repartitionById(max(key_ranges.count, 1), "run")
        .withColumn(
            "slot", run_start["rows_before"] + row_number().over(run_window) - 1
        )
        .select("row.*", *_LAYOUT_COLUMNS)
    )
    sharded.write.partitionBy("shard", "run").parquet(path, compression="zstd")
    stored = spark.read.schema(sharded.schema).parquet(path)
    bounds = [
        struct(F.min(name).alias("low"), F.max(name).alias("high"))
        for name in dimensions
    ]
    manifest = stored.groupBy("shard", "run").agg(
        *map(Column.alias, bounds, dimensions)
    )
    manifest.write.parquet(f"{path}/_bounds")
    sharded.limit(0).write.parquet(f"{path}/_schema")
    return stored


def read_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple[Any, Any]] | None = None
) -> DataFrame:
    """Read rows whose dimensions are in the inclusive `ranges`, skipping non-overlapping files."""
    schema = spark.read.parquet(f"{path}/_schema/*.parquet").schema
    df = spark.read.schema(schema).parquet(path)
    if not ranges:
        return df
    bounds = spark.read.parquet(f"{path}/_bounds/*.parquet")
    for name, (low, high) in ranges.items():
        bounds = bounds.where((col(name)["high"] >= low) & (col(name)["low"] <= high))
        df = df.where(col(name).between(low, high))
    return df.where(col("run").isin([run for (run,) in bounds.select("run").collect()]))


def text_size(text_col: str = "text") -> Column:
    """Return the UTF-8 byte length plus one, so that null and empty texts have a nonzero size."""
    return coalesce(octet_length(text_col), lit(0)).cast("long") + 1


def with_hilbert_index(
    df: DataFrame, coordinates: Mapping[str, Column], bits: int
) -> DataFrame:
    """Add `curve`, the Hilbert index of `coordinates`, each of which must be below `2 ** bits`.

    Uses Skilling's (2004) transpose algorithm, with the coordinate names as temporary columns. Each
    step is a separate projection, since nesting would double the expression size at every step.
    """
    names = list(coordinates)
    axes = [col(name) for name in names]
    df = df.withColumns(
        {name: coord.cast("long") for name, coord in coordinates.items()}
    )
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for name, axis in zip(names, axes):
            # If the bit is set, invert the first axis's low bits; else swap them with this axis's.
            is_bit_set = axis.bitwiseAND(1 << level) != 0
            swap_mask = axes[0].bitwiseXOR(axis).bitwiseAND(low_mask)
            updates = {name: axis.bitwiseXOR(when(is_bit_set, 0).otherwise(swap_mask))}
            updates[names[0]] = axes[0].bitwiseXOR(
                when(is_bit_set, low_mask).otherwise(swap_mask)
            )
            df = df.withColumns(updates)
    interleaved = [
        shiftleft(shiftright(axis, level).bitwiseAND(1), level * len(axes) + bit_offset)
        for level in range(bits)
        for bit_offset, axis in enumerate(reversed(axes))
    ]
    df = df.withColumn("curve", reduce(Column.bitwiseOR, interleaved)).drop(*names)
    # The interleaved bits are the Gray code of the Hilbert index, so decode them to binary.
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn("curve", col("curve").bitwiseXOR(shiftright("curve", shift)))
    return df


def _rank_coordinate(df: DataFrame, col_name: str, bits: int) -> Column:
    """Return each value's coordinate: its midrank among all rows, scaled to `2 ** bits` buckets."""
    key_order = KeyOrder(df, col(col_name))
    doubled_midrank_sql = "cast(2 * rows_before + n_rows AS decimal(19))"
    buckets = key_order.runs(
        expr(f"{doubled_midrank_sql} * {1 << bits} div {2 * max(key_order.n_rows, 1)}")
    )
    return buckets.start(buckets.number_of(col(col_name)))["label"]
