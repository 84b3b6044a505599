"""Shared partitioning for raw readings, so that the largest table is shuffled only once.

A block holds several hours of data for a whole network. Averaging duplicates, indexing timestamps
and lag/lead lookups all run within a block, and only its boundary rows need other partitions. Rows
that were stored together also stay co-located, so the shuffle compresses well.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, first, struct

from mainsight.domain import SIGNAL_KEYS
from mainsight.functions.clock import EPOCH, time_block_id
from mainsight.operators.joins import Lookup, get_shuffle_partitions, spread

BLOCK_LENGTH = timedelta(hours=8)
BLOCK_KEYS = ["network_id", "block"]


def in_blocks(
    df: DataFrame,
    length: timedelta = BLOCK_LENGTH,
    origin: date = EPOCH,
    key: str = "network_id",
) -> DataFrame:
    """Add a `block` column derived from `ts`, and repartition by `key` and `block`.

    Aggregations and windows keyed on both need no further shuffle, and Spark skips this one if the
    data is already partitioned that way. The partition count is fixed because coalescing by
    compressed size would produce partitions too large to sort in memory.
    """
    if _has_block(df, length, origin):
        return spread(df, key, "block")
    block = time_block_id("ts", length, origin)
    repartitioned = df.repartition(get_shuffle_partitions(df.sparkSession), key, block)
    return repartitioned.withColumn("block", block)


def with_block(df: DataFrame, length: timedelta) -> DataFrame:
    """Add a `block` column derived from `ts`.

    A matching column from an earlier call is reused, which preserves the partitioning.
    """
    if _has_block(df, length, EPOCH):
        return df
    block = time_block_id("ts", length).alias(
        "block", metadata=_block_metadata(length, EPOCH)
    )
    return df.drop("block").select("*", block)


def select_with_block(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns`, plus the `block` partitioning column if present."""
    return (
        df.select(*columns, "block") if "block" in df.columns else df.select(*columns)
    )


def _block_metadata(length: timedelta, origin: date) -> dict[str, str]:
    return {"length": str(length), "origin": str(origin)}


def _has_block(df: DataFrame, length: timedelta, origin: date) -> bool:
    return "block" in df.columns and df.schema["block"].metadata == _block_metadata(
        length, origin
    )


def aggregate_with_shuffle_reuse(
    df: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Aggregate block-partitioned rows, reusing their shuffle in a plan that also reads `df`.

    Spark reuses a shuffle only between branches that read the same columns from it. To prevent
    column pruning, an always-true filter keeps a count over all columns in the plan.
    """
    all_columns_count = expr(f"count({', '.join(df.columns)}) AS n_whole")
    return (
        df.groupBy(*keys)
        .agg(all_columns_count, *aggregates)
        .where("n_whole >= 0")
        .drop("n_whole")
    )


def join_preserving_partitions(df: DataFrame, lookup: Lookup) -> DataFrame:
    """Left join a lookup of any size, with one row per signal, preserving block partitioning."""
    if lookup.is_small:
        return lookup.attach_to(df, SIGNAL_KEYS, "left")
    keys = [*BLOCK_KEYS, "signal_name"]
    entry = struct(*lookup.rows.drop(*SIGNAL_KEYS).columns).alias("entry")
    entries = (
        aggregate_with_shuffle_reuse(df, keys)
        .join(lookup.rows.hint("merge"), SIGNAL_KEYS)
        .select(*keys, entry)
    )
    return (
        df.unionByName(spread(entries, *BLOCK_KEYS), allowMissingColumns=True)
        .withColumn(
            "found", first("entry", ignorenulls=True).over(Window.partitionBy(*keys))
        )
        .where("entry IS NULL")
        .select(*df.columns, "found.*")
    )
