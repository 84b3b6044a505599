"""Order-dependent operations that stay parallel under key skew.

A window partitioned by key sends all of a key's rows to one task. These operators partition by time
block or value range instead, and pass only one or two rows per block to the per-key window.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    last,
    lead,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from mainsight.functions.clock import floor_time
from mainsight.functions.columns import exprs
from mainsight.operators.blocks import with_block
from mainsight.operators.joins import Lookup, spread
from mainsight.sources.workspace import checkpoint

# Maximum group size to rank in a single task.
MAX_GROUP_ROWS = 50_000


def with_lag_lead(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    block_duration: timedelta,
    **offsets: int,
) -> DataFrame:
    """Add the lag (-1) or lead (1) of `column` per key, ordered by timestamp.

    Each keyword names a new column, e.g. `earlier=-1, later=1`, which is null if there is no such
    row. `column` must be non-null, and `ts` must be unique within a key.
    """
    interior_rows, boundary_rows = lag_lead_by_block(
        rows, keys, column, block_duration, **offsets
    )
    return interior_rows.union(boundary_rows)


def lag_lead_by_block(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    block_duration: timedelta,
    **offsets: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the `with_lag_lead` result as interior rows (not reshuffled) and boundary rows."""
    if not offsets or not set(offsets.values()) <= {-1, 1}:
        raise ValueError("a neighbour's offset is -1 or 1")
    block_window = Window.partitionBy(*keys, "block").orderBy("ts")
    key_window = Window.partitionBy(*keys).orderBy("ts")
    shifted_cols = {name: lead(column, offset) for name, offset in offsets.items()}
    # Linking blocks needs both the first and last row of each, so check the other direction too.
    boundary_cols = {
        "other_side": lead("ts", offset) for offset in {-1, 1} - set(offsets.values())
    }
    bucketed = with_block(rows.where("ts IS NOT NULL"), block_duration)
    windowed = bucketed.withColumns(
        {
            name: expr.over(block_window)
            for name, expr in (shifted_cols | boundary_cols).items()
        }
    )
    is_boundary = F.expr(
        " OR ".join(f"{name} IS NULL" for name in shifted_cols | boundary_cols)
    )
    boundary_rows = windowed.where(is_boundary).withColumns(
        {
            name: coalesce(name, expr.over(key_window))
            for name, expr in shifted_cols.items()
        }
    )
    return windowed.where(~is_boundary).drop(
        "block", *boundary_cols
    ), boundary_rows.drop("block", *boundary_cols)


def as_of_join(
    events: DataFrame, keys: Sequence[str], column: str, block_duration: timedelta
) -> DataFrame:
    """As-of join query rows (null `column`) to updates (non-null `column`) in the same DataFrame.

    Returns the query rows with `column` taken from the key's latest update at or before their `ts`,
    with no lookback limit. Unmatched rows are kept with a null value.
    """
    events = checkpoint(events).withColumn("block", floor_time("ts", block_duration))
    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_values = (
        events.groupBy(*keys, "block")
        .agg(F.expr(f"max_by({column}, if({column} IS NULL, NULL, ts)) AS {column}"))
        .withColumn(column, last(column, ignorenulls=True).over(prior_blocks_window))
        .where(f"{column} IS NOT NULL")
    )
    # A block's initial value has a null `ts` and sorts first. On ties, updates precede query rows.
    forward_fill_window = (
        Window.partitionBy(*keys, "block")
        .orderBy("ts", "is_row")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        events.unionByName(initial_values, allowMissingColumns=True)
        .withColumn("is_row", isnull(column))
        .withColumn(column, last(column, ignorenulls=True).over(forward_fill_window))
        .where("is_row")
        .drop("block", "is_row")
    )


def with_rank(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `rank`, the 1-based row number within each group, and `group_size`.

    Uses a window if all groups are small. Otherwise uses range partitioning, which splits large
    groups regardless of their value distribution. `rows` is scanned more than once.

    `within` is a subset of `keys`. If its groups are also small, the rows are repartitioned by it
    so that multiple rankings and joins can share one shuffle.
    """
    if within and _has_small_groups(rows, within):
        rows = spread(rows, *within)
    elif within == keys or not _has_small_groups(rows, keys):
        return _rank_by_range_partition(rows, keys, order_by)
    rank_window = Window.partitionBy(*keys).orderBy(*order_by)
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            "rank": row_number().over(rank_window).cast("bigint"),
            "group_size": count("*").over(group_window),
        }
    )


def _has_small_groups(rows: DataFrame, keys: Sequence[str]) -> bool:
    return rows.groupBy(*keys).count().where(f"count > {MAX_GROUP_ROWS}").isEmpty()


def _rank_by_range_partition(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    indexed = checkpoint(
        rows.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"slice": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(*keys)
    partition_offsets = (
        indexed.groupBy(*keys, "slice")
        .agg(*exprs("count(*) AS n_rows", "max(serial) AS last_serial"))
        .select(
            *keys,
            "slice",
            (
                F.sum("n_rows").over(group_window.orderBy("slice")) - col("last_serial")
            ).alias("shift"),
            F.sum("n_rows").over(group_window).alias("group_size"),
        )
    )
    with_offsets = Lookup(partition_offsets).attach_to(
        indexed, [*keys, "slice"], salt_by=None
    )
    return with_offsets.select(
        *rows.columns, F.expr("serial + shift AS rank"), "group_size"
    )


def ranked_percentile(column: str, quantile: float) -> Column:
    """Aggregate rows ranked by `column` into an exact, linearly interpolated percentile.

    Unlike the built-in `percentile`, this buffers two values per group rather than all of them.
    """
    position = f"({quantile}D * (group_size - 1))"
    lower = f"max(if(rank - 1 = floor({position}), {column}, NULL))"
    upper = f"max(if(rank - 1 = ceil({position}), {column}, NULL))"
    return F.expr(
        f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
    )
