"""Merge time spans, defined by `start_ts` and `end_ts`, into maximal spans (gaps and islands)."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lead, lit, when

from mainsight.domain import DAY
from mainsight.functions.clock import floor_time
from mainsight.functions.columns import exprs

# Maps each retained column to its aggregate function: `F.sum`, `F.min` or `F.max`.
Aggregations = Mapping[str, Callable[[str], Column]]


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    aggregations: Aggregations,
    max_gap: timedelta = timedelta(0),
) -> DataFrame:
    """Merge spans per key that overlap, are adjacent, or are at most `max_gap` apart.

    All spans for a key are processed in one task, so pre-aggregate them or use `merge_runs`.
    """
    key_window = Window.partitionBy(*keys).orderBy("start_ts")
    max_prior_end = F.max("end_ts").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("is_break", col("start_ts") - max_prior_end > lit(max_gap))
        .withColumn("span_no", count_if("is_break").over(key_window))
        .groupBy(*keys, "span_no")
        .agg(
            *exprs("min(start_ts) AS start_ts", "max(end_ts) AS end_ts"),
            *(agg_func(name).alias(name) for name, agg_func in aggregations.items()),
        )
        .drop("span_no")
    )


def merge_runs(
    spans: DataFrame,
    keys: Sequence[str],
    aggregations: Aggregations,
    block_duration: timedelta,
) -> DataFrame:
    """Merge adjacent spans, scaling to any number of spans per key. Spans must not overlap.

    Spans are merged within time blocks first. Only a block's first and last span can continue into
    another block, so only those are merged across blocks.
    """
    block_keys = [*keys, "block"]
    bucketed = spans.withColumn("block", floor_time("start_ts", block_duration))
    block_spans = merge_spans(bucketed, block_keys, aggregations)
    block_window = Window.partitionBy(*block_keys).orderBy("start_ts")
    is_interior = lag("block").over(block_window) == lead("block").over(block_window)
    regrouped = block_spans.withColumn("block", when(is_interior, col("block")))
    return merge_spans(regrouped, block_keys, aggregations).drop("block")


def merge_steps(
    df: DataFrame, keys: Sequence[str], aggregations: Aggregations, step: timedelta
) -> DataFrame:
    """Merge rows exactly `step` apart into runs per key, each ending a step after its last `ts`."""
    spans = df.withColumns(
        {
            "start_ts": col("ts"),
            "end_ts": col("ts") + lit(step),
            "phase": col("ts") - floor_time("ts", step),
        }
    )
    return merge_runs(spans, [*keys, "phase"], aggregations, DAY).drop("phase")
