"""Exact range partitioning of a table by key, without a global window.

Only keys and sizes are sorted. This yields the first key of each range, so the wide rows are
assigned to a range by binary search and co-located with a single shuffle.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    from_json,
    get,
    greatest,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
)

from mainsight.llm.expressions import bisect
from mainsight.sources.workspace import snapshot

# Range boundaries are embedded in the query plan, so cap their number and widen the ranges instead.
MAX_RUNS = 1 << 16


@dataclass(frozen=True)
class KeyRanges:
    """Contiguous ranges of sorted keys.

    `starts` is a constant array with one struct per range: its first `key`, its `label`, and
    `rows_before`, the number of preceding rows with the same label.
    """

    starts: Column
    count: int

    def number_of(self, key: Column) -> Column:
        """Return the zero-based index of the range containing `key`."""
        insertion_point = bisect(
            self.starts,
            lambda start: start["key"] <= _null_safe_sort_key(key),
            self.count,
        )
        return greatest(insertion_point - 1, lit(0))

    def start(self, number: Column) -> Column:
        """Return the boundary struct of the range at index `number`."""
        return get(self.starts, number)

    def is_first(self, key: Column, number: Column) -> Column:
        """Return whether `key` is the first key of the range at index `number`."""
        return self.start(number)["key"] == _null_safe_sort_key(key)


class KeyOrder:
    """The distinct keys of a table in ascending order, nulls first.

    `keys` holds each `key` with its `n_rows` and `size`, plus the exclusive running totals
    `rows_before` and `size_before`. These are independent of the input partitioning. Rows are
    aggregated by key before the shuffle, so hot keys do not cause skew.
    """

    def __init__(self, rows: DataFrame, key: Column, size: Column | int = 1):
        key_sizes = rows.select(
            _null_safe_sort_key(key).alias("key"), lit(size).alias("size")
        )
        key_totals = key_sizes.groupBy("key").agg(
            F.count("*").alias("n_rows"), F.sum("size").alias("size")
        )
        partitioned = snapshot(
            key_totals.repartitionByRange("key").withColumn(
                "part", spark_partition_id()
            )
        )
        partition_totals = partitioned.groupBy("part").agg(
            struct(F.sum("n_rows"), F.sum("size"))
        )
        totals_by_id = dict(partition_totals.collect())
        totals = [
            totals_by_id.get(i, (0, 0)) for i in range(max(totals_by_id, default=0) + 1)
        ]
        row_offsets, size_offsets = (
            list(accumulate(values, initial=0)) for values in zip(*totals)
        )
        running_window = (
            Window.partitionBy("part")
            .orderBy("key")
            .rowsBetween(Window.unboundedPreceding, 0)
        )

        def exclusive_cumsum(col_name: str, partition_offsets: list[int]) -> Column:
            offset = from_json(lit(str(partition_offsets)), "array<bigint>")[
                col("part")
            ]
            return offset + F.sum(col_name).over(running_window) - col(col_name)

        self.n_rows = row_offsets[-1]
        self.size = size_offsets[-1]
        self.keys = partitioned.withColumns(
            {
                "rows_before": exclusive_cumsum("n_rows", row_offsets),
                "size_before": exclusive_cumsum("size", size_offsets),
            }
        )

    def runs(self, label: Column | int = 0, size: int | None = None) -> KeyRanges:
        """Split the keys into ranges at every change of `label` and every multiple of `size`.

        `size` is increased if it would produce too many ranges. `label` must be a non-decreasing
        expression over `keys`, and the caller is responsible for bounding its cardinality.
        """
        range_size = max(size or self.size + 1, self.size // MAX_RUNS + 1)
        grouped = self.keys.groupBy(
            lit(label).alias("label"),
            expr(f"size_before div {range_size}").alias("stretch"),
        )
        range_starts = grouped.agg(
            F.min("key").alias("key"), F.min("rows_before").alias("rank")
        )
        offset_in_label = col("rank") - F.min("rank").over(Window.partitionBy("label"))
        boundaries = range_starts.withColumn("rows_before", offset_in_label).select(
            sort_array(collect_list(struct("key", "label", "rows_before"))).alias(
                "starts"
            )
        )
        starts_json, n_ranges = boundaries.select(
            to_json("starts"), F.size("starts")
        ).first()
        return KeyRanges(
            from_json(lit(starts_json), boundaries.schema["starts"].dataType), n_ranges
        )


def _null_safe_sort_key(key: Column) -> Column:
    """Wrap `key` in a struct so that null compares as the smallest value instead of as unknown."""
    return struct(key.alias("value"))
