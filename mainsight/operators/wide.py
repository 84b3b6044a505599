"""Convert between long-format series and wide tables with one column per signal.

The library uses long format internally. Spreadsheets and pandas tools produce and expect wide
tables, so these are converted on import and export.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from mainsight.domain import SIGNAL_TIME_KEYS, NETWORK_TIME_KEYS
from mainsight.functions.numeric import finite_or_null
from mainsight.operators.joins import Lookup
from mainsight.sources.workspace import checkpoint


def pivot_signals(series: DataFrame, signal_names: Sequence[str]) -> DataFrame:
    """Pivot the given signals into columns, with one row per network and timestamp."""
    selected = series.where(col("signal_name").isin(*signal_names))
    return (
        selected.groupBy(*NETWORK_TIME_KEYS)
        .pivot("signal_name", list(signal_names))
        .max("reading")
    )


def unpivot_signals(wide_df: DataFrame) -> DataFrame:
    """Unpivot a table of `network_id`, `ts` and one column per signal, keeping gaps as nulls."""
    long_df = wide_df.unpivot(NETWORK_TIME_KEYS, None, "signal_name", "reading")
    return long_df.select(
        *SIGNAL_TIME_KEYS, finite_or_null("double(reading)").alias("reading")
    )


def union_extracts(extracts: Sequence[DataFrame]) -> DataFrame:
    """Union the extracts by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), extracts)


def check_wide_rows(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Validate rows of `readings` against their extract's `column_names`, across all networks.

    Adds `network_id` and `reason`, which names the first failed check or is null for a valid row.
    """
    reason_expr = """
        CASE WHEN network_id IS NULL THEN 'unknown_extract' WHEN ts IS NULL THEN 'no_time'
             WHEN n_columns IS NULL THEN 'no_header' WHEN readings IS NULL THEN 'no_readings'
             WHEN size(readings) != n_columns THEN 'wrong_length' END AS reason"""
    column_counts = headers.selectExpr(
        "extract_id", "network_id", "array_size(column_names) AS n_columns"
    )
    joined = Lookup(column_counts).attach_to(rows, ["extract_id"], "left")
    return joined.selectExpr(*rows.columns, "network_id", reason_expr)


def unpivot_wide_rows(valid_rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Unpivot all networks' validated rows at once, like `union_extracts` then `unpivot_signals`.

    Each input row, including duplicates, yields a row for every signal in its network's non-empty
    extracts. The reading is null if the row's own extract lacks that column. If a column name is
    duplicated, the first occurrence is used.
    """
    used_headers = checkpoint(
        headers.join(valid_rows.select("extract_id").distinct(), "extract_id")
    )
    column_names = used_headers.selectExpr(
        "network_id", "explode(column_names) AS name"
    )
    network_signals = column_names.groupBy("network_id").agg(
        expr("collect_set(name) AS signals")
    )
    position_expr = "nullif(int(array_position(column_names, name)), 0)"
    layouts = used_headers.join(network_signals, "network_id").selectExpr(
        "extract_id",
        f"transform(signals, name -> (name AS signal_name, {position_expr} AS place)) AS layout",
    )
    return (
        Lookup(layouts)
        .attach_to(valid_rows, ["extract_id"])
        .selectExpr(*NETWORK_TIME_KEYS, "readings", "inline(layout)")
        .select(
            *SIGNAL_TIME_KEYS,
            finite_or_null("element_at(readings, place)").alias("reading"),
        )
    )
