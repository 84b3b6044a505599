"""Completeness checks: when a network has data for all signals, and which signals are missing."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from mainsight.domain import (
    SIGNAL_TIME_KEYS,
    DAY,
    MODEL_PERIOD,
    SIGNAL_KEYS,
    NETWORK_TIME_KEYS,
)
from mainsight.functions.clock import to_calendar_date, timestamp_ntz_literal
from mainsight.functions.columns import exprs
from mainsight.functions.numeric import is_finite, finite_or_null
from mainsight.operators.catalog import get_signals_by_kind
from mainsight.operators.joins import Lookup
from mainsight.operators.packs import Packs, join_lookup_packed
from mainsight.sources.workspace import checkpoint


def get_network_timestamps(series: DataFrame) -> DataFrame:
    """Return each network's distinct timestamps, including those with only invalid readings."""
    return series.select(*NETWORK_TIME_KEYS).distinct()


def get_present_signals(series: DataFrame) -> DataFrame:
    """Return signals with at least one valid reading."""
    return series.where(is_finite()).select(*SIGNAL_KEYS).distinct()


def get_complete_timestamps(
    series: DataFrame,
    present_signals: Lookup | None = None,
    period: tuple[datetime, datetime] = MODEL_PERIOD,
) -> DataFrame:
    """Return timestamps in `period` (exclusive) where all of a network's present signals are valid.

    Pass `present_signals` when `series` is a subset of the history that determines which signals
    are required.
    """
    start, end = period
    valid_readings = series.where(is_finite())
    if present_signals is None:
        # Grouping sets compute the per-timestamp and per-signal counts in a single pass.
        counts = checkpoint(
            valid_readings.groupingSets(
                [NETWORK_TIME_KEYS, SIGNAL_KEYS], *SIGNAL_TIME_KEYS
            ).count()
        )
        timestamp_counts = counts.where("signal_name IS NULL")
        signals = counts.where("ts IS NULL")
    else:
        matched = join_lookup_packed(
            valid_readings.select(*SIGNAL_TIME_KEYS),
            present_signals,
            SIGNAL_KEYS,
            "left_semi",
        )
        timestamp_counts = matched.groupBy(*NETWORK_TIME_KEYS).count()
        signals = present_signals.rows
    return (
        timestamp_counts.where(
            (col("ts") > timestamp_ntz_literal(start))
            & (col("ts") < timestamp_ntz_literal(end))
        )
        .join(
            signals.groupBy("network_id").agg(expr("count(*) AS n_present")),
            "network_id",
        )
        .where("count >= n_present")
        .select(*NETWORK_TIME_KEYS)
    )


def exclude_timestamps(series: DataFrame, timestamps: Lookup) -> DataFrame:
    """Drop rows whose network and timestamp appear in `timestamps`."""
    if timestamps.is_small:
        return timestamps.attach_to(series, NETWORK_TIME_KEYS, "left_anti").select(
            *SIGNAL_TIME_KEYS, "reading"
        )
    day = to_calendar_date("ts").alias("day")
    excluded_by_day = Lookup(
        timestamps.rows.groupBy("network_id", day).agg(expr("collect_set(ts) AS times"))
    )
    return (
        Packs.of(
            series.select(*SIGNAL_TIME_KEYS, "reading", day), [*SIGNAL_KEYS, "day"], DAY
        )
        .attach(excluded_by_day, ["network_id", "day"], "left", salt_by="signal_name")
        .unpack()
        .where("array_contains(times, ts) IS NOT TRUE")
        .select(*SIGNAL_TIME_KEYS, "reading")
    )


def completeness_blockers(series: DataFrame) -> DataFrame:
    """Count each present signal's missing timestamps, and those missing only it (`n_sole`).

    To avoid a cross join of signals and timestamps, each signal is assigned a unique ID. When
    exactly one signal is missing, XORing all IDs with the reported IDs yields that signal's ID.
    """
    readings = series.select(*SIGNAL_TIME_KEYS, finite_or_null().alias("reading"))
    present_signals = Lookup(
        readings.groupBy(*SIGNAL_KEYS)
        .agg(expr("count(reading) AS n_valid"))
        .where("n_valid > 0")
        .withColumn("signal_no", monotonically_increasing_id())
    )
    expected_per_network = present_signals.rows.groupBy("network_id").agg(
        *exprs("count(*) AS n_present", "bit_xor(signal_no) AS all_numbers")
    )
    blocker_counts = checkpoint(
        present_signals.attach_to(readings, SIGNAL_KEYS, "left")
        .selectExpr(*NETWORK_TIME_KEYS, "nvl2(reading, signal_no, NULL) AS reporter")
        .groupBy(*NETWORK_TIME_KEYS)
        .agg(
            *exprs(
                "count(reporter) AS n_reported", "nvl(bit_xor(reporter), 0) AS numbers"
            )
        )
        .join(expected_per_network, "network_id")
        .selectExpr(
            "*",
            "if(n_reported = n_present - 1, all_numbers ^ numbers, NULL) AS signal_no",
        )
        .groupBy("network_id", "signal_no")
        .agg(
            *exprs(
                "count(*) AS n_times", "count_if(n_reported = n_present) AS n_complete"
            )
        )
    )
    network_totals = blocker_counts.groupBy("network_id").agg(
        *exprs("sum(n_times) AS n_times", "sum(n_complete) AS n_complete")
    )
    return (
        present_signals.rows.join(network_totals, "network_id")
        .join(
            blocker_counts.selectExpr("signal_no", "n_times AS n_sole"),
            "signal_no",
            "left",
        )
        .selectExpr(
            *SIGNAL_KEYS,
            "n_times",
            "n_complete",
            "n_times - n_valid AS n_lacking",
            "nvl(n_sole, 0) AS n_sole",
        )
    )


def flows_without_data(series: DataFrame, config: DataFrame) -> DataFrame:
    """Return configured flow meters that have no valid readings."""
    return get_signals_by_kind(config, "Flow").join(
        get_present_signals(series), SIGNAL_KEYS, "left_anti"
    )


def pad_flows(
    series: DataFrame, config: DataFrame, missing_flows: DataFrame
) -> DataFrame:
    """Return a row per configured flow and network timestamp; flag `missing_flows` as `padded`."""
    flows = get_signals_by_kind(config, "Flow").join(
        missing_flows.selectExpr(*SIGNAL_KEYS, "true AS padded"), SIGNAL_KEYS, "left"
    )
    return (
        Lookup(flows)
        .fan_out(get_network_timestamps(series), "network_id")
        .join(series.where(is_finite()).hint("merge"), SIGNAL_TIME_KEYS, "left")
        .selectExpr(*SIGNAL_TIME_KEYS, "reading", "nvl(padded, false) AS padded")
    )
