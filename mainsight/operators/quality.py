"""Data quality codes and reports for 15-minute time series."""

from enum import IntEnum

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from mainsight.domain import (
    SIGNAL_TIME_KEYS,
    DAY,
    MAX_PRESSURE,
    MIN_PRESSURE,
    QUARTER_HOUR,
    SIGNAL_KEYS,
    NETWORK_TIME_KEYS,
)
from mainsight.functions.clock import (
    MICROSECOND,
    to_calendar_date,
    floor_time,
    to_micros,
    explode_time_grid,
)
from mainsight.functions.columns import exprs
from mainsight.functions.numeric import finite_or_null
from mainsight.operators.catalog import get_signals_by_kind
from mainsight.operators.completeness import get_network_timestamps, get_present_signals
from mainsight.operators.joins import Lookup
from mainsight.operators.packs import Packs
from mainsight.operators.spans import merge_steps
from mainsight.sources.workspace import checkpoint


class QualityCode(IntEnum):
    """Validation result for a reading. Code 5 is reserved for network-wide errors."""

    GOOD = 1
    ABOVE_MAX = 2
    BELOW_MIN = 3
    CONSTANT = 4
    UNTRUSTED = 6
    MISSING = 7


def quality_codes(
    series: DataFrame,
    config: DataFrame,
    min_pressure: float = MIN_PRESSURE,
    max_pressure: float = MAX_PRESSURE,
    tolerance: float = 0.0,
) -> DataFrame:
    """Assign each reading the first matching `code`: missing, constant, out of range, or good.

    A reading is constant if it equals the reading exactly 15 minutes earlier. Range checks apply
    only to pressures. Invalid readings are returned as null. Values within `tolerance` are treated
    as equal, which is needed for series that are computed rather than read from storage.
    """
    pressure_signals = Lookup(
        get_signals_by_kind(config, "Pressure").selectExpr("*", "true AS is_pressure")
    )
    code_expr = f"""
        CASE WHEN reading IS NULL THEN {QualityCode.MISSING}
             WHEN abs(reading - step_earlier) <= {tolerance} THEN {QualityCode.CONSTANT}
             WHEN is_pressure AND {min_pressure} - reading > {tolerance} THEN {QualityCode.BELOW_MIN}
             WHEN is_pressure AND reading - {max_pressure} > {tolerance} THEN {QualityCode.ABOVE_MAX}
             ELSE {QualityCode.GOOD} END AS code"""
    readings = _assign_overlapping_day_blocks(
        series.select(*SIGNAL_TIME_KEYS, finite_or_null().alias("reading"))
    )
    step_micros = QUARTER_HOUR // MICROSECOND
    lag_window = (
        Window.partitionBy(*SIGNAL_KEYS, "block")
        .orderBy("micros")
        .rangeBetween(-step_micros, -step_micros)
    )
    block_keys = [*SIGNAL_KEYS, "block"]
    # If the join requires a shuffle, the window reuses its partitioning.
    return (
        Packs.of(
            readings.select(*SIGNAL_TIME_KEYS, "reading", "block"), block_keys, DAY
        )
        .spread(*(block_keys if pressure_signals.is_small else SIGNAL_KEYS))
        .attach(pressure_signals, SIGNAL_KEYS, "left", salt_by="block")
        .unpack()
        .withColumn("micros", to_micros("ts"))
        .withColumn("step_earlier", F.max("reading").over(lag_window))
        .where("ts >= block")
        .selectExpr(*SIGNAL_TIME_KEYS, "reading", code_expr)
    )


def _assign_overlapping_day_blocks(readings: DataFrame) -> DataFrame:
    """Add a daily `block`, duplicating each day's last 15 minutes into the next day's block."""
    return (
        readings.withColumns(
            {"day": floor_time("ts", DAY), "due": col("ts") + lit(QUARTER_HOUR)}
        )
        .withColumn("due_day", floor_time("due", DAY))
        .selectExpr(
            "*", "explode(if(due_day = day, array(day), array(day, due_day))) AS block"
        )
    )


def find_untrusted_timestamps(
    series: DataFrame,
    config: DataFrame,
    rules: DataFrame,
    timestamps: DataFrame | None = None,
) -> DataFrame:
    """Return the `timestamps` (default: those in `series`) in an active rule's period, inclusive.

    A rule is active if a signal of its kind has data in `series`. Rules are exploded by day over the
    data's date range, so each timestamp is compared only with the rules for its own day.
    """
    timestamps = (
        checkpoint(get_network_timestamps(series))
        if timestamps is None
        else timestamps.select(*NETWORK_TIME_KEYS)
    )
    timestamps = timestamps.withColumn("cal_day", to_calendar_date("ts"))
    time_bounds = timestamps.groupBy("network_id").agg(
        *exprs("min(ts) AS first_ts", "max(ts) AS last_ts")
    )
    active_config = config.join(get_present_signals(series), SIGNAL_KEYS, "left_semi")
    days_expr = (
        "sequence(date(greatest(start_ts, first_ts)), date(least(end_ts, last_ts)))"
    )
    daily_rules = (
        rules.join(active_config, ["network_id", "kind"], "left_semi")
        .join(time_bounds, "network_id")
        .where("start_ts <= end_ts AND start_ts <= last_ts AND end_ts >= first_ts")
        .selectExpr(
            "network_id AS network",
            f"explode({days_expr}) AS day",
            "start_ts",
            "end_ts",
        )
    )
    join_condition = expr(
        "network_id = network AND cal_day = day AND ts BETWEEN start_ts AND end_ts"
    )
    return timestamps.join(daily_rules, join_condition, "left_semi").select(
        *NETWORK_TIME_KEYS
    )


def apply_rules(codes: DataFrame, untrusted_timestamps: DataFrame) -> DataFrame:
    """Set `code` to 6 at a network's `untrusted_timestamps`; keep the original as `base_code`."""
    untrusted_lookup = Lookup(untrusted_timestamps.selectExpr("*", "true AS covered"))
    return untrusted_lookup.attach_to(codes, NETWORK_TIME_KEYS, "left").selectExpr(
        *SIGNAL_TIME_KEYS,
        "code AS base_code",
        f"if(covered, {QualityCode.UNTRUSTED}, code) AS code",
    )


def build_scorecard(codes: DataFrame) -> DataFrame:
    """Count quality codes per signal and day; `fault_rank` 1 has the most faults in its network."""
    code_by_column = {
        "n_good": QualityCode.GOOD,
        "n_above": QualityCode.ABOVE_MAX,
        "n_below": QualityCode.BELOW_MIN,
        "n_constant": QualityCode.CONSTANT,
        "n_missing": QualityCode.MISSING,
    }
    daily_counts = checkpoint(
        codes.groupBy(*SIGNAL_KEYS, to_calendar_date("ts").alias("cal_day")).agg(
            *exprs(
                "count(*) AS n_cells",
                f"count_if(code != {QualityCode.GOOD}) AS n_faults",
            ),
            *(
                expr(f"count_if(code = {code}) AS {name}")
                for name, code in code_by_column.items()
            ),
        )
    )
    # Rank only the distinct fault counts, which have low cardinality regardless of network size.
    rank_keys = ["network_id", "cal_day", "n_faults"]
    rank_window = Window.partitionBy("network_id", "cal_day").orderBy(desc("n_faults"))
    rank = F.sum("count").over(rank_window) - col("count") + 1
    ranks = (
        daily_counts.groupBy(*rank_keys)
        .count()
        .select(*rank_keys, rank.cast("int").alias("fault_rank"))
    )
    return daily_counts.join(ranks, rank_keys).selectExpr(
        *SIGNAL_KEYS,
        "cal_day",
        "n_cells",
        *code_by_column,
        "n_good / n_cells AS good_share",
        "fault_rank",
    )


def find_fault_episodes(codes: DataFrame) -> DataFrame:
    """Return consecutive runs of the same fault code per signal, for use as a maintenance list."""
    faults = codes.where(f"code != {QualityCode.GOOD}").selectExpr(
        *SIGNAL_TIME_KEYS,
        "code",
        "1L AS n_cells",
        "reading AS min_reading",
        "reading AS max_reading",
    )
    aggregations = {"n_cells": F.sum, "min_reading": F.min, "max_reading": F.max}
    episodes = merge_steps(faults, [*SIGNAL_KEYS, "code"], aggregations, QUARTER_HOUR)
    return episodes.select(*SIGNAL_KEYS, "start_ts", "end_ts", "code", *aggregations)


def find_network_fault_periods(
    series: DataFrame, config: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return periods in which most of a network's present signals were faulty simultaneously.

    Every 15-minute interval from the network's first timestamp to its last is evaluated, and one
    with no rows counts as fully faulty. These periods suggest telemetry rather than sensor failures
    and belong in the untrusted-periods sheet. `n_listed` counts intervals that `rules` already cover.
    """
    good_counts = checkpoint(
        quality_codes(series, config)
        .groupBy(*NETWORK_TIME_KEYS)
        .agg(expr(f"count_if(code = {QualityCode.GOOD}) AS n_good"))
    )
    time_bounds = good_counts.groupBy("network_id").agg(
        *exprs("min(ts) AS first_ts", "max(ts) AS last_ts")
    )
    signal_counts = (
        get_present_signals(series)
        .groupBy("network_id")
        .agg(expr("count(*) AS n_present"))
    )
    faults = checkpoint(
        explode_time_grid(
            time_bounds.join(signal_counts, "network_id"),
            "ts",
            "first_ts",
            "last_ts",
            QUARTER_HOUR,
        )
        .join(good_counts, NETWORK_TIME_KEYS, "left")
        .fillna(0, ["n_good"])
        .where("2 * n_good < n_present")
        .selectExpr(
            *NETWORK_TIME_KEYS,
            "1L AS n_times",
            "1 - n_good / n_present AS max_faulty_share",
        )
    )
    covered_faults = find_untrusted_timestamps(
        series, config, rules, faults
    ).selectExpr("*", "1L AS n_listed")
    aggregations = {"n_times": F.sum, "n_listed": F.sum, "max_faulty_share": F.max}
    periods = merge_steps(
        faults.join(covered_faults, NETWORK_TIME_KEYS, "left"),
        ["network_id"],
        aggregations,
        QUARTER_HOUR,
    )
    return periods.fillna(0, ["n_listed"])
