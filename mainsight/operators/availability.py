"""Completeness and timeliness metrics for sensor data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr, lag, lead

from mainsight.domain import HOUR, SIGNAL_KEYS, TARGET_READINGS_PER_HOUR
from mainsight.functions.clock import to_calendar_date, floor_time, explode_time_grid
from mainsight.functions.columns import exprs
from mainsight.functions.numeric import finite_or_null
from mainsight.operators.joins import spread
from mainsight.operators.spans import merge_steps
from mainsight.sources.workspace import checkpoint

# Outlier fences are this many interquartile ranges below Q1 and above Q3.
_IQR_MULTIPLIER = 1.5


def hourly_counts(readings: DataFrame) -> DataFrame:
    """Return `n_readings` per signal and clock hour, omitting hours without readings."""
    readings_with_hour = readings.withColumn("hour_start", floor_time("ts", HOUR))
    return readings_with_hour.groupBy(*SIGNAL_KEYS, "hour_start").agg(
        expr("count(*) AS n_readings")
    )


def hourly_availability(readings: DataFrame) -> DataFrame:
    """Return zero-filled hourly counts for each reporting signal over its network's time range."""
    counts = checkpoint(hourly_counts(readings))
    time_ranges = counts.groupBy("network_id").agg(
        *exprs("min(hour_start) AS first_hour", "max(hour_start) AS last_hour")
    )
    signals = spread(
        counts.select(*SIGNAL_KEYS).distinct().join(time_ranges, "network_id")
    )
    grid = explode_time_grid(signals, "hour_start", "first_hour", "last_hour", HOUR)
    return grid.join(counts, [*SIGNAL_KEYS, "hour_start"], "left").selectExpr(
        *SIGNAL_KEYS,
        "hour_start",
        "hour_start + INTERVAL 1 HOUR AS hour_end",
        "nvl(n_readings, 0) AS n_readings",
        "nvl2(n_readings, 1, 0) AS available",
    )


def density_profile(
    availability: DataFrame,
    config: DataFrame,
    target_per_hour: int = TARGET_READINGS_PER_HOUR,
) -> DataFrame:
    """Compute box-plot statistics of each signal's readings per hour.

    A configured signal without readings counts as 0 in every hour of its network. Exact quartiles
    are computed from a histogram of the counts, to avoid shuffling all of a signal's hours to one task.
    """
    histogram = availability.groupBy(*SIGNAL_KEYS, "n_readings").agg(
        expr("count(*) AS hours")
    )
    quartiles = expr("percentile(n_readings, array(0.25, 0.5, 0.75), hours)")
    is_inlier = f"n_readings BETWEEN q1 - {_IQR_MULTIPLIER} * (q3 - q1) AND q3 + {_IQR_MULTIPLIER} * (q3 - q1)"
    boxplot_stats = checkpoint(
        histogram.withColumn("q", quartiles.over(Window.partitionBy(*SIGNAL_KEYS)))
        .selectExpr("*", "q[0] AS q1", "q[1] AS q2", "q[2] AS q3")
        .groupBy(*SIGNAL_KEYS)
        .agg(
            *exprs(
                "sum(hours) AS n_hours",
                "max(q1) AS q1",
                "max(q2) AS q2",
                "max(q3) AS q3",
                f"min(n_readings) FILTER (WHERE {is_inlier}) AS whisker_low",
                f"max(n_readings) FILTER (WHERE {is_inlier}) AS whisker_high",
                f"sum(if({is_inlier}, 0, hours)) AS n_outliers",
                f"sum(if(n_readings >= {target_per_hour}, hours, 0)) AS n_on_target",
            )
        )
    )
    missing_signals = (
        config.where("signal_name IS NOT NULL")
        .select(*SIGNAL_KEYS)
        .subtract(boxplot_stats.select(*SIGNAL_KEYS))
        .join(boxplot_stats.select("network_id", "n_hours").distinct(), "network_id")
    )
    return boxplot_stats.unionByName(missing_signals, allowMissingColumns=True).fillna(
        0
    )


def find_outage_periods(availability: DataFrame) -> DataFrame:
    """Find each signal's runs of empty hours, and count the network-wide outage hours in each."""
    network_hour_keys = ["network_id", "hour_start"]
    network_window = Window.partitionBy("network_id").orderBy("hour_start")
    network_hours = (
        availability.groupBy(*network_hour_keys)
        .agg(expr("1L - max(available) AS n_network_hours"))
        .withColumns(
            {
                "at_start": lag("hour_start").over(network_window).isNull(),
                "at_end": lead("hour_start").over(network_window).isNull(),
            }
        )
    )
    empty_hours = (
        availability.where("available = 0")
        .join(network_hours, network_hour_keys)
        .selectExpr("*", "hour_start AS ts", "1L AS n_hours")
    )
    aggregations = {
        "n_hours": F.sum,
        "n_network_hours": F.sum,
        "at_start": F.max,
        "at_end": F.max,
    }
    placement = (
        "CASE WHEN at_start THEN 'leading' WHEN at_end THEN 'trailing' ELSE 'inner' END"
    )
    outages = merge_steps(empty_hours, SIGNAL_KEYS, aggregations, HOUR)
    return outages.withColumn("placement", expr(placement)).drop("at_start", "at_end")


def compute_delivery_profile(facts: DataFrame) -> DataFrame:
    """Summarise duplicate, conflicting, invalid and late-arriving facts per channel and day."""
    timestamp_stats = (
        facts.where("ts IS NOT NULL")
        .withColumns(
            {
                "reading": finite_or_null(),
                "delay": datediff(to_calendar_date("date_key"), to_calendar_date("ts")),
            }
        )
        .groupBy("signal_id", "ts")
        .agg(
            *exprs(
                "count(*) AS n_facts",
                "count(reading) AS n_valid",
                "min(reading) < max(reading) AS conflicting",
                "count_if(delay > 0) AS n_late",
                "max(delay) AS delay",
            )
        )
    )
    return timestamp_stats.groupBy(
        "signal_id", to_calendar_date("ts").alias("cal_day")
    ).agg(
        *exprs(
            "sum(n_facts) AS n_facts",
            "count(*) AS n_times",
            "sum(n_facts - n_valid) AS n_invalid",
            "count_if(conflicting) AS n_conflicts",
            "sum(n_late) AS n_late",
            "max(delay) AS max_delay_days",
        )
    )
