"""Day-ahead pressure forecasts for each point, based only on daily seasonality.

The forecast for a quarter-hour is a weighted mean of the gauge's historical readings around that
time of day. Recent days and days of the same type (working day or weekend) get higher weights.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from mainsight.domain import DAY, MAX_PRESSURE, MIN_PRESSURE, QUARTER_HOUR, SIGNAL_KEYS
from mainsight.functions.clock import timestamp_ntz_literal
from mainsight.functions.columns import exprs
from mainsight.functions.numeric import is_finite, quantize
from mainsight.operators.joins import Lookup
from mainsight.sources.workspace import checkpoint

SLOTS_PER_DAY = DAY // QUARTER_HOUR

# Weight multipliers for readings from the other day type, from adjacent quarter-hours, and
# outside the plausible range.
_OTHER_DAY_TYPE_WEIGHT = 0.05
_NEIGHBOUR_WEIGHT = 0.5
_IMPLAUSIBLE_READING_WEIGHT = 1e-6

# Weight of the gauge's overall mean, which acts as a fallback for time slots with no readings.
_LEVEL = 1e-3


def forecast_day(series: DataFrame, points: DataFrame, day: date) -> DataFrame:
    """Forecast each quarter-hour of `day` for points with at least a day's worth of earlier readings.

    `measured` and `naive_forecast` (the reading 24 hours earlier) are included for evaluation.
    """
    gauges = Lookup(
        points.selectExpr("point_id", "network_id", "point_gauge AS signal_name")
    )
    slots = checkpoint(
        _aggregate_time_slots(gauges.select_from(series, SIGNAL_KEYS), day)
    )
    gauge_means = (
        slots.groupBy(*SIGNAL_KEYS)
        .agg(
            *exprs(
                "sum(n_known) AS n_known",
                "try_divide(sum(total), sum(weight)) AS level",
            )
        )
        .where(f"n_known >= {SLOTS_PER_DAY}")
    )
    priors = gauge_means.selectExpr(
        *SIGNAL_KEYS,
        f"explode(sequence(0, {SLOTS_PER_DAY - 1})) AS slot",
        f"level * {_LEVEL} AS total",
        f"{_LEVEL}D AS weight",
        "true AS wanted",
    )
    neighbours = slots.selectExpr(
        *SIGNAL_KEYS,
        f"explode(array(pmod(slot - 1, {SLOTS_PER_DAY}), pmod(slot + 1, {SLOTS_PER_DAY}))) AS slot",
        f"total * {_NEIGHBOUR_WEIGHT} AS total",
        f"weight * {_NEIGHBOUR_WEIGHT} AS weight",
    )
    forecasts = (
        slots.unionByName(neighbours, allowMissingColumns=True)
        .unionByName(priors, allowMissingColumns=True)
        .groupBy(*SIGNAL_KEYS, "slot")
        .agg(
            quantize(expr("try_divide(sum(total), sum(weight))")).alias("forecast"),
            *exprs(
                "max(measured) AS measured",
                "max(naive_forecast) AS naive_forecast",
                "bool_or(wanted) AS wanted",
            ),
        )
        .where("wanted")
    )
    timestamped = forecasts.withColumn(
        "ts", timestamp_ntz_literal(day) + col("slot") * lit(QUARTER_HOUR)
    )
    return gauges.attach_to(timestamped, SIGNAL_KEYS).select(
        "point_id", "ts", "forecast", "measured", "naive_forecast"
    )


def _aggregate_time_slots(series: DataFrame, day: date) -> DataFrame:
    """Aggregate weighted history, `measured` and `naive_forecast` per signal and time slot."""
    weight_sql = f"""if(age > 0, 1 / (age + 2), 0)
        * if((weekday(ts) >= 5) = {day.weekday() >= 5}, 1, {_OTHER_DAY_TYPE_WEIGHT})
        * if(reading BETWEEN {MIN_PRESSURE} AND {MAX_PRESSURE}, 1, {_IMPLAUSIBLE_READING_WEIGHT}) AS weight"""
    return (
        series.where(is_finite() & (col("ts") < timestamp_ntz_literal(day + DAY)))
        .selectExpr(
            "*",
            f"datediff(DATE'{day}', date(ts)) AS age",
            "int(hour(ts) * 4 + minute(ts) div 15) AS slot",
        )
        .selectExpr(
            "*",
            weight_sql,
            "minute(ts) % 15 = 0 AND extract(SECOND FROM ts) = 0 AS on_time",
        )
        .groupBy(*SIGNAL_KEYS, "slot")
        .agg(
            *exprs(
                "count_if(age > 0) AS n_known",
                "sum(reading * weight) AS total",
                "sum(weight) AS weight",
                "max(reading) FILTER (WHERE age = 0 AND on_time) AS measured",
                "max(reading) FILTER (WHERE age = 1 AND on_time) AS naive_forecast",
            )
        )
    )
