"""Detect peaks, short excursions and instantaneous drops that 15-minute averaging smooths out."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, percentile_approx

from mainsight.domain import (
    SIGNAL_TIME_KEYS,
    HOUR,
    MAX_PRESSURE,
    MIN_PRESSURE,
    ZERO_TOLERANCE,
    QUARTER_HOUR,
    SIGNAL_KEYS,
)
from mainsight.functions.clock import to_calendar_date, floor_time
from mainsight.functions.columns import exprs
from mainsight.functions.numeric import is_finite, snap_to_zero
from mainsight.operators.catalog import get_signals_by_kind
from mainsight.operators.joins import Lookup
from mainsight.operators.ordering import as_of_join, with_lag_lead
from mainsight.operators.spans import merge_runs
from mainsight.operators.topology import Topology

RANGE_PERCENTILES = (1, 5, 50, 95, 99)

# A surge is a change of more than SURGE_SIZE kPa between readings at most SURGE_TIME apart.
SURGE_SIZE = 50
SURGE_TIME = timedelta(minutes=1)

# The percentile sketch has a relative rank error of at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 2000


def _filter_pressure_readings(readings: DataFrame, config: DataFrame) -> DataFrame:
    gauges = Lookup(get_signals_by_kind(config, "Pressure"))
    return gauges.select_from(
        readings.select(*SIGNAL_TIME_KEYS, "reading"), SIGNAL_KEYS
    )


def find_pressure_excursions(
    readings: DataFrame,
    config: DataFrame,
    low: float = MIN_PRESSURE,
    high: float = MAX_PRESSURE,
) -> DataFrame:
    """Find runs of consecutive pressure readings outside the allowed range on the same `side`.

    `next_ts` is the timestamp of the signal's first reading after the run, if there is one.
    """
    spans = (
        with_lag_lead(
            _filter_pressure_readings(readings, config),
            SIGNAL_KEYS,
            "ts",
            HOUR,
            next_ts=1,
        )
        .where(f"reading < {low} OR reading > {high}")
        .selectExpr(
            *SIGNAL_KEYS,
            f"if(reading < {low}, 'low', 'high') AS side",
            "ts AS start_ts",
            "coalesce(next_ts, ts) AS end_ts",
            "ts AS last_ts",
            "1L AS n_readings",
            "reading AS lowest",
            "reading AS highest",
        )
    )
    aggregations = {
        "last_ts": F.max,
        "n_readings": F.sum,
        "lowest": F.min,
        "highest": F.max,
    }
    return merge_runs(spans, [*SIGNAL_KEYS, "side"], aggregations, HOUR).selectExpr(
        *SIGNAL_KEYS,
        "start_ts",
        "last_ts AS end_ts",
        "side",
        "n_readings",
        "if(side = 'low', lowest, highest) AS extreme_reading",
        "nullif(end_ts, last_ts) AS next_ts",
    )


def pressure_surges(
    readings: DataFrame,
    config: DataFrame,
    threshold: float = SURGE_SIZE,
    max_gap: timedelta = SURGE_TIME,
) -> DataFrame:
    """Return the count and maximum of sudden rises and falls, which fatigue pipes, per gauge and day.

    Every gauge has a row for each day with readings. Only the `n_steps` between readings at most
    `max_gap` apart are evaluated; `n_slow_steps` counts the others. If no step is evaluated,
    `max_rise` and `max_fall` are null.
    """
    pressures = _filter_pressure_readings(readings, config).selectExpr(
        *SIGNAL_TIME_KEYS, "struct(ts, reading) AS here"
    )
    return (
        with_lag_lead(pressures, SIGNAL_KEYS, "here", HOUR, earlier=-1)
        .withColumn("sudden", expr("ts - earlier.ts") <= lit(max_gap))
        .selectExpr("*", "if(sudden, here.reading - earlier.reading, NULL) AS step")
        .groupBy(*SIGNAL_KEYS, to_calendar_date("ts").alias("cal_day"))
        .agg(
            *exprs(
                "count(step) AS n_steps",
                "count_if(NOT sudden) AS n_slow_steps",
                f"count_if(step - {threshold} > {ZERO_TOLERANCE}) AS n_rises",
                f"count_if(-step - {threshold} > {ZERO_TOLERANCE}) AS n_falls",
                "max(if(step <= 0, 0, step)) AS max_rise",
                "max(if(step >= 0, 0, -step)) AS max_fall",
            )
        )
    )


def compute_bucket_envelope(readings: DataFrame) -> DataFrame:
    """Return the first, last, minimum and maximum reading per 15-minute bucket, for charts."""
    bucket_window = Window.partitionBy(*SIGNAL_KEYS, "bucket")
    return (
        readings.withColumn("bucket", floor_time("ts", QUARTER_HOUR))
        .withColumns(
            {
                "low": F.min("reading").over(bucket_window),
                "high": F.max("reading").over(bucket_window),
            }
        )
        .groupBy(*SIGNAL_KEYS, "bucket")
        .agg(
            *exprs(
                "count(*) AS n_readings",
                "min_by(reading, ts) AS first_reading",
                "max_by(reading, ts) AS last_reading",
                "min(reading) AS min_reading",
                f"min(ts) FILTER (WHERE reading - low <= {ZERO_TOLERANCE}) AS min_ts",
                "max(reading) AS max_reading",
                f"min(ts) FILTER (WHERE high - reading <= {ZERO_TOLERANCE}) AS max_ts",
            )
        )
        .withColumnRenamed("bucket", "ts")
    )


def compute_pressure_drops(readings: DataFrame, topology: Topology) -> DataFrame:
    """Compute the pressure drop from the latest station reading to each point reading, per route."""
    point_gauges = topology.routes().selectExpr(
        "network_id", "point_gauge AS signal_name", "station_id", "point_id"
    )
    station_gauges = topology.supplying_stations().selectExpr(
        "network_id", "station_gauge AS signal_name", "station_id"
    )
    gauges = Lookup(point_gauges.unionByName(station_gauges, allowMissingColumns=True))
    events = gauges.attach_to(readings, SIGNAL_KEYS).selectExpr(
        "station_id",
        "point_id",
        "ts",
        "reading",
        "if(point_id IS NULL, struct(ts, reading), NULL) AS station",
    )
    return as_of_join(events, ["station_id"], "station", HOUR).select(
        "point_id",
        "station_id",
        "ts",
        *exprs("reading AS point_pressure", "station.ts AS station_ts"),
        snap_to_zero(expr("station.reading - reading")).alias("pressure_drop"),
    )


def compute_operating_ranges(facts: DataFrame) -> DataFrame:
    """Compute each channel's exact min and max, and approximate percentiles via a mergeable sketch."""
    probabilities = [percent / 100 for percent in RANGE_PERCENTILES]
    ranges = (
        facts.where(is_finite())
        .groupBy("signal_id")
        .agg(
            *exprs(
                "count(*) AS n_readings",
                "min(reading) AS min_reading",
                "max(reading) AS max_reading",
            ),
            percentile_approx("reading", probabilities, _SKETCH_ACCURACY).alias(
                "percentiles"
            ),
        )
    )
    percentile_columns = {
        f"p{p:02d}": expr(f"percentiles[{i}]") for i, p in enumerate(RANGE_PERCENTILES)
    }
    return ranges.withColumns(percentile_columns).drop("percentiles")
