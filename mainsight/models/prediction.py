"""Predicting each point's pressure from its best fits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from mainsight.domain import (
    SIGNAL_TIME_KEYS,
    FIT_KEYS,
    MIN_PRESSURE,
    ZERO_TOLERANCE,
    PRESSURE_MARGIN,
    SIGNAL_KEYS,
)
from mainsight.functions.columns import exprs
from mainsight.functions.numeric import dot, quantize
from mainsight.models.sites import get_point_readings, get_station_readings
from mainsight.operators.completeness import get_network_timestamps
from mainsight.operators.joins import Lookup
from mainsight.operators.quality import QualityCode, quality_codes
from mainsight.operators.topology import IDLE, RUNNING

FLOW_PERCENTS = (100, 125, 150, 200)

# A prediction this many kPa off its measurement rests on a bad reading, whatever the codes say.
GROSS_ERROR_THRESHOLD = 50

# Headrooms closer than this, in percent of today's flows, count as equal.
_PERCENT_TOLERANCE = 1e-6


def build_model_lookup(winners: DataFrame) -> Lookup:
    """One row per point with its `main` and `idle` model, one of which may be null."""
    model = "struct(regime, station_id, intercept, coefficients)"
    return Lookup(
        winners.groupBy("point_id").agg(
            *exprs(
                f"first({model}) FILTER (WHERE regime != '{IDLE}') AS main",
                f"first({model}) FILTER (WHERE regime = '{IDLE}') AS idle",
            )
        )
    )


def predict(
    readings: DataFrame, models: Lookup, flow_tolerance: float = 0.0
) -> DataFrame:
    """The `measured` and `predicted` pressure of each point, whenever its gauge has a reading.

    The idle model applies while the point's flow is below `min_flow`, if there is one. `predicted`
    is null without the model or an input; `friction` is the part of the drop that flows cause.
    """
    gauged = get_point_readings(readings).where("point_pressure IS NOT NULL")
    return _score(gauged, readings, models, flow_tolerance).selectExpr(
        "point_id",
        "ts",
        "regime",
        "station_id",
        "point_pressure AS measured",
        "predicted",
        "flows",
        "friction",
        "point_flow AS flow",
        "area_id",
        "consumption",
    )


def _score(
    points: DataFrame, readings: DataFrame, models: Lookup, flow_tolerance: float
) -> DataFrame:
    """Choose each row's model, fetch the readings of that model's station, and apply it."""
    idle = f"idle IS NOT NULL AND min_flow - point_flow > {flow_tolerance}"
    flows = expr(f"if(regime = '{RUNNING}', array_append(flows, point_flow), flows)")
    stations = get_station_readings(readings).drop("area_id")
    return (
        models.attach_to(points, ["point_id"], "left")
        .withColumn("model", expr(f"if({idle}, idle, main)"))
        .select(*points.columns, "model.*")
        .join(stations.hint("merge"), ["station_id", "ts"], "left")
        .withColumn("flows", flows)
        .withColumn(
            "friction", dot("transform(flows, flow -> flow * flow)", "coefficients")
        )
        .withColumn(
            "predicted", quantize(expr("station_pressure - (intercept + friction)"))
        )
    )


def simulate_demand_scenarios(
    predictions: DataFrame, percents: Sequence[int] = FLOW_PERCENTS
) -> DataFrame:
    """Each point's pressure if all flows were scaled, keeping its models and station pressures."""
    return (
        predictions.where("predicted IS NOT NULL")
        .withColumn("flow_percent", explode(lit(list(percents))))
        .selectExpr(
            "*", "predicted - (pow(flow_percent / 100, 2) - 1) * friction AS pressure"
        )
        .groupBy("point_id", "flow_percent")
        .agg(
            *exprs(
                "count(*) AS n_rows",
                "avg(pressure) AS mean_pressure",
                "min(pressure) AS min_pressure",
                f"count_if({MIN_PRESSURE} - pressure > {PRESSURE_MARGIN}) AS n_below_minimum",
            )
        )
    )


def compute_pressure_headroom(
    predictions: DataFrame,
    flagged: DataFrame,
    minimum: float = MIN_PRESSURE,
    gross_error: float = GROSS_ERROR_THRESHOLD,
) -> DataFrame:
    """Per point, the percentage of today's flows at which it would first fall to `minimum`.

    That is 0 if the pressure is too low even without flow, and null if flow never lowers it.
    `tightest_ts` is the time that sets the limit, and `limits_area` marks an area's weakest point.
    Of the `n_times` with a prediction, `n_left_out` cannot set it: those at which a sensor of the
    fit is `flagged`, or the prediction misses the measurement by over `gross_error` kPa.
    """
    percent = f"""CASE WHEN left_out THEN NULL
                       WHEN reserve <= 0 THEN 0
                       WHEN friction > {ZERO_TOLERANCE} THEN 100 * sqrt(reserve / friction) END"""
    weakest = F.min("max_flow_percent").over(Window.partitionBy("area_id"))
    return (
        predictions.where("predicted IS NOT NULL")
        .join(flagged, [*FIT_KEYS, "ts"], "left")
        .selectExpr(
            "*",
            f"predicted + friction - {minimum} AS reserve",
            f"flagged IS NOT NULL OR abs(predicted - measured) > {gross_error} AS left_out",
        )
        .selectExpr("*", f"{percent} AS percent")
        .groupBy("point_id", "area_id")
        .agg(
            *exprs(
                "count(*) AS n_times",
                "count_if(left_out) AS n_left_out",
                "min(struct(percent, ts)) FILTER (WHERE percent IS NOT NULL) AS least",
            )
        )
        .selectExpr(
            "* EXCEPT (least)",
            "least.percent AS max_flow_percent",
            "least.ts AS tightest_ts",
        )
        .withColumn(
            "limits_area", col("max_flow_percent") - weakest <= _PERCENT_TOLERANCE
        )
        .fillna({"limits_area": False})
    )


def impute_pressure(
    series: DataFrame, config: DataFrame, all_readings: DataFrame, winners: DataFrame
) -> DataFrame:
    """An `estimate` of each point's pressure wherever its own gauge's `code` is not good.

    `all_readings` must include the incomplete times, since a missing gauge makes a time incomplete.
    """
    gauges = Lookup(
        winners.selectExpr(
            "point_id", "network_id", "point_gauge AS signal_name"
        ).distinct()
    )
    codes = quality_codes(gauges.select_from(series, SIGNAL_KEYS), config)
    distrusted = (
        gauges.fan_out(get_network_timestamps(series), "network_id")
        .join(codes.hint("merge"), SIGNAL_TIME_KEYS, "left")
        .selectExpr("point_id", "ts", f"nvl(code, {QualityCode.MISSING}) AS code")
        .where(f"code != {QualityCode.GOOD}")
        .join(get_point_readings(all_readings), ["point_id", "ts"], "left")
    )
    scored = _score(
        distrusted, all_readings, build_model_lookup(winners), flow_tolerance=0.0
    )
    return scored.selectExpr("point_id", "ts", "code", "predicted AS estimate")
