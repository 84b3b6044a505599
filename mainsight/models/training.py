"""Build the training data for each candidate model.

Friction loss grows with the square of the flow, so each model regresses the station-to-point
pressure drop on squared flows. A row is stale, and excluded from training, if any input is unchanged
since the previous timestamp, because a repeated value probably indicates a stuck sensor.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr

from mainsight.domain import AREA_TIME_KEYS, DAY, FIT_KEYS, ZERO_TOLERANCE, SIGNAL_KEYS
from mainsight.functions.columns import exprs
from mainsight.models.sites import get_point_readings, get_station_readings
from mainsight.operators.blocks import in_blocks
from mainsight.operators.completeness import (
    get_complete_timestamps,
    get_present_signals,
)
from mainsight.operators.ordering import with_lag_lead
from mainsight.operators.topology import (
    IDLE,
    RUNNING,
    UNMETERED,
    Topology,
    get_required_signals,
)

# Each route has two series: all timestamps, and only those at which its point is idle.
SERIES_KEYS = ["point_id", "station_id", "idle_only"]


def observations(readings: DataFrame, flow_tolerance: float = 0.0) -> DataFrame:
    """Return each route's `inputs` per timestamp, for both its full and its idle-only series.

    A point is running above `min_flow`, idle below it, and neither within `flow_tolerance` of it.
    """
    is_idle = f"min_flow - point_flow > {flow_tolerance}"
    points = get_point_readings(readings).where("point_pressure IS NOT NULL")
    sites = points.unionByName(get_station_readings(readings), allowMissingColumns=True)
    # Pair points with stations after the shuffle; the downstream lag reuses this partitioning.
    stations = "collect_list(if(point_id IS NULL, (station_id, station_pressure, flows), NULL))"
    return (
        in_blocks(sites, DAY, key="area_id")
        .withColumn(
            "stations",
            expr(stations).over(Window.partitionBy(*AREA_TIME_KEYS, "block")),
        )
        .where("point_id IS NOT NULL")
        .selectExpr(*points.columns, "inline(stations)")
        .selectExpr(
            "area_id",
            "point_id",
            "station_id",
            f"explode(if({is_idle}, array(false, true), array(false))) AS idle_only",
            "ts",
            "struct(flows, point_flow, station_pressure, point_pressure) AS inputs",
            f"(point_flow - min_flow > {flow_tolerance}) IS TRUE AS running",
        )
    )


def build_candidate_rows(observations_df: DataFrame) -> DataFrame:
    """Build candidate rows per fit and timestamp, with the flags `is_fresh` and `in_regime`.

    The idle regime compares each row with the previous idle row. The other two compare it with the
    previous row of any regime, and the running regime checks the point's flow only afterwards.
    """

    def has_changed(field: str) -> str:
        return f"abs(inputs.{field} - previous.{field}) > {ZERO_TOLERANCE}"

    all_flows_changed = f"forall(zip_with(inputs.flows, previous.flows, (a, b) -> abs(a - b)), d -> d > {ZERO_TOLERANCE})"
    regimes = f"""CASE WHEN idle_only THEN array('{IDLE}')
                       WHEN inputs.point_flow IS NULL THEN array('{UNMETERED}')
                       ELSE array('{UNMETERED}', '{RUNNING}') END"""
    partition_keys = (
        ["area_id", *SERIES_KEYS]
        if "area_id" in observations_df.columns
        else SERIES_KEYS
    )
    return (
        with_lag_lead(observations_df, partition_keys, "inputs", DAY, previous=-1)
        .selectExpr(
            "*",
            f"{has_changed('station_pressure')} AND {has_changed('point_pressure')} AND {all_flows_changed} AS moved",
        )
        .selectExpr("*", f"explode({regimes}) AS regime")
        .selectExpr(
            *FIT_KEYS,
            "ts",
            f"if(regime = '{RUNNING}', array_append(inputs.flows, inputs.point_flow), inputs.flows)"
            " AS flows",
            "inputs.station_pressure - inputs.point_pressure AS pressure_drop",
            f"(moved AND (regime != '{RUNNING}' OR {has_changed('point_flow')})) IS TRUE AS is_fresh",
            f"regime != '{RUNNING}' OR running AS in_regime",
        )
    )


def training_rows(observations_df: DataFrame) -> DataFrame:
    """Return the `squared_flows` features and `pressure_drop` target for fresh, in-regime rows."""
    valid_rows = build_candidate_rows(observations_df).where("is_fresh AND in_regime")
    return valid_rows.selectExpr(
        *FIT_KEYS,
        "ts",
        "transform(flows, flow -> flow * flow) AS squared_flows",
        "pressure_drop",
    )


def compute_row_funnel(
    series: DataFrame, topology: Topology, observations_df: DataFrame
) -> DataFrame:
    """Count complete network timestamps per fit as missing input, stale, other regime or retained."""
    fit_grid = topology.fit_grid()
    count_exprs = exprs(
        "count_if(NOT is_fresh) AS stale", "count_if(is_fresh AND in_regime) AS n_rows"
    )
    candidate_counts = (
        build_candidate_rows(observations_df).groupBy(*FIT_KEYS).agg(*count_exprs)
    )
    complete_counts = (
        get_complete_timestamps(series)
        .groupBy("network_id")
        .agg(expr("count(*) AS n_complete"))
    )
    missing_signals = get_required_signals(fit_grid).join(
        get_present_signals(series), SIGNAL_KEYS, "left_anti"
    )
    return (
        fit_grid.join(complete_counts, "network_id", "left")
        .join(candidate_counts, FIT_KEYS, "left")
        .join(
            missing_signals.selectExpr(*FIT_KEYS, "true AS starved").distinct(),
            FIT_KEYS,
            "left",
        )
        .fillna(0, ["n_complete", "stale", "n_rows"])
        .selectExpr(
            *FIT_KEYS,
            "n_complete",
            "if(starved, n_complete, 0) AS n_no_input",
            "if(starved, 0, stale) AS n_stale",
            "if(starved, 0, n_complete - stale - n_rows) AS n_other_regime",
            "n_rows",
        )
    )


def feature_scaling(training: DataFrame, topology: Topology) -> DataFrame:
    """Compute each feature's mean, population standard deviation and z-score range per fit."""
    is_constant = f"deviation <= {ZERO_TOLERANCE} * feature_mean"
    return (
        training.selectExpr(*FIT_KEYS, "posexplode(squared_flows) AS (slot, value)")
        .groupBy(*FIT_KEYS, "slot")
        .agg(
            *exprs(
                "count(*) AS n_rows",
                "avg(value) AS feature_mean",
                "stddev_pop(value) AS deviation",
                "min(value) AS low",
                "max(value) AS high",
            )
        )
        .transform(topology.describe)
        .selectExpr(
            *FIT_KEYS,
            "slot",
            "features[slot] AS feature",
            "n_rows",
            "feature_mean",
            f"if({is_constant}, 1, deviation) AS feature_scale",
            f"if({is_constant}, 0, (low - feature_mean) / deviation) AS z_min",
            f"if({is_constant}, 0, (high - feature_mean) / deviation) AS z_max",
        )
    )
