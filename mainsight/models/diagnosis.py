"""Classify prediction band breaches by likely cause.

There are no labelled incidents to train on, so classification uses physics-based rules:

- Pipe burst: pressure drops at most of an area's points at once while the area's inflow rises.
- Sensor fault: a bad quality code, a jump not seen at other points, or a gauge that drifts from its
  model over several days.
- Changed operation: any other large or persistent breach, which indicates operating conditions
  not covered by the training data.
- Normal scatter: everything else. By design, 10% of readings fall outside a 5-95% band.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, percentile_approx, unix_date

from mainsight.domain import (
    AREA_TIME_KEYS,
    FIT_KEYS,
    PRESSURE_MARGIN,
    QUARTER_HOUR,
    SIGNAL_KEYS,
)
from mainsight.functions.clock import to_calendar_date
from mainsight.functions.columns import exprs
from mainsight.models.monitoring import with_side
from mainsight.models.study import PressureStudy
from mainsight.operators.demand import PATTERN_SLOT, with_pattern_slot
from mainsight.operators.joins import Lookup
from mainsight.operators.quality import QualityCode, quality_codes
from mainsight.operators.spans import merge_steps
from mainsight.operators.topology import get_required_signals
from mainsight.sources.workspace import checkpoint

# Minimum slope (kPa per day), R-squared and day count for a trend in daily offsets to count as drift.
_MIN_DRIFT_RATE = 0.1
_MIN_DRIFT_R2 = 0.8
_MIN_DRIFT_DAYS = 5

# Cumulative excess, in band widths, at which a breach is no longer considered normal scatter.
_DEVIATION_THRESHOLD = 1.0

# A real pressure deviation of this many band widths would also show at the area's other points.
_JUMP_THRESHOLD = 5.0

# Minimum breach duration, in quarter-hours, that rules out a gauge spike.
_PERSISTENCE_THRESHOLD = 2

# A burst requires the area's inflow to exceed its median by this many typical deviations (IQR / 2).
_SURPLUS_INFLOW_THRESHOLD = 1.0


def detect_gauge_drift(predictions: DataFrame) -> DataFrame:
    """Estimate each point's gauge drift relative to its model and add a `drifting` flag.

    The trend is fitted to daily median offsets to make it robust to bursts and spikes.
    """
    drift_condition = f"n_days >= {_MIN_DRIFT_DAYS} AND abs(drift_per_day) >= {_MIN_DRIFT_RATE} AND r2 >= {_MIN_DRIFT_R2}"
    return (
        predictions.where("predicted IS NOT NULL")
        .groupBy("point_id", unix_date(to_calendar_date("ts")).alias("day"))
        .agg(expr("median(measured - predicted) AS offset"))
        .groupBy("point_id")
        .agg(
            *exprs(
                "count(*) AS n_days",
                "date_from_unix_date(max(day)) AS last_day",
                "avg(offset) + regr_slope(offset, day) * (max(day) - avg(day)) AS last_offset",
                "regr_slope(offset, day) AS drift_per_day",
                "regr_r2(offset, day) AS r2",
            )
        )
        .selectExpr("*", f"({drift_condition}) IS TRUE AS drifting")
    )


def diagnose_breaches(study: PressureStudy) -> DataFrame:
    """Return each breach episode with its likely `cause`, location and supporting evidence.

    `near_point_id` is the point with the largest pressure loss for a burst, and the breaching point
    otherwise. `suspect_signal` identifies the faulty sensor. `severity` is the cumulative excess in
    band widths, `peer_share` is the fraction of the area's other points breaching on the same side,
    and `extra_consumption` is the area's mean inflow above its baseline, in m3/h.
    """
    aggregations = {
        **dict.fromkeys(
            ["n_rows", "severity", "n_peers", "n_peers_out", "n_flagged"], F.sum
        ),
        **dict.fromkeys(["surplus", "typical_surplus"], F.sum),
        **dict.fromkeys(["deepest", "flagged", "drifted", "point_gauge"], F.max),
    }
    indicator_exprs = (
        "2 * n_flagged >= n_rows AS mostly_flagged",
        # If the point has no peers, only the duration can confirm the breach.
        f"if(n_peers > 0, 2 * n_peers_out >= n_peers, n_rows >= {_PERSISTENCE_THRESHOLD}) AS borne_out",
        f"surplus > {_SURPLUS_INFLOW_THRESHOLD} * typical_surplus AS extra_water",
        f"severity >= {_DEVIATION_THRESHOLD} AS notable",
        f"severity >= {_JUMP_THRESHOLD} * n_rows AS leap",
    )
    cause_sql = """
        CASE WHEN mostly_flagged AND flagged.is_own THEN 'sensor_fault'
             WHEN side = 'low' AND notable AND borne_out AND extra_water THEN 'pipe_burst'
             WHEN mostly_flagged OR drifted OR leap AND NOT borne_out THEN 'sensor_fault'
             WHEN notable THEN 'changed_operation'
             ELSE 'normal_scatter' END AS cause"""
    suspect_signal_sql = "if(mostly_flagged, flagged.signal_name, point_gauge)"
    episodes = merge_steps(
        _build_breach_evidence(study), ["point_id", "side"], aggregations, QUARTER_HOUR
    )
    classified = episodes.selectExpr("*", *indicator_exprs).selectExpr("*", cause_sql)
    return classified.selectExpr(
        "point_id",
        "start_ts",
        "end_ts",
        "side",
        "n_rows",
        "cause",
        "if(cause = 'pipe_burst', deepest.point_id, point_id) AS near_point_id",
        f"if(cause = 'sensor_fault', {suspect_signal_sql}, NULL) AS suspect_signal",
        "severity",
        "try_divide(n_peers_out, n_peers) AS peer_share",
        "surplus / n_rows AS extra_consumption",
    )


def _build_breach_evidence(study: PressureStudy) -> DataFrame:
    """Enrich breaching rows with the area state, gauge drift and sensor flags at each timestamp."""
    bands_with_side = checkpoint(with_side(study.bands))
    drifts = (
        detect_gauge_drift(bands_with_side)
        .join(study.topology.points_in_areas(), "point_id")
        .select(
            "point_id",
            "point_gauge",
            "drifting",
            "last_day",
            "last_offset",
            "drift_per_day",
        )
    )
    offset_sql = "last_offset + drift_per_day * datediff(date(ts), last_day)"
    band_width_sql = f"greatest(upper_bound - lower_bound, {PRESSURE_MARGIN})"
    return (
        Lookup(drifts)
        .attach_to(bands_with_side.where("side IS NOT NULL"), ["point_id"])
        .join(_aggregate_area_states(bands_with_side), AREA_TIME_KEYS)
        .join(get_flagged_sensors(study), [*FIT_KEYS, "ts"], "left")
        .selectExpr(
            "*",
            "1L AS n_rows",
            f"excess / {band_width_sql} AS severity",
            "n_points - 1 AS n_peers",
            "if(side = 'low', n_low, n_high) - 1 AS n_peers_out",
            "nvl2(flagged, 1, 0) AS n_flagged",
            f"drifting AND ({offset_sql} < 0) = (side = 'low') AS drifted",
        )
    )


def _aggregate_area_states(bands_with_side: DataFrame) -> DataFrame:
    """Aggregate breach counts and `surplus` inflow for each area and timestamp with a breach.

    `deepest` holds the point with the largest pressure shortfall.
    """
    slot_keys = ["area_id", *PATTERN_SLOT]
    states = with_pattern_slot(
        bands_with_side.groupBy(*AREA_TIME_KEYS).agg(
            *exprs(
                "count(*) AS n_points",
                "count_if(side = 'low') AS n_low",
                "count_if(side = 'high') AS n_high",
                "max(struct(predicted - measured AS shortfall, point_id)) AS deepest",
                "max(consumption) AS intake",
            )
        )
    )
    inflow_quartiles = states.groupBy(*slot_keys).agg(
        percentile_approx("intake", [0.25, 0.5, 0.75]).alias("quartiles")
    )
    return (
        Lookup(inflow_quartiles)
        .attach_to(states.where("n_low + n_high > 0"), slot_keys)
        .selectExpr(
            "* EXCEPT (quartiles)",
            "intake - quartiles[1] AS surplus",
            "(quartiles[2] - quartiles[0]) / 2 AS typical_surplus",
        )
    )


def get_flagged_sensors(study: PressureStudy) -> DataFrame:
    """Return one sensor `flagged` by validation per best fit and timestamp.

    The point's own gauge takes priority. Meters with a constant zero reading are ignored, since
    that is normal for an idle pump.
    """
    sensors = Lookup(
        get_required_signals(study.winners)
        .where("is_input")
        .join(study.topology.points.select("point_id", "pressure_signal"), "point_id")
        .selectExpr(*FIT_KEYS, *SIGNAL_KEYS, "signal_name = pressure_signal AS is_own")
    )
    # Pre-filtering to these sensors is only worthwhile if it needs no extra shuffle.
    readings = (
        sensors.select_from(study.series, SIGNAL_KEYS)
        if sensors.is_small
        else study.series
    )
    faults = checkpoint(
        quality_codes(readings, study.config).where(f"code != {QualityCode.GOOD}")
    )
    return (
        sensors.attach_to(faults, SIGNAL_KEYS)
        .where(f"is_own OR code != {QualityCode.CONSTANT} OR reading != 0")
        .groupBy(*FIT_KEYS, "ts")
        .agg(expr("max(struct(is_own, signal_name)) AS flagged"))
    )
