"""Impute missing readings from the most strongly correlated signal in the same network."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from mainsight.domain import (
    SIGNAL_TIME_KEYS,
    ZERO_TOLERANCE,
    SIGNAL_KEYS,
    NETWORK_TIME_KEYS,
)
from mainsight.functions.clock import floor_time
from mainsight.functions.columns import exprs
from mainsight.operators.completeness import get_network_timestamps, get_present_signals
from mainsight.operators.joins import Lookup, spread
from mainsight.operators.quality import QualityCode, quality_codes
from mainsight.sources.workspace import checkpoint

# Two signals must share a day's worth of timestamps with good readings before one can be used to
# impute the other.
MIN_SHARED_TIMESTAMPS = 96

# Time range over which one task compares a network's signals, emitting one row per signal pair.
_BLOCK_DURATION = timedelta(days=4)


def impute_gaps(
    series: DataFrame, config: DataFrame, min_shared: int = MIN_SHARED_TIMESTAMPS
) -> DataFrame:
    """Return a reading and its `origin` for each present signal at each of its network's timestamps.

    Valid readings are kept as `measured`, regardless of quality code. The rest are `estimated` by
    least-squares regression on a `donor_signal` with a good reading at that timestamp. The donor
    with the highest absolute `correlation` is used, with ties going to the first by name. Readings
    without a donor stay `missing`. Regressions are fitted on good readings only, so estimates never
    depend on other estimates.
    """
    codes = checkpoint(quality_codes(series, config))
    grid = Lookup(get_present_signals(codes)).fan_out(
        get_network_timestamps(codes), "network_id"
    )
    valid_readings = codes.where("reading IS NOT NULL")
    gaps = checkpoint(
        grid.join(valid_readings.hint("merge"), SIGNAL_TIME_KEYS, "left_anti")
    )
    donor_readings = checkpoint(_group_good_cells_by_timestamp(codes))
    regressions = _fit_donor_regressions(donor_readings, gaps, min_shared)
    candidates = gaps.join(donor_readings.hint("merge"), NETWORK_TIME_KEYS).selectExpr(
        *SIGNAL_TIME_KEYS, "inline(donors)"
    )
    max_abs_correlation = F.max(F.abs("correlation")).over(
        Window.partitionBy(*SIGNAL_TIME_KEYS)
    )
    estimate_expr = (
        "struct(donor_signal, correlation, intercept + slope * donated AS reading)"
    )
    estimates = (
        Lookup(regressions)
        .attach_to(candidates, [*SIGNAL_KEYS, "donor_signal"])
        .withColumn("strongest", max_abs_correlation)
        .where(f"strongest - abs(correlation) <= {ZERO_TOLERANCE}")
        .groupBy(*SIGNAL_TIME_KEYS)
        .agg(expr(f"min({estimate_expr}) AS best"))
    )
    imputed = gaps.join(estimates.hint("merge"), SIGNAL_TIME_KEYS, "left").selectExpr(
        *SIGNAL_TIME_KEYS,
        "best.reading",
        "nvl2(best, 'estimated', 'missing') AS origin",
        "best.donor_signal",
        "best.correlation",
    )
    measured = valid_readings.selectExpr(
        *SIGNAL_TIME_KEYS, "reading", "'measured' AS origin"
    )
    return imputed.unionByName(measured, allowMissingColumns=True)


def _group_good_cells_by_timestamp(codes: DataFrame) -> DataFrame:
    """Collect good readings per network and timestamp, partitioned by network and time block."""
    good_readings = codes.where(f"code = {QualityCode.GOOD}").withColumn(
        "block", floor_time("ts", _BLOCK_DURATION)
    )
    donors_expr = "collect_list(struct(signal_name AS donor_signal, reading AS donated)) AS donors"
    return (
        spread(good_readings, "network_id", "block")
        .groupBy(*NETWORK_TIME_KEYS, "block")
        .agg(expr(donors_expr))
    )


def _fit_donor_regressions(
    donor_readings: DataFrame, gaps: DataFrame, min_shared: int
) -> DataFrame:
    """Fit a linear regression for each signal with gaps against each candidate donor.

    Reading pairs are partially aggregated in the task that generates them and are never shuffled.
    """
    signals_with_gaps = Lookup(
        gaps.groupBy("network_id").agg(expr("collect_set(signal_name) AS needy"))
    )
    return (
        signals_with_gaps.attach_to(donor_readings, ["network_id"], salt_by="block")
        .selectExpr(
            "network_id", "needy", "donors", "inline(donors) AS (signal_name, reading)"
        )
        .where("array_contains(needy, signal_name)")
        .selectExpr(*SIGNAL_KEYS, "reading", "inline(donors)")
        .where("donor_signal != signal_name")
        .groupBy(*SIGNAL_KEYS, "donor_signal")
        .agg(
            *exprs(
                f"count(*) >= {min_shared} AS enough",
                "min(reading) < max(reading) AND min(donated) < max(donated) AS both_vary",
                "covar_pop(reading, donated) AS covariance",
                "stddev_pop(reading) AS own_spread",
                "stddev_pop(donated) AS donor_spread",
                "avg(reading) AS own_mean",
                "avg(donated) AS donor_mean",
            )
        )
        .withColumn(
            "correlation", expr("try_divide(covariance, own_spread * donor_spread)")
        )
        .withColumn("slope", expr("try_divide(correlation * own_spread, donor_spread)"))
        .where(
            "enough AND both_vary AND correlation IS NOT NULL AND NOT isnan(correlation)"
        )
        .withColumn("intercept", expr("own_mean - slope * donor_mean"))
        .select(*SIGNAL_KEYS, "donor_signal", "correlation", "slope", "intercept")
    )
