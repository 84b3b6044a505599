"""Validate each point's manually configured `min_flow` against its meter readings.

A point that switches between idle and running has a bimodal flow histogram. The threshold that
best separates the modes is found with Otsu's method (1979), on a logarithmic scale, because the
running mode is far wider than the idle one.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lead, row_number, try_divide

from mainsight.domain import SIGNAL_KEYS
from mainsight.functions.columns import exprs
from mainsight.functions.numeric import is_finite
from mainsight.operators.joins import Lookup

# Bins per unit of log(1 + flow). Keeps a histogram to a few hundred bins at any flow magnitude.
_BINS_PER_UNIT = 20

# A histogram is bimodal if the class means are at least this many standard deviations apart and
# each class holds more than a few outliers. No single regime reaches this distance (a uniform
# distribution gives 3.5 and a sine wave 4.1).
_MIN_PEAK_DISTANCE = 5
_MIN_PEAK_SHARE = 0.02


def suggest_min_flows(series: DataFrame, points: DataFrame) -> DataFrame:
    """Return the suggested and configured `min_flow` for each metered point with readings.

    `n_idle` and `n_idle_suggested` count the readings below each threshold. `separation` is the
    fraction of variance explained by the split: near 1 for two clear regimes, about 0.65 for one.
    A point that is always running or always idle gets `status` `one_regime` and no suggestion.
    """
    meters = points.selectExpr(
        "point_id", "network_id", "point_meter AS signal_name", "min_flow"
    )
    histogram = (
        Lookup(meters)
        .attach_to(series.where(is_finite()), SIGNAL_KEYS)
        .withColumn(
            "bin", expr(f"floor(log1p(greatest(reading, 0)) * {_BINS_PER_UNIT})")
        )
        .groupBy("point_id", "min_flow", "bin")
        .agg(*exprs("count(*) AS n", "count_if(reading < min_flow) AS n_under"))
    )
    point_window = Window.partitionBy("point_id")
    bin_window = point_window.orderBy("bin")
    candidate_splits = histogram.withColumns(
        {
            "n_readings": F.sum("n").over(point_window),
            "n_idle": F.sum("n_under").over(point_window),
            "mean": expr("sum(double(n) * bin)").over(point_window)
            / F.sum("n").over(point_window),
            "n_low": F.sum("n").over(bin_window),
            "next_bin": lead("bin").over(bin_window),
        }
    )
    explained_sum_squares = expr("sum(n * (bin - mean))").over(bin_window) ** 2 * expr(
        "try_divide(n_readings / n_low, n_readings - n_low)"
    )
    total_sum_squares = expr("sum(n * pow(bin - mean, 2))").over(point_window)
    rank_window = point_window.orderBy(desc("separation"), "bin")
    threshold_expr = f"expm1((bin + 1 + next_bin) / 2 / {_BINS_PER_UNIT})"
    is_bimodal_expr = f"""
        least(share, 1 - share) >= {_MIN_PEAK_SHARE}
        AND separation >= {_MIN_PEAK_DISTANCE**2} * share * (1 - share) * (1 - separation)"""
    return (
        candidate_splits.withColumn(
            "separation", try_divide(explained_sum_squares, total_sum_squares)
        )
        .withColumn("place", row_number().over(rank_window))
        .where("place = 1")
        .withColumn("share", expr("n_low / n_readings"))
        .withColumn("two_humps", expr(is_bimodal_expr))
        .selectExpr(
            "point_id",
            "n_readings",
            "min_flow",
            "n_idle",
            "if(two_humps, 'two_regimes', 'one_regime') AS status",
            f"if(two_humps, {threshold_expr}, NULL) AS suggested_min_flow",
            "if(two_humps, n_low, NULL) AS n_idle_suggested",
            "separation",
        )
    )
