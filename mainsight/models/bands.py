"""Empirical prediction bands for pressure models.

Each point's predictions are binned into classes from low to high. Each class summarizes its
residuals relative to the prediction, and the band is linearly interpolated between classes. Limits
are offsets subtracted from the prediction, so the low limit comes from the high percentile.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    greatest,
    least,
    percentile_approx,
    row_number,
)

from mainsight.functions.numeric import exact_mean, quantize
from mainsight.operators.joins import Lookup, spread
from mainsight.operators.ordering import ranked_percentile, with_rank

N_CLASSES = 5
LOW_SHARE, HIGH_SHARE = 0.05, 0.95

CLASS_KEYS = ["point_id", "class_id"]
BAND_COLUMNS = [
    "measured",
    "predicted",
    "limit_low",
    "limit_high",
    "lower_bound",
    "upper_bound",
]

# The percentile sketch has a relative rank error of at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 1000

_DEVIATION_SQL = "try_divide(predicted - measured, predicted) AS deviation_factor"


def assign_prediction_classes(
    predictions: DataFrame, n_classes: int = N_CLASSES
) -> DataFrame:
    """Rank each point's predictions and bin them into classes of `ceil(n / n_classes)` rows.

    Unlike `ntile`, only the last class can be smaller, and there may be fewer than `n_classes`.
    """
    non_null = predictions.where("predicted IS NOT NULL")
    return with_rank(
        non_null, ["point_id"], ["predicted", "ts"], within=["point_id"]
    ).selectExpr(
        *predictions.columns,
        "rank AS prediction_rank",
        f"int((rank - 1) div ceil(group_size / {n_classes})) AS class_id",
        _DEVIATION_SQL,
    )


def band_parameters(classes: DataFrame) -> DataFrame:
    """Compute each class's mean prediction, mean deviation and exact spread around that deviation."""
    flagged = classes.selectExpr(
        *CLASS_KEYS,
        "predicted",
        "deviation_factor",
        "deviation_factor IS NULL AS undefined",
    )
    return _aggregate_band_parameters(
        with_rank(
            flagged,
            [*CLASS_KEYS, "undefined"],
            ["deviation_factor"],
            within=["point_id"],
        ),
        ranked_percentile("deviation_factor", LOW_SHARE),
        ranked_percentile("deviation_factor", HIGH_SHARE),
    ).drop("min_prediction", "max_prediction")


def approximate_band_parameters(
    predictions: DataFrame, n_classes: int = N_CLASSES
) -> DataFrame:
    """Estimate band parameters from mergeable percentile sketches, without sorting or shuffling rows."""
    non_null = predictions.where("predicted IS NOT NULL")
    quantiles = [i / n_classes for i in range(1, n_classes)]
    class_boundaries = non_null.groupBy("point_id").agg(
        percentile_approx("predicted", quantiles, _SKETCH_ACCURACY).alias("cuts")
    )
    classes = (
        Lookup(class_boundaries)
        .attach_to(non_null, ["point_id"])
        .selectExpr(
            "*",
            "size(filter(cuts, cut -> cut < predicted)) AS class_id",
            _DEVIATION_SQL,
        )
    )
    percentiles = percentile_approx(
        "deviation_factor", [LOW_SHARE, HIGH_SHARE], _SKETCH_ACCURACY
    )
    return _aggregate_band_parameters(classes, percentiles[0], percentiles[1])


def _aggregate_band_parameters(
    classes: DataFrame, low_percentile: Column, high_percentile: Column
) -> DataFrame:
    mean_factor = exact_mean("deviation_factor")
    low, high = F.min("predicted"), F.max("predicted")
    return classes.groupBy(*CLASS_KEYS).agg(
        low.alias("min_prediction"),
        high.alias("max_prediction"),
        expr("count(*) AS n_rows"),
        least(greatest(quantize(avg("predicted")), low), high).alias("avg_prediction"),
        mean_factor.alias("avg_factor"),
        (high_percentile - mean_factor).alias("spread_low"),
        (low_percentile - mean_factor).alias("spread_high"),
    )


def with_bands_by_rank(
    predictions: DataFrame, classes: DataFrame, parameters: DataFrame
) -> DataFrame:
    """Add limits and bounds to the predictions that `parameters` were fitted on.

    Each class is inserted as a knot into the ranked predictions, after those at or below its mean.
    Between knots, the band is linearly interpolated by position rather than by predicted value.
    """
    non_null = predictions.where("predicted IS NOT NULL")
    cumulative_counts = (
        Lookup(parameters.where("avg_factor IS NOT NULL"))
        .attach_to(non_null.select("point_id", "ts", "predicted"), ["point_id"])
        .groupBy(*CLASS_KEYS, "avg_factor", "spread_low", "spread_high")
        .agg(expr("count_if(predicted <= avg_prediction) AS n_passed"))
    )
    class_window = Window.partitionBy("point_id").orderBy("class_id")
    knots = cumulative_counts.withColumn(
        "place", col("n_passed") + row_number().over(class_window)
    )
    # Match the partitioning of `classes` so the union can join the knots without another shuffle.
    null_predictions = spread(predictions.where("predicted IS NULL"), "point_id")
    combined = classes.unionByName(null_predictions, allowMissingColumns=True)
    knots_before_sql = (
        "size(filter(knots, (knot, i) -> knot.place - i <= prediction_rank))"
    )
    return _with_band(
        combined, _build_knot_lookup(knots), f"prediction_rank + {knots_before_sql}"
    ).drop("prediction_rank", "class_id", "deviation_factor")


def build_value_knots(parameters: DataFrame) -> Lookup:
    """Build per-point knots at each class's mean prediction, keeping the first class on ties."""
    dedup_window = Window.partitionBy("point_id", "avg_prediction").orderBy("class_id")
    return _build_knot_lookup(
        parameters.where("avg_factor IS NOT NULL")
        .withColumn("copy", row_number().over(dedup_window))
        .where("copy = 1")
        .withColumnRenamed("avg_prediction", "place")
    )


def with_bands_by_value(predictions: DataFrame, knots: Lookup) -> DataFrame:
    """Add limits and bounds to new, unranked predictions using knots from `build_value_knots`."""
    return _with_band(predictions, knots, "predicted")


def _build_knot_lookup(knots: DataFrame) -> Lookup:
    knot_sql = "struct(place, avg_factor + spread_low AS low, avg_factor + spread_high AS high)"
    sorted_knots = expr(f"sort_array(collect_list({knot_sql})) AS knots")
    return Lookup(knots.groupBy("point_id").agg(sorted_knots))


def _with_band(df: DataFrame, knots: Lookup, position_sql: str) -> DataFrame:
    """Interpolate band parameters at each row's position, clamping to the first and last knots."""
    fraction_sql = "nvl(try_divide(place - below.place, above.place - below.place), 0)"
    return (
        knots.attach_to(df, ["point_id"], "left")
        .selectExpr("*", f"{position_sql} AS place")
        .selectExpr("*", "size(filter(knots, knot -> knot.place <= place)) AS n_below")
        .selectExpr(
            "*",
            "knots[greatest(n_below - 1, 0)] AS below",
            "knots[least(n_below, size(knots) - 1)] AS above",
        )
        .selectExpr(
            *df.columns,
            f"predicted * (below.low + (above.low - below.low) * {fraction_sql}) AS limit_low",
            f"predicted * (below.high + (above.high - below.high) * {fraction_sql}) AS limit_high",
        )
        .selectExpr(
            "*",
            "predicted - limit_low AS lower_bound",
            "predicted - limit_high AS upper_bound",
        )
    )
