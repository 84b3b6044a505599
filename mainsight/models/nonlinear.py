"""Nonlinear residual correction for the squared-flow pressure model.

Squared flows discard flow direction, ignore interactions between flows in shared mains, and fix the
exponent at 2, whereas real pipes are closer to 1.85. The correction adds features for each of these
effects and for the time of day. It uses ridge regression, so with little training data the
predictions shrink towards the squared-flow model.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from mainsight.functions.clock import timestamp_ntz_literal
from mainsight.functions.numeric import dot, quantize
from mainsight.models.fits import MODEL_SELECTION_KEYS
from mainsight.models.least_squares import solve_least_squares, summarise
from mainsight.operators.joins import Lookup
from mainsight.sources.workspace import checkpoint

# Flow exponent in the Hazen-Williams head loss formula.
_HAZEN_WILLIAMS_EXPONENT = 1.852

# Ridge penalty strength, expressed as an equivalent number of zero-residual rows.
_PRIOR_ROWS = 2

# Clip training residuals and predicted corrections to this multiple of the mean absolute residual
# to limit the influence of bursts and gauge spikes.
_REACH = 2

_BASIS_SQL = f"""concat(
    flows,
    transform(flows, flow -> signum(flow) * pow(abs(flow), {_HAZEN_WILLIAMS_EXPONENT})),
    transform(flows, flow -> flow * consumption),
    array(sin(phase), cos(phase), sin(2 * phase), cos(2 * phase))) AS basis"""


def apply_residual_correction(predictions: DataFrame, split_ts: datetime) -> DataFrame:
    """Fit a model to residuals before `split_ts` and correct predictions from `split_ts` onwards.

    `predictions` must come from models that were also trained only on data before `split_ts`.
    """
    features = checkpoint(
        predictions.where("predicted IS NOT NULL")
        .withColumn("is_test", col("ts") >= timestamp_ntz_literal(split_ts))
        .selectExpr("*", "2 * pi() * (hour(ts) * 60 + minute(ts)) / 1440 AS phase")
        .selectExpr(
            *MODEL_SELECTION_KEYS,
            "ts",
            "is_test",
            "measured",
            "predicted AS linear_predicted",
            _BASIS_SQL,
        )
    )
    training = features.where("NOT is_test").selectExpr(
        "*", "measured - linear_predicted AS residual"
    )
    clip_limits = Lookup(
        training.groupBy(*MODEL_SELECTION_KEYS).agg(
            expr(f"{_REACH} * avg(abs(residual)) AS reach")
        )
    )
    clipped_sql = "greatest(-reach, least(residual, reach))"
    models = (
        summarise(
            clip_limits.attach_to(training, MODEL_SELECTION_KEYS),
            MODEL_SELECTION_KEYS,
            "basis",
            clipped_sql,
        )
        .select(
            *MODEL_SELECTION_KEYS,
            solve_least_squares(penalty=f"{_PRIOR_ROWS} / n_rows").alias("model"),
        )
        .join(clip_limits.rows, MODEL_SELECTION_KEYS)
    )
    return (
        Lookup(models)
        .attach_to(features.where("is_test"), MODEL_SELECTION_KEYS, "left")
        .withColumn(
            "residual", col("model.intercept") + dot("basis", "model.coefficients")
        )
        .withColumn(
            "predicted", quantize(expr(f"linear_predicted + nvl({clipped_sql}, 0)"))
        )
        .select("point_id", "ts", "measured", "linear_predicted", "predicted")
    )
