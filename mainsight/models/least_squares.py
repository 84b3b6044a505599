"""Fit any number of linear regressions, of any size, in a single pass over the data.

`pyspark.ml` fits one model per job. Here, each task reduces its partition to a small factor per
group (see `linalg`), only the factors are shuffled, and each group is solved from its merged factor.
This is the tall-and-skinny QR (TSQR) of Demmel et al. (2012). Unlike the normal equations, it does
not square the condition number, which matters for nearly collinear squared flows.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, when

from mainsight.domain import ZERO_TOLERANCE
from mainsight.models import linalg

_MODEL_SCHEMA = (
    "intercept double, coefficients array<double>, mse double, variance double"
)


def summarise(
    df: DataFrame,
    keys: Sequence[str],
    features: str = "squared_flows",
    target: str = "pressure_drop",
) -> DataFrame:
    """Reduce each group to its `n_rows` and a QR `factor` sufficient for any least-squares fit."""
    row_summaries = df.selectExpr(
        *keys,
        "1L AS n_rows",
        f"array(concat(array(1D), {features}, array({target}))) AS factor",
    )
    return merge_summaries(_compress_summaries(row_summaries, keys), keys)


def merge_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial summaries into one summary per group."""
    partitioned = summaries.select(*keys, "n_rows", "factor").repartition(*keys)
    return _compress_summaries(partitioned.sortWithinPartitions(*keys), keys)


def _compress_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    return summaries.mapInArrow(
        partial(linalg.shrink_factors, keys=list(keys)), summaries.schema
    )


def solve_least_squares(factor: str = "factor", penalty: str = "0") -> Column:
    """Fit a model from a factor as a struct of `intercept`, `coefficients`, `mse` and target `variance`."""
    return arrow_udf(linalg.solve_each, _MODEL_SCHEMA)(
        expr(factor), expr(f"double({penalty})")
    )


def sum_squared_errors(model: str, factor: str = "factor") -> Column:
    """Compute a model's sum of squared errors on the rows summarised by a factor."""
    weights_sql = f"concat(array({model}.intercept), {model}.coefficients, array(-1D))"
    error_sql = f"aggregate(zip_with(line, {weights_sql}, (a, b) -> a * b), 0D, (s, x) -> s + x)"
    return expr(
        f"aggregate({factor}, 0D, (total, line) -> total + pow({error_sql}, 2))"
    )


def snap_mse_to_zero(mse: Column) -> Column:
    """Set an MSE below `ZERO_TOLERANCE` to 0, removing floating-point noise from exact fits."""
    return when(mse < ZERO_TOLERANCE, 0.0).otherwise(mse)
