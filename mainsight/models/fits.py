"""Candidate model fitting, reporting and selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, row_number

from mainsight.domain import FIT_KEYS, ZERO_TOLERANCE
from mainsight.models.least_squares import solve_least_squares, snap_mse_to_zero
from mainsight.operators.topology import UNMETERED, Topology

MODEL_SELECTION_KEYS = ["point_id", "regime"]
RIDGE_PERCENTS = (1, 10, 100)


def fit_models(summaries: DataFrame) -> DataFrame:
    """Fit a model per summary, adding `intercept`, `coefficients` and in-sample `mse`, `rmse` and `r2`."""
    r2_sql = (
        f"if(n_rows < 2, NULL, if(variance < {ZERO_TOLERANCE}, 1, 1 - mse / variance))"
    )
    return (
        summaries.withColumn("model", solve_least_squares())
        .select(*summaries.columns, "model.*")
        .withColumn("mse", snap_mse_to_zero(col("mse")))
        .selectExpr("* EXCEPT (variance)", "sqrt(mse) AS rmse", f"{r2_sql} AS r2")
    )


def build_coefficient_table(models: DataFrame, topology: Topology) -> DataFrame:
    """Return one row per fitted model and feature, with the coefficient in original units."""
    return (
        topology.describe(models)
        .selectExpr("*", "posexplode(coefficients) AS (slot, coefficient)")
        .selectExpr(
            *FIT_KEYS,
            "slot",
            "features[slot] AS feature",
            "coefficient",
            "intercept",
            "n_rows",
        )
    )


def fit_report(models: DataFrame, topology: Topology) -> DataFrame:
    """Return fit metrics for every candidate. Candidates without training rows get null metrics."""
    return (
        topology.fit_grid()
        .join(models, FIT_KEYS, "left")
        .selectExpr(
            *FIT_KEYS,
            "fit_name",
            "features",
            "nvl(n_rows, 0) AS n_rows",
            "mse",
            "rmse",
            "r2",
        )
    )


def best_fits(models: DataFrame, topology: Topology) -> DataFrame:
    """Return the model with the lowest MSE per point and regime, together with its route.

    For metered points, models that ignore the point's consumption are excluded. Ties are broken by
    station order.
    """
    selection_window = Window.partitionBy(*MODEL_SELECTION_KEYS)
    candidates = (
        models.select(*FIT_KEYS, "n_rows", "intercept", "coefficients", "mse")
        .transform(topology.describe)
        .where(f"point_meter IS NULL OR regime != '{UNMETERED}'")
    )
    return (
        candidates.withColumns(
            {
                "lowest": F.min("mse").over(selection_window),
                "n_candidates": count("*").over(selection_window),
            }
        )
        .where(f"mse <= lowest * (1 + {ZERO_TOLERANCE})")
        .withColumn(
            "place",
            row_number().over(selection_window.orderBy("ordinal", "station_id")),
        )
        .where("place = 1")
        .drop("lowest", "place")
    )


def fit_ridge_models(
    summaries: DataFrame, percents: Sequence[int] = RIDGE_PERCENTS
) -> DataFrame:
    """Compute each fit's coefficients for several ridge penalties, reusing the same summaries."""
    return (
        summaries.withColumn("penalty_percent", explode(lit(list(percents))))
        .withColumn("model", solve_least_squares(penalty="penalty_percent / 100"))
        .selectExpr(
            *FIT_KEYS,
            "penalty_percent",
            "posexplode(model.coefficients) AS (slot, coefficient)",
            "model.intercept",
            "model.mse",
        )
    )
