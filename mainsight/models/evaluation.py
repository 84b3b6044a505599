"""Out-of-sample model evaluation.

Backtests and cross-validation scan the training rows once to build per-day or per-fold summaries,
which are used for both fitting and scoring.
"""

import math
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, flatten, pmod, unix_date

from mainsight.domain import FIT_KEYS, ZERO_TOLERANCE, SIGNAL_KEYS
from mainsight.functions.clock import to_calendar_date, timestamp_ntz_literal
from mainsight.functions.columns import exprs
from mainsight.models.fits import MODEL_SELECTION_KEYS
from mainsight.models.least_squares import (
    solve_least_squares,
    snap_mse_to_zero,
    sum_squared_errors,
    summarise,
)
from mainsight.models.monitoring import ERROR_MEASURES
from mainsight.operators.joins import Lookup, spread
from mainsight.operators.quality import QualityCode
from mainsight.operators.topology import Topology, get_required_signals
from mainsight.sources.workspace import checkpoint

# Minimum number of training rows required to evaluate a model.
MIN_TRAINING_ROWS = 20

# Cross-validation errors within this relative tolerance share a rank.
_RANK_TOLERANCE = 1e-6


def compute_holdout_errors(predictions: DataFrame, split_ts: datetime) -> DataFrame:
    """Compute each point's errors from `split_ts` onwards, with its pre-split mean as a baseline."""
    return (
        predictions.withColumn("is_test", col("ts") >= timestamp_ntz_literal(split_ts))
        .selectExpr("*", "if(is_test, predicted - measured, NULL) AS error")
        .selectExpr("*", "nvl2(error, measured, NULL) AS tested")
        .groupBy("point_id")
        .agg(
            *exprs(
                "count(error) AS n_test",
                *ERROR_MEASURES,
                "sqrt(var_pop(tested) + pow(avg(tested) - avg(if(is_test, NULL, measured)), 2)) "
                "AS baseline_rmse",
            )
        )
        .where("n_test > 0")
    )


def rolling_backtest(training: DataFrame, n_days: int = 7) -> DataFrame:
    """Compute errors per fit and day for a model trained on the preceding `n_days` days."""
    daily_summaries = summarise(
        training.withColumn("cal_day", to_calendar_date("ts")), [*FIT_KEYS, "cal_day"]
    )
    train_window = (
        Window.partitionBy(*FIT_KEYS)
        .orderBy(unix_date("cal_day"))
        .rangeBetween(-n_days, -1)
    )
    return (
        spread(daily_summaries, *FIT_KEYS)
        .withColumns(
            {
                "n_train": F.sum("n_rows").over(train_window),
                "known": flatten(collect_list("factor").over(train_window)),
            }
        )
        .where(f"n_train >= {MIN_TRAINING_ROWS}")
        .withColumn("model", solve_least_squares("known"))
        .withColumn("test_error", sum_squared_errors("model"))
        .selectExpr(
            *FIT_KEYS,
            "cal_day",
            "n_train",
            "n_rows AS n_test",
            "sqrt(model.mse) AS train_rmse",
            "sqrt(test_error / n_rows) AS test_rmse",
        )
    )


def cross_validate(training: DataFrame, n_folds: int = 5) -> DataFrame:
    """Cross-validate each fit on whole-day folds and add its `cv_rank` among the point's stations."""
    rows_with_fold = training.withColumn(
        "fold", pmod(unix_date(to_calendar_date("ts")), n_folds)
    )
    fit_window = Window.partitionBy(*FIT_KEYS)
    errors = (
        spread(summarise(rows_with_fold, [*FIT_KEYS, "fold"]), *FIT_KEYS)
        .withColumns(
            {
                "fewest": F.sum("n_rows").over(fit_window)
                - F.max("n_rows").over(fit_window),
                "folds": expr("collect_list(struct(fold, factor))").over(fit_window),
            }
        )
        .where(f"fewest >= {MIN_TRAINING_ROWS}")
        .withColumn(
            "model",
            solve_least_squares("flatten(filter(folds, f -> f.fold != fold).factor)"),
        )
        .groupBy(*FIT_KEYS)
        .agg(
            *exprs("sum(n_rows) AS n_rows", "int(count(*)) AS n_folds"),
            snap_mse_to_zero(
                F.sum(sum_squared_errors("model")) / F.sum("n_rows")
            ).alias("cv_mse"),
        )
    )
    # On a log scale, a relative tolerance becomes a fixed offset that a range frame can express.
    n_better_sql = f"""count(*) OVER (
        PARTITION BY {", ".join(MODEL_SELECTION_KEYS)} ORDER BY ln(greatest(cv_mse, {ZERO_TOLERANCE / 2}))
        RANGE BETWEEN UNBOUNDED PRECEDING AND {-math.log1p(-_RANK_TOLERANCE)} PRECEDING)"""
    return errors.selectExpr("*", f"int(1 + {n_better_sql}) AS cv_rank")


def evaluate_masked_fits(
    training: DataFrame, topology: Topology, quality_codes: DataFrame
) -> DataFrame:
    """Compute each fit's MSE on valid rows, before and after excluding flagged rows from training."""
    faults = checkpoint(
        quality_codes.where(f"code != {QualityCode.GOOD}").select(*SIGNAL_KEYS, "ts")
    )
    masked_keys = (
        Lookup(get_required_signals(topology.fit_grid()).where("is_input"))
        .attach_to(faults, SIGNAL_KEYS)
        .selectExpr(*FIT_KEYS, "ts", "true AS masked")
        .distinct()
    )
    rows_with_mask = training.join(masked_keys, [*FIT_KEYS, "ts"], "left").fillna(
        {"masked": False}
    )
    models = (
        summarise(rows_with_mask, [*FIT_KEYS, "masked"])
        .groupBy(*FIT_KEYS)
        .agg(
            *exprs(
                "sum(if(masked, n_rows, 0)) AS n_masked",
                "sum(if(masked, 0, n_rows)) AS n_kept",
                "flatten(collect_list(factor)) AS everything",
                "first(factor) FILTER (WHERE NOT masked) AS trusted",
            )
        )
        .withColumn("before", solve_least_squares("everything"))
        .withColumn("after", solve_least_squares("nvl(trusted, everything)"))
    )
    mse_cols = (
        snap_mse_to_zero(sum_squared_errors(model, "trusted") / col("n_kept")).alias(
            f"mse_{model}"
        )
        for model in ("before", "after")
    )
    return models.select(*FIT_KEYS, "n_masked", "n_kept", *mse_cols)
