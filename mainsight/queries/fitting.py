"""Queries that train and evaluate pressure-drop models on the stored history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from mainsight.domain import FIT_KEYS
from mainsight.models import evaluation, fits, nonlinear, robust, training
from mainsight.models.least_squares import summarise
from mainsight.models.study import PressureStudy
from mainsight.plans.stages import FIT_REPORT
from mainsight.queries.validation import quality_codes_with_rules
from mainsight.sources.store import Store
from mainsight.sources.warehouse import Warehouse
from mainsight.sources.workspace import checkpoint

# Default train/test split: rows at or after this timestamp are held out of training.
HOLDOUT_START = datetime(2022, 6, 27)


def training_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fit's training rows (squared flows and pressure drop), excluding stale data."""
    return PressureStudy.of(Warehouse(spark, folder)).training_rows


def training_row_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows dropped from each fit by the stale-sensor and regime filters."""
    study = PressureStudy.of(Warehouse(spark, folder))
    return training.compute_row_funnel(study.series, study.topology, study.observations)


def feature_scaling(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scaling parameters and standardised range of each fit's features."""
    study = PressureStudy.of(Warehouse(spark, folder))
    return training.feature_scaling(study.training_rows, study.topology)


def fit_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Return least-squares coefficients, one row per point, station, regime and feature."""
    study = PressureStudy.of(Warehouse(spark, folder))
    return fits.build_coefficient_table(study.models, study.topology)


def fit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a report of each fit's row count, features and in-sample errors."""
    study = PressureStudy.of(Warehouse(spark, folder))
    return Store.scratch(spark).write(
        FIT_REPORT, fits.fit_report(study.models, study.topology)
    )


def best_fits(spark: SparkSession, folder: str) -> DataFrame:
    """Select the station whose model has the lowest error for each point and regime."""
    best_models = PressureStudy.of(Warehouse(spark, folder)).winners
    return best_models.select(
        *fits.MODEL_SELECTION_KEYS,
        "station_id",
        "fit_name",
        "n_rows",
        "mse",
        "n_candidates"
    )


def ridge_fits(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each model with several ridge penalties to stabilise it against collinear flows."""
    return fits.fit_ridge_models(PressureStudy.of(Warehouse(spark, folder)).summaries)


def robust_fits(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each model with Huber loss to limit the influence of bursts and gauge spikes."""
    training_rows = checkpoint(training_sets(spark, folder))
    return robust.huber_fits(training_rows, summarise(training_rows, FIT_KEYS))


def quantile_fits(spark: SparkSession, folder: str) -> DataFrame:
    """Refit the best models to the 5th and 95th percentiles of the pressure drop."""
    study = PressureStudy.of(Warehouse(spark, folder))
    training_rows = checkpoint(study.training_rows)
    models = checkpoint(fits.fit_models(summarise(training_rows, FIT_KEYS)))
    best_models = models.join(
        fits.best_fits(models, study.topology), FIT_KEYS, "left_semi"
    )
    return robust.quantile_fits(training_rows, best_models)


def quality_masked_fits(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much each fit improves when readings flagged by validation are excluded."""
    study = PressureStudy.of(Warehouse(spark, folder))
    codes = quality_codes_with_rules(spark, folder)
    return evaluation.evaluate_masked_fits(study.training_rows, study.topology, codes)


def rolling_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest daily retraining, evaluating each day with a model fitted to the previous week."""
    return evaluation.rolling_backtest(training_sets(spark, folder))


def cross_validated_fits(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each point's stations by cross-validated rather than in-sample error."""
    return evaluation.cross_validate(training_sets(spark, folder))


def holdout_evaluation(
    spark: SparkSession, folder: str, split_ts: datetime = HOLDOUT_START
) -> DataFrame:
    """Train on data before `split_ts` and return each point's error on the holdout period."""
    study = PressureStudy.of(Warehouse(spark, folder), train_before=split_ts)
    return evaluation.compute_holdout_errors(study.scored, split_ts)


def nonlinear_drop_model(
    spark: SparkSession, folder: str, split_ts: datetime = HOLDOUT_START
) -> DataFrame:
    """Compare a residual-corrected model with the squared-flow model from `split_ts` onwards."""
    study = PressureStudy.of(Warehouse(spark, folder), train_before=split_ts)
    return nonlinear.apply_residual_correction(study.scored, split_ts)
