"""Queries on the stored history: pressure predictions, prediction bands and band monitoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mainsight.models import bands, diagnosis, forecast, monitoring, prediction
from mainsight.models.study import PressureStudy
from mainsight.operators.topology import Topology
from mainsight.sources.warehouse import Warehouse


def _load_study(spark: SparkSession, folder: str) -> PressureStudy:
    return PressureStudy.of(Warehouse(spark, folder))


def predicted_pressure(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each point's pressure from its best fits, using the idle model if it has no flow."""
    scored = _load_study(spark, folder).scored
    return scored.select(
        "point_id", "ts", "regime", "station_id", "measured", "predicted"
    )


def prediction_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each prediction's rank and class within its point, and its relative deviation."""
    return bands.assign_prediction_classes(
        _load_study(spark, folder).predictions
    ).select(
        "point_id", "ts", "predicted", "prediction_rank", "class_id", "deviation_factor"
    )


def band_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean deviation and 5th to 95th percentile spread per point and class."""
    return _load_study(spark, folder).band_parameters


def band_parameters_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate band parameters from approximate percentiles, for histories too large to rank."""
    return bands.approximate_band_parameters(_load_study(spark, folder).predictions)


def pressure_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Return each predicted pressure with its empirical 5th to 95th percentile band."""
    return _load_study(spark, folder).bands.select(
        "point_id", "ts", *bands.BAND_COLUMNS
    )


def point_chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return long-format chart data with each point's pressures, band bounds and flow."""
    study = _load_study(spark, folder)
    return monitoring.chart_series(study.bands, study.topology.points_in_areas())


def band_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the observed coverage and width of the 90% band per point and regime."""
    return monitoring.band_coverage(_load_study(spark, folder).bands)


def band_breach_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods in which a point's measured pressure stayed outside its band."""
    return monitoring.breach_episodes(_load_study(spark, folder).bands)


def area_low_pressure_events(spark: SparkSession, folder: str) -> DataFrame:
    """Find 15-minute buckets in which several points in an area are below their bands."""
    return monitoring.low_pressure_events(_load_study(spark, folder).bands)


def daily_prediction_error(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each point's daily and trailing-week error, to detect gauge and model drift."""
    return monitoring.daily_error(_load_study(spark, folder).scored)


def demand_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate each point's pressure and low-pressure frequency with all flows scaled up."""
    return prediction.simulate_demand_scenarios(_load_study(spark, folder).scored)


def virtual_pressure_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Impute a point's pressure from its model where readings are missing, stuck or out of range."""
    study = _load_study(spark, folder)
    all_readings = study.sites.readings(study.series)
    return prediction.impute_pressure(
        study.series, study.config, all_readings, study.winners
    )


def day_ahead_pressure_forecast(
    spark: SparkSession, folder: str, day: date = date(2022, 6, 30)
) -> DataFrame:
    """Forecast each point's pressure on `day`, using only data from earlier days."""
    tables = Warehouse(spark, folder)
    return forecast.forecast_day(
        tables.history, Topology.of(tables).accepted_points(), day
    )


def breach_cause_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each breach as a burst, a sensor fault, an operational change or noise."""
    return diagnosis.diagnose_breaches(_load_study(spark, folder))


def gauge_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each point's gauge drift rate relative to its model, to plan recalibrations."""
    return diagnosis.detect_gauge_drift(_load_study(spark, folder).scored)


def pressure_headroom(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how much all flows could increase before each point hits the minimum pressure."""
    study = _load_study(spark, folder)
    return prediction.compute_pressure_headroom(
        study.scored, diagnosis.get_flagged_sensors(study)
    )
