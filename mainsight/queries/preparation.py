"""Queries on the warehouse's raw facts: extraction, availability, interpolation and resampling."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from mainsight.domain import SIGNAL_TIME_KEYS, EXTRACT_START
from mainsight.operators import (
    availability,
    catalog,
    ingest,
    interpolation,
    resampling,
    timeline,
    transients,
)
from mainsight.operators.packs import partition_signals_by_block
from mainsight.operators.topology import Topology
from mainsight.plans.stages import report_unknown_methods
from mainsight.sources.store import Store
from mainsight.sources.warehouse import Warehouse


def _load_valid_facts(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    tables = Warehouse(spark, folder)
    return ingest.get_valid_facts(
        tables.facts, tables.signals, tables.config, packed=packed
    )


def _load_readings_by_block(spark: SparkSession, folder: str) -> DataFrame:
    facts = _load_valid_facts(spark, folder, packed=True).drop("date_key")
    return ingest.average_duplicates(partition_signals_by_block(facts))


def _load_interpolation_methods(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.get_interpolation_methods(Warehouse(spark, folder).config)


def measurement_extract(
    spark: SparkSession,
    folder: str,
    start: date = EXTRACT_START,
    end: date = date(2022, 7, 3),
) -> DataFrame:
    """Extract facts for all configured tags with a date key from `start` to `end`, inclusive."""
    tables = Warehouse(spark, folder)
    return ingest.extract_facts(tables.facts, tables.signals, tables.config, start, end)


def raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return one reading per named signal and timestamp, averaging duplicate facts."""
    return ingest.average_duplicates(_load_valid_facts(spark, folder))


def raw_wide_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the signal-to-slot mapping and pivot readings to one row per network and timestamp."""
    facts = _load_valid_facts(spark, folder)
    slots = Store.scratch(spark).write("signal_slots", timeline.signal_slots(facts))
    return timeline.wide_rows(_load_readings_by_block(spark, folder), slots)


def fact_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the quarantine table of invalid facts and their rejection reasons."""
    tables = Warehouse(spark, folder)
    classified = ingest.classify_facts(tables.facts, tables.signals, tables.config)
    quarantined = ingest.get_quarantined_facts(classified)
    return Store.scratch(spark).write_series("quarantine", quarantined, "date_key")


def absent_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Find configured signals with no data in the warehouse, with the reason for each."""
    tables = Warehouse(spark, folder)
    return catalog.absent_signals(
        _load_valid_facts(spark, folder), tables.signals, tables.config
    )


def fact_delivery_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate, conflicting, invalid and late-arriving facts per channel and day."""
    return availability.compute_delivery_profile(Warehouse(spark, folder).facts)


def hourly_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reading count and an availability flag per signal and hour."""
    return availability.hourly_availability(raw_readings(spark, folder))


def density_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box-plot statistics of each signal's hourly reading count against the target."""
    config = Warehouse(spark, folder).config
    return availability.density_profile(hourly_availability(spark, folder), config)


def outage_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Find each signal's consecutive hours without data, distinguishing network-wide outages."""
    return availability.find_outage_periods(hourly_availability(spark, folder))


def interpolate_configured(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate each signal onto its network's timeline using its configured method."""
    report_unknown_methods(Warehouse(spark, folder).config, Store.scratch(spark))
    return interpolation.interpolate(
        raw_readings(spark, folder), _load_interpolation_methods(spark, folder)
    )


def interpolation_holdout_error(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the holdout error per signal and interpolation method, to help choose a method."""
    return interpolation.holdout_error(_load_readings_by_block(spark, folder))


def resampled_series(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the interpolated signals to 15-minute averages without writing any output."""
    series = resampling.resample(
        _load_readings_by_block(spark, folder),
        _load_interpolation_methods(spark, folder),
    )
    return series.select(*SIGNAL_TIME_KEYS, "reading")


def resample_frequencies(
    spark: SparkSession, folder: str, minutes: Sequence[int] = (5, 60, 1440)
) -> DataFrame:
    """Resample the interpolated signals to averages over each bucket size in `minutes`."""
    return resampling.resample_many(
        raw_readings(spark, folder), _load_interpolation_methods(spark, folder), minutes
    )


def filled_share_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of purely interpolated 15-minute values per signal and day."""
    series = resampling.resample(
        _load_readings_by_block(spark, folder),
        _load_interpolation_methods(spark, folder),
    )
    return resampling.filled_share_daily(series)


def raw_pressure_excursions(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods in which raw pressure is outside the allowed range."""
    config = Warehouse(spark, folder).config
    return transients.find_pressure_excursions(raw_readings(spark, folder), config)


def pressure_surges(
    spark: SparkSession,
    folder: str,
    size: float = transients.SURGE_SIZE,
    within: timedelta = transients.SURGE_TIME,
) -> DataFrame:
    """Summarise surges of more than `size` kPa, which cause pipe fatigue, per gauge and day."""
    config = Warehouse(spark, folder).config
    return transients.pressure_surges(raw_readings(spark, folder), config, size, within)


def raw_bucket_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first, last, minimum and maximum raw reading in each 15-minute bucket."""
    return transients.compute_bucket_envelope(raw_readings(spark, folder))


def raw_pressure_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the pressure drop from each station to each point, for every point reading."""
    topology = Topology.of(Warehouse(spark, folder))
    return transients.compute_pressure_drops(raw_readings(spark, folder), topology)


def reading_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each channel's operating range, to help choose validation limits."""
    return transients.compute_operating_ranges(Warehouse(spark, folder).facts)


def timeline_size_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each network's timeline length and the number of values after interpolation."""
    return timeline.estimate_timeline_size(_load_valid_facts(spark, folder))
