"""Queries on the stored 15-minute history: data quality, area balances and demand."""

from pyspark.sql import DataFrame, SparkSession

from mainsight.models import clusters
from mainsight.operators import (
    balance,
    completeness,
    demand,
    quality,
    repair,
    thresholds,
)
from mainsight.operators.topology import Topology
from mainsight.plans.stages import report_flows_without_data
from mainsight.sources.store import Store
from mainsight.sources.warehouse import Warehouse


def _load_balance_inputs(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the history, signal config and areas used by every balance query."""
    tables = Warehouse(spark, folder)
    return tables.history, tables.config, tables.areas


def quality_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each value a quality code: good, above maximum, below minimum, constant or missing."""
    tables = Warehouse(spark, folder)
    return quality.quality_codes(tables.history, tables.config)


def quality_codes_with_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quality codes after applying the validation rules for untrusted periods."""
    tables = Warehouse(spark, folder)
    untrusted = quality.find_untrusted_timestamps(
        tables.history, tables.config, tables.rules
    )
    return quality.apply_rules(quality_codes(spark, folder), untrusted)


def quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Count quality codes per sensor and day, ranking each network's sensors worst first."""
    return quality.build_scorecard(quality_codes(spark, folder))


def fault_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find each sensor's periods of stuck, missing or out-of-range readings."""
    return quality.find_fault_episodes(quality_codes(spark, folder))


def network_fault_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Find candidate untrusted periods, in which most of a network's sensors failed at once."""
    tables = Warehouse(spark, folder)
    return quality.find_network_fault_periods(
        tables.history, tables.config, tables.rules
    )


def min_flow_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the flow threshold that best separates idle from running at each metered point."""
    tables = Warehouse(spark, folder)
    return thresholds.suggest_min_flows(
        tables.history, Topology.of(tables).points_in_areas()
    )


def completeness_blockers(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much modelling data a network loses to each sensor's gaps."""
    return completeness.completeness_blockers(Warehouse(spark, folder).history)


def series_gap_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history with each signal's gaps imputed from its best-correlated signal."""
    tables = Warehouse(spark, folder)
    return repair.impute_gaps(tables.history, tables.config)


def padded_flow_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return a padded series for every configured flow meter and report those without data."""
    tables = Warehouse(spark, folder)
    missing_flows = report_flows_without_data(
        tables.history, tables.config, Store.scratch(spark)
    )
    return completeness.pad_flows(tables.history, tables.config, missing_flows)


def flow_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute net consumption (inflow minus outflow) per area and 15-minute bucket."""
    return balance.flow_balance(*_load_balance_inputs(spark, folder))


def balance_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Identify balances that depend on missing or stuck meters."""
    return balance.balance_reliability(*_load_balance_inputs(spark, folder))


def area_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily transfer volumes between areas, reporting backflow separately."""
    return balance.compute_area_transfers(*_load_balance_inputs(spark, folder))


def model_series(spark: SparkSession, folder: str) -> DataFrame:
    """Combine signals and area balances for timestamps at which the whole network has data."""
    return balance.build_model_series(*_load_balance_inputs(spark, folder))


def daily_area_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each area's daily volume, peak, night flow and night-flow rise (a leak indicator)."""
    return demand.daily_consumption(
        balance.compute_complete_balance(*_load_balance_inputs(spark, folder))
    )


def demand_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each area's typical consumption by hour of day, for working days and weekends."""
    return demand.demand_pattern(
        balance.compute_complete_balance(*_load_balance_inputs(spark, folder))
    )


def demand_pattern_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster areas across all networks by the shape of their working-day demand profile."""
    return clusters.cluster_profiles(
        clusters.get_working_day_profiles(demand_pattern(spark, folder))
    )
