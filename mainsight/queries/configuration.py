"""Queries on the signal sheets, the topology and the graph of supply areas."""

from pyspark.sql import DataFrame, SparkSession

from mainsight.domain import FIT_KEYS
from mainsight.operators import catalog, supply
from mainsight.operators.topology import Topology
from mainsight.plans.imports import import_topology
from mainsight.sources.store import Store
from mainsight.sources.warehouse import Warehouse


def signal_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per configured signal with its method, roles, areas and tag count."""
    return catalog.signal_catalog(Warehouse(spark, folder).config)


def config_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find signal sheet rows that would cause silent data loss or distort a balance."""
    warehouse = Warehouse(spark, folder)
    return catalog.audit_config(warehouse.config, warehouse.signals, warehouse.areas)


def topology_import(spark: SparkSession, folder: str) -> DataFrame:
    """Store the accepted topology and return whether each pressure point can be modelled."""
    warehouse = Warehouse(spark, folder)
    return import_topology(
        Topology.of(warehouse), warehouse.config, Store.scratch(spark)
    )


def fit_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return one candidate model per point, station in its area and flow regime."""
    grid = Topology.of(Warehouse(spark, folder)).fit_grid()
    return grid.select(*FIT_KEYS, "network_id", "fit_name", "features")


def supply_reachability(spark: SparkSession, folder: str) -> DataFrame:
    """Return the downstream areas that a failure or contamination in each area would reach."""
    warehouse = Warehouse(spark, folder)
    return supply.compute_reachability(warehouse.config, warehouse.areas)


def supply_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Group areas that exchange water into zones and count the stations each zone depends on."""
    warehouse = Warehouse(spark, folder)
    return supply.compute_supply_zones(
        warehouse.config, warehouse.areas, warehouse.stations
    )


def inlet_share_tracing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily share of each area's water that came from each inlet meter."""
    warehouse = Warehouse(spark, folder)
    return supply.compute_inlet_shares(
        warehouse.history, warehouse.config, warehouse.areas
    )
