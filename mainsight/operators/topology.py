"""Network topology (areas, pumping stations and pressure points) and its candidate models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from mainsight.domain import FIT_KEYS, SIGNAL_KEYS
from mainsight.operators.joins import Lookup
from mainsight.sources.warehouse import Warehouse

# A metered point has one model per flow regime: drawing water, idle, and ignoring its own flow.
# An unmetered point has only the last.
RUNNING = "Flow"
IDLE = "ZeroFlow"
UNMETERED = "NoFlow"


@dataclass(frozen=True)
class Topology:
    """The three tables that describe the networks."""

    areas: DataFrame
    stations: DataFrame
    points: DataFrame

    @classmethod
    def of(cls, warehouse: Warehouse) -> "Topology":
        """Create a topology from the warehouse tables."""
        return cls(warehouse.areas, warehouse.stations, warehouse.points)

    def points_in_areas(self, how: str = "inner") -> DataFrame:
        """Join points to their areas and select their signal names.

        `point_meter` is null for an unmetered point, and a NaN `min_flow` becomes null.
        """
        return self.points.join(self.areas, "area_id", how).selectExpr(
            "point_id",
            "area_id",
            "network_id",
            "point_name",
            "balance_signal",
            "pressure_signal AS point_gauge",
            "nullif(flow_signal, '') AS point_meter",
            "nanvl(min_flow, NULL) AS min_flow",
        )

    def accepted_points(self) -> DataFrame:
        """Return the points that can be modelled: those whose area exists and has a station."""
        return self.points_in_areas().join(self.stations, "area_id", "left_semi")

    def outlets(self) -> DataFrame:
        """Return the stations with their signal names; `station_meters` is never null."""
        return self.stations.selectExpr(
            "station_id",
            "area_id",
            "station_name",
            "ordinal",
            "pressure_signal AS station_gauge",
            "coalesce(flow_signals, array()) AS station_meters",
        )

    def areas_with_points(self) -> DataFrame:
        """Return the areas with at least one point, whose consumption a model may need."""
        return self.areas.join(self.points, "area_id", "left_semi")

    def supplying_stations(self) -> DataFrame:
        """Return the `outlets` of areas that have points, with their `network_id`."""
        area_networks = self.areas_with_points().select("area_id", "network_id")
        return self.outlets().join(area_networks, "area_id")

    def routes(self) -> DataFrame:
        """Pair each point with every station in its area."""
        return Lookup(self.outlets()).fan_out(self.points_in_areas(), "area_id")

    def fit_grid(self) -> DataFrame:
        """Return one candidate model per route and `regime`, with its `fit_name` and `features`."""
        regimes_expr = (
            f"if(point_meter IS NULL, array('{UNMETERED}'), "
            f"array('{RUNNING}', '{IDLE}', '{UNMETERED}'))"
        )
        return _with_labels(
            self.routes().selectExpr("*", f"explode({regimes_expr}) AS regime")
        )

    def describe(self, fits: DataFrame) -> DataFrame:
        """Add the columns of `fit_grid` to rows that are keyed by fit."""
        fits_with_points = fits.join(self.points_in_areas(), "point_id")
        return _with_labels(
            fits_with_points.join(self.outlets().drop("area_id"), "station_id")
        )


def _with_labels(fits: DataFrame) -> DataFrame:
    point_flow_expr = f"if(regime = '{RUNNING}', array(point_meter), array())"
    return fits.selectExpr(
        "*",
        "concat_ws('-', point_name, station_name, regime) AS fit_name",
        f"concat(array(balance_signal), station_meters, {point_flow_expr}) AS features",
    )


def get_required_signals(grid: DataFrame) -> DataFrame:
    """Return each fit's signals. `is_input` is false for a meter used only to select idle times."""
    input_signals = (
        "concat(array(point_gauge, station_gauge), slice(features, 2, size(features)))"
    )
    filter_signals = f"if(regime = '{IDLE}', array(point_meter), array())"
    return grid.selectExpr(
        "*",
        f"posexplode(concat({input_signals}, {filter_signals})) AS (place, signal_name)",
    ).selectExpr(*FIT_KEYS, *SIGNAL_KEYS, "place <= size(features) AS is_input")


def get_point_status(topology: Topology) -> DataFrame:
    """Return each point with its area's `n_stations` and a `status`: `ok` or a rejection reason."""
    station_counts = topology.stations.groupBy("area_id").agg(
        expr("count(*) AS n_stations")
    )
    status_expr = """
        CASE WHEN network_id IS NULL THEN 'no_area'
             WHEN n_stations IS NULL THEN 'no_stations'
             ELSE 'ok' END AS status"""
    points = topology.points_in_areas("left")
    return points.join(station_counts, "area_id", "left").selectExpr("*", status_expr)


def check_points(topology: Topology, config: DataFrame) -> DataFrame:
    """Return each point's `status` and count of required signals missing from the signal sheet.

    Station signals are counted once per area rather than once per point.
    """

    def find_unconfigured_signals(
        sites: DataFrame, signals_expr: str, *keys: str
    ) -> DataFrame:
        required = sites.selectExpr(
            *keys, "network_id", f"explode({signals_expr}) AS signal_name"
        )
        return (
            required.where("signal_name IS NOT NULL")
            .join(config, SIGNAL_KEYS, "left_anti")
            .distinct()
        )

    missing_station_signals = find_unconfigured_signals(
        topology.supplying_stations(),
        "array_append(station_meters, station_gauge)",
        "area_id",
    )
    missing_point_signals = find_unconfigured_signals(
        topology.points_in_areas(),
        "array(point_gauge, point_meter)",
        "area_id",
        "point_id",
    ).join(missing_station_signals, ["area_id", "signal_name"], "left_anti")
    return (
        get_point_status(topology)
        .join(
            missing_station_signals.groupBy("area_id").agg(
                expr("count(*) AS n_shared")
            ),
            "area_id",
            "left",
        )
        .join(
            missing_point_signals.groupBy("point_id").agg(expr("count(*) AS n_own")),
            "point_id",
            "left",
        )
        .fillna(0, ["n_stations", "n_shared", "n_own"])
        .selectExpr(
            "point_id",
            "network_id",
            "status",
            "point_meter IS NOT NULL AS metered",
            "nvl2(network_id, n_stations, NULL) AS n_stations",
            "nvl2(network_id, n_shared + n_own, NULL) AS n_unconfigured",
        )
    )
