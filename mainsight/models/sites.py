"""Build model inputs with one row per site (a point or a station) and timestamp.

Every site has a gauge and a list of meters. Points and stations are joined downstream by timestamp,
so row size does not grow with the number of points in an area. Data is partitioned by area and day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, lit

from mainsight.domain import AREA_TIME_KEYS, SIGNAL_TIME_KEYS, DAY, SIGNAL_KEYS
from mainsight.functions.clock import time_block_id
from mainsight.functions.numeric import is_finite, stable_sum
from mainsight.operators.balance import get_area_meters, with_consumption
from mainsight.operators.joins import Lookup
from mainsight.operators.packs import Packs
from mainsight.operators.topology import Topology
from mainsight.sources.workspace import checkpoint

# One of these two keys is null for each site.
_SITE_KEYS = ["point_id", "station_id"]


class Sites:
    """A set of points and stations, with the signals needed for them and their area balances."""

    def __init__(self, points: DataFrame, stations: DataFrame, meters: DataFrame):
        """Map each signal to a site's `slot` (0 is the gauge) or to a `get_area_meters` row."""
        point_signals = points.selectExpr(
            *("network_id", "area_id", "point_id", "min_flow"),
            "nvl2(point_meter, array(point_gauge, point_meter), array(point_gauge)) AS names",
        )
        station_signals = stations.selectExpr(
            *("network_id", "area_id", "station_id"),
            "concat(array(station_gauge), station_meters) AS names",
        )
        slots = point_signals.unionByName(
            station_signals, allowMissingColumns=True
        ).selectExpr(
            "* EXCEPT (names)",
            "size(names) - 1 AS n_meters",
            "posexplode(names) AS (slot, signal_name)",
        )
        boundary_meters = meters.join(points, "area_id", "left_semi")
        self._wiring = Lookup(
            slots.unionByName(boundary_meters, allowMissingColumns=True)
        )

    @classmethod
    def of(cls, topology: Topology, config: DataFrame) -> "Sites":
        """Create the sites for all points that can be modelled and their supplying stations."""
        meters = get_area_meters(config, topology.areas)
        return cls(topology.accepted_points(), topology.supplying_stations(), meters)

    def readings(
        self,
        series: DataFrame,
        timestamps: DataFrame | None = None,
        balance: DataFrame | None = None,
    ) -> DataFrame:
        """Compute and checkpoint each site's `pressure` and `flows` and its area's `consumption`.

        `pressure` is null without a valid reading, and `flows` is null unless every meter has one.
        Pass `timestamps` to filter the result, and `balance` to reuse the series' stored flow balance.
        """
        signal_mapping = (
            self._wiring if balance is None else self._wiring.where("slot IS NOT NULL")
        )
        packed_readings = Packs.of(
            series.where(is_finite()).select(*SIGNAL_TIME_KEYS, "reading"),
            SIGNAL_KEYS,
            DAY,
        )
        sites = _pivot_site_readings(
            packed_readings.attach(signal_mapping, SIGNAL_KEYS).in_blocks("area_id")
        )
        if balance is not None:
            sites = _with_stored_balance(sites.drop("consumption"), balance)
        if timestamps is not None:
            sites = self._at_times(sites, timestamps)
        return checkpoint(sites.drop("network_id", "block"))

    def _at_times(self, sites: DataFrame, timestamps: DataFrame) -> DataFrame:
        """Filter `sites` to `timestamps`, joining by area and day to avoid reshuffling `sites`."""
        by_day = timestamps.groupBy(
            "network_id", time_block_id("ts", DAY).alias("block")
        )
        areas = self._wiring.rows.select("network_id", "area_id").distinct()
        area_timestamps = by_day.agg(expr("collect_set(ts) AS times")).join(
            areas, "network_id"
        )
        joined = sites.join(
            area_timestamps.drop("network_id").hint("merge"), ["area_id", "block"]
        )
        return joined.where("array_contains(times, ts)").drop("times")


def _pivot_site_readings(slots: DataFrame) -> DataFrame:
    """Pivot slot readings to one row per site and timestamp, with the area's consumption.

    Expects `slots` to be partitioned by area and day.
    """
    area_window = "OVER (PARTITION BY area_id, block, ts)"
    flow_weights = {"inflow": "n_in", "outflow": "n_out"}
    site_window = Window.partitionBy("area_id", "block", "ts", *_SITE_KEYS).orderBy(
        "slot"
    )
    unbounded_window = site_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        slots.withColumns(
            {
                "first_slot": F.min("slot").over(unbounded_window),
                "flows": expr("collect_list(if(slot > 0, reading, NULL))").over(
                    unbounded_window
                ),
            }
        )
        .withColumns(
            {
                name: stable_sum("reading", weight, area_window)
                for name, weight in flow_weights.items()
            }
        )
        .where("slot = first_slot")
        .transform(with_consumption)
        .selectExpr(
            "network_id",
            "block",
            *AREA_TIME_KEYS,
            *_SITE_KEYS,
            "min_flow",
            "if(slot = 0, reading, NULL) AS pressure",
            "if(size(flows) = n_meters, flows, NULL) AS flows",
            "consumption",
        )
    )


def _with_stored_balance(sites: DataFrame, balance: DataFrame) -> DataFrame:
    """Add the `consumption` of each site's area, defaulting to 0. Only `balance` is shuffled."""
    packed_balance = Packs.of(
        balance.select(*AREA_TIME_KEYS, "consumption"), ["area_id"], DAY
    )
    area_consumption = collect_list("consumption").over(
        Window.partitionBy("area_id", "block", "ts")
    )
    return (
        sites.withColumn("is_site", lit(True))
        .unionByName(packed_balance.in_blocks("area_id"), allowMissingColumns=True)
        .withColumn("found", area_consumption)
        .where("is_site")
        .selectExpr(*sites.columns, "explode_outer(found) AS consumption")
        .fillna({"consumption": 0})
    )


def get_point_readings(readings: DataFrame) -> DataFrame:
    """Return point rows with `point_pressure` and `point_flow`, either of which may be null."""
    return readings.where("point_id IS NOT NULL").selectExpr(
        *AREA_TIME_KEYS,
        "point_id",
        "min_flow",
        "consumption",
        "pressure AS point_pressure",
        "get(flows, 0) AS point_flow",
    )


def get_station_readings(readings: DataFrame) -> DataFrame:
    """Return complete station rows, with the area's consumption prepended to `flows`."""
    complete_rows = readings.where(
        "station_id IS NOT NULL AND pressure IS NOT NULL AND flows IS NOT NULL"
    )
    return complete_rows.selectExpr(
        *AREA_TIME_KEYS,
        "station_id",
        "pressure AS station_pressure",
        "concat(array(consumption), flows) AS flows",
    )
