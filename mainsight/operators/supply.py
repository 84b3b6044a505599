"""Graph operations on the water transfers between supply areas.

Each iteration doubles the path length covered, so the number of Spark jobs grows with the
logarithm of a network's depth, and no network has to fit in one task. Where doubling would cause
a join explosion at a high-degree node, the algorithms take smaller steps instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from mainsight.domain import ZERO_TOLERANCE, SIGNAL_KEYS
from mainsight.functions.clock import to_calendar_date
from mainsight.functions.columns import exprs
from mainsight.functions.numeric import is_finite
from mainsight.operators.balance import get_area_links
from mainsight.operators.joins import Lookup
from mainsight.sources.workspace import snapshot

_AREA_PAIR_KEYS = ["source_area_id", "dest_area_id"]
_AREA_DAY_KEYS = ["area_id", "cal_day"]

# Areas with more upstream areas than this are hubs, whose expansion is initially deferred.
_HUB_ORIGIN_THRESHOLD = 16


def _build_area_edges(config: DataFrame, areas: DataFrame) -> DataFrame:
    links = get_area_links(config, areas).where("source_area_id IS NOT NULL")
    return links.select(*_AREA_PAIR_KEYS, "network_id").distinct()


def compute_reachability(config: DataFrame, areas: DataFrame) -> DataFrame:
    """Return all reachable area pairs with their minimum `hops` and a `mutual` reachability flag."""
    paths = snapshot(_build_area_edges(config, areas).selectExpr("*", "1 AS hops"))
    # All shortest paths up to `depth` hops are known. Any longer one has a prefix of exactly that
    # length, so only that frontier is extended: by all known paths if it is small, else by one edge.
    depth, n_edges = 1, paths.count()
    while frontier_size := (frontier := paths.where(f"hops = {depth}")).count():
        stride = depth if frontier_size <= 2 * n_edges else 1
        suffixes = paths.where(f"hops <= {stride}").withColumnRenamed(
            "source_area_id", "via"
        )
        extended = frontier.selectExpr("source_area_id", "dest_area_id AS via").join(
            suffixes, "via"
        )
        paths = snapshot(
            extended.where("source_area_id != dest_area_id")
            .selectExpr(*_AREA_PAIR_KEYS, "network_id", f"hops + {depth} AS hops")
            .unionByName(paths)
            .groupBy(*_AREA_PAIR_KEYS, "network_id")
            .agg(expr("min(hops) AS hops"))
        )
        depth += stride
    reverse_paths = paths.selectExpr(
        "dest_area_id AS source_area_id",
        "source_area_id AS dest_area_id",
        "true AS mutual",
    )
    return paths.join(reverse_paths, _AREA_PAIR_KEYS, "left").fillna({"mutual": False})


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of an undirected two-column edge list to `root`, its component's minimum.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until each component is a star centred on its minimum node.
    """
    links = snapshot(
        edges.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while not _is_star_forest(links):
        min_neighbours = (
            _add_reverse_edges(links)
            .groupBy("node")
            .agg(expr("least(node, min(root)) AS least"))
        )
        large_star = links.join(
            min_neighbours.withColumnRenamed("node", "root"), "root"
        ).selectExpr("node", "least AS root")
        links = snapshot(
            large_star.join(
                large_star.groupBy("node").agg(expr("min(root) AS least")), "node"
            )
            .selectExpr("if(root = least, node, root) AS node", "least AS root")
            .distinct()
        )
    return links.union(links.select("root", "root")).distinct()


def _add_reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    neighbours = _add_reverse_edges(edges).groupBy("node")
    degrees = neighbours.agg(*exprs("count(*) AS degree", "min(root) AS root"))
    return degrees.where("degree > 1 AND root < node").isEmpty()


def compute_supply_zones(
    config: DataFrame, areas: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return each area's zone (connected component) with the zone's area and station counts."""
    components = connected_components(
        _build_area_edges(config, areas).select(*_AREA_PAIR_KEYS)
    ).toDF("area_id", "root")
    area_zones = areas.join(components, "area_id", "left").selectExpr(
        "area_id", "network_id", "nvl(root, area_id) AS zone_id"
    )
    zone_totals = (
        area_zones.join(stations.groupBy("area_id").count(), "area_id", "left")
        .groupBy("zone_id")
        .agg(*exprs("count(*) AS n_areas", "nvl(sum(count), 0) AS n_stations"))
    )
    return area_zones.join(zone_totals, "zone_id").select(
        *area_zones.columns, "n_areas", "n_stations"
    )


def compute_inlet_shares(
    series: DataFrame, config: DataFrame, areas: DataFrame
) -> DataFrame:
    """Compute the `supply_share` that each network inlet contributes per area and day.

    An area is supplied by inlets and by other areas. Substituting each upstream area with its own
    shares doubles the distance traced; this repeats until the share still attributed to areas is
    negligible and no new inlet is reachable. Cycles that no inlet feeds contribute nothing.
    """
    shares = snapshot(_compute_direct_shares(series, config, areas))
    max_origins = _HUB_ORIGIN_THRESHOLD
    while _needs_further_tracing(shares):
        shares = snapshot(_expand_origins(shares, max_origins))
        max_origins *= 2
    inlets = shares.where("origin_id IS NULL")
    return inlets.selectExpr(
        *_AREA_DAY_KEYS, "inlet_signal", "least(share, 1) AS supply_share"
    )


def _expand_origins(shares: DataFrame, max_origins: int) -> DataFrame:
    """Replace each origin with its own shares, unless it has over `max_origins` upstream areas.

    Such hubs are deferred to a later iteration, when tracing has reduced their number of origins.
    """
    source_keys = ["origin_id", "inlet_signal"]
    hubs = (
        shares.groupBy(*_AREA_DAY_KEYS)
        .agg(count("origin_id").alias("n"))
        .where(f"n > {max_origins}")
    )
    upstream = shares.join(hubs, _AREA_DAY_KEYS, "left_anti").unionByName(
        hubs.selectExpr(*_AREA_DAY_KEYS, "area_id AS origin_id", "1D AS share"),
        allowMissingColumns=True,
    )
    return (
        shares.selectExpr(*_AREA_DAY_KEYS, "origin_id AS via", "share AS weight")
        .join(upstream.withColumnRenamed("area_id", "via"), ["via", "cal_day"])
        .selectExpr(*_AREA_DAY_KEYS, *source_keys, "weight * share AS share")
        .unionByName(shares.where("origin_id IS NULL"))
        .groupBy(*_AREA_DAY_KEYS, *source_keys)
        .agg(expr("sum(share) AS share"))
    )


def _compute_direct_shares(
    series: DataFrame, config: DataFrame, areas: DataFrame
) -> DataFrame:
    """Compute the `share` of an area's daily inflow supplied directly by each area or inlet."""
    links = Lookup(get_area_links(config, areas))
    inflows = snapshot(
        links.attach_to(series.where(is_finite()).where("reading > 0"), SIGNAL_KEYS)
        .groupBy(
            to_calendar_date("ts").alias("cal_day"),
            *exprs(
                "dest_area_id AS area_id",
                "source_area_id AS origin_id",
                "if(source_area_id IS NULL, signal_name, NULL) AS inlet_signal",
            ),
        )
        .agg(expr("sum(reading * n_listed) AS weight"))
    )
    totals = inflows.groupBy(*_AREA_DAY_KEYS).agg(expr("sum(weight) AS total"))
    return inflows.join(totals, _AREA_DAY_KEYS).selectExpr(
        *_AREA_DAY_KEYS, "origin_id", "inlet_signal", "weight / total AS share"
    )


def _needs_further_tracing(shares: DataFrame) -> bool:
    """Return whether another iteration would change an inlet's share or reach a new inlet."""
    join_keys = [*_AREA_DAY_KEYS, "inlet_signal"]
    inlets = shares.where("origin_id IS NULL").select(*join_keys)
    pending = shares.selectExpr(*_AREA_DAY_KEYS, "origin_id AS via", "share").join(
        inlets.withColumnRenamed("area_id", "via"), ["via", "cal_day"]
    )
    known_inlets = inlets.selectExpr("*", "true AS known")
    return (
        not pending.join(known_inlets, join_keys, "left")
        .where(f"known IS NULL OR share > {ZERO_TOLERANCE}")
        .isEmpty()
    )
