"""Groups of areas whose working days have the same shape.

This is k-means, with its random choices drawn from a hash of the area, so that the grouping depends
on the data alone and not, as in `pyspark.ml`, on how the rows are partitioned. Several starts run
side by side in the same jobs, and only their centres leave the cluster.
"""

import json
import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, from_json, lit, posexplode, sqrt

from mainsight.domain import ZERO_TOLERANCE
from mainsight.functions.columns import exprs
from mainsight.sources.workspace import checkpoint

N_CLUSTERS = 4

_HOURS_PER_DAY = 24
_N_STARTS = 8

# Once no centre moves further than this, no area is nearer to another by more than twice as much.
_CONVERGENCE_TOLERANCE = 0.004

Centres = list[list[float]]


def get_working_day_profiles(pattern: DataFrame) -> DataFrame:
    """The `shape` of each area that has a demand factor for all hours of a working day."""
    return (
        pattern.where("NOT is_weekend AND demand_factor IS NOT NULL")
        .groupBy("area_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(hour_of_day, demand_factor))) AS hours"
            )
        )
        .where(f"size(hours) = {_HOURS_PER_DAY}")
        .selectExpr("area_id", "hours.demand_factor AS shape")
    )


def cluster_profiles(shapes: DataFrame, n_clusters: int = N_CLUSTERS) -> DataFrame:
    """Each area's `cluster_id`, numbered by lowest area, and its distance to the cluster's mean."""
    shapes = checkpoint(shapes)
    starts: list[Centres] = [[] for _ in range(_N_STARTS)]
    while True:
        starts = _seed_centres(shapes, starts, n_clusters)
        outcomes = _compute_cluster_stats(shapes, starts)
        means = [[cluster.mean for cluster in clusters] for clusters in outcomes]
        if all(map(_has_converged, starts, means)):
            break
        starts = means

    costs = [sum(cluster.cost for cluster in clusters) for clusters in outcomes]
    best = next(
        start
        for start, cost in enumerate(costs)
        if cost <= min(costs) * (1 + ZERO_TOLERANCE)
    )
    first_areas = [cluster.first_area for cluster in outcomes[best]]
    ids = [sorted(first_areas).index(area) for area in first_areas]
    return (
        _assign_clusters(shapes, [starts[best]])
        .withColumns(
            {
                "cluster_id": _json_literal(ids, "array<int>")[col("cluster")],
                "centre": _json_literal(means[best], "array<array<double>>")[
                    col("cluster")
                ],
            }
        )
        .withColumn("centre_distance", sqrt(expr(_squared_distance("centre"))))
        .select("area_id", "cluster_id", "centre_distance")
    )


def _json_literal(values: list, data_type: str) -> Column:
    return from_json(lit(json.dumps(values)), data_type)


def _squared_distance(centre: str) -> str:
    return f"aggregate(zip_with(shape, {centre}, (a, b) -> a - b), 0D, (s, d) -> s + d * d)"


def _assign_clusters(shapes: DataFrame, starts: list[Centres]) -> DataFrame:
    """Per start and area, the nearest `cluster`, and the squared distance to it as `cost`."""
    every_start = posexplode(_json_literal(starts, "array<array<array<double>>>"))
    return (
        shapes.select("*", every_start.alias("start", "centres"))
        .selectExpr("*", f"transform(centres, c -> {_squared_distance('c')}) AS costs")
        .selectExpr("*", "array_min(costs) AS cost")
        .selectExpr("*", "int(array_position(costs, cost)) - 1 AS cluster")
    )


def _seed_centres(
    shapes: DataFrame, starts: list[Centres], n_clusters: int
) -> list[Centres]:
    """Fill each start up with shapes drawn in proportion to their cost, as k-means++ does."""
    uniform = "(pmod(xxhash64(area_id, start, size(centres)), 1000000007) + 0.5D) / 1000000007"
    while any(len(centres) < n_clusters for centres in starts):
        seeds = dict(
            _assign_clusters(shapes, starts)
            .where(
                f"size(centres) < {n_clusters} AND nvl(cost, 1) > {ZERO_TOLERANCE**2}"
            )
            .groupBy("start")
            .agg(expr(f"max_by(shape, nvl(cost, 1) / -ln({uniform}))"))
            .collect()
        )
        if not seeds:
            break
        starts = [
            [*old, seeds[i]] if i in seeds else old for i, old in enumerate(starts)
        ]
    return starts


def _compute_cluster_stats(shapes: DataFrame, starts: list[Centres]) -> list[list[Row]]:
    """Per start, the `mean`, `cost` and `first_area` of each cluster that has members."""
    mean = ", ".join(f"avg(shape[{hour}])" for hour in range(_HOURS_PER_DAY))
    clusters = sorted(
        _assign_clusters(shapes, starts)
        .groupBy("start", "cluster")
        .agg(
            *exprs(
                f"array({mean}) AS mean",
                "sum(cost) AS cost",
                "min(area_id) AS first_area",
            )
        )
        .collect()
    )
    return [
        [row for row in clusters if row.start == start] for start in range(len(starts))
    ]


def _has_converged(centres: Centres, means: Centres) -> bool:
    return len(centres) == len(means) and all(
        math.dist(centre, mean) <= _CONVERGENCE_TOLERANCE
        for centre, mean in zip(centres, means)
    )
