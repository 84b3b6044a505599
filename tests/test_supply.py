"""Tests for the supply area graph against matrix-based references on chains, cycles, stars and random graphs."""

import random

import numpy as np
import pytest

from mainsight.operators import supply
from tests.builders import (
    make_df,
    quarter_hour_ts,
    collect_sorted_rows,
    make_config_rows,
)

N_AREAS = 70


@pytest.fixture(scope="module")
def links():
    rng = random.Random(11)
    chain = rng.sample(range(25), 25)
    cycle_edges = [(area, 25 + (area - 24) % 6) for area in range(25, 31)]
    star_edges = [edge for leaf in range(32, 42) for edge in ((31, leaf), (leaf, 31))]
    random_edges = [(rng.randrange(42, 68), rng.randrange(42, 68)) for _ in range(30)]
    return [
        *zip(chain, chain[1:]),
        *cycle_edges,
        *cycle_edges[:1],
        *star_edges,
        *random_edges,
        (69, 69),
    ]


def make_supply_tables(spark, edges):
    config_entries = [
        (None, f"meter {i}", "Flow", None if source is None else str(source), str(dest))
        for i, (source, dest) in enumerate(edges)
    ]
    areas = [(area, 1, str(area), "use") for area in range(N_AREAS)]
    return make_df(spark, "signal_config", make_config_rows(*config_entries)), make_df(
        spark, "areas", areas
    )


def reference_hop_counts(edges):
    hops = np.full((N_AREAS, N_AREAS), np.inf)
    hops[*zip(*edges)] = 1
    np.fill_diagonal(hops, 0)
    for via in range(N_AREAS):
        hops = np.minimum(hops, hops[:, [via]] + hops[via])
    return hops


def test_reachability_finds_shortest_paths(spark, links):
    hops = reference_hop_counts(links)
    assert collect_sorted_rows(
        supply.compute_reachability(*make_supply_tables(spark, links))
    ) == [
        (source, dest, 1, hops[source, dest], np.isfinite(hops[dest, source]))
        for source, dest in np.argwhere(np.isfinite(hops) & (hops > 0))
    ]


def test_supply_zones_are_weakly_connected_components(spark, links):
    connected = np.isfinite(
        reference_hop_counts(links + [link[::-1] for link in links])
    )
    stations_df = make_df(spark, "stations", [(1, 3), (2, 3), (3, 20), (4, 999)])
    assert collect_sorted_rows(
        supply.compute_supply_zones(*make_supply_tables(spark, links), stations_df)
    ) == [
        (area, 1, zone.argmax(), zone.sum(), 3 * zone[3])
        for area, zone in enumerate(connected)
    ]


def test_inlet_shares_solve_mixing_equations(spark, links):
    rng = random.Random(12)
    inlets = [(None, links[0][0]), (None, 10), (None, 33), (None, 50), (None, 60)]
    edges = inlets + links + [(25, 50)]
    # Use a tiny inlet volume for the star subgraph so its water recirculates many times.
    volumes = [0.001 if edge == (None, 33) else rng.uniform(1, 9) for edge in edges]
    rows = [
        (1, f"meter {i}", quarter_hour_ts(0), volume)
        for i, volume in enumerate(volumes)
    ]
    rows.append((1, "meter 0", quarter_hour_ts(1), -50.0))

    mixing_matrix = np.zeros((N_AREAS, N_AREAS + len(inlets)))
    for i, (source, dest) in enumerate(edges):
        mixing_matrix[dest, N_AREAS + i if source is None else source] += volumes[i]
    np.fill_diagonal(mixing_matrix, 0)
    mixing_matrix /= np.maximum(mixing_matrix.sum(axis=1, keepdims=True), 1e-12)
    reachable = np.isfinite(reference_hop_counts(edges[len(inlets) :]))[
        [area for _, area in inlets]
    ].T
    mixing_matrix[~reachable.any(axis=1)] = 0
    shares = np.linalg.solve(
        np.eye(N_AREAS) - mixing_matrix[:, :N_AREAS], mixing_matrix[:, N_AREAS:]
    )

    result_df = supply.compute_inlet_shares(
        make_df(spark, "series_history", rows), *make_supply_tables(spark, edges)
    )
    assert collect_sorted_rows(
        result_df, "area_id", "inlet_signal", "supply_share"
    ) == [
        (area, f"meter {inlet}", pytest.approx(shares[area, inlet], abs=1e-7))
        for area, inlet in np.argwhere(reachable)
    ]


def test_inlet_shares_avoid_join_explosion_at_hub(spark, monkeypatch):
    upstream = range(1, 35)
    hub = 35
    downstream = range(36, N_AREAS)
    edges = [
        (None, 0),
        *((0, area) for area in upstream),
        *((area, hub) for area in upstream),
    ]
    edges += [(hub, area) for area in downstream]
    rows = [(1, f"meter {i}", quarter_hour_ts(0), 1.0) for i in range(len(edges))]
    row_counts = []
    original_snapshot = supply.snapshot

    def snapshot_spy(state_df):
        snapshot_df = original_snapshot(state_df)
        row_counts.append(snapshot_df.count())
        return snapshot_df

    monkeypatch.setattr(supply, "snapshot", snapshot_spy)
    result_df = supply.compute_inlet_shares(
        make_df(spark, "series_history", rows), *make_supply_tables(spark, edges)
    )

    assert [
        share for (share,) in collect_sorted_rows(result_df, "supply_share")
    ] == pytest.approx([1] * N_AREAS)
    assert max(row_counts) <= 2 * len(edges)
