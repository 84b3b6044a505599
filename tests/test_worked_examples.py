"""Test queries on small inputs against expected results computed by hand or with NumPy."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pytest import approx

from mainsight.cli import QUERIES
from mainsight.operators.repair import impute_gaps
from tests.builders import (
    NAN,
    make_ts,
    make_series_rows,
    make_df,
    quarter_hour_ts,
    collect_sorted_rows,
    run_selected_concurrently,
    make_config_rows,
    write_warehouse,
)
from tests.networks import make_town_tables, make_town_readings

# A small synthetic network. The pressure drop from pump to point is 10 kPa plus the squared flow.
HAMLET_TABLES = {
    "signal_config": make_config_rows(
        ("Q", "q", "Flow", None, "hamlet", "time"),
        ("S", "old", "Pressure"),
        ("S", "s", "Pressure"),
        ("P", "p", "Pressure", None, None, "cubic"),
        ("D", "d", "Flow", "hamlet"),
        ("X", "q", "Level", "nowhere"),
        ("Y", "y", "Level"),
    ),
    "signals": [(1, 1, "Q"), (2, 1, "S"), (3, 1, "P"), (4, 1, "D")],
    "areas": [(1, 1, "hamlet", "use"), (2, 1, "moor", "moor_use")],
    "stations": [(1, 1, "pump", 0, "s", ["q"])],
    "pressure_points": [
        (1, 1, "inn", "p"),
        (2, 2, "farm", "z", "w", 10.0),
        (3, 9, "lost", "p"),
    ],
    "measurements": [
        (channel, make_ts("00:00"), make_ts(f"08:0{minute}"), float(reading))
        for channel, minute, reading in (
            *((2, 1, 400), (2, 5, 410)),
            *((3, 0, 300), (3, 1, 370), (3, 2, 310), (3, 4, 390)),
        )
    ],
    "series_history": make_series_rows(
        {
            "q": [1.0, 2.0, 2.0, 3.0, 4.0, 5.0],
            "s": [400.0, 401.0, 402.0, 403.0, 404.0, 405.0],
            "p": [389.0, 387.0, 388.0, 384.0, 378.0, None],
        }
    ),
}

# Squared flows used to train the hamlet network's only model.
SQUARED_FLOWS = np.array([4, 9, 16])
STANDARDISED = (SQUARED_FLOWS - SQUARED_FLOWS.mean()) / SQUARED_FLOWS.std()

EXPECTED = {
    "signal_catalog": (
        "signal_name interp_method method_known is_pressure is_flow source_areas dest_areas n_tags",
        [
            ("d", "linear", True, False, True, ["hamlet"], [], 1),
            ("old", "linear", True, True, False, [], [], 0),
            ("p", "cubic", False, True, False, [], [], 1),
            ("q", "time", True, False, True, ["nowhere"], ["hamlet"], 2),
            ("s", "linear", True, True, False, [], [], 1),
            ("y", "linear", True, False, False, [], [], 1),
        ],
    ),
    "config_audit": (
        "config_id problem",
        [
            (1001, "tag_overridden"),
            (1003, "unknown_method"),
            (1005, "link_not_flow"),
            (1005, "name_repeated"),
            (1005, "unknown_area"),
            (1005, "unknown_tag"),
            (1006, "unknown_tag"),
        ],
    ),
    "absent_signals": (
        "signal_name cause",
        [
            ("d", "no_usable_facts"),
            ("old", "no_tag"),
            ("q", "no_usable_facts"),
            ("y", "unknown_tag"),
        ],
    ),
    "topology_import": (
        "point_id status metered n_stations n_unconfigured",
        [
            (1, "ok", False, 1, 0),
            (2, "no_stations", True, 0, 2),
            (3, "no_area", False, None, None),
        ],
    ),
    "raw_wide_rows": (
        "row_no readings",
        [
            (1, [300, None]),
            (2, [370, 400]),
            (3, [310, None]),
            (4, [390, None]),
            (5, [None, 410]),
        ],
    ),
    "raw_pressure_drop": (
        "ts station_ts pressure_drop",
        [
            (make_ts("08:00"), None, None),
            (make_ts("08:01"), make_ts("08:01"), 30),
            (make_ts("08:02"), make_ts("08:01"), 90),
            (make_ts("08:04"), make_ts("08:01"), 10),
        ],
    ),
    "pressure_surges": (
        "signal_name n_steps n_slow_steps n_rises n_falls max_rise max_fall",
        [("p", 2, 1, 1, 1, 70, 60), ("s", 0, 1, 0, 0, None, None)],
    ),
    "padded_flow_series": (
        "signal_name reading padded",
        [("d", None, True)] * 6 + [("q", flow, False) for flow in (1, 2, 2, 3, 4, 5)],
    ),
    "balance_reliability": (
        "area_id consumption n_meters n_missing n_stuck reliable",
        [
            (1, flow, 2, 1, n_stuck, False)
            for flow, n_stuck in zip((1, 2, 2, 3, 4, 5), (0, 0, 1, 0, 0, 0))
        ]
        + [(2, 0, 0, 0, 0, False)] * 6,
    ),
    "completeness_blockers": (
        "signal_name n_times n_complete n_lacking n_sole",
        [("p", 6, 5, 1, 1), ("q", 6, 5, 0, 0), ("s", 6, 5, 0, 0)],
    ),
    "training_row_funnel": (
        "n_complete n_no_input n_stale n_other_regime n_rows",
        [(5, 0, 2, 0, 3)],
    ),
    "feature_scaling": (
        "slot feature feature_mean feature_scale z_min z_max",
        [
            (
                slot,
                name,
                *map(
                    approx,
                    (SQUARED_FLOWS.mean(), SQUARED_FLOWS.std(), *STANDARDISED[[0, -1]]),
                ),
            )
            for slot, name in enumerate(["use", "q"])
        ],
    ),
    "point_chart_series": (
        "ts series_name point_name reading",
        [
            (quarter_hour_ts(i), name, "inn", approx(pressure))
            for i, pressure in enumerate([389, 387, 388, 384, 378])
            for name in ("lower_bound", "measured", "predicted", "upper_bound")
        ],
    ),
    "virtual_pressure_sensor": (
        "ts code estimate",
        [(quarter_hour_ts(5), 7, approx(405 - 10 - 5**2))],
    ),
}


@pytest.fixture(scope="module")
def hamlet(spark, tmp_path_factory):
    return write_warehouse(
        spark, tmp_path_factory.mktemp("hamlet"), HAMLET_TABLES
    ).location


@pytest.fixture(scope="module")
def in_the_hamlet(request, spark, hamlet):
    def run_query(name):
        return collect_sorted_rows(
            QUERIES[name](spark, hamlet), *EXPECTED[name][0].split()
        )

    return run_selected_concurrently(request, "name", run_query)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_rows(in_the_hamlet, name):
    assert in_the_hamlet[name].result() == EXPECTED[name][1]


def test_surge_threshold_and_time_window_are_configurable(spark, hamlet):
    surges_df = QUERIES["pressure_surges"](
        spark, hamlet, size=65, within=timedelta(minutes=4)
    )
    assert collect_sorted_rows(
        surges_df, "signal_name", "n_steps", "n_rises", "n_falls", "max_rise"
    ) == [
        ("p", 3, 2, 0, 80),
        ("s", 1, 0, 0, 10),
    ]


def test_imputes_gaps_from_most_correlated_donor_with_valid_reading(spark):
    signals = {
        "gappy": [1.0, 2.0, 3.0, 4.0, None, NAN, None, None],
        "mirror": [-1.0, -2.0, -3.0, -4.0, -5.0, -5.0, None, None],
        "twice": [2.0, 4.0, 6.0, 8.0, 11.0, 12.0, None, None],
        "loose": [1.0, 3.0, 2.0, 4.0, 9.0, 8.0, 5.0, None],
    }
    series_df = make_df(spark, "series_history", make_series_rows(signals))
    imputed_df = impute_gaps(
        series_df, make_df(spark, "signal_config", []), min_shared=4
    )
    tail_df = imputed_df.where("signal_name = 'gappy' AND ts >= '2022-07-01 00:45'")

    assert collect_sorted_rows(
        tail_df, "ts", "reading", "origin", "donor_signal", "correlation"
    ) == [
        (quarter_hour_ts(3), 4, "measured", None, None),
        (quarter_hour_ts(4), approx(5), "estimated", "mirror", approx(-1)),
        (quarter_hour_ts(5), approx(6), "estimated", "twice", approx(1)),
        (quarter_hour_ts(6), approx(0.5 + 0.8 * 5), "estimated", "loose", approx(0.8)),
        (quarter_hour_ts(7), None, "missing", None, None),
    ]


@pytest.fixture(scope="module")
def school(spark, tmp_path_factory):
    """Return a query runner, NumPy MSE function and timestamps for the school/east station fit."""
    readings = make_town_readings(n_days=10)
    readings.loc["2022-06-19 10:00", "p_school"] = 900
    rule = (1, 1, "Flow", datetime(2022, 6, 21), datetime(2022, 6, 21, 1))
    tables = make_town_tables(readings) | {"validation_rules": [rule]}
    warehouse_dir = write_warehouse(
        spark, tmp_path_factory.mktemp("town"), tables
    ).location
    rows = readings[1:]
    x = np.c_[
        np.ones(len(rows)),
        (rows.q_east + rows.q_west - rows.q_mill) ** 2,
        rows.q_east**2,
    ]
    y = (rows.p_east - rows.p_school).to_numpy()

    def run_query(name):
        return QUERIES[name](spark, warehouse_dir).where(
            "point_id = 2 AND station_id = 1"
        )

    def compute_mse(train_mask, eval_mask):
        return np.mean(
            (y - x @ np.linalg.lstsq(x[train_mask], y[train_mask])[0])[eval_mask] ** 2
        )

    return run_query, compute_mse, rows.index


def test_rolling_backtest_trains_on_preceding_week(school):
    run_query, compute_mse, times = school
    train_mask = (times >= "2022-06-19") & (times < "2022-06-26")
    test_mask = times >= "2022-06-26"
    result = collect_sorted_rows(
        run_query("rolling_backtest"), "cal_day", "n_train", "train_rmse", "test_rmse"
    )

    assert len(result) == 9
    expected_rmses = (
        approx(compute_mse(train_mask, mask) ** 0.5) for mask in (train_mask, test_mask)
    )
    assert result[-1] == (date(2022, 6, 26), 7 * 96, *expected_rmses)


def test_cross_validation_scores_each_day_out_of_fold(school):
    run_query, compute_mse, times = school
    folds = [(times - datetime(1970, 1, 1)).days % 5 == fold for fold in range(5)]
    expected = sum(compute_mse(~fold, fold) * fold.mean() for fold in folds)
    result = collect_sorted_rows(
        run_query("cross_validated_fits"), "n_folds", "cv_mse", "cv_rank"
    )
    assert result == [(5, approx(expected), 1)]


def test_quality_mask_excludes_flagged_and_untrusted_timestamps(school):
    run_query, compute_mse, times = school
    untrusted_mask = (times >= "2022-06-21") & (times <= "2022-06-21 01:00")
    valid_mask = ~untrusted_mask & (times != "2022-06-19 10:00")
    assert collect_sorted_rows(
        run_query("quality_masked_fits"), "n_masked", "mse_before", "mse_after"
    ) == [
        (
            6,
            approx(compute_mse(slice(None), valid_mask)),
            approx(compute_mse(valid_mask, valid_mask)),
        )
    ]
