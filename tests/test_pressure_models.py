"""Tests for training data, model selection and prediction, using worked examples and a synthetic network."""

import pytest

from mainsight.models import fits, prediction
from mainsight.models.diagnosis import get_flagged_sensors
from mainsight.models.study import PressureStudy
from tests.builders import (
    make_series_rows,
    collect_column,
    make_df,
    quarter_hour_ts,
    collect_sorted_rows,
    make_config_rows,
    write_warehouse,
)
from tests.networks import (
    MILL_DRAW_LOSS,
    TOWN_PIPES,
    make_town_tables,
    make_town_readings,
)

MODELS_SCHEMA = (
    "point_id bigint, station_id bigint, regime string, n_rows bigint, mse double, "
    "intercept double, coefficients array<double>"
)


def make_single_point_study(spark, warehouse_dir, readings):
    tables = {
        "series_history": make_series_rows(readings),
        "signal_config": make_config_rows(("A", "area", "Flow", None, "north")),
        "areas": [(1, 1, "north", "use")],
        "stations": [(8, 1, "s1", 0, "p1", ["q1"]), (7, 1, "s2", 1, "p2", ["q2"])],
        "pressure_points": [(1, 1, "tap", "p", "draw", 10.0)],
    }
    return PressureStudy.of(write_warehouse(spark, warehouse_dir, tables))


def test_training_filters_are_applied_in_regime_specific_order(spark, tmp_path):
    readings = {
        "area": [100, 110, 100, 120, 130, 130, 140],
        "q1": [50, 55, 60, 65, 70, 75, 80],
        "p1": [400, 401, 402, 403, 404, 405, 406],
        "p": [380, 370, 378, 376, 372, 360, 350],
        "draw": [0, 20, 0, 0, 10, 30, 40],
    }
    study = make_single_point_study(spark, tmp_path, readings)
    rows = collect_sorted_rows(
        study.training_rows, "regime", "ts", "squared_flows", "pressure_drop"
    )
    expected_steps = {"Flow": [1, 6], "NoFlow": [1, 2, 3, 4, 6], "ZeroFlow": [3]}

    assert [row[:2] for row in rows] == [
        (r, quarter_hour_ts(n)) for r in expected_steps for n in expected_steps[r]
    ]
    assert rows[0][2:] == ([110**2, 55**2, 20**2], 31)

    report_df = fits.fit_report(study.models, study.topology)
    assert collect_sorted_rows(report_df, "fit_name", "n_rows", "mse", "r2")[2:4] == [
        ("tap-s1-ZeroFlow", 1, 0, None),
        ("tap-s2-Flow", 0, None, None),
    ]


@pytest.fixture(scope="module")
def three_draws(spark, tmp_path_factory):
    constant_readings = {
        "area": 100,
        "q1": 50,
        "p1": 400,
        "q2": 20,
        "p2": 395,
        "p": 377,
    }
    readings = {name: [value] * 3 for name, value in constant_readings.items()} | {
        "draw": [20, 10, 5]
    }
    return make_single_point_study(spark, tmp_path_factory.mktemp("draws"), readings)


@pytest.mark.parametrize(
    ("regimes", "expected"),
    [
        (("Flow", "ZeroFlow", "NoFlow"), [376, 379, 381]),
        (("Flow",), [376, 379, 379.75]),
        (("ZeroFlow", "NoFlow"), [None, None, 381]),
    ],
)
def test_idle_point_uses_best_zero_flow_model_and_its_station(
    spark, three_draws, regimes, expected
):
    candidates = [
        (1, 8, "Flow", 9, 2.0, 5.0, [0.001, 0.002, 0.01]),
        (1, 7, "Flow", 9, 2.0 - 1e-12, 0.0, [0.0, 0.0, 0.0]),
        (1, 8, "ZeroFlow", 9, 3.0, 0.0, [0.0, 0.0]),
        (1, 7, "ZeroFlow", 9, 1.0, 2.0, [0.001, 0.005]),
        (1, 8, "NoFlow", 9, 0.1, 0.0, [0.0, 0.0]),
    ]
    models_df = make_df(
        spark, MODELS_SCHEMA, [row for row in candidates if row[2] in regimes]
    )
    best_fits_df = fits.best_fits(models_df, three_draws.topology)
    scored_df = prediction.predict(
        three_draws.readings, prediction.build_model_lookup(best_fits_df)
    )
    assert collect_column(scored_df, "predicted") == expected


@pytest.fixture(scope="module")
def exact_town(spark, tmp_path_factory):
    tables = make_town_tables(make_town_readings(n_days=5, noise=0))
    return PressureStudy.of(
        write_warehouse(spark, tmp_path_factory.mktemp("town"), tables)
    )


def test_best_fits_recover_true_station_and_loss_coefficients(exact_town):
    best_fits = collect_sorted_rows(
        exact_town.winners, "fit_name", "mse", "intercept", "coefficients"
    )
    models = {
        name: [mse, intercept, *coefficients]
        for name, mse, intercept, coefficients in best_fits
    }
    assert models == {
        "mill-east-Flow": pytest.approx([0, *TOWN_PIPES["p_mill"], 0, MILL_DRAW_LOSS]),
        "mill-east-ZeroFlow": pytest.approx([0, *TOWN_PIPES["p_mill"], 0]),
        "school-east-NoFlow": pytest.approx([0, *TOWN_PIPES["p_school"], 0]),
        "harbour-east-NoFlow": pytest.approx([0, *TOWN_PIPES["p_harbour"], 0]),
    }


def test_limiting_point_drops_below_minimum_when_headroom_is_exceeded(exact_town):
    headroom_df = prediction.compute_pressure_headroom(
        exact_town.scored, get_flagged_sensors(exact_town)
    )
    (limiting_point,) = headroom_df.where("limits_area").collect()
    max_percent = int(limiting_point.max_flow_percent)
    scenarios_df = prediction.simulate_demand_scenarios(
        exact_town.scored, [max_percent, max_percent + 1]
    )
    failing_df = scenarios_df.where("n_below_minimum > 0")
    assert collect_sorted_rows(failing_df, "point_id", "flow_percent") == [
        (limiting_point.point_id, max_percent + 1)
    ]
