"""Tests for quality codes, completeness checks and the flow balance."""

import math
from datetime import timedelta

import pytest

from mainsight.domain import AREA_TIME_KEYS, SIGNAL_TIME_KEYS
from mainsight.operators import balance, completeness, quality
from mainsight.operators.thresholds import suggest_min_flows
from tests.builders import (
    INF,
    NAN,
    make_ts,
    make_series_rows,
    collect_column,
    make_df,
    quarter_hour_ts,
    collect_sorted_rows,
    make_config_rows,
)

AREAS = [(1, 1, "north", "n"), (2, 1, "south", "s"), (3, 1, "east", "e")]


@pytest.fixture(scope="module")
def config(spark):
    config_rows = make_config_rows(
        ("P", "p", "Pressure"),
        ("I", "inflow", "Flow", None, "north"),
        ("L", "link", "Flow", "north", "south"),
        ("G", "ghost", "Flow", "south"),
        ("T", "tank", "Level"),
    )
    return make_df(spark, "signal_config", config_rows)


def test_code_precedence_is_missing_then_constant_then_pressure_only_range(
    spark, config
):
    readings = [100.0, 600.0, 601.0, 601.0, NAN, 99.0, 99.0, 300.0]
    series_df = make_df(
        spark, "series_history", make_series_rows({"inflow": readings, "p": readings})
    )
    flow_codes = [1, 1, 1, 4, 7, 1, 4, 1]
    pressure_codes = [1, 1, 2, 4, 7, 3, 4, 1]
    assert (
        collect_column(
            quality.quality_codes(series_df, config), "code", SIGNAL_TIME_KEYS
        )
        == flow_codes + pressure_codes
    )


def test_constant_check_lags_exactly_one_step_across_midnight(spark, config):
    timestamps = [
        make_ts("23:15"),
        make_ts("23:45"),
        make_ts("23:50"),
        make_ts("00:00", 2),
        make_ts("00:05", 2),
        make_ts("00:06", 2),
    ]
    series_df = make_df(
        spark, "series_history", [(1, "inflow", ts, 5.0) for ts in timestamps]
    )
    assert collect_column(quality.quality_codes(series_df, config), "code") == [
        1,
        1,
        1,
        4,
        4,
        1,
    ]


def test_quality_codes_ignore_floating_point_error_within_tolerance(spark, config):
    series_df = make_df(
        spark,
        "series_history",
        make_series_rows({"p": [600 + 1e-12, 300.0, 300 + 1e-12]}),
    )
    assert collect_column(quality.quality_codes(series_df, config), "code") == [2, 1, 1]
    assert collect_column(
        quality.quality_codes(series_df, config, tolerance=1e-9), "code"
    ) == [1, 1, 4]


def test_rule_applies_to_all_signals_only_if_its_signal_type_has_data(spark, config):
    readings = {"inflow": [1.0, None, 3.0, 4.0], "p": [300.0], "tank": [NAN]}
    series_df = make_df(spark, "series_history", make_series_rows(readings))
    rules = [
        (1, 1, "Pressure", quarter_hour_ts(1), quarter_hour_ts(2)),
        (2, 1, "Pressure", quarter_hour_ts(2), quarter_hour_ts(2)),
        (3, 1, "Level", quarter_hour_ts(0), quarter_hour_ts(3)),
        (4, 2, "Flow", quarter_hour_ts(0), quarter_hour_ts(3)),
    ]
    untrusted = quality.find_untrusted_timestamps(
        series_df, config, make_df(spark, "validation_rules", rules)
    )
    codes_df = quality.apply_rules(quality.quality_codes(series_df, config), untrusted)
    assert collect_column(codes_df, "code", SIGNAL_TIME_KEYS) == [1, 6, 6, 1, 1, 7]


def test_missing_meters_count_as_zero_and_transfers_cancel(spark, config):
    readings = {"inflow": [100.0, None, INF], "link": [30.0, 30.0, NAN]}
    series_df = make_df(spark, "series_history", make_series_rows(readings))
    result_df = balance.flow_balance(series_df, config, make_df(spark, "areas", AREAS))

    assert collect_column(result_df, "consumption", AREA_TIME_KEYS) == [
        70,
        -30,
        0,
        30,
        30,
        0,
        0,
        0,
        0,
    ]
    assert collect_sorted_rows(completeness.flows_without_data(series_df, config)) == [
        (1, "ghost")
    ]


def test_flow_balance_is_independent_of_summation_order(spark):
    config_df = make_df(
        spark,
        "signal_config",
        make_config_rows(*((n, n, "Flow", None, "north") for n in "abc")),
    )
    readings = {"a": [0.1, 0.3], "b": [0.2, 0.2], "c": [0.3, 0.1]}
    series_df = make_df(spark, "series_history", make_series_rows(readings))
    result_df = balance.flow_balance(
        series_df, config_df, make_df(spark, "areas", AREAS[:1])
    )
    assert collect_column(result_df, "consumption") == [0.6, 0.6]


def test_timestamp_is_complete_if_all_signals_with_data_are_valid(spark):
    readings = {
        "a": [1.0] * 6,
        "late": [None, 1.0, 1.0, INF, 1.0, 1.0],
        "never": [NAN] * 6,
    }
    series_df = make_df(spark, "series_history", make_series_rows(readings))
    in_period_df = completeness.get_complete_timestamps(
        series_df, period=(quarter_hour_ts(1), quarter_hour_ts(5))
    )

    assert collect_column(completeness.get_complete_timestamps(series_df), "ts") == [
        quarter_hour_ts(n) for n in (1, 2, 4, 5)
    ]
    assert collect_column(in_period_df, "ts") == [
        quarter_hour_ts(2),
        quarter_hour_ts(4),
    ]


def test_config_update_affects_only_areas_with_changed_meters(spark, config):
    new_rows = [
        (9000, 1, "X", "link", "Flow", None, "south"),
        (9001, 1, "Y", "p", "Pressure"),
        (9002, 1, "Z", None, "Flow", "east"),
    ]
    updated_config_df = config.union(make_df(spark, "signal_config", new_rows))
    affected_df = balance.find_changed_areas(
        config, updated_config_df, make_df(spark, "areas", AREAS)
    )
    assert collect_sorted_rows(affected_df, "area_name") == [("east",), ("south",)]


def test_suggested_min_flow_separates_idle_and_active_flows(spark):
    flow_readings = [14.0, 15.0, 16.0, 80.0, 95.0, 120.0, 110.0, NAN] * 5
    rows = make_series_rows({"draw": flow_readings, "steady": [3.0] * 9})
    rows += [(2, "draw", make_ts("00:00") + timedelta(days=1), 40.0)]
    points_df = make_df(
        spark,
        "point_id bigint, network_id bigint, point_meter string, min_flow double",
        [(1, 1, "draw", 10.0), (2, 1, "steady", 10.0), (3, 1)],
    )
    bimodal, steady = sorted(
        suggest_min_flows(make_df(spark, "series_history", rows), points_df).collect()
    )

    assert (
        bimodal.point_id,
        bimodal.n_readings,
        bimodal.n_idle,
        bimodal.n_idle_suggested,
    ) == (1, 35, 0, 15)
    assert 16 < bimodal.suggested_min_flow < 80
    assert bimodal.separation > 0.95
    assert (steady.status, steady.suggested_min_flow) == ("one_regime", None)


def test_no_min_flow_is_suggested_for_always_active_point(spark):
    wave = [38 + 15 * math.sin(step / 15) for step in range(500)]
    series_df = make_df(
        spark,
        "series_history",
        make_series_rows({"wave": wave, "spiky": [*wave, 900.0, 950.0]}),
    )
    points_df = make_df(
        spark,
        "point_id bigint, network_id bigint, point_meter string, min_flow double",
        [(1, 1, "wave", 10.0), (2, 1, "spiky", 10.0)],
    )
    suggestions_df = suggest_min_flows(series_df, points_df)
    assert (
        collect_sorted_rows(suggestions_df, "status", "suggested_min_flow")
        == [("one_regime", None)] * 2
    )


def test_hour_without_rows_is_reported_as_fault_period(spark, config):
    rising = [300.0 + step for step in range(10)]
    rows = make_series_rows(
        {
            "p": rising,
            "inflow": [*rising[:8], None, 1.0],
            "link": [*rising[:8], NAN, None],
        }
    )
    outage_timestamps = [quarter_hour_ts(step) for step in range(2, 6)]
    series_df = make_df(
        spark,
        "series_history",
        [row for row in rows if row[2] not in outage_timestamps],
    )
    rules_df = make_df(
        spark,
        "validation_rules",
        [(1, 1, "Flow", quarter_hour_ts(3), quarter_hour_ts(7))],
    )
    periods_df = quality.find_network_fault_periods(series_df, config, rules_df)

    assert collect_sorted_rows(
        periods_df, "start_ts", "end_ts", "n_times", "n_listed", "max_faulty_share"
    ) == [
        (quarter_hour_ts(2), quarter_hour_ts(6), 4, 3, 1),
        (quarter_hour_ts(8), quarter_hour_ts(9), 1, 0, pytest.approx(2 / 3)),
    ]


def test_extreme_inflow_does_not_affect_outflow_precision(spark, config):
    series_df = make_df(
        spark, "series_history", make_series_rows({"inflow": [1e300], "link": [5.0]})
    )
    result_df = balance.flow_balance(
        series_df, config, make_df(spark, "areas", AREAS[:1])
    )
    assert collect_sorted_rows(result_df, "inflow", "outflow", "consumption") == [
        (1e300, 5, 1e300)
    ]
