"""Tests for the ML and diagnosis models, using holdout periods and injected faults."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from mainsight.models.clusters import cluster_profiles
from mainsight.queries import fitting, pressure, validation
from tests.builders import INF, NAN, make_df, collect_sorted_rows, write_warehouse
from tests.networks import TOWN_PIPES, make_town_tables, make_town_readings

SHAPES_SCHEMA = "area_id bigint, shape array<double>"


def run_on_town(query, spark, warehouse_dir, readings, *args) -> pd.DataFrame:
    warehouse = write_warehouse(spark, warehouse_dir, make_town_tables(readings))
    result = query(spark, warehouse.location, *args).toArrow().to_pandas()
    return result.sort_values(list(result.columns[:2]), ignore_index=True)


def with_gaps(readings: pd.DataFrame) -> pd.DataFrame:
    readings.loc["2022-06-19 10:00":"2022-06-19 14:00", "p_school"] = NAN
    readings.loc["2022-06-29 08:00", "p_mill"] = INF
    readings.loc["2022-06-22 09:00":"2022-06-22 09:30", "p_school"] = 900
    return readings


def test_forecast_beats_naive_baseline_without_data_leakage(spark, tmp_path):
    readings = with_gaps(make_town_readings())
    readings.loc[:"2022-06-29 00:00", "p_harbour"] = NAN
    readings.loc[readings.index.hour == 3, "p_mill"] = NAN
    query = pressure.day_ahead_pressure_forecast
    forecast_date = date(2022, 6, 30)
    result = run_on_town(query, spark, tmp_path / "a", readings, forecast_date)
    readings.loc["2022-06-30":] += 50
    perturbed_result = run_on_town(
        query, spark, tmp_path / "b", readings, forecast_date
    )

    assert result.groupby("point_id").size().to_dict() == {1: 96, 2: 96}
    assert np.isfinite(result.forecast).all()
    errors = (
        result[["forecast", "naive_forecast"]]
        .sub(result.measured, axis=0)
        .dropna()
        .abs()
    )
    assert errors.forecast.mean() < errors.naive_forecast.mean()
    assert list(perturbed_result.forecast) == pytest.approx(
        list(result.forecast), abs=1e-9
    )


def test_nonlinear_model_learns_periodic_pattern_without_data_leakage(spark, tmp_path):
    readings = with_gaps(make_town_readings())
    readings["p_school"] -= 3 * np.sin(readings.index.hour.to_numpy() * np.pi / 6)
    query = fitting.nonlinear_drop_model
    split_ts = datetime(2022, 6, 27)
    result = run_on_town(query, spark, tmp_path / "a", readings, split_ts)
    readings.loc[split_ts:, ["p_mill", "p_school", "p_harbour"]] += 50
    perturbed_result = run_on_town(query, spark, tmp_path / "b", readings, split_ts)

    assert len(result) == 3 * (4 * 96 - 1)
    errors = (
        result[["predicted", "linear_predicted"]].sub(result.measured, axis=0).abs()
    )
    median_errors = errors.groupby(result.point_id).median()
    assert median_errors.predicted[2] < 0.5 * median_errors.linear_predicted[2]
    assert (median_errors.predicted < 1.1 * median_errors.linear_predicted).all()
    assert list(perturbed_result.predicted) == pytest.approx(
        list(result.predicted), abs=1e-9
    )


@pytest.fixture(scope="module")
def diagnosed(spark, tmp_path_factory):
    """Return breach diagnoses for the town network with one synthetic incident of each type."""
    readings = make_town_readings()
    burst_period = slice("2022-06-21 10:00", "2022-06-21 11:30")
    readings.loc[burst_period, ["q_west", "p_mill", "p_school", "p_harbour"]] += [
        40,
        -25,
        -30,
        -45,
    ]
    readings.loc["2022-06-23 02:00":"2022-06-23 05:00", "p_school"] = 340.0
    readings.loc["2022-06-24 14:00":"2022-06-24 16:00", "p_east"] = 430.0
    readings.loc["2022-06-27 12:00":"2022-06-27 15:00", ["p_mill", "p_school"]] += 12
    readings.loc["2022-06-28 12:00", "p_mill"] = NAN
    readings.loc["2022-06-29 09:00", "p_school"] += 80
    readings["p_harbour"] += np.linspace(0, 8, len(readings))
    warehouse_dir = tmp_path_factory.mktemp("incidents")
    return run_on_town(pressure.breach_cause_diagnosis, spark, warehouse_dir, readings)


def get_diagnoses_at(diagnoses, ts, point_ids):
    active = diagnoses[(diagnoses.start_ts <= ts) & (diagnoses.end_ts > ts)]
    selected = active.set_index("point_id").loc[
        point_ids, ["cause", "near_point_id", "suspect_signal"]
    ]
    return list(selected.itertuples(index=False, name=None))


def test_burst_is_located_at_point_with_largest_pressure_drop(diagnosed):
    assert (
        get_diagnoses_at(diagnosed, "2022-06-21 10:30", [1, 2, 3])
        == [("pipe_burst", 3, None)] * 3
    )


def test_stuck_sensor_is_identified_at_point_or_station(diagnosed):
    assert get_diagnoses_at(diagnosed, "2022-06-23 03:00", [2]) == [
        ("sensor_fault", 2, "p_school")
    ]
    assert get_diagnoses_at(diagnosed, "2022-06-24 15:00", [2]) == [
        ("sensor_fault", 2, "p_east")
    ]


def test_spike_isolated_to_one_point_is_sensor_fault(diagnosed):
    assert get_diagnoses_at(diagnosed, "2022-06-29 09:00", [2]) == [
        ("sensor_fault", 2, "p_school")
    ]


def test_distinguishes_sensor_spike_from_burst_in_single_point_area(spark, tmp_path):
    readings = make_town_readings()
    readings.loc["2022-06-21 10:00":"2022-06-21 11:30", ["q_west", "p_school"]] += [
        40,
        -45,
    ]
    readings.loc["2022-06-28 09:00", ["q_west", "p_school"]] += [15, -80]
    readings.loc["2022-06-29 09:00", "p_school"] += 80
    tables = make_town_tables(readings) | {
        "pressure_points": [(2, 1, "school", "p_school")]
    }
    warehouse_dir = write_warehouse(spark, tmp_path, tables).location
    diagnoses = (
        pressure.breach_cause_diagnosis(spark, warehouse_dir).toArrow().to_pandas()
    )

    assert get_diagnoses_at(diagnoses, "2022-06-21 10:30", [2]) == [
        ("pipe_burst", 2, None)
    ]
    for spike_ts in ("2022-06-28 09:00", "2022-06-29 09:00"):
        assert get_diagnoses_at(diagnoses, spike_ts, [2]) == [
            ("sensor_fault", 2, "p_school")
        ]


def test_headroom_excludes_faulty_station_readings(spark, tmp_path):
    readings = make_town_readings()
    consumption = readings.q_east + readings.q_west - readings.q_mill
    static_drop, loss_coef = TOWN_PIPES["p_school"]
    expected_headroom = (
        100
        * np.sqrt((readings.p_east - static_drop - 100) / (loss_coef * consumption**2))
    ).min()
    readings.loc[["2022-06-20 09:00", "2022-06-25 20:00"], "p_east"] = [0.0, 100.0]
    tables = make_town_tables(readings) | {
        "stations": [(1, 1, "east", 0, "p_east", ["q_east"])]
    }
    headroom_df = pressure.pressure_headroom(
        spark, write_warehouse(spark, tmp_path, tables).location
    )
    (school,) = headroom_df.where("limits_area").collect()

    assert (school.point_id, school.n_times, school.n_left_out) == (2, len(readings), 2)
    assert school.max_flow_percent == pytest.approx(expected_headroom, rel=0.03)


def test_models_meet_accuracy_thresholds_on_sample_data(spark, data_dir):
    def compute_mae_ratio(result_df, model_col, baseline_col):
        errors = (
            result_df.toArrow()
            .to_pandas()
            .eval(f"a = {model_col} - measured\nb = {baseline_col} - measured")
        )
        mae = errors[["a", "b"]].dropna().abs().mean()
        return mae.a / mae.b

    warehouse_dir = str(data_dir / "sf0.01")
    forecast_df = pressure.day_ahead_pressure_forecast(spark, warehouse_dir)
    nonlinear_df = fitting.nonlinear_drop_model(spark, warehouse_dir)
    assert compute_mae_ratio(forecast_df, "forecast", "naive_forecast") <= 1.1
    assert compute_mae_ratio(nonlinear_df, "predicted", "linear_predicted") <= 1.25


def test_sustained_rise_without_faults_is_changed_operation(diagnosed):
    assert get_diagnoses_at(diagnosed, "2022-06-27 13:00", [1, 2]) == [
        ("changed_operation", 1, None),
        ("changed_operation", 2, None),
    ]


def test_late_breaches_are_attributed_to_drifting_sensor(diagnosed):
    late_breaches = diagnosed.query(
        "point_id == 3 and side == 'high' and start_ts >= '2022-06-29'"
    )
    assert set(late_breaches.suspect_signal) == {"p_harbour"}


def test_breaches_on_incident_free_days_are_normal_scatter(diagnosed):
    baseline_breaches = diagnosed.query("point_id != 3 and end_ts < '2022-06-21'")
    assert (baseline_breaches.cause == "normal_scatter").mean() > 0.95


def test_clustering_recovers_synthetic_profiles_regardless_of_partitioning(spark):
    rng = np.random.default_rng(8)
    profiles = rng.uniform(0, 2, (4, 24))[np.arange(41) % 4] + rng.normal(
        0, 0.05, (41, 24)
    )
    profiles_df = make_df(spark, SHAPES_SCHEMA, enumerate(profiles.tolist()))
    centroids = np.array(
        [profiles[cluster_id::4].mean(axis=0) for cluster_id in range(4)]
    )
    distances = np.linalg.norm(profiles - centroids[np.arange(41) % 4], axis=1)
    expected = [(area, area % 4, pytest.approx(distances[area])) for area in range(41)]

    assert collect_sorted_rows(cluster_profiles(profiles_df.coalesce(1))) == expected
    assert collect_sorted_rows(cluster_profiles(profiles_df.repartition(5))) == expected


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    profiles_df = make_df(
        spark, SHAPES_SCHEMA, [(area, [float(area % 2)] * 24) for area in (5, 6, 7)]
    )
    assert collect_sorted_rows(cluster_profiles(profiles_df)) == [
        (5, 0, 0),
        (6, 1, 0),
        (7, 0, 0),
    ]
    assert collect_sorted_rows(cluster_profiles(profiles_df.limit(0))) == []


def test_sample_areas_are_assigned_to_nearest_centroid(spark, data_dir):
    warehouse_dir = str(data_dir / "sf0.01")
    pattern = (
        validation.demand_pattern(spark, warehouse_dir)
        .where("NOT is_weekend")
        .toArrow()
        .to_pandas()
    )
    profiles = pattern.pivot(
        index="area_id", columns="hour_of_day", values="demand_factor"
    ).dropna()
    areas, clusters, distances = zip(
        *collect_sorted_rows(validation.demand_pattern_clusters(spark, warehouse_dir))
    )

    assert list(areas) == list(profiles.index)
    assert list(dict.fromkeys(clusters)) == [0, 1, 2, 3]
    centroids = profiles.groupby(np.array(clusters)).mean().to_numpy()
    min_distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids, axis=2
    ).min(axis=1)
    assert list(distances) == pytest.approx(min_distances, abs=0.01)
