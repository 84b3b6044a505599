"""Tests for empirical prediction bands."""

import numpy as np
import pytest

from mainsight.models import bands
from mainsight.operators import ordering
from tests.builders import collect_column, make_df, quarter_hour_ts, collect_sorted_rows
from tests.compare import assert_same_rows

PREDICTIONS_SCHEMA = (
    "point_id bigint, ts timestamp_ntz, predicted double, measured double"
)
EXAMPLE = [(200, 220), (220, 198), (300, 300), (400, 320), (420, 441), (500, 475)]


def predictions(spark, *pairs_by_point):
    rows = [
        (point_id, quarter_hour_ts(step), *pair)
        for point_id, pairs in enumerate(pairs_by_point)
        for step, pair in enumerate(pairs)
    ]
    return make_df(spark, PREDICTIONS_SCHEMA, rows)


def compute_bands(df):
    classes_df = bands.assign_prediction_classes(df)
    return bands.with_bands_by_rank(df, classes_df, bands.band_parameters(classes_df))


def test_classes_have_fixed_size_and_break_ties_by_timestamp(spark):
    classes_df = bands.assign_prediction_classes(predictions(spark, [(300, 290)] * 11))
    assert collect_column(classes_df, "class_id") == [0, 0, 0, 1, 1, 1, 2, 2, 2, 3, 3]


def test_band_parameters_match_worked_example(spark):
    parameters_df = bands.band_parameters(
        bands.assign_prediction_classes(predictions(spark, EXAMPLE))
    )
    assert [row[3:] for row in collect_sorted_rows(parameters_df)] == [
        pytest.approx((210, 0, 0.09, -0.09)),
        pytest.approx((350, 0.1, 0.09, -0.09)),
        pytest.approx((460, 0, 0.045, -0.045)),
    ]


def test_bands_are_interpolated_between_classes_by_rank(spark):
    rows = collect_sorted_rows(
        compute_bands(predictions(spark, EXAMPLE)), "ts", "lower_bound", "upper_bound"
    )
    _, lower, upper = zip(*rows)
    assert lower == pytest.approx([182, 192.8667, 253, 343.3333, 380.8, 477.5])
    assert upper == pytest.approx([218, 232.4667, 307, 403.3333, 431.2, 522.5])


def test_bands_for_new_predictions_interpolate_by_value_and_clamp_at_endpoints(spark):
    parameters_df = bands.band_parameters(
        bands.assign_prediction_classes(predictions(spark, EXAMPLE))
    )
    new_df = predictions(spark, [(100, 0), (220, 0), (1000, 0), (None, 0)], [(300, 0)])
    limits_df = bands.with_bands_by_value(
        new_df, bands.build_value_knots(parameters_df)
    )
    expected = [9, 21.37143, 45, None, None]
    assert collect_column(limits_df, "limit_low", ["point_id", "ts"]) == pytest.approx(
        expected
    )


def test_preserves_rows_with_zero_or_null_predictions(spark):
    df = predictions(spark, [(0, 5), (None, 5), (100, 90)], [(0, 5)])
    expected = [0, None, 10, None]
    assert collect_column(
        compute_bands(df), "limit_low", ["point_id", "ts"]
    ) == pytest.approx(expected)


@pytest.fixture(scope="module")
def histories():
    """Return a long history with a third of its predictions tied, and two degenerate short ones."""
    rng = np.random.default_rng(6)
    predicted = np.where(rng.random(6000) < 0.33, 300, rng.uniform(200, 400, 6000))
    long_history = list(zip(predicted, predicted + rng.normal(0, 5, 6000)))
    return [long_history, [(250, 251)], [(0, 1), (0, 2), (None, 3)]]


def test_bands_are_unchanged_when_point_is_split_across_tasks(
    spark, histories, monkeypatch
):
    df = predictions(spark, *histories)
    single_task_result = compute_bands(df).toArrow()
    monkeypatch.setattr(ordering, "MAX_GROUP_ROWS", 100)
    assert_same_rows(compute_bands(df), single_task_result)


def test_approximate_classes_have_exact_aggregates_and_bounded_rank_error(
    spark, histories
):
    classes = bands.approximate_band_parameters(
        predictions(spark, *histories)
    ).collect()
    predicted, measured = np.array(histories[0]).T
    factors = (predicted - measured) / predicted

    assert sorted(row[4:] for row in classes if row.point_id) == [
        (1, 250, -0.004, 0, 0),
        (2, 0, None, None, None),
    ]
    assert sum(row.n_rows for row in classes if not row.point_id) == len(predicted)
    for row in (row for row in classes if not row.point_id):
        class_factors = factors[
            (predicted >= row.min_prediction) & (predicted <= row.max_prediction)
        ]
        assert (row.n_rows, row.avg_factor) == (
            len(class_factors),
            pytest.approx(class_factors.mean()),
        )
        assert np.mean(predicted < row.min_prediction) >= row.class_id / 5 - 0.01
        assert np.mean(predicted < row.max_prediction) <= (row.class_id + 1) / 5 + 0.01
        assert np.mean(
            class_factors <= row.avg_factor + row.spread_low
        ) == pytest.approx(0.95, abs=0.01)
        assert np.mean(
            class_factors <= row.avg_factor + row.spread_high
        ) == pytest.approx(0.05, abs=0.01)
