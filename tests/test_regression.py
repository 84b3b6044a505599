"""Tests for least squares, ridge, Huber and quantile regression against NumPy reference solutions."""

from itertools import combinations

import numpy as np
import pytest

from mainsight.domain import FIT_KEYS
from mainsight.models import fits, robust
from mainsight.models.least_squares import merge_summaries, summarise
from tests.builders import make_df, quarter_hour_ts, collect_sorted_rows

TRAINING_SCHEMA = (
    "point_id bigint, station_id bigint, regime string, ts timestamp_ntz, "
    "squared_flows array<double>, pressure_drop double"
)


def make_training_df(spark, datasets):
    rows = [
        (
            point_id,
            1,
            "Flow",
            quarter_hour_ts(step),
            list(map(float, features)),
            float(pressure_drop),
        )
        for point_id, (x, y) in enumerate(datasets)
        for step, (features, pressure_drop) in enumerate(zip(x, y))
    ]
    return make_df(spark, TRAINING_SCHEMA, rows).repartition(4)


def solve_models(summaries_df):
    models = sorted(
        fits.fit_models(summaries_df).collect(), key=lambda model: model.point_id
    )
    return [
        [model.intercept, *model.coefficients, model.mse, model.r2] for model in models
    ]


def test_least_squares_matches_full_rank_and_collinear_examples(spark):
    features = ([[1, 1], [1, 9], [4, 1], [4, 9]], [[1, 1], [1, 1], [4, 4], [4, 4]])
    datasets = [(x, [11, 33, 15, 41]) for x in features]
    full_rank, collinear = solve_models(
        summarise(make_training_df(spark, datasets), FIT_KEYS)
    )
    assert full_rank == pytest.approx([5, 2, 3, 1, 1 - 1 / 154])
    assert collinear == pytest.approx([20, 1, 1, 145, 1 - 145 / 154])


@pytest.fixture(scope="module")
def awkward():
    """Return datasets of varying size with constant, duplicate and nearly collinear features."""
    rng = np.random.default_rng(2)
    datasets = []
    for n_rows in (1, 2, 3, 40, 500):
        a, b = rng.uniform(200, 900, (2, n_rows)) ** 2
        near_collinear = a * rng.normal(1, 1e-4, n_rows)
        for columns in (
            [a],
            [a, b, a],
            [a, np.full(n_rows, 0.1), 0 * a],
            [a, near_collinear, b],
        ):
            datasets.append((np.c_[*columns], 9 + 1e-4 * a + rng.normal(0, 1, n_rows)))
    return datasets


def standardise(x):
    scale = np.where(x.std(axis=0) > 1e-9 * x.mean(axis=0), x.std(axis=0), np.inf)
    return (x - x.mean(axis=0)) / scale, scale


def min_norm_least_squares(x, y):
    z, scale = standardise(x)
    slopes = np.linalg.lstsq(z, y - y.mean(), rcond=1e-6)[0] / scale
    return np.r_[y.mean() - x.mean(axis=0) @ slopes, slopes]


def test_fits_match_numpy_regardless_of_partitioning_and_batching(spark, awkward):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    train_df = make_training_df(session, awkward)
    partials = [
        summarise(train_df.where(f"hour(ts) % 2 = {parity}"), FIT_KEYS)
        for parity in (0, 1)
    ]

    for summaries_df in (
        summarise(train_df, FIT_KEYS),
        merge_summaries(partials[0].union(partials[1]), FIT_KEYS),
    ):
        for model, (x, y) in zip(solve_models(summaries_df), awkward, strict=True):
            assert model[:-2] == pytest.approx(
                min_norm_least_squares(x, y), rel=1e-6, abs=1e-12
            )


def test_ridge_solves_penalised_normal_equations(spark, awkward):
    result_df = fits.fit_ridge_models(
        summarise(make_training_df(spark, awkward), FIT_KEYS), percents=[10]
    )
    expected = []
    for x, y in awkward:
        z, scale = standardise(x)
        penalised_gram = z.T @ z / len(y) + 0.1 * np.eye(len(scale))
        expected.extend(np.linalg.solve(penalised_gram, z.T @ y / len(y)) / scale)
    actual = [
        row[-1]
        for row in collect_sorted_rows(result_df, "point_id", "slot", "coefficient")
    ]
    assert actual == pytest.approx(expected, rel=1e-8, abs=1e-15)


@pytest.fixture(scope="module")
def spiky():
    """Return linear datasets with outliers and redundant second and third features."""
    rng = np.random.default_rng(4)
    datasets = []
    for n_rows, noise in ((1, 1), (2, 1), (5, 20), (30, 0), (120, 2)):
        a = rng.uniform(10, 30, n_rows) ** 2
        spikes = 300 * (rng.random(n_rows) < 0.08)
        pressure_drops = 4 + 0.02 * a + rng.normal(0, noise, n_rows) + spikes
        datasets.append((np.c_[a, 2 * a, np.ones(n_rows)], pressure_drops))
    return datasets


@pytest.fixture(params=[robust.PART_ROWS, 70], ids=["in one task", "across tasks"])
def part_rows(request, monkeypatch):
    monkeypatch.setattr(robust, "PART_ROWS", request.param)


def huber_loss(residuals):
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= 5, abs_residuals**2 / 2, 5 * (abs_residuals - 2.5)
    ).mean()


def min_huber_loss(x, y):
    design = np.c_[np.ones(len(y)), x]
    weights = np.ones(len(y))
    for _ in range(2000):
        sqrt_weights = np.sqrt(weights)
        residuals = (
            y
            - design
            @ np.linalg.lstsq(design * sqrt_weights[:, None], y * sqrt_weights)[0]
        )
        weights = 5 / np.maximum(np.abs(residuals), 5)
    return huber_loss(residuals)


@pytest.mark.usefixtures("part_rows")
def test_huber_fits_reach_reference_irls_loss(spark, spiky):
    train_df = make_training_df(spark, spiky)
    models = robust.huber_fits(train_df, summarise(train_df, FIT_KEYS)).collect()

    assert len(models) == len(spiky)
    for model in models:
        x, y = spiky[model.point_id]
        assert model.mean_loss == pytest.approx(
            huber_loss(y - model.intercept - x @ model.coefficients)
        )
        assert model.mean_loss <= min_huber_loss(x[:, 0], y) * 1.001 + 1e-6


def pinball_loss(residuals, quantile):
    return np.maximum(quantile * residuals, (quantile - 1) * residuals).mean()


def min_pinball_loss(x, y, quantile):
    """Find the minimum loss by trying all point pairs, since an optimal line passes through one pair."""
    lines = (
        y[i] + (y[j] - y[i]) / (x[j] - x[i]) * (x - x[i])
        for i, j in combinations(range(len(y)), 2)
    )
    return min((pinball_loss(y - line, quantile) for line in lines), default=0)


@pytest.mark.usefixtures("part_rows")
def test_quantile_fits_reach_minimum_pinball_loss(spark, spiky):
    train_df = make_training_df(spark, spiky)
    models = robust.quantile_fits(train_df, summarise(train_df, FIT_KEYS)).collect()

    assert len(models) == 2 * len(spiky)
    for model in models:
        (x, y), quantile = spiky[model.point_id], model.quantile_percent / 100
        residuals = y - model.intercept - x @ model.coefficients
        assert model.mean_loss == pytest.approx(
            pinball_loss(residuals, quantile), abs=1e-10
        )
        assert model.mean_loss <= min_pinball_loss(x[:, 0], y, quantile) * 1.01 + 0.001


def test_overflow_in_one_fit_does_not_affect_other_fits(spark):
    valid_dataset = ([[1], [2], [3]], [2, 4, 6])
    train_df = make_training_df(
        spark, [([[1], [np.inf], [3]], [1, 2, 3]), valid_dataset]
    )
    models = collect_sorted_rows(
        robust.huber_fits(train_df, summarise(train_df, FIT_KEYS)),
        "point_id",
        "mean_loss",
    )
    assert models == [(0, np.inf), (1, pytest.approx(0))]


@pytest.mark.parametrize("fit", [robust.huber_fits, robust.quantile_fits])
def test_overflow_in_any_partition_matches_single_partition_result(
    spark, fit, monkeypatch
):
    def make_overflow_dataset(row_index):
        return [[np.inf if a == row_index else a] for a in range(40)], [
            2.0 * a for a in range(40)
        ]

    train_df = make_training_df(spark, map(make_overflow_dataset, range(6)))
    baseline_df = fit(train_df, summarise(train_df, FIT_KEYS)).select(
        "point_id", "n_rows", "mean_loss"
    )
    expected = collect_sorted_rows(baseline_df)
    monkeypatch.setattr(robust, "PART_ROWS", 10)

    assert not train_df.where(
        "squared_flows[0] > 40 AND pmod(xxhash64(ts), 4) > 0"
    ).isEmpty()
    assert {loss for _, _, loss in expected} == {np.inf}
    assert (
        collect_sorted_rows(
            fit(train_df, summarise(train_df, FIT_KEYS)), *baseline_df.columns
        )
        == expected
    )
