"""Tests that bound the shuffle volume of the large tables."""

import pytest

from mainsight.domain import SIGNAL_TIME_KEYS
from mainsight.models import diagnosis, evaluation
from mainsight.models.study import PressureStudy
from mainsight.operators.ingest import raw_readings, get_valid_facts
from mainsight.operators.topology import Topology
from mainsight.plans import stages
from mainsight.queries import preparation, validation
from mainsight.sources.store import Store
from mainsight.sources.warehouse import Warehouse
from tests.builders import make_ts, collect_sorted_rows
from tests.recorder import get_physical_plan
from tests.traffic import (
    N_FACTS,
    N_TIMESTAMPS,
    write_high_volume_warehouse,
    count_shuffled_rows,
)


@pytest.fixture(scope="module")
def busy(spark, tmp_path_factory):
    return write_high_volume_warehouse(spark, tmp_path_factory.mktemp("busy"))


def test_resampling_shuffles_facts_once(spark, busy):
    n_shuffled = count_shuffled_rows(
        spark, lambda: preparation.resample_frequencies(spark, busy.location)
    )
    assert N_FACTS <= n_shuffled < 1.1 * N_FACTS


def test_only_signal_name_lookup_adds_shuffle_without_broadcasts(shuffling, busy):
    n_shuffled = count_shuffled_rows(
        shuffling, lambda: preparation.resampled_series(shuffling, busy.location)
    )
    assert n_shuffled < 2.1 * N_FACTS


def test_training_shuffles_sites_instead_of_site_pairs(spark, busy):
    study = PressureStudy.of(busy)
    assert study.readings.count() == 6 * N_TIMESTAMPS
    assert count_shuffled_rows(spark, lambda: study.training_rows) < 7 * N_TIMESTAMPS


def test_dense_readings_are_written_without_repartitioning(spark, busy, store):
    busy.facts.selectExpr("*", "explode(sequence(1, 4))").selectExpr(
        "signal_id", "date_key", "ts + col * INTERVAL 1 MILLISECOND AS ts", "reading"
    ).createOrReplaceTempView("denser_facts")
    warehouse = Warehouse(spark, busy.location, {"measurements": "denser_facts"})
    assert (
        count_shuffled_rows(spark, lambda: stages.run_prepare(warehouse, store))
        < 2.1 * 4 * N_FACTS
    )


@pytest.mark.parametrize(
    "query",
    [preparation.interpolate_configured, preparation.interpolation_holdout_error],
)
def test_interpolation_shuffles_facts_once(spark, busy, query):
    assert (
        count_shuffled_rows(spark, lambda: query(spark, busy.location)) < 1.1 * N_FACTS
    )


def test_masking_join_does_not_recompute_quality_codes(shuffling, busy):
    study = PressureStudy.of(Warehouse(shuffling, busy.location))
    codes_df = validation.quality_codes_with_rules(shuffling, busy.location)
    masked_df = evaluation.evaluate_masked_fits(
        study.training_rows, study.topology, codes_df
    )
    assert "series_history.parquet" not in get_physical_plan(masked_df)


def test_wide_rows_are_not_shuffled_after_pivoting(spark, busy):
    n_shuffled = count_shuffled_rows(
        spark, lambda: preparation.raw_wide_rows(spark, busy.location)
    )
    assert n_shuffled < 2.1 * N_FACTS


def test_sensor_flagging_shuffles_history_once(shuffling, busy):
    study = PressureStudy.of(Warehouse(shuffling, busy.location))
    assert study.winners.count() == 3
    assert (
        count_shuffled_rows(shuffling, lambda: diagnosis.get_flagged_sensors(study))
        < 10 * N_TIMESTAMPS
    )


def test_site_readings_shuffle_packed_series(shuffling, busy):
    study = PressureStudy.of(Warehouse(shuffling, busy.location))
    assert (
        count_shuffled_rows(shuffling, lambda: study.sites.readings(study.series))
        < N_TIMESTAMPS
    )


def test_prepare_stage_shuffles_packed_facts_and_stored_readings(
    shuffling, busy, store
):
    warehouse = Warehouse(shuffling, busy.location)
    output_store = Store(shuffling, store.folder)
    input_dfs = warehouse.facts, warehouse.signals, warehouse.config
    assert (
        count_shuffled_rows(shuffling, lambda: raw_readings(*input_dfs)) < 0.1 * N_FACTS
    )
    # A dataset this small is still repartitioned before it is written.
    assert (
        count_shuffled_rows(
            shuffling, lambda: stages.run_prepare(warehouse, output_store)
        )
        < 1.1 * N_FACTS
    )


def test_both_band_rankings_share_one_shuffle(spark, busy):
    study = PressureStudy.of(busy)
    assert study.predictions.count() == 3 * N_TIMESTAMPS
    assert count_shuffled_rows(spark, lambda: study.band_parameters) == 3 * N_TIMESTAMPS


def test_stored_balance_is_joined_without_reshuffling_site_readings(spark, busy):
    study = PressureStudy.of(busy)
    hourly_df = busy.history.where("signal_name = 'pump0' AND minute(ts) = 0")
    balance_df = hourly_df.selectExpr("1L AS area_id", "ts", "7D AS consumption")

    def build_readings():
        return study.sites.readings(study.series, balance=balance_df)

    assert count_shuffled_rows(spark, build_readings) < N_TIMESTAMPS
    assert (
        build_readings().where("consumption = if(minute(ts) = 0, 7, 0)").count()
        == 6 * N_TIMESTAMPS
    )


def test_prediction_join_shuffles_codes_for_pressure_sensors_only(spark, busy, store):
    store.write_series(
        stages.QUALITY_CODES, busy.history.selectExpr(*SIGNAL_TIME_KEYS, "4 AS code")
    )
    pressure_exprs = [
        f"1D AS {name}"
        for name in ("measured", "predicted", "lower_bound", "upper_bound")
    ]
    gauge_df = busy.history.where("signal_name = 'gauge0'")
    store.write(
        stages.PREDICTIONS, gauge_df.selectExpr("0L AS point_id", "ts", *pressure_exprs)
    )
    joined_df = stages.read_predictions_with_codes(store, Topology.of(busy))

    assert collect_sorted_rows(joined_df, "code") == [(4,)] * N_TIMESTAMPS
    assert count_shuffled_rows(spark, lambda: joined_df) == 4 * N_TIMESTAMPS


def test_dense_quality_codes_are_written_without_repartitioning(spark, busy, store):
    n_rows = 120_000
    series_df = spark.range(n_rows).selectExpr(
        "1L AS network_id",
        "concat('gauge', id div 96) AS signal_name",
        "TIMESTAMP_NTZ'2022-07-01' + id % 96 * INTERVAL 15 MINUTES AS ts",
        "double(id) AS reading",
    )
    assert (
        count_shuffled_rows(spark, lambda: stages.run_validate(series_df, busy, store))
        < 1.1 * n_rows
    )
    assert store.read(stages.QUALITY_CODES).count() == n_rows


def test_interpolation_holdout_error_shuffles_packed_facts(shuffling, busy):
    query = preparation.interpolation_holdout_error
    assert (
        count_shuffled_rows(shuffling, lambda: query(shuffling, busy.location))
        < 0.1 * N_FACTS
    )


def test_filled_share_daily_shuffles_packed_facts(spark, busy):
    n_shuffled = count_shuffled_rows(
        spark, lambda: preparation.filled_share_daily(spark, busy.location)
    )
    assert n_shuffled < 0.1 * N_FACTS


def test_resampled_series_shuffles_packed_facts(shuffling, busy):
    n_shuffled = count_shuffled_rows(
        shuffling, lambda: preparation.resampled_series(shuffling, busy.location)
    )
    assert n_shuffled < 0.1 * N_FACTS


def test_sensor_flagging_shuffles_packed_history(spark, busy):
    study = PressureStudy.of(busy)
    assert study.winners.count() == 3
    assert (
        count_shuffled_rows(spark, lambda: diagnosis.get_flagged_sensors(study))
        < N_TIMESTAMPS
    )


def test_wide_rows_shuffle_packed_facts_in_both_passes(spark, busy):
    n_shuffled = count_shuffled_rows(
        spark, lambda: preparation.raw_wide_rows(spark, busy.location)
    )
    assert n_shuffled < 0.1 * N_FACTS
