"""Tests for physical plan scalability and empty input handling."""

import re
from dataclasses import replace

import pytest

from mainsight.cli import QUERIES
from mainsight.operators.ingest import extract_facts, get_valid_facts
from mainsight.queries import preparation, pressure, validation
from mainsight.sources.warehouse import Warehouse
from tests.builders import run_selected_concurrently, write_warehouse
from tests.recorder import assert_scalable_plans, get_physical_plan


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, plans, tmp_path_factory):
    """Run each query on empty tables, capturing its rows and its final and intermediate plans."""
    empty_warehouse = write_warehouse(spark, tmp_path_factory.mktemp("empty"), {})
    return run_selected_concurrently(
        request,
        "name",
        lambda name: plans.run(lambda: QUERIES[name](spark, empty_warehouse.location)),
    )


@pytest.fixture(scope="module")
def without_broadcasts(request, shuffling, odd, plans):
    return run_selected_concurrently(
        request,
        "name",
        lambda name: plans.run(lambda: QUERIES[name](shuffling, odd.location)),
    )


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_empty_input_returns_empty_result(on_empty_tables, name):
    rows, _ = on_empty_tables[name].result()
    assert rows.num_rows == 0


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plans_avoid_cross_joins_single_partitions_and_row_wise_udfs(
    on_empty_tables, name
):
    assert_scalable_plans(on_empty_tables[name].result()[1])


def test_pressure_bands_scan_history_twice(spark, odd, plans):
    _, all_plans = plans.run(lambda: pressure.pressure_bands(spark, odd.location))
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^]]*signal_name[^]]*reading", str(all_plans)
            )
        )
        == 2
    )


def test_quality_codes_shuffle_series_once_without_broadcasts(shuffling, odd):
    plan = get_physical_plan(validation.quality_codes(shuffling, odd.location))
    above_join, _, below_join = plan.partition("SortMergeJoin")
    assert "Window" in above_join and "Exchange" not in above_join
    assert below_join.count("Exchange") == 2


def test_raw_readings_shuffle_only_for_aggregation(spark, odd):
    plan = get_physical_plan(preparation.raw_readings(spark, odd.location))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan


def test_date_key_filter_prunes_partitions(spark, odd, tmp_path):
    odd.facts.write.partitionBy("date_key").parquet(
        str(tmp_path / "measurements.parquet")
    )
    facts_df = Warehouse(spark, str(tmp_path)).facts
    extracted_df = extract_facts(facts_df, odd.signals, odd.config)

    assert re.search(
        r"PartitionFilters: \[[^\]]*date_key#\d+ >= 2022-07-01",
        get_physical_plan(extracted_df),
    )
    assert (
        extracted_df.count()
        == extract_facts(odd.facts, odd.signals, odd.config).count()
    )
