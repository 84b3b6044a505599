"""Tests for hourly availability, its box plot statistics and outage detection."""

import pytest

from mainsight.operators import availability
from tests.builders import (
    make_ts,
    collect_column,
    make_df,
    collect_sorted_rows,
    make_config_rows,
)


@pytest.fixture(scope="module")
def hours(spark):
    hourly_counts = {"a": [60, 58, 0, 56, 60], "b": [0, 1, 0, 0, 0]}
    rows = [
        (1, name, make_ts(f"{hour:02d}:{minute:02d}"), 1.0)
        for name, counts in hourly_counts.items()
        for hour, count in enumerate(counts)
        for minute in range(count)
    ]
    return availability.hourly_availability(make_df(spark, "series_history", rows))


def test_empty_hours_are_listed_as_unavailable(hours):
    available = collect_column(hours, "available", ["signal_name", "hour_start"])
    assert available == [1, 1, 0, 1, 1] + [0, 1, 0, 0, 0]


def test_density_profile_has_quartiles_whiskers_and_zeros_for_signals_without_data(
    spark, hours
):
    config = make_config_rows(("G", "ghost"), ("G2", "ghost")) + make_config_rows(
        ("A", "a"), network=2
    )
    assert collect_sorted_rows(
        availability.density_profile(hours, make_df(spark, "signal_config", config))
    ) == [
        (1, "a", 5, 56, 58, 60, 56, 60, 1, 2),
        (1, "b", 5, 0, 0, 0, 0, 0, 1, 0),
        (1, "ghost", 5, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_distinguishes_network_outages_from_sensor_outages(hours):
    assert collect_sorted_rows(availability.find_outage_periods(hours)) == [
        (1, "a", make_ts("02:00"), make_ts("03:00"), 1, 1, "inner"),
        (1, "b", make_ts("00:00"), make_ts("01:00"), 1, 0, "leading"),
        (1, "b", make_ts("02:00"), make_ts("05:00"), 3, 1, "trailing"),
    ]
