"""Tests for converting facts to named readings and for approximate profiling of facts."""

import math
import random
from datetime import date, timedelta

from mainsight.operators import ingest
from mainsight.operators.transients import RANGE_PERCENTILES, compute_operating_ranges
from tests.builders import (
    INF,
    NAN,
    make_ts,
    make_df,
    collect_sorted_rows,
    make_config_rows,
)

BOOKING_DATE = make_ts("00:00")


def make_inputs(spark, facts):
    signals = [(1, 1, "T1"), (2, 1, "T2"), (3, 1, "T3"), (5, 1, "T1"), (6, 2, "T1")]
    config = make_config_rows(("T1", "old name"), ("T2", "b"), ("T1", "a"))
    return (
        make_df(spark, "measurements", facts),
        make_df(spark, "signals", signals),
        make_df(spark, "signal_config", config),
    )


def test_duplicates_are_averaged_under_last_configured_signal_name(spark):
    facts = [
        (1, BOOKING_DATE, make_ts("00:00"), 10.0),
        (5, BOOKING_DATE, make_ts("00:00"), 20.0),
    ]
    facts += [(2, BOOKING_DATE, make_ts("00:01"), 0.1)] * 3
    assert collect_sorted_rows(ingest.raw_readings(*make_inputs(spark, facts))) == [
        (1, "a", make_ts("00:00"), 15.0, 2),
        (1, "b", make_ts("00:01"), 0.1, 3),
    ]


def test_every_fact_is_valid_or_quarantined_with_first_failure_reason(spark):
    facts = [
        (1, BOOKING_DATE, make_ts("00:00") - timedelta(days=9), 1.0),
        (4, BOOKING_DATE - timedelta(days=1), None, None),
        (4, BOOKING_DATE, None, None),
        (3, BOOKING_DATE, None, None),
        (6, BOOKING_DATE, make_ts("00:00"), 1.0),
        (2, BOOKING_DATE, None, NAN),
        (1, BOOKING_DATE, make_ts("00:00"), -INF),
    ]
    tables = make_inputs(spark, facts)
    assert ingest.get_valid_facts(*tables).count() == 1
    assert collect_sorted_rows(
        ingest.get_quarantined_facts(ingest.classify_facts(*tables)),
        "signal_id",
        "reason",
    ) == [
        (1, "no_reading"),
        (2, "no_time"),
        (3, "not_configured"),
        (4, "before_start"),
        (4, "unknown_signal"),
        (6, "not_configured"),
    ]


def test_extraction_uses_inclusive_date_range_and_does_not_duplicate_facts(spark):
    facts = [
        (1, make_ts("00:00", day), make_ts("12:00", 9), float(day))
        for day in (1, 2, 2, 3, 4)
    ]
    extracted_df = ingest.extract_facts(
        *make_inputs(spark, facts), date(2022, 7, 2), date(2022, 7, 3)
    )
    assert collect_sorted_rows(extracted_df, "reading") == [(2.0,), (2.0,), (3.0,)]


def test_operating_ranges_are_within_rank_error_bounds(spark):
    rng = random.Random(1)
    readings = {
        1: [rng.expovariate(1) for _ in range(30_000)],
        2: [7.0],
        3: [1.0, 1.0, 2.0],
    }
    facts = [
        (signal_id, BOOKING_DATE, None, value)
        for signal_id, values in readings.items()
        for value in values
    ]
    facts += [
        (signal_id, BOOKING_DATE, None, invalid_value)
        for signal_id in (1, 4)
        for invalid_value in (None, NAN, INF)
    ]
    ranges = compute_operating_ranges(
        make_df(spark, "measurements", facts).repartition(5)
    ).collect()

    assert {row.signal_id for row in ranges} == set(readings)
    for row in ranges:
        sorted_values = sorted(readings[row.signal_id])
        n = len(readings[row.signal_id])
        assert (row.n_readings, row.min_reading, row.max_reading) == (
            n,
            sorted_values[0],
            sorted_values[-1],
        )
        for percentile in RANGE_PERCENTILES:
            min_rank = max(math.floor((percentile / 100 - 0.002) * n), 1)
            max_rank = min(math.ceil((percentile / 100 + 0.002) * n) + 1, n)
            assert (
                sorted_values[min_rank - 1]
                <= row[f"p{percentile:02d}"]
                <= sorted_values[max_rank - 1]
            )
