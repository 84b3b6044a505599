"""Tests that operators which split hot keys across tasks match single-task results."""

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, lead, lit, percentile, spark_partition_id

from mainsight.domain import HOUR, QUARTER_HOUR
from mainsight.functions.clock import explode_time_grid
from mainsight.operators import joins, ordering
from mainsight.operators.spans import merge_spans, merge_steps
from tests.builders import make_ts, make_df, quarter_hour_ts, collect_sorted_rows
from tests.compare import assert_same_rows
from tests.recorder import get_physical_plan

EVENTS_SCHEMA = "key bigint, ts timestamp_ntz, value bigint"


@pytest.fixture(scope="module")
def events(spark):
    """Build events for a hot key, a sparse key with rows many blocks apart and a single-row key."""
    rng = random.Random(9)
    minutes_by_key = {
        1: rng.sample(range(600), 400),
        2: rng.sample(range(90_000), 12),
        3: [60],
    }
    rows = [
        (key, make_ts("00:00") + timedelta(minutes=minute), rng.randrange(5))
        for key in minutes_by_key
        for minute in minutes_by_key[key]
    ]
    return make_df(spark, EVENTS_SCHEMA, rows)


def test_lag_and_lead_cross_block_boundaries(events):
    window = Window.partitionBy("key").orderBy("ts")
    expected_df = events.withColumns(
        {"a": lag("value").over(window), "b": lead("value").over(window)}
    )
    assert_same_rows(
        ordering.with_lag_lead(events, ["key"], "value", HOUR, a=-1, b=1), expected_df
    )


def test_as_of_join_matches_latest_update_regardless_of_age(events):
    updates_df = events.where("value < 2")
    probe_df = events.withColumn("value", lit(None))
    update_rows = collect_sorted_rows(updates_df)
    expected = [
        (
            key,
            ts,
            max(
                ((t, v) for k, t, v in update_rows if k == key and t <= ts),
                default=(0, None),
            )[1],
        )
        for key, ts in collect_sorted_rows(events, "key", "ts")
    ]
    assert (
        collect_sorted_rows(
            ordering.as_of_join(updates_df.union(probe_df), ["key"], "value", HOUR)
        )
        == expected
    )


def test_distributed_ranking_matches_window_ranks_and_exact_percentiles(
    events, monkeypatch
):
    expected_df = ordering.with_rank(events, ["key"], ["value", "ts"])
    monkeypatch.setattr(ordering, "MAX_GROUP_ROWS", 10)
    ranked_df = ordering.with_rank(events, ["key"], ["value", "ts"])

    assert_same_rows(ranked_df, expected_df)
    assert_same_rows(
        ranked_df.groupBy("key").agg(
            ordering.ranked_percentile("value", 0.37).alias("p")
        ),
        events.groupBy("key").agg(percentile("value", 0.37).alias("p")),
    )


def test_consecutive_steps_merge_across_multiple_days(spark):
    rng = random.Random(10)
    steps = [step for step in range(900) if 200 < step < 600 or rng.random() < 0.7]
    consecutive_groups = groupby(enumerate(steps), lambda pair: pair[1] - pair[0])
    runs = [[step for _, step in run] for _, run in consecutive_groups]
    df = make_df(
        spark, EVENTS_SCHEMA, [(1, quarter_hour_ts(step), 1) for step in steps]
    )
    assert collect_sorted_rows(
        merge_steps(df, ["key"], {"value": F.sum}, QUARTER_HOUR)
    ) == [
        (1, quarter_hour_ts(run[0]), quarter_hour_ts(run[-1] + 1), len(run))
        for run in runs
    ]


def test_merge_spans_gap_tolerance_is_inclusive(spark):
    intervals = [
        ("00:00", "05:00"),
        ("01:00", "02:00"),
        ("06:00", "06:00"),
        ("07:00:01", "08:00"),
    ]
    spans_df = make_df(
        spark,
        "key bigint, start_ts timestamp_ntz, end_ts timestamp_ntz",
        [(1, make_ts(start), make_ts(end)) for start, end in intervals],
    )
    assert collect_sorted_rows(merge_spans(spans_df, ["key"], {}, HOUR)) == [
        (1, make_ts("00:00"), make_ts("06:00")),
        (1, make_ts("07:00:01"), make_ts("08:00")),
    ]


@pytest.fixture
def sixteen_tasks(spark):
    """Create a session with 16 shuffle partitions, no AQE and a near-zero broadcast threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "5")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_broadcast_depends_on_byte_size_not_row_count(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2KB")
    assert joins.Lookup(session.range(100)).is_small
    assert not joins.Lookup(
        session.range(1).selectExpr("repeat('x', 2100) AS remark")
    ).is_small


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_shuffle_lookup_distributes_hot_keys_and_matches_plain_join(sixteen_tasks, how):
    df = sixteen_tasks.range(6000).selectExpr("id % 3 AS key", "id AS ts")
    lookup_df = make_df(
        sixteen_tasks, "key bigint, name string", [(0, "a"), (0, "b"), (9, "c")]
    )
    joined_df = joins.Lookup(lookup_df).attach_to(df, ["key"], how)

    assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    assert largest_partition_share(joined_df) < 0.2


def test_fan_out_distributes_hot_key_across_partitions(sixteen_tasks):
    times_df = sixteen_tasks.range(12).selectExpr("id % 3 AS key", "id AS ts")
    members_df = sixteen_tasks.range(10_000).selectExpr(
        "if(id < 5, 1L, 0L) AS key", "id AS member"
    )
    grid_df = joins.Lookup(members_df).fan_out(times_df, "key")

    assert_same_rows(grid_df, times_df.join(members_df, "key"))
    assert largest_partition_share(grid_df) < 0.2


def test_broadcast_fan_out_is_not_coalesced_into_one_partition(spark):
    times_df = spark.range(600).selectExpr("0L AS key", "id % 300 AS ts").distinct()
    members_df = spark.range(50).selectExpr("0L AS key", "id AS member")
    assert (
        largest_partition_share(joins.Lookup(members_df).fan_out(times_df, "key")) < 0.5
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_salts_only_hot_keys_and_matches_plain_join(spark, how):
    df = spark.range(3000).selectExpr(
        "int(if(id < 2000, 7, nullif(id, 2500))) AS key", "id"
    )
    lookup_df = spark.range(2600).selectExpr("id AS key", "-id AS value")
    joined_df = joins.salted_join(df, lookup_df, ["key"], "id", how)

    assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    assert "CASE WHEN (xxhash64(key" in get_physical_plan(joined_df)
    assert "salt" not in get_physical_plan(
        joins.salted_join(df.where("id > 1990"), lookup_df, ["key"], "id")
    )


def test_time_grid_spanning_multiple_chunks_has_no_gaps_or_duplicates(spark):
    spans_df = make_df(
        spark,
        "first timestamp_ntz, last timestamp_ntz",
        [(make_ts("00:01"), quarter_hour_ts(2001))],
    )
    grid_df = explode_time_grid(spans_df, "ts", "first", "last", QUARTER_HOUR)
    assert collect_sorted_rows(grid_df, "ts") == [
        (quarter_hour_ts(step),) for step in range(1, 2002)
    ]
