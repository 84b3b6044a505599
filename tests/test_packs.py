"""Tests that packing rows for a shuffle and unpacking them is lossless."""

import random
from datetime import datetime, timedelta

import pytest

from mainsight.domain import DAY, SIGNAL_KEYS
from mainsight.operators.blocks import in_blocks
from mainsight.operators.joins import Lookup
from mainsight.operators.packs import join_lookup_packed, partition_signals_by_block
from tests.builders import make_ts, make_df


@pytest.fixture(scope="module")
def jumbled(shuffling):
    """Return unordered rows with a hot key, duplicates, nulls in every column and a pre-epoch timestamp."""
    rows = [
        (1, "hot", make_ts("00:00") + timedelta(seconds=97 * n), n / 7)
        for n in range(2000)
    ]
    rows += [
        (2, "rare", make_ts("08:00"), value) for value in (1.0, 1.0, None, float("inf"))
    ]
    rows += [
        (None, "rare", make_ts("08:00"), 2.0),
        (2, None, make_ts("08:00"), 3.0),
        (2, "rare", None, 4.0),
    ]
    rows += [(2, "rare", datetime(1969, 12, 31, 23, 59, 59, 999_999), float("nan"))]
    random.Random(4).shuffle(rows)
    return make_df(shuffling, "series_history", rows)


def assert_identical(actual_df, expected_df):
    actual_df = actual_df.select(expected_df.columns)
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )


def test_packed_partitioning_matches_unpacked_blocks(jumbled):
    assert_identical(partition_signals_by_block(jumbled), in_blocks(jumbled))


def test_blocks_are_recomputed_for_different_block_length(jumbled):
    assert_identical(
        in_blocks(partition_signals_by_block(jumbled), DAY), in_blocks(jumbled, DAY)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_packed_join_matches_regular_join(shuffling, jumbled, how):
    lookup_rows = [
        (1, "hot", "a"),
        (1, "hot", "b"),
        (2, "rare", None),
        (None, "rare", "c"),
    ]
    lookup_df = make_df(
        shuffling, "network_id bigint, signal_name string, note string", lookup_rows
    )
    joined_df = join_lookup_packed(jumbled, Lookup(lookup_df), SIGNAL_KEYS, how)
    assert_identical(joined_df, jumbled.join(lookup_df, SIGNAL_KEYS, how))
