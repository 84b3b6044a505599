"""Tests that incremental write volume scales with the changed data, not the table size."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from mainsight.cli import STREAMS
from mainsight.sources.store import Store
from tests.builders import (
    make_ts,
    make_df,
    quarter_hour_ts,
    run_selected_concurrently,
    make_config_rows,
    write_warehouse,
)

NETWORKS = (1, 2)
SIGNAL_NAMES = ("inlet", "gauge", "newcomer")
JOBS = ("fact_ingest", "hourly_counts", "resample", "quality_codes", "flow_balance")


def make_input_batch(source, network_ids, steps, signal_names=SIGNAL_NAMES[:2]):
    """Build one reading per signal and 15-minute step. Fact batches include one invalid row."""
    readings = [
        (n, name, quarter_hour_ts(step), 300.0 + step)
        for n in network_ids
        for name in signal_names
        for step in steps
    ]
    if source == "series_history":
        return readings
    facts = [
        (10 * n + SIGNAL_NAMES.index(name), make_ts("00:00"), ts, value)
        for n, name, ts, value in readings
    ]
    return [*facts, (10 * network_ids[0], make_ts("00:00"))]


@pytest.fixture(scope="module")
def twins(spark, tmp_path_factory):
    """Write two identical networks, each with one area whose ID equals the network ID."""
    config_entries = [(name, name, "Flow", None, "town") for name in SIGNAL_NAMES]
    tables = {
        "signals": [
            (10 * n + k, n, name)
            for n in NETWORKS
            for k, name in enumerate(SIGNAL_NAMES)
        ],
        "signal_config": [
            row
            for n in NETWORKS
            for row in make_config_rows(*config_entries, network=n)
        ],
        "areas": [(n, n, "town", "use") for n in NETWORKS],
        "series_history": make_input_batch("series_history", NETWORKS, range(200)),
    }
    return write_warehouse(spark, tmp_path_factory.mktemp("twins"), tables)


def count_rows_written(store, action) -> Counter:
    """Run an action and count the rows per network in the Parquet files it adds to the store."""
    existing_files = set(Path(store.folder).rglob("*.parquet"))
    action()
    new_files = set(Path(store.folder).rglob("*.parquet")) - existing_files
    return Counter(
        row.get("network_id") or row.get("area_id") or row["signal_id"] // 10
        for file in new_files
        for row in pq.ParquetFile(file).read().to_pylist()
    )


@pytest.fixture(scope="module")
def written(request, spark, twins, tmp_path_factory):
    """Run five batches through each job and count the rows that each batch writes."""

    def run_job(name):
        job = STREAMS[name](twins, Store(spark, str(tmp_path_factory.mktemp(name))))
        batches = {
            "history": make_input_batch(job.source, NETWORKS, range(200)),
            "morning": make_input_batch(job.source, [1], [200]),
            "daytime": make_input_batch(job.source, [1], range(201, 280)),
            "evening": make_input_batch(job.source, [1], [280]),
            "newcomer": make_input_batch(job.source, [1], [280], SIGNAL_NAMES[2:]),
        }

        def apply_batch(label):
            batch_df = job.transform(make_df(spark, job.source, batches[label]))
            return count_rows_written(job.store, lambda: job.apply(batch_df, label))

        return {label: apply_batch(label) for label in batches}

    return run_selected_concurrently(request, "name", run_job)


@pytest.mark.parametrize("name", JOBS)
def test_batch_writes_rows_only_for_affected_networks(written, name):
    history_counts, *incremental_counts = written[name].result().values()
    assert set(history_counts) == {1, 2}
    assert [set(counts) for counts in incremental_counts] == [{1}] * 4


@pytest.mark.parametrize("name", JOBS)
def test_rows_written_per_batch_do_not_grow_during_the_day(written, name):
    counts_by_batch = written[name].result()
    assert counts_by_batch["evening"][1] == counts_by_batch["morning"][1] <= 6
