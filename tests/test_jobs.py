"""Tests for jobs that persist results: reruns, interruptions, replays and late data."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from mainsight.operators.balance import flow_balance
from mainsight.operators.catalog import get_interpolation_methods
from mainsight.operators.ingest import extract_facts, raw_readings
from mainsight.plans import stages
from mainsight.plans.extract import ChunkedExtract
from mainsight.plans.refresh import RunSettings, refresh
from tests.builders import make_ts, collect_sorted_rows
from tests.compare import assert_same_rows


def test_resume_reruns_only_incomplete_or_stale_stages(odd, store, monkeypatch):
    def simulate_failure(*args, **kwargs):
        raise OSError("power cut")

    assert refresh(odd, store, last_stage="validate") == ["prepare", "validate"]
    assert refresh(odd, store, resume=True) == ["model"]
    assert refresh(odd, store, resume=True) == []
    assert {path.name for path in Path(store.folder).glob("[!_]*")} == {
        *(
            "unknown_methods",
            "raw_readings",
            "hourly_availability",
            "density_profile",
            "resampled",
        ),
        *("flows_without_data", "quality_codes", "flow_balance"),
        *(
            "rejected_points",
            "fit_report",
            "best_fits",
            "band_parameters",
            "predictions",
        ),
    }
    assert collect_sorted_rows(store.read("unknown_methods")) == [
        (n, "loop", "Linear") for n in (1, 2, 3)
    ]
    assert set(collect_sorted_rows(store.read("rejected_points"), "status")) == {
        ("no_area",),
        ("no_stations",),
    }

    expected_predictions = store.read(stages.PREDICTIONS).toArrow()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(stages, "flow_balance", simulate_failure)
        refresh(odd, store)
    assert refresh(odd, store, resume=True) == ["validate", "model"]
    assert_same_rows(store.read(stages.PREDICTIONS), expected_predictions)


def test_resume_with_changed_settings_reruns_affected_stages(odd, store, monkeypatch):
    for stage in (
        "run_prepare",
        "run_validate",
        "run_model",
        "stored_series",
        "stored_balance",
    ):
        monkeypatch.setattr(stages, stage, lambda *args: None)
    settings = RunSettings()
    refresh(odd, store, settings=settings)
    cases = [
        ({}, []),
        ({"model_period": (make_ts("06:00"), make_ts("18:00"))}, ["model"]),
        ({"pressure_limits": (250, 450)}, ["validate", "model"]),
        ({"end": date(2022, 7, 3)}, ["prepare", "validate", "model"]),
    ]
    for overrides, expected_stages in cases:
        settings = replace(settings, **overrides)
        assert refresh(odd, store, resume=True, settings=settings) == expected_stages
    other_warehouse = replace(odd, named={"signals": "other_signals"})
    assert len(refresh(other_warehouse, store, resume=True, settings=settings)) == 3


def test_chunked_extract_resumes_and_chunk_copy_is_idempotent(odd, store):
    assert ChunkedExtract(odd, store).run(max_chunks=1) == [date(2022, 7, 1)]
    resumed_extract = ChunkedExtract(odd, store)
    assert resumed_extract.run() == [date(2022, 7, day) for day in (3, 5, 7)]
    resumed_extract.copy(date(2022, 7, 3))

    assert resumed_extract.pending() == []
    expected_df = extract_facts(odd.facts, odd.signals, odd.config)
    assert_same_rows(resumed_extract.table.read().drop("chunk_start"), expected_df)
