"""Run the batch stages sequentially, with support for resuming an interrupted run."""

import logging
from dataclasses import dataclass
from datetime import date, datetime

from mainsight.domain import (
    EXTRACT_START,
    MAX_PRESSURE,
    MIN_PRESSURE,
    MODEL_PERIOD,
    ZERO_TOLERANCE,
)
from mainsight.models.study import PressureStudy
from mainsight.operators.topology import Topology
from mainsight.plans import stages
from mainsight.sources.journal import Journal
from mainsight.sources.store import Store
from mainsight.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = ("prepare", "validate", "model")


@dataclass(frozen=True)
class RunSettings:
    """Configuration for a batch run.

    Attributes:
        start, end: the inclusive range of booking dates to extract; open-ended if `end` is None.
        pressure_limits: the minimum and maximum pressure in kPa that is coded as good.
        model_period: the exclusive bounds of the time range to model.
    """

    start: date = EXTRACT_START
    end: date | None = None
    pressure_limits: tuple[float, float] = (MIN_PRESSURE, MAX_PRESSURE)
    model_period: tuple[datetime, datetime] = MODEL_PERIOD

    def __post_init__(self):
        ranges = (
            (self.start, self.end or self.start),
            self.pressure_limits,
            self.model_period,
        )
        if any(low > high for low, high in ranges):
            raise ValueError(f"a range ends before it starts: {self}")


def _prepare(warehouse: Warehouse, store: Store, settings: RunSettings) -> None:
    stages.run_prepare(warehouse, store, settings.start, settings.end)


def _validate(warehouse: Warehouse, store: Store, settings: RunSettings) -> None:
    stages.run_validate(
        stages.stored_series(store),
        warehouse,
        store,
        settings.pressure_limits,
        ZERO_TOLERANCE,
    )


def _model(warehouse: Warehouse, store: Store, settings: RunSettings) -> None:
    study = PressureStudy(
        stages.stored_series(store),
        warehouse.config,
        Topology.of(warehouse),
        balance=stages.stored_balance(store),
        period=settings.model_period,
        flow_tolerance=ZERO_TOLERANCE,
    )
    stages.run_model(study, store)


def refresh(
    warehouse: Warehouse,
    store: Store,
    last_stage: str = STAGES[-1],
    resume: bool = False,
    settings: RunSettings = RunSettings(),
) -> list[str]:
    """Run the stages up to `last_stage`, each on the stored output of the previous stage.

    Each stage's start and completion are journalled. With `resume`, a stage is skipped if it has
    completed with the same source and settings since it or any upstream stage last started. This
    prevents reuse of partial, stale or differently configured output. Returns the names of the
    stages that ran.
    """
    if last_stage not in STAGES:
        raise ValueError(f"the stages are {STAGES}, not {last_stage!r}")
    stage_specs = {
        "prepare": (_prepare, [warehouse.describe(), settings.start, settings.end]),
        "validate": (_validate, [*map(float, settings.pressure_limits)]),
        "model": (_model, settings.model_period),
    }
    journal = Journal(store.spark, store.path("_stages"))
    executed_stages = []
    latest_start = 0
    for name in STAGES[: STAGES.index(last_stage) + 1]:
        run_stage = stage_specs[name][0]
        params = [*map(str, stage_specs[name][1])]
        latest_start = max(latest_start, journal.position(f"{name}-started"))
        finish_entry = journal.latest(f"{name}-finished")
        is_up_to_date = (
            finish_entry.get("choices") == params
            and finish_entry["number"] > latest_start
        )
        if resume and not executed_stages and is_up_to_date:
            log.info("stage %s has already finished", name)
            continue
        log.info("stage %s starts", name)
        journal.append(f"{name}-started")
        run_stage(warehouse, store, settings)
        journal.append(f"{name}-finished", choices=params)
        log.info("stage %s has finished", name)
        executed_stages.append(name)
    return executed_stages
