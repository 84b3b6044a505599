"""The three batch stages: prepare, validate and model. Each overwrites all of its outputs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from mainsight.domain import (
    SIGNAL_TIME_KEYS,
    EXTRACT_START,
    MAX_PRESSURE,
    MIN_PRESSURE,
    SIGNAL_KEYS,
)
from mainsight.models.bands import BAND_COLUMNS
from mainsight.models.fits import fit_report
from mainsight.models.study import PressureStudy
from mainsight.operators.availability import density_profile, hourly_availability
from mainsight.operators.balance import BALANCE_SCHEMA, flow_balance
from mainsight.operators.catalog import get_interpolation_methods, unknown_methods
from mainsight.operators.completeness import flows_without_data
from mainsight.operators.ingest import filter_by_booking_date, raw_readings
from mainsight.operators.joins import Lookup
from mainsight.operators.packs import join_lookup_packed, partition_signals_by_block
from mainsight.operators.quality import quality_codes
from mainsight.operators.resampling import resample
from mainsight.operators.topology import Topology, get_point_status
from mainsight.plans.scoring import save_models
from mainsight.sources.daily_table import get_distinct_days
from mainsight.sources.store import FEW_DAYS, Store, needs_repartition
from mainsight.sources.warehouse import SCHEMAS, Warehouse

RESAMPLED = "resampled"
QUALITY_CODES = "quality_codes"
FLOW_BALANCE = "flow_balance"
FIT_REPORT = "fit_report"
PREDICTIONS = "predictions"

_CODES_SCHEMA = "network_id bigint, signal_name string, ts timestamp_ntz, code int"


def report_unknown_methods(config: DataFrame, store: Store) -> DataFrame:
    """Store and log the signals that cannot be interpolated."""
    message = "signals with an unknown interpolation method"
    return store.report("unknown_methods", unknown_methods(config), message)


def report_flows_without_data(
    series: DataFrame, config: DataFrame, store: Store
) -> DataFrame:
    """Store and log the flow meters without data, which always count as 0 in a balance."""
    message = "configured flow signals without data"
    return store.report(
        "flows_without_data", flows_without_data(series, config), message
    )


def report_rejected_points(checked_points: DataFrame, store: Store) -> DataFrame:
    """Store and log the points that cannot be modelled, with the reason."""
    rejected = checked_points.where("status != 'ok'").select(
        "point_id", "network_id", "status"
    )
    return store.report(
        "rejected_points", rejected, "points without an area or a station"
    )


def _run_concurrently(store: Store, *steps: Callable[[], object]) -> None:
    """Submit independent writes as concurrent jobs, so that small jobs can use idle cores."""
    thread_targets = [inheritable_thread_target(store.spark)(step) for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        for future in [pool.submit(target) for target in thread_targets]:
            future.result()


def run_prepare(
    warehouse: Warehouse,
    store: Store,
    start: date = EXTRACT_START,
    end: date | None = None,
) -> DataFrame:
    """Write raw readings, their hourly profiles and the 15-minute series; return the series."""
    config = warehouse.config
    repartition_raw = needs_repartition(
        filter_by_booking_date(warehouse.facts, start, end)
    )
    readings = store.write_series(
        "raw_readings",
        raw_readings(warehouse.facts, warehouse.signals, config, start, end),
        regroup=repartition_raw,
    )
    # Hourly and resampled outputs also cover days without readings, so check the full date span.
    repartition_outputs = repartition_raw or _spans_many_days(readings)

    def write_profiles() -> None:
        availability = hourly_availability(readings)
        stored_availability = store.write_series(
            "hourly_availability", availability, "hour_start", repartition_outputs
        )
        store.write("density_profile", density_profile(stored_availability, config))

    def write_resampled() -> None:
        partitioned = partition_signals_by_block(
            readings.select(*SIGNAL_TIME_KEYS, "reading")
        )
        series = resample(partitioned, get_interpolation_methods(config))
        store.write_series(
            RESAMPLED,
            series.select(*SIGNAL_TIME_KEYS, "reading"),
            regroup=repartition_outputs,
        )

    _run_concurrently(
        store,
        write_resampled,
        write_profiles,
        lambda: report_unknown_methods(config, store),
    )
    return stored_series(store)


def _spans_many_days(rows: DataFrame) -> bool:
    days = get_distinct_days(rows)
    return bool(days) and (days[-1] - days[0]).days >= FEW_DAYS


def stored_series(store: Store) -> DataFrame:
    """Read the 15-minute series written by the prepare stage."""
    return store.read(RESAMPLED, SCHEMAS["series_history"])


def run_validate(
    series: DataFrame,
    warehouse: Warehouse,
    store: Store,
    pressure_limits: tuple[float, float] = (MIN_PRESSURE, MAX_PRESSURE),
    tolerance: float = 0.0,
) -> DataFrame:
    """Write a series' quality codes and flow balance; return both as one long-format table."""
    config = warehouse.config
    should_repartition = needs_repartition(series)

    def write_codes() -> None:
        codes = quality_codes(series, config, *pressure_limits, tolerance)
        store.write_series(QUALITY_CODES, codes, regroup=should_repartition)

    def write_balance() -> None:
        balance = flow_balance(series, config, warehouse.areas)
        store.write_series(FLOW_BALANCE, balance, regroup=should_repartition)

    _run_concurrently(
        store,
        write_codes,
        write_balance,
        lambda: report_flows_without_data(series, config, store),
    )
    return read_validation_outputs(store)


def stored_balance(store: Store) -> DataFrame:
    """Read the flow balance (consumption) written by the validate stage."""
    return store.read(FLOW_BALANCE, BALANCE_SCHEMA)


def read_validation_outputs(store: Store) -> DataFrame:
    """Union the stored quality codes and balances, with `output_name` identifying the source."""
    codes = store.read(QUALITY_CODES, _CODES_SCHEMA).selectExpr(
        "'validation' AS output_name",
        "network_id",
        "signal_name AS series_name",
        "ts",
        "code",
    )
    balances = stored_balance(store).selectExpr(
        "'balance' AS output_name",
        "network_id",
        "area_name AS series_name",
        "ts",
        "consumption",
    )
    return codes.unionByName(balances, allowMissingColumns=True)


def run_model(study: PressureStudy, store: Store) -> DataFrame:
    """Write the fit report, selected models and bands, and predictions; return the predictions."""
    report_rejected_points(get_point_status(study.topology), store)
    store.write(FIT_REPORT, fit_report(study.models, study.topology))
    save_models(study, store)
    point_names = Lookup(study.topology.points.select("point_id", "point_name"))
    bands_with_names = point_names.attach_to(study.bands, ["point_id"])
    predictions = bands_with_names.select("point_id", "ts", "point_name", *BAND_COLUMNS)
    # Ranking has already co-located each point's rows, so no repartition is needed.
    return store.write_per_point(PREDICTIONS, predictions, "ts", regroup=False)


def read_predictions_with_codes(store: Store, topology: Topology) -> DataFrame:
    """Read the stored predictions and bounds, joined to the quality `code` of each point's gauge."""
    points = topology.points_in_areas()
    gauges = Lookup(
        points.selectExpr("point_id", "network_id", "point_gauge AS signal_name")
    )
    codes = join_lookup_packed(
        store.read(QUALITY_CODES, _CODES_SCHEMA), gauges, SIGNAL_KEYS, "left_semi"
    )
    return (
        gauges.attach_to(store.read(PREDICTIONS), ["point_id"])
        .join(codes.hint("merge"), SIGNAL_TIME_KEYS, "left")
        .select(
            "point_id",
            "ts",
            "code",
            "measured",
            "predicted",
            "lower_bound",
            "upper_bound",
        )
    )
