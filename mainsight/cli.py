"""Command-line interface for running batch stages, routines, queries and streaming jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import SparkSession

from mainsight.domain import EXTRACT_START, MAX_PRESSURE, MIN_PRESSURE, MODEL_PERIOD
from mainsight.plans import routines
from mainsight.plans.refresh import STAGES, RunSettings, refresh
from mainsight.queries import (
    configuration,
    fitting,
    jobs,
    preparation,
    pressure,
    validation,
)
from mainsight.session import build_session
from mainsight.sources.store import Store
from mainsight.sources.warehouse import Warehouse
from mainsight.streaming.cells import FlowBalance, QualityCodes
from mainsight.streaming.facts import (
    FactIngest,
    HourlyCounts,
    ReportingSessions,
    Resample,
    SensorStatus,
)
from mainsight.streaming.job import read_landing
from mainsight.streaming.pressure import FitUpdates, PressureAlerts


def public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = public_functions(
    configuration, fitting, jobs, preparation, pressure, validation
)
ROUTINES = public_functions(routines)

STREAMS = {
    "fact_ingest": FactIngest,
    "hourly_counts": HourlyCounts,
    "resample": Resample,
    "sensor_status": SensorStatus,
    "reporting_sessions": ReportingSessions,
    "quality_codes": QualityCodes,
    "flow_balance": FlowBalance,
    "pressure_alerts": PressureAlerts,
    "fit_updates": FitUpdates,
}


def _open(spark: SparkSession, args: argparse.Namespace) -> tuple[Warehouse, Store]:
    defaults = Warehouse.in_catalog(spark, args.input).named if args.catalog else {}
    return Warehouse(spark, args.input, {**defaults, **dict(args.table)}), Store(
        spark, args.output
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = RunSettings(
        args.start, args.end, (*args.pressure_limits,), (*args.model_period,)
    )
    refresh(*_open(spark, args), args.until, args.resume, settings)


def _routine(spark: SparkSession, args: argparse.Namespace) -> None:
    ROUTINES[args.name](*_open(spark, args))


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = QUERIES[args.name](spark, args.input)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job = STREAMS[args.name](*_open(spark, args))
    stream_df = read_landing(spark, args.landing, job.source, args.files_per_batch)
    job.start(stream_df, args.every).awaitTermination()


def _format_command_list() -> str:
    lines = []
    for title, entries in (
        ("Queries", QUERIES),
        ("Routines", ROUTINES),
        ("Streams", STREAMS),
    ):
        lines.append(f"{title}:")
        for name in sorted(entries):
            lines.append(f"  {name:30}{inspect.getdoc(entries[name]).splitlines()[0]}")
    return "\n".join(lines)


def _build_parser() -> argparse.ArgumentParser:
    common_args = argparse.ArgumentParser(add_help=False)
    common_args.add_argument(
        "--input", required=True, help="folder of the input tables"
    )
    common_args.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )

    source_args = argparse.ArgumentParser(add_help=False, parents=[common_args])
    source_args.add_argument(
        "--catalog",
        action="store_true",
        help="the input is a namespace of Spark's catalog",
    )
    source_args.add_argument(
        "--table",
        nargs=2,
        action="append",
        default=[],
        metavar=("INPUT", "NAME"),
        help="read one input from the catalog table of this name",
    )

    parser = argparse.ArgumentParser(prog="mainsight", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser(
        "list", help="describe the queries, routines and streaming jobs"
    )

    refresh_cmd = commands.add_parser(
        "refresh", parents=[source_args], help="prepare, validate and model"
    )
    refresh_cmd.add_argument(
        "--output", required=True, help="folder of the output tables"
    )
    refresh_cmd.add_argument(
        "--until", choices=STAGES, default=STAGES[-1], help="last stage to run"
    )
    refresh_cmd.add_argument(
        "--resume", action="store_true", help="skip the stages that have finished"
    )
    refresh_cmd.add_argument(
        "--start",
        type=date.fromisoformat,
        default=EXTRACT_START,
        help="first booking day",
    )
    refresh_cmd.add_argument("--end", type=date.fromisoformat, help="last booking day")
    refresh_cmd.add_argument(
        "--pressure-limits",
        nargs=2,
        type=float,
        default=(MIN_PRESSURE, MAX_PRESSURE),
        metavar=("LOW", "HIGH"),
        help="range of good pressures in kPa",
    )
    refresh_cmd.add_argument(
        "--model-period",
        nargs=2,
        type=datetime.fromisoformat,
        default=MODEL_PERIOD,
        metavar=("AFTER", "BEFORE"),
        help="model only the times strictly between these",
    )
    refresh_cmd.set_defaults(run=_refresh)

    routine_cmd = commands.add_parser(
        "run", parents=[source_args], help="run one routine"
    )
    routine_cmd.add_argument("name", choices=sorted(ROUTINES))
    routine_cmd.add_argument(
        "--output", required=True, help="folder of the tables to keep current"
    )
    routine_cmd.set_defaults(run=_routine)

    query_cmd = commands.add_parser(
        "query", parents=[common_args], help="run one query"
    )
    query_cmd.add_argument("name", choices=sorted(QUERIES), metavar="name")
    query_cmd.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )
    query_cmd.set_defaults(run=_query)

    stream_cmd = commands.add_parser(
        "stream", parents=[source_args], help="run one streaming job"
    )
    stream_cmd.add_argument("name", choices=sorted(STREAMS), metavar="name")
    stream_cmd.add_argument(
        "--landing", required=True, help="folder in which Parquet files arrive"
    )
    stream_cmd.add_argument(
        "--output", required=True, help="folder of the job's tables and checkpoint"
    )
    stream_cmd.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream_cmd.add_argument(
        "--files-per-batch", type=int, help="most files to take in one batch"
    )
    stream_cmd.set_defaults(run=_stream)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: `sys.argv[1:]`) and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(_format_command_list())
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("mainsight").setLevel(logging.INFO)
    args.run(build_session(args.master), args)
