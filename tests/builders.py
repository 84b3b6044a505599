"""Helpers for building small test inputs and collecting results."""

from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta
from itertools import zip_longest
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mainsight.sources.warehouse import SCHEMAS, Warehouse

NAN, INF = float("nan"), float("inf")

Tables = dict[str, list[tuple]]


def make_ts(time_of_day: str, day: int = 1) -> datetime:
    """Return the timestamp for the given time and day in July 2022."""
    return datetime.fromisoformat(f"2022-07-{day:02d} {time_of_day}")


def quarter_hour_ts(index: int) -> datetime:
    """Return the start of a 15-minute interval, indexed from the start of July 2022."""
    return make_ts("00:00") + index * timedelta(minutes=15)


def _make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip_longest(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame for an input table name or DDL schema, padding short rows with nulls."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(_make_arrow_table(schema, rows), schema)


def make_series_rows(
    signals: Mapping[str, Sequence[float | None]], network: int = 1
) -> list[tuple]:
    """Build time series rows from each signal's readings at consecutive 15-minute intervals."""
    return [
        (network, name, quarter_hour_ts(i), reading)
        for name, readings in signals.items()
        for i, reading in enumerate(readings)
    ]


def make_config_rows(*entries: tuple, network: int = 1) -> list[tuple]:
    """Build signal config rows from (tag, name, kind, source, destination, method) tuples."""
    return [(1000 * network + i, network, *entry) for i, entry in enumerate(entries)]


def write_table(path: Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Write the rows of an input table to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(SCHEMAS[table_name], rows), path)


def write_warehouse(spark: SparkSession, folder: Path, tables: Tables) -> Warehouse:
    """Write the given tables and return their warehouse. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return Warehouse(spark, str(folder))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    column_names = list(columns or df.columns)
    rows = df.select(column_names).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_column(
    df: DataFrame, column: str, order_by: Sequence[str] = ("ts",)
) -> list:
    """Collect the values of one column, sorted by the `order_by` columns."""
    return [row[-1] for row in collect_sorted_rows(df, *order_by, column)]


def run_selected_concurrently(
    request: pytest.FixtureRequest,
    param_name: str,
    run_case: Callable[[Hashable], object],
) -> dict[Hashable, Future]:
    """Call `run_case` for each distinct parameter value of the selected tests using a fixture.

    The cases run concurrently because small Spark jobs spend most of their time waiting.
    """
    cases = [
        item.callspec.params[param_name]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(run_case, case) for case in dict.fromkeys(cases)}
