"""Helpers for comparing Spark results with DuckDB results or each other, ignoring row order."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mainsight.sources.warehouse import SCHEMAS

RELATIVE_TOLERANCE = 1e-7
ABSOLUTE_TOLERANCE = 1e-8


def run_sql(query: str, folder: str) -> pa.Table:
    """Run a SQL query in DuckDB against the input tables in a folder."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return conn.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, comparing floats within a tolerance."""
    left, right = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _describe_schema(left) == _describe_schema(
        right
    ), f"{_describe_schema(left)} != {_describe_schema(right)}"
    assert (
        left.num_rows == right.num_rows
    ), f"{left.num_rows} rows, expected {right.num_rows}"
    left = _sort_table(left)
    right = _sort_table(right)
    for name in left.column_names:
        mismatches = _find_mismatched_rows(
            left[name].combine_chunks(), right[name].combine_chunks()
        )
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} of {left.num_rows} rows, such as\n"
            f"{left.take(mismatches[:2]).to_pylist()}, expected\n{right.take(mismatches[:2]).to_pylist()}"
        )


def _describe_schema(table: pa.Table) -> list[str]:
    return [f"{field.name} {_type_name(field.type)}" for field in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"{data_type.value_type}[]" if pa.types.is_list(data_type) else str(data_type)
    )


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _find_mismatched_rows(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return the row indices at which two columns differ."""
    if pa.types.is_list(left.type):
        mismatches = _find_mismatched_rows(left.value_lengths(), right.value_lengths())
        if len(mismatches):
            return mismatches
        return left.value_parent_indices().to_numpy()[
            _find_mismatched_rows(left.flatten(), right.flatten())
        ]
    equal = pc.equal(left, right)
    if pa.types.is_floating(left.type):
        magnitude = pc.min_element_wise(pc.abs(left), pc.abs(right))
        tolerance = pc.add(
            pc.multiply(magnitude, RELATIVE_TOLERANCE), ABSOLUTE_TOLERANCE
        )
        equal = pc.or_(
            equal, pc.less_equal(pc.abs(pc.subtract(left, right)), tolerance)
        )
    null_safe_equal = pc.coalesce(equal, pc.and_(left.is_null(), right.is_null()))
    return np.flatnonzero(~null_safe_equal.to_numpy(zero_copy_only=False))
