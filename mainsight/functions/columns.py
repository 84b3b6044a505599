"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for `agg`, which has no `selectExpr` equivalent."""
    return [expr(expression) for expression in expressions]
