"""Floating-point helpers for validating readings and computing deterministic aggregates.

Stuck sensors and tied predictions are detected by exact comparison of doubles, so sums and means
must not depend on the order in which Spark processes rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, rint, when

from mainsight.domain import ZERO_TOLERANCE

# Scale factor for quantizing computed values. The resulting step is well below `ZERO_TOLERANCE`.
_ROUNDING_SCALE = 1e11


def is_finite(column: str = "reading") -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return expr(f"abs({column}) < double('inf')")


def finite_or_null(column: str = "reading") -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(column), expr(column))


def exact_mean(column: str, weight: str = "1") -> Column:
    """Aggregate non-null values to a (weighted) mean that is exact when all values are equal."""
    mean = (
        f"try_divide(sum({column} * {weight}), sum(if({column} IS NULL, 0, {weight})))"
    )
    return expr(f"least(greatest({mean}, min({column})), max({column}))")


def stable_sum(column: str, weight: str = "1", over: str = "") -> Column:
    """Sum values with an integer `weight`, returning 0 if there are none.

    Terms are scaled to fixed-point integers, which doubles represent exactly for totals up to
    90,000, so the sum is order-independent. Larger totals are as accurate as a plain sum, which is
    also the fallback if scaling overflows. Pass an `OVER` clause to use this as a window function.
    """
    fixed_point_sum = f"sum(rint({column} * {_ROUNDING_SCALE:e}) * ({weight})) {over} / {_ROUNDING_SCALE:e}"
    plain_sum = f"sum({column} * ({weight})) {over}"
    return expr(
        f"if(abs({fixed_point_sum}) < double('inf'), {fixed_point_sum}, coalesce({plain_sum}, 0))"
    )


def quantize(value: Column) -> Column:
    """Round to a fixed precision so that mathematically equal results compare equal."""
    return rint(value * _ROUNDING_SCALE) / _ROUNDING_SCALE


def snap_to_zero(value: Column) -> Column:
    """Replace values within `ZERO_TOLERANCE` of zero with 0."""
    return when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)


def dot(left: str, right: str) -> Column:
    """Return the dot product of two arrays, or null if any element is null."""
    return expr(
        f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (s, x) -> s + x)"
    )
