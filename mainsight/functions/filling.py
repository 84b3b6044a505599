"""Interpolation methods that can be configured in a signal sheet."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, struct, when

# Method names, grouped by how they fill the gap between two readings.
POSITION_METHODS = ("linear",)
TIME_METHODS = ("time", "index", "values", "slinear")
FORWARD_FILL_METHODS = ("pad", "ffill", "zero")
BACKFILL_METHODS = ("bfill", "backfill")
NEAREST_METHODS = ("nearest",)
METHODS = (
    POSITION_METHODS
    + TIME_METHODS
    + FORWARD_FILL_METHODS
    + BACKFILL_METHODS
    + NEAREST_METHODS
)
DEFAULT_METHOD = "linear"

# Methods that forward-fill past a signal's last reading. Only BACKFILL_METHODS fill leading gaps.
TRAILING_FILL_METHODS = ("linear", "time", "index", "values", "pad", "ffill")


def method_in(methods: tuple[str, ...]) -> Column:
    """Check whether the row's `interp_method` is in `methods`."""
    return expr(f"interp_method IN ({', '.join(map(repr, methods))})")


def build_interpolation_params(prev_col: str, next_col: str) -> Column:
    """Build a gap's parameter struct for `interpolate_value` from the row's `interp_method`.

    `prev_col` and `next_col` are structs of `micros`, `position` (on the network's timeline) and
    `reading`; one is null for a leading or trailing gap. The result describes a line starting at
    `prev_col`, so the method is evaluated once per gap. Unknown methods leave the gap unfilled.
    """
    prev_value = col(f"{prev_col}.reading")
    next_value = col(f"{next_col}.reading")
    duration = f"({next_col}.micros - {prev_col}.micros)"

    def compute_slope(methods: tuple[str, ...], delta_x: str) -> Column:
        delta_y = f"{next_col}.reading - {prev_col}.reading"
        return when(
            method_in(methods), expr(f"nvl(({delta_y}) / {delta_x}, 0)")
        ).otherwise(0.0)

    uses_prev_value = method_in(TRAILING_FILL_METHODS) | (
        method_in(METHODS) & next_value.isNotNull()
    )
    return struct(
        expr(f"nvl({prev_col}.position, 0) AS position"),
        expr(f"nvl({prev_col}.micros, 0) AS micros"),
        when(method_in(BACKFILL_METHODS), next_value)
        .when(uses_prev_value, prev_value)
        .alias("start"),
        compute_slope(
            POSITION_METHODS, f"({next_col}.position - {prev_col}.position)"
        ).alias("per_step"),
        compute_slope(TIME_METHODS, duration).alias("per_micro"),
        when(method_in(NEAREST_METHODS), expr(f"{duration} div 2")).alias("jump_after"),
        next_value.alias("jump_to"),
    )


def interpolate_value(params: str, steps: str, elapsed: str) -> Column:
    """Interpolate the value at `steps` positions and `elapsed` microseconds into a gap."""
    linear_sql = f"{params}.start + {params}.per_step * ({steps}) + {params}.per_micro * ({elapsed})"
    return expr(f"if({elapsed} > {params}.jump_after, {params}.jump_to, {linear_sql})")
