"""Wall-clock timestamp arithmetic that is independent of the session time zone.

`date_trunc`, `timestamp_diff` and Python datetime literals all convert through the session time
zone, which shifts timestamps that fall in a daylight-saving gap. These functions avoid that.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, pmod

EPOCH = date(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)

_EPOCH_SQL = f"TIMESTAMP_NTZ'{EPOCH}'"
_MICROSECOND_SQL = "INTERVAL '0.000001' SECOND"
_STEPS_PER_CHUNK = 1000


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or naive datetime to a TIMESTAMP_NTZ literal."""
    return expr(f"TIMESTAMP_NTZ'{value.isoformat()}'")


def to_calendar_date(column: str) -> Column:
    """Cast a timestamp to its calendar date."""
    return expr(f"cast({column} AS date)")


def floor_time(column: str, interval: timedelta) -> Column:
    """Floor a timestamp to its tumbling window start. Rows with a null timestamp are dropped."""
    return expr(f"window({column}, '{interval // MICROSECOND} microseconds').start")


def time_block_id(column: str, duration: timedelta, origin: date = EPOCH) -> Column:
    """Return the index of a timestamp's time block, with blocks aligned to midnight of `origin`."""
    start = datetime.min + (origin - date.min) % duration
    interval = f"INTERVAL '{duration.total_seconds():f}' SECOND"
    return expr(f"({column} - TIMESTAMP_NTZ'{start.isoformat()}') div {interval}")


def to_micros(column: str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return expr(f"({column} - {_EPOCH_SQL}) div {_MICROSECOND_SQL}")


def from_micros(column: str) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of `to_micros`."""
    return expr(f"{_EPOCH_SQL} + {column} * {_MICROSECOND_SQL}")


def explode_range(
    df: DataFrame, output_col: str, start: str, end: str, step: int
) -> DataFrame:
    """Explode each row over the integers from `start` to `end` inclusive, in increments of `step`.

    The range is generated in chunks, so a span of decades never materializes as one huge array.
    """
    stride = _STEPS_PER_CHUNK * step
    chunk_starts = expr(f"explode(sequence({start}, {end}, {stride}L))")
    values = expr(
        f"explode(sequence(stretch, least(stretch + {stride - step}L, {end}), {step}L))"
    )
    return (
        df.withColumn("stretch", chunk_starts)
        .withColumn(output_col, values)
        .drop("stretch")
    )


def explode_time_grid(
    df: DataFrame, output_col: str, start: str, end: str, step: timedelta
) -> DataFrame:
    """Explode each row over the time buckets that start between `start` and `end` inclusive."""
    step_micros = step // MICROSECOND
    bounds = {
        "grid_from": to_micros(start) + pmod(-to_micros(start), step_micros),
        "grid_to": to_micros(end),
    }
    bounded_df = df.withColumns(bounds).where("grid_from <= grid_to")
    grid_df = explode_range(bounded_df, "grid_at", *bounds, step_micros)
    return grid_df.withColumn(output_col, from_micros("grid_at")).drop(
        "grid_at", *bounds
    )
