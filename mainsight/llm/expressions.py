"""Let-binding and binary search helpers for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, get, lit, size, transform, when


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once however often it is referenced."""
    return transform(array(value), body)[0]


def bisect(
    items: Column, predicate: Callable[[Column], Column], max_size: int = 1 << 30
) -> Column:
    """Count the array elements matching `predicate` by binary search. Matches must come first."""

    def advance(count: Column, step: Column) -> Column:
        in_bounds = count + step <= size(items)
        return when(
            in_bounds & predicate(get(items, count + step - 1)), count + step
        ).otherwise(count)

    steps = [1 << bit for bit in reversed(range(max(max_size, 1).bit_length()))]
    return aggregate(lit(steps), lit(0), advance)
