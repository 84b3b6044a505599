"""Outlier-robust pressure-drop models: Huber and quantile regression.

Both need several passes over the data. Each fit's rows are hash-partitioned into parts of bounded
size, and the first part is solved within a single task. For single-part fits, this is the final
solution. For larger fits it is only a warm start: their last few iterations run together as
distributed jobs, and a model is accepted only after it has been evaluated on all parts.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, explode, expr, lit, posexplode

from mainsight.domain import FIT_KEYS
from mainsight.models import newton
from mainsight.operators.joins import Lookup, spread
from mainsight.sources.workspace import checkpoint, snapshot

HUBER_THRESHOLD = 5.0
QUANTILE_PERCENTS = (5, 95)

# Approximate number of training rows per part.
PART_ROWS = 20_000

_PROBLEM_KEYS = [*FIT_KEYS, "level"]


def huber_fits(
    training: DataFrame, models: DataFrame, threshold: float = HUBER_THRESHOLD
) -> DataFrame:
    """Refit `models` with Huber loss, which is linear for residuals beyond `threshold` kPa."""
    problems = models.withColumn("level", lit(float(threshold)))
    return _minimise_loss(training, problems, newton.HUBER).drop("level")


def quantile_fits(
    training: DataFrame, models: DataFrame, percents: Sequence[int] = QUANTILE_PERCENTS
) -> DataFrame:
    """Refit `models` to percentiles of the pressure drop instead of to its mean."""
    problems = models.withColumn("level", explode(lit([p / 100 for p in percents])))
    return _minimise_loss(training, problems, newton.PINBALL).selectExpr(
        "point_id",
        "regime",
        "int(rint(level * 100)) AS quantile_percent",
        "station_id",
        "n_rows",
        "intercept",
        "coefficients",
        "mean_loss",
    )


def _minimise_loss(
    training: DataFrame, problems: DataFrame, loss: newton.Loss
) -> DataFrame:
    problems = checkpoint(problems.select(*_PROBLEM_KEYS, "n_rows", "factor"))
    parts = checkpoint(_partition_training_rows(training, problems))
    states = (
        spread(parts.where("part = 0"), *FIT_KEYS)
        .join(problems.hint("merge"), FIT_KEYS)
        .withColumn(
            "search",
            _apply_newton_udf(
                newton.start_each, loss, newton.SEARCH_STATE_SCHEMA, "factor", "level"
            ),
        )
    )

    def solve_locally(size_condition: str, step: Callable[..., pa.Array]) -> DataFrame:
        next_state = _apply_newton_udf(
            step, loss, newton.SEARCH_STATE_SCHEMA, "search", "rows"
        ).alias("search")
        return states.where(f"n_rows {size_condition}").select(
            *_PROBLEM_KEYS, "n_rows", next_state
        )

    local_solutions = solve_locally(f"<= {PART_ROWS}", newton.finish_each)
    warm_starts = checkpoint(solve_locally(f"> {PART_ROWS}", newton.head_start_each))
    distributed_solutions = _run_distributed_search(parts, warm_starts, loss)
    return local_solutions.unionByName(distributed_solutions).selectExpr(
        *_PROBLEM_KEYS,
        "n_rows",
        "search.weights[0] AS intercept",
        "slice(search.weights, 2, size(search.weights)) AS coefficients",
        "search.loss AS mean_loss",
    )


def _partition_training_rows(training: DataFrame, problems: DataFrame) -> DataFrame:
    """Hash-partition each fit's training rows into matrices of up to about `PART_ROWS` rows."""
    part_counts = Lookup(
        problems.selectExpr(
            *FIT_KEYS, f"ceil(n_rows / {PART_ROWS}) AS n_parts"
        ).distinct()
    )
    assigned_rows = part_counts.attach_to(training, FIT_KEYS).selectExpr(
        *FIT_KEYS,
        "pmod(xxhash64(ts), n_parts) AS part",
        "concat(array(1D), squared_flows, array(pressure_drop)) AS line",
    )
    parts = spread(assigned_rows, *FIT_KEYS, "part").groupBy(*FIT_KEYS, "part")
    return parts.agg(expr("collect_list(line) AS rows"))


def _run_distributed_search(
    parts: DataFrame, states: DataFrame, loss: newton.Loss
) -> DataFrame:
    """Iterate until every search is done, evaluating each step on all parts."""
    partial_sums = _apply_newton_udf(
        newton.measure_each, loss, "array<double>", "search", "rows"
    )
    next_state = _apply_newton_udf(
        newton.advance_each, loss, newton.SEARCH_STATE_SCHEMA, "search", "totals"
    )
    while not (active_states := states.where("NOT search.done")).isEmpty():
        totals = (
            Lookup(active_states)
            .attach_to(parts, FIT_KEYS, salt_by="part")
            .select(*_PROBLEM_KEYS, posexplode(partial_sums).alias("entry", "total"))
            .groupBy(*_PROBLEM_KEYS, "entry")
            .agg(expr("sum(total) AS total"))
            .groupBy(*_PROBLEM_KEYS)
            .agg(expr("sort_array(collect_list(struct(entry, total))).total AS totals"))
        )
        updated_states = (
            active_states.join(totals, _PROBLEM_KEYS)
            .withColumn("search", next_state)
            .drop("totals")
        )
        states = snapshot(updated_states.unionByName(states.where("search.done")))
    return states


def _apply_newton_udf(
    step: Callable[..., pa.Array], loss: newton.Loss, return_type: str, *columns: str
) -> Column:
    """Apply a batch function from `newton` to two columns as an Arrow UDF."""

    def apply(first: pa.Array, second: pa.Array) -> pa.Array:
        return step(loss, first, second)

    return arrow_udf(apply, return_type)(*columns)
