"""Helpers for counting shuffled rows on a network with many measurements per time block."""

import random
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from mainsight.sources.warehouse import Warehouse
from tests.builders import make_ts, make_series_rows, make_config_rows, write_warehouse

N_FACTS = 30_000
N_TIMESTAMPS = 960


def write_high_volume_warehouse(spark: SparkSession, warehouse_dir: Path) -> Warehouse:
    """Write a warehouse with three pressure points and three stations.

    Measurements are two seconds apart and assigned round-robin to three signals.
    """
    rng = random.Random(3)
    names = [f"{prefix}{i}" for prefix in ("gauge", "head", "pump") for i in range(3)]
    history = {
        name: [rng.uniform(200, 500) for _ in range(N_TIMESTAMPS)] for name in names
    }
    start = make_ts("00:00")
    tables = {
        "measurements": [
            (i % 3, start, start + timedelta(seconds=2 * i), rng.uniform(200, 500))
            for i in range(N_FACTS)
        ],
        "series_history": make_series_rows(history),
        "signals": [(i, 1, name) for i, name in enumerate(names)],
        "signal_config": make_config_rows(
            *((name, name, "Pressure", None, None, "time") for name in names[:6]),
            *((name, name, "Flow", None, "town") for name in names[6:]),
        ),
        "areas": [(1, 1, "town", "use")],
        "stations": [
            (n, 1, f"station{n}", n, f"head{n}", [f"pump{n}"]) for n in range(3)
        ],
        "pressure_points": [(n, 1, f"point{n}", f"gauge{n}") for n in range(3)],
    }
    return write_warehouse(spark, warehouse_dir, tables)


def _count_shuffle_records(plan) -> int:
    node_name = plan.nodeName()
    if node_name == "AdaptiveSparkPlan":
        return _count_shuffle_records(plan.executedPlan())
    if node_name.endswith("QueryStage"):
        return _count_shuffle_records(plan.plan())
    node_records = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if node_name == "Exchange"
        else 0
    )
    children = plan.children()
    return node_records + sum(
        _count_shuffle_records(children.apply(i)) for i in range(children.size())
    )


def count_shuffled_rows(
    spark: SparkSession, job: Callable[[], DataFrame | None]
) -> int:
    """Count rows shuffled by `job` across its checkpoints, Parquet writes and returned DataFrame."""
    counts = []
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_parquet = DataFrameWriter.parquet

    def record_shuffle_count(df: DataFrame) -> DataFrame:
        copy_df = df.select("*")
        copy_df.toArrow()
        counts.append(
            _count_shuffle_records(copy_df._jdf.queryExecution().executedPlan())
        )
        return df

    def count_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        record_shuffle_count(writer._df)
        original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class,
            "checkpoint",
            lambda df: original_checkpoint(record_shuffle_count(df)),
        )
        patch.setattr(DataFrameWriter, "parquet", count_and_write)
        if (result_df := job()) is not None:
            record_shuffle_count(result_df)
    return sum(counts)
