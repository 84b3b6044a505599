"""Helpers for capturing and checking the physical plans that a query or job executes."""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plans(plans: list[str]) -> None:
    """Assert that no plan has a cross join, single-partition shuffle or row-wise Python UDF."""
    plan_text = "\n".join(plans)
    assert "Scan" in plan_text
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython", plan_text
    )


class PlanRecorder:
    """Records the plan of every checkpoint and write, including those in a job's child threads."""

    def __init__(self, spark: SparkSession, monkeypatch: pytest.MonkeyPatch):
        self._context = spark.sparkContext
        self._open: dict[str, list[str]] = {}
        df_class = type(spark.range(0))
        original_checkpoint = df_class.checkpoint
        original_write = DataFrameWriter.parquet

        def record_plan(df: DataFrame) -> DataFrame:
            if (
                recording_id := self._context.getLocalProperty("recording")
            ) in self._open:
                self._open[recording_id].append(get_physical_plan(df))
            return df

        def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
            record_plan(writer._df)
            original_write(writer, *args, **kwargs)

        monkeypatch.setattr(
            df_class, "checkpoint", lambda df: original_checkpoint(record_plan(df))
        )
        monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)

    @contextmanager
    def recording(self) -> Iterator[list[str]]:
        """Yield a list that collects plans until the context exits."""
        recording_id = uuid.uuid4().hex
        self._context.setLocalProperty("recording", recording_id)
        try:
            yield self._open.setdefault(recording_id, [])
        finally:
            del self._open[recording_id]

    def run(self, query: Callable[[], DataFrame]) -> tuple[pa.Table, list[str]]:
        """Run a query and return its result as an Arrow table, along with all its plans."""
        with self.recording() as plans:
            result_df = query()
            plans.append(get_physical_plan(result_df))
            return result_df.toArrow(), plans
