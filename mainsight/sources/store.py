"""Batch job output tables, stored as Parquet under a common output folder."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, pmod
from pyspark.sql.types import StructType

from mainsight.functions.clock import to_calendar_date
from mainsight.sources.workspace import make_unique_path

log = logging.getLogger(__name__)

# Partition column for tables partitioned by calendar day.
DAY_COLUMN = "ts_day"

# Each day is spread over this many tasks by hashing the table's first column, so one network's
# data for a day stays in a single file. AQE splits any partition that is too large.
_WRITERS_PER_DAY = 4

# Up to this many days, each task can write one file per day without creating too many small files.
FEW_DAYS = 7

# Up to this many rows, repartitioning is very cheap and avoids tiny files.
FEW_ROWS = 100_000


def needs_repartition(rows: DataFrame, weight: str = "1") -> bool:
    """Check if `write_by_day` needs a shuffle to avoid small files. Rows count `weight` times."""
    daily_counts = (
        rows.where("ts IS NOT NULL")
        .groupBy(to_calendar_date("ts"))
        .agg(expr(f"sum({weight})"))
    )
    sizes = [size for _, size in daily_counts.collect()]
    return len(sizes) > FEW_DAYS or sum(sizes) <= FEW_ROWS


def write_by_day(
    rows: DataFrame, time_col: str, path: str, mode: str = "error", regroup: bool = True
) -> None:
    """Write `rows` as Parquet, partitioned by the date of `time_col`.

    With `regroup`, rows are rebalanced to give evenly sized files regardless of the size or number
    of partitions. This shuffle can be skipped if the rows are known to span only a few days.
    """
    df = rows.withColumn(DAY_COLUMN, to_calendar_date(time_col))
    if regroup:
        salted_df = df.withColumn(
            "writer", pmod(F.hash(rows.columns[0]), _WRITERS_PER_DAY)
        )
        df = salted_df.hint("rebalance", DAY_COLUMN, "writer").drop("writer")
    writer = df.write.partitionBy(DAY_COLUMN).option("partitionOverwriteMode", "static")
    writer.parquet(path, mode)


@dataclass(frozen=True)
class Store:
    """Named tables under an output folder. Each write overwrites the whole table.

    Write methods read the table back and return it, so downstream steps start from storage.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the session's shared folder."""
        return cls(spark, make_unique_path(spark, "store"))

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder.rstrip('/')}/{name}"

    def read(
        self,
        name: str,
        schema: StructType | str | None = None,
        since: date | None = None,
    ) -> DataFrame:
        """Read a table. If it is partitioned by day, `since` prunes earlier partitions."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        table = reader.parquet(self.path(name))
        if since is not None and DAY_COLUMN in table.columns:
            table = table.where(col(DAY_COLUMN) >= since)
        return table.drop(DAY_COLUMN)

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write an unpartitioned table."""
        rows.write.parquet(self.path(name), "overwrite")
        return self.read(name, rows.schema)

    def write_series(
        self, name: str, rows: DataFrame, time_col: str = "ts", regroup: bool = True
    ) -> DataFrame:
        """Write a time series table partitioned by day; see `write_by_day`."""
        write_by_day(rows, time_col, self.path(name), "overwrite", regroup)
        return self.read(name, rows.schema)

    def write_per_point(
        self, name: str, rows: DataFrame, sort_col: str, regroup: bool = True
    ) -> DataFrame:
        """Write a table sorted by point, so reads of one point can skip other Parquet pages.

        Partitioning by point would allow the same skipping but create millions of tiny files.
        """
        clustered_df = rows.hint("rebalance", "point_id") if regroup else rows
        return self.write(name, clustered_df.sortWithinPartitions("point_id", sort_col))

    def report(self, name: str, findings: DataFrame, message: str) -> DataFrame:
        """Write findings for manual review and log a warning if there are any."""
        observation = Observation()
        stored_df = self.write(
            name, findings.observe(observation, expr("count(*) AS n_rows"))
        )
        if count := observation.get["n_rows"]:
            log.warning("%s: %d, listed in %s", message, count, self.path(name))
        return stored_df
