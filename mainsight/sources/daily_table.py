"""A date-partitioned Parquet table with atomic incremental updates."""

import time
import uuid
from collections.abc import Callable, Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from mainsight.functions.clock import to_calendar_date
from mainsight.sources.journal import Journal
from mainsight.sources.store import DAY_COLUMN, FEW_DAYS, write_by_day

# Once this many of a day's newest layers share a level, they are compacted into one layer at the
# next level. With 1,440 batches a day, a row is written three times and a day has under 50 layers.
LAYERS_PER_LEVEL = 16

Step = Callable[[DataFrame], DataFrame]

# Maps each day to its layers as (folder, compaction level) pairs, oldest first.
_Layers = dict[date, list[tuple[str, int]]]


def get_distinct_days(rows: DataFrame, time_col: str = "ts") -> list[date]:
    """Return the distinct calendar dates in `time_col`, sorted."""
    return sorted(
        day for (day,) in rows.select(to_calendar_date(time_col)).distinct().collect()
    )


def keep_latest_by_key(key_cols: Sequence[str]) -> Step:
    """Return a merge function that keeps the row with the latest revision for each key."""

    def deduplicate(df: DataFrame) -> DataFrame:
        value_cols = df.drop(*key_cols, "revision").columns
        return df.groupBy(*key_cols).agg(
            *(max_by(name, "revision").alias(name) for name in value_cols)
        )

    return deduplicate


class DailyTable:
    """A table partitioned by the date of a time column and updated only by labelled revisions.

    Overwriting Parquet partitions in place loses data if the job fails midway. Instead, each
    revision writes to a new folder and then commits each day's folder list to the journal. A failed
    write leaves the table unchanged, and the journal records which revisions have been applied.

    A revision either replaces whole partitions or adds a delta layer containing only the changes.
    A day's layers are merged on read by `combine`, which receives each row's `revision` number and
    must give the same result if some layers were already compacted. Without it, layers are unioned.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time_col: str = "ts",
        combine: Step | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._stored = f"{schema}, revision bigint"
        self._time = time_col
        self._combine = combine
        self._journal = Journal(spark, f"{path}/_revisions")
        # Maps each folder written by this instance to when the table last referenced it.
        self._last_live: dict[str, float] = {}

    def has(self, label: str) -> bool:
        """Return whether a revision with this label has been committed."""
        return self._journal.position(label) > 0

    def days(self, since: date = date.min) -> list[date]:
        """Return the sorted dates of non-empty partitions on or after `since`."""
        return sorted(day for day in self._layers() if day >= since)

    def read(
        self, days: Collection[date] | None = None, key_filter: Step | None = None
    ) -> DataFrame:
        """Read a snapshot of `days` (default: all) that is unaffected by later revisions.

        `key_filter` filters rows by key before layers are merged, to avoid merging unneeded rows.
        """
        selected = self._layers(days)
        to_merge = {
            day: stack
            for day, stack in selected.items()
            if len(stack) > 1 and self._combine
        }
        df = self._scan(
            {day: selected[day] for day in selected if day not in to_merge}, key_filter
        )
        df = df.select(self._schema.names)
        return (
            df.union(self._fold(self._scan(to_merge, key_filter))) if to_merge else df
        )

    def read_layers(self, days: Collection[date]) -> DataFrame:
        """Read all layers of `days` unmerged, for callers that merge them themselves."""
        return self._scan(self._layers(days))

    def live_folders(self, days: Collection[date] | None = None) -> list[str]:
        """Return the partition paths currently referenced for `days` (default: all)."""
        return self._paths(self._layers(days))

    def add(self, rows: DataFrame, label: str, regroup: bool = True) -> None:
        """Append `rows` as a layer unless `label` is already committed, then compact if needed."""
        if not self.has(label):
            self._commit(self._layers(), rows, label, level=0, regroup=regroup)
        level = 0
        while to_compact := self._full_levels(level):
            retained = {
                day: self._layers([day])[day][:-LAYERS_PER_LEVEL] for day in to_compact
            }
            level += 1
            self._commit(
                self._layers() | retained,
                self._fold(self._scan(to_compact)),
                "compaction",
                level,
            )

    def replace(self, days: Collection[date], rows: DataFrame, label: str) -> None:
        """Overwrite the `days` partitions with `rows`. Any other target partition must be empty."""
        retained = {
            day: stack for day, stack in self._layers().items() if day not in days
        }
        self._commit(
            retained, rows, label, level=-1, regroup=not 0 < len(days) <= FEW_DAYS
        )

    def expire(self, retention: timedelta) -> None:
        """Delete folders written by this instance that have been unreferenced for `retention`.

        Folders from earlier runs need an external cleanup policy, which must keep `live_folders`.
        """
        referenced = _folder_names(self._layers())
        for folder, last_live in list(self._last_live.items()):
            if (
                folder not in referenced
                and time.monotonic() - last_live >= retention.total_seconds()
            ):
                path = self._spark._jvm.org.apache.hadoop.fs.Path(self._path, folder)
                path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                    path, True
                )
                del self._last_live[folder]

    def _commit(
        self,
        retained: _Layers,
        rows: DataFrame,
        label: str,
        level: int,
        regroup: bool = True,
    ) -> None:
        """Commit `rows` as a new layer after the `retained` layers. Level -1 is never compacted."""
        folder = f"{label}-{uuid.uuid4().hex}"
        path = f"{self._path}/{folder}"
        revision = lit(self._journal.position() + 1).cast("bigint")
        versioned_df = rows.to(self._schema).withColumn("revision", revision)
        write_by_day(versioned_df, self._time, path, regroup=regroup)
        files = self._spark.read.schema(self._stored).parquet(path).inputFiles()
        written_days = {
            date.fromisoformat(file.split("/")[-2].partition("=")[2]) for file in files
        }
        layers = retained | {
            day: [*retained.get(day, []), (folder, level)] for day in written_days
        }
        referenced = {
            folder,
            *_folder_names(self._layers()).intersection(self._last_live),
        }
        self._journal.append(
            label, layers={str(day): stack for day, stack in layers.items() if stack}
        )
        self._last_live |= dict.fromkeys(referenced, time.monotonic())

    def _layers(self, days: Collection[date] | None = None) -> _Layers:
        manifest = self._journal.latest().get("layers", {})
        layers = {date.fromisoformat(day): stack for day, stack in manifest.items()}
        return (
            layers
            if days is None
            else {day: layers[day] for day in days if day in layers}
        )

    def _full_levels(self, level: int) -> _Layers:
        newest_layers = {
            day: stack[-LAYERS_PER_LEVEL:] for day, stack in self._layers().items()
        }
        full_level = [level] * LAYERS_PER_LEVEL
        return {
            day: stack
            for day, stack in newest_layers.items()
            if [lvl for _, lvl in stack] == full_level
        }

    def _paths(self, layers: _Layers) -> list[str]:
        return [
            f"{self._path}/{folder}/{DAY_COLUMN}={day}"
            for day, stack in layers.items()
            for folder, _ in stack
        ]

    def _scan(self, layers: _Layers, key_filter: Step | None = None) -> DataFrame:
        rows = self._spark.read.schema(self._stored).parquet(*self._paths(layers))
        return key_filter(rows) if key_filter and layers else rows

    def _fold(self, rows: DataFrame) -> DataFrame:
        return (self._combine(rows) if self._combine else rows).select(
            self._schema.names
        )


def _folder_names(layers: _Layers) -> set[str]:
    return {folder for stack in layers.values() for folder, _ in stack}
