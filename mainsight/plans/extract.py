"""Extract warehouse facts in booking-date chunks, so an interruption loses at most one chunk."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from mainsight.domain import EXTRACT_START
from mainsight.functions.clock import to_calendar_date, timestamp_ntz_literal
from mainsight.functions.columns import exprs
from mainsight.operators.ingest import extract_facts
from mainsight.sources.daily_table import DailyTable, get_distinct_days
from mainsight.sources.store import Store
from mainsight.sources.warehouse import Warehouse

_SCHEMA = (
    "chunk_start date, signal_id bigint, network_id bigint, tag string, "
    "date_key timestamp_ntz, ts timestamp_ntz, reading double"
)


class ChunkedExtract:
    """Resumable extract of the configured facts booked from `start` on, in [start, end) chunks."""

    def __init__(
        self,
        warehouse: Warehouse,
        store: Store,
        start: date = EXTRACT_START,
        chunk_days: int = 2,
    ):
        self._facts = extract_facts(
            warehouse.facts, warehouse.signals, warehouse.config, start
        )
        self._start = start
        self._length = timedelta(days=chunk_days)
        self.table = DailyTable(store.spark, store.path("extract"), _SCHEMA, "date_key")

    def uncopied(self) -> DataFrame:
        """Return the facts in chunks not yet copied. Partitions of copied chunks are pruned."""
        copied_days = {
            day
            for stored_day in self.table.days()
            for day in self._days(self._chunk_of(stored_day))
        }
        return self._facts.where(
            ~to_calendar_date("date_key").isin(sorted(copied_days))
        )

    def pending(self) -> list[date]:
        """Return the start dates of non-empty chunks not yet copied, oldest first."""
        return sorted(
            set(map(self._chunk_of, get_distinct_days(self.uncopied(), "date_key")))
        )

    def copy(self, chunk_start: date) -> None:
        """Copy the chunk starting on `chunk_start`, overwriting any previous copy."""
        booking_date = col("date_key")
        facts = self._facts.where(
            (booking_date >= timestamp_ntz_literal(chunk_start))
            & (booking_date < timestamp_ntz_literal(chunk_start + self._length))
        )
        chunk_df = facts.withColumn("chunk_start", lit(chunk_start))
        self.table.replace(self._days(chunk_start), chunk_df, f"chunk-{chunk_start}")

    def run(self, max_chunks: int | None = None) -> list[date]:
        """Copy all pending chunks, or only the oldest `max_chunks`, and return their start dates."""
        chunk_starts = self.pending()[:max_chunks]
        for chunk_start in chunk_starts:
            self.copy(chunk_start)
        return chunk_starts

    def top_up(self) -> None:
        """Reload the latest stored chunk, since it may have been incomplete when copied."""
        if days := self.table.days():
            self.copy(self._chunk_of(days[-1]))

    def manifest(self) -> DataFrame:
        """Return control totals for the stored extract, per chunk and network."""
        return (
            self.table.read()
            .groupBy("chunk_start", "network_id")
            .agg(
                *exprs(
                    "count(*) AS n_facts",
                    "count(reading) AS n_valid",
                    "min(ts) AS first_ts",
                    "max(ts) AS last_ts",
                    "sum(reading) AS reading_sum",
                )
            )
        )

    def _chunk_of(self, day: date) -> date:
        return day - (day - self._start) % self._length

    def _days(self, chunk_start: date) -> list[date]:
        return [
            chunk_start + timedelta(days=offset) for offset in range(self._length.days)
        ]
