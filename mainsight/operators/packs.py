"""Pack a signal's readings into arrays so that keys and row overhead are shuffled once per pack.

Rows are packed per Arrow batch, which avoids a sort and bounds the pack size. Results do not depend
on row order, but the savings are largest when a signal's rows are stored contiguously.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pmod
from pyspark.sql.types import ArrayType, StructField, StructType

from mainsight.domain import SIGNAL_KEYS
from mainsight.functions.clock import MICROSECOND, from_micros, to_micros
from mainsight.operators.blocks import BLOCK_LENGTH, with_block
from mainsight.operators.joins import Lookup, spread


@dataclass(frozen=True)
class Packs:
    """Time series rows packed into arrays by key and time bucket.

    Attributes:
        rows: the keys, `pack_start`, `offsets` from it in microseconds, and the value arrays.
        source: the original DataFrame before packing.
        values: the names of the columns packed into arrays.
        length: the maximum duration covered by one pack.
    """

    rows: DataFrame
    source: DataFrame
    values: Sequence[str]
    length: timedelta

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], length: timedelta = BLOCK_LENGTH
    ) -> "Packs":
        """Pack rows without a shuffle. This blocks predicate pushdown for downstream filters."""
        value_cols = df.drop(*keys, "ts").columns
        offset = pmod(to_micros("ts"), length // MICROSECOND)
        pack_start = (to_micros("ts") - offset).alias("pack_start")
        bucketed = df.select(*keys, pack_start, offset.alias("offsets"), *value_cols)
        return cls(
            _collect_lists_per_batch(bucketed, [*keys, "pack_start"]),
            df,
            value_cols,
            length,
        )

    def attach(
        self,
        lookup: Lookup,
        on: Sequence[str],
        how: str = "inner",
        salt_by: str = "pack_start",
    ) -> "Packs":
        """Join a lookup table on a subset of the pack keys; see `Lookup.attach_to`."""
        counts = self.source.groupBy(*on).agg(expr("count(*) AS n_rows"))
        return replace(self, rows=lookup.attach_to(self.rows, on, how, salt_by, counts))

    def spread(self, *keys: str) -> "Packs":
        """Repartition the packs by `keys`."""
        return replace(self, rows=spread(self.rows, *keys))

    def in_blocks(self, key: str = "network_id") -> DataFrame:
        """Repartition like `blocks.in_blocks` and unpack. Keep `block` to preserve partitioning."""
        timestamped = self.rows.withColumn("ts", from_micros("pack_start"))
        bucketed = replace(self, rows=with_block(timestamped, self.length).drop("ts"))
        return bucketed.spread(key, "block").unpack()

    def unpack(self) -> DataFrame:
        """Explode packs into rows within each partition. Unused arrays are not shuffled."""
        return self.rows.selectExpr(
            "*", "posexplode(offsets) AS (pack_place, pack_offset)"
        ).select(
            *self.rows.drop("pack_start", "offsets", *self.values).columns,
            from_micros("(pack_start + pack_offset)").alias("ts"),
            *(expr(f"{name}[pack_place] AS {name}") for name in self.values),
        )


def _collect_lists_per_batch(df: DataFrame, keys: list[str]) -> DataFrame:
    value_cols = df.drop(*keys).columns

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(keys, use_threads=False)
            packed = grouped.aggregate([(name, "list") for name in value_cols])
            yield from packed.select(
                [*keys, *(f"{name}_list" for name in value_cols)]
            ).to_batches()

    fields = [StructField(name, df.schema[name].dataType) for name in keys]
    fields += [
        StructField(name, ArrayType(df.schema[name].dataType)) for name in value_cols
    ]
    return df.mapInArrow(pack_batches, StructType(fields))


def partition_signals_by_block(df: DataFrame) -> DataFrame:
    """Partition signal rows like `in_blocks`, packing them for the shuffle."""
    return Packs.of(df, SIGNAL_KEYS).in_blocks()


def join_lookup_packed(
    df: DataFrame, lookup: Lookup, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Apply `Lookup.attach_to` to time series rows, packing them if the join requires a shuffle."""
    if lookup.is_small:
        return lookup.attach_to(df, on, how)
    return Packs.of(df, on).attach(lookup, on, how).unpack()
