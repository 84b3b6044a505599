"""Broadcast and salted joins that handle skewed keys and lookup tables of any size."""

import copy
import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from mainsight.sources.workspace import checkpoint

# A key is hot if its row count exceeds both this threshold and the mean rows per shuffle partition.
HOT_KEY_ROW_THRESHOLD = 500

# Limit on the number of salted keys. Any other key holds under 0.1% of the rows, and adaptive
# query execution splits its partition if it is still too large.
MAX_HOT_KEYS = 1000

# Target number of lookup rows per key and shard in a fan-out join.
FAN_OUT_ROWS = 200


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame across all shuffle partitions.

    Without `keys`, partition by a hash of the whole row. Passing the columns directly is not enough:
    Spark removes a repartition on the previous step's keys, then coalesces its small partitions.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return df.repartition(num_partitions, *(keys or [xxhash64(*df.columns)]))


def get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Parse a Spark size setting, such as `10MB`, into bytes."""
    setting = spark.conf.get(name).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def salted_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join `df` (left side) to a table of any size, salting hot keys to mitigate skew.

    Only the table's hot-key rows are replicated. `salt_by` is a column of `df` that varies within
    a join key. Detecting hot keys takes an extra scan of the key columns of `df`, unless `counts`
    provides one row per key with its `n_rows`.
    """
    key_hash = xxhash64(
        *[col(name).try_cast(table.schema[name].dataType) for name in on]
    )
    if counts is None:
        key_counts = _get_hot_key_candidates(
            df.select(key_hash.alias("key")).rollup("key").count()
        )
        total_rows = key_counts.pop(None, 0)
    else:
        key_counts = _get_hot_key_candidates(counts.select(key_hash, "n_rows"))
        total_rows = counts.agg(F.sum("n_rows")).first()[0] if key_counts else 0
    threshold = max(
        total_rows / get_shuffle_partitions(df.sparkSession), HOT_KEY_ROW_THRESHOLD
    )
    hot_keys = sorted(key for key, count in key_counts.items() if count > threshold)
    if not hot_keys:
        return df.join(table.hint("merge"), list(on), how)
    num_salts = when(
        key_hash.isin(hot_keys), math.ceil(4 * max(key_counts.values()) / threshold)
    ).otherwise(1)
    salted = df.withColumn("salt", pmod(F.hash(salt_by), num_salts))
    replicated = table.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated.hint("merge"), [*on, "salt"], how).drop("salt")


def _get_hot_key_candidates(key_counts: DataFrame) -> dict[int | None, int]:
    """Collect row counts for the most frequent keys above `HOT_KEY_ROW_THRESHOLD`."""
    candidates = key_counts.toDF("key", "size").where(
        col("size") > HOT_KEY_ROW_THRESHOLD
    )
    return dict(candidates.orderBy(desc("size"), "key").take(MAX_HOT_KEYS + 1))


class Lookup:
    """The smaller side of one or more joins, checkpointed and measured in a single pass.

    Every table grows with the number of networks, so none is assumed to fit in memory, and Spark's
    size estimates for join results are unreliable. The table is broadcast if its measured size is
    within `spark.sql.autoBroadcastJoinThreshold`; otherwise joins use `salted_join`.
    """

    def __init__(self, table: DataFrame):
        observation = Observation()
        row_bytes = (
            f"octet_length(cast(struct(*) AS string)) + 8 * {len(table.columns)}"
        )
        self.rows = checkpoint(
            table.observe(observation, expr(f"nvl(sum({row_bytes}), 0) AS bytes"))
        )
        broadcast_threshold = get_conf_bytes(
            table.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
        )
        self.is_small = observation.get["bytes"] <= broadcast_threshold

    def where(self, condition: Column | str) -> "Lookup":
        """Return a filtered lookup without remeasuring it, as a filter cannot increase its size."""
        filtered = copy.copy(self)
        filtered.rows = self.rows.where(condition)
        return filtered

    def attach_to(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        salt_by: str | None = "ts",
        counts: DataFrame | None = None,
    ) -> DataFrame:
        """Join `df` (left side) to this table; `how` must be `inner` or a left join type.

        `salt_by` is a column of `df` that varies within a join key. Pass None to skip salting when
        the key cannot be skewed, e.g. when it includes a timestamp. For `counts`, see `salted_join`.
        """
        if self.is_small:
            return df.join(broadcast(self.rows), list(on), how)
        if salt_by is None or salt_by in on:
            return df.join(self.rows.hint("merge"), list(on), how)
        return salted_join(df, self.rows, on, salt_by, how, counts)

    def select_from(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return the rows of `df` that have a match in this table (left semi join)."""
        return self.attach_to(df, on, "left_semi")

    def fan_out(self, df: DataFrame, key: str) -> DataFrame:
        """Run an inner join whose output is far larger than its inputs, e.g. timestamps by areas.

        Spark sizes tasks by input, which underestimates the work here. To compensate, `df` is
        distributed across all tasks, and a table too large to broadcast is split into shards of
        bounded size per key.
        """
        if self.is_small:
            return spread(df).join(broadcast(self.rows), key)
        shard_counts = self.rows.groupBy(key).agg(
            expr(f"ceil(count(*) / {FAN_OUT_ROWS}) AS n_shards")
        )
        shard_id = pmod(xxhash64(*self.rows.columns), col("n_shards"))
        sharded = self.rows.join(shard_counts, key).select(
            *self.rows.columns, shard_id.alias("shard")
        )
        replicated = df.join(shard_counts, key).selectExpr(
            *df.columns, "explode(sequence(0L, n_shards - 1)) AS shard"
        )
        return replicated.join(sharded.hint("merge"), [key, "shard"]).drop("shard")
