"""Transform warehouse facts into readings keyed by signal name."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, when

from mainsight.domain import SIGNAL_TIME_KEYS, EXTRACT_START
from mainsight.functions.clock import timestamp_ntz_literal
from mainsight.functions.numeric import exact_mean, is_finite, finite_or_null
from mainsight.operators.blocks import in_blocks
from mainsight.operators.catalog import TAG_KEYS, map_channel_names
from mainsight.operators.joins import Lookup
from mainsight.operators.packs import join_lookup_packed, partition_signals_by_block


def extract_facts(
    facts: DataFrame,
    signals: DataFrame,
    config: DataFrame,
    start: date = EXTRACT_START,
    end: date | None = None,
) -> DataFrame:
    """Return facts for configured tags booked from `start` through `end`, preserving duplicates."""
    channels = Lookup(signals.join(config, TAG_KEYS, "left_semi"))
    return channels.attach_to(
        filter_by_booking_date(facts, start, end), ["signal_id"]
    ).select(
        "signal_id", *TAG_KEYS, "date_key", "ts", finite_or_null().alias("reading")
    )


def filter_by_booking_date(
    facts: DataFrame, start: date, end: date | None
) -> DataFrame:
    """Return facts with a booking date (`date_key`) between `start` and `end`, inclusive."""
    facts = facts.where(col("date_key") >= timestamp_ntz_literal(start))
    return (
        facts
        if end is None
        else facts.where(col("date_key") <= timestamp_ntz_literal(end))
    )


def get_valid_facts(
    facts: DataFrame,
    signals: DataFrame,
    config: DataFrame,
    start: date = EXTRACT_START,
    end: date | None = None,
    packed: bool = False,
) -> DataFrame:
    """Return facts booked from `start` through `end` with a name, timestamp and valid reading.

    Set `packed` when the full result will be read. It reduces shuffle size if the config is too
    large to broadcast, but prevents partition pruning by downstream filters.
    """
    channels = Lookup(
        map_channel_names(signals, config).where("signal_name IS NOT NULL")
    )
    valid_facts = filter_by_booking_date(facts, start, end).where(
        isnotnull("ts") & is_finite()
    )
    if packed:
        projected = valid_facts.select("signal_id", "ts", "reading", "date_key")
        named_facts = join_lookup_packed(projected, channels, ["signal_id"])
    else:
        named_facts = channels.attach_to(valid_facts, ["signal_id"])
    return named_facts.select(*SIGNAL_TIME_KEYS, "reading", "date_key")


def classify_facts(
    facts: DataFrame, signals: DataFrame, config: DataFrame, start: date = EXTRACT_START
) -> DataFrame:
    """Add the signal name and first matching rejection `reason` (null if valid) to each fact."""
    rejection_reason = (
        when(col("date_key") < timestamp_ntz_literal(start), "before_start")
        .when(isnull("network_id"), "unknown_signal")
        .when(isnull("signal_name"), "not_configured")
        .when(isnull("ts"), "no_time")
        .when(isnull("reading"), "no_reading")
    )
    named_facts = Lookup(map_channel_names(signals, config)).attach_to(
        facts, ["signal_id"], "left"
    )
    return named_facts.withColumn("reading", finite_or_null()).withColumn(
        "reason", rejection_reason
    )


def get_quarantined_facts(classified_facts: DataFrame) -> DataFrame:
    """Return exactly the classified facts that `get_valid_facts` rejects."""
    rejected_facts = classified_facts.where("reason IS NOT NULL")
    return rejected_facts.select("signal_id", "date_key", "ts", "reading", "reason")


def average_duplicates(named_facts: DataFrame) -> DataFrame:
    """Deduplicate by signal and timestamp, returning the mean `reading` and the count `n_facts`.

    Duplicates are rare, so map-side aggregation would only widen the rows and cause spills.
    The `block` column is preserved if the input has one.
    """
    grouped = in_blocks(named_facts).groupBy(*SIGNAL_TIME_KEYS, "block")
    means = grouped.agg(
        exact_mean("reading").alias("reading"), expr("count(*) AS n_facts")
    )
    return means if "block" in named_facts.columns else means.drop("block")


def raw_readings(
    facts: DataFrame,
    signals: DataFrame,
    config: DataFrame,
    start: date = EXTRACT_START,
    end: date | None = None,
) -> DataFrame:
    """Build the irregular time series used by all downstream steps."""
    valid_facts = get_valid_facts(facts, signals, config, start, end, packed=True)
    return average_duplicates(
        partition_signals_by_block(valid_facts.drop("date_key"))
    ).drop("block")
