"""The water balance of supply areas: what flows in, what flows out, and what is used."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from mainsight.domain import (
    AREA_TIME_KEYS,
    SIGNAL_TIME_KEYS,
    DAY,
    HOUR,
    QUARTER_HOUR,
    SIGNAL_KEYS,
    NETWORK_TIME_KEYS,
)
from mainsight.functions.clock import to_calendar_date
from mainsight.functions.columns import exprs
from mainsight.functions.numeric import is_finite, snap_to_zero, stable_sum
from mainsight.operators.completeness import (
    get_complete_timestamps,
    get_network_timestamps,
)
from mainsight.operators.joins import Lookup
from mainsight.operators.packs import Packs
from mainsight.operators.quality import QualityCode, quality_codes

# A flow in m3/h that lasts for one cell amounts to this many m3 per unit.
INTERVAL_HOURS = QUARTER_HOUR / HOUR

FLOW_COLUMNS = ["inflow", "outflow", "consumption"]

BALANCE_SCHEMA = (
    "area_id bigint, ts timestamp_ntz, network_id bigint, area_name string, "
    "balance_signal string, inflow double, outflow double, consumption double"
)


def get_area_meters(config: DataFrame, areas: DataFrame) -> DataFrame:
    """Per area and signal on its boundary, how many sheet rows count it in and how many out.

    Rows without a signal name are listed too, though they never match a reading.
    """
    ends = config.selectExpr(
        *SIGNAL_KEYS,
        "stack(2, dest_area, true, source_area, false) AS (area_name, enters)",
    )
    return (
        ends.join(areas, ["network_id", "area_name"])
        .groupBy(*SIGNAL_KEYS, "area_id")
        .agg(*exprs("count_if(enters) AS n_in", "count_if(NOT enters) AS n_out"))
    )


def get_area_links(config: DataFrame, areas: DataFrame) -> DataFrame:
    """The signals that lead into an area from elsewhere, each `n_listed` times in the sheet.

    The outside is a null `source_area_id`.
    """

    def named(end: str) -> DataFrame:
        return areas.selectExpr(
            "network_id", f"area_name AS {end}", f"area_id AS {end}_id"
        )

    return (
        config.where("NOT source_area <=> dest_area")
        .join(named("dest_area"), ["network_id", "dest_area"])
        .join(named("source_area"), ["network_id", "source_area"], "left")
        .groupBy(*SIGNAL_KEYS, "source_area_id", "dest_area_id")
        .agg(expr("count(*) AS n_listed"))
    )


def sum_flows(terms: DataFrame) -> DataFrame:
    """The `inflow` and `outflow` per area and time, of valid readings joined to `area_meters`."""
    return terms.groupBy(*AREA_TIME_KEYS).agg(
        stable_sum("reading", "n_in").alias("inflow"),
        stable_sum("reading", "n_out").alias("outflow"),
    )


def _at_times(sums: DataFrame, areas: Lookup, times: DataFrame) -> DataFrame:
    """Every area at all `times` of its network, with the columns of `sums`, or zeros."""
    grid = areas.fan_out(times, "network_id")
    filled = [name for name in sums.columns if name not in AREA_TIME_KEYS]
    return grid.join(sums.hint("merge"), AREA_TIME_KEYS, "left").fillna(0, filled)


class AreaMetering:
    """The areas and the meters on their boundaries, resolved once to balance any series."""

    def __init__(self, config: DataFrame, areas: DataFrame):
        self._areas = Lookup(areas)
        self._meters = Lookup(get_area_meters(config, areas))

    def gross_flows(
        self, series: DataFrame, times: DataFrame | None = None
    ) -> DataFrame:
        """Each area's `inflow` and `outflow` at `times`, or else at all times of its network.

        Missing readings count as 0, so parts of a series give parts that add up.
        """
        valid = series.where(is_finite()).select(*SIGNAL_TIME_KEYS, "reading")
        if self._meters.is_small:
            terms = self._meters.attach_to(valid, SIGNAL_KEYS)
        else:
            # The join scatters an area's meters, which cost less to gather than their partial sums.
            terms = (
                Packs.of(valid, SIGNAL_KEYS, DAY)
                .attach(self._meters, SIGNAL_KEYS)
                .in_blocks("area_id")
            )
        sums = sum_flows(terms)
        return _at_times(
            sums,
            self._areas,
            get_network_timestamps(series) if times is None else times,
        )

    def balance(self, series: DataFrame, times: DataFrame | None = None) -> DataFrame:
        """The gross flows with their difference, `consumption`."""
        return with_consumption(self.gross_flows(series, times))


def with_consumption(gross: DataFrame) -> DataFrame:
    """Add `consumption` to gross flows, and clear all three of noise around zero."""
    net = gross.selectExpr("*", "inflow - outflow AS consumption")
    return net.withColumns({name: snap_to_zero(col(name)) for name in FLOW_COLUMNS})


def flow_balance(series: DataFrame, config: DataFrame, areas: DataFrame) -> DataFrame:
    """Every area's net `consumption` at every time of its network. Missing readings count as 0."""
    return AreaMetering(config, areas).balance(series)


def compute_complete_balance(
    series: DataFrame, config: DataFrame, areas: DataFrame
) -> DataFrame:
    """The balance at complete times only, where no gap can pass for low use."""
    return AreaMetering(config, areas).balance(series, get_complete_timestamps(series))


def build_model_series(
    series: DataFrame, config: DataFrame, areas: DataFrame
) -> DataFrame:
    """Signals and area balances in one long table, at the times when the network is complete."""
    times = Lookup(get_complete_timestamps(series))
    signals = times.select_from(
        series.where(is_finite()), NETWORK_TIME_KEYS
    ).selectExpr(
        *NETWORK_TIME_KEYS,
        "false AS is_balance",
        "signal_name AS series_name",
        "reading",
    )
    balance = AreaMetering(config, areas).balance(series, times.rows)
    return signals.union(
        balance.selectExpr(*NETWORK_TIME_KEYS, "true", "area_name", "consumption")
    )


def balance_reliability(
    series: DataFrame, config: DataFrame, areas: DataFrame
) -> DataFrame:
    """The balance with a count of its missing and stuck meters, which it cannot show by itself."""
    meters = Lookup(get_area_meters(config, areas))
    codes = quality_codes(
        meters.select_from(series.where(is_finite()), SIGNAL_KEYS), config
    )
    sums = (
        meters.attach_to(codes, SIGNAL_KEYS)
        .groupBy(*AREA_TIME_KEYS)
        .agg(
            snap_to_zero(stable_sum("reading", "n_in - n_out")).alias("consumption"),
            *exprs(
                "count(*) AS n_valid",
                f"count_if(code = {QualityCode.CONSTANT}) AS n_stuck",
            ),
        )
    )
    sizes = meters.rows.groupBy("area_id").agg(expr("count(signal_name) AS n_meters"))
    sized_areas = Lookup(areas.join(sizes, "area_id", "left").fillna(0, ["n_meters"]))
    return _at_times(sums, sized_areas, get_network_timestamps(series)).selectExpr(
        *AREA_TIME_KEYS,
        "consumption",
        "n_meters",
        "n_meters - n_valid AS n_missing",
        "n_stuck",
        "n_meters > 0 AND n_valid = n_meters AND n_stuck = 0 AS reliable",
    )


def compute_area_transfers(
    series: DataFrame, config: DataFrame, areas: DataFrame
) -> DataFrame:
    """Daily volumes from one area to another, with backflow as `reverse_volume`."""
    links = Lookup(get_area_links(config, areas).where("source_area_id IS NOT NULL"))
    return (
        links.attach_to(series.where(is_finite()), SIGNAL_KEYS)
        .groupBy(
            "source_area_id", "dest_area_id", to_calendar_date("ts").alias("cal_day")
        )
        .agg(
            *exprs(
                "sum(n_listed) AS n_terms",
                f"sum(greatest(reading, 0) * n_listed) * {INTERVAL_HOURS} AS forward_volume",
                f"sum(greatest(0, -reading) * n_listed) * {INTERVAL_HOURS} AS reverse_volume",
            )
        )
    )


def find_changed_areas(
    old_config: DataFrame, new_config: DataFrame, areas: DataFrame
) -> DataFrame:
    """The areas whose meters differ between two versions of the signal sheet."""
    old = get_area_meters(old_config, areas)
    new = get_area_meters(new_config, areas)
    differences = old.union(new).groupBy(*old.columns).count().where("count = 1")
    return areas.join(differences, "area_id", "left_semi")
