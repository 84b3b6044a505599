"""Load manually maintained configuration and existing series into typed, validated tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from mainsight.operators.catalog import check_rules, mark_effective_rows
from mainsight.operators.topology import Topology, check_points
from mainsight.operators.wide import (
    check_wide_rows,
    union_extracts,
    unpivot_wide_rows,
    unpivot_signals,
)
from mainsight.plans.history import StoredHistory
from mainsight.plans.stages import report_rejected_points
from mainsight.sources.sheets import read_sheet
from mainsight.sources.store import Store
from mainsight.sources.warehouse import SCHEMAS, Warehouse


def import_signal_sheet(path: str, store: Store, line_sep: str = "\n") -> DataFrame:
    """Import the signal sheets at `path`, flagging which duplicate rows take effect."""
    sheet = read_sheet(store.spark, path, SCHEMAS["signal_config"], line_sep)
    return store.write("signal_config", mark_effective_rows(sheet))


def import_rule_sheet(
    path: str, config: DataFrame, store: Store, line_sep: str = "\n"
) -> DataFrame:
    """Import the validation rule sheets (untrusted periods) at `path`, flagging invalid rules."""
    sheet = read_sheet(store.spark, path, SCHEMAS["validation_rules"], line_sep)
    return store.write("validation_rules", check_rules(sheet, config))


def import_topology(topology: Topology, config: DataFrame, store: Store) -> DataFrame:
    """Write the accepted points' routes, report rejected points and return each point's status."""
    point_status = store.write("point_status", check_points(topology, config))
    store.write("routes", topology.routes())
    report_rejected_points(point_status, store)
    return point_status


def import_wide_series(
    paths: Sequence[str], network_id: int, time_column: str, store: Store
) -> DataFrame:
    """Import one network's wide Parquet extracts (one column per signal) as a long-format series.

    The extracts need not have the same signals, but must not overlap in time.
    """
    wide_df = union_extracts([store.spark.read.parquet(path) for path in paths])
    keyed_df = wide_df.withColumnRenamed(time_column, "ts").withColumns(
        {
            "network_id": lit(network_id).cast("bigint"),
            "ts": col("ts").cast("timestamp_ntz"),
        }
    )
    return store.write_series(
        f"imported_series_{network_id}", unpivot_signals(keyed_df)
    )


def import_wide_rows(warehouse: Warehouse, store: Store, label: str) -> DataFrame:
    """Upsert all networks' wide extracts into the stored history and return the updated table.

    Invalid rows are stored with their rejection reason. The import is idempotent: rerunning it
    under any `label` leaves the readings unchanged.
    """
    headers = warehouse.table("wide_extracts")
    checked_rows = check_wide_rows(warehouse.table("wide_rows"), headers)
    store.report(
        "rejected_wide_rows",
        checked_rows.where("reason IS NOT NULL"),
        "unusable wide rows",
    )
    history = StoredHistory(store)
    history.seed(warehouse.history)
    history.upsert(
        unpivot_wide_rows(checked_rows.where("reason IS NULL"), headers), label
    )
    return history.table.read()
