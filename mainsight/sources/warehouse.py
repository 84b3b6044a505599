"""Input tables and their declared schemas."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "measurements": "signal_id bigint, date_key timestamp_ntz, ts timestamp_ntz, reading double",
    "series_history": "network_id bigint, signal_name string, ts timestamp_ntz, reading double",
    "signals": "signal_id bigint, network_id bigint, tag string",
    "signal_config": (
        "config_id bigint, network_id bigint, tag string, signal_name string, kind string, "
        "source_area string, dest_area string, interp_method string, unit_label string, "
        "site string, remark string"
    ),
    "validation_rules": (
        "rule_id bigint, network_id bigint, kind string, start_ts timestamp_ntz, "
        "end_ts timestamp_ntz, remark string"
    ),
    "areas": "area_id bigint, network_id bigint, area_name string, balance_signal string",
    "stations": (
        "station_id bigint, area_id bigint, station_name string, ordinal int, "
        "pressure_signal string, flow_signals array<string>"
    ),
    "pressure_points": (
        "point_id bigint, area_id bigint, point_name string, pressure_signal string, "
        "flow_signal string, min_flow double"
    ),
    "wide_extracts": "extract_id bigint, network_id bigint, column_names array<string>",
    "wide_rows": "extract_id bigint, ts timestamp_ntz, readings array<double>",
}


@dataclass(frozen=True)
class Warehouse:
    """Reader for input tables stored under `location` as `<name>.parquet` files or folders.

    Tables in `named` are read from the Spark catalog instead, using the mapped names. To read from
    a database, register its tables with `USING jdbc` and a `partitionColumn`. Catalog columns are
    matched by name, and a missing column or incompatible type fails immediately.
    """

    spark: SparkSession
    location: str
    named: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if unknown := self.named.keys() - SCHEMAS.keys():
            raise ValueError(
                f"{sorted(unknown)} are not among the input tables {list(SCHEMAS)}"
            )

    @classmethod
    def in_catalog(cls, spark: SparkSession, namespace: str) -> "Warehouse":
        """Create a warehouse that reads each input from the table or view `<namespace>.<name>`."""
        return cls(spark, namespace, {name: f"{namespace}.{name}" for name in SCHEMAS})

    def describe(self) -> str:
        """Return the location and catalog table mappings as a string."""
        return " ".join([self.location, *sorted(map("=".join, self.named.items()))])

    def table(self, name: str) -> DataFrame:
        """Read an input table using its schema from `SCHEMAS`."""
        if name in self.named:
            schema = StructType.fromDDL(SCHEMAS[name])
            return self.spark.table(self.named[name]).select(schema.names).to(schema)
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.location}/{name}.parquet"
        )

    @property
    def facts(self) -> DataFrame:
        """Raw measurements as recorded in the warehouse."""
        return self.table("measurements")

    @property
    def history(self) -> DataFrame:
        """The long-term 15-minute series."""
        return self.table("series_history")

    @property
    def signals(self) -> DataFrame:
        """The warehouse's channels and their tags."""
        return self.table("signals")

    @property
    def config(self) -> DataFrame:
        """Manually maintained signal configuration."""
        return self.table("signal_config")

    @property
    def rules(self) -> DataFrame:
        """Manually maintained validation rules that mark untrusted periods."""
        return self.table("validation_rules")

    @property
    def areas(self) -> DataFrame:
        """Supply areas."""
        return self.table("areas")

    @property
    def stations(self) -> DataFrame:
        """Pumping stations."""
        return self.table("stations")

    @property
    def points(self) -> DataFrame:
        """Points at which pressure is modelled."""
        return self.table("pressure_points")
