"""Spark session builder with defaults tuned for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sensor data compresses to a few bytes per row, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job generates a few hundred classes; the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # AQE renders the plan as text on every update, and this is the cheapest explain mode.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the spark-submit value is used.

    The defaults only affect performance; the library gives the same results on any session.
    """
    builder = SparkSession.builder.appName("mainsight").config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
