"""Signal metadata and validation for the manually maintained config sheets.

The config may contain duplicates. The last row for a tag determines its signal name, and the first
row for a signal name determines its interpolation method. Strings are matched exactly, per network.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, when

from mainsight.domain import SIGNAL_KEYS
from mainsight.functions.columns import exprs
from mainsight.functions.filling import DEFAULT_METHOD, METHODS, method_in

TAG_KEYS = ["network_id", "tag"]


def mark_effective_rows(config: DataFrame) -> DataFrame:
    """Add `maps_tag` and `sets_method` flags marking which duplicate row takes precedence."""
    last_per_tag = (
        config.dropna(subset="tag")
        .groupBy(*TAG_KEYS)
        .agg(F.max("config_id").alias("id"))
    )
    first_per_signal = (
        config.dropna(subset="signal_name")
        .groupBy(*SIGNAL_KEYS)
        .agg(F.min("config_id").alias("id"))
    )
    marked = config
    for flag, effective_ids in {
        "maps_tag": last_per_tag,
        "sets_method": first_per_signal,
    }.items():
        flagged = effective_ids.selectExpr("id AS config_id", f"true AS {flag}")
        marked = marked.join(flagged, "config_id", "left").fillna({flag: False})
    return marked


def get_tag_names(config: DataFrame) -> DataFrame:
    """Return the `signal_name` for each mapped tag."""
    return (
        config.where("tag IS NOT NULL")
        .groupBy(*TAG_KEYS)
        .agg(expr("max_by(signal_name, config_id) AS signal_name"))
        .where("signal_name IS NOT NULL")
    )


def map_channel_names(signals: DataFrame, config: DataFrame) -> DataFrame:
    """Map each warehouse channel to its network and `signal_name` (null if not configured)."""
    return signals.join(get_tag_names(config), TAG_KEYS, "left").select(
        "signal_id", *SIGNAL_KEYS
    )


def get_interpolation_methods(config: DataFrame) -> DataFrame:
    """Return the `interp_method` for each configured signal."""
    method_expr = (
        f"coalesce(nullif(min_by(interp_method, config_id), ''), '{DEFAULT_METHOD}')"
    )
    return (
        config.where("signal_name IS NOT NULL")
        .groupBy(*SIGNAL_KEYS)
        .agg(expr(f"{method_expr} AS interp_method"))
    )


def unknown_methods(config: DataFrame) -> DataFrame:
    """Return signals with an unrecognized `interp_method`, whose gaps are left unfilled."""
    return get_interpolation_methods(config).where(~method_in(METHODS))


def get_signals_by_kind(config: DataFrame, kind: str) -> DataFrame:
    """Return signals with at least one config row of the given kind, e.g. `Pressure` or `Flow`."""
    named_config = config.where("signal_name IS NOT NULL")
    return named_config.where(col("kind") == kind).select(*SIGNAL_KEYS).distinct()


def signal_catalog(config: DataFrame) -> DataFrame:
    """Build one row per signal with its method, roles, source/destination areas and tag count."""
    roles = (
        mark_effective_rows(config)
        .groupBy(*SIGNAL_KEYS)
        .agg(
            *exprs(
                "bool_or(kind <=> 'Pressure') AS is_pressure",
                "bool_or(kind <=> 'Flow') AS is_flow",
                "sort_array(collect_set(source_area)) AS source_areas",
                "sort_array(collect_set(dest_area)) AS dest_areas",
                "count_if(maps_tag) AS n_tags",
            )
        )
    )
    methods = get_interpolation_methods(config).withColumn(
        "method_known", method_in(METHODS)
    )
    return methods.join(roles, SIGNAL_KEYS)


def absent_signals(
    readings: DataFrame, signals: DataFrame, config: DataFrame
) -> DataFrame:
    """Return configured signals that have no readings, with a diagnostic `cause` for each."""
    known_tags = signals.selectExpr(*TAG_KEYS, "true AS in_warehouse").distinct()
    cause_expr = """
        CASE WHEN NOT bool_or(maps_tag) THEN 'no_tag'
             WHEN count_if(maps_tag AND in_warehouse) = 0 THEN 'unknown_tag'
             ELSE 'no_usable_facts' END AS cause"""
    return (
        mark_effective_rows(config)
        .where("signal_name IS NOT NULL")
        .join(known_tags, TAG_KEYS, "left")
        .groupBy(*SIGNAL_KEYS)
        .agg(expr(cause_expr))
        .join(readings.select(*SIGNAL_KEYS).distinct(), SIGNAL_KEYS, "left_anti")
    )


def audit_config(config: DataFrame, signals: DataFrame, areas: DataFrame) -> DataFrame:
    """Return one row per config row and `problem` that causes data loss or an incorrect balance."""
    enriched = mark_effective_rows(config).join(
        signals.selectExpr(*TAG_KEYS, "true AS tag_found").distinct(), TAG_KEYS, "left"
    )
    for area_col in ("source_area", "dest_area"):
        known_areas = areas.selectExpr(
            "network_id", f"area_name AS {area_col}", f"true AS {area_col}_found"
        )
        enriched = enriched.join(
            known_areas.distinct(), ["network_id", area_col], "left"
        )

    checks = {
        "blank": expr("tag IS NULL OR signal_name IS NULL"),
        "tag_overridden": expr("tag IS NOT NULL AND NOT maps_tag"),
        "name_repeated": expr("signal_name IS NOT NULL AND NOT sets_method"),
        "unknown_tag": expr("tag IS NOT NULL AND tag_found IS NULL"),
        "unknown_area": expr(
            "source_area IS NOT NULL AND source_area_found IS NULL "
            "OR dest_area IS NOT NULL AND dest_area_found IS NULL"
        ),
        "self_loop": expr("source_area = dest_area"),
        "link_not_flow": expr(
            "coalesce(source_area, dest_area) IS NOT NULL AND NOT kind <=> 'Flow'"
        ),
        "unknown_method": expr("interp_method != ''") & ~method_in(METHODS),
    }
    problems = array(
        *(when(condition, problem) for problem, condition in checks.items())
    )
    check_results = enriched.select(
        "config_id", explode(problems).alias("problem"), "network_id"
    )
    return check_results.where("problem IS NOT NULL")


def check_rules(rules: DataFrame, config: DataFrame) -> DataFrame:
    """Add a `status` to each untrusted-period rule: `ok`, or the reason it can never apply."""
    known_kinds = config.selectExpr(
        "network_id", "kind", "true AS kind_found"
    ).distinct()
    status_expr = """
        CASE WHEN kind IS NULL OR start_ts IS NULL OR end_ts IS NULL THEN 'incomplete'
             WHEN end_ts < start_ts THEN 'reversed'
             WHEN kind_found IS NULL THEN 'unknown_kind'
             ELSE 'ok' END AS status"""
    return rules.join(known_kinds, ["network_id", "kind"], "left").selectExpr(
        *rules.columns, status_expr
    )
