"""Operators for watchlist alerts and the reports (detection rules) that raised them.

Watchlist alerts have no tokens; their techniques come from report tags. The reports table grows
with the data and alerts are heavily skewed towards a few reports, so alerts are aggregated before
joining where possible. Otherwise, hot join keys are salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode, expr

from tacticmap.functions.techniques import (
    extract_tag_technique,
    normalize_technique_id,
    tag_techniques,
)
from tacticmap.functions.times import DAY
from tacticmap.operators.catalog import usable_techniques
from tacticmap.operators.joins import join_salting_hot_keys
from tacticmap.operators.ordering import asof_join, with_preceding
from tacticmap.operators.reshape import (
    flatten_structs,
    sort_columns,
    suffix_conflicting_columns,
)
from tacticmap.operators.versions import current_alerts
from tacticmap.schemas import WATCHLIST, require_columns

RESOLUTION_DAYS = 7


def distinct_report_ids(alerts: DataFrame) -> DataFrame:
    """Return the distinct non-null ``report_id`` values in ``alerts``."""
    return alerts.filter("report_id IS NOT NULL").select("report_id").distinct()


def lookup_reports(reports: DataFrame, report_ids: DataFrame) -> DataFrame:
    """Return the reports whose id is in ``report_ids``."""
    return reports.join(report_ids.selectExpr("report_id AS id"), "id", "left_semi")


def unresolved_reports(report_ids: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the rows of ``report_ids`` whose non-null id has no match in ``reports``."""
    known_ids = reports.selectExpr("id AS report_id")
    return report_ids.filter("report_id IS NOT NULL").join(
        known_ids, "report_id", "left_anti"
    )


def with_last_lookup(report_ids: DataFrame, responses: DataFrame) -> DataFrame:
    """Add each report's request count (``n_lookups``) and ``last_http_status``."""
    lookup_stats = responses.groupBy(expr("requested_id AS report_id")).agg(
        expr("count(*) AS n_lookups"),
        expr(
            "max_by(http_status, struct(fetched_at, response_id)) AS last_http_status"
        ),
    )
    return report_ids.join(lookup_stats, "report_id", "left").fillna({"n_lookups": 0})


def enrich_watchlist_alerts(alerts: DataFrame, reports: DataFrame) -> DataFrame:
    """Join alerts to their flattened reports, dropping alerts with no matching report.

    Alert columns come first, sorted by name, followed by report columns prefixed with ``report_``.
    Conflicting column names are suffixed with ``_x`` for the alert and ``_y`` for the report.
    """
    require_columns(alerts, ["report_id"], "watchlist alerts")
    require_columns(reports, ["id"], "reports")
    flat = flatten_structs(reports, "report_")
    left = suffix_conflicting_columns(
        sort_columns(alerts), set(flat.columns) - {"report_id"}, "_x"
    )
    right = suffix_conflicting_columns(flat, set(alerts.columns) - {"report_id"}, "_y")
    return join_salting_hot_keys(left, right, "report_id")


def explode_report_tags(reports: DataFrame, keep_list: bool = False) -> DataFrame:
    """Explode reports to one row per tag, adding ``tag_pos``, ``tag`` and its ``technique_id``.

    A report without tags yields one row with these columns null. Set ``keep_list`` to retain the
    ``tags`` array.
    """
    tags = reports.selectExpr("*", "posexplode_outer(tags) AS (tag_pos, tag)")
    parsed = tags.withColumn(
        "technique_id", normalize_technique_id(extract_tag_technique("tag"))
    )
    return parsed if keep_list else parsed.drop("tags")


def watchlist_techniques(tags: DataFrame) -> DataFrame:
    """Return the distinct technique ids in exploded tags, without checking the catalog."""
    return tags.select("technique_id").filter("technique_id IS NOT NULL").distinct()


def report_techniques(reports: DataFrame) -> DataFrame:
    """Return one row per ``report_id`` and distinct ``technique_id`` in its tags."""
    return reports.select(
        expr("id AS report_id"), explode(tag_techniques("tags")).alias("technique_id")
    )


def watchlist_technique_scores(
    alerts: DataFrame, reports: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Count current alerts, distinct reports and distinct devices per tagged technique.

    ``in_catalog`` helps identify false matches, such as T8443 extracted from the tag ``port8443``.
    """
    scores = (
        current_alerts(
            alerts, "report_id", "device_id", "severity", alert_type=WATCHLIST
        )
        .groupBy("report_id", "device_id")
        .agg(expr("count(*) AS n_alerts"), expr("max(severity) AS severity"))
        .join(report_techniques(reports), "report_id")
        .groupBy("technique_id")
        .agg(
            expr("sum(n_alerts) AS n_alerts"),
            expr("count(DISTINCT report_id) AS n_reports"),
            expr("count(DISTINCT device_id) AS n_devices"),
            expr("max(severity) AS max_severity"),
        )
    )
    valid_ids = (
        usable_techniques(catalog)
        .selectExpr("technique_id", "true AS in_catalog")
        .distinct()
    )
    return scores.join(valid_ids, "technique_id", "left").fillna({"in_catalog": False})


def report_tags_at_alert_time(
    alerts: DataFrame, report_versions: DataFrame
) -> DataFrame:
    """Join each current watchlist alert to its report's ``technique_ids`` as of ``create_time``.

    ``report_versions`` has one row per fetch: id, tags, fetched_at and response_id.
    ``technique_ids`` and ``response_id`` are null if the report had not been fetched by then.
    """
    current = current_alerts(alerts, "report_id", "create_time", alert_type=WATCHLIST)
    versions = report_versions.select(
        expr("id AS report_id"),
        "fetched_at",
        "response_id",
        tag_techniques("tags").alias("technique_ids"),
    )
    joined = asof_join(
        current,
        versions,
        ["report_id"],
        ["create_time", "id"],
        ["fetched_at", "response_id"],
    )
    return joined.selectExpr(
        "id", "report_id", "version.response_id", "version.technique_ids"
    )


def resolve_reports(
    alerts: DataFrame, lookups: DataFrame, tolerance_days: int = RESOLUTION_DAYS
) -> DataFrame:
    """Match each alert to the next successful lookup of its report within ``tolerance_days``.

    Adds that lookup's ``response_id``, ``fetched_at`` and ``report_title``, and a ``status``:
    resolved, failed (all lookups in the window failed) or waiting (no lookups in the window). Each
    report's alerts and lookups are scanned once in descending time order, avoiding a range join.
    """
    timeline = alerts.selectExpr("*", "create_time AS moment").unionByName(
        lookups.dropna(subset="report_id").selectExpr(
            "report_id",
            "fetched_at AS moment",
            "struct(fetched_at, response_id, report_title) AS lookup",
            "succeeded",
        ),
        allowMissingColumns=True,
    )
    # Lookups have a null id and nulls sort first, so they precede alerts with the same timestamp.
    order_by = [desc("moment"), "id", "lookup.response_id"]
    next_lookup_aggs = {
        "next_try": ("min", "lookup.fetched_at"),
        "next_success": ("min", "if(succeeded, lookup, NULL)"),
    }

    def in_window(time_col: str) -> str:
        return f"unix_micros({time_col}) - unix_micros(create_time) <= {tolerance_days * DAY}"

    return (
        with_preceding(timeline, ["report_id"], order_by, next_lookup_aggs)
        .filter("lookup IS NULL")
        .selectExpr(
            "*",
            f"if({in_window('next_success.fetched_at')}, next_success, NULL) AS found",
        )
        .selectExpr(
            *alerts.columns,
            f"""CASE WHEN found IS NOT NULL THEN 'resolved'
                     WHEN {in_window("next_try")} THEN 'failed'
                     ELSE 'waiting' END AS status""",
            "found.*",
        )
    )
