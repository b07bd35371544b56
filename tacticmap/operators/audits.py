"""Data quality checks for stored alerts and export files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, explode_outer, expr
from pyspark.sql.types import LongType

from tacticmap.functions.json_values import json_type, json_members, cast_variant
from tacticmap.schemas import (
    ALERT_TYPES,
    ANALYTICS,
    MIN_SEVERITY,
    WATCHLIST,
    require_columns,
)

PASSED = "passed"

# Maps each rule to its violation condition. Reports would drop or misinterpret matching alerts.
ALERT_RULES = {
    "unknown_type": f"type IS NULL OR type NOT IN {ALERT_TYPES}",
    "bad_severity": f"severity IS NULL OR severity < {MIN_SEVERITY}",
    "missing_time": "create_time IS NULL OR first_event_time IS NULL",
    "event_after_creation": "first_event_time > create_time",
    "missing_device_name": "device_name IS NULL OR device_name = ''",
    "no_indicators": f"type = '{ANALYTICS}' AND coalesce(array_size(threat_indicators), 0) = 0",
    "no_report_id": f"type = '{WATCHLIST}' AND report_id IS NULL",
}

_AUDITED_COLUMNS = (
    "id",
    "org_key",
    "type",
    "severity",
    "create_time",
    "first_event_time",
    "device_name",
    "threat_indicators",
    "report_id",
)


def with_rule_violations(alerts: DataFrame) -> DataFrame:
    """Add ``broken_rules``: the names of the ``ALERT_RULES`` that each row violates."""
    require_columns(alerts, _AUDITED_COLUMNS, "alerts to audit")
    checks_sql = ", ".join(
        f"if({cond}, '{rule}', NULL)" for rule, cond in ALERT_RULES.items()
    )
    return alerts.selectExpr("*", f"array_compact(array({checks_sql})) AS broken_rules")


def rule_counts(audited: DataFrame) -> DataFrame:
    """Count rows and distinct alerts per organisation and violated rule.

    Rows without violations are counted under ``passed``.
    """
    rule_sql = (
        f"explode(if(size(broken_rules) = 0, array('{PASSED}'), broken_rules)) AS rule"
    )
    return (
        audited.selectExpr("org_key", "id", rule_sql)
        .groupBy("org_key", "rule")
        .agg(expr("count(*) AS n_rows"), expr("count(DISTINCT id) AS n_alerts"))
    )


def audit_exports(exports: DataFrame) -> DataFrame:
    """Return the ``status`` and invalid alert counts of each parsed export.

    ``cut_short`` marks a truncated export: the search found ``n_unsaved`` more alerts than it saved.
    """

    def count_sql(condition: str) -> str:
        return f"bigint(array_size(filter(results, alert -> {condition})))"

    with_counts = exports.withColumn(
        "num_found", cast_variant("num_found", LongType())
    ).selectExpr("*", "bigint(array_size(results)) AS n_alerts")
    return with_counts.selectExpr(
        "export_id",
        """CASE WHEN problem IS NOT NULL THEN problem
                WHEN num_found > n_alerts THEN 'cut_short'
                WHEN n_alerts = 0 THEN 'empty'
                ELSE 'ok' END AS status""",
        "n_alerts",
        count_sql("try_variant_get(alert, '$.id', 'string') IS NULL")
        + " AS n_without_id",
        count_sql(
            "(try_variant_get(alert, '$.type', 'string') = alert_type) IS NOT TRUE"
        )
        + " AS n_other_type",
        "greatest(num_found, n_alerts) - n_alerts AS n_unsaved",
    )


def field_inventory(exports: DataFrame) -> DataFrame:
    """Return counts and the first export time for each top-level alert field and JSON type.

    Exports have an open schema, so this surfaces schema drift: new fields and changed types.
    """
    # Outer explodes keep Spark from adding a filter that would parse every file a second time.
    per_file = (
        exports.withColumn("alert", explode_outer("results"))
        .select("*", explode(json_members("alert")).alias("field", "value"))
        .groupBy("alert_type", "field", json_type("value").alias("kind"), "export_id")
        .agg(expr("count(*) AS n_alerts"), expr("min(exported_at) AS exported_at"))
    )
    return per_file.groupBy("alert_type", "field", "kind").agg(
        expr("sum(n_alerts) AS n_alerts"),
        expr("count(*) AS n_files"),
        expr("min(exported_at) AS first_exported_at"),
    )
