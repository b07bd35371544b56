"""Aggregations for the report's charts. Counts are of facts, not alerts, unless stated otherwise.

The ranking windows run over aggregated counts: one row per severity, tactic or technique.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tacticmap.operators.enrich import fact_count


def _rank_counts(facts: DataFrame, key: str, order_by: str) -> DataFrame:
    counts = (
        facts.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(fact_count(facts).alias("count"))
    )
    return counts.selectExpr(
        f"row_number() OVER (ORDER BY {order_by}) AS position", key, "count"
    )


def count_by_severity(facts: DataFrame) -> DataFrame:
    """Count facts per non-null severity, ranked by ascending severity."""
    return _rank_counts(facts, "severity", "severity")


def count_by_tactic(facts: DataFrame) -> DataFrame:
    """Count facts per non-null tactic, ranked by ascending count."""
    return _rank_counts(facts, "tactic", "count, tactic")


def count_by_technique(facts: DataFrame) -> DataFrame:
    """Count facts per technique name, ranked by ascending count. Ids sharing a name are merged."""
    return _rank_counts(facts, "technique", "count, technique")


def tactic_radar_series(facts: DataFrame) -> DataFrame:
    """Return one row of parallel ``tactics`` and ``counts`` arrays, omitting unobserved tactics."""
    sorted_counts = expr("sort_array(collect_list(struct(count, tactic))) AS spokes")
    series = count_by_tactic(facts).agg(sorted_counts)
    return series.selectExpr("spokes.tactic AS tactics", "spokes.count AS counts")


def tactic_severity_totals(facts: DataFrame) -> DataFrame:
    """Count facts, distinct alerts and distinct devices by tactic and severity, with all subtotals.

    ``level`` is both, tactic, severity or total. A cube with two distinct counts would expand every
    fact into twelve rows. Instead, each fact is expanded into two, one for its alert and one for
    its device, and these are pre-aggregated before the subtotals are derived.
    """
    entity_counts = (
        facts.selectExpr(
            "tactic",
            "severity",
            "stack(2, id, NULL, 0, NULL, device_id, 1) AS (alert, device, n)",
        )
        .groupBy("alert", "device", "tactic", "severity")
        .agg(expr("sum(n) AS n"))
    )
    # Each alert or device now has at most one row per tactic and severity, so there are no hot
    # keys. One sorted pass flags its first row in each subtotal, so tasks need not track seen ids.
    entity_window = "PARTITION BY alert, device ORDER BY tactic, severity"
    preceding_window = (
        f"{entity_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    subtotal_rows = entity_counts.selectExpr(
        "*",
        f"row_number() OVER ({entity_window}) = 1 AS is_first",
        f"lag(tactic) OVER ({entity_window}) AS last_tactic",
        f"collect_set(struct(severity)) OVER ({preceding_window}) AS severities",
    ).selectExpr(
        "alert",
        "device",
        "n",
        """stack(4, 'both', tactic, severity, true,
                    'tactic', tactic, NULL, is_first OR tactic IS DISTINCT FROM last_tactic,
                    'severity', NULL, severity, NOT array_contains(severities, struct(severity)),
                    'total', NULL, NULL, is_first)
           AS (level, tactic, severity, is_new)""",
    )
    return subtotal_rows.groupBy("level", "tactic", "severity").agg(
        expr("sum(n) AS n_facts"),
        expr("count(alert) FILTER (WHERE is_new) AS n_alerts"),
        expr("count(device) FILTER (WHERE is_new) AS n_devices"),
    )
