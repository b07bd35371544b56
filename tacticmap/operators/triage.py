"""Triage prioritisation: rankings of facts, alerts and devices, and uniform alert sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    expr,
    lit,
    row_number,
    xxhash64,
)

from tacticmap.operators.catalog import technique_tactic_bridge
from tacticmap.operators.enrich import explode_alert_technique_ids, alert_techniques
from tacticmap.operators.ordering import top_per_group, with_position
from tacticmap.operators.search import filter_min_severity
from tacticmap.operators.versions import mark_one_row_per_alert
from tacticmap.schemas import HIGH_SEVERITY

TOP_ROWS = 5
SAMPLE_SIZE = 20

_TIE_BREAKERS = ("id", "technique_id", "technique", "tactic", "device_name")


def filter_technique(facts: DataFrame, name: str) -> DataFrame:
    """Filter facts by exact technique name."""
    return facts.filter(col("technique") == name)


def top_by_severity(facts: DataFrame, k: int = TOP_ROWS) -> DataFrame:
    """Return the top ``k`` facts by severity, each with a unique ``position`` even when tied."""
    order_by = [desc_nulls_last("severity"), *map(asc_nulls_last, _TIE_BREAKERS)]
    position = row_number().over(Window.orderBy(*order_by))
    return facts.orderBy(*order_by).limit(k).select(position.alias("position"), "*")


def top_high_severity(
    facts: DataFrame, min_severity: int = HIGH_SEVERITY, k: int = TOP_ROWS
) -> DataFrame:
    """Return the ``k`` most severe facts at or above ``min_severity``."""
    return top_by_severity(filter_min_severity(facts, min_severity), k)


def top_for_technique(facts: DataFrame, name: str, k: int = TOP_ROWS) -> DataFrame:
    """Return the ``k`` most severe facts for the technique with the given ``name``."""
    return top_by_severity(filter_technique(facts, name), k)


def top_alerts_per_technique(
    alerts: DataFrame, catalog: DataFrame, k: int = TOP_ROWS
) -> DataFrame:
    """Return the top ``k`` current alerts per organisation and technique.

    Alerts are ranked by severity, then by most recent ``first_event_time``.
    """
    keys = ["org_key", "technique_id"]
    detail_cols = ["severity", "first_event_time", "device_name"]
    order_by = [desc_nulls_last("severity"), desc_nulls_last("first_event_time"), "id"]
    matched = alert_techniques(alerts, catalog, "org_key", *detail_cols)
    return top_per_group(matched, keys, order_by, k).selectExpr(
        *keys, "position", "id", *detail_cols
    )


def device_triage_ranking(alerts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rank each organisation's devices by distinct tactics, high-severity alerts, then all alerts.

    Distinct tactics rank first because many tactics on one device indicate a later attack stage
    than a single repeated tactic.
    """
    bridge = technique_tactic_bridge(catalog).select("technique_id", "tactic")
    matched = (
        explode_alert_technique_ids(
            alerts, "org_key", "device_id", "severity", "first_event_time"
        )
        .filter("device_id IS NOT NULL")
        .join(bridge, "technique_id")
        .transform(mark_one_row_per_alert)
    )
    device_stats = matched.groupBy("org_key", "device_id").agg(
        expr("count_if(counted) AS n_alerts"),
        expr(f"count_if(counted AND severity >= {HIGH_SEVERITY}) AS n_high"),
        expr("bigint(size(collect_set(technique_id))) AS n_techniques"),
        expr("bigint(size(collect_set(tactic))) AS n_tactics"),
        expr("max(first_event_time) AS last_seen"),
    )
    order_by = [desc("n_tactics"), desc("n_high"), desc("n_alerts"), "device_id"]
    return with_position(device_stats, ["org_key"], order_by).selectExpr(
        "org_key", "device_id", "position", "* EXCEPT (org_key, device_id, position)"
    )


def sensor_action_rates(alerts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute sensor action counts, block rate and unblocked high-severity count per technique."""
    is_unblocked = "(sensor_action IN ('DENY', 'TERMINATE')) IS NOT TRUE"
    return (
        alert_techniques(alerts, catalog, "sensor_action", "severity")
        .groupBy("technique_id")
        .agg(
            expr("count(*) AS n_alerts"),
            expr("count_if(sensor_action = 'DENY') AS n_deny"),
            expr("count_if(sensor_action = 'TERMINATE') AS n_terminate"),
            expr(f"count_if({is_unblocked}) AS n_unblocked"),
            expr(
                f"count_if({is_unblocked} AND severity >= {HIGH_SEVERITY}) AS n_unblocked_high"
            ),
        )
        .selectExpr("*", "(n_deny + n_terminate) / n_alerts AS blocked_share")
    )


def sample_per_technique(
    alerts: DataFrame, catalog: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``size`` alerts per technique, adding its total as ``n_alerts``.

    Rows are ordered by a hash of seed, technique and id, so the sample is deterministic across
    reruns and task retries.
    """
    matched = alert_techniques(alerts, catalog)
    row_hash = xxhash64(lit(seed), "technique_id", "id")
    sample = top_per_group(
        matched.withColumn("draw", row_hash), ["technique_id"], ["draw", "id"], size
    )
    totals = matched.groupBy("technique_id").agg(expr("count(*) AS n_alerts"))
    return sample.join(totals, "technique_id").selectExpr(
        "technique_id", "id", "n_alerts"
    )
