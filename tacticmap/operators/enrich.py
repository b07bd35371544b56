"""Enrich analytics alerts with the technique catalog.

Results come in two grains. *Facts* have one row per token, matching catalog entry and tactic, for
every delivered alert version, and feed charts and layers. *Alert techniques* are deduplicated to
the current version of each alert, and feed trends and triage.

These joins use no hints. The catalog is broadcast once ``read_catalog`` or Spark has checked its
size, so the joins do not shuffle the alerts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode_outer

from tacticmap.functions.techniques import (
    TOKEN_MARKER,
    alert_tokens,
    extract_ttp_technique,
    distinct_technique_ids,
)
from tacticmap.operators.catalog import technique_tactic_bridge, usable_techniques
from tacticmap.operators.reshape import suffix_conflicting_columns
from tacticmap.operators.search import filter_alert_type
from tacticmap.operators.versions import current_alerts
from tacticmap.schemas import ANALYTICS, quoted, require_columns

# The columns of the fact table that analysts work with.
LAYER_FACT_COLUMNS = (
    "id",
    "legacy_alert_id",
    "process_name",
    "threat_indicators_sha256",
    "severity",
    "reason",
    "tactic",
    "technique",
    "technique_id",
    "device_name",
    "device_username",
    "sensor_action",
)


def flatten_indicators(alerts: DataFrame) -> DataFrame:
    """Explode threat indicators into rows with ``indicator_pos`` and ``threat_indicators_<field>``.

    All other alert columns are repeated on each row. Alerts without indicators are dropped.
    """
    require_columns(alerts, ["threat_indicators"], "alerts")
    fields = alerts.schema["threat_indicators"].dataType.elementType.names
    # Explode only the tokens and access the other fields by index. This lets Spark prune the
    # hashes, which make up most of an alert's size, from the scan when they are unused downstream.
    field_exprs = {
        name: f"threat_indicators[indicator_pos].{quoted(name)}" for name in fields
    }
    field_exprs["ttps"] = "_ttps"
    return alerts.selectExpr(
        "*", "posexplode(threat_indicators.ttps) AS (indicator_pos, _ttps)"
    ).selectExpr(
        "* EXCEPT (threat_indicators, _ttps)",
        *(
            f"{expr} AS {quoted('threat_indicators_' + name)}"
            for name, expr in field_exprs.items()
        ),
    )


def explode_ttps(indicators: DataFrame) -> DataFrame:
    """Explode TTP tokens into rows; an indicator without tokens keeps one row with a null token."""
    ttps_col = "threat_indicators_ttps"
    return indicators.withColumn(ttps_col, explode_outer(ttps_col))


def ttp_tokens(alerts: DataFrame) -> DataFrame:
    """Return one row per analytics alert token, with its technique id as ``mitre_technique``."""
    tokens = explode_ttps(flatten_indicators(filter_alert_type(alerts)))
    return tokens.withColumn(
        "mitre_technique", extract_ttp_technique("threat_indicators_ttps")
    )


def enrich_alerts(tokens: DataFrame, bridge: DataFrame) -> DataFrame:
    """Inner join tokens to the technique-tactic bridge table on technique id.

    Alert columns whose names conflict with catalog columns get the suffix ``_x``.
    """
    tokens = suffix_conflicting_columns(tokens, bridge.columns, "_x")
    # With a nullable join key, Spark would infer a not-null filter that extracts every id again.
    technique_tokens = tokens.filter(
        f"contains(threat_indicators_ttps, '{TOKEN_MARKER}')"
    )
    valid_bridge = bridge.filter("technique_id != ''")
    return technique_tokens.join(
        valid_bridge, F.expr("coalesce(mitre_technique, '') = technique_id")
    )


def build_facts(alerts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the fact table with all alert columns. Requires no shuffle and supports streaming."""
    return enrich_alerts(ttp_tokens(alerts), technique_tactic_bridge(catalog))


def project_layer_facts(facts: DataFrame) -> DataFrame:
    """Select ``LAYER_FACT_COLUMNS`` from the facts, keeping duplicates."""
    return facts.selectExpr(*LAYER_FACT_COLUMNS)


def aggregate_facts(facts: DataFrame, *columns: str) -> DataFrame:
    """Group facts by ``columns`` and count the rows in each group as ``n_alike``.

    Charts and layers accept the result in place of the raw facts.
    """
    return facts.groupBy(*columns).agg(F.expr("count(*) AS n_alike"))


def fact_count(facts: DataFrame) -> Column:
    """Return an aggregate expression that counts raw or pre-aggregated ``facts``."""
    return F.expr("sum(n_alike)" if "n_alike" in facts.columns else "count(*)")


def explode_alert_technique_ids(alerts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per current analytics alert and distinct ``technique_id`` in its tokens.

    Ids are not validated against the catalog. An alert without any keeps one row with a null id.
    """
    technique_ids = distinct_technique_ids(alert_tokens()).alias("technique_id")
    current = current_alerts(alerts, *columns, technique_ids, alert_type=ANALYTICS)
    return current.withColumn("technique_id", explode_outer("technique_id"))


def alert_techniques(
    alerts: DataFrame, catalog: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return ``id``, ``columns`` and ``technique_id`` per current analytics alert and technique."""
    exploded = explode_alert_technique_ids(alerts, *columns)
    return exploded.join(usable_techniques(catalog), "technique_id", "left_semi")


def alert_tactics(
    alerts: DataFrame, catalog: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return ``id``, ``columns`` and ``tactic`` per current analytics alert and distinct tactic."""
    tactics = technique_tactic_bridge(catalog).filter("tactic IS NOT NULL")
    matched = explode_alert_technique_ids(alerts, *columns).join(
        tactics.select("technique_id", "tactic"), "technique_id"
    )
    return matched.drop("technique_id").distinct()


def alert_technique_sets(
    alerts: DataFrame, catalog: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return ``id``, ``columns`` and sorted, possibly empty ``technique_ids`` per current alert.

    The rows are already partitioned by id, so the aggregation adds no shuffle.
    """
    exploded = explode_alert_technique_ids(alerts, *columns)
    usable_ids = usable_techniques(catalog).selectExpr("technique_id AS usable_id")
    return (
        exploded.join(usable_ids, F.expr("technique_id = usable_id"), "left")
        .groupBy(*(name for name in exploded.columns if name != "technique_id"))
        .agg(F.expr("sort_array(collect_set(usable_id)) AS technique_ids"))
    )
