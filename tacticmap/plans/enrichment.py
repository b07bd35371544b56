"""Queries for each stage of building and exporting the fact table from stored analytics alerts."""

from pyspark.sql import DataFrame, SparkSession

from tacticmap.operators import catalog, enrich
from tacticmap.operators.search import filter_alert_type
from tacticmap.plans.inputs import PROJECT, read_facts
from tacticmap.plans.shared_sql import FACTS_CTE
from tacticmap.sources.csv_files import read_csv, write_enriched_csv
from tacticmap.sources.stored import (
    read_catalog,
    read_table,
    repartition_small_file,
    table_path,
)
from tacticmap.workspace import scratch_folder

_TOKEN_COLUMNS = (
    "indicator_pos",
    "threat_indicators_sha256",
    "threat_indicators_ttps",
    "mitre_technique",
)


def technique_tactic_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per active top-level technique and tactic in the stored catalog."""
    return catalog.technique_tactic_bridge(read_table(spark, data_dir, "techniques"))


TECHNIQUE_TACTIC_BRIDGE_SQL = f"WITH {FACTS_CTE} SELECT * FROM bridge"


def flatten_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode analytics alerts to one row per threat indicator, with its token count."""
    analytics_alerts = filter_alert_type(read_table(spark, data_dir, "alerts"))
    return enrich.flatten_indicators(analytics_alerts).selectExpr(
        "id",
        "last_update_time",
        "severity",
        "device_name",
        "indicator_pos",
        "threat_indicators_sha256",
        "array_size(threat_indicators_ttps) AS n_ttps",
    )


FLATTEN_INDICATORS_SQL = f"""
WITH {FACTS_CTE}
SELECT id, last_update_time, severity, device_name, indicator_pos::INTEGER AS indicator_pos,
       indicator.sha256 AS threat_indicators_sha256, len(indicator.ttps)::INTEGER AS n_ttps
FROM indicators
"""


def alert_ttp_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode analytics alerts to one row per token, with its extracted technique id."""
    tokens = enrich.ttp_tokens(read_table(spark, data_dir, "alerts"))
    return tokens.selectExpr("id", *_TOKEN_COLUMNS)


ALERT_TTP_TOKENS_SQL = f"""
WITH {FACTS_CTE}
SELECT id, indicator_pos::INTEGER AS indicator_pos, indicator.sha256 AS threat_indicators_sha256,
       token AS threat_indicators_ttps, code AS mitre_technique
FROM tokens
"""


def enrich_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table by joining each token to its technique, with one row per tactic."""
    return enrich.project_layer_facts(read_facts(spark, data_dir))


ENRICH_ALERTS_SQL = f"""
WITH {FACTS_CTE}
SELECT id, legacy_alert_id, process_name, indicator.sha256 AS threat_indicators_sha256, severity,
       reason, tactic, technique, technique_id, device_name, device_username, sensor_action
FROM facts
"""


def enriched_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts with all alert columns as CSV, and return the records read back."""
    alerts = read_table(spark, data_dir, "alerts", open_schema=True)
    alerts = repartition_small_file(alerts, table_path(data_dir, "alerts"))
    facts = enrich.build_facts(alerts, read_catalog(spark, data_dir))
    path = write_enriched_csv(facts, scratch_folder(spark, "csv"), PROJECT)
    return read_csv(spark, path, facts.schema).selectExpr(
        "id",
        "last_update_time",
        "severity",
        "reason",
        "device_name",
        "nullif(workflow.state, '') AS workflow_state",
        *_TOKEN_COLUMNS,
        "matrix",
        "tactic",
        "technique",
        "technique_id",
    )


ENRICHED_CSV_EXPORT_SQL = f"""
WITH {FACTS_CTE}
SELECT nullif(id, '') AS id, last_update_time, severity, nullif(reason, '') AS reason,
       nullif(device_name, '') AS device_name, nullif(workflow.state, '') AS workflow_state,
       indicator_pos::INTEGER AS indicator_pos,
       nullif(indicator.sha256, '') AS threat_indicators_sha256,
       token AS threat_indicators_ttps, code AS mitre_technique, nullif(matrix, '') AS matrix,
       nullif(tactic, '') AS tactic, nullif(technique, '') AS technique, technique_id
FROM facts
"""
