"""Triage queries over the stored alerts."""

from pyspark.sql import DataFrame, SparkSession

from tacticmap.operators import escalations, triage
from tacticmap.plans.inputs import alerts_and_catalog, read_facts
from tacticmap.plans.shared_sql import CURRENT_FACTS_CTE, FACTS_CTE

WATCHED_TECHNIQUE = "Account Manipulation"


def _read_display_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    output_columns = (
        "id",
        "severity",
        "technique_id",
        "technique",
        "tactic",
        "device_name",
    )
    return read_facts(spark, data_dir).selectExpr(*output_columns)


def _top_facts_sql(condition: str) -> str:
    return f"""
WITH {FACTS_CTE}
SELECT (row_number() OVER (
           ORDER BY severity DESC NULLS LAST, id, technique_id, technique NULLS LAST,
                    tactic NULLS LAST, device_name NULLS LAST))::INTEGER AS position,
       id, severity, technique_id, technique, tactic, device_name
FROM facts WHERE {condition} QUALIFY position <= 5
"""


def top_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five fact rows by severity."""
    return triage.top_by_severity(_read_display_facts(spark, data_dir))


TOP_BY_SEVERITY_SQL = _top_facts_sql("true")


def top_high_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five high-severity fact rows by severity."""
    return triage.top_high_severity(_read_display_facts(spark, data_dir))


TOP_HIGH_SEVERITY_SQL = _top_facts_sql("severity >= 8")


def top_for_technique(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most severe facts of one technique, Account Manipulation."""
    return triage.top_for_technique(
        _read_display_facts(spark, data_dir), WATCHED_TECHNIQUE
    )


TOP_FOR_TECHNIQUE_SQL = _top_facts_sql("technique = 'Account Manipulation'")


def top_alerts_per_technique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five current alerts by severity per organisation and technique."""
    return triage.top_alerts_per_technique(*alerts_and_catalog(spark, data_dir))


TOP_ALERTS_PER_TECHNIQUE_SQL = f"""
WITH {CURRENT_FACTS_CTE}
SELECT org_key, technique_id,
       (row_number() OVER (
           PARTITION BY org_key, technique_id
           ORDER BY severity DESC NULLS LAST, first_event_time DESC NULLS LAST, id
       ))::INTEGER AS position,
       id, severity, first_event_time, device_name
FROM alert_techniques QUALIFY position <= 5
"""


def device_triage_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each organisation's devices by distinct tactic count, then high-severity alert count."""
    return triage.device_triage_ranking(*alerts_and_catalog(spark, data_dir))


DEVICE_TRIAGE_RANKING_SQL = f"""
WITH {CURRENT_FACTS_CTE},
devices AS (
    SELECT org_key, device_id, count(DISTINCT id) AS n_alerts,
           count(DISTINCT id) FILTER (severity >= 8) AS n_high,
           count(DISTINCT technique_id) AS n_techniques, count(DISTINCT tactic) AS n_tactics,
           max(first_event_time) AS last_seen
    FROM facts WHERE device_id IS NOT NULL GROUP BY org_key, device_id
)
SELECT org_key, device_id,
       row_number() OVER (PARTITION BY org_key
                          ORDER BY n_tactics DESC, n_high DESC, n_alerts DESC, device_id)
           AS position,
       n_alerts, n_high, n_techniques, n_tactics, last_seen
FROM devices
"""


def sensor_action_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sensor block rate and unblocked high-severity alert count per technique."""
    return triage.sensor_action_rates(*alerts_and_catalog(spark, data_dir))


SENSOR_ACTION_RATES_SQL = f"""
WITH {CURRENT_FACTS_CTE}
SELECT technique_id, count(*) AS n_alerts, count(*) FILTER (sensor_action = 'DENY') AS n_deny,
       count(*) FILTER (sensor_action = 'TERMINATE') AS n_terminate,
       n_alerts - n_deny - n_terminate AS n_unblocked,
       count(*) FILTER (severity >= 8 AND coalesce(sensor_action, '') NOT IN ('DENY', 'TERMINATE'))
           AS n_unblocked_high,
       (n_deny + n_terminate) / n_alerts AS blocked_share
FROM alert_techniques GROUP BY technique_id
"""


def technique_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased, deterministic sample of 20 current alerts per technique."""
    return triage.sample_per_technique(*alerts_and_catalog(spark, data_dir))


def multi_tactic_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts whose device has seven or more distinct tactics in the trailing 24 hours."""
    return escalations.multi_tactic_escalations(*alerts_and_catalog(spark, data_dir))


MULTI_TACTIC_ESCALATIONS_SQL = f"""
WITH {CURRENT_FACTS_CTE}
SELECT a.id, a.org_key, a.device_id, a.first_event_time, count(DISTINCT c.id) AS n_alerts,
       count(DISTINCT c.tactic)::INTEGER AS n_tactics,
       string_agg(DISTINCT c.tactic, ',' ORDER BY c.tactic) AS tactics,
       max(c.severity) AS max_severity
FROM (SELECT DISTINCT id, org_key, device_id, first_event_time FROM alert_tactics) AS a
JOIN alert_tactics AS c ON c.org_key = a.org_key AND c.device_id = a.device_id
 AND c.first_event_time BETWEEN a.first_event_time - INTERVAL 24 HOURS AND a.first_event_time
GROUP BY a.id, a.org_key, a.device_id, a.first_event_time HAVING n_tactics >= 7
"""
