"""Detection and triage effectiveness metrics computed from the stored alerts."""

from pyspark.sql import DataFrame, SparkSession

from tacticmap.operators import tuning
from tacticmap.plans.inputs import alerts_and_catalog
from tacticmap.plans.shared_sql import CURRENT_ALERTS_CTE, build_facts_cte
from tacticmap.sources.stored import read_table


def report_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stored report as dormant, noisy, useful or unclear from analyst verdicts."""
    alerts, reports = (
        read_table(spark, data_dir, name) for name in ("alerts", "reports")
    )
    return tuning.report_effectiveness(alerts, reports)


REPORT_EFFECTIVENESS_SQL = f"""
WITH {CURRENT_ALERTS_CTE},
counted AS (
    SELECT r.id AS report_id, title, owner.team AS owner_team, count(a.id) AS n_alerts,
           count(DISTINCT device_id) AS n_devices,
           count(*) FILTER (workflow.state = 'DISMISSED') AS n_dismissed,
           count(*) FILTER (workflow.state = 'CONFIRMED') AS n_confirmed,
           max(create_time) AS last_raised
    FROM reports AS r LEFT JOIN current_alerts AS a ON a.report_id = r.id AND type = 'WATCHLIST'
    GROUP BY ALL
),
wilson AS (
    SELECT *, nullif(n_dismissed + n_confirmed, 0) AS n, n_dismissed / n AS dismissal_rate,
           (n_dismissed + 1.96 ** 2 / 2) / (n + 1.96 ** 2) AS centre,
           1.96 * sqrt(n_dismissed * n_confirmed / n + 1.96 ** 2 / 4) / (n + 1.96 ** 2) AS radius
    FROM counted
)
SELECT * EXCLUDE (n, centre, radius),
       CASE WHEN n_alerts = 0 THEN 'dormant' WHEN centre - radius > 0.5 THEN 'noisy'
            WHEN centre + radius < 0.5 THEN 'useful' ELSE 'unclear' END AS assessment
FROM wilson
"""


def triage_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count created, triaged and pending alerts per organisation and day."""
    return tuning.triage_backlog(read_table(spark, data_dir, "alerts"))


TRIAGE_BACKLOG_SQL = f"""
WITH {CURRENT_ALERTS_CTE},
lives AS (
    SELECT org_key, severity, create_date AS raised_on,
           if(workflow.state IN ('DISMISSED', 'CONFIRMED'),
              greatest(timezone('UTC', last_update_time)::DATE, create_date), NULL) AS decided_on
    FROM current_alerts WHERE create_time IS NOT NULL
),
days AS (SELECT DISTINCT org_key, unnest([raised_on, decided_on]) AS day FROM lives),
states AS (
    SELECT *, raised_on <= day AND (decided_on > day) IS NOT FALSE AS waiting
    FROM days JOIN lives USING (org_key) WHERE day IS NOT NULL
)
SELECT org_key, day, count(*) FILTER (raised_on = day) AS n_raised,
       count(*) FILTER (decided_on = day) AS n_decided, count(*) FILTER (waiting) AS n_waiting,
       count(*) FILTER (waiting AND severity >= 8) AS n_waiting_high
FROM states GROUP BY ALL
"""


def alert_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes between consecutive alert versions per organisation and change type."""
    return tuning.alert_revisions(read_table(spark, data_dir, "alerts"))


ALERT_REVISIONS_SQL = """
WITH versions AS (
    SELECT DISTINCT id, org_key, severity, sensor_action, workflow.state AS state,
           dense_rank() OVER (PARTITION BY id ORDER BY last_update_time) AS number,
           coalesce(list_distinct(list_transform(
               flatten(list_transform(threat_indicators, lambda i: coalesce(i.ttps, []))),
               lambda token: nullif(regexp_extract(token, 'MITRE_([^_]*)_', 1), ''))), []) AS codes
    FROM alerts
),
changes AS (
    SELECT id, n.org_key, unnest([
        if(n.severity > o.severity, 'severity_raised', NULL),
        if(n.severity < o.severity, 'severity_lowered', NULL),
        if(n.sensor_action IS DISTINCT FROM o.sensor_action, 'action_changed', NULL),
        if(n.state IS DISTINCT FROM o.state, 'state_changed', NULL),
        if(list_has_all(o.codes, n.codes), NULL, 'technique_added'),
        if(list_has_all(n.codes, o.codes), NULL, 'technique_removed'),
        'any']) AS change
    FROM versions AS o JOIN versions AS n USING (id) WHERE n.number = o.number + 1
)
SELECT org_key, change, count(*) AS n_revisions, count(DISTINCT id) AS n_alerts
FROM changes WHERE change IS NOT NULL GROUP BY ALL
"""


def layer_score_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each technique's layer score into distinct alerts and duplicates that inflate it."""
    return tuning.layer_score_breakdown(*alerts_and_catalog(spark, data_dir))


LAYER_SCORE_BREAKDOWN_SQL = f"""
WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY id, last_update_time) > 1 AS again,
           last_update_time < max(last_update_time) OVER (PARTITION BY id) AS replaced
    FROM alerts
), {build_facts_cte("marked")}
SELECT technique_id, score, count(DISTINCT id) FILTER (NOT replaced) AS n_alerts,
       count(*) FILTER (NOT again AND NOT replaced) - n_alerts AS from_repeated_tokens,
       count(*) FILTER (NOT again AND replaced) AS from_old_versions,
       count(*) FILTER (again) AS from_redeliveries, score - count(*) AS from_further_tactics
FROM tokens JOIN (SELECT technique_id, count(*) AS score FROM facts GROUP BY ALL)
     ON code = technique_id
GROUP BY technique_id, score
"""
