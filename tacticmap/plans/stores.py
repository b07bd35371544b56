"""Queries that update the stored tables. Each builds its store in a new shared directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tacticmap.jobs.daily_scores import DailyScores
from tacticmap.jobs.retention import AlertRetention
from tacticmap.jobs.stores import (
    AlertStore,
    CatalogStore,
    ReportStore,
    with_merge_outcome,
)
from tacticmap.plans.inputs import alerts_and_catalog
from tacticmap.plans.shared_sql import (
    REPORT_RESPONSES_CTE,
    CURRENT_FACTS_CTE,
    CATALOG_RELEASES_CTE,
    EXPORTED_ALERTS_CTE,
)
from tacticmap.sources.catalog_files import read_catalog_files
from tacticmap.sources.exports import read_export_files
from tacticmap.sources.report_answers import read_report_answers
from tacticmap.sources.stored import read_table, table_path
from tacticmap.workspace import scratch_folder

SECOND_LOAD_START = datetime(2024, 2, 15, tzinfo=UTC)
MAINTENANCE_TIME = datetime(2024, 3, 1, tzinfo=UTC)


def merge_alert_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the saved exports into the alert history and return each alert's latest version."""
    alerts = read_table(spark, data_dir, "alerts")
    store = AlertStore(spark, scratch_folder(spark, "alert-store"))
    store.seed(alerts)
    store.merge_exports(read_export_files(spark, table_path(data_dir, "alert_exports")))
    output_columns = ("type", "severity", "sensor_action")
    merged = store.table.read_columns(
        *output_columns, "workflow.state AS workflow_state"
    )
    return with_merge_outcome(merged, alerts).selectExpr(
        "id",
        "last_update_time",
        *output_columns,
        "workflow_state",
        "export_id",
        "outcome",
    )


MERGE_ALERT_EXPORTS_SQL = f"""
WITH {EXPORTED_ALERTS_CTE},
candidates AS (
    SELECT id, last_update_time, type, severity, sensor_action, workflow_state, export_id, position
    FROM exported WHERE id IS NOT NULL AND last_update_time IS NOT NULL
    UNION ALL
    SELECT id, last_update_time, type, severity, sensor_action, workflow.state, NULL, NULL
    FROM alerts
)
SELECT * EXCLUDE (position),
       CASE WHEN export_id IS NULL THEN 'kept'
            WHEN id IN (SELECT id FROM alerts) THEN 'updated' ELSE 'inserted' END AS outcome
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY last_update_time DESC, export_id DESC NULLS FIRST, position DESC) = 1
"""


def upsert_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid responses into the report store and return each report's latest version."""
    reports = read_table(spark, data_dir, "reports")
    store = ReportStore(spark, scratch_folder(spark, "report-store"))
    store.seed(reports)
    store.merge_answers(
        read_report_answers(spark, table_path(data_dir, "report_responses"))
    )
    merged = store.table.read_columns("title", "severity", "array_size(tags) AS n_tags")
    return with_merge_outcome(merged, reports).selectExpr(
        "id", "fetched_at", "title", "severity", "n_tags", "outcome"
    )


UPSERT_REPORTS_SQL = f"""
WITH {REPORT_RESPONSES_CTE},
candidates AS (
    SELECT id, fetched_at, title, severity, tags, response_id FROM answered
    UNION ALL SELECT id, fetched_at, title, severity, tags, NULL FROM reports
)
SELECT id, fetched_at, title, severity, len(tags)::INTEGER AS n_tags,
       CASE WHEN response_id IS NULL THEN 'kept'
            WHEN id IN (SELECT id FROM reports) THEN 'updated' ELSE 'inserted' END AS outcome
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY fetched_at DESC, response_id DESC NULLS FIRST) = 1
"""


def refresh_technique_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored catalog with the latest valid release and return the diff."""
    store = CatalogStore(spark, scratch_folder(spark, "catalog-store"))
    store.seed(read_table(spark, data_dir, "techniques"))
    return store.refresh(
        read_catalog_files(spark, table_path(data_dir, "catalog_files"))
    )


def _catalog_summary_sql(catalog_table: str) -> str:
    return f"""(
    SELECT technique_id, list_sort(list_distinct(list(technique))) AS names,
           list_sort(list_distinct(flatten(list(coalesce(tactic, []))))) AS tactics,
           bool_or(revoked IS TRUE) AS revoked
    FROM {catalog_table} WHERE technique_id IS NOT NULL GROUP BY technique_id
)"""


REFRESH_TECHNIQUE_CATALOG_SQL = f"""
WITH {CATALOG_RELEASES_CTE}
SELECT technique_id, (SELECT max(release_id) FROM releases) AS release_id,
       CASE WHEN o.technique_id IS NULL THEN 'added' WHEN n.technique_id IS NULL THEN 'removed'
            WHEN n.revoked AND NOT o.revoked THEN 'revoked' ELSE 'kept' END AS status,
       o.names != n.names AS renamed, o.tactics != n.tactics AS tactics_changed
FROM {_catalog_summary_sql("techniques")} AS o
FULL JOIN {_catalog_summary_sql("newest_catalog")} AS n USING (technique_id)
WHERE EXISTS (FROM releases)
"""


def incremental_daily_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily scores from an initial load of alerts followed by an incremental update."""
    alerts, catalog = alerts_and_catalog(spark, data_dir)
    job = DailyScores(spark, scratch_folder(spark, "daily-scores"))
    is_first_load = alerts["last_update_time"] < SECOND_LOAD_START
    job.apply("first", alerts.filter(is_first_load), catalog)
    job.apply("second", alerts.filter(~is_first_load), catalog)
    return job.scores.read()


INCREMENTAL_DAILY_SCORES_SQL = f"""
WITH {CURRENT_FACTS_CTE}
SELECT create_date, technique_id, count(*) AS score, count(DISTINCT id) AS n_alerts
FROM facts GROUP BY ALL
"""


def alert_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two batches, apply 30-day retention, and return the store and archive tier versions."""
    alerts = read_table(spark, data_dir, "alerts")
    base_dir = scratch_folder(spark, "retention")
    job = AlertRetention(spark, f"{base_dir}/store", f"{base_dir}/archive")
    is_first_load = alerts["last_update_time"] < SECOND_LOAD_START
    job.load("first", alerts.filter(is_first_load))
    job.load("second", alerts.filter(~is_first_load))
    job.upkeep(MAINTENANCE_TIME)
    return job.read().selectExpr(
        *("tier", "status", "id", "last_update_time", "superseded_at"),
        *("org_key", "severity", "create_time", "reason"),
        "workflow.state AS workflow_state",
        "array_size(threat_indicators) AS n_indicators",
    )


ALERT_RETENTION_JOB_SQL = """
WITH versions AS (
    SELECT *, lead(last_update_time) OVER (PARTITION BY id ORDER BY last_update_time) superseded_at,
           CASE WHEN superseded_at IS NOT NULL THEN 'superseded'
                WHEN create_time < TIMESTAMPTZ '2024-01-31 00:00:00+00' THEN 'expired'
                ELSE 'current' END AS status
    FROM (SELECT DISTINCT ON (id, last_update_time) * FROM alerts)
)
SELECT if(status = 'current', 'store', 'archive') AS tier, status, id, last_update_time,
       superseded_at, org_key, severity, create_time, reason, workflow.state AS workflow_state,
       len(threat_indicators)::INTEGER AS n_indicators
FROM versions
"""
