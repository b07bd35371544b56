"""Streaming jobs that run against a stored table until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from tacticmap.plans.inputs import PROJECT
from tacticmap.plans.layers import LAYER_SCORE_SQL
from tacticmap.plans.shared_sql import (
    REPORT_RESPONSES_CTE,
    CURRENT_ALERTS_CTE,
    EXPORTED_ALERTS_CTE,
    FACTS_CTE,
    REPORT_TECHNIQUES_CTE,
    build_facts_cte,
)
from tacticmap.schemas import ALERT
from tacticmap.sources.report_answers import read_report_answers
from tacticmap.sources.stored import (
    read_catalog,
    read_table,
    stream_parquet,
    table_path,
)
from tacticmap.streaming.coverage import (
    HourlyTacticCounts,
    LookbackCoverage,
    ScoreLayer,
    WatchlistCoverage,
)
from tacticmap.streaming.detection import (
    DeviceBursts,
    FirstSeenTechniques,
    HighSeverityFeed,
)
from tacticmap.streaming.ingest import CurrentAlerts, ExportFacts
from tacticmap.streaming.resolution import ReportResolution
from tacticmap.workspace import scratch_folder


def _read_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, "alerts"), ALERT)


def _get_scratch_dir_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[str, DataFrame]:
    return scratch_folder(spark, "stream"), read_catalog(spark, data_dir)


def stream_export_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich export files as they arrive, appending their facts to a table exactly once."""
    job = ExportFacts(spark, *_get_scratch_dir_and_catalog(spark, data_dir))
    export_stream = job.arrivals(table_path(data_dir, "alert_exports"))
    output_columns = (
        "export_id",
        "id",
        "severity",
        "device_name",
        "technique_id",
        "tactic",
    )
    return job.catch_up(export_stream).selectExpr(*output_columns)


STREAM_EXPORT_FACTS_SQL = f"""
WITH {EXPORTED_ALERTS_CTE}, {build_facts_cte("exported")}
SELECT export_id, id, severity, device_name, technique_id, tactic FROM facts WHERE id IS NOT NULL
"""


def stream_current_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest version of each alert, handling duplicates, updates and late data."""
    job = CurrentAlerts(spark, scratch_folder(spark, "stream"))
    job.catch_up(_read_alert_stream(spark, data_dir))
    return job.table.read_columns(
        "org_key",
        "type",
        "severity",
        "sensor_action",
        "workflow.state AS workflow_state",
        "array_size(threat_indicators) AS n_indicators",
    )


STREAM_CURRENT_ALERTS_SQL = f"""
WITH {CURRENT_ALERTS_CTE}
SELECT id, last_update_time, org_key, type, severity, sensor_action,
       workflow.state AS workflow_state, len(threat_indicators)::INTEGER AS n_indicators
FROM current_alerts
"""


def stream_score_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the score layer and its document as alerts arrive."""
    job = ScoreLayer(spark, *_get_scratch_dir_and_catalog(spark, data_dir), PROJECT)
    return job.catch_up(_read_alert_stream(spark, data_dir))


STREAM_SCORE_LAYER_SQL = LAYER_SCORE_SQL


def stream_hourly_tactic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per tactic and event-time hour, handling duplicates and late data."""
    job = HourlyTacticCounts(spark, *_get_scratch_dir_and_catalog(spark, data_dir))
    return job.catch_up(_read_alert_stream(spark, data_dir))


STREAM_HOURLY_TACTIC_COUNTS_SQL = f"""
WITH {FACTS_CTE}
SELECT date_trunc('hour', timezone('UTC', first_event_time)) AT TIME ZONE 'UTC' AS hour_start,
       tactic, count(DISTINCT id) AS n_alerts, max(severity) AS max_severity
FROM facts WHERE tactic IS NOT NULL AND first_event_time IS NOT NULL GROUP BY ALL
"""


def stream_lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each organisation's coverage over a seven-day window that slides daily."""
    job = LookbackCoverage(spark, *_get_scratch_dir_and_catalog(spark, data_dir))
    return job.catch_up(_read_alert_stream(spark, data_dir))


STREAM_LOOKBACK_COVERAGE_SQL = f"""
WITH {FACTS_CTE},
periods AS (
    SELECT *, timezone('UTC', create_time)::DATE + unnest([1, 2, 3, 4, 5, 6, 7]) AS end_day
    FROM facts WHERE create_time IS NOT NULL
)
SELECT org_key, end_day::TIMESTAMP AT TIME ZONE 'UTC' AS period_end, count(DISTINCT id) AS n_alerts,
       count(DISTINCT technique_id) AS n_techniques, count(DISTINCT tactic) AS n_tactics
FROM periods GROUP BY ALL
"""


def stream_watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join incoming watchlist alerts to their reports and update each organisation's coverage."""
    reports = read_table(spark, data_dir, "reports")
    job = WatchlistCoverage(spark, scratch_folder(spark, "stream"), reports)
    return job.catch_up(_read_alert_stream(spark, data_dir))


STREAM_WATCHLIST_COVERAGE_SQL = f"""
WITH {REPORT_TECHNIQUES_CTE}
SELECT org_key, technique_id, count(DISTINCT id) AS n_alerts, max(create_time) AS last_seen
FROM alerts JOIN report_techniques USING (report_id) WHERE type = 'WATCHLIST' GROUP BY ALL
"""


def stream_high_severity_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notify once per high-severity alert and technique, deduplicating redeliveries and updates."""
    job = HighSeverityFeed(spark, *_get_scratch_dir_and_catalog(spark, data_dir))
    return job.catch_up(_read_alert_stream(spark, data_dir))


# A notification uses the most severe version in the micro-batch where the alert first qualifies.
# Here, all versions arrive in a single micro-batch.
STREAM_HIGH_SEVERITY_FEED_SQL = f"""
WITH {FACTS_CTE}
SELECT id, technique_id, severity, device_name FROM facts WHERE severity >= 8
QUALIFY row_number() OVER (
    PARTITION BY id, technique_id ORDER BY severity DESC, device_name DESC NULLS LAST) = 1
"""


def stream_device_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's alerts into bursts, merging bursts that a late alert connects."""
    job = DeviceBursts(spark, scratch_folder(spark, "stream"))
    return job.catch_up(_read_alert_stream(spark, data_dir))


STREAM_DEVICE_BURSTS_SQL = """
WITH sightings AS (
    SELECT device_id, id, first_event_time AS seen, max(severity) AS severity FROM alerts
    WHERE device_id IS NOT NULL AND first_event_time IS NOT NULL GROUP BY ALL
),
gaps AS (
    SELECT *, epoch_us(seen) - lag(epoch_us(seen)) OVER (PARTITION BY device_id ORDER BY seen)
           AS gap
    FROM sightings
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY device_id ORDER BY seen)
           AS burst
    FROM gaps
)
SELECT device_id, min(seen) AS burst_start, max(seen) AS burst_end, count(*) AS n_alerts,
       max(severity) AS max_severity
FROM numbered GROUP BY device_id, burst
"""


def stream_first_seen_techniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the first-seen time per device and technique, correcting it when late data arrives."""
    job = FirstSeenTechniques(spark, *_get_scratch_dir_and_catalog(spark, data_dir))
    return job.catch_up(_read_alert_stream(spark, data_dir))


STREAM_FIRST_SEEN_TECHNIQUES_SQL = f"""
WITH {FACTS_CTE}
SELECT device_id, technique_id, min(first_event_time) AS first_seen,
       max(first_event_time) AS last_seen, first(id ORDER BY first_event_time, id) AS first_alert_id
FROM facts WHERE device_id IS NOT NULL AND first_event_time IS NOT NULL GROUP BY ALL
"""


def stream_report_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer each watchlist alert until the response stream has a successful report lookup."""
    job = ReportResolution(spark, scratch_folder(spark, "stream"))
    responses = read_report_answers(
        spark, table_path(data_dir, "report_responses"), streaming=True
    )
    return job.catch_up(job.both_feeds(_read_alert_stream(spark, data_dir), responses))


STREAM_REPORT_RESOLUTION_SQL = f"""
WITH {CURRENT_ALERTS_CTE}, {REPORT_RESPONSES_CTE}
SELECT a.id, a.report_id,
       CASE WHEN s.id IS NOT NULL THEN 'resolved'
            WHEN r.response_id IS NOT NULL THEN 'failed' ELSE 'waiting' END AS status,
       s.response_id, s.fetched_at, s.title AS report_title
FROM current_alerts AS a
LEFT JOIN report_responses AS r ON r.requested_id = a.report_id
     AND r.fetched_at BETWEEN a.create_time AND a.create_time + INTERVAL 168 HOURS
LEFT JOIN answered AS s ON s.response_id = r.response_id AND s.id = r.requested_id
WHERE a.type = 'WATCHLIST'
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY s.fetched_at NULLS LAST, s.response_id) = 1
"""
