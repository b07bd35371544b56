"""Queries that search the stored alerts and export the results."""

from pyspark.sql import DataFrame, SparkSession

from tacticmap.functions.labels import list_score
from tacticmap.jobs.alert_export import answer_searches, export_alerts
from tacticmap.operators import search
from tacticmap.operators.versions import current_alerts
from tacticmap.plans.inputs import AS_OF, PROJECT
from tacticmap.plans.shared_sql import CURRENT_ALERTS_CTE, SEARCH_RESULTS_CTE
from tacticmap.sources.exports import read_saved_searches
from tacticmap.sources.stored import read_table
from tacticmap.workspace import scratch_folder

_SEARCH_COLUMNS = (
    "id",
    "last_update_time",
    "org_key",
    "type",
    "severity",
    "create_time",
)


def search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all current analytics alerts for the week with row numbers, newest first."""
    alerts = read_table(spark, data_dir, "alerts").select(
        *_SEARCH_COLUMNS, "first_event_time"
    )
    results = search.search_alerts(alerts, AS_OF).drop("last_update_time", "type")
    return search.paginate_alerts(results)


SEARCH_ALERTS_SQL = f"""
WITH {SEARCH_RESULTS_CTE}
SELECT row_number() OVER (ORDER BY first_event_time DESC NULLS LAST, id) AS position,
       id, org_key, severity, create_time, first_event_time
FROM found WHERE type = 'CB_ANALYTICS'
"""


def newest_alerts_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of current alerts of any type, newest first."""
    alerts = read_table(spark, data_dir, "alerts")
    latest_versions = current_alerts(
        alerts, "org_key", "type", "severity", "first_event_time"
    )
    return search.paginate_alerts(latest_versions, search.PAGE_SIZE)


NEWEST_ALERTS_PAGE_SQL = f"""
WITH {CURRENT_ALERTS_CTE}
SELECT row_number() OVER (ORDER BY first_event_time DESC NULLS LAST, id) AS position,
       id, org_key, type, severity, first_event_time
FROM current_alerts QUALIFY position <= 9999
"""


def group_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week's latest analytics alert per organisation, device and process."""
    keys = ["org_key", "device_name", "process_name"]
    alerts = read_table(spark, data_dir, "alerts").select(
        *_SEARCH_COLUMNS, *keys[1:], "first_event_time"
    )
    grouped = search.search_alerts(alerts, AS_OF, group_by=keys)
    return grouped.selectExpr(*keys, "group_size", "id", "severity", "first_event_time")


GROUP_ALERTS_SQL = f"""
WITH {SEARCH_RESULTS_CTE}
SELECT org_key, device_name, process_name, count(*) OVER alike AS group_size,
       id, severity, first_event_time
FROM found WHERE type = 'CB_ANALYTICS'
WINDOW alike AS (PARTITION BY org_key, device_name, process_name)
QUALIFY row_number() OVER (alike ORDER BY first_event_time DESC NULLS LAST, id DESC) = 1
"""


def alert_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each organisation's alerts for the week as JSON and read them back."""
    alerts = read_table(spark, data_dir, "alerts", open_schema=True)
    output_dir = scratch_folder(spark, "exports")
    export_dir = export_alerts(
        alerts, output_dir, PROJECT, AS_OF, alert_type=search.ALL_TYPES
    )
    return read_saved_searches(spark, export_dir).select(
        "export_name",
        "position",
        "id",
        "severity",
        "first_event_time",
        "reason",
        list_score("threat_indicators").alias("n_indicators"),
    )


ALERT_EXPORT_JOB_SQL = f"""
WITH {SEARCH_RESULTS_CTE}
SELECT org_key || '_' || lower(type) || '_alert' AS export_name,
       row_number() OVER (PARTITION BY org_key, type
                          ORDER BY first_event_time DESC NULLS LAST, id) AS position,
       id, severity, first_event_time, reason, len(threat_indicators)::INTEGER AS n_indicators
FROM found
"""


def search_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stored search requests, write the result pages, and return one row per request."""
    requests = read_table(spark, data_dir, "search_requests")
    alerts = read_table(spark, data_dir, "alerts")
    return answer_searches(requests, alerts, scratch_folder(spark, "searches"))


SEARCH_REQUEST_BATCH_SQL = f"""
WITH {CURRENT_ALERTS_CTE},
asked AS (
    SELECT request_id, org_key, requested_at, coalesce(alert_type, 'CB_ANALYTICS') AS wanted,
           coalesce(lookback_days, 7) AS n_days,
           wanted IN ('CB_ANALYTICS', 'WATCHLIST', 'ALL') AND n_days >= 1 AS valid
    FROM search_requests
),
hits AS (
    SELECT request_id, id, row_number() OVER (
        PARTITION BY request_id ORDER BY first_event_time DESC NULLS LAST, id) AS position
    FROM asked JOIN current_alerts USING (org_key)
    WHERE valid AND type IN ('CB_ANALYTICS', 'WATCHLIST') AND wanted IN (type, 'ALL')
      AND severity >= 1
      AND epoch_us(requested_at) - epoch_us(create_time) BETWEEN 0 AND n_days * 86400000000::HUGEINT
)
SELECT request_id, if(valid, 'done', 'rejected') AS status,
       if(valid, count(id), NULL) AS num_found,
       if(valid, least(count(id), 9999), NULL) AS n_returned,
       arg_min(id, position) AS first_id,
       arg_max(id, position) FILTER (position <= 9999) AS last_id
FROM asked LEFT JOIN hits USING (request_id) GROUP BY request_id, valid
"""
