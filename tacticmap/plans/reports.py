"""End-to-end report jobs. Each writes to a new shared directory and returns an output summary."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tacticmap.jobs.alert_export import export_alerts
from tacticmap.jobs.analytics_report import AnalyticsReport, analytics_report
from tacticmap.jobs.layer_backfill import backfill_layers
from tacticmap.jobs.org_coverage import org_coverage
from tacticmap.jobs.watchlist_report import watchlist_report
from tacticmap.plans.inputs import AS_OF, PROJECT, alerts_and_catalog
from tacticmap.plans.shared_sql import (
    REPORT_RESPONSES_CTE,
    CATALOG_RELEASES_CTE,
    EXPORTED_ALERTS_CTE,
    SEARCH_RESULTS_CTE,
    REPORT_TECHNIQUES_CTE,
    build_facts_cte,
    build_report_techniques_cte,
)
from tacticmap.sources.layer_files import read_layer
from tacticmap.sources.stored import read_table, table_path
from tacticmap.workspace import scratch_folder

BACKFILLED_RUNS = (datetime(2024, 1, 8, tzinfo=UTC), datetime(2024, 3, 4, tzinfo=UTC))
LAYER_TITLES = {
    "basic": "Techniques seen",
    "devices": "Devices affected",
    "score": "Scores",
    "sensor_action": "Sensor actions",
    "alert_count": "Alert counts",
}


def _summarize_report(report: AnalyticsReport) -> DataFrame:
    """Return one row per chart data point or layer entry; device layer rows hold device counts."""
    radar_expr = "inline(arrays_zip(tactics, counts)) AS (radar, count)"
    radar = report.charts["radar"].selectExpr(radar_expr)
    chart_summaries = [
        chart.selectExpr(
            f"'chart_{name}' AS artifact",
            f"string({name}) AS item",
            "string(NULL) AS tactic",
            "count AS value",
        )
        for name, chart in (report.charts | {"radar": radar}).items()
    ]
    entries = report.layers.entries.selectExpr(
        "layer", "technique_id", "tactic", "if(layer = 'devices', n_items, score)"
    )
    return reduce(DataFrame.union, [*chart_summaries, entries])


_REPORT_SUMMARY_SQL = """
SELECT 'chart_severity' AS artifact, severity::VARCHAR AS item, NULL::VARCHAR AS tactic,
       count(*) AS value
FROM facts WHERE severity IS NOT NULL GROUP BY severity
UNION ALL SELECT unnest(['chart_tactic', 'chart_radar']), tactic, NULL, count(*)
FROM facts WHERE tactic IS NOT NULL GROUP BY tactic
UNION ALL SELECT 'chart_technique', technique, NULL, count(*)
FROM facts WHERE technique IS NOT NULL GROUP BY technique
UNION ALL SELECT DISTINCT 'basic', technique_id, tactic, 1 FROM facts
UNION ALL SELECT 'devices', technique_id, tactic, count(DISTINCT device_name)
FROM facts WHERE tactic IS NOT NULL GROUP BY technique_id, tactic
UNION ALL SELECT unnest(['score', 'alert_count']), technique_id, NULL, count(*)
FROM facts GROUP BY technique_id
UNION ALL SELECT 'sensor_action', technique_id, NULL,
                 count(DISTINCT (device_name, id, sensor_action))
FROM facts GROUP BY technique_id
"""


def analytics_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the CSV, four charts and five layers from saved exports and catalog downloads."""
    report = analytics_report(
        spark,
        table_path(data_dir, "alert_exports"),
        table_path(data_dir, "catalog_files"),
        scratch_folder(spark, "report"),
        PROJECT,
        csv=True,
        run_time=AS_OF,
    )
    return _summarize_report(report)


ANALYTICS_REPORT_JOB_SQL = f"""
WITH {EXPORTED_ALERTS_CTE}, {CATALOG_RELEASES_CTE}, identified AS (SELECT * FROM exported WHERE id IS NOT NULL),
{build_facts_cte("identified", "newest_catalog")} {_REPORT_SUMMARY_SQL}
"""


def search_to_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly pipeline: export search results as JSON, then build the report from them."""
    output_dir = scratch_folder(spark, "report")
    alert_files = export_alerts(
        read_table(spark, data_dir, "alerts"), output_dir, PROJECT, AS_OF
    )
    catalog_path = table_path(data_dir, "catalog_files")
    report = analytics_report(
        spark, alert_files, catalog_path, output_dir, PROJECT, run_time=AS_OF
    )
    return _summarize_report(report)


SEARCH_TO_REPORT_JOB_SQL = f"""
WITH {SEARCH_RESULTS_CTE}, {CATALOG_RELEASES_CTE}, {build_facts_cte("found", "newest_catalog")} {_REPORT_SUMMARY_SQL}
"""


def watchlist_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the CSV, unresolved IDs and layer from saved exports and report responses."""
    report = watchlist_report(
        spark,
        table_path(data_dir, "alert_exports"),
        table_path(data_dir, "report_responses"),
        scratch_folder(spark, "report"),
        PROJECT,
        run_time=AS_OF,
    )
    techniques = read_layer(spark, report.layer_path).filter(
        "endswith(path, '.techniqueID')"
    )
    return (
        report.resolved.selectExpr(
            "'csv' AS artifact", "report_id AS item", "n_alerts AS value"
        )
        .union(report.unresolved.selectExpr("'unresolved'", "report_id", "n_alerts"))
        .union(techniques.selectExpr("'layer'", "value", "1L"))
    )


WATCHLIST_REPORT_JOB_SQL = f"""
WITH {EXPORTED_ALERTS_CTE}, {REPORT_RESPONSES_CTE}, {build_report_techniques_cte("latest_answers")},
named AS (
    SELECT report_id, count(*) AS n FROM exported
    WHERE alert_type = 'WATCHLIST' AND report_id IS NOT NULL GROUP BY report_id
)
SELECT if(report_id IN (SELECT id FROM answered), 'csv', 'unresolved') AS artifact,
       report_id AS item, n AS value
FROM named
UNION ALL
SELECT DISTINCT 'layer', technique_id, 1 FROM named JOIN report_techniques USING (report_id)
"""


def org_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly search and build the score and watchlist layers for each organisation."""
    alerts, catalog = alerts_and_catalog(spark, data_dir)
    reports = read_table(spark, data_dir, "reports")
    entries = org_coverage(
        alerts, catalog, reports, scratch_folder(spark, "coverage"), AS_OF
    )
    return entries.selectExpr(
        "org_key",
        "layer",
        "technique_id",
        "score",
        "coalesce(max_value, score) AS max_score",
    )


ORG_COVERAGE_JOB_SQL = f"""
WITH {SEARCH_RESULTS_CTE}, {build_facts_cte("found")}, {REPORT_TECHNIQUES_CTE},
entries AS (
    SELECT org_key, 'score' AS layer, technique_id, count(*) AS score FROM facts GROUP BY ALL
    UNION ALL
    SELECT DISTINCT org_key, 'watchlist', technique_id, 1
    FROM found JOIN report_techniques USING (report_id) WHERE type = 'WATCHLIST'
)
SELECT *, max(score) OVER (PARTITION BY org_key, layer) AS max_score FROM entries
"""


def layer_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill five titled layers for each of nine Monday runs and return their entries."""
    output_dir = scratch_folder(spark, "backfill")
    tables = alerts_and_catalog(spark, data_dir)
    return backfill_layers(
        *tables, output_dir, PROJECT, *BACKFILLED_RUNS, titles=LAYER_TITLES
    )


LAYER_BACKFILL_JOB_SQL = f"""
WITH at_the_time AS (
    SELECT * FROM alerts
    JOIN generate_series(TIMESTAMPTZ '2024-01-08 00:00:00+00', TIMESTAMPTZ '2024-03-04 00:00:00+00',
                         INTERVAL 168 HOURS) AS runs(as_of) ON last_update_time <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, id ORDER BY last_update_time DESC) = 1
),
found AS (
    SELECT * FROM at_the_time
    WHERE severity >= 1 AND create_time BETWEEN as_of - INTERVAL 168 HOURS AND as_of
), {build_facts_cte("found")}
SELECT DISTINCT as_of, 'basic' AS layer, 'Techniques seen' AS title, technique_id, tactic,
       1::BIGINT AS score
FROM facts
UNION ALL SELECT DISTINCT as_of, 'devices', 'Devices affected', technique_id, tactic, 1
FROM facts WHERE tactic IS NOT NULL
UNION ALL SELECT as_of, unnest(['score', 'alert_count']), unnest(['Scores', 'Alert counts']),
                 technique_id, NULL, count(*)
FROM facts GROUP BY as_of, technique_id
UNION ALL SELECT as_of, 'sensor_action', 'Sensor actions', technique_id, NULL,
                 count(DISTINCT (device_name, id, sensor_action))
FROM facts GROUP BY as_of, technique_id
"""
