"""Build the watchlist CSV, unresolved report ids and layer from exports and report responses."""

from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tacticmap.functions.labels import artifact_name
from tacticmap.jobs.intake import load_report_responses, load_exports
from tacticmap.jobs.steps import side_by_side
from tacticmap.operators.layers import (
    WATCHLIST_COVERAGE,
    to_layer_items,
    layer_watchlist,
)
from tacticmap.operators.watchlist import enrich_watchlist_alerts, unresolved_reports
from tacticmap.schemas import WATCHLIST
from tacticmap.sources.csv_files import write_csv, write_watchlist_csv
from tacticmap.sources.exports import read_export_files
from tacticmap.sources.layer_files import layer_path, write_layer
from tacticmap.sources.open_fields import EXTRAS, extras_as_columns, flatten_members
from tacticmap.sources.report_answers import latest_reports, read_report_answers
from tacticmap.workspace import materialize


class WatchlistReport(NamedTuple):
    """A run's output folder, alert counts per resolved and unresolved report id, and layer path."""

    folder: str
    resolved: DataFrame
    unresolved: DataFrame
    layer_path: str


def watchlist_report(
    spark: SparkSession,
    alerts_path: str,
    responses_path: str,
    output: str,
    project: str,
    *,
    csv: bool = True,
    title: str | None = None,
    run_time: datetime | None = None,
) -> WatchlistReport:
    """Write the report to a new ``<run time>_<project>_watchlist`` folder under ``output``.

    Each input is a JSON file, a folder or glob of JSON files, or a Parquet archive of saved files.
    Exports known to come from a search for another alert type are skipped. Invalid files and
    responses go to ``quarantine``, and the latest valid response is used for each report. The
    layer ``title`` defaults to the project name.
    """
    run_time = run_time or datetime.now(UTC)
    folder = f"{output}/{artifact_name('watchlist', project, run_time)}"
    alerts, reports = side_by_side(
        spark,
        lambda: _load_alerts(spark, alerts_path, folder, all_fields=csv),
        lambda: _load_reports(spark, responses_path, folder, all_fields=csv),
    )
    alert_counts = alerts.groupBy("report_id").agg(expr("count(*) AS n_alerts"))
    resolved = alert_counts.join(
        reports.selectExpr("id AS report_id"), "report_id", "left_semi"
    )
    unresolved = unresolved_reports(alert_counts, reports)
    items = to_layer_items(layer_watchlist(alerts, reports), WATCHLIST_COVERAGE)
    path = layer_path(folder, WATCHLIST_COVERAGE, project, run_time)
    unresolved_path = f"{folder}/{artifact_name('unresolved_reports.csv', project)}"

    steps = [
        lambda: write_layer(items, WATCHLIST_COVERAGE, title or project, path),
        lambda: write_csv(unresolved, unresolved_path),
    ]
    if csv:
        steps.append(
            lambda: write_watchlist_csv(
                enrich_watchlist_alerts(alerts, reports), folder, project
            )
        )
    side_by_side(spark, *steps)
    return WatchlistReport(folder, resolved, unresolved, path)


def _load_alerts(
    spark: SparkSession, path: str, folder: str, all_fields: bool
) -> DataFrame:
    files = read_export_files(spark, path).filter(
        f"(alert_type = '{WATCHLIST}') IS NOT FALSE"
    )
    alerts = load_exports(files, f"{folder}/quarantine/exports", all_fields=all_fields)
    alerts = alerts.drop("export_id", "position")
    return extras_as_columns(alerts) if all_fields else alerts


def _load_reports(
    spark: SparkSession, path: str, folder: str, all_fields: bool
) -> DataFrame:
    responses = read_report_answers(spark, path)
    versions = load_report_responses(
        responses, f"{folder}/quarantine/answers", all_fields
    )
    reports = materialize(latest_reports(versions).drop("response_id", "n_valid"))
    return (
        extras_as_columns(flatten_members(reports, EXTRAS)) if all_fields else reports
    )
