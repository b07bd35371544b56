"""Build the CSV, chart tables and five layers from analytics exports and a catalog download."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tacticmap.functions.labels import artifact_name
from tacticmap.jobs.intake import load_catalogs, load_exports
from tacticmap.jobs.steps import side_by_side
from tacticmap.operators import charts
from tacticmap.operators.catalog import project_catalog
from tacticmap.operators.enrich import build_facts, aggregate_facts
from tacticmap.operators.joins import broadcast_if_small
from tacticmap.operators.layers import (
    LAYER_INPUT_COLUMNS,
    cap_items,
    layer_items,
    get_layers_with_titles,
)
from tacticmap.sources.catalog_files import (
    explode_catalog_entries,
    get_latest_release,
    read_catalog_files,
)
from tacticmap.sources.csv_files import write_csv, write_enriched_csv
from tacticmap.sources.exports import read_export_files
from tacticmap.sources.layer_files import WrittenLayers, write_layers
from tacticmap.sources.open_fields import (
    EXTRAS,
    extras_as_columns,
    extras_of_own_indicator,
    flatten_members,
)
from tacticmap.workspace import checkpoint, materialize

CHARTS = {
    "severity": charts.count_by_severity,
    "tactic": charts.count_by_tactic,
    "technique": charts.count_by_technique,
    "radar": charts.tactic_radar_series,
}


class AnalyticsReport(NamedTuple):
    """Result of a report run: the output directory, chart tables by name, and layers."""

    folder: str
    charts: dict[str, DataFrame]
    layers: WrittenLayers


def analytics_report(
    spark: SparkSession,
    alert_files: str,
    catalog_file: str,
    output_dir: str,
    project: str,
    *,
    csv: bool = False,
    keep_revoked: bool = False,
    scale_gradient: bool = False,
    max_items: int | None = None,
    titles: Mapping[str, str] | None = None,
    run_time: datetime | None = None,
) -> AnalyticsReport:
    """Write the report to a new ``<run time>_<project>_analytics`` directory in ``output_dir``.

    Each input is a JSON file, a directory or glob of them, or a Parquet archive of saved files. The
    latest readable catalog is used. Unreadable files and alerts without an id are written to
    ``quarantine``. If ``csv`` is set, the facts are also written, with all fields from the exports.
    Layers list all their evidence unless ``max_items`` truncates the lists for use in a browser.
    Layer titles default to the project name and can be overridden per layer with ``titles``.
    """
    specs = [
        replace(spec, scale_gradient=scale_gradient)
        for spec in get_layers_with_titles(titles or {})
    ]
    run_time = run_time or datetime.now(UTC)
    report_dir = f"{output_dir}/{artifact_name('analytics', project, run_time)}"
    alerts, catalog = side_by_side(
        spark,
        lambda: _load_alerts(spark, alert_files, report_dir, all_fields=csv),
        lambda: _load_catalog(spark, catalog_file, report_dir),
    )
    if keep_revoked:
        catalog = catalog.withColumn("revoked", lit(False))
    facts = build_facts(alerts, catalog)
    aggregated = materialize(
        aggregate_facts(facts, *LAYER_INPUT_COLUMNS, "severity", "technique")
    )

    def write_chart(name: str) -> DataFrame:
        chart_df = checkpoint(CHARTS[name](aggregated))
        write_csv(
            chart_df, f"{report_dir}/{artifact_name(f'chart_{name}.csv', project)}"
        )
        return chart_df

    def write_layer_files() -> WrittenLayers:
        items = layer_items(aggregated, specs)
        if max_items is not None:
            items = cap_items(materialize(items), max_items)
        return write_layers(items, report_dir, project, run_time, specs)

    def write_facts() -> str:
        wide = extras_as_columns(
            extras_of_own_indicator(facts), project_catalog(catalog).columns
        )
        return write_enriched_csv(wide, report_dir, project)

    steps = [write_layer_files, *(partial(write_chart, name) for name in CHARTS)]
    if csv:
        steps.append(write_facts)
    layers, *tables = side_by_side(spark, *steps)
    return AnalyticsReport(report_dir, dict(zip(CHARTS, tables)), layers)


def _load_alerts(
    spark: SparkSession, path: str, report_dir: str, all_fields: bool
) -> DataFrame:
    files = read_export_files(spark, path)
    alerts = load_exports(files, f"{report_dir}/quarantine/exports", ["id"], all_fields)
    alerts = alerts.drop("export_id", "position")
    return (
        flatten_members(alerts, EXTRAS, "threat_indicators.") if all_fields else alerts
    )


def _load_catalog(spark: SparkSession, path: str, report_dir: str) -> DataFrame:
    downloads = load_catalogs(
        read_catalog_files(spark, path), f"{report_dir}/quarantine/catalogs"
    )
    return broadcast_if_small(explode_catalog_entries(get_latest_release(downloads)))
