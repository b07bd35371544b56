"""Weekly job that searches alerts and builds score and watchlist layers per organisation."""

from datetime import datetime

from pyspark.sql import DataFrame

from tacticmap.functions.labels import run_stamp
from tacticmap.jobs.steps import write_once
from tacticmap.operators.enrich import build_facts
from tacticmap.operators.layers import (
    SCORE,
    WATCHLIST_COVERAGE,
    to_layer_items,
    layer_entries,
    technique_scores,
)
from tacticmap.operators.search import LOOKBACK_DAYS, filter_alert_type, search_alerts
from tacticmap.operators.watchlist import report_techniques
from tacticmap.schemas import ALERT_TYPES, WATCHLIST
from tacticmap.sources.layer_files import layer_document

_BY_ORG = ["org_key"]


def org_coverage(
    alerts: DataFrame,
    catalog: DataFrame,
    reports: DataFrame,
    output: str,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute coverage for the ``days`` up to ``as_of`` and return layer entries per organisation.

    Writes four outputs to ``<as of>_<days>d`` under ``output``, each in one Spark job:
    ``organisations``, ``alerts/org=<key>``, ``entries``, and ``layers/org=<key>/layer=<name>``.
    Each layer partition holds one JSON document, which is empty if the organisation had no
    matching alerts. A rerun with the same arguments writes only the missing outputs.
    """
    spark = alerts.sparkSession
    folder = f"{output}/{run_stamp(as_of)}_{days}d"

    def write_alerts(path: str) -> None:
        by_org = search_alerts(alerts, as_of, ALERT_TYPES, days).selectExpr(
            "*", "org_key AS org"
        )
        by_org.hint("rebalance", "org").write.partitionBy("org").parquet(path)

    distinct_orgs = alerts.selectExpr("org_key", "org_key AS name").distinct()
    orgs_path = write_once(
        spark, f"{folder}/organisations", distinct_orgs.write.parquet
    )
    orgs = spark.read.schema(distinct_orgs.schema).parquet(orgs_path)

    alerts_path = write_once(spark, f"{folder}/alerts", write_alerts)
    matched_alerts = spark.read.schema(alerts.schema).parquet(alerts_path)

    entries_to_write = layer_entries(
        _layer_items(matched_alerts, catalog, reports), _BY_ORG
    )
    entries_path = write_once(
        spark, f"{folder}/entries", entries_to_write.write.parquet
    )
    entries = spark.read.schema(entries_to_write.schema).parquet(entries_path)

    def write_documents(path: str) -> None:
        documents = layer_document(entries, orgs, [SCORE, WATCHLIST_COVERAGE], _BY_ORG)
        documents.withColumnRenamed("org_key", "org").write.partitionBy(
            "org", "layer"
        ).text(path)

    write_once(spark, f"{folder}/layers", write_documents)
    return entries


def _layer_items(
    alerts: DataFrame, catalog: DataFrame, reports: DataFrame
) -> DataFrame:
    scores = technique_scores(build_facts(alerts, catalog), _BY_ORG)
    org_reports = (
        filter_alert_type(alerts, [WATCHLIST]).select("org_key", "report_id").distinct()
    )
    watchlist_techniques = org_reports.join(report_techniques(reports), "report_id")
    return to_layer_items(
        scores, SCORE, _BY_ORG, repeats="score", n_facts="score"
    ).unionByName(to_layer_items(watchlist_techniques, WATCHLIST_COVERAGE, _BY_ORG))
