"""Search the stored alerts and export the results."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from tacticmap.functions.labels import artifact_name, export_name
from tacticmap.jobs.steps import quarantine, side_by_side
from tacticmap.operators.search import (
    LOOKBACK_DAYS,
    PAGE_SIZE,
    search_alerts,
    resolve_alert_types,
)
from tacticmap.operators.search_batch import (
    PAGE_FILE_OPTIONS,
    filter_alerts_on_pages,
    run_search_requests,
    get_searchable_alerts,
    validate_requests,
)
from tacticmap.schemas import ANALYTICS, MIN_SEVERITY
from tacticmap.sources.exports import write_alert_export


def export_alerts(
    alerts: DataFrame,
    output: str,
    project: str,
    as_of: datetime,
    organisations: Sequence[str] | None = None,
    alert_type: str = ANALYTICS,
    days: int = LOOKBACK_DAYS,
    *,
    min_severity: int = MIN_SEVERITY,
    group_by: Sequence[str] = (),
    page_size: int = PAGE_SIZE,
) -> str:
    """Export each organisation's matching alerts as JSON and return the export directory.

    Runs one search per organisation (all by default) and type (``ALL`` for both). Results are never
    truncated: large ones are paginated across files. Rerunning a search overwrites its files.
    With ``group_by``, alerts are deduplicated on those columns, keeping the latest.
    """
    types = resolve_alert_types(alert_type)
    dedup_keys = list(dict.fromkeys(["org_key", "type", *group_by])) if group_by else []
    matches = search_alerts(
        alerts, as_of, types, days, min_severity, organisations, dedup_keys
    )
    if organisations is None:
        orgs_df = alerts.select("org_key").distinct()
    else:
        org_keys = lit(list(organisations)).cast("array<string>")
        orgs_df = alerts.sparkSession.range(1).select(
            explode(org_keys).alias("org_key")
        )
    searches = orgs_df.withColumn("type", explode(lit(list(types))))

    export_dir = f"{output}/{artifact_name('exports', project)}"
    name = export_name("org_key", "type").alias("export_name")
    write_alert_export(
        matches.select("*", name), searches.select(name), export_dir, page_size
    )
    return export_dir


def answer_searches(
    requests: DataFrame, alerts: DataFrame, output: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Run a batch of search requests and return one summary row per request.

    Writes ``rejected_requests``, ``pages`` (the position and id of each alert on a request's first
    page) and ``alerts`` (the full records of those alerts). An alert can appear on many pages but
    is written only once; use ``read_page`` to reconstruct a page.
    """
    validated = validate_requests(requests)
    results = run_search_requests(validated, alerts, page_size)
    page_alerts = filter_alerts_on_pages(
        get_searchable_alerts(validated, alerts), results.pages
    )
    side_by_side(
        alerts.sparkSession,
        lambda: results.pages.write.options(**PAGE_FILE_OPTIONS).parquet(
            f"{output}/pages"
        ),
        lambda: page_alerts.write.parquet(f"{output}/alerts"),
        lambda: quarantine(
            validated.filter("rejection IS NOT NULL"), f"{output}/rejected_requests"
        ),
    )
    return results.summary


def read_page(spark: SparkSession, output: str, request_id: int) -> DataFrame:
    """Read the alerts that ``answer_searches`` wrote for one request, newest first."""
    page = spark.read.parquet(f"{output}/pages").filter(col("request_id") == request_id)
    return page.join(spark.read.parquet(f"{output}/alerts"), "id").orderBy("position")
