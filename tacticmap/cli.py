"""The command line: ``python -m tacticmap <command>``, or the same under ``spark-submit``."""

import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tacticmap.jobs.alert_audit import audit_alerts
from tacticmap.jobs.alert_export import answer_searches, export_alerts
from tacticmap.jobs.analytics_report import analytics_report
from tacticmap.jobs.daily_scores import DailyScores
from tacticmap.jobs.layer_backfill import backfill_layers
from tacticmap.jobs.open_exports import export_indicators, export_reports
from tacticmap.jobs.org_coverage import org_coverage
from tacticmap.jobs.retention import RETENTION_DAYS, AlertRetention
from tacticmap.jobs.stores import AlertStore, CatalogStore, ReportStore
from tacticmap.jobs.watchlist_report import watchlist_report
from tacticmap.operators.search import ALL_TYPES, LOOKBACK_DAYS
from tacticmap.plans.listing import discover_queries
from tacticmap.schemas import ALERT, ALERT_TYPES, ANALYTICS, MIN_SEVERITY
from tacticmap.session import build_session
from tacticmap.sources.catalog_files import read_catalog_files
from tacticmap.sources.exports import read_export_files
from tacticmap.sources.report_answers import read_report_answers
from tacticmap.sources.stored import (
    read_catalog,
    read_table,
    stream_parquet,
    table_path,
)
from tacticmap.streaming import coverage, detection, ingest, resolution
from tacticmap.streaming.base import StreamJob

# Per stream, its job and the readers of the stored tables that it looks things up in.
STREAMS = {
    "current-alerts": (ingest.CurrentAlerts,),
    "device-bursts": (detection.DeviceBursts,),
    "export-facts": (ingest.ExportFacts, read_catalog),
    "first-seen-techniques": (detection.FirstSeenTechniques, read_catalog),
    "high-severity-feed": (detection.HighSeverityFeed, read_catalog),
    "hourly-tactic-counts": (coverage.HourlyTacticCounts, read_catalog),
    "lookback-coverage": (coverage.LookbackCoverage, read_catalog),
    "report-resolution": (resolution.ReportResolution,),
    "score-layer": (coverage.ScoreLayer, read_catalog),
    "watchlist-coverage": (
        coverage.WatchlistCoverage,
        partial(read_table, name="reports"),
    ),
}

STORES = {"alert-store": AlertStore, "report-store": ReportStore}

_DOCUMENT_PATH_HELP = (
    "a JSON file, a folder or glob of them, or a .parquet archive of saved files"
)

_OPTIONS = {
    "--data": {
        "required": True,
        "help": "folder of stored tables, each named <table>.parquet",
    },
    "--output": {"required": True, "help": "folder to write to"},
    "--project": {"required": True, "help": "name that the outputs carry"},
    "--alert-files": {
        "required": True,
        "help": f"alert exports: {_DOCUMENT_PATH_HELP}",
    },
    "--catalog-file": {
        "required": True,
        "help": f"catalog downloads: {_DOCUMENT_PATH_HELP}",
    },
    "--answers": {"required": True, "help": f"report answers: {_DOCUMENT_PATH_HELP}"},
    "--days": {"type": int, "default": LOOKBACK_DAYS, "help": "length of the lookback"},
    "--title": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("LAYER", "TITLE"),
        "help": "name of one layer in the viewer; repeatable; default the project",
    },
}


def _export_alerts(spark: SparkSession, args: Namespace) -> str:
    """Search the stored alerts and save each organisation's results as JSON exports."""
    return export_alerts(
        read_table(spark, args.data, "alerts", open_schema=True),
        args.output,
        args.project,
        args.as_of or datetime.now(UTC),
        args.org,
        args.type,
        args.days,
        min_severity=args.min_severity,
        group_by=args.group_by,
    )


def _answer_searches(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer every row of the stored search requests."""
    alerts = read_table(spark, args.data, "alerts", open_schema=True)
    summary = answer_searches(
        read_table(spark, args.data, "search_requests"), alerts, args.output
    )
    summary.write.parquet(f"{args.output}/summary")
    return summary.groupBy("status").count()


def _analytics_report(spark: SparkSession, args: Namespace) -> str:
    """Turn analytics exports into four chart tables, five layers and optionally a CSV."""
    report = analytics_report(
        spark,
        args.alert_files,
        args.catalog_file,
        args.output,
        args.project,
        csv=args.csv,
        keep_revoked=args.keep_revoked,
        scale_gradient=args.scale_gradient,
        max_items=args.max_items,
        titles=dict(args.title),
    )
    return report.folder


def _watchlist_report(spark: SparkSession, args: Namespace) -> str:
    """Turn watchlist exports into a CSV, a list of unresolved reports and a layer."""
    paths = (args.alert_files, args.answers, args.output)
    return watchlist_report(
        spark, *paths, args.project, csv=args.csv, title=args.title
    ).folder


def _export_indicators(spark: SparkSession, args: Namespace) -> str:
    """Write the indicators of analytics exports as CSV, with every field that they have."""
    return export_indicators(spark, args.alert_files, args.output, args.project)


def _export_reports(spark: SparkSession, args: Namespace) -> str:
    """Write the reports in saved answers as CSV, with every field that they have."""
    return export_reports(spark, args.answers, args.output, args.project)


def _backfill_layers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the layers of past weeks as they were then; run it again to finish a stopped run."""
    tables = read_table(spark, args.data, "alerts"), read_catalog(spark, args.data)
    runs = (args.first, args.last, args.days)
    entries = backfill_layers(
        *tables, args.output, args.project, *runs, dict(args.title)
    )
    return entries.groupBy("as_of").count().orderBy("as_of")


def _org_coverage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write every organisation's alerts and layers; run it again to finish a stopped run."""
    alerts, reports = (
        read_table(spark, args.data, name) for name in ("alerts", "reports")
    )
    catalog = read_catalog(spark, args.data)
    entries = org_coverage(alerts, catalog, reports, args.output, args.as_of, args.days)
    return entries.groupBy("layer").count()


def _audit_alerts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split the stored alerts into rows that pass and rows that are quarantined."""
    counts = audit_alerts(
        read_table(spark, args.data, "alerts", open_schema=True), args.output
    )
    return counts.groupBy("rule").sum("n_rows")


def _merge_exports(spark: SparkSession, args: Namespace) -> str:
    """Upsert exports into the alert store, which starts from the stored alerts."""
    store = AlertStore(spark, args.output)
    store.seed(read_table(spark, args.data, "alerts"))
    store.merge_exports(read_export_files(spark, args.alert_files))
    return store.table.path


def _merge_answers(spark: SparkSession, args: Namespace) -> str:
    """Upsert report answers into the report store, which starts from the stored reports."""
    store = ReportStore(spark, args.output)
    store.seed(read_table(spark, args.data, "reports"))
    store.merge_answers(read_report_answers(spark, args.answers))
    return store.table.path


def _refresh_catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    """Switch the catalog store to the newest readable download, and count what changed."""
    store = CatalogStore(spark, args.output)
    store.seed(read_table(spark, args.data, "techniques"))
    changes = store.refresh(read_catalog_files(spark, args.catalog_file))
    return changes.groupBy("status", "renamed", "tactics_changed").count()


def _load_scores(spark: SparkSession, args: Namespace) -> str:
    """Apply one load of alerts to the daily technique scores; its path identifies it."""
    job = DailyScores(spark, args.output)
    alerts = spark.read.schema(ALERT).parquet(args.load)
    job.apply(args.load, alerts, read_catalog(spark, args.data))
    return job.scores.path


def _retain_alerts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add any loads to a store of alert versions, then archive the old and superseded ones."""
    job = AlertRetention(spark, args.store, args.archive)
    for path in args.load:
        job.load(path, spark.read.schema(ALERT).parquet(path))
    job.upkeep(args.as_of or datetime.now(UTC), args.keep_days)
    return job.read().groupBy("tier", "status").count()


def _build_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    job_class, *readers = STREAMS[args.name]
    return job_class(spark, args.output, *(read(spark, args.data) for read in readers))


def _stream(spark: SparkSession, args: Namespace) -> str:
    """Run a streaming job until it has caught up or, with --every, until it is stopped."""
    job = _build_stream_job(spark, args)
    if isinstance(job, ingest.ExportFacts):
        rows = job.arrivals(args.source or table_path(args.data, "alert_exports"))
    else:
        rows = stream_parquet(
            spark, args.source or table_path(args.data, "alerts"), ALERT
        )
    if isinstance(job, resolution.ReportResolution):
        answers = args.answers or table_path(args.data, "report_responses")
        rows = job.both_feeds(rows, read_report_answers(spark, answers, streaming=True))
    job.start(rows, args.every).awaitTermination()
    return job.table.path


def _compact(spark: SparkSession, args: Namespace) -> str:
    """Merge the segments of a store or stopped stream, and list the folders it no longer uses."""
    if args.name in STORES:
        tables = [STORES[args.name](spark, args.output).table]
    else:
        tables = _build_stream_job(spark, args).tables()
    for table in tables:
        table.compact()
    return "\n".join(folder for table in tables for folder in table.clear_replaced())


def _query(spark: SparkSession, args: Namespace) -> DataFrame | str:
    """Run a named query over the stored tables, and show or save its result."""
    result = discover_queries()[args.name](spark, args.data)
    if not args.output:
        return result
    result.write.parquet(args.output)
    return args.output


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tacticmap", description="ATT&CK coverage of security alerts."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *options: str) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        for option in options:
            sub.add_argument(option, **_OPTIONS[option])
        return sub

    moment = {
        "type": datetime.fromisoformat,
        "help": "end of the lookback, in UTC unless stated",
    }
    sub = command(_export_alerts, "--data", "--output", "--project", "--days")
    sub.add_argument("--as-of", **moment)
    sub.add_argument(
        "--org", action="append", help="organisation key; repeatable; default all"
    )
    sub.add_argument("--type", choices=(*ALERT_TYPES, ALL_TYPES), default=ANALYTICS)
    sub.add_argument("--min-severity", type=int, default=MIN_SEVERITY)
    sub.add_argument(
        "--group-by", nargs="+", default=(), help="keep the newest alert per value"
    )

    sub = command(
        _analytics_report, "--alert-files", "--catalog-file", "--output", "--project"
    )
    sub.add_argument("--title", **_OPTIONS["--title"])
    sub.add_argument("--csv", action=BooleanOptionalAction, default=False)
    sub.add_argument(
        "--keep-revoked", action="store_true", help="match revoked techniques too"
    )
    sub.add_argument(
        "--scale-gradient", action="store_true", help="shade techniques by score"
    )
    sub.add_argument(
        "--max-items", type=int, help="evidence to list per entry; default all"
    )

    sub = command(
        _watchlist_report, "--alert-files", "--answers", "--output", "--project"
    )
    sub.add_argument("--csv", action=BooleanOptionalAction, default=True)
    sub.add_argument(
        "--title", help="name of the layer in the viewer; default the project"
    )

    command(_export_indicators, "--alert-files", "--output", "--project")
    command(_export_reports, "--answers", "--output", "--project")

    sub = command(
        _backfill_layers, "--data", "--output", "--project", "--days", "--title"
    )
    for end in ("first", "last"):
        sub.add_argument(
            f"--{end}", required=True, **moment | {"help": f"time of the {end} run"}
        )

    sub = command(_retain_alerts)
    sub.add_argument(
        "--store", required=True, help="folder of the table of current versions"
    )
    sub.add_argument(
        "--archive", required=True, help="folder of the table of all other versions"
    )
    sub.add_argument(
        "--load", action="append", default=[], help="Parquet alerts to add first"
    )
    sub.add_argument("--keep-days", type=int, default=RETENTION_DAYS)
    sub.add_argument("--as-of", **moment)

    sub = command(_org_coverage, "--data", "--output", "--days")
    sub.add_argument("--as-of", required=True, **moment)

    command(_answer_searches, "--data", "--output")
    command(_audit_alerts, "--data", "--output")
    command(_merge_exports, "--data", "--alert-files", "--output")
    command(_merge_answers, "--data", "--answers", "--output")
    command(_refresh_catalog, "--data", "--catalog-file", "--output")

    sub = command(_load_scores, "--data", "--output")
    sub.add_argument("--load", required=True, help="Parquet file or folder of alerts")

    sub = command(_stream, "--data", "--output")
    sub.add_argument("name", choices=STREAMS)
    sub.add_argument(
        "--source", help="where new files arrive; default the stored table"
    )
    sub.add_argument(
        "--answers", help="where report answers arrive; default the stored table"
    )
    sub.add_argument("--every", help='interval between batches, such as "5 minutes"')

    sub = command(_compact, "--data", "--output")
    sub.add_argument("name", choices=[*STORES, *STREAMS])

    sub = command(_query, "--data")
    sub.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )
    sub.add_argument("--output", help="new folder for the whole result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then print where it wrote or a digest of what it did."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    outcome = args.run(SparkSession.getActiveSession() or build_session(), args)
    if isinstance(outcome, str):
        print(outcome)
    else:
        outcome.show(truncate=60)
