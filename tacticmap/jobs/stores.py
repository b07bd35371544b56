"""Merge downloaded data into the alert, report and catalog stores.

Version precedence depends only on row values, never on merge time, so merges are order-independent
and safe to retry after a failure. Each merge writes its rejected records to a separate folder
under ``quarantine``.
"""

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tacticmap.functions.json_values import to_string_map
from tacticmap.functions.labels import run_stamp
from tacticmap.jobs.intake import load_report_responses, load_catalogs, load_exports
from tacticmap.jobs.steps import write_once
from tacticmap.operators.catalog import compare_catalogs, drop_revoked
from tacticmap.sources.catalog_files import explode_catalog_entries, get_latest_release
from tacticmap.sources.open_fields import EXTRAS
from tacticmap.sources.tables import KeyedTable, Load, Table
from tacticmap.workspace import materialize

_SEED_LOAD = Load("stored rows")
_RELEASES = "releases"


def _quarantine_path(folder: str) -> str:
    return f"{folder}/quarantine/{run_stamp(datetime.now(UTC))}-{uuid4().hex[:8]}"


def _upsert(table: KeyedTable, incoming: DataFrame) -> None:
    changes = materialize(
        table.improvements(incoming.withColumn(EXTRAS, to_string_map(EXTRAS)))
    )
    if not changes.isEmpty():
        table.append(changes)


def with_merge_outcome(merged: DataFrame, seed: DataFrame) -> DataFrame:
    """Add each row's ``outcome`` relative to the seed: ``kept``, ``updated`` or ``inserted``."""
    seed_ids = seed.selectExpr("id", "true AS _seeded").distinct()
    outcome = (
        "CASE WHEN is_seed THEN 'kept' WHEN _seeded THEN 'updated' ELSE 'inserted' END"
    )
    return (
        merged.join(seed_ids, "id", "left")
        .withColumn("outcome", expr(outcome))
        .drop("_seeded")
    )


class AlertStore:
    """Stores the latest version of each alert, keyed by id.

    Ties prefer the seed row, then the later export, then the later position within the export.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        precedence = ["last_update_time", "is_seed", "export_id", "position"]
        self.table = KeyedTable(spark, f"{folder}/alerts", ["id"], precedence)

    def seed(self, alerts: DataFrame) -> None:
        """Seed the store from the existing alert feed. Subsequent calls are no-ops."""
        lineage_columns = (
            "true AS is_seed",
            "bigint(NULL) AS export_id",
            "int(NULL) AS position",
        )
        self.table.append(alerts.selectExpr("*", *lineage_columns), _SEED_LOAD)

    def merge_exports(self, files: DataFrame) -> None:
        """Upsert alerts from the output of ``read_export_files``; only changes are written."""
        required = ["id", "last_update_time"]
        alerts = load_exports(
            files, _quarantine_path(self.folder), required, all_fields=True
        )
        _upsert(self.table, alerts.selectExpr("*", "false AS is_seed"))


class ReportStore:
    """Stores the most recently fetched version of each watchlist report, keyed by id.

    Ties prefer the seed row, then the later response. An error response never deletes a report.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        precedence = ["fetched_at", "is_seed", "response_id"]
        self.table = KeyedTable(spark, f"{folder}/reports", ["id"], precedence)

    def seed(self, reports: DataFrame) -> None:
        """Seed the store from the existing reports. Subsequent calls are no-ops."""
        lineage_columns = ("true AS is_seed", "bigint(NULL) AS response_id")
        self.table.append(reports.selectExpr("*", *lineage_columns), _SEED_LOAD)

    def merge_answers(self, responses: DataFrame) -> None:
        """Upsert reports from the output of ``read_report_answers``; only changes are written."""
        versions = load_report_responses(
            responses, _quarantine_path(self.folder), all_fields=True
        )
        _upsert(self.table, versions.selectExpr("*", "false AS is_seed"))


class CatalogStore:
    """Stores the technique catalog. ``table`` holds the current release's non-revoked entries.

    A full snapshot of each release is kept under ``editions`` as the baseline for the next diff.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table = Table(spark, f"{folder}/techniques")

    def seed(self, catalog: DataFrame) -> None:
        """Seed the store from the existing catalog, unless it is already initialised."""
        if not self.table.version():
            self._switch_to(catalog, None)

    def refresh(self, files: DataFrame) -> DataFrame:
        """Switch to the latest valid download and return the changes per technique.

        If no valid download is newer than the current release, the store is unchanged and the
        result is empty.
        """
        current_release_id = self.table.loads().get(_RELEASES)
        downloads = load_catalogs(files, _quarantine_path(self.folder))
        if current_release_id is not None:
            downloads = downloads.filter(col("release_id") > current_release_id)
        latest_release = get_latest_release(downloads)
        release_id = latest_release.agg(F.max("release_id")).first()[0]
        new = explode_catalog_entries(latest_release).drop("position")
        is_seeded = self.table.version() > 0
        old = (
            self.spark.read.parquet(self._edition(current_release_id))
            if is_seeded
            else new.limit(0)
        )

        changes = compare_catalogs(old, new).select(
            "technique_id",
            lit(release_id).cast("bigint").alias("release_id"),
            "status",
            "renamed",
            "tactics_changed",
        )
        if release_id is None:
            return changes.limit(0)
        self._switch_to(new, release_id)
        return changes

    def _edition(self, release_id: int | None) -> str:
        return f"{self.folder}/editions/{'seed' if release_id is None else release_id}"

    def _switch_to(self, catalog: DataFrame, release_id: int | None) -> None:
        write_once(self.spark, self._edition(release_id), catalog.write.parquet)
        load = None if release_id is None else Load(_RELEASES, release_id)
        self.table.replace(drop_revoked(catalog), load)
