"""Alert store retention: archive expired and superseded versions."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, isnotnull, lit, when

from tacticmap.functions.times import as_utc
from tacticmap.operators.joins import prefilter_by_keys, split_duplicate_candidates
from tacticmap.operators.ordering import with_preceding
from tacticmap.operators.versions import latest_per_key
from tacticmap.sources.tables import KeyedTable, Load
from tacticmap.workspace import discard, materialize

log = logging.getLogger(__name__)

RETENTION_DAYS = 30

_VERSION_KEY = ["id", "last_update_time"]


class AlertRetention:
    """Manages a ``store`` of alert versions and an ``archive`` of those removed from it.

    The archive has all alert columns, a ``status`` (superseded or expired) and ``superseded_at``,
    the update time of the alert's next version.
    """

    def __init__(self, spark: SparkSession, store: str, archive: str):
        self.store = KeyedTable(spark, store, _VERSION_KEY, ["last_update_time"])
        self.archive = KeyedTable(spark, archive, _VERSION_KEY, ["upkeep"])

    def load(self, name: str, alerts: DataFrame) -> None:
        """Append the load ``name`` to the store, unless it is already committed."""
        if name not in self.store.loads():
            self.store.append(
                self.store.merge_repeated(alerts), Load(name), is_merged=True
            )

    def upkeep(self, as_of: datetime, days: int = RETENTION_DAYS) -> None:
        """Archive superseded versions and alerts created more than ``days`` before ``as_of``.

        The archive is written first, so an interruption loses no data, and a rerun either
        completes the work or is a no-op. Replaced files are deleted if this process wrote them;
        any others are logged.
        """
        stored = self.store.read()
        cutoff = as_utc(as_of) - timedelta(days=days)
        is_expired = coalesce(col("create_time") < cutoff, lit(False))
        # Single-version alerts only need an expiry check, so they are moved without a shuffle.
        revised, single_version = split_duplicate_candidates(
            stored, ["id"], self._archived_ids(stored)
        )
        expired = single_version.filter(is_expired).withColumn("status", lit("expired"))
        has_expired = not expired.isEmpty()

        versions = materialize(revised.select(*_VERSION_KEY, "create_time"))
        stale_versions = materialize(self._not_current(versions, is_expired))
        changes, source = stale_versions, revised
        if self.archive.version():
            # A late-arriving version can change an archived version's status or superseded_at.
            archived = self.archive.read_matching(stale_versions, _VERSION_KEY)
            changes = stale_versions.subtract(archived.select(*stale_versions.columns))
            source = revised.unionByName(archived.select(*stored.columns))
        if not self.archive.version() or has_expired or not changes.isEmpty():
            to_archive = latest_per_key(
                source.join(changes, _VERSION_KEY), _VERSION_KEY, ["last_update_time"]
            )
            to_archive = to_archive.unionByName(expired, allowMissingColumns=True)
            archive_version = lit(self.archive.version())
            self.archive.append(
                to_archive.withColumn("upkeep", archive_version), is_merged=True
            )
        if (
            not has_expired
            and versions.join(stale_versions, _VERSION_KEY, "left_semi").isEmpty()
        ):
            self.store.compact()
        else:
            current = revised.join(stale_versions, _VERSION_KEY, "left_anti")
            self.store.replace(single_version.filter(~is_expired).unionByName(current))
        discard(versions, stale_versions)
        if orphaned_paths := self.store.clear_replaced():
            log.warning(
                "no longer in use, and safe to delete: %s", ", ".join(orphaned_paths)
            )

    def read(self) -> DataFrame:
        """Return the versions in both tables, each with its ``tier``: store or archive."""
        stored = self.store.read().selectExpr(
            "*", "'store' AS tier", "'current' AS status"
        )
        archived = self.archive.read().selectExpr(
            "* EXCEPT (upkeep)", "'archive' AS tier"
        )
        return stored.unionByName(archived, allowMissingColumns=True)

    def _archived_ids(self, stored: DataFrame) -> DataFrame:
        """Return a superset of the ids of ``stored`` alerts that have an archived version."""
        if not self.archive.version():
            return stored.select("id").limit(0)
        return prefilter_by_keys(
            self.archive.read_columns().select("id"), stored, ["id"]
        )

    def _not_current(self, versions: DataFrame, is_expired: Column) -> DataFrame:
        """Return the key, ``status`` and ``superseded_at`` of superseded or expired versions."""
        if self.archive.version():
            archived = self.archive.read_matching(versions, ["id"]).select(
                *versions.columns
            )
            versions = versions.union(archived).distinct()
        next_version_agg = {"superseded_at": ("min", "last_update_time")}
        status = when(isnotnull("superseded_at"), "superseded").when(
            is_expired, "expired"
        )
        return (
            with_preceding(
                versions, ["id"], [desc("last_update_time")], next_version_agg
            )
            .select(*_VERSION_KEY, status.alias("status"), "superseded_at")
            .filter("status IS NOT NULL")
        )
