"""Streaming jobs that ingest export files and alert updates into tables."""

from pyspark.sql import DataFrame, SparkSession

from tacticmap.operators.enrich import build_facts
from tacticmap.sources.documents import is_archive
from tacticmap.sources.exports import (
    accepted_alerts,
    read_empty_export_files,
    read_export_files,
    rejected_exports,
    unpack_exports,
)
from tacticmap.sources.tables import KeyedTable, Load, Table
from tacticmap.streaming.base import StreamJob, cached


class ExportFacts(StreamJob):
    """Appends facts from each incoming export file to a table.

    Use ``arrivals`` to create the input stream. Unreadable files (including zero-byte files) and
    alerts without an id are written to the ``quarantine`` table.
    """

    def __init__(self, spark: SparkSession, folder: str, catalog: DataFrame):
        super().__init__(spark, folder)
        self.catalog = catalog
        self.table = Table(spark, f"{folder}/facts")
        self.quarantine = Table(spark, f"{folder}/quarantine")
        self._inbox: str | None = None

    def arrivals(self, path: str) -> DataFrame:
        """Return the job's input stream of existing and new export files at ``path``."""
        self._inbox = None if is_archive(path) else path
        return read_export_files(self.spark, path, streaming=True)

    def transform(self, df: DataFrame) -> DataFrame:
        return unpack_exports(df, required=["id"])

    def write_batch(self, batch: DataFrame, load: Load) -> None:
        with cached(batch) as unpacked:
            rejects = rejected_exports(unpacked)
            if self._inbox:
                rejects = rejects.unionByName(self._new_empty_files())
            self.quarantine.append(rejects, load)
            self.table.append(
                build_facts(accepted_alerts(unpacked), self.catalog), load
            )

    def _new_empty_files(self) -> DataFrame:
        """Return reject records for zero-byte input files that are not yet quarantined."""
        rejects = rejected_exports(
            self.transform(read_empty_export_files(self.spark, self._inbox))
        )
        if not self.quarantine.version():
            return rejects
        return rejects.join(
            self.quarantine.read().filter("problem = 'blank'"), "file", "left_anti"
        )


class CurrentAlerts(StreamJob):
    """Maintains the latest version of each alert, regardless of arrival order.

    No streaming state is needed: the table deduplicates versions by ``last_update_time``, so each
    batch processes only its own rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/alerts", ["id"], ["last_update_time"])
