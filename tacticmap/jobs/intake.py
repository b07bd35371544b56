"""JSON ingestion shared by the jobs: parse the input once and quarantine invalid records."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tacticmap.jobs.steps import quarantine
from tacticmap.sources import catalog_files, exports, report_answers
from tacticmap.workspace import materialize

log = logging.getLogger(__name__)


def load_exports(
    files: DataFrame,
    quarantine_path: str,
    required: Sequence[str] = (),
    all_fields: bool = False,
) -> DataFrame:
    """Return the alerts from valid exports that have the ``required`` fields.

    With ``all_fields``, fields outside the alert schema are kept in ``extra_fields``.
    """
    parsed = materialize(
        exports.unpack_exports(files, required=required, keep_extras=all_fields)
    )
    quarantine(exports.rejected_exports(parsed), quarantine_path)
    return exports.accepted_alerts(parsed)


def load_catalogs(files: DataFrame, quarantine_path: str) -> DataFrame:
    """Return one row per valid catalog download."""
    downloads = materialize(catalog_files.parse_catalogs(files))
    quarantine(catalog_files.get_unreadable_catalogs(downloads), quarantine_path)
    valid_downloads = downloads.filter("problem IS NULL")
    if valid_downloads.isEmpty():
        log.warning("no catalog download is readable")
    return valid_downloads


def load_report_responses(
    responses: DataFrame, quarantine_path: str, all_fields: bool = False
) -> DataFrame:
    """Return one report version per valid response.

    With ``all_fields``, fields outside the report schema are kept in ``extra_fields``.
    """
    parsed = materialize(
        report_answers.parse_reports(responses, keep_extras=all_fields)
    )
    quarantine(report_answers.rejected_answers(parsed), quarantine_path)
    return report_answers.report_versions(parsed)
