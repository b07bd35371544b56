"""Formatting helpers for evidence labels, delimited lists and output names."""

from datetime import datetime
from urllib.parse import quote

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
)

from tacticmap.functions.times import as_utc

RUN_STAMP_FORMAT = "%Y%m%d-%H%M%S"


def alert_action_label(alert_id: Column | str, action: Column | str) -> Column:
    """Return ``id (action)``, or just the id if the sensor action is null."""
    return concat(alert_id, coalesce(concat(lit(" ("), action, lit(")")), lit("")))


def join_values(values: Column | str, separator: str) -> Column:
    """Join an array into a string, skipping null elements; return null for a null array."""
    return array_join(values, separator)


def list_score(values: Column | str) -> Column:
    """Return the array size, or null for a null array, regardless of the session's ANSI mode."""
    return array_size(values)


def export_name(org_key: Column | str, alert_type: Column | str) -> Column:
    """Build the export name for an organisation and alert type."""
    return concat_ws("_", org_key, lower(alert_type), lit("alert"))


def artifact_name(suffix: str, project: str, run_time: datetime | None = None) -> str:
    """Build ``[<run time>_]<project>_<suffix>``, safe to use as a single path component.

    Project names are user input, so characters that are special to a file system or Spark (slashes,
    glob characters, a leading dot or underscore) are percent-encoded.
    """
    if not project:
        raise ValueError("the project name is empty")
    escaped = "".join(c if c.isalnum() else quote(c, safe="") for c in project)
    if escaped[0] in "._":
        escaped = f"%{ord(escaped[0]):02X}{escaped[1:]}"
    return (
        f"{run_stamp(run_time)}_{escaped}_{suffix}"
        if run_time
        else f"{escaped}_{suffix}"
    )


def run_stamp(run_time: datetime) -> str:
    """Format a run time as a UTC timestamp for use in file names."""
    return as_utc(run_time).strftime(RUN_STAMP_FORMAT)
