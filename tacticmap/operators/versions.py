"""Deduplicate a feed with redeliveries and revisions to the current version of each record."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, unix_micros, when

from tacticmap.functions.times import as_utc
from tacticmap.schemas import quoted


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row with the greatest ``order_by`` values per key; nulls rank lowest.

    Partial aggregation reduces each task's rows to one per key before the shuffle.
    """
    columns = rows.columns
    payload = ", ".join(quoted(name) for name in columns if name not in keys)
    latest_row = expr(
        f"max_by(struct({payload}), struct({', '.join(order_by)})) AS _row"
    )
    return (
        rows.groupBy(*keys)
        .agg(latest_row)
        .selectExpr(
            *(name if name in keys else f"_row.{quoted(name)}" for name in columns)
        )
    )


def current_alerts(
    alerts: DataFrame, *columns: Column | str, alert_type: str | None = None
) -> DataFrame:
    """Return ``id`` and ``columns`` from each alert's latest version, optionally filtered by type.

    ``columns`` are projected first, so only their values are shuffled. Rows that do not match
    ``alert_type`` are shuffled as id and timestamp only, since they can still supersede an older
    version.
    """
    payload = struct(*columns)
    if alert_type is not None:
        payload = when(col("type") == alert_type, payload)
    return (
        alerts.select("id", "last_update_time", payload.alias("_row"))
        .groupBy("id")
        .agg(expr("max_by(_row, last_update_time) AS _row"))
        .filter("_row IS NOT NULL")
        .selectExpr("id", "_row.*")
    )


def mark_one_row_per_alert(rows: DataFrame, *keys: str) -> DataFrame:
    """Add a ``counted`` flag to exploded current alerts, true for one row per alert and ``keys``.

    The input is already partitioned by id, so counting distinct alerts needs no shuffle of ids.
    """
    key_cols = ", ".join(["id", *keys])
    return rows.selectExpr(
        "*", f"row_number() OVER (PARTITION BY {key_cols} ORDER BY id) = 1 counted"
    )


def filter_recent_versions(alerts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep ``alerts`` updated at or after the earliest ``last_update_time`` in ``candidates``.

    Older rows cannot supersede a candidate, so queries on recent data avoid shuffling all history.
    """
    min_update_time = candidates.agg(F.min("last_update_time")).scalar()
    return alerts.filter(col("last_update_time") >= min_update_time)


def filter_current_versions(candidates: DataFrame, alerts: DataFrame) -> DataFrame:
    """Deduplicate ``candidates`` and drop those superseded by a newer version in ``alerts``.

    This lets a selective search filter first, reading only id and timestamp for all other alerts.
    """
    recent_versions = filter_recent_versions(
        alerts.select("id", "last_update_time"), candidates
    )
    versions = candidates.withColumn("_candidate", lit(True)).unionByName(
        recent_versions, allowMissingColumns=True
    )
    latest_versions = latest_per_key(
        versions, ["id"], ["last_update_time", "_candidate"]
    )
    return latest_versions.filter("_candidate").drop("_candidate")


def versions_as_of(
    alerts: DataFrame,
    start: datetime,
    interval: timedelta,
    n_snapshots: int,
    *columns: Column | str,
) -> DataFrame:
    """Return ``id`` and ``columns`` of each alert's latest version as of each snapshot time.

    There are ``n_snapshots`` snapshots, ``interval`` apart, beginning at ``start``. Each version
    that is current in any snapshot appears once. ``from_time`` and ``until_time`` are the
    zero-based indices of the first and last snapshot in which it is current.
    """
    step_us = interval // timedelta(microseconds=1)
    next_from_time = (
        f"lead(from_time, 1, {n_snapshots}) OVER (PARTITION BY id ORDER BY from_time)"
    )
    offset_us = unix_micros("last_update_time") - unix_micros(lit(as_utc(start)))
    return (
        alerts.select("id", offset_us.alias("age"), struct(*columns).alias("_row"))
        .groupBy(
            "id", expr(f"(greatest(age, 0) + {step_us - 1}) div {step_us} AS from_time")
        )
        .agg(expr("max_by(_row, age) AS _row"))
        .filter(f"from_time < {n_snapshots}")
        .selectExpr("id", "_row.*", "from_time", f"{next_from_time} - 1 AS until_time")
    )
