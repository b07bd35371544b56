"""Search stored alerts by type, severity and creation time."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc_nulls_last, expr

from tacticmap.functions.times import as_utc
from tacticmap.operators.ordering import top_k_rows, with_position
from tacticmap.operators.versions import filter_current_versions
from tacticmap.schemas import ALERT_TYPES, ANALYTICS, MIN_SEVERITY, quoted

ALL_TYPES = "ALL"
LOOKBACK_DAYS = 7
PAGE_SIZE = 9_999


def newest_first() -> list[Column]:
    """Return the search result sort order. Ties are broken by id to keep pagination stable."""
    return [desc_nulls_last("first_event_time"), asc("id")]


def resolve_alert_types(alert_type: str) -> tuple[str, ...]:
    """Expand ``alert_type`` to the types it covers, raising ``ValueError`` if it is unknown."""
    if alert_type == ALL_TYPES:
        return ALERT_TYPES
    if alert_type not in ALERT_TYPES:
        choices = ", ".join((*ALERT_TYPES, ALL_TYPES))
        raise ValueError(f"unknown alert type {alert_type!r}; choose one of {choices}")
    return (alert_type,)


def filter_alert_type(
    alerts: DataFrame, types: Sequence[str] = (ANALYTICS,)
) -> DataFrame:
    """Return the alerts whose type exactly matches one of ``types``."""
    return alerts.filter(col("type").isin(*types))


def filter_min_severity(rows: DataFrame, min_severity: int = MIN_SEVERITY) -> DataFrame:
    """Return the rows with a severity of at least ``min_severity``."""
    return rows.filter(col("severity") >= min_severity)


def filter_lookback(
    alerts: DataFrame, as_of: datetime, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the alerts created in the ``days`` * 24 hours up to ``as_of``, bounds inclusive."""
    if days < 1:
        raise ValueError(f"the lookback must be at least one day, not {days}")
    end = as_utc(as_of)
    return alerts.filter(col("create_time").between(end - timedelta(days=days), end))


def filter_created(alerts: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return the alerts created in the half-open UTC date range ``[start_date, end_date)``."""
    start, end = (datetime.combine(day, time(), UTC) for day in (start_date, end_date))
    return alerts.filter((col("create_time") >= start) & (col("create_time") < end))


def group_alerts(alerts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group alerts by ``keys`` and return the latest of each group, with its ``group_size``."""
    non_key_columns = ", ".join(
        quoted(name) for name in alerts.columns if name not in keys
    )
    return (
        alerts.groupBy(*keys)
        .agg(
            expr("count(*) AS group_size"),
            expr(
                f"max_by(struct({non_key_columns}), struct(first_event_time, id)) AS newest"
            ),
        )
        .selectExpr(*keys, "group_size", "newest.*")
    )


def paginate_alerts(
    alerts: DataFrame, rows: int | None = None, offset: int = 0
) -> DataFrame:
    """Return one page of alerts, newest first, each with its global ``position``.

    Skips ``offset`` alerts and returns up to ``rows``, or all remaining alerts if ``rows`` is None.
    """
    if offset < 0 or (rows is not None and rows < 0):
        raise ValueError("a page cannot have a negative start or size")
    if rows is None:
        ranked = with_position(alerts, [], newest_first())
    else:
        ranked = top_k_rows(alerts, newest_first(), offset + rows)
    return ranked.filter(f"position > {offset}").selectExpr(
        "position", "* EXCEPT (position)"
    )


def search_alerts(
    alerts: DataFrame,
    as_of: datetime,
    types: Sequence[str] = (ANALYTICS,),
    days: int = LOOKBACK_DAYS,
    min_severity: int = MIN_SEVERITY,
    org_keys: Sequence[str] | None = None,
    group_by: Sequence[str] = (),
    rows: int | None = None,
    offset: int = 0,
) -> DataFrame:
    """Return the current alert versions that match the criteria, with all input columns.

    ``group_by`` keeps the latest alert per group (see ``group_alerts``). Results are neither
    limited nor sorted unless ``rows`` or ``offset`` enables pagination.
    """
    matching = filter_alert_type(alerts, types)
    matching = filter_lookback(filter_min_severity(matching, min_severity), as_of, days)
    if org_keys is not None:
        matching = matching.filter(col("org_key").isin(list(org_keys)))
    results = filter_current_versions(matching, alerts)
    if group_by:
        results = group_alerts(results, group_by)
    return (
        results
        if rows is None and not offset
        else paginate_alerts(results, rows, offset)
    )
