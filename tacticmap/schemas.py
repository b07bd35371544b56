"""Schemas and shared constants for alerts, catalog entries and reports."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The two values of an alert's `type` that the reports are built from.
ANALYTICS = "CB_ANALYTICS"
WATCHLIST = "WATCHLIST"
ALERT_TYPES = (ANALYTICS, WATCHLIST)

# The values of `workflow.state` that represent an analyst's verdict.
DISMISSED = "DISMISSED"
CONFIRMED = "CONFIRMED"

# Severity ranges from 1 to 10; analysts triage alerts of severity 8 or higher.
MIN_SEVERITY = 1
HIGH_SEVERITY = 8
MAX_SEVERITY = 10


def _build_struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


ALERT = _build_struct(
    id=StringType(),
    legacy_alert_id=StringType(),
    org_key=StringType(),
    type=StringType(),
    severity=IntegerType(),
    create_time=TimestampType(),
    first_event_time=TimestampType(),
    last_update_time=TimestampType(),
    process_name=StringType(),
    reason=StringType(),
    device_id=LongType(),
    device_name=StringType(),
    device_os=StringType(),
    device_username=StringType(),
    sensor_action=StringType(),
    threat_indicators=ArrayType(
        _build_struct(sha256=StringType(), ttps=ArrayType(StringType()))
    ),
    report_id=StringType(),
    report_title=StringType(),
    workflow=_build_struct(state=StringType(), changed_by=StringType()),
)

TECHNIQUE = _build_struct(
    technique_id=StringType(),
    technique=StringType(),
    matrix=StringType(),
    tactic=ArrayType(StringType()),
    x_mitre_is_subtechnique=BooleanType(),
    revoked=BooleanType(),
    revoked_by=StringType(),
    platform=ArrayType(StringType()),
)

# A downloaded catalog entry also includes source metadata.
CATALOG_ENTRY = StructType(
    [
        *TECHNIQUE,
        StructField("source", _build_struct(edition=StringType(), url=StringType())),
    ]
)

_REPORT_FIELDS = _build_struct(
    id=StringType(),
    title=StringType(),
    description=StringType(),
    severity=IntegerType(),
    tags=ArrayType(StringType()),
    owner=_build_struct(team=StringType(), feed=StringType()),
)

# Report schemas for the API response body and the stored table.
REPORT_BODY = StructType([*_REPORT_FIELDS, StructField("link", StringType())])
REPORT = StructType([*_REPORT_FIELDS, StructField("fetched_at", TimestampType())])

TABLES = {
    "alerts": ALERT,
    "techniques": TECHNIQUE,
    "reports": REPORT,
    "alert_exports": _build_struct(
        export_id=LongType(),
        project=StringType(),
        alert_type=StringType(),
        exported_at=TimestampType(),
        body=StringType(),
    ),
    "catalog_files": _build_struct(
        release_id=LongType(),
        downloaded_at=TimestampType(),
        body=StringType(),
    ),
    "report_responses": _build_struct(
        response_id=LongType(),
        requested_id=StringType(),
        fetched_at=TimestampType(),
        http_status=IntegerType(),
        body=StringType(),
    ),
    "search_requests": _build_struct(
        request_id=LongType(),
        project=StringType(),
        org_key=StringType(),
        alert_type=StringType(),
        lookback_days=IntegerType(),
        requested_at=TimestampType(),
    ),
}


def require_columns(
    df: DataFrame, required_columns: Iterable[str], context: str
) -> None:
    """Fail fast with a ``ValueError`` listing any required columns missing from ``df``."""
    actual_columns = df.columns
    missing = [name for name in required_columns if name not in actual_columns]
    if missing:
        raise ValueError(
            f"{context}: missing column(s) {', '.join(missing)}; found {', '.join(actual_columns)}"
        )


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"
