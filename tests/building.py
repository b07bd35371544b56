"""Test data factories and helpers for creating and inspecting DataFrames."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tacticmap.schemas import ANALYTICS, TABLES
from tacticmap.sources.stored import table_path

NOON = datetime(2024, 2, 22, 12, tzinfo=UTC)

# Disable automatic broadcast joins and AQE partition coalescing, and use a non-default time zone
# and ANSI mode setting.
STRESS_SETTINGS = {
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.sql.ansi.enabled": "false",
}


def at(minutes: float = 0, days: float = 0) -> datetime:
    """Return a timestamp offset from ``NOON``."""
    return NOON + timedelta(minutes=minutes, days=days)


def day_number(day: date) -> int:
    return (day - date(1970, 1, 1)).days


def indicator(*tokens: str | None, sha256: str | None = "aa") -> dict:
    return {"sha256": sha256, "ttps": list(tokens)}


def alert(alert_id: str, *technique_ids: str, **overrides) -> dict:
    """Build an analytics alert with one token per technique id and optional column overrides."""
    return {
        "id": alert_id,
        "org_key": "ORG",
        "type": ANALYTICS,
        "severity": 5,
        "create_time": NOON,
        "first_event_time": NOON,
        "last_update_time": NOON,
        "device_id": 1,
        "device_name": "host",
        "threat_indicators": [
            indicator(*(f"MITRE_{name}_X" for name in technique_ids))
        ],
        **overrides,
    }


def technique(technique_id: str | None, *tactics: str | None, **overrides) -> dict:
    """Build an active, top-level catalog entry with optional column overrides."""
    return {
        "technique_id": technique_id,
        "technique": f"Name of {technique_id}",
        "tactic": list(tactics),
        "x_mitre_is_subtechnique": False,
        **overrides,
    }


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name]))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema; omitted columns are null."""
    return spark.createDataFrame(arrow_table(name, rows), TABLES[name])


def create_df(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as ``"key string, n int"``."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write Parquet tables to ``folder`` and return its path; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all or selected columns as tuples, sorted with nulls first. Timestamps are in UTC."""
    selected = df.selectExpr(*columns) if columns else df
    rows = zip(*(column.to_pylist() for column in selected.toArrow().columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values(df: DataFrame, column: str) -> list:
    """Collect one column's values, sorted with nulls first."""
    return [value for (value,) in collect_sorted_tuples(df, column)]


def final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the total shuffle records written by an already executed query."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        n_records = metric.get().value() if metric.isDefined() else 0
        return n_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def shuffled_rows_per_write() -> Iterator[list[int]]:
    """Yield a list that records ``count_shuffled_rows`` for each Parquet write in this context."""
    counts = []
    original_parquet = DataFrameWriter.parquet

    def count_and_write(writer, path):
        final_plan(writer._df)
        counts.append(count_shuffled_rows(writer._df))
        original_parquet(writer, path)

    with patch.object(DataFrameWriter, "parquet", count_and_write):
        yield counts
