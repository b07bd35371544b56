"""Shared inputs and settings for the named queries."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tacticmap.operators.enrich import build_facts
from tacticmap.operators.search import filter_alert_type
from tacticmap.schemas import WATCHLIST
from tacticmap.sources.stored import read_catalog, read_table

# The named queries use a fixed reporting week; the operators and jobs accept any week.
PROJECT = "review"
AS_OF = datetime(2024, 2, 26, tzinfo=UTC)
WEEK_START = date(2024, 2, 19)


def alerts_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the stored alert feed and technique catalog."""
    return read_table(spark, data_dir, "alerts"), read_catalog(spark, data_dir)


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build facts from all analytics alerts, including duplicates and superseded versions."""
    return build_facts(*alerts_and_catalog(spark, data_dir))


def watchlist_alerts(
    spark: SparkSession, data_dir: str, open_schema: bool = False
) -> DataFrame:
    """Read all stored watchlist alerts, including duplicates and superseded versions."""
    alerts = read_table(spark, data_dir, "alerts", open_schema=open_schema)
    return filter_alert_type(alerts, [WATCHLIST])
