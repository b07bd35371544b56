"""Queries that fit models to the stored tables. Tests evaluate the models on held-out rows."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tacticmap.models import (
    anomalies,
    device_clusters,
    dismissal,
    forecast,
    technique_suggestions,
)
from tacticmap.operators.trends import daily_tactic_counts
from tacticmap.plans.inputs import WEEK_START, alerts_and_catalog
from tacticmap.sources.stored import read_table
from tacticmap.workspace import scratch_folder

# Models are trained on data available before these cutoffs.
ALERT_CUTOFF = datetime(2024, 2, 15, tzinfo=UTC)
REPORT_CUTOFF = datetime(2024, 2, 1, tzinfo=UTC)


def predict_untagged_techniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a technique for each untagged or held-out analytics alert."""
    return technique_suggestions.predict_untagged_techniques(
        *alerts_and_catalog(spark, data_dir),
        ALERT_CUTOFF,
        scratch_folder(spark, "model")
    )


def suggest_report_techniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a technique tag for each untagged or held-out report."""
    return technique_suggestions.suggest_report_techniques(
        read_table(spark, data_dir, "reports"),
        REPORT_CUTOFF,
        scratch_folder(spark, "model"),
    )


def predict_alert_dismissal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the dismissal probability of each unlabelled or held-out analytics alert."""
    return dismissal.predict_alert_dismissal(
        read_table(spark, data_dir, "alerts"),
        ALERT_CUTOFF,
        scratch_folder(spark, "model"),
    )


def cluster_devices_by_tactic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign devices to six clusters by tactic distribution and write each cluster's centroid."""
    clustering = device_clusters.cluster_devices_by_tactic(
        *alerts_and_catalog(spark, data_dir)
    )
    clustering.profiles.write.parquet(scratch_folder(spark, "cluster-profiles"))
    return clustering.devices


def forecast_tactic_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest week's daily alert counts per tactic from prior weeks, with actuals."""
    daily_counts = daily_tactic_counts(*alerts_and_catalog(spark, data_dir))
    return forecast.forecast_tactic_volume(daily_counts, WEEK_START)


def unusual_device_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily anomaly scores for each device, relative to its own history and its peers."""
    return anomalies.unusual_device_days(*alerts_and_catalog(spark, data_dir))
