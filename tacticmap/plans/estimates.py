"""Approximate queries over the full history. Tests check error bounds against exact results."""

from pyspark.sql import DataFrame, SparkSession

from tacticmap.operators import sketches
from tacticmap.plans.inputs import alerts_and_catalog, read_facts
from tacticmap.sources.stored import read_table
from tacticmap.workspace import scratch_folder


def approx_technique_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct alerts, devices and files per technique."""
    return sketches.approx_technique_reach(*alerts_and_catalog(spark, data_dir))


def approx_lookback_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily device sketches per tactic, then estimate rolling seven-day distinct devices."""
    daily = sketches.daily_device_sketches(read_facts(spark, data_dir))
    path = scratch_folder(spark, "device-sketches")
    daily.write.parquet(path)
    return sketches.estimate_lookback_devices(
        spark.read.schema(daily.schema).parquet(path)
    )


def approx_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency from first event to alert, per organisation and type."""
    return sketches.approx_detection_delay(read_table(spark, data_dir, "alerts"))


def frequent_indicator_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find file hashes that each account for at least 1% of indicators, as tuning candidates."""
    return sketches.frequent_indicator_hashes(read_table(spark, data_dir, "alerts"))
