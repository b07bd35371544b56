"""Spark session setup for the CLI and the tests."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Settings that are fixed when the application starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless overridden by the cluster or the caller.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One sketch or set per technique fits in memory; by default, Spark falls back to sort-based
    # aggregation at 128 keys.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
}

# Keep the last value of a duplicate JSON key instead of rejecting the object.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Number of active ``temporary_settings`` contexts using each (session, config key) pair.
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_lock = Lock()


def build_session(
    app_name: str = "tacticmap",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session tuned for these jobs. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    set_defaults(spark, SQL_DEFAULTS)
    return spark


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults to the session's unset config keys and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def temporary_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults to unset keys. Contexts may overlap, including across threads."""
    with _conf_lock:
        applied = set_defaults(spark, defaults)
        refs = [
            (spark, key)
            for key in defaults
            if key in applied or _conf_ref_counts[spark, key]
        ]
        _conf_ref_counts.update(refs)
    try:
        yield
    finally:
        with _conf_lock:
            _conf_ref_counts.subtract(refs)
            for _, key in refs:
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)
