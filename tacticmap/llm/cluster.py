"""Cluster utilities: materialize intermediate results and ship this package to executors."""

import io
from collections.abc import Callable
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tacticmap.filesystem import FileSystem
from tacticmap.session import set_defaults, temporary_settings
from tacticmap.workspace import materialize, materialize_result, working_path

# Once a step is written to shared storage, its shuffle files are not needed, even for recovery.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Text batches use both JVM off-heap and Python memory, so lower Spark's default 64 MB limit.
_WORKER_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage, clean up its shuffle files, and read it back."""
    with temporary_settings(df.sparkSession, STEP_SETTINGS):
        return materialize(df)


def stage_result(
    transform: Callable[..., DataFrame], df: DataFrame, *args
) -> DataFrame:
    """Stage the result of ``transform(df, *args)`` and clean up its intermediate tables."""
    with temporary_settings(df.sparkSession, STEP_SETTINGS):
        return materialize_result(lambda: transform(df, *args))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ship_package(spark: SparkSession) -> None:
    """Ship this library to Python workers once per application, so it need not be installed there.

    Also limits the Arrow batch size, unless the session already configures it.
    """
    set_defaults(spark, _WORKER_SETTINGS)
    package_dir = Path(__file__).resolve().parents[1]
    with _ship_lock:
        # If the package was imported from an archive, the caller has already shipped it.
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        path = f"{working_path(spark)}/{package_dir.name}-{uuid4().hex}.zip"
        FileSystem(spark, path).write_bytes(path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)
