"""Store intermediate results in the cluster's shared folder so they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tacticmap.filesystem import FileSystem, parent_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_intermediate_tables: ContextVar[list[DataFrame]] = ContextVar("interim_tables")


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tacticmap-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/tacticmap-{label}-{uuid4().hex}"


def working_path(spark: SparkSession) -> str:
    """Return a new temporary path in the shared folder, cleaned up when the application exits."""
    root = shared_folder(spark)
    return FileSystem(spark, root).working_path(root)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, preserving partitioning and order."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table, kept until application exit, and read it back.

    Unlike a checkpoint, the table supports column pruning and gives Spark accurate size statistics
    for broadcast decisions. ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = working_path(spark)
    rows.write.options(**options).parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _folders[table] = parent_path(path)
    _intermediate_tables.get([]).append(table)
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files backing tables from ``materialize``. The tables must not be read again."""
    for table in tables:
        if folder := _folders.pop(table, None):
            FileSystem(table.sparkSession, folder).remove_if_own(folder)


def materialize_result(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_fn``, then delete the intermediate tables it created."""
    intermediates: list[DataFrame] = []
    token = _intermediate_tables.set(intermediates)
    try:
        rows = build_fn()
    finally:
        _intermediate_tables.reset(token)
    table = materialize(rows)
    discard(*intermediates)
    return table
