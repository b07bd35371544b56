"""Batch and streaming readers for the stored Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from tacticmap.filesystem import FileSystem
from tacticmap.schemas import TABLES

# Cap the micro-batch size so that a large backlog is processed incrementally.
DEFAULT_BATCH_BYTES = 64 << 30

MAX_BROADCAST_CATALOG_BYTES = 4 << 20

_SMALL_FILE_BYTES = 128 << 20
_BYTES_PER_TASK = 128 << 10


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``; it may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, open_schema: bool = False
) -> DataFrame:
    """Read a stored table with its declared schema, avoiding a schema inference job.

    With ``open_schema``, the schema is inferred from the files: extra columns are included and
    missing ones are omitted.
    """
    reader = spark.read if open_schema else spark.read.schema(TABLES[name])
    return reader.parquet(table_path(data_dir, name))


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the technique catalog for joining to alerts, with a broadcast hint if small on disk.

    The join is skewed because a few techniques account for most tokens, so broadcasting should not
    depend on the session's auto-broadcast threshold. A catalog above the size limit gets no hint.
    """
    catalog = read_table(spark, data_dir, "techniques")
    path = table_path(data_dir, "techniques")
    is_small = FileSystem(spark, path).size(path) <= MAX_BROADCAST_CATALOG_BYTES
    return broadcast(catalog) if is_small else catalog


def repartition_small_file(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` across cores if its source ``path`` is a single file too small to split.

    This is worthwhile before expensive per-row work. Larger inputs are returned unchanged.
    """
    spark = df.sparkSession
    fs = FileSystem(spark, path)
    if not fs.is_file(path) or (n_bytes := fs.size(path)) > _SMALL_FILE_BYTES:
        return df
    n_partitions = min(
        spark.sparkContext.defaultParallelism, n_bytes // _BYTES_PER_TASK
    )
    return df.repartition(n_partitions) if n_partitions > 1 else df


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read existing and newly arriving Parquet files at ``path`` as a stream."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(streamable_path(spark, path))


def streamable_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, as file streams only accept directories and globs."""
    if not FileSystem(spark, path).is_file(path):
        return path
    parent_dir, separator, file_name = path.rpartition("/")
    return f"{parent_dir}{separator}{{{file_name}}}"
