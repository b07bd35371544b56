"""Read and parse technique catalog downloads: JSON arrays with one object per entry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, isnull, when
from pyspark.sql.types import StructType

from tacticmap.functions.json_values import (
    allow_duplicate_keys,
    parse_with_schema,
    cast_variant_elements,
    parse_failure_reason,
)
from tacticmap.schemas import CATALOG_ENTRY
from tacticmap.sources.documents import read_documents

_FILE_COLUMNS = (
    "unix_micros(modified_at) AS release_id",
    "modified_at AS downloaded_at",
)


def read_catalog_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per download from JSON files or a ``catalog_files`` Parquet archive."""
    return read_documents(spark, path, "catalog_files", _FILE_COLUMNS)


def parse_catalogs(files: DataFrame, schema: StructType = CATALOG_ENTRY) -> DataFrame:
    """Parse each download into typed ``entries``, or record the failure reason in ``problem``."""
    return (
        allow_duplicate_keys(files)
        .withColumn("entries", parse_with_schema("body", "array<variant>"))
        .withColumn("entries", cast_variant_elements("entries", schema))
        .withColumn(
            "problem",
            when(isnull("entries"), parse_failure_reason("body", "not_an_array")),
        )
        .drop("body")
    )


def get_unreadable_catalogs(parsed_catalogs: DataFrame) -> DataFrame:
    """Return the downloads that failed to parse, with the failure reason."""
    return parsed_catalogs.filter("problem IS NOT NULL").drop("entries")


def get_latest_release(parsed_catalogs: DataFrame) -> DataFrame:
    """Return the latest successfully parsed catalog (at most one row)."""
    valid_catalogs = parsed_catalogs.filter("problem IS NULL")
    return valid_catalogs.orderBy(desc("release_id"), desc("entries")).limit(1)


def explode_catalog_entries(parsed_catalogs: DataFrame) -> DataFrame:
    """Explode parsed catalogs into one row per entry, with its ``release_id`` and ``position``."""
    entries = parsed_catalogs.selectExpr(
        "release_id", "posexplode(entries) AS (position, entry)"
    )
    return entries.selectExpr("release_id", "position", "entry.*")


def read_technique_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the entries of the latest valid catalog at ``path``."""
    return explode_catalog_entries(
        get_latest_release(parse_catalogs(read_catalog_files(spark, path)))
    )
