"""Read and write alert exports: JSON objects whose ``results`` array holds one search's alerts."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    expr,
    isnull,
    monotonically_increasing_id,
    octet_length,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tacticmap.filesystem import FileSystem, parent_path
from tacticmap.functions.json_values import (
    allow_duplicate_keys,
    parse_with_schema,
    cast_variant,
    extract_unknown_fields,
    parse_failure_reason,
)
from tacticmap.functions.times import TIMESTAMP_OPTIONS
from tacticmap.operators.joins import MAX_BROADCAST_HASHES, broadcast_if_small
from tacticmap.operators.ordering import with_preceding
from tacticmap.operators.search import PAGE_SIZE, newest_first
from tacticmap.schemas import ALERT, ALERT_TYPES, quoted
from tacticmap.sources.documents import read_documents, read_empty_documents
from tacticmap.sources.open_fields import EXTRAS
from tacticmap.workspace import discard, materialize

PAGE_BYTES = 32 << 20

_PARALLEL_RENAMES = 16
_STAGING_DIR = "_pending"
_EXPORT_PARTITION_PREFIX = "export_name="

# The file or its directory is named <project>_<lowercase alert type>_alert.
_NAME_PATTERN = f"^.*[/=]([^/=]*)_({'|'.join(ALERT_TYPES).lower()})_alert"
_FILE_COLUMNS = (
    "xxhash64(file) AS export_id",
    f"nullif(regexp_extract(file, '{_NAME_PATTERN}', 1), '') AS project",
    f"nullif(upper(regexp_extract(file, '{_NAME_PATTERN}', 2)), '') AS alert_type",
    "modified_at AS exported_at",
)


def read_export_files(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Read one row per export from JSON files or a Parquet archive such as ``alert_exports``."""
    return read_documents(spark, path, "alert_exports", _FILE_COLUMNS, streaming)


def read_empty_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Return rows for the zero-byte files that ``read_export_files`` skips when streaming."""
    return read_empty_documents(spark, path, _FILE_COLUMNS)


def open_exports(export_files: DataFrame) -> DataFrame:
    """Parse each export's ``results`` and ``num_found`` as variants; set ``problem`` on failure."""
    envelope = parse_with_schema(
        "body", "struct<results: array<variant>, num_found: variant>"
    )
    return (
        allow_duplicate_keys(export_files)
        .withColumn("envelope", envelope)
        .selectExpr("* EXCEPT (envelope)", "envelope.*")
        .withColumn(
            "problem",
            when(isnull("results"), parse_failure_reason("body", "no_results")),
        )
    )


def unpack_exports(
    export_files: DataFrame,
    schema: StructType = ALERT,
    required: Sequence[str] = (),
    keep_extras: bool = False,
) -> DataFrame:
    """Explode exports into one row per alert and one per unreadable file, in a single pass.

    Materialize the result, then split it with ``accepted_alerts`` and ``rejected_exports``. An
    alert is rejected if any ``required`` field is null. ``keep_extras`` preserves fields that are
    not in ``schema``.
    """
    elements = (
        open_exports(export_files)
        .selectExpr(
            "* EXCEPT (body, num_found)", "if(problem IS NULL, NULL, body) AS raw"
        )
        .selectExpr(
            "* EXCEPT (results)", "posexplode_outer(results) AS (position, element)"
        )
        .filter("position IS NOT NULL OR problem IS NOT NULL")
        .withColumn("alert", cast_variant("element", schema))
    )
    if keep_extras:
        extras = extract_unknown_fields("element", schema)
        elements = elements.withColumn(EXTRAS, extras)
    null_checks = [
        f"if(alert.{name} IS NULL, 'missing_{name}', NULL)" for name in required
    ]
    return (
        elements.withColumn(
            "problem", expr(f"coalesce({', '.join(['problem', *null_checks])})")
        )
        .withColumn(
            "raw", expr("if(problem IS NULL, NULL, coalesce(to_json(element), raw))")
        )
        .drop("element")
    )


def accepted_alerts(unpacked: DataFrame) -> DataFrame:
    """Return valid alerts from ``unpack_exports`` with ``export_id`` and in-file ``position``."""
    extra_columns = [EXTRAS] if EXTRAS in unpacked.columns else []
    return unpacked.filter("position IS NOT NULL AND problem IS NULL").selectExpr(
        "export_id", "position", "alert.*", *extra_columns
    )


def rejected_exports(unpacked: DataFrame) -> DataFrame:
    """Return the files and alerts rejected by ``unpack_exports``, with the reason and raw text."""
    return unpacked.filter("problem IS NOT NULL").drop("alert", EXTRAS)


def read_alert_export(
    spark: SparkSession, path: str, schema: StructType = ALERT
) -> DataFrame:
    """Read alerts from all readable exports at ``path``. Fields of the wrong type become null."""
    return accepted_alerts(unpack_exports(read_export_files(spark, path), schema))


def write_alert_export(
    alerts: DataFrame,
    searches: DataFrame,
    export_dir: str,
    page_size: int = PAGE_SIZE,
    page_bytes: int = PAGE_BYTES,
) -> None:
    """Write alerts, newest first, to ``export_dir/export_name=<name>``, one file per page.

    Both inputs need an ``export_name`` column; a search with no alerts gets one empty page. Each
    page is limited to ``page_size`` alerts or roughly ``page_bytes``, and stores its offset within
    the search as ``start``. Existing files for these searches are moved to
    ``export_dir/_superseded``; other searches are unaffected.
    """
    options = {"ignoreNullFields": "false", **TIMESTAMP_OPTIONS}
    alert = struct(*(quoted(name) for name in alerts.columns if name != "export_name"))
    sized_alerts = materialize(
        alerts.select(
            "export_name", "id", "first_event_time", alert.alias("alert")
        ).select(
            "*",
            octet_length(to_json("alert", options)).alias("n_bytes"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    page_offsets = _assign_overflow_pages(
        sized_alerts.drop("alert"), page_size, page_bytes
    )
    sort_key = "struct(first_event_time IS NULL, -unix_micros(first_event_time), id, serial) AS place"
    comparator = "(a, b) -> int(a.place > b.place) - int(a.place < b.place)"
    envelopes = (
        sized_alerts.join(
            broadcast_if_small(page_offsets, MAX_BROADCAST_HASHES), "serial", "left"
        )
        .unionByName(searches.select("export_name"), allowMissingColumns=True)
        .groupBy("export_name", expr("coalesce(start, 0) AS start"))
        .agg(
            expr(
                f"collect_list(if(alert IS NULL, NULL, struct({sort_key}, alert))) AS page"
            )
        )
        .selectExpr(
            "export_name", "start", f"array_sort(page, {comparator}).alert AS results"
        )
    )
    fs = FileSystem(alerts.sparkSession, export_dir)
    with fs.draft(parent_path(export_dir)) as temp_dir:
        writer = envelopes.write.options(maxRecordsPerFile=1, **options)
        writer.partitionBy("export_name").json(temp_dir)
        _commit_pending_searches(fs, export_dir)
        # A single rename commits all of the run's searches atomically.
        fs.publish(
            temp_dir,
            f"{export_dir}/{_STAGING_DIR}" if fs.exists(export_dir) else export_dir,
        )
    discard(sized_alerts)
    _commit_pending_searches(fs, export_dir)


def _assign_overflow_pages(
    alert_sizes: DataFrame, page_size: int, page_bytes: int
) -> DataFrame:
    """Return the page offset (``start``) for each ``serial`` beyond its search's first page."""
    running_totals = {"n_before": ("sum", "1L"), "bytes_before": ("sum", "n_bytes")}
    page_key = f"export_name, n_before div {page_size}, bytes_before div {page_bytes}"
    return (
        with_preceding(
            alert_sizes, ["export_name"], [*newest_first(), "serial"], running_totals
        )
        .filter(f"n_before >= {page_size} OR bytes_before >= {page_bytes}")
        .selectExpr("serial", f"min(n_before) OVER (PARTITION BY {page_key}) AS start")
    )


def _commit_pending_searches(fs: FileSystem, export_dir: str) -> None:
    """Move searches staged by this run or an interrupted one to their final location."""
    staging_dir = f"{export_dir}/{_STAGING_DIR}"
    archive_dir = f"{export_dir}/_superseded/{uuid4().hex}"

    def replace_partition(name: str) -> None:
        if fs.exists(f"{export_dir}/{name}"):
            fs.publish(f"{export_dir}/{name}", f"{archive_dir}/{name}")
        fs.publish(f"{staging_dir}/{name}", f"{export_dir}/{name}")

    if fs.exists(staging_dir):
        with ThreadPoolExecutor(_PARALLEL_RENAMES) as pool:
            list(
                pool.map(
                    replace_partition,
                    (
                        name
                        for name, _ in fs.entries(staging_dir, _EXPORT_PARTITION_PREFIX)
                    ),
                )
            )
        fs.publish(staging_dir, f"{archive_dir}/_settled")


def read_saved_searches(
    spark: SparkSession, export_dir: str, schema: StructType = ALERT
) -> DataFrame:
    """Read ``write_alert_export`` output as alerts with ``export_name`` and a 1-based ``position``.

    Searches left behind by an interrupted commit are read from the staging directory.
    """
    envelope_schema = (
        StructType().add("start", "long").add("results", ArrayType(schema))
    )
    reader = spark.read.schema(envelope_schema.add("export_name", "string"))
    reader = reader.options(mode="FAILFAST", **TIMESTAMP_OPTIONS)
    pages = reader.json(export_dir)
    if FileSystem(spark, export_dir).exists(f"{export_dir}/{_STAGING_DIR}"):
        staged_pages = reader.json(f"{export_dir}/{_STAGING_DIR}")
        pages = staged_pages.unionByName(
            pages.join(staged_pages, "export_name", "left_anti")
        )
    return pages.selectExpr("*", "posexplode(results) AS (index, alert)").selectExpr(
        "export_name", "start + index + 1 AS position", "alert.*"
    )
