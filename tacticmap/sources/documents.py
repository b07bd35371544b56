"""Read JSON documents as rows, from raw files or from a Parquet archive of saved files.

A multi-line JSON file is not splittable, so parallelism depends on the number of documents. Each
reader accepts either format and returns the columns of the archive.
"""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    expr,
    lit,
    map_entries,
    size,
    struct,
    transform,
    when,
)

from tacticmap.functions.json_values import (
    allow_duplicate_keys,
    json_elements,
    json_members,
    parse_document,
)
from tacticmap.schemas import TABLES
from tacticmap.sources.stored import (
    DEFAULT_BATCH_BYTES,
    repartition_small_file,
    stream_parquet,
    streamable_path,
)
from tacticmap.workspace import materialize

_LEVELS_PER_PASS = 3
_FILE_OPTIONS = {"wholetext": "true", "recursiveFileLookup": "true"}
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_documents(
    spark: SparkSession,
    path: str,
    table_name: str,
    file_columns: Sequence[str],
    streaming: bool = False,
) -> DataFrame:
    """Read one row per document, with the columns of ``table_name`` and the source ``file``.

    A path ending in ``.parquet`` is read as an archive with that table's schema. Any other path is
    a JSON file, directory or glob; ``file_columns`` then derive the remaining columns from ``file``
    and ``modified_at``. A zero-byte file has an empty ``body`` and a null timestamp. When
    streaming, it triggers a micro-batch but produces no row; use ``read_empty_documents`` to find
    it.
    """
    if is_archive(path):
        columns = ("*", "_metadata.file_path AS file")
        if streaming:
            return stream_parquet(spark, path, TABLES[table_name]).selectExpr(*columns)
        archive = spark.read.schema(TABLES[table_name]).parquet(path)
        return repartition_small_file(archive.selectExpr(*columns), path)
    if streaming:
        reader = spark.readStream.option("maxBytesPerTrigger", DEFAULT_BATCH_BYTES)
        path = streamable_path(spark, path)
    else:
        reader = spark.read
    files = reader.format("text").options(**_FILE_OPTIONS).load(path)
    file_contents = files.selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_modification_time AS modified_at",
        "value",
    )
    if not streaming:
        file_contents = file_contents.union(_list_empty_files(spark, path))
    return _to_documents(file_contents, file_columns)


def read_empty_documents(
    spark: SparkSession, path: str, file_columns: Sequence[str]
) -> DataFrame:
    """List zero-byte files at ``path`` with the ``read_documents`` schema. No file is opened."""
    return _to_documents(_list_empty_files(spark, path), file_columns)


def is_archive(path: str) -> bool:
    """Return whether ``path`` is a Parquet archive rather than raw document files."""
    return path.rstrip("/").endswith(".parquet")


def _to_documents(file_contents: DataFrame, file_columns: Sequence[str]) -> DataFrame:
    return file_contents.selectExpr(
        "url_decode(replace(uri, '+', '%2B')) AS file",
        "modified_at",
        f"if(startswith(value, '{_BYTE_ORDER_MARK}'), substring(value, 2), value) AS body",
    ).selectExpr(*file_columns, "body", "file")


def _list_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the zero-byte files, which Spark lists but never scans. Only file names are read."""
    files = spark.read.format("binaryFile").options(**_FILE_OPTIONS).load(path)
    file_uris = spark.createDataFrame(
        pa.table({"uri": pa.array(files.inputFiles(), pa.string())})
    )
    return (
        file_uris.selectExpr("regexp_replace(uri, '^([^:/]+):///', '$1:/') AS uri")
        .subtract(files.select("_metadata.file_path"))
        .selectExpr("uri", "timestamp(NULL) AS modified_at", "'' AS value")
    )


def read_json_leaves(spark: SparkSession, path: str, depth: int) -> DataFrame:
    """Flatten a JSON file to ``path`` and ``value`` rows, one per scalar or empty array or object.

    Paths are dot-separated keys and array indexes. Values nested beyond ``depth`` levels remain
    JSON strings.
    """
    nodes = allow_duplicate_keys(spark.read.text(path, wholetext=True)).select(
        expr("string(NULL) AS path"), parse_document("value").alias("node")
    )
    return _flatten_json_nodes(nodes, depth).selectExpr("path", "string(node) AS value")


def explode_json_scalars(df: DataFrame) -> DataFrame:
    """Explode the string column ``value`` to one row per scalar, dropping nulls and empty strings.

    A JSON array or object yields its nested scalars at any depth, each with its ``path``. Any other
    string is treated as a single scalar with an empty path.
    """
    root = when(expr("left(value, 1) IN ('[', '{')"), parse_document("value"))
    nodes = allow_duplicate_keys(df).withColumns(
        {"path": expr("string(NULL)"), "node": root}
    )
    is_container = coalesce(size(json_members("node")), lit(-1)) >= 0
    is_container |= json_elements("node").isNotNull()
    scalar_dfs = []
    while not scalar_dfs or not nodes.isEmpty():
        flattened = materialize(
            _flatten_json_nodes(nodes, _LEVELS_PER_PASS)
            .withColumn(
                "value", expr("if(node IS NULL AND path IS NULL, value, string(node))")
            )
            .withColumn("node", when(is_container, col("node")))
        )
        scalar_dfs.append(flattened.filter("node IS NULL AND value != ''").drop("node"))
        nodes = flattened.filter("node IS NOT NULL AND value NOT IN ('[]', '{}')")
    return reduce(DataFrame.union, scalar_dfs).fillna({"path": ""})


def _flatten_json_nodes(nodes: DataFrame, depth: int) -> DataFrame:
    """Explode each array or object ``node`` up to ``depth`` levels, extending its ``path``."""
    children = coalesce(
        map_entries(json_members("node")),
        transform(
            json_elements("node"),
            lambda value, index: struct(
                index.cast("string").alias("key"), value.alias("value")
            ),
        ),
    )
    for _ in range(depth):
        nodes = nodes.withColumn("child", explode_outer(children)).selectExpr(
            "* EXCEPT (path, node, child)",
            "if(child IS NULL, path, concat_ws('.', path, child.key)) AS path",
            "if(child IS NULL, node, child.value) AS node",
        )
    return nodes
