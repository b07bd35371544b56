"""Read and write ATT&CK Navigator layer JSON files.

A layer without evidence has at most one entry per technique and tactic, so its document is built as
a single value. With evidence, one string in the document can list a large fraction of all alerts.
Such a document is never held in memory: it is split on commas into rows, which Spark sorts and
writes in parallel with a comma as the line separator. The part files are then concatenated.
"""

import json
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import reduce
from textwrap import indent
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    element_at,
    explode,
    expr,
    format_string,
    from_json,
    lit,
    regexp_replace,
    replace,
    when,
)

from tacticmap.filesystem import FileSystem, parent_path
from tacticmap.functions.labels import artifact_name, run_stamp
from tacticmap.operators.joins import salted_join
from tacticmap.operators.layers import (
    ANALYTICS_LAYERS,
    ENTRY_KEYS,
    LayerKind,
    layer_entries,
)
from tacticmap.sources.documents import read_json_leaves
from tacticmap.sources.splicing import concat_files
from tacticmap.workspace import discard, materialize

# Display settings shared by all layers.
DOMAIN = "enterprise-attack"
PLATFORMS = ["windows", "linux", "macOS"]
NO_SCORE_COLOR = "#ffffff"
TACTIC_ROW_COLOR = "#1d428a"
LEGEND = [
    {"color": "#ffffff", "label": "No alerts or events"},
    {"color": "#0091da", "label": "TTP identified"},
]

_REPEATS_PER_ROW = 1_000
_DOCUMENT_DEPTH = 5
_PART_NAME = re.compile(r"part-(?P<task>\d+)-.*c(?P<file>\d+)\.txt")
_ENTRY_FIELDS = "name string, techniqueID string, tactic string, score bigint"
_PLACEHOLDER = "<gap>"
_ESCAPED_COMMA = r"\u002c"
_NAME_START = '{\n    "name": '
_ENTRY_INDENT = " " * 8
_FIELD_START = "\n" + " " * 12


class WrittenLayers(NamedTuple):
    """The output path of each layer and the ``layer_entries`` rows for all layers."""

    paths: dict[LayerKind, str]
    entries: DataFrame


def layer_path(
    output_dir: str, kind: LayerKind, project: str, run_time: datetime
) -> str:
    """Return the path ``<output_dir>/<run time>_<project>_<layer>.json``."""
    return f"{output_dir}/{artifact_name(f'{kind.name}.json', project, run_time)}"


class _TextWrapper(NamedTuple):
    """The static prefix and suffix around data-dependent text."""

    before: str
    after: str


def _document_template_parts(kind: LayerKind, empty: bool) -> list[str]:
    """Return the static text that follows a document's name, entries and gradient maximum."""
    # Top-level keys defined by the Navigator layer format.
    settings = {
        "name": _PLACEHOLDER,
        "description": kind.description,
        "domain": DOMAIN,
        "version": kind.version,
        "filters": {"platforms": PLATFORMS},
        "sorting": kind.sorting,
        "techniques": _PLACEHOLDER,
        "gradient": {
            "colors": [NO_SCORE_COLOR, kind.color],
            "minValue": 0,
            "maxValue": _PLACEHOLDER,
        },
        "legendItems": LEGEND if kind.scored and not empty else [],
        "metadata": [],
        "showTacticRowBackground": True,
        "tacticRowBackground": TACTIC_ROW_COLOR,
    }
    non_null_settings = {
        key: value for key, value in settings.items() if value is not None
    }
    return json.dumps(non_null_settings, indent=4).split(f'"{_PLACEHOLDER}"')[1:]


def _document_wrapper(kind: LayerKind, empty: bool = False) -> _TextWrapper:
    """Return the text between a document's name and entries, and after the entries' last comma."""
    header, gradient, footer = _document_template_parts(kind, empty)
    return _TextWrapper(
        f"{header}[", f"]{gradient}1{footer}" if empty else footer.partition(",")[2]
    )


def _entry_wrapper(kind: LayerKind) -> _TextWrapper:
    """Return the text between an entry's score and evidence, and after the evidence."""
    if kind.evidence_title:
        metadata = [{"name": kind.evidence_title, "value": _PLACEHOLDER}]
    else:
        metadata = [] if kind.scored else ""
    # Keys that follow an entry's score in the Navigator layer format.
    fields = {
        "color": "",
        "comment": "",
        "enabled": True,
        "metadata": metadata,
        "showSubtechniques": False,
    }
    template = indent(json.dumps(fields, indent=4), _ENTRY_INDENT).lstrip(" {")
    prefix, _, suffix = template.partition(_PLACEHOLDER)
    return _TextWrapper(prefix, suffix)


def _lookup_by_layer(
    kinds: Sequence[LayerKind], get_text: Callable[[LayerKind], str]
) -> Column:
    map_args = [lit(value) for kind in kinds for value in (kind.name, get_text(kind))]
    return element_at(create_map(*map_args), col("layer"))


def _escape_json(column: str) -> Column:
    """JSON-escape a string column, omitting the surrounding quotes."""
    json_array = f"to_json(array({column}))"
    return expr(
        f"if({column} IS NULL, NULL, substring({json_array}, 3, length({json_array}) - 4))"
    )


def _format_json_field(key: str, column: str) -> Column:
    """Format an entry field, omitting it if null. Only evidence may contain unescaped commas."""
    value = replace(_escape_json(column), lit(","), lit(_ESCAPED_COMMA))
    return coalesce(concat(lit(f'{_FIELD_START}"{key}": "'), value, lit('",')), lit(""))


def _with_entry_text(
    entries: DataFrame, kinds: Sequence[LayerKind], group_keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``opening`` and ``closing`` columns with the JSON before and after an entry's evidence.

    A layer's last entry also closes the array and emits the fields that depend on its maximum.
    """
    opening = concat(
        lit(f"\n{_ENTRY_INDENT}{{"),
        _format_json_field("techniqueID", "technique_id"),
        _format_json_field("tactic", "tactic"),
        format_string(f'{_FIELD_START}"score": %d,', "score"),
        _lookup_by_layer(kinds, lambda kind: _entry_wrapper(kind).before),
    )
    layer_window = f"PARTITION BY {', '.join([*group_keys, 'layer'])} ORDER BY technique_id, tactic"
    is_scaled = col("layer").isin([kind.name for kind in kinds if kind.scale_gradient])
    array_suffix = concat(
        concat_ws(',\n    "maxValue": ', lit("\n    ]"), "max_value"),
        _lookup_by_layer(
            kinds, lambda kind: _document_template_parts(kind, empty=False)[1]
        ),
        format_string("%d\n    }", coalesce(when(is_scaled, col("max_value")), lit(1))),
    )
    closing = concat(
        _lookup_by_layer(kinds, lambda kind: _entry_wrapper(kind).after),
        when(expr(f"lead(true) OVER ({layer_window})"), "").otherwise(array_suffix),
    )
    return entries.withColumns({"opening": opening, "closing": closing})


def layer_document(
    entries: DataFrame,
    names: DataFrame,
    kinds: Sequence[LayerKind],
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Build one JSON ``document`` per row of ``names`` and kind, for layers without evidence.

    ``entries`` is the output of ``layer_entries``. ``names`` holds ``group_keys`` and the document
    ``name``; rows with no matching entries produce empty layers.
    """
    if any(kind.evidence_title for kind in kinds):
        raise ValueError(
            "evidence has no size limit; write such layers with write_layers"
        )
    requested_layers = names.withColumn(
        "layer", explode(lit([kind.name for kind in kinds]))
    )
    serialized_entries = _with_entry_text(entries, kinds, group_keys).selectExpr(
        *group_keys,
        "layer",
        "struct(technique_id, tactic, concat(opening, closing, ',') AS text) AS entry",
    )
    layer_bodies = (
        serialized_entries.unionByName(requested_layers, allowMissingColumns=True)
        .groupBy(*group_keys, "layer")
        .agg(
            expr("max(name) AS name"),
            expr("array_join(sort_array(collect_list(entry)).text, '') AS body"),
        )
    )
    document = concat(
        format_string(f'{_NAME_START}"%s"', _escape_json("name")),
        _lookup_by_layer(kinds, lambda kind: _document_wrapper(kind).before),
        "body",
        when(
            col("body") == "",
            _lookup_by_layer(kinds, lambda kind: _document_wrapper(kind, True).after),
        ).otherwise(
            _lookup_by_layer(kinds, lambda kind: _document_wrapper(kind).after)
        ),
    )
    return layer_bodies.select(*group_keys, "layer", document.alias("document"))


def write_layer(items: DataFrame, kind: LayerKind, name: str, path: str) -> str:
    """Write one layer without evidence to a new file at ``path`` and return the path."""
    spark = items.sparkSession
    names = spark.range(1, numPartitions=1).select(lit(name).alias("name"))
    document = layer_document(layer_entries(items), names, [kind]).select("document")
    fs = FileSystem(spark, path)
    with fs.draft(parent_path(path)) as temp_dir:
        document.write.text(temp_dir, compression="none")
        (part_file,) = (
            entry.name for entry in fs.entries(temp_dir, "part-") if entry.n_bytes
        )
        fs.publish(f"{temp_dir}/{part_file}", path)
    return path


def write_layers(
    items: DataFrame,
    output_dir: str,
    project: str,
    run_time: datetime,
    kinds: Sequence[LayerKind] = ANALYTICS_LAYERS,
) -> WrittenLayers:
    """Write one UTF-8 file per layer kind, with all evidence sorted in ascending order.

    ``items`` is the output of ``layer_items``. Each file is published atomically at its
    ``layer_path``. A layer's title defaults to the project name.
    """
    run_items = items.withColumn("run", lit(run_stamp(run_time)))
    entries = write_layer_runs(
        run_items, output_dir, project, [(run_time, kind) for kind in kinds]
    )
    paths = {kind: layer_path(output_dir, kind, project, run_time) for kind in kinds}
    return WrittenLayers(paths, entries.drop("run"))


def write_layer_runs(
    items: DataFrame,
    output_dir: str,
    project: str,
    documents: Sequence[tuple[datetime, LayerKind]],
) -> DataFrame:
    """Write ``documents`` for multiple run times in one pass and return their entries.

    ``items`` must have a ``run`` column holding the ``run_stamp`` of each row's run time.
    """
    spark = items.sparkSession
    kinds = list(dict.fromkeys(kind for _, kind in documents))
    # A unique ID breaks ties between duplicates, so each entry has exactly one first and last item.
    items = materialize(
        items.selectExpr("*", "monotonically_increasing_id() AS serial")
    )
    boundary_aggs = (
        expr(
            f"{agg}(if(item IS NULL, NULL, struct(item, serial))).serial AS {agg}_serial"
        )
        for agg in ("min", "max")
    )
    entries = materialize(
        _with_entry_text(layer_entries(items, ["run"], *boundary_aggs), kinds, ["run"])
    )

    document_keys = lit(
        [f"{run_stamp(run_time)} {kind.name}" for run_time, kind in documents]
    )
    document_index = array_position(document_keys, concat_ws(" ", "run", "layer"))
    fragments = _build_sorted_fragments(
        items, entries.withColumn("document", document_index), kinds
    )
    fs = FileSystem(spark, output_dir)
    with fs.draft(output_dir) as temp_dir:
        fragments.write.partitionBy("document").text(
            temp_dir, compression="none", lineSep=","
        )
        file_groups = [
            _add_header_and_footer(fs, temp_dir, f"document={index}", kind, project)
            for index, (_, kind) in enumerate(documents, 1)
        ]
        for (run_time, kind), merged_path in zip(
            documents, concat_files(spark, temp_dir, file_groups)
        ):
            fs.publish(merged_path, layer_path(output_dir, kind, project, run_time))
    discard(items)
    return entries.select("run", *ENTRY_KEYS, "score", "n_items", "max_value")


def _build_sorted_fragments(
    items: DataFrame, entries: DataFrame, kinds: Sequence[LayerKind]
) -> DataFrame:
    """Return sorted text fragments, to be joined with commas, for each ``document`` index >= 1."""
    join_key = f"struct(run, {', '.join(ENTRY_KEYS)}) AS entry"
    entry_wrappers = entries.filter("document > 0").select(
        expr(join_key),
        expr(
            "row_number() OVER (PARTITION BY document ORDER BY technique_id, tactic) AS place"
        ),
        _lookup_by_layer(kinds, lambda kind: json.dumps(kind.separator)[2:-1]).alias(
            "after_comma"
        ),
        *("document", "opening", "closing", "min_serial", "max_serial"),
    )
    sort_columns = ["document", "place", "item", "serial", "row"]
    last_row = f"if(item IS NULL, 0, (repeats - 1) div {_REPEATS_PER_ROW})"
    fragments = (
        salted_join(
            entry_wrappers, items.selectExpr("*", join_key), ["entry"], "serial"
        )
        .filter("item IS NOT NULL OR min_serial IS NULL")
        .selectExpr("*", f"explode(sequence(0, {last_row})) AS row")
        .selectExpr(
            *sort_columns,
            "after_comma",
            f"int(least(repeats - row * {_REPEATS_PER_ROW}, {_REPEATS_PER_ROW})) AS n",
            "if(item IS NULL OR serial = min_serial AND row = 0, opening, NULL) AS opening",
            f"if(item IS NULL OR serial = max_serial AND row = {last_row}, closing, '') AS closing",
        )
    )
    escaped_item = coalesce(_escape_json("item"), lit(""))
    return (
        fragments.orderBy(*sort_columns)
        .withColumn("listed", escaped_item)
        .selectExpr(
            "document",
            """concat(
                coalesce(opening, after_comma),
                listed,
                if(item IS NULL, '', repeat(concat(',', after_comma, listed), n - 1)),
                closing) AS text""",
        )
    )


def _add_header_and_footer(
    fs: FileSystem, temp_dir: str, partition: str, kind: LayerKind, project: str
) -> list[str]:
    """Write a partition's header and footer; list its files in order, relative to ``temp_dir``."""
    listing = (
        fs.entries(f"{temp_dir}/{partition}", "part-")
        if fs.exists(f"{temp_dir}/{partition}")
        else []
    )
    part_files = [entry.name for entry in listing]
    part_files.sort(
        key=lambda name: [int(n) for n in _PART_NAME.fullmatch(name).groups()]
    )
    header, footer = _document_wrapper(kind, empty=not part_files)
    title = json.dumps(kind.title or project, ensure_ascii=False).replace(
        ",", _ESCAPED_COMMA
    )
    fs.write_text(f"{temp_dir}/{partition}/head", f"{_NAME_START}{title}{header}")
    fs.write_text(f"{temp_dir}/{partition}/tail", f"{footer}\n")
    return [f"{partition}/{name}" for name in ("head", *part_files, "tail")]


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """Flatten a layer file to ``path`` and ``value`` rows, e.g. ``techniques.0.score`` and ``12``.

    The entire file is parsed at once, so this is intended for layers without evidence; see
    ``read_layer_totals`` for larger files.
    """
    return read_json_leaves(spark, path, _DOCUMENT_DEPTH)


def read_layer_entries(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each entry's ``file_name``, ``title``, keys and ``score`` from ``write_layers`` output.

    Files of any size are split on commas and read in parallel. Evidence is skipped.
    """
    field_pattern = (
        r'^(?:[{]\n {4}"(name)"|(?:\n {4}"techniques": \[)?\n {8}[{]\n +"(techniqueID)"'
    )
    field_pattern += r'|\n {12}"(tactic|score)"): (?s)(.*)'
    file_window = "OVER (PARTITION BY file_name ORDER BY place)"
    fields = (
        spark.read.text(list(paths), lineSep=",")
        .selectExpr(
            "value",
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
            "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
        )
        .filter(col("value").rlike(field_pattern))
        .withColumn("value", regexp_replace("value", field_pattern, '{"$1$2$3": $4}'))
        .withColumn("field", from_json("value", _ENTRY_FIELDS))
        .selectExpr(
            "file_name",
            "field.*",
            f"first(field.name) {file_window} AS title",
            f"count(field.techniqueID) {file_window} AS entry",
        )
    )
    return (
        fields.filter("entry > 0")
        .groupBy("file_name", "title", "entry")
        .agg(
            expr("max(techniqueID) AS technique_id"),
            expr("max(tactic) AS tactic"),
            expr("max(score) AS score"),
        )
        .drop("entry")
    )


def read_layer_totals(spark: SparkSession, paths: Mapping[LayerKind, str]) -> DataFrame:
    """Return each layer's entry count, score sum, evidence length and maximum value.

    Use this to validate ``write_layers`` output. Documents are split on commas and read in
    parallel. A structural JSON comma is always followed by a newline, so any other text after a
    comma is a continuation of an entry's evidence.
    """
    documents = (
        spark.read.text(path, lineSep=",").select(
            lit(kind.name).alias("layer"),
            lit(path.rpartition("/")[2]).alias("file_name"),
            "value",
        )
        for kind, path in paths.items()
    )

    def extract_number(pattern: str) -> str:
        return f"try_cast(regexp_extract(value, '{pattern}: ([0-9]+)', 1) AS bigint)"

    fragments = (
        reduce(DataFrame.unionByName, documents)
        .selectExpr(
            "*", r"startswith(value, '\n') OR startswith(value, '{\n') AS structural"
        )
        .selectExpr(
            "layer",
            "file_name",
            f"""if(structural, {extract_number(r'\n +"score"')}, NULL) AS score""",
            f"""if(structural, {extract_number(r'\n    "maxValue"')}, NULL) AS max_value""",
            r"""substring_index(
                if(structural, split_part(value, ' "value": "', 2), concat(',', value)),
                '"\n', 1) AS evidence""",
        )
    )
    unescaped = r"regexp_replace(evidence, r'\\u....|\\.', '_')"
    return fragments.groupBy("layer", "file_name").agg(
        expr("count(score) AS n_entries"),
        expr("coalesce(sum(score), 0) AS score_sum"),
        expr(f"sum(length({unescaped})) AS evidence_chars"),
        expr("max(max_value) AS max_value"),
    )
