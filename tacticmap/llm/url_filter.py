"""URL allowlists and blocklists, applied as a sort-merge range join using only DataFrame functions.

Reversing a host's labels makes it a prefix of all its subdomains, and keys that share a prefix
form a contiguous range. Rules and URLs can therefore be sorted together and scanned in order.
Neither side is broadcast, so the rules table can be as large as the pages table.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    inline,
    length,
    lit,
    regexp_extract,
    reverse,
    split,
    struct,
)

from tacticmap.llm.cluster import stage
from tacticmap.llm.columns import pack_row, lower_ascii, text_or_empty, unpack_row
from tacticmap.operators.ordering import with_preceding

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """A ``verdict`` for URLs with the prefix ``path`` on ``host`` or any of its subdomains."""

    verdict: str
    host: str
    path: str


def rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Build a DataFrame from a small list of rules."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_array = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(0, 1, numPartitions=1).select(inline(typed_array))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, *, url_column: str = "url"
) -> DataFrame:
    """Assign each page the verdict of the longest matching rule, or ``default`` if none matches.

    ``rules`` has the columns of ``Rule``. The host is the text from a URL's first ``://`` to the
    next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path follows, up to the next
    ``?`` or ``#``. Adds ``host``, ``path``, ``rule`` (the matched rule's host and path, or null)
    and ``verdict``. Ties go to the rule with the longer host; among duplicate rules, block takes
    precedence.

    A URL that is null, empty or missing ``://`` gets an empty host and path, and long URLs are
    never truncated. Duplicate rows get the same result. Rules with a null host or verdict are
    ignored, and a null path is treated as empty. Empty input produces empty output. Other columns
    are preserved unless an output column overwrites them.
    """
    url = text_or_empty(url_column)
    packed_df = pack_row(
        pages,
        host=lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
        path=regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
    )
    deduped_rules_df = stage(
        rules.dropna(subset=["host", "verdict"])
        .groupBy(
            lower_ascii(col("host")).alias("host"), text_or_empty("path").alias("path")
        )
        .agg(F.max("verdict").alias("verdict"))
    )

    urls_df = stage(packed_df.select("host", "path").distinct())
    rule_hosts_df = deduped_rules_df.select(
        _host_key("host").alias("key"), col("host").alias("item")
    )
    host_matches_df = _match_prefixes(
        urls_df.withColumn("key", _host_key("host")), rule_hosts_df.distinct()
    )

    # Path prefixes are scoped to a rule host, so check each URL under every host it matched.
    candidates_df = host_matches_df.select(
        "host", "path", explode("stack").alias("rule_host")
    )
    precedence = struct(
        length(concat("host", "path")).alias("length"),
        length("host").alias("host_length"),
        concat("host", "path").alias("rule"),
        "verdict",
    )
    path_matches_df = _match_prefixes(
        candidates_df.select("host", "path", _path_key("rule_host").alias("key")),
        deduped_rules_df.select(
            _path_key("host").alias("key"), precedence.alias("item")
        ),
    )
    best_matches_df = stage(
        path_matches_df.groupBy("host", "path").agg(
            expr("max(array_max(stack)) AS fit")
        )
    )
    return unpack_row(
        packed_df.join(best_matches_df, ["host", "path"], "left"),
        "host",
        "path",
        rule=col("fit.rule"),
        verdict=coalesce("fit.verdict", lit(default)),
    )


def _host_key(host_column: str) -> Column:
    """``www.example.com`` as ``com.example.www.``; the last dot keeps labels whole."""
    return concat(array_join(reverse(split(host_column, r"\.")), "."), lit("."))


def _path_key(host_column: str) -> Column:
    return concat(_host_key(host_column), lit("?"), "path")


def _match_prefixes(urls_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
    """Add ``stack`` to each URL: an array of every ``item`` whose ``key`` is a prefix of the URL's.

    This is a sweep-line algorithm. A prefix's range starts at its key and ends at its key followed
    by 0xFF, which never occurs in UTF-8. Its ``level`` in the stack is the number of enclosing
    ranges, so the stack at any key is given by the latest push or pop at each level. The sweep is
    partitioned, and each partition starts from the stack left by the preceding ones.
    """
    order = ["key", desc("step")]
    bounds_df = prefixes_df.selectExpr(
        "stack(2, binary(key), 1, item, concat(binary(key), X'FF'), -1, NULL) AS (key, step, item)"
    )
    prefix_events_df = stage(
        with_preceding(bounds_df, [], order, {"n_open": ("sum", "step")}).selectExpr(
            "key", "step", "item", "n_open + least(step, 0) AS level"
        )
    )
    levels = range((prefix_events_df.agg(F.max("level")).first()[0] or 0) + 1)
    level_aggs = {
        f"top_{n}": ("last", f"if(level = {n}, struct(item), NULL)") for n in levels
    }
    url_events_df = urls_df.withColumns(
        {"key": col("key").cast("binary"), "step": lit(0)}
    )
    stack = array_compact(array(*(col(f"{name}.item") for name in level_aggs)))
    events_df = url_events_df.unionByName(prefix_events_df, allowMissingColumns=True)
    # Break ties on host and path to avoid skew, spreading a hot host's pages across partitions.
    return (
        with_preceding(events_df, [], [*order, "host", "path"], level_aggs)
        .filter("step = 0")
        .select(*urls_df.columns, stack.alias("stack"))
    )
