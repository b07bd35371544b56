"""Run a table of search requests in bulk.

Joining each request to all its matching alerts would be O(requests * alerts). Instead, the alerts
of each organisation and type are indexed by creation time, so a lookback window maps to an index
range whose length is the match count. To build result pages, the index is split into blocks of
increasing size, each storing only its top page of alerts. Any range is covered by a logarithmic
number of blocks, so a request costs a small multiple of the page size regardless of match count.

Requests that are close in time need mostly the same blocks, so they are processed in batches. A
batch fetches and sorts its alerts once and slices each page from that list; no page is shuffled.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, explode, expr, lit, row_number, when

from tacticmap.functions.times import DAY
from tacticmap.operators.joins import (
    block_salted_join,
    join_to_aggregate,
    split_by_keys,
    split_duplicate_candidates,
)
from tacticmap.operators.ordering import with_preceding
from tacticmap.operators.search import (
    ALL_TYPES,
    LOOKBACK_DAYS,
    PAGE_SIZE,
    filter_alert_type,
    filter_min_severity,
    newest_first,
)
from tacticmap.operators.versions import filter_current_versions
from tacticmap.schemas import ALERT_TYPES, ANALYTICS
from tacticmap.workspace import materialize

# Lookback bounds in microseconds. The ten-million-day cap covers all alerts and avoids overflow.
_LOOKBACK_END_EXPR = "unix_micros(requested_at)"
_LOOKBACK_START_EXPR = f"{_LOOKBACK_END_EXPR} - least(lookback_days, 10000000) * {DAY}"

# Parquet options for result pages. Adjacent pages contain mostly the same ids, so a dictionary
# large enough for each row group's ids encodes a row in a few bytes instead of a full id.
PAGE_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.dictionary.page.size": str(16 << 20),
    "parquet.page.size": str(4 << 20),
    "parquet.page.row.count.limit": "100000",
    "parquet.enable.dictionary#position": "false",
}

# Blocks needed by more than this many batches are replicated across tasks to limit skew.
_PAGES_PER_TASK = 50

# Batch limits: the number of requests, and the total number of rows in their blocks.
_REQUESTS_PER_BATCH = 100
_ROWS_PER_BATCH = 1_000_000
_ROWS_PER_TASK = 250_000

_LEAF_BLOCKS_PER_PAGE = 16
_BLOCK_GROWTH_FACTOR = 4
_FEED_KEYS = ["org_key", "type"]
_BLOCK_KEYS = [*_FEED_KEYS, "block_size", "block"]
_BATCH_KEYS = ["org_key", "batch"]


class BatchSearchResult(NamedTuple):
    """``summary`` has one row per request; ``pages`` has request_id, position and alert id."""

    summary: DataFrame
    pages: DataFrame


def validate_requests(requests: DataFrame) -> DataFrame:
    """Fill in the default type and lookback, and add a ``rejection`` reason (null if valid)."""
    with_defaults = requests.fillna(
        {"alert_type": ANALYTICS, "lookback_days": LOOKBACK_DAYS}
    )
    rejection_reason = when(
        ~col("alert_type").isin(*ALERT_TYPES, ALL_TYPES), "unknown_alert_type"
    ).when(col("lookback_days") < 1, "lookback_below_one_day")
    return with_defaults.withColumn("rejection", rejection_reason)


def get_searchable_alerts(requests: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return current alerts of searchable type and severity in the valid requests' time range."""
    valid_requests = requests.filter("rejection IS NULL")
    start, end = valid_requests.selectExpr(
        f"min({_LOOKBACK_START_EXPR})", f"max({_LOOKBACK_END_EXPR})"
    ).first()
    time_predicate = (
        f"create_time BETWEEN timestamp_micros({start}) AND timestamp_micros({end})"
    )

    def filter_searchable(df: DataFrame) -> DataFrame:
        in_period = df.filter("false" if start is None else time_predicate)
        return filter_min_severity(filter_alert_type(in_period, ALERT_TYPES))

    duplicate_candidates, unique_alerts = split_duplicate_candidates(alerts, ["id"])
    return materialize(
        filter_current_versions(
            filter_searchable(duplicate_candidates), duplicate_candidates
        )
    ).unionByName(filter_searchable(unique_alerts))


def filter_alerts_on_pages(searchable: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the ``searchable`` alerts that appear in ``pages``.

    With many requests, few alerts are excluded, so anti-joining those avoids shuffling the rest.
    """
    ids = searchable.selectExpr("id", "false AS is_shown").union(
        pages.selectExpr("id", "true")
    )
    flagged_ids = ids.groupBy("id").agg(expr("bool_or(is_shown) AS is_shown"))
    excluded_ids = materialize(flagged_ids.filter("NOT is_shown").select("id"))
    exclusion_candidates, included = split_by_keys(searchable, excluded_ids, ["id"])
    return exclusion_candidates.join(excluded_ids, "id", "left_anti").unionByName(
        included
    )


def run_search_requests(
    requests: DataFrame, alerts: DataFrame, page_size: int = PAGE_SIZE
) -> BatchSearchResult:
    """Search the current alerts for each request returned by ``validate_requests``.

    Identical requests are deduplicated, so their index ranges and blocks are computed once.
    """
    criteria = "struct(org_key, alert_type, lookback_days, unix_micros(requested_at))"
    requests = requests.selectExpr("*", f"unhex(md5(to_json({criteria}))) AS search")
    searches = requests.filter("rejection IS NULL").select(
        "search", "org_key", "alert_type", "lookback_days", "requested_at"
    )
    projected = alerts.select(
        *_FEED_KEYS,
        "id",
        "last_update_time",
        "severity",
        "create_time",
        "first_event_time",
    )
    timeline = _build_indexed_timeline(
        searches.distinct(), get_searchable_alerts(requests, projected)
    )
    ranges = materialize(
        timeline.filter("search IS NOT NULL")
        .groupBy("search", *_FEED_KEYS)
        .agg(expr("min(number) AS low"), expr("max(number) AS high"))
        .filter("high > low")
    )
    indexed_alerts = timeline.filter("search IS NULL").drop("search", "side")
    max_range_length = ranges.agg(expr("max(high - low)")).first()[0] or 0
    block_sizes = _compute_block_sizes(page_size, max_range_length)
    blocks = _build_block_pages(indexed_alerts, block_sizes, page_size)
    batches = _build_batches(
        requests, _find_covering_blocks(ranges, block_sizes), blocks, page_size
    )
    pages = materialize(_extract_request_pages(batches, page_size), **PAGE_FILE_OPTIONS)
    return BatchSearchResult(
        _summarize_requests(requests, ranges, pages),
        pages.select("request_id", "position", "id"),
    )


def _build_indexed_timeline(requests: DataFrame, alerts: DataFrame) -> DataFrame:
    """Union alerts with lookback bounds and add ``number``, the count of preceding alerts."""
    searchable = alerts.selectExpr(
        *_FEED_KEYS,
        "unix_micros(create_time) AS moment",
        "0 AS side",
        "id",
        "first_event_time",
    )
    types = when(col("alert_type") == ALL_TYPES, lit(list(ALERT_TYPES))).otherwise(
        array("alert_type")
    )
    bounds = requests.withColumn("type", explode(types)).selectExpr(
        *_FEED_KEYS,
        "search",
        f"stack(2, {_LOOKBACK_START_EXPR}, -1, {_LOOKBACK_END_EXPR}, 1) AS (moment, side)",
    )
    timeline = searchable.unionByName(bounds, allowMissingColumns=True)
    order_by = ["moment", "side", "id", "search"]
    indexed = with_preceding(
        timeline, _FEED_KEYS, order_by, {"number": ("sum", "int(side = 0)")}
    )
    return materialize(indexed, compression="zstd")


def _compute_block_sizes(page_size: int, max_range_length: int) -> list[int]:
    """Return block sizes, each a multiple of the previous one, up to ``max_range_length``."""
    leaf_size = -(-page_size // _LEAF_BLOCKS_PER_PAGE)
    block_sizes = [leaf_size]
    size = 2 * leaf_size * _LEAF_BLOCKS_PER_PAGE
    while size <= max_range_length:
        block_sizes.append(size)
        size *= _BLOCK_GROWTH_FACTOR
    return block_sizes


def _first_page_per_key(df: DataFrame, keys: list[str], page_size: int) -> DataFrame:
    """Return the latest ``page_size`` rows per key. Assumes at most a few pages of rows per key."""
    position = row_number().over(Window.partitionBy(*keys).orderBy(*newest_first()))
    return df.withColumn("position", position).filter(f"position <= {page_size}")


def _build_block_pages(
    indexed_alerts: DataFrame, block_sizes: list[int], page_size: int
) -> DataFrame:
    """Compute the top page of every block at every size, building each level from the one below."""

    def assign_blocks(df: DataFrame, size: int) -> DataFrame:
        return df.withColumns(
            {"block_size": expr(f"{size}L"), "block": expr(f"number div {size}")}
        )

    blocks = level = assign_blocks(indexed_alerts, block_sizes[0])
    for size in block_sizes[1:]:
        top_rows = _first_page_per_key(
            assign_blocks(level, size), [*_FEED_KEYS, "block"], page_size
        )
        level = materialize(top_rows.drop("position"), compression="zstd")
        blocks = blocks.unionByName(level)
    return blocks


def _find_covering_blocks(ranges: DataFrame, block_sizes: list[int]) -> DataFrame:
    """Cover each range with the largest blocks that fit; only leaf blocks may exceed its bounds."""
    max_size = block_sizes[-1]
    blocks = ranges.selectExpr(
        "*",
        f"{max_size}L AS block_size",
        f"explode(sequence(low div {max_size}, (high - 1) div {max_size})) AS block",
    )
    start = "block * block_size"
    end = "(block + 1) * block_size"
    is_contained = f"{start} >= low AND {end} <= high"
    for size in reversed(block_sizes[:-1]):
        child_blocks = f"sequence(greatest({start}, low) div {size}, (least({end}, high) - 1) div {size})"
        blocks = blocks.selectExpr(
            *ranges.columns,
            f"if({is_contained}, block_size, {size}L) AS part_size",
            f"explode(if({is_contained}, array(block), {child_blocks})) AS part",
        ).withColumnsRenamed({"part_size": "block_size", "part": "block"})
    return blocks


def _build_batches(
    requests: DataFrame, covering_blocks: DataFrame, blocks: DataFrame, page_size: int
) -> DataFrame:
    """Return one row per batch, with its ``requests`` and their blocks' ``alerts``, newest first."""
    row_count_sql = f"sum(least(block_size, {page_size}))"
    weights = covering_blocks.groupBy("search").agg(
        expr(
            f"greatest({row_count_sql}, {_ROWS_PER_BATCH // _REQUESTS_PER_BATCH}) AS weight"
        )
    )
    weighted_requests = join_to_aggregate(requests, weights, ["search"]).selectExpr(
        "org_key",
        "weight",
        f"struct({_LOOKBACK_END_EXPR} AS latest, {_LOOKBACK_START_EXPR} AS earliest, alert_type, search, request_id) request",
    )
    with_offsets = with_preceding(
        weighted_requests, ["org_key"], ["request"], {"ahead": ("sum", "weight")}
    )
    batched_requests = materialize(
        with_offsets.selectExpr(
            "org_key", f"ahead div {_ROWS_PER_BATCH} AS batch", "request"
        )
    )
    searches = batched_requests.select("batch", "request.search").distinct()
    required_blocks = materialize(
        searches.join(covering_blocks, "search")
        .select("batch", *_BLOCK_KEYS)
        .distinct()
    )

    sort_fields = (
        "first_event_time IS NULL AS is_undated, -unix_micros(first_event_time) AS age"
    )
    batch_alerts = block_salted_join(
        blocks, required_blocks, _BLOCK_KEYS, "batch", _PAGES_PER_TASK
    ).selectExpr(*_BATCH_KEYS, "first_event_time", "id", "moment", "type")
    # The collected arrays are held on the heap, so size partitions by row count rather than bytes.
    n_partitions = (
        required_blocks.selectExpr(row_count_sql).first()[0] or 0
    ) // _ROWS_PER_TASK
    return (
        batch_alerts.unionByName(batched_requests, allowMissingColumns=True)
        .repartition(
            max(n_partitions, requests.sparkSession.sparkContext.defaultParallelism),
            *_BATCH_KEYS,
        )
        .selectExpr(
            "*",
            f"if(request IS NULL, struct({sort_fields}, id, moment, type), NULL) AS alert",
        )
        .groupBy(*_BATCH_KEYS)
        .agg(
            expr("collect_list(request) AS requests"),
            expr("sort_array(collect_set(alert)) AS alerts"),
        )
    )


def _extract_request_pages(batches: DataFrame, page_size: int) -> DataFrame:
    """Return each request's page: the first ``page_size`` matching alerts in its batch."""
    is_match = f"a.moment BETWEEN earliest AND latest AND alert_type IN (a.type, '{ALL_TYPES}')"
    page_sql = f"slice(filter(alerts, a -> {is_match}), 1, {page_size}).id AS page"
    # Use outer explodes: for an inner one, Spark infers a filter that recomputes every page.
    return (
        batches.selectExpr("alerts", "inline_outer(requests)")
        .selectExpr("request_id", "search", page_sql)
        .selectExpr("*", "bigint(size(page)) AS n_returned")
        .selectExpr("* EXCEPT (page)", "posexplode_outer(page) AS (index, id)")
        .filter("index IS NOT NULL")
        .selectExpr("* EXCEPT (index)", "index + 1 AS position")
    )


def _summarize_requests(
    requests: DataFrame, ranges: DataFrame, pages: DataFrame
) -> DataFrame:
    match_counts = ranges.groupBy("search").agg(expr("sum(high - low) AS num_found"))
    boundary_rows = pages.filter("position IN (1, n_returned)")
    page_stats = boundary_rows.groupBy("search").agg(
        expr("max(n_returned) AS n_returned"),
        expr("min_by(id, position) AS first_id"),
        expr("max_by(id, position) AS last_id"),
    )
    request_stats = join_to_aggregate(
        requests, match_counts.join(page_stats, "search"), ["search"], "left"
    )
    return request_stats.selectExpr(
        "request_id",
        "if(rejection IS NULL, 'done', 'rejected') AS status",
        "if(rejection IS NULL, coalesce(num_found, 0), NULL) AS num_found",
        "if(rejection IS NULL, coalesce(n_returned, 0), NULL) AS n_returned",
        "first_id",
        "last_id",
    )
