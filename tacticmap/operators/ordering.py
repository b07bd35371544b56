"""Ranking, running aggregates and as-of joins for groups too large for one task.

A window partitioned by a key sends all of that key's rows to one task, and one device or
organisation can account for a third of all alerts. These operators range-partition on the key *and*
the sort order instead, which splits a hot key across consecutive partitions. Each partition is
processed independently, then adjusted with a one-row aggregate of the preceding partitions. The
sort order should end in a unique column so that a partition boundary can fall between any two rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, expr, row_number

from tacticmap.operators.joins import broadcast_if_small
from tacticmap.workspace import checkpoint

Order = Sequence[Column | str]

# SQL templates per running aggregate: one reduces rows, one merges an earlier and a later result.
_AGGREGATES = {
    "sum": ("sum({0})", "coalesce({0}, 0) + coalesce({1}, 0)"),
    "min": ("min({0})", "least({0}, {1})"),
    "max": ("max({0})", "greatest({0}, {1})"),
    "or": ("bit_or({0})", "coalesce({0}, 0) | coalesce({1}, 0)"),
    "last": ("last({0}, true)", "coalesce({1}, {0})"),
}

# Maximum number of rows that a top-k merges in one task.
MAX_MERGED_ROWS = 1_000_000

_IDS_PER_PARTITION = 1 << 33
_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def _range_partition_and_index(
    rows: DataFrame, keys: Sequence[str], order: Order
) -> DataFrame:
    """Range-partition and sort rows, adding the partition id ``_slice`` and row id ``_serial``.

    Row ids are consecutive within a partition. Range bounds are sampled, so the checkpoint is
    required for all consumers to see the same partitioning.
    """
    ordered = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    return checkpoint(
        ordered.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _serial",
        )
    )


def _run(keys: Sequence[str]) -> str:
    """Return SQL for a struct of the partition id and ``keys``, used as a null-safe join key."""
    return f"struct({', '.join(['_slice', *keys])}) AS _run"


def _preceding_window_sql(partition_cols: Sequence[str], order: str) -> str:
    partition_clause = (
        f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    )
    return f"OVER ({partition_clause} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def with_position(
    rows: DataFrame, keys: Sequence[str], order: Order, name: str = "position"
) -> DataFrame:
    """Add a 1-based bigint row number per key, sorted by ``order``."""
    indexed = _range_partition_and_index(rows, keys, order)
    offsets = (
        indexed.groupBy("_slice", *keys)
        .agg(expr("count(*) AS _n"), expr("min(_serial) AS _first"))
        .selectExpr(
            _run(keys),
            f"coalesce(sum(_n) {_preceding_window_sql(keys, '_slice')}, 0) + 1 - _first AS _offset",
        )
    )
    return (
        indexed.selectExpr("*", _run(keys))
        .join(broadcast_if_small(offsets), "_run")
        .withColumn(name, expr("_serial + _offset"))
        .drop("_run", "_slice", "_serial", "_offset")
    )


def with_preceding(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    aggregates: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Add running aggregates per key, sorted by ``order`` and excluding the current row.

    ``aggregates`` maps each new column to an aggregate function and an SQL expression. Supported
    functions are ``sum`` and bitwise ``or`` (0 if there are no preceding rows), ``min``, ``max``
    and ``last`` (the last non-null value).
    """
    partial_aggs = []
    carry_exprs = []
    local_exprs = []
    merged_cols = {}
    for name, (func, column) in aggregates.items():
        agg_sql, merge_sql = _AGGREGATES[func]
        partial_agg = agg_sql.format(column)
        if func == "last":
            partial_agg = (
                f"max_by({column}, _serial) FILTER (WHERE {column} IS NOT NULL)"
            )
        partial_aggs.append(expr(f"{partial_agg} AS {name}"))
        carry_exprs.append(
            f"{agg_sql.format(name)} {_preceding_window_sql(keys, '_slice')} AS _carried_{name}"
        )
        local_exprs.append(
            f"{agg_sql.format(column)} {_preceding_window_sql(['_run'], '_serial')} AS {name}"
        )
        merged_cols[name] = expr(merge_sql.format(f"_carried_{name}", name))

    indexed = _range_partition_and_index(rows, keys, order)
    carryover = (
        indexed.groupBy("_slice", *keys)
        .agg(*partial_aggs)
        .selectExpr(
            _run(keys),
            *carry_exprs,
            f"count(*) {_preceding_window_sql(keys, '_slice')} AS _n_earlier",
        )
        .filter("_n_earlier > 0")
    )
    # Only a partition's first key can continue from an earlier partition, so there is at most one
    # carryover row per shuffle partition to broadcast, regardless of data size.
    return (
        indexed.selectExpr("*", _run(keys))
        .selectExpr("*", *local_exprs)
        .join(broadcast(carryover), "_run", "left")
        .withColumns(merged_cols)
        .drop("_slice", "_serial", *carryover.columns)
    )


def top_k_rows(
    rows: DataFrame, order: Order, k: int, name: str = "position"
) -> DataFrame:
    """Return the first ``k`` rows in ``order``, with a 1-based bigint row number.

    Spark's built-in top-k sends ``k`` rows from every partition to one task, which does not scale
    when both ``k`` and the partition count are in the thousands. Partitions are therefore
    tree-merged first, each keeping its top ``k`` rows.
    """
    fan_in = MAX_MERGED_ROWS // max(k, 1)
    if fan_in < 2:
        return with_position(rows, [], order, name).filter(f"{name} <= {k}")
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while n_partitions > fan_in:
        n_partitions = -(-n_partitions // fan_in)
        rows = (
            rows.sortWithinPartitions(*order)
            .filter(f"monotonically_increasing_id() % {_IDS_PER_PARTITION} < {k}")
            .repartition(n_partitions)
        )
    position = row_number().over(Window.orderBy(*order)).cast("bigint")
    return rows.orderBy(*order).limit(k).withColumn(name, position)


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, k: int, name: str = "position"
) -> DataFrame:
    """Return the first ``k`` rows per key in ``order``, with a 1-based row number.

    For a small ``k``, Spark's window group limit keeps only ``k`` rows per key in each task before
    the shuffle. From that optimisation's threshold upwards, this falls back to range partitioning.
    """
    if k < int(rows.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        window = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumn(name, row_number().over(window)).filter(f"{name} <= {k}")
    ranked = with_position(rows, keys, order, name).filter(f"{name} <= {k}")
    return ranked.withColumn(name, col(name).cast("int"))


def asof_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    event_order: Sequence[str],
    version_order: Sequence[str],
) -> DataFrame:
    """Join each event to its key's latest version at or before it, as the struct ``version``.

    Each sort order lists that side's timestamp column followed by tie-breakers. ``version`` is null
    for unmatched events, including those with a null key or timestamp.
    """
    (event_time, *event_tiebreakers), (version_time, *version_tiebreakers) = (
        event_order,
        version_order,
    )
    payload_cols = [name for name in versions.columns if name not in keys]
    timeline = events.selectExpr(
        "*",
        f"{event_time} AS _time",
        f"struct({', '.join(event_tiebreakers)}) AS _event",
    ).unionByName(
        versions.dropna(subset=[*keys, version_time]).selectExpr(
            *keys,
            f"{version_time} AS _time",
            f"struct({', '.join(version_tiebreakers)}) AS _tie",
            f"struct({', '.join(payload_cols)}) AS _version",
        ),
        allowMissingColumns=True,
    )
    # Nulls sort first, so versions come before events with the same timestamp.
    order = ["_time", "_event", "_tie"]
    return (
        with_preceding(timeline, keys, order, {"version": ("last", "_version")})
        .filter("_event IS NOT NULL")
        .drop(*order, "_version")
    )
