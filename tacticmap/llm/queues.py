"""Per-source queues used by mixing and packing.

Target weights are integer shares per source, such as ``{"web": 6, "books": 3, None: 1}``.
The key ``None`` denotes a common queue for null and unlisted sources, which bounds the number of
queues regardless of source cardinality. Its sources are interleaved in proportion to their size.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    least,
    lit,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from tacticmap.llm.cluster import shuffle_partitions, stage

Shares = Mapping[str | None, int]

MAX_QUEUES = 1000

_CELLS_PER_PARTITION = 4
# Virtual due times cover nearly the full bigint range, like hashes.
_VIRTUAL_TIME_RANGE = 9e18


class Queues:
    """Maps sources to queues. Queue 0 is the common queue; the rest are ordered by source name."""

    def __init__(self, shares: Shares):
        if any(share < 0 or share != int(share) for share in shares.values()):
            raise ValueError("shares are whole numbers, and not negative")
        if not any(shares.values()):
            raise ValueError("some source needs a share")
        self.sources = sorted(source for source in shares if source is not None)
        self.shares = np.array(
            [shares.get(name, 0) for name in [None, *self.sources]], np.int64
        )

    def number(self, source: Column) -> Column:
        """Return the queue number for ``source``."""
        listed_sources = lit(self.sources).cast("array<string>")
        return zeroifnull(array_position(listed_sources, source)).cast("int")


def shares_by_size(
    df: DataFrame,
    source: Column,
    size: Column,
    resolution: int,
    max_fraction: float = 1.0,
) -> dict[str | None, int]:
    """Allocate about ``resolution`` shares in proportion to each source's total ``size``.

    Each source's size is capped at ``max_fraction`` of the corpus. To bound the result, sources
    below one share or ``1 / MAX_QUEUES`` of all shares are pooled into the common queue. An empty
    input returns only the common queue.
    """
    sizes = df.groupBy(source.cast("string").alias("source")).agg(
        F.sum(size).alias("size")
    )
    size_cap = sizes.agg(F.sum("size") * max_fraction).scalar()
    capped_sizes = sizes.select("source", least("size", size_cap).alias("size"))
    share = col("size") * resolution / capped_sizes.agg(F.sum("size")).scalar()
    pooled_shares = (
        capped_sizes.select("source", share.alias("share"))
        .groupBy(when(col("share") >= max(1, resolution / MAX_QUEUES), col("source")))
        .agg(F.sum("share"))
    )
    return {name: max(1, round(share)) for name, share in pooled_shares.collect()} or {
        None: 1
    }


def with_queue_offset(df: DataFrame, size_cap: float | None = None) -> DataFrame:
    """Add the ``queue_offset``, ``source_offset`` and ``queue_part`` columns.

    The offsets are the cumulative ``size`` of preceding rows in the same ``queue`` and ``source``,
    respectively. ``queue_part`` is the fraction of the queue allocated to the row's source. Each
    source is ordered by the hash in ``ticket``. Sources in the common queue are interleaved in
    proportion to size; any excess over ``size_cap`` adds no weight and is scheduled last. ``df``
    is scanned three times.
    """
    keyed = df.withColumn("owner", struct("source"))
    schedule = stage(_schedule_common_queue(keyed.filter("queue = 0"), size_cap))
    scheduled = keyed.join(schedule, ["owner", "ticket"], "left").withColumns(
        {
            "due": coalesce("due", "ticket"),
            "queue_part": coalesce("queue_part", lit(1.0)),
        }
    )
    return (
        _with_offset(scheduled, "queue", ["due", "ticket"], "queue_offset")
        .withColumn("source_offset", coalesce("source_offset", "queue_offset"))
        .drop("owner", "due")
    )


def _schedule_common_queue(df: DataFrame, size_cap: float | None) -> DataFrame:
    """Compute the virtual time ``due`` per ``owner`` and ``ticket``, as offset / source size.

    Each source's start is jittered by a hash-derived fraction of a row. Otherwise the rows of all
    small sources would be due at the same time, skewing one cell and delaying the larger sources.
    """
    ticket_sizes = stage(df.groupBy("owner", "ticket").agg(F.sum("size").alias("size")))
    source_stats = ticket_sizes.groupBy("owner").agg(
        F.sum("size").alias("total"),
        least(F.sum("size"), lit(size_cap)).alias("weight"),
        expr("xxhash64(min(ticket)) / pow(2, 64) + 0.5D AS phase"),
    )
    return (
        _with_offset(ticket_sizes, "owner", ["ticket"], "source_offset")
        .join(source_stats, "owner")
        .withColumn("done", expr("source_offset + phase * size"))
        .withColumn(
            "progress", expr("if(done < weight, done / weight - 1, done / total)")
        )
        .select(
            "owner",
            "ticket",
            "source_offset",
            expr(f"bigint(progress * {_VIRTUAL_TIME_RANGE}) AS due"),
            (col("weight") / source_stats.agg(F.sum("weight")).scalar()).alias(
                "queue_part"
            ),
        )
    )


def _with_offset(df: DataFrame, key: str, order_by: list[str], name: str) -> DataFrame:
    """Add column ``name``, the exclusive prefix sum of ``size`` per ``key`` in ``order_by`` order.

    The first ``order_by`` column is assumed to be uniformly distributed, so its leading bits split
    even a hot key into equal ranges (cells). Each cell is summed independently, then offset by the
    total of the preceding cells.
    """
    cell_bits = (
        _CELLS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    ).bit_length()
    cells = df.withColumn("cell", shiftright(order_by[0], 64 - cell_bits))

    def sum_preceding(partition_by: list[str], order_by: list[str]) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return zeroifnull(
            F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    cell_offsets = (
        cells.groupBy(key, "cell")
        .agg(F.sum("size").alias("size"))
        .select(key, "cell", sum_preceding([key], ["cell"]).alias("cell_start"))
    )
    return (
        cells.join(cell_offsets, [key, "cell"])
        .withColumn(name, col("cell_start") + sum_preceding([key, "cell"], order_by))
        .drop("cell", "cell_start")
    )
