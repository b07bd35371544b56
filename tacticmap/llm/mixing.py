"""Mix sources to target weights by proportionate-fair scheduling, using only the DataFrame API.

Baruah et al., "Proportionate Progress: A Notion of Fairness in Resource Allocation" (1996): block
``b`` of a source with weight ``w`` is released at slot ``floor(b / w)`` and due before slot
``ceil((b + 1) / w)``. Assigning each slot to the released block with the earliest deadline meets
every deadline, so after any number of slots every source is less than one block from its target.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    lit,
    nullifzero,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from tacticmap.llm.cluster import stage
from tacticmap.llm.columns import as_long, pack_row, unpack_row
from tacticmap.llm.queues import Queues, Shares, shares_by_size, with_queue_offset

BLOCK_SIZE = 4
MAX_SOURCE_FRACTION = 0.1
EXHAUSTION_TOLERANCE = 0.01
RESOLUTION = 10_000
MAX_PERIOD = 20_000

# ``state.given`` counts each queue's scheduled blocks, so it is also the index of its next block.
_EARLIEST_DEADLINE_SQL = """
    array_min(transform(state.given, (b, q) -> if(
        shares[q] > 0 AND b * period div shares[q] <= slot,
        struct(((b + 1) * period - 1) div shares[q] AS deadline, q AS queue),
        NULL))).queue"""
_PERIOD_SCHEDULE_SQL = f"""
    aggregate(
        sequence(0L, period - 1),
        struct(transform(shares, share -> 0L) AS given, cast(array() AS array<int>) AS queues),
        (state, slot) -> transform(array({_EARLIEST_DEADLINE_SQL}), chosen -> struct(
            transform(state.given, (b, q) -> if(q = chosen, b + 1, b)) AS given,
            concat(state.queues, array(chosen)) AS queues))[0]
    ).queues"""


def compute_capped_shares(
    docs: DataFrame,
    max_fraction: float = MAX_SOURCE_FRACTION,
    *,
    source_column: str = "source",
    size_column: str | None = None,
) -> Shares:
    """Compute shares by row count or size, capping each source at ``max_fraction`` of the corpus.

    The smaller sources are then exhausted at about the same time. Shares are rounded, so pass the
    same fraction to ``mix_sources`` as ``keep_fraction`` to downsample only the dominant sources.
    """
    return shares_by_size(
        docs, col(source_column), _row_size(size_column), RESOLUTION, max_fraction
    )


def mix_sources(
    docs: DataFrame,
    shares: Shares,
    block_size: int = BLOCK_SIZE,
    *,
    dry_tolerance: float = EXHAUSTION_TOLERANCE,
    keep_fraction: float | None = None,
    seed: int = 0,
    source_column: str = "source",
    size_column: str | None = None,
    key_columns: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Interleave blocks of ``block_size`` rows so source proportions track ``shares`` throughout.

    Each source is shuffled by a hash of ``seed`` and ``key_columns`` and split into blocks. With a
    ``size_column``, such as a token count, blocks are measured in its units, and a row belongs to
    the block it starts in. Adds ``target_weight``, ``block`` (within the source), its ``release``,
    ``deadline`` and ``slot``, ``position`` (the read order) and ``in_mix``. Rows are never
    oversampled, so the weights hold until sources are exhausted: ``in_mix`` is false from the slot
    where exhausted sources exceed ``dry_tolerance`` of the total weight. A source without a share
    is excluded from the mix. With ``keep_fraction``, rows stay in the mix past that slot until
    their source has contributed that fraction of the table, so smaller sources are kept in full.

    Null and unlisted sources go to the ``None`` queue and split its weight in proportion to size.
    They share its blocks, where each source's rows appear at the rate of its own ``target_weight``.

    Text is only hashed, so null, empty and long texts count as one row each. So do duplicate rows,
    which end up adjacent. A size that is null or below 1 counts as 1. Deadline ties are broken by
    source sort order. Empty input gives empty output. Other columns pass through, unless an added
    column replaces them.
    """
    queues = Queues(shares)
    period = int(queues.shares.sum())
    if period > MAX_PERIOD or block_size < 1:
        raise ValueError(
            f"blocks need a row, and shares may add up to {MAX_PERIOD} at most"
        )
    source = col(source_column).cast("string")
    packed_docs = pack_row(
        docs,
        source=source,
        queue=queues.number(source),
        ticket=xxhash64(lit(seed), *key_columns),
        size=_row_size(size_column),
    )
    schedule = broadcast(stage(_build_schedule(docs.sparkSession, queues)))

    def assign_slots(blocks: DataFrame) -> DataFrame:
        share = nullifzero(lit(queues.shares)[col("queue")])
        return (
            blocks.withColumn("share", share)
            .withColumn("turn", expr("block % share"))
            .join(schedule, ["queue", "turn"], "left")
            .withColumn("slot", expr(f"block div share * {period} + first_slot"))
        )

    row_sizes = packed_docs.select("queue", "size").union(
        schedule.selectExpr("queue", "0 AS size")
    )
    first_missing_blocks = row_sizes.groupBy("queue").agg(
        expr(f"(sum(size) + {block_size - 1}) div {block_size} AS block")
    )
    exhausted_shares = F.sum("share").over(Window.orderBy("slot"))
    cutoff_slot = (
        assign_slots(first_missing_blocks)
        .withColumn("dry", exhausted_shares)
        .agg(F.min(when(col("dry") > dry_tolerance * period, col("slot"))))
        .first()[0]
    )
    in_mix = lit(True) if cutoff_slot is None else col("slot") < cutoff_slot
    source_cap = None
    if keep_fraction:
        source_cap = packed_docs.agg(zeroifnull(F.sum("size")) * keep_fraction).first()[
            0
        ]
        in_mix |= col("source_offset") < source_cap
    queued_docs = with_queue_offset(packed_docs, source_cap)
    blocks = queued_docs.withColumn("block", expr(f"queue_offset div {block_size}"))
    return unpack_row(
        assign_slots(blocks),
        target_weight=zeroifnull("share") / period * col("queue_part"),
        block=col("block"),
        release=expr(f"block * {period} div share"),
        deadline=expr(f"((block + 1) * {period} - 1) div share + 1"),
        slot=col("slot"),
        position=expr(f"slot * {block_size} + queue_offset % {block_size}"),
        in_mix=col("slot").isNotNull() & in_mix,
    )


def _row_size(column: str | None) -> Column:
    return greatest(as_long(column), lit(1)) if column else lit(1)


def _build_schedule(spark: SparkSession, queues: Queues) -> DataFrame:
    """Compute the ``first_slot`` of each ``queue`` and ``turn`` using earliest deadline first.

    After one period (the sum of the shares), every source is exactly on target and the schedule
    repeats. The table therefore has at most ``MAX_PERIOD`` rows and covers a corpus of any size.
    """
    turn = row_number().over(Window.partitionBy("queue").orderBy("first_slot")) - 1
    return (
        spark.range(0, 1, numPartitions=1)
        .select(
            lit(queues.shares).alias("shares"), lit(queues.shares.sum()).alias("period")
        )
        .selectExpr(f"posexplode({_PERIOD_SCHEDULE_SQL}) AS (first_slot, queue)")
        .withColumn("turn", turn.cast("bigint"))
    )
