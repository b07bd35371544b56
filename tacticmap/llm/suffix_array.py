"""Distributed suffix array construction using the difference cover modulo 3 (DC3) algorithm.

Follows Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction" (2006), with each
sort distributed across the cluster. Strings are represented as a DataFrame with one row per symbol:
``run`` (the string id), ``pos`` (0-based and contiguous) and ``symbol`` (a bigint).

Rows keep their ``run`` and ``pos`` through the recursion. At the level where one symbol encodes
``stride`` input symbols, a string consists of a run's rows with the same ``pos`` modulo ``stride``.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lag,
    lead,
    monotonically_increasing_id,
    struct,
)

from tacticmap.llm.cluster import shuffle_partitions, stage
from tacticmap.llm.numbering import with_global_rank, running_counts

# Padding for positions past the end of a string. Sorts before all symbols and ranks.
_END_SENTINEL = -(1 << 63)

_POSITION_KEY = ["run", "pos"]
_TRIPLE_COLUMNS = ["first", "second", "third"]
_BLOCKS_PER_PARTITION = 16


def suffix_array(symbols: DataFrame, depth: int) -> DataFrame:
    """Sort suffixes by their first ``depth`` symbols and return ``run``, ``pos`` and ``rank``.

    Ranks are unique and 1-based. Suffixes that share their first ``depth`` symbols are ordered
    arbitrarily, which limits the recursion to O(log ``depth``) levels regardless of repeat length.
    """
    ranks = (
        _rank_terms(symbols, depth, 1)
        .groupBy(*_POSITION_KEY)
        .agg(F.sum("rank").alias("tied_rank"))
    )
    return with_global_rank(ranks, ["tied_rank", *_POSITION_KEY], _POSITION_KEY)


def adjacent_common_prefixes(
    symbols: DataFrame, suffixes: DataFrame, depth: int
) -> DataFrame:
    """Compute the longest common prefix (LCP) of each suffix with its neighbours in ``suffixes``.

    Returns one row per neighbour with a non-zero LCP: the suffix's ``run`` and ``pos``, ``shared``
    (the LCP length, capped at ``depth``) and ``extends`` (whether the same symbol precedes both).
    """
    window = _strided_window(1)
    prefixes = _sum_ranks_by_position(symbols, suffixes, ["symbol"]).select(
        *_POSITION_KEY,
        "rank",
        lag("symbol").over(window).alias("before"),
        array(*(lead("symbol", offset).over(window) for offset in range(depth))).alias(
            "prefix"
        ),
    )
    # Copy each block's last suffix into the next block, so its first suffix has a predecessor.
    n_blocks = _BLOCKS_PER_PARTITION * shuffle_partitions(symbols.sparkSession)
    block_size = symbols.count() // n_blocks + 2
    blocks = prefixes.selectExpr(
        "*",
        f"explode(sequence(rank div {block_size}, (rank + 1) div {block_size})) AS block",
    )
    previous = lag(struct(*_POSITION_KEY, "before", "prefix"))
    mismatch_cases = " ".join(
        f"WHEN (prefix[{offset}] = other.prefix[{offset}]) IS NOT TRUE THEN {offset}"
        for offset in range(depth)
    )
    return (
        blocks.withColumn(
            "other", previous.over(Window.partitionBy("block").orderBy("rank"))
        )
        .filter("prefix[0] = other.prefix[0]")
        .selectExpr(
            "stack(2, run, pos, other.run, other.pos) AS (run, pos)",
            f"CASE {mismatch_cases} ELSE {depth} END AS shared",
            "(before = other.before) IS TRUE AS extends",
        )
    )


def _rank_terms(symbols: DataFrame, depth: int, stride: int) -> DataFrame:
    """Return one or two rows per suffix whose partial ``rank`` values sum to its rank."""
    window = _strided_window(stride)
    triples = stage(
        symbols.select(
            *_POSITION_KEY,
            col("symbol").alias("first"),
            lead("symbol", 1, _END_SENTINEL).over(window).alias("second"),
            lead("symbol", 2, _END_SENTINEL).over(window).alias("third"),
        )
    )
    if depth <= len(_TRIPLE_COLUMNS):
        return with_global_rank(
            triples, [*_TRIPLE_COLUMNS, *_POSITION_KEY], _POSITION_KEY
        )
    sample = triples.filter(_residue(stride) != 0)
    sample_ranks = _rank_terms(_encode_triples(sample), -(-depth // 3), 3 * stride)
    return _merge_suffix_ranks(triples, sample_ranks, stride)


def _encode_triples(triples: DataFrame) -> DataFrame:
    """Dictionary-encode each triple as a single symbol, preserving sort order."""
    distinct_triples = (
        triples.select(*_TRIPLE_COLUMNS).distinct().orderBy(*_TRIPLE_COLUMNS)
    )
    symbol_lookup = stage(
        distinct_triples.withColumn("symbol", monotonically_increasing_id())
    )
    return triples.join(symbol_lookup, _TRIPLE_COLUMNS).select(*_POSITION_KEY, "symbol")


def _merge_suffix_ranks(
    triples: DataFrame, sample_ranks: DataFrame, stride: int
) -> DataFrame:
    """Merge the suffixes of residue 0 into the ranked sample of residues 1 and 2.

    A residue-0 suffix is compared with residue 1 by one symbol and a rank, and with residue 2 by
    two symbols and a rank. No single sort key covers both, so it is sorted once per ``side``. Each
    suffix's rank is then the sum of the running counts for each residue.
    """
    window = _strided_window(stride)
    suffixes = _sum_ranks_by_position(
        triples, sample_ranks, ["first", "second"]
    ).select(
        "*",
        _residue(stride).alias("residue"),
        lead("rank", 1, _END_SENTINEL).over(window).alias("rank_1_on"),
        lead("rank", 2, _END_SENTINEL).over(window).alias("rank_2_on"),
    )
    sort_keys = suffixes.selectExpr(
        *_POSITION_KEY,
        "residue",
        "rank",
        "first",
        "stack(2, 1, rank_1_on, 0L, 2, second, rank_2_on) AS (side, second, third)",
    ).filter("residue IN (0, side)")
    residue_counts = running_counts(
        sort_keys,
        ["first", "side", "second", "third", *_POSITION_KEY],
        [*_POSITION_KEY, "residue", "side", "rank"],
        zeros_among_ones=expr("residue = 0 AND side = 1"),
        zeros_among_twos=expr("residue = 0 AND side = 2"),
        ones=expr("residue = 1"),
        twos=expr("residue = 2"),
    )
    return residue_counts.selectExpr(
        *_POSITION_KEY,
        """CASE WHEN residue = 1 THEN rank + zeros_among_ones
                WHEN residue = 2 THEN rank + zeros_among_twos
                WHEN side = 1 THEN zeros_among_ones + ones
                ELSE twos END AS rank""",
    )


def _sum_ranks_by_position(
    df: DataFrame, rank_terms: DataFrame, columns: list[str]
) -> DataFrame:
    """Return ``columns`` and the summed ``rank`` per position, using one shuffle on ``run``."""
    combined = df.select(*_POSITION_KEY, *columns).unionByName(
        rank_terms, allowMissingColumns=True
    )
    return (
        combined.repartition("run")
        .groupBy(*_POSITION_KEY)
        .agg(
            *(F.max(name).alias(name) for name in columns), F.sum("rank").alias("rank")
        )
    )


def _strided_window(stride: int) -> WindowSpec:
    return Window.partitionBy("run", col("pos") % stride).orderBy("pos")


def _residue(stride: int) -> Column:
    return expr(f"int(pos div {stride} % 3)")
