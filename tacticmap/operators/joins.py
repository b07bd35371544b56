"""Join helpers that handle key skew and broadcast only data that is known to be small."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr, xxhash64

from tacticmap.schemas import quoted
from tacticmap.workspace import checkpoint

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_HASHES = 5_000_000
NUM_SALT_BUCKETS = 32


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if it has at most ``max_rows`` rows.

    Intended for narrow rows. Knowing the size up front avoids shuffling the other side of the join.
    Above the limit, no hint is added.
    """
    checkpointed = checkpoint(df)
    return broadcast(checkpointed) if checkpointed.count() <= max_rows else checkpointed


def prefilter_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the rows whose key hash occurs in ``lookup``.

    Millions of 64-bit hashes can be broadcast, so a large table can be matched against a batch
    without being shuffled. Hash collisions cause rare false positives; follow with an exact join.
    """
    key_hash = xxhash64(*keys)
    hashes = lookup.select(key_hash.alias("_hash")).distinct()
    hash_lookup = broadcast_if_small(hashes, MAX_BROADCAST_HASHES)
    return df.join(hash_lookup, key_hash == col("_hash"), "left_semi")


def split_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose keys may occur in ``lookup`` and rows whose keys do not.

    ``df`` is never shuffled: if there are too many keys to broadcast, all rows are returned in the
    first DataFrame.
    """
    return _split_by_hashes(
        df, lookup.select(xxhash64(*keys).alias("_hash")).distinct(), keys
    )


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], other: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible duplicates and rows with keys unique across ``df`` and ``other``.

    Only key hashes are shuffled, so when duplicates are rare, most rows can skip the deduplication
    shuffle. ``df`` is read several times and must be deterministic. If there are too many duplicate
    keys to broadcast, all rows are returned in the first DataFrame.
    """
    all_keys = (
        df.select(*keys)
        if other is None
        else df.select(*keys).union(other.select(*keys))
    )
    counts = all_keys.groupBy(xxhash64(*keys).alias("_hash")).count()
    return _split_by_hashes(df, counts.filter("count > 1").select("_hash"), keys)


def _split_by_hashes(
    df: DataFrame, hashes: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    hashes = checkpoint(hashes)
    if hashes.count() > MAX_BROADCAST_HASHES:
        return df, df.limit(0)
    lookup = broadcast(hashes)
    condition = xxhash64(*keys) == col("_hash")
    return df.join(lookup, condition, "left_semi"), df.join(
        lookup, condition, "left_anti"
    )


def join_to_aggregate(
    df: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a per-key aggregate with null-safe equality (``how`` is inner or left).

    Adaptive query execution broadcasts the aggregate if it is small, and otherwise splits skewed
    partitions across tasks. Skew handling requires both sides to come directly from a shuffle, but
    an aggregate is already partitioned by its keys and would not be reshuffled. Joining on a struct
    of the keys forces that shuffle.
    """
    key_expr = f"struct({', '.join(keys)}) AS _key"
    keyed_aggregate = aggregated.selectExpr(key_expr, f"* EXCEPT ({', '.join(keys)})")
    return df.selectExpr("*", key_expr).join(keyed_aggregate, "_key", how).drop("_key")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_expr: str,
    how: str = "inner",
) -> DataFrame:
    """Join with each key salted into ``NUM_SALT_BUCKETS`` buckets (``how`` is inner or right).

    Each row of ``right`` is assigned one bucket by the integer expression ``salt_expr``, and
    ``left`` is replicated to all buckets. Use it when ``left`` is small, or when Spark would not
    detect the skew because small inputs fan out into a large output.
    """
    replicated = left.selectExpr(
        "*", f"explode(sequence(0, {NUM_SALT_BUCKETS - 1})) AS _lane"
    )
    # A nullable salt would make Spark infer a not-null filter here, preventing shuffle reuse.
    salted = right.selectExpr(
        "*", f"coalesce(int(pmod({salt_expr}, {NUM_SALT_BUCKETS})), 0) AS _lane"
    )
    return replicated.join(salted, [*keys, "_lane"], how).drop("_lane")


def block_salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    block_size: int,
) -> DataFrame:
    """Inner join, salting only the keys with more than ``block_size`` rows in ``right``.

    Each of those rows is assigned one block by a hash of ``salt_col``, and the matching rows of
    ``left`` are replicated to all of the key's blocks. No other rows are replicated.
    """
    hot_keys = (
        right.groupBy(*keys)
        .agg(expr(f"ceil(count(*) / {block_size}) AS _n_blocks"))
        .filter("_n_blocks > 1")
    )

    def with_block(side: DataFrame, block_expr: str) -> DataFrame:
        joined = join_to_aggregate(side, hot_keys, keys, "left").fillna(
            {"_n_blocks": 1}
        )
        return joined.selectExpr("* EXCEPT (_n_blocks)", f"{block_expr} AS _block")

    replicated = with_block(left, "explode(sequence(0L, _n_blocks - 1))")
    salted = with_block(right, f"pmod(xxhash64({salt_col}), _n_blocks)")
    return replicated.join(salted, [*keys, "_block"]).drop("_block")


def join_salting_hot_keys(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a ``lookup`` too large to replicate, salting only hot keys (inner or left join).

    A first pass over the join key finds keys with more rows than an average shuffle partition, and
    gives each one salt bucket per partition's worth of rows. There are fewer hot keys than
    partitions, so they are safe to broadcast.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(col(key).alias("_hot")).count()
    rows_per_partition = counts.agg(F.sum("count") / n_partitions).scalar()
    hot_keys = counts.select(
        "_hot", ceil(col("count") / rows_per_partition).alias("_n_lanes")
    )
    hot_keys = broadcast(checkpoint(hot_keys.filter("_n_lanes > 1")))

    def with_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        joined = side.join(hot_keys, expr(f"{key} <=> _hot"), "left")
        return joined.selectExpr("* EXCEPT (_hot, _n_lanes)", f"{salt_expr} AS _lane")

    # Salt by input partition id, which also spreads exact duplicates and is stable across retries.
    salted = with_salt(df, "spark_partition_id() % coalesce(_n_lanes, 1)")
    replicated = with_salt(lookup, "explode(sequence(0L, coalesce(_n_lanes, 1) - 1))")
    lookup_cols = [name for name in lookup.columns if name != key]
    return salted.join(replicated, [key, "_lane"], how).selectExpr(
        *map(quoted, df.columns + lookup_cols)
    )
