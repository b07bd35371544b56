"""Find devices with similar technique sets."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tacticmap.operators.enrich import alert_techniques
from tacticmap.operators.joins import block_salted_join
from tacticmap.workspace import materialize

MIN_SIMILARITY = Fraction(7, 10)
MIN_PROFILE_SIZE = 5
PROFILES_PER_BLOCK = 2_000

_SIGNATURE_KEYS = ("org_key", "size_class", "first", "second")


def similar_devices(
    alerts: DataFrame,
    catalog: DataFrame,
    threshold: Fraction = MIN_SIMILARITY,
    min_size: int = MIN_PROFILE_SIZE,
    block_size: int = PROFILES_PER_BLOCK,
) -> DataFrame:
    """Return device pairs within an organisation with technique similarity >= ``threshold``.

    Computes exact Jaccard similarity among devices with at least ``min_size`` techniques, with no
    false negatives. With techniques sorted by ascending frequency, qualifying sets share two
    techniques in their prefixes and are of similar size (Wang, Li and Feng, "Can We Beat the Prefix
    Filtering?", 2012). Only devices that share such a signature are compared, using bitmasks.
    Frequent signatures are salted across tasks in blocks of ``block_size`` devices.
    """
    if not 0 < threshold < 1 or threshold * min_size <= 1:
        raise ValueError(
            "the threshold must be below 1 and call for two shared techniques"
        )
    profiles, mask_columns = _build_technique_profiles(alerts, catalog, min_size)

    def size_class_sql(size: str) -> str:
        return f"floor(log({float(1 / threshold)}D, {size}))"

    # The smaller set of a pair (x) needs a higher overlap fraction than the larger set (y).
    x_overlap = _ceil_size_fraction_sql(2 * threshold / (1 + threshold))
    y_overlap = _ceil_size_fraction_sql(threshold)
    size_class = size_class_sql("size")
    min_size_class = size_class_sql(y_overlap)
    x_signatures = _explode_prefix_signatures(
        profiles, x_overlap, f"array({size_class})", "x"
    )
    y_signatures = _explode_prefix_signatures(
        profiles, y_overlap, f"sequence({min_size_class}, {size_class})", "y"
    )

    # A pair can match on many signatures. Deduplicate by keeping only the match on its two rarest
    # shared techniques.
    shared_bits = [f"x.{mask} & y.{mask}" for mask in mask_columns]
    lower_rank_bits = [
        f"{bits} & {_mask_below_rank_sql('second', word_index)}"
        for word_index, bits in enumerate(shared_bits)
    ]
    return (
        block_salted_join(
            y_signatures, x_signatures, _SIGNATURE_KEYS, "x.device_id", block_size
        )
        .filter("x.size < y.size OR x.size = y.size AND x.device_id < y.device_id")
        .selectExpr(
            "*",
            f"{_bit_count_sql(shared_bits)} AS n_shared",
            "x.size + y.size - n_shared AS size",
        )
        .filter(
            f"n_shared >= {_ceil_size_fraction_sql(threshold)} AND {_bit_count_sql(lower_rank_bits)} = 1"
        )
        .selectExpr(
            "org_key",
            "least(x.device_id, y.device_id) AS device_a",
            "greatest(x.device_id, y.device_id) AS device_b",
            "n_shared",
            "n_shared / size AS similarity",
        )
    )


def _ceil_size_fraction_sql(fraction: Fraction) -> str:
    """Return SQL for the ceiling of ``fraction`` times the ``size`` column."""
    return f"(size * {fraction.numerator}L + {fraction.denominator - 1}) div {fraction.denominator}"


def _bit_count_sql(masks: list[str]) -> str:
    return " + ".join(f"bit_count({mask})" for mask in masks)


def _mask_below_rank_sql(rank: str, word_index: int) -> str:
    """Return SQL for a bitmask of the ranks below ``rank`` within one 64-bit word."""
    return f"""CASE WHEN {rank} div 64 > {word_index} THEN -1L
                    WHEN {rank} div 64 = {word_index} THEN ~shiftleft(-1L, {rank} % 64)
                    ELSE 0L END"""


def _build_technique_profiles(
    alerts: DataFrame, catalog: DataFrame, min_size: int
) -> tuple[DataFrame, list[str]]:
    """Encode each device's techniques as ``ranks`` (rarest first) and as bitmasks.

    Returns the profiles and the names of their bitmask columns.
    """
    device_techniques = materialize(
        alert_techniques(alerts, catalog, "org_key", "device_id")
        .filter("device_id IS NOT NULL")
        .drop("id")
        .distinct()
    )
    ranks = materialize(
        device_techniques.groupBy("technique_id")
        .count()
        .selectExpr(
            "technique_id",
            "row_number() OVER (ORDER BY count, technique_id) - 1 AS rank",
        )
    )
    mask_columns = [
        f"mask{word_index}" for word_index in range(ranks.count() // 64 + 1)
    ]
    mask_aggs = (
        expr(
            f"bit_or(if(rank div 64 = {word_index}, shiftleft(1L, rank % 64), 0)) AS {mask}"
        )
        for word_index, mask in enumerate(mask_columns)
    )
    profiles = (
        device_techniques.join(ranks, "technique_id")
        .groupBy("org_key", "device_id")
        .agg(expr("sort_array(collect_list(rank)) AS ranks"), *mask_aggs)
        .withColumn("size", F.size("ranks"))
        .filter(f"size >= {min_size}")
    )
    return materialize(profiles), mask_columns


def _explode_prefix_signatures(
    profiles: DataFrame, min_overlap: str, size_classes: str, name: str
) -> DataFrame:
    """Return one row per profile and prefix signature, with the profile in the struct ``name``."""
    return (
        profiles.selectExpr(
            "org_key",
            f"struct(* EXCEPT (org_key, ranks)) AS {name}",
            f"slice(ranks, 1, int(size - {min_overlap}) + 2) AS prefix",
            f"explode({size_classes}) AS size_class",
        )
        .selectExpr("*", "posexplode(prefix) AS (index, first)")
        .selectExpr("*", "explode(slice(prefix, index + 2, size(prefix))) AS second")
        .selectExpr(*_SIGNATURE_KEYS, name)
    )
