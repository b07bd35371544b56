"""Detect multi-stage attacks, where a device shows many tactics within a short time window."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    getbit,
    lit,
)

from tacticmap.functions.times import HOUR, time_bucket
from tacticmap.operators.catalog import technique_tactic_bridge
from tacticmap.operators.enrich import alert_tactics
from tacticmap.operators.joins import join_to_aggregate
from tacticmap.operators.ordering import with_preceding
from tacticmap.workspace import materialize

CONTEXT_HOURS = 24
MIN_TACTICS = 7

_DEVICE_KEY = ["org_key", "device_id"]
_DEVICE_TIME_KEY = [*_DEVICE_KEY, "first_event_time"]


def multi_tactic_escalations(
    alerts: DataFrame,
    catalog: DataFrame,
    window_hours: int = CONTEXT_HOURS,
    min_tactics: int = MIN_TACTICS,
) -> DataFrame:
    """Return current alerts whose device had at least ``min_tactics`` tactics in a trailing window.

    Each row includes the window's ``n_alerts``, ``n_tactics``, ``tactics`` and ``max_severity``.
    Time is bucketed by ``window_hours``, so a window spans the end of one bucket and the start of
    the next. Both parts are running aggregates, which avoids a self-join and lets even a single
    bucket of a hot device be split across tasks.
    """
    tactic_rows = (
        technique_tactic_bridge(catalog).select("tactic").dropna().distinct().collect()
    )
    tactic_names = lit(sorted(row.tactic for row in tactic_rows)).cast("array<string>")
    masks = [f"tactics_{word}" for word in range(len(tactic_rows) // 64 + 1)]
    mask_aggs = (
        expr(
            f"bit_or(if(bit div 64 = {word}, shiftleft(1L, int(bit % 64)), 0)) AS {mask}"
        )
        for word, mask in enumerate(masks)
    )
    alert_masks = materialize(
        alert_tactics(alerts, catalog, *_DEVICE_TIME_KEY, "severity")
        .dropna(subset=_DEVICE_TIME_KEY[1:])
        .withColumn("bit", array_position(tactic_names, col("tactic")) - 1)
        .groupBy("id", *_DEVICE_TIME_KEY, "severity")
        .agg(*mask_aggs)
    )
    timestamp_stats = (
        alert_masks.groupBy(*_DEVICE_TIME_KEY)
        .agg(
            count("*").alias("n"),
            F.max("severity").alias("worst"),
            *map(_bit_or_agg, masks),
        )
        .withColumn("slot", time_bucket("first_event_time", window_hours * HOUR))
        .withColumn(
            "into_slot",
            expr(f"pmod(unix_micros(first_event_time), {window_hours * HOUR})"),
        )
    )
    agg_funcs = {"n": "sum", "worst": "max"} | dict.fromkeys(masks, "or")

    same_bucket_aggs = {
        f"earlier_{name}": (func, name) for name, func in agg_funcs.items()
    }
    running_stats = with_preceding(
        timestamp_stats, [*_DEVICE_KEY, "slot"], ["into_slot"], same_bucket_aggs
    )
    # Copy each row to the next bucket, where it counts towards rows at the same or a lower offset.
    shifted = timestamp_stats.withColumns(
        {"slot": col("slot") + 1, "is_lent": lit(True)}
    )
    prev_bucket_aggs = {
        f"lent_{name}": (func, f"if(is_lent, {name}, NULL)")
        for name, func in agg_funcs.items()
    }
    combined = running_stats.unionByName(shifted, allowMissingColumns=True)
    reverse_order = [desc("into_slot"), desc_nulls_last("is_lent")]

    bitset = array(*(expr(f"{mask} | earlier_{mask} | lent_{mask}") for mask in masks))
    tactics = F.filter(
        tactic_names,
        lambda _, bit: getbit(bitset[(bit / 64).cast("int")], bit % 64) == 1,
    )
    window_stats = (
        with_preceding(
            combined, [*_DEVICE_KEY, "slot"], reverse_order, prev_bucket_aggs
        )
        .filter("is_lent IS NULL")
        .withColumn("tactics", tactics)
        .selectExpr(
            *_DEVICE_TIME_KEY,
            "n + earlier_n + lent_n AS n_alerts",
            "size(tactics) AS n_tactics",
            "array_join(tactics, ',') AS tactics",
            "greatest(worst, earlier_worst, lent_worst) AS max_severity",
        )
        .filter(f"n_tactics >= {min_tactics}")
    )
    return join_to_aggregate(
        alert_masks.select("id", *_DEVICE_TIME_KEY), window_stats, _DEVICE_TIME_KEY
    )


def _bit_or_agg(mask: str) -> Column:
    return bit_or(mask).alias(mask)
