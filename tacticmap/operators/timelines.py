"""Analyse per-device alert sequences in event-time order.

The data is heavily skewed: one device can account for a third of all alerts. These operators avoid
self-joining a device's alerts or shuffling them all to one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tacticmap.functions.times import MINUTE, time_bucket
from tacticmap.operators.enrich import alert_technique_sets
from tacticmap.operators.ordering import with_preceding
from tacticmap.operators.versions import current_alerts
from tacticmap.schemas import ANALYTICS, WATCHLIST

TRANSITION_MINUTES = 60
CORRELATION_MINUTES = 10
BURST_GAP_MINUTES = 30


def technique_transitions(
    alerts: DataFrame, catalog: DataFrame, minutes: int = TRANSITION_MINUTES
) -> DataFrame:
    """Count same-device transitions between techniques and compute their ``probability``.

    Two consecutive alerts at most ``minutes`` apart produce a transition from each technique of the
    first to each technique of the second.
    """
    events = (
        alert_technique_sets(alerts, catalog, "device_id", "first_event_time")
        .filter(
            "size(technique_ids) > 0 AND device_id IS NOT NULL AND first_event_time IS NOT NULL"
        )
        .selectExpr(
            "device_id",
            "unix_micros(first_event_time) AS moment",
            "id",
            "technique_ids",
        )
    )
    lag_aggs = {
        "last_moment": ("last", "moment"),
        "last_ids": ("last", "technique_ids"),
    }
    return (
        with_preceding(events, ["device_id"], ["moment", "id"], lag_aggs)
        .filter(f"moment - last_moment <= {minutes * MINUTE}")
        .selectExpr("device_id", "technique_ids", "explode(last_ids) AS from_technique")
        .selectExpr(
            "device_id", "from_technique", "explode(technique_ids) AS to_technique"
        )
        .groupBy("from_technique", "to_technique")
        .agg(
            expr("count(*) AS n_transitions"),
            expr("count(DISTINCT device_id) AS n_devices"),
        )
        .selectExpr(
            "*",
            "n_transitions / sum(n_transitions) OVER (PARTITION BY from_technique) AS probability",
        )
    )


def watchlist_analytics_correlation(
    alerts: DataFrame, minutes: int = CORRELATION_MINUTES
) -> DataFrame:
    """Correlate each current watchlist alert with same-device analytics alerts within ``minutes``.

    Returns ``n_neighbours``, their ``max_severity`` and the ``nearest_id``. Time is bucketed into
    slots of ``minutes``, so each half of an alert's window is a suffix of one slot plus a prefix of
    the next. Forward and backward running aggregates over each slot give these four segments
    directly, so the cost is linear regardless of the number of neighbours.
    """
    window_micros = minutes * MINUTE
    current = current_alerts(
        alerts,
        "type",
        "device_id",
        "severity",
        expr("unix_micros(first_event_time) AS moment"),
        time_bucket("first_event_time", window_micros).alias("slot"),
    )
    timeline = current.selectExpr(
        "id",
        "device_id",
        "severity",
        "moment",
        f"inline({_slot_markers_sql(window_micros)})",
    )
    segments = with_preceding(
        timeline,
        ["device_id", "slot", "direction"],
        ["progress", "side", "id"],
        {
            "n": ("sum", "int(side = 0)"),
            "worst": ("max", "if(side = 0, severity, NULL)"),
            "earliest": ("min", "if(side = 0, struct(moment AS time, id), NULL)"),
            "latest": ("min", "if(side = 0, struct(-moment AS time, id), NULL)"),
        },
    )
    # Each segment is entirely before or after the alert, so the nearest neighbour in it is either
    # the earliest or the latest.
    nearest_sql = """least(
        struct(abs(earliest.time - moment) AS distance, earliest.id AS id),
        struct(abs(latest.time + moment) AS distance, latest.id AS id))"""
    return (
        segments.filter("side != 0")
        .groupBy("id")
        .agg(
            expr("sum(n) AS n_neighbours"),
            expr("max(worst) AS max_severity"),
            expr(f"min(if(n > 0, {nearest_sql}, NULL)).id AS nearest_id"),
        )
    )


def _slot_markers_sql(window_micros: int) -> str:
    """Return SQL for an alert's markers in the forward and backward scans over time slots.

    An analytics alert (side 0) appears in both scans of its own slot. A watchlist alert probes four
    scans. On timestamp ties, a probe with side 1 sorts after the analytics alerts and includes
    them; the probe with side -1 sorts before them to avoid double counting.
    """

    def marker_sql(slot: str, direction: int, timestamp: str, side: int) -> str:
        sort_key = f"{direction} * ({timestamp}) AS progress"
        return f"struct({slot} AS slot, {direction} AS direction, {sort_key}, {side} AS side)"

    return f"""CASE
        WHEN type = '{ANALYTICS}' AND device_id IS NOT NULL AND moment IS NOT NULL THEN array(
            {marker_sql("slot", 1, "moment", 0)},
            {marker_sql("slot", -1, "moment", 0)})
        WHEN type = '{WATCHLIST}' THEN array(
            {marker_sql("slot - 1", -1, f"moment - {window_micros}", 1)},
            {marker_sql("slot", 1, "moment", 1)},
            {marker_sql("slot", -1, "moment", -1)},
            {marker_sql("slot + 1", 1, f"moment + {window_micros}", 1)})
    END"""


def merge_bursts(
    intervals: DataFrame, gap_minutes: int = BURST_GAP_MINUTES
) -> DataFrame:
    """Sessionize each device's intervals into bursts, merging those at most ``gap_minutes`` apart.

    Input and output both have device_id, burst_start, burst_end, n_alerts and max_severity.
    Intervals that start in the same slot of ``gap_minutes`` always merge, so they are
    pre-aggregated. This limits the window to a few dozen rows per device and day, even under skew.
    """
    gap_micros = gap_minutes * MINUTE
    burst_aggs = (
        expr("min(burst_start) AS burst_start"),
        expr("max(burst_end) AS burst_end"),
        expr("sum(n_alerts) AS n_alerts"),
        expr("max(max_severity) AS max_severity"),
    )
    window_spec = "PARTITION BY device_id ORDER BY slot"
    previous_max_end = f"max(burst_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        intervals.groupBy(
            "device_id", time_bucket("burst_start", gap_micros).alias("slot")
        )
        .agg(*burst_aggs)
        .selectExpr(
            "*",
            f"unix_micros(burst_start) - unix_micros({previous_max_end}) > {gap_micros} AS splits",
        )
        .selectExpr("*", f"count_if(splits) OVER ({window_spec}) AS burst")
        .groupBy("device_id", "burst")
        .agg(*burst_aggs)
        .drop("burst")
    )
