"""Approximate aggregations that use fixed-size sketches to avoid shuffling the full history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tacticmap.functions.times import SECOND, utc_date
from tacticmap.operators.catalog import facts_per_token
from tacticmap.operators.enrich import enrich_alerts, ttp_tokens
from tacticmap.operators.search import LOOKBACK_DAYS
from tacticmap.operators.spread import indicator_hashes
from tacticmap.operators.versions import current_alerts
from tacticmap.workspace import checkpoint

# HyperLogLog with 2^14 registers: at most 16 kB per sketch, and a standard error under 1%.
HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

FREQUENT_MIN_SUPPORT = 0.01
FREQUENT_MAX_ERROR = 0.001

_SKETCH_SHARDS = 256


def _hll_sketch_sql(expression: str) -> str:
    return f"hll_sketch_agg({expression}, {HLL_PRECISION})"


def approx_technique_reach(alerts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count facts exactly and estimate distinct alerts, devices and file hashes per technique."""
    distinct_count_exprs = {
        "approx_alerts": "id",
        "approx_devices": "device_id",
        "approx_hashes": "lower(threat_indicators_sha256)",
    }
    return (
        enrich_alerts(ttp_tokens(alerts), facts_per_token(catalog))
        .groupBy("technique_id")
        .agg(
            expr("sum(weight) AS n_facts"),
            *(
                expr(f"hll_sketch_estimate({_hll_sketch_sql(expression)}) AS {alias}")
                for alias, expression in distinct_count_exprs.items()
            ),
        )
    )


def daily_device_sketches(facts: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of device ids per tactic and ``create_date``."""
    return (
        facts.dropna(subset=["tactic", "device_id", "create_time"])
        .groupBy("tactic", utc_date("create_time").alias("create_date"))
        .agg(expr(f"{_hll_sketch_sql('device_id')} AS sketch"))
    )


def estimate_lookback_devices(
    sketches: DataFrame, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Estimate distinct devices per tactic, daily and over a rolling window of ``days`` days."""
    window_spec = f"PARTITION BY tactic ORDER BY unix_date(create_date) RANGE {days - 1} PRECEDING"
    return sketches.selectExpr(
        "tactic",
        "create_date",
        "hll_sketch_estimate(sketch) AS devices_1d",
        f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({window_spec})) AS devices_{days}d",
    )


def approx_detection_delay(alerts: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 detection delay per organisation and alert type.

    The delay is the time in seconds from first event to alert creation. Negative delays are caused
    by device clock skew and are excluded.
    """
    delay_micros = "unix_micros(create_time) - unix_micros(first_event_time)"
    delay = expr(f"({delay_micros}) / {SECOND} AS delay")
    quantiles = f"percentile_approx(delay, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    return (
        current_alerts(alerts, "org_key", "type", delay)
        .filter("delay >= 0")
        .groupBy("org_key", "type")
        .agg(expr("count(*) AS n_alerts"), expr(f"{quantiles} AS quantiles"))
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] AS p50_seconds",
            "quantiles[1] AS p90_seconds",
            "quantiles[2] AS p99_seconds",
        )
    )


def frequent_indicator_hashes(
    alerts: DataFrame,
    min_support: float = FREQUENT_MIN_SUPPORT,
    max_error: float = FREQUENT_MAX_ERROR,
) -> DataFrame:
    """Find the file hashes that account for at least ``min_support`` of all indicators.

    Counts are accurate to within ``max_error`` times the total. Most hashes are rare, so exact
    counts would shuffle nearly all of them. Each task keeps a frequent-items sketch instead, and
    the sketches are merged in shards to avoid a single-task bottleneck.
    """
    # A sketch that tracks k items overcounts by under 3/k of its input, and omits only items below
    # twice that. Using k = 12 / max_error keeps the total error across shards within max_error / 2.
    max_items = int(12 / max_error)
    shards = (
        indicator_hashes(alerts)
        .selectExpr("sha256", f"spark_partition_id() % {_SKETCH_SHARDS} AS shard")
        .groupBy("shard")
        .agg(
            expr(f"approx_top_k(sha256, {max_items}, {max_items}) AS items"),
            expr("count(*) AS n"),
        )
    )
    # Append each shard's total to its items as a sentinel row with a null hash.
    counts = checkpoint(
        shards.selectExpr(
            "inline(array_append(items, struct(string(NULL) AS item, n AS count))) AS (sha256, n)"
        )
        .groupBy("sha256")
        .agg(expr("sum(n) AS approx_count"))
    )
    total = counts.filter("sha256 IS NULL").select("approx_count").scalar()
    return (
        counts.filter("sha256 IS NOT NULL")
        .withColumn("n_total", total)
        .filter(f"approx_count >= {min_support - max_error / 2}D * n_total")
    )
