"""Time-series trends of current alerts by UTC creation date.

Alerts are aggregated before window functions are applied, so the window input is bounded by the
number of techniques times the number of days.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tacticmap.functions.times import utc_date
from tacticmap.operators.enrich import alert_tactics, alert_techniques
from tacticmap.operators.search import filter_created
from tacticmap.operators.versions import filter_recent_versions

SPIKE_HISTORY_DAYS = 14
SPIKE_FACTOR = 3
SPIKE_MIN_ALERTS = 5


def weekly_layer_diff(
    alerts: DataFrame, catalog: DataFrame, week_start: date
) -> DataFrame:
    """Compare week-over-week alert counts per organisation and technique.

    The current week begins on ``week_start``. ``trend`` is one of new, gone, up, down or same.
    """
    start = week_start - timedelta(days=7)
    end = week_start + timedelta(days=7)
    recent_versions = filter_recent_versions(alerts, filter_created(alerts, start, end))
    technique_alerts = alert_techniques(
        recent_versions, catalog, "org_key", "create_time"
    )
    alerts_in_range = filter_created(technique_alerts, start, end)
    return (
        alerts_in_range.withColumn("is_current", utc_date("create_time") >= week_start)
        .groupBy("org_key", "technique_id")
        .agg(
            expr("count_if(NOT is_current) AS previous_alerts"),
            expr("count_if(is_current) AS current_alerts"),
        )
        .selectExpr(
            "*",
            """CASE WHEN previous_alerts = 0 THEN 'new'
                    WHEN current_alerts = 0 THEN 'gone'
                    WHEN current_alerts > previous_alerts THEN 'up'
                    WHEN current_alerts < previous_alerts THEN 'down'
                    ELSE 'same' END AS trend""",
        )
    )


def daily_tactic_counts(alerts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count alerts per tactic and ``create_date``, omitting dates with no alerts."""
    return (
        alert_tactics(alerts, catalog, utc_date("create_time").alias("create_date"))
        .filter("create_date IS NOT NULL")
        .groupBy("tactic", "create_date")
        .agg(expr("count(*) AS n_alerts"))
    )


def daily_tactic_trend(alerts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return zero-filled daily alert counts per tactic, with a rolling seven-day total."""
    series = (
        daily_tactic_counts(alerts, catalog)
        .groupBy("tactic")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(create_date, n_alerts))) AS counts"
            ),
            expr("min(create_date) AS first_date"),
            expr("max(create_date) AS last_date"),
        )
        .selectExpr(
            "*", "sequence(min(first_date) OVER (), max(last_date) OVER ()) AS dates"
        )
    )
    rolling_window = "PARTITION BY tactic ORDER BY create_date ROWS 6 PRECEDING"
    return (
        series.selectExpr("tactic", "counts", "explode(dates) AS create_date")
        .selectExpr(
            "tactic", "create_date", "coalesce(counts[create_date], 0) AS n_alerts"
        )
        .selectExpr("*", f"sum(n_alerts) OVER ({rolling_window}) AS alerts_7d")
    )


def technique_spikes(
    alerts: DataFrame,
    catalog: DataFrame,
    history_days: int = SPIKE_HISTORY_DAYS,
    factor: float = SPIKE_FACTOR,
    min_alerts: int = SPIKE_MIN_ALERTS,
) -> DataFrame:
    """Detect spikes in each technique's daily alert count.

    A spike is a count of at least ``min_alerts`` and at least ``factor`` times the ``baseline``,
    which is the mean over the preceding ``history_days``, including days with no alerts. Dates too
    close to the start of the data to have a full lookback window are excluded.
    """
    baseline_window = (
        "PARTITION BY technique_id ORDER BY unix_date(create_date)"
        f" RANGE BETWEEN {history_days} PRECEDING AND 1 PRECEDING"
    )
    return (
        alert_techniques(alerts, catalog, utc_date("create_time").alias("create_date"))
        .filter("create_date IS NOT NULL")
        .groupBy("technique_id", "create_date")
        .agg(expr("count(*) AS n_alerts"))
        .selectExpr(
            "*", "datediff(create_date, min(create_date) OVER ()) AS days_of_data"
        )
        .selectExpr(
            "*", f"coalesce(sum(n_alerts) OVER ({baseline_window}), 0) AS earlier"
        )
        .filter(f"days_of_data >= {history_days} AND n_alerts >= {min_alerts}")
        .filter(f"n_alerts * {history_days} >= {factor} * earlier")
        .selectExpr(
            "technique_id",
            "create_date",
            "n_alerts",
            f"earlier / {history_days} AS baseline",
        )
    )
