"""Forecast alert volume for analyst capacity planning."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tacticmap.workspace import checkpoint

FORECAST_DAYS = 7
SEASON_DAYS = 56
LEVEL_DAYS = 28
TREND_DAYS = 14


def forecast_tactic_volume(
    daily: DataFrame, start: date, days: int = FORECAST_DAYS
) -> DataFrame:
    """Return ``forecast`` and ``actual`` alert counts per tactic for ``days`` days from ``start``.

    ``daily`` is the output of ``daily_tactic_counts``; the forecast uses only dates before
    ``start``. It is the product of the tactic's level, the weekday weight and the recent trend.
    Weights and trend are pooled across tactics. All three factors use medians, so that a past
    incident is not projected forward.
    """
    start_sql = f"DATE '{start.isoformat()}'"
    tactic_days = checkpoint(
        daily.selectExpr(
            "tactic", "n_alerts", f"datediff(create_date, {start_sql}) AS day"
        )
        .groupBy("tactic")
        .agg(
            expr("min(day) AS first_day"),
            expr("map_from_entries(collect_list(struct(day, n_alerts))) AS counts"),
        )
        .filter("first_day < 0")
        .selectExpr("*", f"greatest(min(first_day) OVER (), -{SEASON_DAYS}) AS since")
        .selectExpr("tactic", "counts", f"explode(sequence(since, {days - 1})) AS day")
        .selectExpr(
            "tactic", "day", "pmod(day, 7) AS weekday", "coalesce(counts[day], 0) AS n"
        )
    )
    history = tactic_days.filter("day < 0")
    daily_totals = history.groupBy("day", "weekday").agg(expr("sum(n) AS n"))
    weekday_weights = daily_totals.groupBy("weekday").agg(expr("median(n) AS weight"))

    def level_sql(lookback_days: int) -> str:
        return f"median(try_divide(n, weight)) FILTER (WHERE day >= -{lookback_days})"

    trend = daily_totals.join(weekday_weights, "weekday").agg(
        expr(
            f"coalesce(try_divide({level_sql(TREND_DAYS)}, {level_sql(LEVEL_DAYS)}), 1)"
        )
    )
    levels = (
        history.join(weekday_weights, "weekday")
        .groupBy("tactic")
        .agg(expr(f"{level_sql(LEVEL_DAYS)} AS level"), expr("avg(n) AS plain_mean"))
    )
    return (
        tactic_days.filter("day >= 0")
        .join(levels, "tactic")
        .join(weekday_weights, "weekday", "left")
        .withColumn("trend", trend.scalar())
        .selectExpr(
            "tactic",
            f"date_add({start_sql}, day) AS create_date",
            "n AS actual",
            "coalesce(level * weight * trend, plain_mean) AS forecast",
        )
    )
