"""Time-series analysis of stored alerts: weekly and daily trends, and device event sequences."""

from pyspark.sql import DataFrame, SparkSession

from tacticmap.operators import timelines, trends
from tacticmap.plans.inputs import WEEK_START, alerts_and_catalog
from tacticmap.plans.shared_sql import CURRENT_ALERTS_CTE, CURRENT_FACTS_CTE
from tacticmap.sources.stored import read_table


def weekly_layer_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest and previous weeks' alert counts per organisation and technique."""
    return trends.weekly_layer_diff(*alerts_and_catalog(spark, data_dir), WEEK_START)


WEEKLY_LAYER_DIFF_SQL = f"""
WITH {CURRENT_FACTS_CTE}
SELECT org_key, technique_id, count(*) FILTER (create_date < '2024-02-19') AS previous_alerts,
       count(*) - previous_alerts AS current_alerts,
       CASE WHEN previous_alerts = 0 THEN 'new' WHEN current_alerts = 0 THEN 'gone'
            ELSE ['down', 'same', 'up'][sign(current_alerts - previous_alerts) + 2] END AS trend
FROM alert_techniques WHERE create_date BETWEEN '2024-02-12' AND '2024-02-25'
GROUP BY org_key, technique_id
"""


def daily_tactic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per tactic and day, with a rolling seven-day total."""
    return trends.daily_tactic_trend(*alerts_and_catalog(spark, data_dir))


DAILY_TACTIC_TREND_SQL = f"""
WITH {CURRENT_FACTS_CTE},
counts AS (
    SELECT tactic, create_date AS counted, count(*) AS n FROM alert_tactics
    WHERE create_date IS NOT NULL GROUP BY ALL
),
spread AS (
    SELECT *, unnest((SELECT generate_series(min(counted), max(counted), INTERVAL 1 DAY)
                      FROM counts))::DATE AS create_date
    FROM counts
)
SELECT tactic, create_date, sum(if(counted = create_date, n, 0))::BIGINT AS n_alerts,
       sum(if(create_date - counted BETWEEN 0 AND 6, n, 0))::BIGINT AS alerts_7d
FROM spread GROUP BY ALL
"""


def technique_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a technique's alert count spikes above its trailing 14-day baseline."""
    return trends.technique_spikes(*alerts_and_catalog(spark, data_dir))


TECHNIQUE_SPIKES_SQL = f"""
WITH {CURRENT_FACTS_CTE},
counts AS (
    SELECT technique_id, create_date, count(*) AS n_alerts FROM alert_techniques
    WHERE create_date IS NOT NULL GROUP BY ALL
),
judged AS (
    SELECT *, (SELECT coalesce(sum(n_alerts), 0) FROM counts AS past
               WHERE past.technique_id = counts.technique_id
                 AND counts.create_date - past.create_date BETWEEN 1 AND 14) AS earlier
    FROM counts WHERE create_date >= (SELECT min(create_date) + 14 FROM counts)
)
SELECT technique_id, create_date, n_alerts, earlier / 14 AS baseline
FROM judged WHERE n_alerts >= 5 AND 14 * n_alerts >= 3 * earlier
"""


def technique_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute technique transition probabilities for consecutive device alerts within an hour."""
    return timelines.technique_transitions(*alerts_and_catalog(spark, data_dir))


TECHNIQUE_TRANSITIONS_SQL = f"""
WITH {CURRENT_FACTS_CTE},
steps AS (
    SELECT device_id, lag(id) OVER device AS from_id, id AS to_id,
           epoch_us(first_event_time) - epoch_us(lag(first_event_time) OVER device) AS gap
    FROM (SELECT DISTINCT id, device_id, first_event_time FROM alert_techniques)
    WHERE device_id IS NOT NULL AND first_event_time IS NOT NULL
    WINDOW device AS (PARTITION BY device_id ORDER BY first_event_time, id)
)
SELECT a.technique_id AS from_technique, b.technique_id AS to_technique, count(*) AS n_transitions,
       count(DISTINCT steps.device_id) AS n_devices,
       count(*) / sum(count(*)) OVER (PARTITION BY a.technique_id) AS probability
FROM steps JOIN alert_techniques AS a ON a.id = from_id JOIN alert_techniques AS b ON b.id = to_id
WHERE gap <= 3600000000 GROUP BY a.technique_id, b.technique_id
"""


def watchlist_analytics_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate watchlist alerts with analytics alerts on the same device within ten minutes."""
    return timelines.watchlist_analytics_correlation(
        read_table(spark, data_dir, "alerts")
    )


WATCHLIST_ANALYTICS_CORRELATION_SQL = f"""
WITH {CURRENT_ALERTS_CTE}
SELECT w.id, count(a.id) AS n_neighbours, max(a.severity) AS max_severity,
       first(a.id ORDER BY abs(epoch_us(a.first_event_time) - epoch_us(w.first_event_time)), a.id)
           AS nearest_id
FROM current_alerts AS w LEFT JOIN current_alerts AS a
  ON a.type = 'CB_ANALYTICS' AND a.device_id = w.device_id
 AND abs(epoch_us(a.first_event_time) - epoch_us(w.first_event_time)) <= 600000000
WHERE w.type = 'WATCHLIST' GROUP BY w.id
"""
