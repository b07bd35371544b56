"""Queries that aggregate the stored facts into chart data."""

from pyspark.sql import DataFrame, SparkSession

from tacticmap.functions.labels import join_values, list_score
from tacticmap.operators import charts
from tacticmap.plans.inputs import read_facts
from tacticmap.plans.shared_sql import FACTS_CTE


def count_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts per severity, ranked by ascending severity."""
    return charts.count_by_severity(read_facts(spark, data_dir))


COUNT_BY_SEVERITY_SQL = f"""
WITH {FACTS_CTE}
SELECT (row_number() OVER (ORDER BY severity))::INTEGER AS position, severity, count(*) AS count
FROM facts WHERE severity IS NOT NULL GROUP BY severity
"""


def count_by_tactic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts per tactic, ranked by ascending count."""
    return charts.count_by_tactic(read_facts(spark, data_dir))


COUNT_BY_TACTIC_SQL = f"""
WITH {FACTS_CTE}
SELECT (row_number() OVER (ORDER BY count(*), tactic))::INTEGER AS position,
       tactic, count(*) AS count
FROM facts WHERE tactic IS NOT NULL GROUP BY tactic
"""


def count_by_technique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts per technique name, ranked by ascending count."""
    return charts.count_by_technique(read_facts(spark, data_dir))


COUNT_BY_TECHNIQUE_SQL = f"""
WITH {FACTS_CTE}
SELECT (row_number() OVER (ORDER BY count(*), technique))::INTEGER AS position,
       technique, count(*) AS count
FROM facts WHERE technique IS NOT NULL GROUP BY technique
"""


def tactic_radar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tactics and their counts as two aligned, comma-separated series."""
    series = charts.tactic_radar_series(read_facts(spark, data_dir))
    return series.select(
        list_score("tactics").alias("n_tactics"),
        join_values("tactics", ",").alias("tactics"),
        join_values(series["counts"].cast("array<string>"), ",").alias("counts"),
    )


TACTIC_RADAR_SERIES_SQL = f"""
SELECT count(*)::INTEGER AS n_tactics,
       coalesce(string_agg(tactic, ',' ORDER BY position), '') AS tactics,
       coalesce(string_agg(count, ',' ORDER BY position), '') AS counts
FROM ({COUNT_BY_TACTIC_SQL})
"""


def tactic_severity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts, distinct alerts and distinct devices over a cube of tactic and severity."""
    return charts.tactic_severity_totals(read_facts(spark, data_dir))


TACTIC_SEVERITY_TOTALS_SQL = f"""
WITH {FACTS_CTE}
SELECT ['both', 'tactic', 'severity', 'total'][grouping(tactic, severity) + 1] AS level,
       tactic, severity, count(*) AS n_facts, count(DISTINCT id) AS n_alerts,
       count(DISTINCT device_id) AS n_devices
FROM facts GROUP BY CUBE (tactic, severity) HAVING count(*) > 0
"""
