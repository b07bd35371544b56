"""Queries for technique co-occurrence, device similarity and alert similarity."""

from pyspark.sql import DataFrame, SparkSession

from tacticmap.functions.labels import join_values
from tacticmap.operators import patterns, similarity, threat_groups
from tacticmap.plans.inputs import alerts_and_catalog
from tacticmap.plans.shared_sql import CURRENT_FACTS_CTE
from tacticmap.sources.stored import read_table


def technique_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and lift for technique pairs that co-occur in an alert."""
    return patterns.technique_cooccurrence(*alerts_and_catalog(spark, data_dir))


TECHNIQUE_COOCCURRENCE_SQL = f"""
WITH {CURRENT_FACTS_CTE},
counted AS (
    SELECT id, technique_id, count(*) OVER (PARTITION BY technique_id) AS n FROM alert_techniques
)
SELECT a.technique_id AS technique_a, b.technique_id AS technique_b, count(*) AS n_both,
       a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(DISTINCT id) FROM counted) / (a.n * b.n) AS lift
FROM counted AS a JOIN counted AS b ON a.id = b.id AND a.technique_id < b.technique_id
GROUP BY a.technique_id, b.technique_id, a.n, b.n
"""


def technique_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank techniques by centrality in the co-occurrence graph."""
    return patterns.technique_centrality(*alerts_and_catalog(spark, data_dir))


def frequent_technique_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of techniques within alerts, with no limit on itemset size."""
    itemsets = patterns.frequent_technique_sets(*alerts_and_catalog(spark, data_dir))
    return itemsets.withColumn("technique_ids", join_values("technique_ids", ","))


FREQUENT_TECHNIQUE_SETS_SQL = f"""
WITH RECURSIVE {CURRENT_FACTS_CTE},
held AS MATERIALIZED (
    SELECT id, technique_id, count(DISTINCT id) OVER () AS total FROM alert_techniques
),
grown AS (
    SELECT id, [technique_id] AS members, total FROM held
    UNION ALL
    SELECT id, list_append(members, technique_id) AS longer, held.total
    FROM grown JOIN held USING (id) WHERE technique_id > members[-1]
    QUALIFY count(*) OVER (PARTITION BY longer) >= greatest(3, held.total / 500)
)
SELECT array_to_string(members, ',') AS technique_ids, len(members)::INTEGER AS set_size,
       count(*) AS n_alerts, count(*) / max(total) AS support
FROM grown WHERE len(members) >= 2 GROUP BY members
"""


def similar_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return device pairs in an organisation whose technique sets have high Jaccard similarity."""
    return similarity.similar_devices(*alerts_and_catalog(spark, data_dir))


SIMILAR_DEVICES_SQL = f"""
WITH {CURRENT_FACTS_CTE},
profiles AS (
    SELECT org_key, device_id, list(DISTINCT technique_id) AS seen FROM alert_techniques
    WHERE device_id IS NOT NULL GROUP BY ALL HAVING len(seen) >= 5
)
SELECT a.org_key, a.device_id AS device_a, b.device_id AS device_b,
       len(list_intersect(a.seen, b.seen))::INTEGER AS n_shared,
       n_shared / (len(a.seen) + len(b.seen) - n_shared) AS similarity
FROM profiles AS a JOIN profiles AS b ON a.org_key = b.org_key AND a.device_id < b.device_id
WHERE 10 * n_shared >= 7 * (len(a.seen) + len(b.seen) - n_shared)
"""


def similar_alert_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each current alert to a group of alerts that describe the same threat."""
    return threat_groups.similar_alert_groups(read_table(spark, data_dir, "alerts"))
