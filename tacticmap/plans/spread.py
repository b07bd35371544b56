"""Queries for file hash prevalence and device connectivity through shared hashes and accounts."""

from pyspark.sql import DataFrame, SparkSession

from tacticmap.operators import spread
from tacticmap.plans.inputs import alerts_and_catalog
from tacticmap.plans.shared_sql import CURRENT_FACTS_CTE
from tacticmap.sources.stored import read_table

# links: bidirectional edges between the devices in each `shared` row that has 2 to 5 devices.
_LINKS_CTE = """
links AS MATERIALIZED (
    SELECT DISTINCT src, unnest(devices) AS dst
    FROM (SELECT devices, unnest(devices) AS src FROM shared WHERE len(devices) BETWEEN 2 AND 5)
)"""


def hash_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prevalence, first-seen time and technique count of each indicator file hash."""
    return spread.hash_prevalence(*alerts_and_catalog(spark, data_dir))


HASH_PREVALENCE_SQL = f"""
WITH {CURRENT_FACTS_CTE}
SELECT lower(indicator.sha256) AS sha256, count(DISTINCT id) AS n_alerts,
       count(DISTINCT device_id) AS n_devices, count(DISTINCT org_key) AS n_orgs,
       min(first_event_time) AS first_seen, count(DISTINCT technique_id) AS n_techniques
FROM tokens LEFT JOIN usable ON code = technique_id WHERE indicator.sha256 IS NOT NULL GROUP BY ALL
"""


def shared_hash_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible campaigns as connected components of devices sharing rare indicator hashes."""
    return spread.shared_hash_device_groups(read_table(spark, data_dir, "alerts"))


SHARED_HASH_DEVICE_GROUPS_SQL = f"""
WITH RECURSIVE shared AS (
    SELECT list(DISTINCT device_id) AS devices
    FROM (SELECT device_id, unnest(threat_indicators) AS indicator FROM alerts)
    WHERE device_id IS NOT NULL AND indicator.sha256 IS NOT NULL GROUP BY lower(indicator.sha256)
), {_LINKS_CTE},
reached AS (
    SELECT src AS device_id, src AS origin FROM links
    UNION SELECT dst, origin FROM reached JOIN links ON src = device_id WHERE origin < dst
)
SELECT device_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY device_id
"""


def shared_account_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return devices reachable via shared accounts from devices with maximum-severity alerts."""
    return spread.shared_account_reach(read_table(spark, data_dir, "alerts"))


SHARED_ACCOUNT_REACH_SQL = f"""
WITH RECURSIVE shared AS (
    SELECT list(DISTINCT device_id) AS devices FROM alerts
    WHERE device_id IS NOT NULL AND device_username != ''
    GROUP BY org_key,
             translate(device_username, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
), {_LINKS_CTE},
reached(device_id, hops, source_device_id) USING KEY (device_id) AS (
    SELECT DISTINCT device_id, 0, device_id FROM alerts
    WHERE severity >= 10 AND device_id IS NOT NULL
    UNION ALL
    SELECT dst, hops + 1, min(source_device_id) FROM reached JOIN links ON src = device_id
    WHERE dst NOT IN (SELECT device_id FROM recurring.reached) GROUP BY dst, hops
)
SELECT * FROM reached
"""
