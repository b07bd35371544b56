"""Coverage and gap analysis queries for the layers built from stored alerts."""

from pyspark.sql import DataFrame, SparkSession

from tacticmap.functions.labels import join_values
from tacticmap.operators import coverage
from tacticmap.plans.inputs import alerts_and_catalog
from tacticmap.plans.shared_sql import (
    CURRENT_FACTS_CTE,
    CATALOG_RELEASES_CTE,
    FACTS_CTE,
    REPORT_TECHNIQUES_CTE,
    build_facts_cte,
)
from tacticmap.sources.catalog_files import read_technique_catalog
from tacticmap.sources.stored import read_table, table_path


def combined_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organisation's techniques seen in analytics alerts, watchlist alerts or both."""
    reports = read_table(spark, data_dir, "reports")
    return coverage.combined_coverage(*alerts_and_catalog(spark, data_dir), reports)


COMBINED_COVERAGE_SQL = f"""
WITH {CURRENT_FACTS_CTE}, {REPORT_TECHNIQUES_CTE},
seen AS (
    SELECT org_key, technique_id, type FROM alert_techniques
    UNION ALL
    SELECT org_key, technique_id, type FROM current_alerts JOIN report_techniques USING (report_id)
    WHERE type = 'WATCHLIST'
)
SELECT org_key, technique_id, count(*) FILTER (type = 'CB_ANALYTICS') AS analytics_alerts,
       count(*) FILTER (type = 'WATCHLIST') AS watchlist_alerts,
       CASE WHEN watchlist_alerts = 0 THEN 'analytics' WHEN analytics_alerts = 0 THEN 'watchlist'
            ELSE 'both' END AS seen_by
FROM seen GROUP BY org_key, technique_id
"""


def tactic_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog coverage and unobserved techniques per organisation and tactic."""
    gaps = coverage.tactic_coverage_gaps(*alerts_and_catalog(spark, data_dir))
    return gaps.withColumn("unseen_ids", join_values("unseen_ids", ","))


TACTIC_COVERAGE_GAPS_SQL = f"""
WITH {CURRENT_FACTS_CTE},
grid AS (
    SELECT DISTINCT unnest((SELECT list(DISTINCT org_key) FROM alerts)) AS org_key,
           tactic, technique_id
    FROM bridge WHERE tactic IS NOT NULL AND technique_id IS NOT NULL
)
SELECT org_key, tactic, count(*) AS n_techniques, count(seen) AS n_seen,
       n_seen / n_techniques AS coverage,
       coalesce(string_agg(technique_id, ',' ORDER BY technique_id) FILTER (seen IS NULL), '')
           AS unseen_ids
FROM grid LEFT JOIN (SELECT DISTINCT org_key, technique_id, true AS seen FROM alert_techniques)
USING (org_key, technique_id) GROUP BY org_key, tactic
"""


def omitted_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count analytics alerts included in or omitted from layers, by organisation and cause."""
    return coverage.omitted_alerts(*alerts_and_catalog(spark, data_dir))


OMITTED_ALERTS_SQL = f"""
WITH {CURRENT_FACTS_CTE},
judged AS (
    SELECT org_key, severity,
           CASE WHEN id IN (SELECT id FROM facts) THEN 'included'
                WHEN id NOT IN (SELECT id FROM indicators) THEN 'no_indicators'
                WHEN id NOT IN (SELECT id FROM tokens WHERE token IS NOT NULL) THEN 'no_tokens'
                WHEN id NOT IN (SELECT id FROM tokens WHERE contains(token, 'MITRE_'))
                    THEN 'no_technique_token'
                ELSE 'unmatched' END AS outcome
    FROM current_alerts WHERE type = 'CB_ANALYTICS'
)
SELECT org_key, outcome, count(*) AS n_alerts, count(*) FILTER (severity >= 8) AS n_high,
       count(*) / sum(count(*)) OVER (PARTITION BY org_key) AS share
FROM judged GROUP BY org_key, outcome
"""


def unmatched_ttp_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens excluded from layers, with the reason each fails to match the catalog."""
    return coverage.unmatched_ttp_tokens(*alerts_and_catalog(spark, data_dir))


UNMATCHED_TTP_TOKENS_SQL = f"""
WITH {FACTS_CTE}
SELECT token, code,
       CASE WHEN code IS NULL THEN 'no_code'
            WHEN NOT EXISTS (FROM techniques WHERE technique_id = code) THEN 'unknown_id'
            WHEN EXISTS (FROM techniques WHERE technique_id = code AND revoked) THEN 'revoked'
            WHEN EXISTS (FROM techniques WHERE technique_id = code AND x_mitre_is_subtechnique)
                THEN 'subtechnique'
            ELSE 'flag_missing' END AS cause,
       count(*) AS n_occurrences, count(DISTINCT id) AS n_alerts
FROM tokens ANTI JOIN usable ON code = technique_id WHERE token IS NOT NULL GROUP BY token, code
"""


def catalog_release_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare technique scores between the stored catalog and the latest downloaded release."""
    latest_catalog = read_technique_catalog(
        spark, table_path(data_dir, "catalog_files")
    )
    return coverage.catalog_release_impact(
        *alerts_and_catalog(spark, data_dir), latest_catalog
    )


CATALOG_RELEASE_IMPACT_SQL = f"""
SELECT technique_id, coalesce(o.n, 0) AS old_score, coalesce(n.n, 0) AS new_score,
       new_score - old_score AS delta
FROM (WITH {FACTS_CTE} SELECT technique_id, count(*) AS n FROM facts GROUP BY ALL) AS o
FULL JOIN (WITH {CATALOG_RELEASES_CTE}, {build_facts_cte("alerts", "newest_catalog")}
           SELECT technique_id, count(*) AS n FROM facts GROUP BY ALL) AS n USING (technique_id)
"""


def subtechnique_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts for sub-techniques, which standard layers drop or roll up to the parent."""
    return coverage.subtechnique_scores(*alerts_and_catalog(spark, data_dir))


SUBTECHNIQUE_SCORES_SQL = f"""
WITH {CURRENT_FACTS_CTE},
named AS (
    SELECT id, rest[1:5] AS parent_id, rest[1:5] || '.' || rest[7:9] AS subtechnique_id
    FROM (SELECT id, token[instr(token, 'MITRE_') + 6:] AS rest
          FROM tokens WHERE contains(token, 'MITRE_'))
    WHERE regexp_matches(rest, '^T[0-9]{{4}}[._][0-9]{{3}}_')
)
SELECT subtechnique_id, parent_id, count(*) AS n_tokens, count(DISTINCT id) AS n_alerts,
       EXISTS (FROM techniques WHERE technique_id = subtechnique_id
               AND x_mitre_is_subtechnique AND revoked IS NOT TRUE) AS in_catalog
FROM named GROUP BY subtechnique_id, parent_id
"""


def platform_layer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts per platform and technique, flagging whether the catalog lists the pair."""
    return coverage.platform_layer_scores(*alerts_and_catalog(spark, data_dir))


PLATFORM_LAYER_SCORES_SQL = f"""
WITH {CURRENT_FACTS_CTE},
scores AS (
    SELECT CASE device_os WHEN 'WINDOWS' THEN 'windows' WHEN 'LINUX' THEN 'linux'
                          WHEN 'MAC' THEN 'macOS' ELSE 'other' END AS platform,
           technique_id, count(*) AS n_alerts, count(DISTINCT device_id) AS n_devices
    FROM alert_techniques GROUP BY ALL
)
SELECT *, EXISTS (FROM usable WHERE usable.technique_id = scores.technique_id
                  AND list_contains(usable.platform, scores.platform)) AS expected
FROM scores
"""


def revoked_technique_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve revoked techniques still referenced by alerts to their active successors."""
    return coverage.revoked_technique_successors(*alerts_and_catalog(spark, data_dir))


REVOKED_TECHNIQUE_SUCCESSORS_SQL = f"""
WITH RECURSIVE {CURRENT_FACTS_CTE},
withdrawn AS (
    SELECT technique_id, min(revoked_by) AS next_id FROM techniques
    WHERE revoked AND technique_id IS NOT NULL GROUP BY technique_id
),
chains AS (
    SELECT technique_id, next_id AS reached, 1 AS hops FROM withdrawn
    UNION ALL
    SELECT chains.technique_id, next_id, hops + 1
    FROM chains JOIN withdrawn ON reached = withdrawn.technique_id
    WHERE hops <= (SELECT count(*) FROM withdrawn)
),
successors AS (
    SELECT * FROM chains WHERE reached IN (SELECT technique_id FROM techniques)
    AND reached NOT IN (SELECT technique_id FROM withdrawn)
)
SELECT technique_id, reached AS successor_id, hops, count(DISTINCT id) AS n_alerts
FROM tokens JOIN withdrawn ON code = technique_id LEFT JOIN successors USING (technique_id)
GROUP BY ALL
"""


def org_peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each organisation's share of affected devices per technique against its peers."""
    return coverage.org_peer_benchmark(*alerts_and_catalog(spark, data_dir))


ORG_PEER_BENCHMARK_SQL = f"""
WITH {CURRENT_FACTS_CTE},
estates AS (
    SELECT org_key, count(DISTINCT device_id) AS n_devices FROM current_alerts
    WHERE type = 'CB_ANALYTICS' AND device_id IS NOT NULL GROUP BY org_key
),
affected AS (
    SELECT org_key, technique_id, count(DISTINCT device_id) AS n FROM alert_techniques
    WHERE device_id IS NOT NULL GROUP BY org_key, technique_id
),
shares AS (
    SELECT org_key, technique_id, n_devices, coalesce(n, 0) AS n_affected,
           coalesce(n, 0) / n_devices AS share
    FROM (SELECT *, unnest((SELECT list(DISTINCT technique_id) FROM affected)) AS technique_id
          FROM estates)
    LEFT JOIN affected USING (org_key, technique_id)
)
SELECT *, median(share) OVER (PARTITION BY technique_id) AS median_share,
       rank() OVER (PARTITION BY technique_id ORDER BY share DESC) AS share_rank
FROM shares
"""
