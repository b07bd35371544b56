"""Technique coverage of the layers, including gaps and their causes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_set,
    exists,
    explode,
    expr,
    transform,
    when,
)

from tacticmap.functions.techniques import (
    TOKEN_MARKER,
    alert_tokens,
    extract_subtechnique,
    distinct_technique_ids,
)
from tacticmap.operators.catalog import (
    drop_revoked,
    facts_per_token,
    revoked_successors,
    technique_tactic_bridge,
    usable_techniques,
)
from tacticmap.operators.enrich import (
    explode_alert_technique_ids,
    alert_technique_sets,
    alert_techniques,
    ttp_tokens,
)
from tacticmap.operators.versions import current_alerts
from tacticmap.operators.watchlist import report_techniques
from tacticmap.schemas import ANALYTICS, HIGH_SEVERITY, WATCHLIST
from tacticmap.workspace import materialize

# Maps each `device_os` to its layer platform.
PLATFORM_OF_OS = {"WINDOWS": "windows", "LINUX": "linux", "MAC": "macOS"}
OTHER_PLATFORM = "other"


def _with_membership_flag(
    df: DataFrame, lookup: DataFrame, flag_column: str
) -> DataFrame:
    """Add ``flag_column``: whether the row has a match in ``lookup``, joined on all its columns."""
    flagged_keys = lookup.distinct().selectExpr("*", f"true AS {flag_column}")
    joined = df.join(flagged_keys, lookup.columns, "left")
    return joined.selectExpr(*df.columns, f"{flag_column} IS TRUE AS {flag_column}")


def combined_coverage(
    alerts: DataFrame, catalog: DataFrame, reports: DataFrame
) -> DataFrame:
    """Count current analytics and watchlist alerts per organisation and technique.

    ``seen_by`` gives the alert types that detected the technique. Alerts are pre-aggregated by code
    or report before any join to avoid hot keys.
    """
    codes = when(
        col("type") == ANALYTICS, distinct_technique_ids(alert_tokens())
    ).alias("codes")
    report_id = expr(f"if(type = '{WATCHLIST}', report_id, NULL) AS report_id")
    counts = (
        current_alerts(alerts, "org_key", codes, report_id)
        .selectExpr("org_key", "report_id", "explode_outer(codes) AS code")
        .groupBy("org_key", "report_id", "code")
        .count()
    )
    usable_codes = usable_techniques(catalog).selectExpr("technique_id AS code")
    return (
        _with_membership_flag(counts, usable_codes, "usable")
        .join(report_techniques(reports), "report_id", "left")
        .filter("usable OR technique_id IS NOT NULL")
        .groupBy("org_key", expr("coalesce(code, technique_id) AS technique_id"))
        .agg(
            expr("sum(if(usable, count, 0)) AS analytics_alerts"),
            expr("sum(if(usable, 0, count)) AS watchlist_alerts"),
        )
        .selectExpr(
            "*",
            """CASE WHEN watchlist_alerts = 0 THEN 'analytics'
                    WHEN analytics_alerts = 0 THEN 'watchlist'
                    ELSE 'both' END AS seen_by""",
        )
    )


def tactic_coverage_gaps(alerts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the share of techniques observed and the ``unseen_ids`` per organisation and tactic.

    Every collected id array is a subset of the catalog's ids, so its size is bounded.
    """
    tactics = (
        technique_tactic_bridge(catalog)
        .filter("tactic IS NOT NULL AND technique_id IS NOT NULL")
        .groupBy("tactic")
        .agg(expr("sort_array(collect_set(technique_id)) AS listed"))
        .agg(expr("collect_list(struct(tactic, listed))"))
    )
    # Union with all org keys to include organisations that have no matching alerts.
    org_techniques = (
        alert_techniques(alerts, catalog, "org_key")
        .select("org_key", "technique_id")
        .unionByName(alerts.select("org_key"), allowMissingColumns=True)
        .distinct()
        .groupBy("org_key")
        .agg(expr("collect_list(technique_id) AS seen"))
    )
    return (
        org_techniques.withColumn("tactics", tactics.scalar())
        .selectExpr("org_key", "seen", "inline(tactics)")
        .selectExpr(
            "org_key",
            "tactic",
            "bigint(size(listed)) AS n_techniques",
            "bigint(size(array_intersect(listed, seen))) AS n_seen",
            "n_seen / n_techniques AS coverage",
            "array_except(listed, seen) AS unseen_ids",
        )
    )


def omitted_alerts(alerts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count current analytics alerts included in and omitted from the reports, per organisation.

    ``outcome`` is either included or the reason for omission: no_indicators, no_tokens,
    no_technique_token or unmatched.
    """
    tokens = alert_tokens()
    cause = (
        when(exists(tokens, lambda token: token.contains(TOKEN_MARKER)), "unmatched")
        .when(exists(tokens, lambda token: token.isNotNull()), "no_technique_token")
        .when(expr("array_size(threat_indicators.ttps) > 0"), "no_tokens")
        .otherwise("no_indicators")
    )
    return (
        alert_technique_sets(
            alerts, catalog, "org_key", "severity", cause.alias("cause")
        )
        .groupBy(
            "org_key", expr("if(size(technique_ids) > 0, 'included', cause) AS outcome")
        )
        .agg(
            expr("count(*) AS n_alerts"),
            expr(f"count_if(severity >= {HIGH_SEVERITY}) AS n_high"),
        )
        .selectExpr(
            "*", "n_alerts / sum(n_alerts) OVER (PARTITION BY org_key) AS share"
        )
    )


def unmatched_ttp_tokens(alerts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each distinct token that produces no fact, with its ``code``, ``cause`` and counts."""
    causes_by_code = catalog.groupBy(expr("technique_id AS code")).agg(
        expr("""CASE WHEN bool_or(revoked) THEN 'revoked'
                    WHEN bool_or(x_mitre_is_subtechnique) THEN 'subtechnique'
                    ELSE 'flag_missing' END AS cause""")
    )
    return (
        ttp_tokens(alerts)
        .selectExpr("id", "threat_indicators_ttps AS token", "mitre_technique AS code")
        .filter("token IS NOT NULL")
        .join(usable_techniques(catalog), expr("code = technique_id"), "left_anti")
        .groupBy("token", "code")
        .agg(expr("count(*) AS n_occurrences"), expr("count(DISTINCT id) AS n_alerts"))
        .join(causes_by_code, "code", "left")
        .selectExpr(
            "token",
            "code",
            "coalesce(cause, if(code IS NULL, 'no_code', 'unknown_id')) AS cause",
            "n_occurrences",
            "n_alerts",
        )
    )


def catalog_release_impact(
    alerts: DataFrame, old: DataFrame, new: DataFrame
) -> DataFrame:
    """Compare each technique's score under two catalogs in a single pass over the alerts."""
    counts = ttp_tokens(alerts).groupBy(expr("mitre_technique AS technique_id")).count()
    return (
        counts.join(
            facts_per_token(old).withColumnRenamed("weight", "old"),
            "technique_id",
            "left",
        )
        .join(
            facts_per_token(new).withColumnRenamed("weight", "new"),
            "technique_id",
            "left",
        )
        .filter("old IS NOT NULL OR new IS NOT NULL")
        .selectExpr(
            "technique_id",
            "count * coalesce(old, 0) AS old_score",
            "count * coalesce(new, 0) AS new_score",
            "new_score - old_score AS delta",
        )
    )


def subtechnique_scores(alerts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count tokens and current alerts per sub-technique.

    Layers either drop sub-techniques or roll them up into the parent technique.
    """
    subtechnique_ids = array_compact(
        transform(alert_tokens(), extract_subtechnique)
    ).alias("named")
    scores = (
        current_alerts(alerts, subtechnique_ids, alert_type=ANALYTICS)
        .selectExpr("id", "explode(named) AS subtechnique_id")
        .groupBy(
            "subtechnique_id",
            expr("substring_index(subtechnique_id, '.', 1) AS parent_id"),
        )
        .agg(expr("count(*) AS n_tokens"), expr("count(DISTINCT id) AS n_alerts"))
    )
    active_subtechniques = drop_revoked(catalog).filter("x_mitre_is_subtechnique")
    return _with_membership_flag(
        scores,
        active_subtechniques.selectExpr("technique_id AS subtechnique_id"),
        "in_catalog",
    )


def platform_layer_scores(alerts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count alerts and devices per platform and technique, flagging pairs listed in the catalog."""
    cases = " ".join(
        f"WHEN '{os}' THEN '{platform}'" for os, platform in PLATFORM_OF_OS.items()
    )
    platform = expr(f"CASE device_os {cases} ELSE '{OTHER_PLATFORM}' END AS platform")
    scores = (
        alert_techniques(alerts, catalog, platform, "device_id")
        .groupBy("platform", "technique_id")
        .agg(
            expr("count(*) AS n_alerts"), expr("count(DISTINCT device_id) AS n_devices")
        )
    )
    expected_pairs = usable_techniques(catalog).selectExpr(
        "technique_id", "explode(platform) AS platform"
    )
    return _with_membership_flag(scores, expected_pairs, "expected")


def revoked_technique_successors(alerts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return revoked ids that current alerts still reference, with successor and ``n_alerts``."""
    alert_counts = (
        explode_alert_technique_ids(alerts)
        .groupBy("technique_id")
        .agg(expr("count(*) AS n_alerts"))
    )
    return revoked_successors(catalog).join(alert_counts, "technique_id")


def org_peer_benchmark(alerts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the ``share`` of affected devices for each organisation and observed technique.

    Also returns the technique's ``median_share`` across all organisations, including unaffected
    ones, and the organisation's ``share_rank``, where 1 is the most affected.
    """
    technique_sets = alert_technique_sets(
        alerts, catalog, "org_key", "device_id"
    ).dropna(subset="device_id")
    # Every device is also counted under a null technique to get its organisation's device total.
    counts = materialize(
        technique_sets.selectExpr(
            "*", "explode(array_append(technique_ids, NULL)) AS technique_id"
        )
        .groupBy("org_key", "technique_id")
        .agg(expr("count(DISTINCT device_id) AS n_affected"))
    )
    observed_ids = counts.agg(collect_set("technique_id")).scalar()
    technique_window = "PARTITION BY technique_id"
    return (
        counts.filter("technique_id IS NULL")
        .select("org_key", expr("n_affected AS n_devices"), observed_ids.alias("seen"))
        .withColumn("technique_id", explode("seen"))
        .join(counts, ["org_key", "technique_id"], "left")
        .fillna({"n_affected": 0})
        .selectExpr("* EXCEPT (seen)", "n_affected / n_devices AS share")
        .selectExpr(
            "*",
            f"percentile(share, 0.5) OVER ({technique_window}) AS median_share",
            f"bigint(rank() OVER ({technique_window} ORDER BY share DESC)) AS share_rank",
        )
    )
