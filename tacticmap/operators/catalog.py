"""Filter the technique catalog and compare catalog versions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer, expr

from tacticmap.workspace import materialize


def drop_revoked(catalog: DataFrame) -> DataFrame:
    """Filter out revoked entries."""
    return catalog.filter("revoked IS NOT TRUE")


def drop_subtechniques(catalog: DataFrame) -> DataFrame:
    """Filter out sub-techniques and entries whose sub-technique flag is null."""
    return catalog.filter("NOT x_mitre_is_subtechnique")


def usable_techniques(catalog: DataFrame) -> DataFrame:
    """Return the active, top-level entries. Alerts are matched only against these."""
    return drop_subtechniques(drop_revoked(catalog))


def project_catalog(catalog: DataFrame) -> DataFrame:
    """Select the four catalog columns used to enrich alerts."""
    return catalog.selectExpr("matrix", "tactic", "technique", "technique_id")


def explode_tactics(catalog: DataFrame) -> DataFrame:
    """Explode to one row per entry and tactic; entries without tactics get a null-tactic row."""
    return catalog.withColumn("tactic", explode_outer("tactic"))


def technique_tactic_bridge(catalog: DataFrame) -> DataFrame:
    """Return one row per usable entry and tactic. Duplicates are kept and each matches in joins."""
    return explode_tactics(project_catalog(usable_techniques(catalog)))


def facts_per_token(catalog: DataFrame) -> DataFrame:
    """Return each technique id's ``weight``: the number of fact rows per matching token."""
    bridge = technique_tactic_bridge(catalog)
    return bridge.groupBy("technique_id").agg(expr("count(*) AS weight"))


def compare_catalogs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``status``, ``renamed`` and ``tactics_changed`` per technique id in either catalog.

    The status is added, removed, revoked (newly) or kept. Entries are grouped by id, and their
    names and tactics are compared as sets.
    """

    def summarize_techniques(catalog: DataFrame, alias: str) -> DataFrame:
        summary_sql = f"""struct(
            sort_array(collect_set(technique)) AS names,
            sort_array(collect_set(tactic)) AS tactics,
            bool_or(revoked IS TRUE) AS revoked) AS {alias}"""
        entries = explode_tactics(catalog.filter("technique_id IS NOT NULL"))
        return entries.groupBy("technique_id").agg(expr(summary_sql))

    return (
        summarize_techniques(old, "old")
        .join(summarize_techniques(new, "new"), "technique_id", "full")
        .selectExpr(
            "technique_id",
            """CASE WHEN old IS NULL THEN 'added'
                    WHEN new IS NULL THEN 'removed'
                    WHEN new.revoked AND NOT old.revoked THEN 'revoked'
                    ELSE 'kept' END AS status""",
            "old.names != new.names AS renamed",
            "old.tactics != new.tactics AS tactics_changed",
        )
    )


def revoked_successors(catalog: DataFrame) -> DataFrame:
    """Resolve each revoked id to its active ``successor_id`` and the number of ``hops`` to it.

    Both are null if the replacement chain has a cycle, ends at a revoked id or points outside the
    catalog. Pointer jumping doubles the path length in each iteration, so a chain of n ids takes
    log2(n) iterations.
    """
    techniques = materialize(
        catalog.filter("technique_id IS NOT NULL")
        .groupBy("technique_id")
        .agg(
            expr("bool_or(revoked IS TRUE) AS is_revoked"),
            expr("min(revoked_by) FILTER (WHERE revoked) AS target"),
        )
    )
    chains = techniques.filter("is_revoked").selectExpr(
        "technique_id", "target", "1L AS hops"
    )
    for _ in range(max(chains.count() - 1, 0).bit_length()):
        next_links = chains.selectExpr(
            "technique_id AS target", "struct(target, hops) AS onward"
        )
        chains = materialize(
            chains.join(next_links, "target", "left").selectExpr(
                "technique_id",
                "if(onward IS NULL, target, onward.target) AS target",
                "hops + coalesce(onward.hops, 0) AS hops",
            )
        )
    active_ids = techniques.filter("NOT is_revoked").selectExpr(
        "technique_id AS successor_id"
    )
    return chains.join(active_ids, expr("target = successor_id"), "left").selectExpr(
        "technique_id",
        "successor_id",
        "if(successor_id IS NULL, NULL, int(hops)) AS hops",
    )
