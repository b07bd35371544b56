"""Measure observed and potential threat spread across devices via shared files and accounts."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lower, struct, transform

from tacticmap.functions.techniques import distinct_technique_ids
from tacticmap.operators.catalog import usable_techniques
from tacticmap.operators.graphs import connected_components, find_nearest_sources
from tacticmap.operators.joins import join_salting_hot_keys
from tacticmap.operators.ordering import top_per_group
from tacticmap.operators.versions import current_alerts, mark_one_row_per_alert
from tacticmap.schemas import ANALYTICS, MAX_SEVERITY

# A file or account seen on more devices than this is too common to indicate a threat.
MAX_SHARED_DEVICES = 5


def indicator_hashes(alerts: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` and the lowercased ``sha256`` for each indicator with a non-null hash."""
    return (
        alerts.selectExpr(*columns, "explode(threat_indicators.sha256) AS sha256")
        .filter("sha256 IS NOT NULL")
        .selectExpr(*columns, "lower(sha256) AS sha256")
    )


def hash_prevalence(alerts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the prevalence of each indicator hash in the current analytics alerts.

    Returns alert, device, organisation and technique counts, and the first-seen time.
    """
    files = transform(
        "threat_indicators",
        lambda indicator: struct(
            lower(indicator["sha256"]).alias("sha256"),
            distinct_technique_ids(indicator["ttps"]).alias("codes"),
        ),
    )
    context_columns = ["org_key", "device_id", "first_event_time"]
    usable_ids = usable_techniques(catalog).select("technique_id")
    return (
        current_alerts(
            alerts, *context_columns, files.alias("files"), alert_type=ANALYTICS
        )
        .selectExpr("id", *context_columns, "inline(files)")
        .filter("sha256 IS NOT NULL")
        .selectExpr("*", "explode_outer(codes) AS code")
        .join(usable_ids, expr("code = technique_id"), "left")
        .transform(mark_one_row_per_alert, "sha256")
        .groupBy("sha256")
        .agg(
            expr("count_if(counted) AS n_alerts"),
            expr("count(DISTINCT device_id) AS n_devices"),
            expr("count(DISTINCT org_key) AS n_orgs"),
            expr("min(first_event_time) AS first_seen"),
            expr("count(DISTINCT technique_id) AS n_techniques"),
        )
    )


def find_rare_shared_keys(
    df: DataFrame, keys: Sequence[str], member_column: str, max_members: int
) -> DataFrame:
    """Return the keys with 2 to ``max_members`` distinct values of ``member_column``.

    The values are returned sorted in ``members``. At most ``max_members + 1`` are collected per
    key, which is enough to rule out a hot key.
    """
    memberships = (
        df.filter(f"{member_column} IS NOT NULL")
        .select(*keys, member_column)
        .distinct()
    )
    return (
        top_per_group(memberships, keys, [member_column], max_members + 1)
        .groupBy(*keys)
        .agg(expr(f"sort_array(collect_list({member_column})) AS members"))
        .filter(f"size(members) BETWEEN 2 AND {max_members}")
    )


def shared_hash_device_groups(
    alerts: DataFrame, max_devices: int = MAX_SHARED_DEVICES
) -> DataFrame:
    """Find possible campaigns: connected components of devices that share rare indicator hashes.

    Each group is identified by its smallest device id. Isolated devices are excluded.
    """
    shared_hashes = find_rare_shared_keys(
        indicator_hashes(alerts, "device_id"), ["sha256"], "device_id", max_devices
    )
    edges = shared_hashes.selectExpr("members[0] AS src", "explode(members) AS dst")
    devices = connected_components(edges).selectExpr(
        "node AS device_id", "component AS group_id"
    )
    group_sizes = devices.groupBy("group_id").agg(expr("count(*) AS group_size"))
    return join_salting_hot_keys(devices, group_sizes, "group_id")


def shared_account_reach(
    alerts: DataFrame,
    source_severity: int = MAX_SEVERITY,
    max_devices: int = MAX_SHARED_DEVICES,
) -> DataFrame:
    """Find devices reachable from source devices via accounts on at most ``max_devices`` devices.

    A source device has an alert of at least ``source_severity``. Returns the ``hops`` to the
    nearest source and its ``source_device_id``, breaking ties by smallest id. Account matching is
    case-insensitive for ASCII letters only.
    """
    logins = alerts.filter("device_username != ''").selectExpr(
        "org_key",
        f"translate(device_username, '{ascii_uppercase}', '{ascii_lowercase}') AS account",
        "device_id",
    )
    edges = (
        find_rare_shared_keys(logins, ["org_key", "account"], "device_id", max_devices)
        .selectExpr("members", "explode(members) AS src")
        .selectExpr("src", "explode(members) AS dst")
        .filter("src < dst")
    )
    source_alerts = alerts.filter(
        f"severity >= {source_severity} AND device_id IS NOT NULL"
    )
    reachable = find_nearest_sources(
        edges, source_alerts.selectExpr("device_id AS node")
    )
    return reachable.selectExpr(
        "node AS device_id", "hops", "source AS source_device_id"
    )
