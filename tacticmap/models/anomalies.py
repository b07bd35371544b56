"""Detect days on which a device deviates from both its own history and its peers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tacticmap.functions.times import utc_date
from tacticmap.operators.enrich import alert_technique_sets
from tacticmap.operators.joins import join_to_aggregate
from tacticmap.workspace import materialize

HISTORY_DAYS = 28

# Pseudo-observations that smooth a device's technique history towards the peer distribution.
PRIOR_OBSERVATIONS = 10

# Low-volume pseudo-devices added to a day's typical volume, so that no single device determines it.
PRIOR_DEVICES = 3

_DEVICE_KEY = ["org_key", "device_id"]
_DEVICE_DAY_KEY = [*_DEVICE_KEY, "create_date"]
_ORG_DAY_KEY = ["org_key", "create_date"]


def unusual_device_days(
    alerts: DataFrame, catalog: DataFrame, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Compute an anomaly score for each device and UTC date with current analytics alerts.

    Each day is compared with two baselines. The *peer* baseline is the typical activity that day
    of the organisation's other devices with alerts. The *own* baseline is the device's activity in
    the previous ``history_days``, with its volume scaled to the organisation's level that day.

    Each baseline gives a surprise score for volume (a Poisson log-likelihood ratio, counted only
    above the expected volume) and one for the technique distribution (KL divergence). ``score`` is
    the harmonic mean of the own and peer totals, so neither a consistently noisy device nor an
    organisation-wide spike ranks high. ``odd_technique_id`` is the technique that contributes most
    to the divergence from the device's own baseline.
    """
    # The appended null technique produces a row with the total alert count.
    create_date = utc_date("create_time").alias("create_date")
    counts = materialize(
        alert_technique_sets(alerts, catalog, *_DEVICE_KEY, create_date)
        .filter("device_id IS NOT NULL AND create_date IS NOT NULL")
        .selectExpr("*", "explode(array_append(technique_ids, NULL)) AS technique_id")
        .groupBy(*_DEVICE_DAY_KEY, "technique_id")
        .agg(expr("count(*) AS n"), expr("sum(size(technique_ids)) AS sightings"))
    )
    volumes = counts.filter("technique_id IS NULL").drop("technique_id")
    technique_counts = counts.filter("technique_id IS NOT NULL").drop("sightings")
    device_days = _with_volume_anomaly_scores(
        volumes.withColumnRenamed("n", "n_alerts"), history_days
    )

    volume_cols = ("n_alerts", "own_expected", "peer_expected")
    own, peer = (
        f"({side}_volume_surprise + {side}_mix_surprise)" for side in ("own", "peer")
    )
    return (
        _with_kl_divergence_terms(device_days, technique_counts, history_days)
        .groupBy(
            *_DEVICE_DAY_KEY,
            *volume_cols,
            "own_volume_surprise",
            "peer_volume_surprise",
        )
        .agg(
            expr("greatest(sum(own_term), 0) AS own_mix_surprise"),
            expr("greatest(sum(peer_term), 0) AS peer_mix_surprise"),
            expr(
                "max(struct(own_term, technique_id)).technique_id AS odd_technique_id"
            ),
        )
        .selectExpr(
            "*", f"coalesce(try_divide(2 * {own} * {peer}, {own} + {peer}), 0) AS score"
        )
    )


def _trailing_sum_sql(column: str, partition_keys: list[str], days: int) -> str:
    """Build SQL for a trailing sum over the previous ``days``, excluding the current day.

    Each key has one row per day, so window partitions stay small.
    """
    return f"""coalesce(sum({column}) OVER (
        PARTITION BY {", ".join(partition_keys)} ORDER BY unix_date(create_date)
        RANGE BETWEEN {days} PRECEDING AND 1 PRECEDING), 0)"""


def _deviance_sql(observed: str, expected: str) -> str:
    """Build SQL for the Poisson log-likelihood ratio of an observed versus an expected count."""
    return f"(if({observed} = 0, 0, {observed} * ln({observed} / ({expected}))) - {observed} + {expected})"


def _with_volume_anomaly_scores(volumes: DataFrame, history_days: int) -> DataFrame:
    """Add the own and peer expected volumes and their surprise scores to each device-day row."""
    org_days = (
        volumes.groupBy(*_ORG_DAY_KEY)
        .agg(
            expr("count(*) AS org_devices"),
            expr("sum(ln(n_alerts)) AS org_log_alerts"),
            expr("sum(sightings) AS org_sightings"),
        )
        .selectExpr(
            "*", f"exp(org_log_alerts / (org_devices + {PRIOR_DEVICES})) AS typical"
        )
        .selectExpr(
            "*",
            f"{_trailing_sum_sql('typical', ['org_key'], history_days)} AS past_typical",
        )
    )
    device_days = volumes.selectExpr(
        "*",
        f"{_trailing_sum_sql('n_alerts', _DEVICE_KEY, history_days)} AS past_alerts",
        f"{_trailing_sum_sql('sightings', _DEVICE_KEY, history_days)} AS past_sightings",
    )
    # Test both the current day and the history against their pooled rate, so that a short history,
    # which is weak evidence, gives a low score.
    pooled_rate = "(n_alerts + past_alerts) / (typical + past_typical)"
    current_llr = _deviance_sql("n_alerts", f"{pooled_rate} * typical")
    history_llr = _deviance_sql("past_alerts", f"{pooled_rate} * past_typical")
    peer_llr = _deviance_sql("n_alerts", "peer_expected")
    return join_to_aggregate(device_days, org_days, _ORG_DAY_KEY).selectExpr(
        "*",
        "try_divide(past_alerts, past_typical) * typical AS own_expected",
        "exp((org_log_alerts - ln(n_alerts)) / greatest(org_devices - 1, 1)) AS peer_expected",
        f"if(n_alerts > own_expected, greatest({current_llr} + {history_llr}, 0), 0) AS own_volume_surprise",
        f"if(n_alerts > peer_expected, greatest({peer_llr}, 0), 0) AS peer_volume_surprise",
    )


def _with_kl_divergence_terms(
    device_days: DataFrame, technique_counts: DataFrame, history_days: int
) -> DataFrame:
    """Return one row per device, day and technique, with its own and peer KL divergence terms."""
    org_keys = [*_ORG_DAY_KEY, "technique_id"]
    org_counts = technique_counts.groupBy(*org_keys).agg(expr("sum(n) AS org_n"))
    past_count_sql = f"{_trailing_sum_sql('n', [*_DEVICE_KEY, 'technique_id'], history_days)} AS past_n"
    technique_stats = join_to_aggregate(
        technique_counts.selectExpr("*", past_count_sql), org_counts, org_keys
    )
    return device_days.join(technique_stats, _DEVICE_DAY_KEY, "left").selectExpr(
        "*",
        "try_divide(n, sightings) AS share",
        "(org_n - n + 0.5D) / (org_sightings - sightings + 1) AS peer_share",
        f"(past_n + {PRIOR_OBSERVATIONS} * peer_share) / (past_sightings + {PRIOR_OBSERVATIONS})"
        " AS own_share",
        "share * ln(share / own_share) AS own_term",
        "share * ln(share / peer_share) AS peer_term",
    )
