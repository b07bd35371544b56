"""Detection and triage metrics: noisy rules, backlog, alert revisions and score inflation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    posexplode,
    struct,
    when,
)

from tacticmap.functions.techniques import (
    alert_tokens,
    extract_technique_ids,
    distinct_technique_ids,
)
from tacticmap.functions.times import utc_date
from tacticmap.operators.catalog import facts_per_token
from tacticmap.operators.ordering import with_preceding
from tacticmap.operators.versions import current_alerts
from tacticmap.schemas import ANALYTICS, CONFIRMED, DISMISSED, HIGH_SEVERITY, WATCHLIST

# A report is noisy if its dismissal rate is above 50% and useful if below, at 95% confidence.
NOISY_RATE = 0.5
CONFIDENCE_Z = 1.96

# SQL predicate for each change type, comparing the consecutive versions `old` and `new`.
REVISION_KINDS = {
    "severity_raised": "new.severity > old.severity",
    "severity_lowered": "new.severity < old.severity",
    "action_changed": "NOT new.sensor_action <=> old.sensor_action",
    "state_changed": "NOT new.state <=> old.state",
    "technique_added": "size(array_except(new.codes, old.codes)) > 0",
    "technique_removed": "size(array_except(old.codes, new.codes)) > 0",
    "any": "true",
}


def report_effectiveness(alerts: DataFrame, reports: DataFrame) -> DataFrame:
    """Count current alerts and verdicts per stored report, and classify its effectiveness.

    ``assessment`` is dormant (no alerts), noisy, useful or unclear. It uses the Wilson interval of
    the dismissal rate, so a small sample such as two dismissals out of two is not flagged as noisy.
    """
    alert_stats = (
        current_alerts(
            alerts,
            "report_id",
            "device_id",
            "create_time",
            "workflow.state",
            alert_type=WATCHLIST,
        )
        .groupBy("report_id")
        .agg(
            expr("count(*) AS n_alerts"),
            expr("count(DISTINCT device_id) AS n_devices"),
            expr(f"count_if(state = '{DISMISSED}') AS n_dismissed"),
            expr(f"count_if(state = '{CONFIRMED}') AS n_confirmed"),
            expr("max(create_time) AS last_raised"),
        )
    )
    n_verdicts = "(n_dismissed + n_confirmed)"
    excess_dismissals = f"n_dismissed - {NOISY_RATE}D * {n_verdicts}"
    margin = f"{CONFIDENCE_Z}D * sqrt({n_verdicts} * {NOISY_RATE * (1 - NOISY_RATE)}D)"
    return (
        reports.selectExpr("id AS report_id", "title", "owner.team AS owner_team")
        .join(alert_stats, "report_id", "left")
        .fillna(0)
        .selectExpr(
            "*",
            f"try_divide(n_dismissed, {n_verdicts}) AS dismissal_rate",
            f"""CASE WHEN n_alerts = 0 THEN 'dormant'
                     WHEN {excess_dismissals} > {margin} THEN 'noisy'
                     WHEN {excess_dismissals} < -{margin} THEN 'useful'
                     ELSE 'unclear' END AS assessment""",
        )
    )


def triage_backlog(alerts: DataFrame) -> DataFrame:
    """Count raised, decided and pending alerts per organisation and UTC ``day`` with activity.

    An alert whose current version has a verdict counts as decided on the later of that version's
    update date and its creation date. ``n_waiting_high`` is the high-severity backlog.
    """
    raised_on = utc_date("create_time")
    decided_on = when(
        col("workflow.state").isin(DISMISSED, CONFIRMED),
        greatest(utc_date("last_update_time"), raised_on),
    )
    cumulative_window = "OVER (PARTITION BY org_key ORDER BY day)"
    return (
        current_alerts(
            alerts,
            "org_key",
            "severity",
            raised_on.alias("raised_on"),
            decided_on.alias("decided_on"),
        )
        .filter("raised_on IS NOT NULL")
        .selectExpr(
            "org_key",
            "severity",
            "stack(2, raised_on, 1, decided_on, -1) AS (day, step)",
        )
        .filter("day IS NOT NULL")
        .groupBy("org_key", "day")
        .agg(
            expr("count_if(step > 0) AS n_raised"),
            expr("count_if(step < 0) AS n_decided"),
            expr(f"sum(if(severity >= {HIGH_SEVERITY}, step, 0)) AS high_change"),
        )
        .selectExpr(
            "* EXCEPT (high_change)",
            f"sum(n_raised - n_decided) {cumulative_window} AS n_waiting",
            f"sum(high_change) {cumulative_window} AS n_waiting_high",
        )
    )


def alert_revisions(alerts: DataFrame) -> DataFrame:
    """Count revisions and distinct revised alerts per organisation and ``change`` type.

    A revision is a transition between consecutive versions of an alert, attributed to the newer
    version's organisation. It is counted once for each matching entry in ``REVISION_KINDS``.
    """
    technique_ids = coalesce(distinct_technique_ids(alert_tokens()), array()).alias(
        "codes"
    )
    payload = struct(
        "severity", "sensor_action", "workflow.state", technique_ids
    ).alias("new")
    versions = alerts.select("id", "last_update_time", "org_key", payload).distinct()
    change_exprs = ", ".join(
        f"if({cond}, '{kind}', NULL)" for kind, cond in REVISION_KINDS.items()
    )
    return (
        with_preceding(versions, ["id"], ["last_update_time"], {"old": ("last", "new")})
        .filter("old IS NOT NULL")
        .selectExpr(
            "org_key", "id", f"explode(array_compact(array({change_exprs}))) AS change"
        )
        .groupBy("org_key", "change")
        .agg(expr("count(*) AS n_revisions"), expr("count(DISTINCT id) AS n_alerts"))
    )


def layer_score_breakdown(alerts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Break down each technique's layer ``score`` into current alerts and sources of overcounting.

    The score counts facts, so it is inflated by repeated tokens within an alert, superseded
    versions, duplicate deliveries, and join fan-out from additional tactics or catalog entries.
    ``n_alerts`` and these four components sum to the score.
    """
    technique_ids = extract_technique_ids(alert_tokens())
    delivered_counts = (
        alerts.filter(col("type") == ANALYTICS)
        .select(
            "id",
            "last_update_time",
            posexplode(technique_ids).alias("place", "technique_id"),
        )
        .groupBy("technique_id")
        .agg(
            expr("count(*) AS delivered"),
            expr("count(DISTINCT id, last_update_time, place) AS in_versions"),
        )
    )
    current_counts = (
        current_alerts(alerts, technique_ids.alias("codes"), alert_type=ANALYTICS)
        .selectExpr("id", "explode(codes) AS technique_id")
        .groupBy("technique_id")
        .agg(expr("count(*) AS in_current"), expr("count(DISTINCT id) AS n_alerts"))
    )
    return (
        delivered_counts.join(facts_per_token(catalog), "technique_id")
        .join(current_counts, "technique_id", "left")
        .fillna(0)
        .selectExpr(
            "technique_id",
            "delivered * weight AS score",
            "n_alerts",
            "in_current - n_alerts AS from_repeated_tokens",
            "in_versions - in_current AS from_old_versions",
            "delivered - in_versions AS from_redeliveries",
            "delivered * (weight - 1) AS from_further_tactics",
        )
    )
