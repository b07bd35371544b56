"""Daily technique scores, maintained incrementally as alerts are loaded and updated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from tacticmap.functions.techniques import alert_tokens, extract_technique_ids
from tacticmap.functions.times import utc_date
from tacticmap.operators.catalog import facts_per_token
from tacticmap.operators.versions import current_alerts
from tacticmap.schemas import ANALYTICS
from tacticmap.sources.tables import KeyedTable, Load, Table, distinct_days
from tacticmap.workspace import materialize


class DailyScores:
    """Maintains ``scores``: current fact and alert counts per ``create_date`` and technique.

    A ledger records each alert's contribution. When a newer version arrives, the old contribution
    is retracted and the new one added, so a load rewrites only the affected days and needs no
    full recomputation.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.scores = Table(spark, f"{folder}/scores", day_column="create_date")
        self.ledger = KeyedTable(
            spark, f"{folder}/ledger", ["id"], ["last_update_time"]
        )

    def apply(self, name: str, alerts: DataFrame, catalog: DataFrame) -> None:
        """Apply the load ``name`` idempotently. A retry completes an interrupted load."""
        committed_loads = self.ledger.loads()
        if name in committed_loads:
            return
        if incomplete := self.scores.loads().keys() - committed_loads.keys() - {name}:
            raise RuntimeError(
                f"load {min(incomplete)!r} was stopped half-way; repeat it first"
            )

        changes = materialize(self._changes(alerts, catalog))
        # Commit the ledger last, so a retry after a failure computes the same changes.
        self._adjust_scores(changes, Load(name))
        self.ledger.append(changes.drop("previous"), Load(name))

    def _changes(self, alerts: DataFrame, catalog: DataFrame) -> DataFrame:
        """Return the contributions of new or updated alerts, each with the one it supersedes."""
        incoming = _score_contributions(alerts, catalog)
        if not self.ledger.version():
            return incoming.selectExpr("*", "if(false, contribution, NULL) AS previous")
        existing = self.ledger.lookup(alerts, "contribution AS previous")
        return (
            incoming.join(
                existing.withColumnRenamed("last_update_time", "held_time"),
                "id",
                "left",
            )
            .filter("held_time IS NULL OR last_update_time > held_time")
            .drop("held_time")
        )

    def _adjust_scores(self, changes: DataFrame, load: Load) -> None:
        def aggregate_scores(df: DataFrame) -> DataFrame:
            return (
                df.groupBy("create_date", "technique_id")
                .agg(expr("sum(score) AS score"), expr("sum(n_alerts) AS n_alerts"))
                .filter("score != 0 OR n_alerts != 0")
            )

        adjustments = materialize(
            aggregate_scores(
                changes.selectExpr(
                    "stack(2, 1, contribution, -1, previous) AS (sign, added)"
                )
                .selectExpr("sign", "inline(added)")
                .withColumns({"score": expr("sign * score"), "n_alerts": col("sign")})
            )
        )
        affected_days = distinct_days(adjustments, "create_date")
        if self.scores.version():
            adjustments = aggregate_scores(
                self.scores.read(affected_days).unionByName(adjustments)
            )
        self.scores.replace(adjustments, load, affected_days)


def _score_contributions(alerts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the update time and score contributions of each alert's latest version."""
    latest_alerts = current_alerts(
        alerts,
        "last_update_time",
        utc_date("create_time").alias("create_date"),
        when(col("type") == ANALYTICS, extract_technique_ids(alert_tokens())).alias(
            "named"
        ),
    )
    score_struct = "struct(create_date, technique_id, score)"
    return (
        latest_alerts.selectExpr("*", "explode_outer(named) AS technique_id")
        .join(facts_per_token(catalog), "technique_id", "left")
        .groupBy("id", "last_update_time", "create_date", "technique_id")
        .agg(expr("sum(weight) AS score"))
        .groupBy("id", "last_update_time")
        .agg(
            expr(
                f"collect_list({score_struct}) FILTER (WHERE score > 0) AS contribution"
            )
        )
    )
