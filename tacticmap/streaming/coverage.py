"""Streaming jobs that incrementally update layers and coverage metrics."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr, timestamp_micros

from tacticmap.filesystem import FileSystem
from tacticmap.functions.labels import artifact_name
from tacticmap.functions.techniques import tag_techniques
from tacticmap.functions.times import HOUR, time_bucket, utc_date, utc_midnight
from tacticmap.operators.enrich import build_facts
from tacticmap.operators.joins import join_salting_hot_keys, prefilter_by_keys
from tacticmap.operators.layers import (
    SCORE,
    to_layer_items,
    max_score,
    technique_scores,
)
from tacticmap.operators.search import LOOKBACK_DAYS, filter_alert_type
from tacticmap.schemas import WATCHLIST
from tacticmap.sources.layer_files import write_layer
from tacticmap.sources.tables import Load, Table, distinct_days
from tacticmap.streaming.base import StreamJob, cached
from tacticmap.streaming.ledger import Ledger
from tacticmap.workspace import materialize


class ScoreLayer(StreamJob):
    """Maintains the score layer, keeping one count per technique in streaming state.

    Each batch publishes the full layer to ``layers/<project>_score_<batch id>.json``.
    """

    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: DataFrame,
        project: str = "live",
    ):
        super().__init__(spark, folder)
        self.catalog = catalog
        self.project = project
        self.table = Table(spark, f"{folder}/scores")

    def transform(self, df: DataFrame) -> DataFrame:
        return technique_scores(build_facts(df, self.catalog))

    def write_batch(self, batch: DataFrame, load: Load) -> None:
        filename = artifact_name(f"score_{load.number:08d}.json", self.project)
        path = f"{self.folder}/layers/{filename}"
        with cached(max_score(batch)) as scores:
            self.table.replace(scores, load)
            if not FileSystem(self.spark, path).exists(path):
                items = to_layer_items(scores, SCORE, repeats="score", n_facts="score")
                write_layer(items, SCORE, self.project, path)


class HourlyTacticCounts(StreamJob):
    """Maintains the distinct alert count and maximum severity per tactic and first-event hour.

    Alerts are deduplicated against the ledger by hour and tactic, so duplicates are not counted
    twice and late rows update the hour they belong to.
    """

    def __init__(self, spark: SparkSession, folder: str, catalog: DataFrame):
        super().__init__(spark, folder)
        self.catalog = catalog
        self.ledger = Ledger(spark, f"{folder}/ledger", ["hour_start", "tactic"])
        self.table = Table(spark, f"{folder}/hourly_counts", merge=self._added_up)

    @staticmethod
    def _added_up(df: DataFrame) -> DataFrame:
        return df.groupBy("hour_start", "tactic").agg(
            expr("sum(n_alerts) AS n_alerts"), expr("max(max_severity) AS max_severity")
        )

    def transform(self, df: DataFrame) -> DataFrame:
        facts = build_facts(df, self.catalog).dropna(
            subset=["tactic", "first_event_time"]
        )
        hour_start = timestamp_micros(time_bucket("first_event_time", HOUR) * HOUR)
        return facts.select(hour_start.alias("hour_start"), "tactic", "id", "severity")

    def write_batch(self, batch: DataFrame, load: Load) -> None:
        max_severity = expr("max(severity) AS max_severity")
        deduped = batch.groupBy("hour_start", "tactic", "id").agg(max_severity)
        with self.ledger.checking(
            deduped.withColumn("day", utc_date("hour_start")), load
        ) as flagged:
            self.table.append(
                flagged.selectExpr("*", "bigint(is_new) AS n_alerts"), load
            )


class LookbackCoverage(StreamJob):
    """Maintains distinct alert, technique and tactic counts per organisation and lookback period.

    A period covers the ``days`` days before a UTC midnight. An alert is counted in every period
    that contains it, unless the ledger shows that another version is already counted there.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: DataFrame,
        days: int = LOOKBACK_DAYS,
    ):
        super().__init__(spark, folder)
        self.catalog = catalog
        self.days = days
        self.ledger = Ledger(spark, f"{folder}/ledger", ["org_key"])
        self.table = Table(spark, f"{folder}/coverage", merge=self._added_up)

    @staticmethod
    def _added_up(df: DataFrame) -> DataFrame:
        """Merge partial aggregates (1-2 rows per period and segment, arrays at most catalog size)."""
        return df.groupBy("org_key", "end_day").agg(
            expr("sum(n_alerts) AS n_alerts"),
            expr(
                "array_distinct(flatten(collect_list(technique_ids))) AS technique_ids"
            ),
            expr("array_distinct(flatten(collect_list(tactics))) AS tactics"),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        facts = build_facts(df, self.catalog).filter("create_time IS NOT NULL")
        day = utc_date("create_time").alias("day")
        return facts.select("org_key", day, "id", "technique_id", "tactic")

    def write_batch(self, batch: DataFrame, load: Load) -> None:
        with cached(batch) as facts, cached(self._days_of_alerts(facts)) as alerts:
            new_period_ends = f"array_except({self._period_ends('days')}, {self._period_ends('known')})"
            counts = (
                alerts.selectExpr("org_key", f"explode({new_period_ends}) AS end_day")
                .groupBy("org_key", "end_day")
                .agg(expr("count(*) AS n_alerts"))
            )
            changes = counts.unionByName(
                self._sets_seen(facts), allowMissingColumns=True
            )
            self.table.append(changes, load)
            new_days = "explode(array_except(days, known)) AS day"
            self.ledger.record(alerts.selectExpr("org_key", "id", new_days), load)

    def read(self) -> DataFrame:
        return self.table.read().select(
            "org_key",
            utc_midnight("end_day").alias("period_end"),
            "n_alerts",
            expr("bigint(size(technique_ids)) AS n_techniques"),
            expr("bigint(size(tactics)) AS n_tactics"),
        )

    def _period_ends(self, days: str) -> str:
        """Build SQL for the end dates of all periods containing any date in the ``days`` array."""
        lambda_sql = f"held -> sequence(date_add(held, 1), date_add(held, {self.days}))"
        return f"array_distinct(flatten(transform({days}, {lambda_sql})))"

    def _days_of_alerts(self, facts: DataFrame) -> DataFrame:
        """Return each alert's batch dates (``days``) and ledger dates within a period (``known``)."""
        candidate_days = {
            day + offset
            for day in distinct_days(facts, "day")
            for offset in range(1 - self.days, self.days)
        }
        existing = self.ledger.recall(facts, candidate_days).withColumnRenamed(
            "day", "known"
        )
        return (
            facts.unionByName(existing, allowMissingColumns=True)
            .groupBy("org_key", "id")
            .agg(expr("collect_set(day) AS days"), expr("collect_set(known) AS known"))
        )

    def _sets_seen(self, facts: DataFrame) -> DataFrame:
        return (
            facts.drop("id")
            .distinct()
            .selectExpr("*", f"explode({self._period_ends('array(day)')}) AS end_day")
            .groupBy("org_key", "end_day")
            .agg(
                expr("collect_set(technique_id) AS technique_ids"),
                expr("collect_set(tactic) AS tactics"),
            )
        )


class WatchlistCoverage(StreamJob):
    """Maintains distinct watchlist alert counts and last-seen times per organisation and technique.

    Streaming state tracks which reports each alert has referenced and when. Report tags are parsed
    once, and each batch looks up only the reports it references. Report ids missing from
    ``reports`` are written to the ``unresolved`` table.
    """

    output_mode = "update"
    large_state = True

    def __init__(self, spark: SparkSession, folder: str, reports: DataFrame):
        super().__init__(spark, folder)
        self.reports = reports
        self.table = Table(spark, f"{folder}/coverage", merge=self._added_up)
        self.unresolved = Table(
            spark, f"{folder}/unresolved_reports", merge=DataFrame.distinct
        )

    @staticmethod
    def _added_up(df: DataFrame) -> DataFrame:
        return df.groupBy("org_key", "technique_id").agg(
            expr("sum(n_alerts) AS n_alerts"), expr("max(last_seen) AS last_seen")
        )

    @cached_property
    def _tagged(self) -> DataFrame:
        techniques = tag_techniques("tags").alias("technique_ids")
        return materialize(self.reports.select(expr("id AS report_id"), techniques))

    def transform(self, df: DataFrame) -> DataFrame:
        # In a stream, current_timestamp() is the batch timestamp, which is stable across replays.
        return (
            filter_alert_type(df, [WATCHLIST])
            .filter("report_id IS NOT NULL")
            .withColumn("arrival", current_timestamp())
            .groupBy("org_key", "id")
            .agg(
                expr("max(arrival) AS now"),
                expr(
                    "collect_set(struct(report_id, create_time, arrival)) AS sightings"
                ),
            )
        )

    def write_batch(self, batch: DataFrame, load: Load) -> None:
        with cached(
            batch.selectExpr("org_key", "id", "now", "inline(sightings)")
        ) as sightings:
            batch_reports = prefilter_by_keys(self._tagged, sightings, ["report_id"])
            missing_ids = (
                sightings.select("report_id")
                .distinct()
                .join(batch_reports, "report_id", "left_anti")
            )
            self.unresolved.append(missing_ids, load)
            per_alert = (
                join_salting_hot_keys(sightings, batch_reports, "report_id")
                .selectExpr("*", "explode(technique_ids) AS technique_id")
                .groupBy("org_key", "id", "technique_id")
                .agg(
                    expr("bigint(min(arrival) = max(now)) AS n_alerts"),
                    expr("max(create_time) AS last_seen"),
                )
            )
            self.table.append(per_alert, load)
