"""Streaming job that joins watchlist alerts to their report lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, lit, struct

from tacticmap.functions.times import utc_date
from tacticmap.operators.versions import latest_per_key
from tacticmap.operators.watchlist import RESOLUTION_DAYS, resolve_reports
from tacticmap.schemas import WATCHLIST
from tacticmap.sources.report_answers import parse_reports
from tacticmap.sources.tables import KeyedTable, Load, Table, distinct_days
from tacticmap.streaming.base import StreamJob, cached


class ReportResolution(StreamJob):
    """Joins each watchlist alert to the first successful lookup of its report within ``days``.

    Use ``both_feeds`` to create the input stream. Either feed may lag, so each batch resolves its
    own alerts and reprocesses stored alerts affected by its responses. Failed responses are written
    to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, folder: str, days: int = RESOLUTION_DAYS):
        super().__init__(spark, folder)
        self.days = days
        self.table = KeyedTable(
            spark, f"{folder}/alerts", ["id"], ["last_update_time", "batch"]
        )
        self.lookups = Table(spark, f"{folder}/lookups", day_column="day")
        self.quarantine = Table(spark, f"{folder}/quarantine")

    @staticmethod
    def both_feeds(alerts: DataFrame, responses: DataFrame) -> DataFrame:
        """Union the alert and report response streams; each row has an ``alert`` or an ``answer``."""
        # Keep versions of other alert types, since they can supersede a watchlist version.
        alert = struct(
            "id",
            "last_update_time",
            expr(f"type <=> '{WATCHLIST}' AS is_watchlist"),
            expr(f"if(type = '{WATCHLIST}', report_id, NULL) AS report_id"),
            "create_time",
            utc_date("create_time").alias("create_day"),
        )
        response = struct(
            expr("requested_id AS report_id"),
            "response_id",
            "fetched_at",
            expr("report.title AS report_title"),
            expr(
                "coalesce(problem, if(report.id = requested_id, NULL, 'other_report')) problem"
            ),
            "body",
        )
        return alerts.select(alert.alias("alert")).unionByName(
            parse_reports(responses).select(response.alias("answer")),
            allowMissingColumns=True,
        )

    def write_batch(self, batch: DataFrame, load: Load) -> None:
        with cached(batch) as df:
            responses = df.filter("answer IS NOT NULL").select("answer.*")
            self.quarantine.append(responses.filter("problem IS NOT NULL"), load)
            lookups = responses.withColumns(
                {"succeeded": isnull("problem"), "day": utc_date("fetched_at")}
            ).drop("problem", "body")
            self.lookups.append(lookups, load)

            alerts = df.filter("alert IS NOT NULL").select("alert.*")
            if self.table.version():
                alerts = alerts.union(
                    self._reopened_by(lookups).select(*alerts.columns)
                )
            with cached(
                latest_per_key(alerts, ["id"], ["last_update_time"])
            ) as latest_alerts:
                batch_id = lit(load.number).cast("bigint")
                self.table.append(
                    self._settled(latest_alerts).withColumn("batch", batch_id), load
                )

    def read(self) -> DataFrame:
        output_columns = (
            "report_id",
            "status",
            "response_id",
            "fetched_at",
            "report_title",
        )
        alerts = self.table.read_columns("is_watchlist", *output_columns)
        return alerts.filter("is_watchlist").select("id", *output_columns)

    def _reopened_by(self, lookups: DataFrame) -> DataFrame:
        """Read stored alert versions whose resolution window may contain one of ``lookups``."""
        create_days_sql = (
            f"explode(sequence(date_sub(day, {self.days}), day)) AS create_day"
        )
        join_keys_df = lookups.selectExpr("report_id", create_days_sql)
        return self.table.read_matching(join_keys_df, join_keys_df.columns)

    def _settled(self, alerts: DataFrame) -> DataFrame:
        watchlist_alerts = alerts.filter("is_watchlist")
        create_days = distinct_days(
            watchlist_alerts.dropna(subset="create_day"), "create_day"
        )
        days = {day + offset for day in create_days for offset in range(self.days + 1)}
        lookups = self.lookups.read_matching(watchlist_alerts, ["report_id"], days)
        return resolve_reports(watchlist_alerts, lookups, self.days).unionByName(
            alerts.filter("NOT is_watchlist"), allowMissingColumns=True
        )
