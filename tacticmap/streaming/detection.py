"""Streaming jobs that detect high-severity alerts, first-seen techniques and activity bursts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tacticmap.functions.times import DAY, MINUTE, utc_date
from tacticmap.operators.enrich import build_facts
from tacticmap.operators.search import filter_min_severity
from tacticmap.operators.timelines import BURST_GAP_MINUTES, merge_bursts
from tacticmap.schemas import HIGH_SEVERITY
from tacticmap.sources.tables import KeyedTable, Load, Table, distinct_days
from tacticmap.streaming.base import StreamJob, cached, aggregate_with_new_flag
from tacticmap.streaming.ledger import Ledger

NOTICES_PER_FILE = 1_000_000

_SIGHTING_KEYS = ["device_id", "id", "first_event_time"]


class HighSeverityFeed(StreamJob):
    """Appends one notice per alert and technique when it first meets the severity threshold."""

    output_mode = "update"
    large_state = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: DataFrame,
        min_severity: int = HIGH_SEVERITY,
    ):
        super().__init__(spark, folder)
        self.catalog = catalog
        self.minimum = min_severity
        self.table = Table(spark, f"{folder}/notices")

    def transform(self, df: DataFrame) -> DataFrame:
        severe_facts = build_facts(filter_min_severity(df, self.minimum), self.catalog)
        most_severe = expr("max(struct(severity, device_name)) AS worst")
        return aggregate_with_new_flag(
            severe_facts, ["id", "technique_id"], most_severe
        )

    def write_batch(self, batch: DataFrame, load: Load) -> None:
        with cached(
            batch.filter("is_new").selectExpr("id", "technique_id", "worst.*")
        ) as notices:
            n_files = notices.count() // NOTICES_PER_FILE + 1
            self.table.append(notices.repartition(n_files), load)


class FirstSeenTechniques(StreamJob):
    """Tracks the first-seen time, last-seen time and first alert id per device and technique.

    Min and max aggregates can be merged in any order, so the job needs no streaming state and
    handles late data by appending it.
    """

    def __init__(self, spark: SparkSession, folder: str, catalog: DataFrame):
        super().__init__(spark, folder)
        self.catalog = catalog
        self.table = Table(spark, f"{folder}/first_seen", merge=self._extremes)

    @staticmethod
    def _extremes(df: DataFrame) -> DataFrame:
        return df.groupBy("device_id", "technique_id").agg(
            expr("min(first_seen) AS first_seen"),
            expr("max(last_seen) AS last_seen"),
            expr(
                "min(struct(first_seen, first_alert_id)).first_alert_id AS first_alert_id"
            ),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        facts = build_facts(df, self.catalog).dropna(
            subset=["device_id", "first_event_time"]
        )
        return facts.selectExpr(
            "device_id",
            "technique_id",
            "first_event_time AS first_seen",
            "first_event_time AS last_seen",
            "id AS first_alert_id",
        )


class DeviceBursts(StreamJob):
    """Sessionizes each device's alerts into bursts, merging bursts bridged by a late alert.

    A ledger tracks the sightings already counted. Bursts are partitioned by end date. Each batch
    recomputes only the bursts that match its devices and are near its dates, then upserts them.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap_minutes: int = BURST_GAP_MINUTES
    ):
        super().__init__(spark, folder)
        self.gap_minutes = gap_minutes
        self.ledger = Ledger(
            spark, f"{folder}/ledger", ["device_id", "first_event_time"]
        )
        keys = ["day", "device_id", "burst_start"]
        order_by = ["batch", "is_live"]
        self.table = KeyedTable(
            spark, f"{folder}/bursts", keys, order_by, day_column="day"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.dropna(subset=_SIGHTING_KEYS).select(*_SIGHTING_KEYS, "severity")

    def write_batch(self, batch: DataFrame, load: Load) -> None:
        deduped = batch.groupBy(*_SIGHTING_KEYS).agg(expr("max(severity) AS severity"))
        with_day = deduped.withColumn("day", utc_date("first_event_time"))
        with self.ledger.checking(with_day, load) as sightings:
            # An existing sighting is not counted again, but a new version may raise the severity.
            intervals = sightings.selectExpr(
                "device_id",
                "first_event_time AS burst_start",
                "first_event_time AS burst_end",
                "bigint(is_new) AS n_alerts",
                "severity AS max_severity",
            )
            if self.table.version():
                existing_bursts = self._within_reach(sightings).select(
                    *intervals.columns
                )
            else:
                existing_bursts = intervals.limit(0)
            merged_bursts = merge_bursts(
                intervals.union(existing_bursts), self.gap_minutes
            )
            changes = merged_bursts.withColumn("is_live", lit(True)).union(
                existing_bursts.withColumn("is_live", lit(False))
            )
            metadata = {
                "day": utc_date("burst_end"),
                "batch": lit(load.number).cast("bigint"),
            }
            self.table.append(changes.withColumns(metadata), load)

    def _within_reach(self, sightings: DataFrame) -> DataFrame:
        """Read bursts for the devices in ``sightings`` within the session gap of a sighting's day."""
        days = distinct_days(sightings, "day")
        gap_micros = self.gap_minutes * MINUTE
        candidate_days = [
            day
            for day in self.table.days()
            if days and min(days) - day <= gap_micros // DAY + 1
        ]
        days_sql = f"cast(array({', '.join(map(str, days))}) AS array<bigint>)"
        return self.table.read_matching(
            sightings, ["device_id"], candidate_days
        ).filter(
            f"""is_live AND exists({days_sql}, n ->
                unix_micros(burst_end) + {gap_micros} >= n * {DAY}
                AND unix_micros(burst_start) - {gap_micros} < (n + 1) * {DAY})"""
        )

    def read(self) -> DataFrame:
        return self.table.read().filter("is_live").drop("day", "batch", "is_live")
