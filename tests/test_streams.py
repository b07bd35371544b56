"""Tests that streaming jobs match batch results despite out-of-order input and mid-batch failures."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tacticmap.plans import streams as stated
from tacticmap.schemas import ALERT
from tacticmap.sources.stored import read_table, stream_parquet, table_path
from tacticmap.sources.tables import Load
from tacticmap.streaming.coverage import (
    HourlyTacticCounts,
    LookbackCoverage,
    ScoreLayer,
    WatchlistCoverage,
)
from tacticmap.streaming.detection import (
    DeviceBursts,
    FirstSeenTechniques,
    HighSeverityFeed,
)
from tacticmap.streaming.ingest import CurrentAlerts, ExportFacts
from tacticmap.streaming.resolution import ReportResolution
from tests.building import (
    alert,
    arrow_table,
    at,
    day_number,
    table,
    technique,
    collect_sorted_tuples,
    values,
)
from tests.comparing import assert_matches_sql, sql_rows
from tests.failing import fail_after_batch, fail_on_commit


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that adds an alerts file and returns a stream with one file per micro-batch."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def add_batch(batch):
        pq.write_table(batch, input_dir / f"{len(list(input_dir.iterdir()))}.parquet")
        return stream_parquet(spark, str(input_dir), ALERT, batch_bytes=1)

    return add_batch


@pytest.fixture
def run_with_a_stop(deliver, awkward_dir):
    """Provide a helper that runs a job on three batches of edge-case alerts, failing the second twice."""
    alerts = pq.read_table(table_path(awkward_dir, "alerts"))

    def run_with_failures(job, failing_table):
        job.catch_up(deliver(alerts[:900]))
        expected_failure = pytest.raises(StreamingQueryException, match="stopped")
        with fail_on_commit(failing_table), expected_failure:
            job.catch_up(stream_df := deliver(alerts[900:-10]))
        with fail_after_batch(job), pytest.raises(
            StreamingQueryException, match="after the"
        ):
            job.catch_up(stream_df)
        return job.catch_up(deliver(alerts[-10:]))

    return run_with_failures


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def catalog(spark, awkward_dir):
    return read_table(spark, awkward_dir, "techniques")


@pytest.mark.parametrize(
    ("job_class", "stopped_table", "sql"),
    [
        (HourlyTacticCounts, "ledger", stated.STREAM_HOURLY_TACTIC_COUNTS_SQL),
        (LookbackCoverage, "ledger", stated.STREAM_LOOKBACK_COVERAGE_SQL),
        (FirstSeenTechniques, "first_seen", stated.STREAM_FIRST_SEEN_TECHNIQUES_SQL),
    ],
    ids=["hourly counts", "lookback coverage", "first seen"],
)
def test_fact_aggregations_match_batch_sql(
    spark, folder, catalog, awkward_dir, run_with_a_stop, job_class, stopped_table, sql
):
    result_df = run_with_a_stop(job_class(spark, folder, catalog), stopped_table)
    assert_matches_sql(result_df, sql, awkward_dir)


def test_score_layer_is_republished(
    spark, tmp_path, folder, catalog, awkward_dir, run_with_a_stop
):
    scores_df = run_with_a_stop(ScoreLayer(spark, folder, catalog, "p"), "scores")
    assert_matches_sql(scores_df, stated.STREAM_SCORE_LAYER_SQL, awkward_dir)
    layer_files = sorted(tmp_path.glob("job/layers/p_score_*.json"))
    entries = json.loads(layer_files[-1].read_bytes())["techniques"]
    assert len(layer_files) == 3
    published_scores = [(entry["techniqueID"], entry["score"]) for entry in entries]
    assert published_scores == collect_sorted_tuples(scores_df, "technique_id", "score")


def test_current_alerts_keeps_latest_version_per_id(
    spark, folder, awkward_dir, run_with_a_stop
):
    current_df = run_with_a_stop(CurrentAlerts(spark, folder), "alerts")
    versions = pq.read_table(table_path(awkward_dir, "alerts")).sort_by(
        "last_update_time"
    )
    expected = {row["id"]: row for row in versions.to_pylist()}
    assert current_df.toArrow().sort_by("id").to_pylist() == [
        expected[alert_id] for alert_id in sorted(expected)
    ]


def test_watchlist_coverage_matches_batch_sql(
    spark, folder, awkward_dir, run_with_a_stop
):
    job = WatchlistCoverage(spark, folder, read_table(spark, awkward_dir, "reports"))
    coverage_df = run_with_a_stop(job, "coverage")
    assert_matches_sql(coverage_df, stated.STREAM_WATCHLIST_COVERAGE_SQL, awkward_dir)
    unresolved_sql = """SELECT report_id FROM alerts WHERE type = 'WATCHLIST' AND report_id IS NOT NULL
                    EXCEPT SELECT id FROM reports ORDER BY 1"""
    assert collect_sorted_tuples(job.unresolved.read()) == sql_rows(
        unresolved_sql, awkward_dir
    )


def test_notifications_are_emitted_exactly_once(
    spark, folder, catalog, awkward_dir, run_with_a_stop
):
    feed_df = run_with_a_stop(HighSeverityFeed(spark, folder, catalog), "notices")
    expected_sql = (
        f"SELECT id, technique_id FROM ({stated.STREAM_HIGH_SEVERITY_FEED_SQL})"
    )
    assert_matches_sql(feed_df.select("id", "technique_id"), expected_sql, awkward_dir)


def test_device_bursts_match_batch_sql(spark, folder, awkward_dir, run_with_a_stop):
    bursts_df = run_with_a_stop(DeviceBursts(spark, folder), "ledger")
    assert_matches_sql(bursts_df, stated.STREAM_DEVICE_BURSTS_SQL, awkward_dir)


def test_late_alert_merges_bursts_across_midnight(spark, folder, deliver):
    job = DeviceBursts(spark, folder)

    def ingest_alerts(*minutes, severity=5):
        rows = [
            alert(f"a{m}", first_event_time=at(m), severity=severity) for m in minutes
        ]
        return collect_sorted_tuples(
            job.catch_up(deliver(arrow_table("alerts", rows))).drop("device_id")
        )

    old_burst = (at(-9_000), at(-9_000), 1, 5)
    separate_bursts = [(at(minutes), at(minutes), 1, 5) for minutes in (680, 740)]
    assert ingest_alerts(-9_000, 680, 740) == [old_burst, *separate_bursts]
    unaffected_files = job.table.read([day_number(at(-9_000).date())]).inputFiles()
    assert ingest_alerts(710, 680, severity=9) == [old_burst, (at(680), at(740), 3, 9)]
    assert (
        job.table.read([day_number(at(-9_000).date())]).inputFiles() == unaffected_files
    )


def test_late_alert_recomputes_bursts_only_for_affected_device(spark, folder, deliver):
    job = DeviceBursts(spark, folder)
    job.catch_up(
        deliver(arrow_table("alerts", [alert(f"a{n}", device_id=n) for n in range(50)]))
    )
    existing_dirs = set(job.table.folders())
    late_alert = alert("late", device_id=7, first_event_time=at(-10))
    bursts_df = job.catch_up(deliver(arrow_table("alerts", [late_alert])))
    (new_dir,) = set(job.table.folders()) - existing_dirs
    assert set(values(spark.read.parquet(new_dir), "device_id")) == {7}
    assert collect_sorted_tuples(bursts_df, "device_id", "n_alerts") == [
        (n, 1 + (n == 7)) for n in range(50)
    ]


def test_sentinel_dates_each_count_in_seven_lookback_windows(spark, folder, deliver):
    job = LookbackCoverage(
        spark, folder, table(spark, "techniques", [technique("T1", "x")])
    )
    sentinel_times = (datetime(1, 1, 1, tzinfo=UTC), datetime(9999, 12, 31, tzinfo=UTC))
    batch = arrow_table(
        "alerts", [alert(str(time), "T1", create_time=time) for time in sentinel_times]
    )
    job.catch_up(deliver(batch))
    assert values(job.catch_up(deliver(batch)), "n_alerts") == [1] * 14


def test_resuming_without_checkpoint_raises(spark, folder, deliver):
    job = CurrentAlerts(spark, folder)
    job.table.append(table(spark, "alerts", [alert("old")]), Load("stream", 0))
    with pytest.raises(RuntimeError, match="checkpoint is gone"):
        job.start(deliver(arrow_table("alerts", [alert("new")])))


def test_export_files_are_enriched_exactly_once(spark, tmp_path, folder):
    job = ExportFacts(spark, folder, table(spark, "techniques", [technique("T1", "x")]))
    input_dir = tmp_path / "exports"
    input_dir.mkdir()

    def ingest_export(name, *alerts, truncate_at=None):
        text = json.dumps({"results": alerts}, indent=4, default=str)
        (input_dir / f"{name}.json").write_text(text[:truncate_at])
        return job.catch_up(job.arrivals(str(input_dir)))

    ingest_export("first", alert("A", "T1"))
    with fail_on_commit("facts"), pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        ingest_export("second", alert("A", "T1"), alert("B", "T1"), alert(None, "T1"))
    with fail_after_batch(job), pytest.raises(
        StreamingQueryException, match="after the"
    ):
        ingest_export("quiet")
    # This file is intentionally truncated.
    facts_df = ingest_export("third", alert("C", "T1"), truncate_at=-1)
    assert values(facts_df, "id") == ["A", "A", "B"]
    assert values(job.quarantine.read(), "problem") == ["malformed", "missing_id"]


def test_zero_byte_export_files_are_quarantined_exactly_once(spark, tmp_path, folder):
    job = ExportFacts(spark, folder, table(spark, "techniques", [technique("T1", "x")]))
    input_dir = tmp_path / "exports"
    input_dir.mkdir()

    def ingest_export(name, text=""):
        (input_dir / name).write_text(text)
        return job.catch_up(job.arrivals(str(input_dir)))

    ingest_export("first one.json")
    with fail_on_commit("facts"), pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        ingest_export("second.json")
    facts_df = ingest_export(
        "good.json", json.dumps({"results": [alert("A", "T1")]}, default=str)
    )
    assert values(facts_df, "id") == ["A"]
    quarantined = sorted(
        (Path(row.file).name, row.problem) for row in job.quarantine.read().collect()
    )
    assert quarantined == [("first one.json", "blank"), ("second.json", "blank")]
