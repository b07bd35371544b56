"""Tests for retention, backfill and saved searches under interruptions, reruns and late data."""

import json
from pathlib import Path

import pytest

from tacticmap.jobs.alert_export import export_alerts
from tacticmap.jobs.layer_backfill import backfill_layers
from tacticmap.jobs.retention import AlertRetention
from tacticmap.sources.exports import (
    read_alert_export,
    read_saved_searches,
    write_alert_export,
)
from tests.building import (
    NOON,
    alert,
    at,
    shuffled_rows_per_write,
    table,
    technique,
    collect_sorted_tuples,
    values,
)
from tests.failing import fail_on_commit, fail_before_publish


@pytest.mark.parametrize("stopped_table", ["archive", "store"])
def test_retention_preserves_all_versions_and_is_idempotent(
    spark, tmp_path, stopped_table
):
    job = AlertRetention(spark, f"{tmp_path}/store", f"{tmp_path}/archive")
    expired = alert("old", create_time=at(-1, -30))
    at_cutoff = alert("edge", create_time=at(days=-30))
    job.load(
        "first",
        table(
            spark,
            "alerts",
            [alert("revised", last_update_time=at(5)), expired, at_cutoff],
        ),
    )
    null_time_alert = alert("t", create_time=None)
    job.load(
        "second", table(spark, "alerts", [alert("revised"), expired, null_time_alert])
    )
    with fail_on_commit(stopped_table), pytest.raises(InterruptedError):
        job.upkeep(NOON)
    assert job.store.read().count() == 5

    def collect_versions():
        return collect_sorted_tuples(
            job.read(), "id", "tier", "status", "superseded_at"
        )

    job.upkeep(NOON)
    assert collect_versions() == [
        ("edge", "store", "current", None),
        ("old", "archive", "expired", None),
        ("revised", "archive", "superseded", at(5)),
        ("revised", "store", "current", None),
        ("t", "store", "current", None),
    ]
    assert len(list(tmp_path.glob("store/data/*"))) == 1
    files_before_rerun = set(tmp_path.rglob("*"))
    job.upkeep(NOON)
    assert set(tmp_path.rglob("*")) == files_before_rerun

    late_alerts = [
        alert("old", last_update_time=at(9)),
        alert("revised", last_update_time=at(2)),
        expired,
    ]
    job.load("late", table(spark, "alerts", late_alerts))
    job.upkeep(NOON)
    assert collect_versions()[1:-1] == [
        ("old", "archive", "superseded", at(9)),
        ("old", "store", "current", None),
        ("revised", "archive", "superseded", at(2)),
        ("revised", "archive", "superseded", at(5)),
        ("revised", "store", "current", None),
    ]


def run_bulk_retention(spark, base_dir):
    """Run and verify retention on 2,000 alerts (half expired), plus a revision and two duplicates."""
    alerts = [alert(f"a{n}", create_time=at(days=-40 * (n % 2))) for n in range(2_000)]
    duplicate_id_alerts = [alerts[1], alerts[-1], alert("a0", last_update_time=at(1))]
    job = AlertRetention(spark, f"{base_dir}/store", f"{base_dir}/archive")
    job.load("first", table(spark, "alerts", alerts[:1_200]))
    job.load("second", table(spark, "alerts", alerts[1_200:] + duplicate_id_alerts))
    job.upkeep(NOON)
    assert collect_sorted_tuples(job.read().groupBy("tier", "status").count()) == [
        ("archive", "expired", 1_000),
        ("archive", "superseded", 1),
        ("store", "current", 1_000),
    ]


def test_retention_shuffles_only_alerts_with_duplicate_ids(unkind_spark, tmp_path):
    with shuffled_rows_per_write() as shuffled_row_counts:
        run_bulk_retention(unkind_spark, tmp_path)
    assert sum(shuffled_row_counts) < 100


def test_retention_handles_duplicates_exceeding_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tacticmap.operators.joins.MAX_BROADCAST_HASHES", 0)
    run_bulk_retention(spark, tmp_path)


def test_backfill_uses_point_in_time_versions_and_resumes_after_failure(
    spark, tmp_path
):
    alerts = [
        alert("revised", "T1"),
        alert("revised", "T2", "T2", last_update_time=at(1)),
        alert("late", "T1", create_time=at(-1), last_update_time=at(1)),
        alert("mild", "T1", severity=0),
    ]
    catalog_df = table(spark, "techniques", [technique("T1", "x"), technique("T2")])

    def run_backfill():
        input_dfs = (table(spark, "alerts", alerts), catalog_df)
        time_range = (NOON, at(days=14))
        return backfill_layers(
            *input_dfs, str(tmp_path), "p", *time_range, titles={"score": "A, title"}
        )

    with fail_before_publish("20240229-120000_p_score"), pytest.raises(
        InterruptedError
    ):
        run_backfill()
    published_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("2*.json")
    }
    assert len(published_mtimes) == 7
    assert collect_sorted_tuples(
        run_backfill().filter("layer IN ('score', 'devices')")
    ) == [
        (NOON, "devices", "p", "T1", "x", 1),
        (NOON, "score", "A, title", "T1", None, 1),
        (at(days=7), "score", "A, title", "T2", None, 2),
    ]
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in published_mtimes.items()
    )
    last_run_layers = [
        json.loads(path.read_bytes()) for path in tmp_path.glob("20240307*.json")
    ]
    assert [layer["techniques"] for layer in last_run_layers] == [[]] * 5


def test_export_pages_are_split_by_byte_size(spark, tmp_path):
    rows = [alert(f"a{n:02}", reason="é" * 5_000) for n in range(30)]
    alerts_df = table(spark, "alerts", rows).selectExpr("*", "'s' AS export_name")
    write_alert_export(
        alerts_df, alerts_df, f"{tmp_path}/saved", page_size=25, page_bytes=100_000
    )
    file_sizes = [path.stat().st_size for path in tmp_path.glob("saved/*/part-*.json")]
    assert len(file_sizes) == 5 and max(file_sizes) < 111_000
    saved_df = read_saved_searches(spark, f"{tmp_path}/saved")
    assert collect_sorted_tuples(saved_df, "position", "id") == [
        (n + 1, f"a{n:02}") for n in range(30)
    ]


def test_saved_search_overwrite_is_atomic_for_readers(spark, tmp_path):
    def run_export(label):
        rows = [alert(f"{label} {org}", org_key=org) for org in "ABC"]
        return export_alerts(table(spark, "alerts", rows), str(tmp_path), "p", NOON)

    export_dir = run_export("old")
    with fail_before_publish(f"{export_dir}/export_name=B"), pytest.raises(
        InterruptedError
    ):
        run_export("new")
    assert values(read_saved_searches(spark, export_dir), "id") == [
        "new A",
        "new B",
        "new C",
    ]
    run_export("next")
    assert values(read_alert_export(spark, export_dir), "id") == [
        "next A",
        "next B",
        "next C",
    ]
    assert len(list(Path(export_dir).glob("_superseded/*/export_name=*"))) == 6
