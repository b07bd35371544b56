"""Tests for stores and daily scores under duplicate, out-of-order and interrupted updates."""

import json

import pytest

from tacticmap.jobs.daily_scores import DailyScores
from tacticmap.jobs.stores import AlertStore, CatalogStore, ReportStore
from tests.building import (
    NOON,
    alert,
    at,
    day_number,
    table,
    technique,
    collect_sorted_tuples,
    values,
)
from tests.failing import fail_on_commit


def make_export(export_id, *alerts):
    return {
        "export_id": export_id,
        "body": json.dumps({"results": alerts}, default=str),
    }


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_merge_exports_is_order_independent_and_idempotent(spark, tmp_path, order):
    later = {"last_update_time": at(1)}
    exports = [
        make_export(1, alert("tie", severity=1), alert("new", severity=1), alert(None)),
        make_export(
            2,
            alert("new", severity=2),
            alert("new", severity=3, policy="strict"),
            alert("old", severity=None, **later),
        ),
    ]
    store = AlertStore(spark, str(tmp_path))
    store.seed(table(spark, "alerts", [alert("tie"), alert("tie"), alert("old")]))
    for index in order:
        store.merge_exports(table(spark, "alert_exports", [exports[index]]))
    assert collect_sorted_tuples(
        store.table.read(), "id", "severity", "export_id", "device_name"
    ) == [
        ("new", 3, 2, "host"),
        ("old", None, 2, "host"),
        ("tie", 5, None, "host"),
    ]
    assert values(store.table.read(), "extra_fields.policy") == [None, None, "strict"]
    assert values(spark.read.parquet(f"{tmp_path}/quarantine/*"), "problem") == [
        "missing_id"
    ]

    version = store.table.version()
    store.seed(table(spark, "alerts", [alert("other")]))
    store.merge_exports(table(spark, "alert_exports", exports))
    assert store.table.version() == version


def test_interrupted_merge_leaves_store_readable(spark, tmp_path):
    store = AlertStore(spark, str(tmp_path))
    store.seed(table(spark, "alerts", [alert("stored")]))
    with fail_on_commit("alerts"), pytest.raises(InterruptedError):
        store.merge_exports(
            table(spark, "alert_exports", [make_export(1, alert("new"))])
        )
    assert values(store.table.read(), "id") == ["stored"]


def test_error_and_stale_responses_do_not_overwrite_reports(spark, tmp_path):
    responses = [
        (at(-1), {"id": "R1", "title": "stale"}),
        (at(5), {"message": "not found"}),
        (at(1), {"id": "R2", "link": "https://feeds.example/R2"}),
    ]
    responses_df = table(
        spark,
        "report_responses",
        [
            {
                "response_id": n,
                "requested_id": "R1",
                "fetched_at": time,
                "body": json.dumps(body),
            }
            for n, (time, body) in enumerate(responses)
        ],
    )
    store = ReportStore(spark, str(tmp_path))
    seed_rows = [
        {"id": report_id, "title": "stored", "fetched_at": NOON}
        for report_id in ("R1", "R2")
    ]
    store.seed(table(spark, "reports", seed_rows))
    store.merge_answers(responses_df)
    store.merge_answers(responses_df)
    assert store.table.version() == 2
    assert collect_sorted_tuples(store.table.read(), "id", "title", "link") == [
        ("R1", "stored", None),
        ("R2", None, "https://feeds.example/R2"),
    ]


def test_catalog_changes_only_on_successful_refresh(spark, tmp_path):
    release = json.dumps([technique("T1", revoked=True), technique("T2")])
    # The second download is intentionally truncated.
    valid = {"release_id": 1, "body": release}
    truncated = {"release_id": 2, "body": release[:-1]}
    downloads_df = table(spark, "catalog_files", [valid, truncated])
    store = CatalogStore(spark, str(tmp_path))
    store.seed(table(spark, "techniques", [technique("T1")]))

    assert store.refresh(table(spark, "catalog_files", [truncated])).isEmpty()
    assert values(spark.read.parquet(f"{tmp_path}/quarantine/*"), "problem") == [
        "malformed"
    ]
    with fail_on_commit("techniques"), pytest.raises(InterruptedError):
        store.refresh(downloads_df)
    assert values(store.table.read(), "technique_id") == ["T1"]

    assert values(store.refresh(downloads_df), "status") == ["added", "revoked"]
    assert values(store.table.read(), "technique_id") == ["T2"]
    assert store.refresh(downloads_df).isEmpty()
    reissued_df = table(spark, "catalog_files", [valid | {"release_id": 3}])
    assert values(store.refresh(reissued_df), "status") == ["kept", "kept"]


@pytest.mark.parametrize("stopped_table", ["scores", "ledger"])
def test_alert_revision_retracts_previous_scores(spark, tmp_path, stopped_table):
    catalog_df = table(
        spark, "techniques", [technique("T1", "x", "y"), technique("T2")]
    )
    later = {"last_update_time": at(1)}
    earlier = {"last_update_time": at(-1)}
    first_batch = [
        alert("quiet", "T1", create_time=at(days=-5)),
        alert("moved", "T1", "T1", create_time=at(days=-1)),
        alert("retyped", "T2"),
        alert("kept", "T2"),
    ]
    second_batch = [
        alert("moved", "T2", create_time=None, **later),
        alert("retyped", "T2", type="WATCHLIST", **later),
        alert("kept", "T1", **earlier),
        first_batch[0],
    ]
    job = DailyScores(spark, str(tmp_path))
    job.apply("first", table(spark, "alerts", first_batch), catalog_df)
    unaffected_day = at(days=-5).date()
    unaffected_files = job.scores.read([day_number(unaffected_day)]).inputFiles()

    revisions_df = table(spark, "alerts", second_batch)
    with fail_on_commit(stopped_table), pytest.raises(InterruptedError):
        job.apply("second", revisions_df, catalog_df)
    if stopped_table == "ledger":
        with pytest.raises(RuntimeError, match="'second' was stopped"):
            job.apply("third", revisions_df, catalog_df)
    job.apply("second", revisions_df, catalog_df)
    job.apply("second", revisions_df, catalog_df)

    assert collect_sorted_tuples(job.scores.read()) == [
        (None, "T2", 1, 1),
        (unaffected_day, "T1", 2, 1),
        (NOON.date(), "T2", 1, 1),
    ]
    assert (
        job.scores.read([day_number(unaffected_day)]).inputFiles() == unaffected_files
    )
    assert (job.scores.version(), set(job.scores.loads())) == (2, {"first", "second"})
