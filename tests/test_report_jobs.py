"""Test the report jobs end to end using files on disk. The malformed inputs are synthetic."""

import csv
import json
from pathlib import Path

import pytest

from tacticmap.jobs import org_coverage as org_coverage_module
from tacticmap.jobs.alert_audit import audit_alerts
from tacticmap.jobs.analytics_report import analytics_report
from tacticmap.jobs.org_coverage import org_coverage
from tacticmap.jobs.watchlist_report import watchlist_report
from tests.building import (
    NOON,
    alert,
    at,
    table,
    technique,
    collect_sorted_tuples,
    values,
)


def save(folder: Path, **documents) -> str:
    """Write each document to ``<name>.json``, serializing non-string values as JSON."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in documents.items():
        text = (
            content
            if isinstance(content, str)
            else json.dumps(content, indent=4, default=str)
        )
        (folder / f"{name}.json").write_text(text, encoding="utf-8")
    return str(folder)


def csv_records(folder: Path) -> list[dict]:
    assert folder.is_dir()
    records = []
    for part_path in sorted(folder.glob("part-*")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def layer_scores(path: Path | str) -> dict[str, int]:
    entries = json.loads(Path(path).read_bytes())["techniques"]
    return {entry["techniqueID"]: entry["score"] for entry in entries}


def test_analytics_report(spark, tmp_path):
    extra_fields = {
        "policy": "strict",
        "site": {"city": "Köln"},
        "position": "top",
        "Tactic": "mine",
    }
    conflicting_fields = {"ID": "clash", "indicator_pos": "7", "": "nameless"}
    first_alert = alert("A", "T1", "T2", **extra_fields, **conflicting_fields)
    alerts_dir = save(
        tmp_path / "in put",
        monday={
            "results": [
                first_alert,
                alert(None, "T1"),
                alert("W", "T1", type="WATCHLIST"),
            ]
        },
        tuesday="\N{ZERO WIDTH NO-BREAK SPACE}"
        + json.dumps({"results": [alert("B", "T1", severity="high")]}, default=str),
        cut='{"results": [{"id": "C"}, {"id"',
        refused={"message": "forbidden"},
    )
    save(
        tmp_path,
        catalog=[technique("T1", "x", "y"), technique("T2", "x", revoked=True)],
    )
    report = analytics_report(
        spark,
        alerts_dir,
        f"{tmp_path}/catalog.json",
        f"{tmp_path}/out",
        "p",
        csv=True,
        run_time=NOON,
    )
    folder = tmp_path / "out" / "20240222-120000_p_analytics"
    assert report.folder == str(folder)

    assert sorted(path.name for path in folder.glob("2024*.json")) == [
        f"20240222-120000_p_{layer}.json"
        for layer in ("alert_count", "basic", "devices", "score", "sensor_action")
    ]
    assert layer_scores(folder / "20240222-120000_p_score.json") == {"T1": 4}
    assert csv_records(folder / "p_chart_severity.csv") == [
        {"position": "1", "severity": "5", "count": "2"}
    ]
    (radar,) = csv_records(folder / "p_chart_radar.csv")
    assert radar == {"tactics": '["x","y"]', "counts": "[2,2]"}

    facts = {
        (row["id"], row["tactic"]): row for row in csv_records(folder / "p_alerts.csv")
    }
    assert sorted(facts) == [("A", "x"), ("A", "y"), ("B", "x"), ("B", "y")]
    assert (facts["A", "x"]["policy"], facts["A", "x"]["site"]) == (
        "strict",
        '{"city":"Köln"}',
    )
    assert json.loads(facts["A", "x"]["extra_fields"]) == conflicting_fields
    assert (facts["A", "x"]["position"], facts["A", "x"]["Tactic_x"]) == ("top", "mine")

    quarantined = spark.read.parquet(f"{folder}/quarantine/exports")
    assert collect_sorted_tuples(
        quarantined, "substring_index(file, '/', -2)", "position", "problem"
    ) == [
        ("in put/cut.json", None, "malformed"),
        ("in put/monday.json", 1, "missing_id"),
        ("in put/refused.json", None, "no_results"),
    ]


def test_empty_input_produces_empty_tables_and_layers(spark, tmp_path):
    save(tmp_path, alerts={"results": []}, catalog=[technique("T1", "x")])
    report = analytics_report(
        spark,
        f"{tmp_path}/alerts.json",
        f"{tmp_path}/catalog.json",
        f"{tmp_path}/out",
        "p",
    )
    assert [layer_scores(path) for path in report.layers.paths.values()] == [{}] * 5
    assert csv_records(Path(report.folder, "p_chart_tactic.csv")) == []
    assert not Path(report.folder, "p_alerts.csv").exists()


def test_keep_revoked_retains_techniques_and_duplicate_json_key_uses_last_value(
    spark, tmp_path
):
    export = json.dumps({"results": [alert("A", "T1")]}, default=str)
    duplicate_key_json = export.replace('"id": "A"', '"id": "first", "id": "last"')
    save(
        tmp_path,
        alerts=duplicate_key_json,
        catalog=[technique("T1", "x", revoked=True)],
    )
    paths = (f"{tmp_path}/alerts.json", f"{tmp_path}/catalog.json", f"{tmp_path}/out")
    report = analytics_report(spark, *paths, "p", keep_revoked=True, max_items=5)
    (layer_path,) = Path(report.folder).glob("2*_alert_count.json")
    (entry,) = json.loads(layer_path.read_bytes())["techniques"]
    assert (entry["techniqueID"], entry["metadata"][0]["value"]) == ("T1", "last")


def test_watchlist_report(spark, tmp_path):
    alerts = [
        {"id": "W1", "report_id": "R1"},
        {"report_id": "R1"},
        {"report_id": "R2"},
        {"id": "W"},
    ]
    alerts_dir = save(
        tmp_path / "alerts",
        p_watchlist_alert={"results": alerts},
        unnamed={"results": [{"id": "W5", "report_id": "R2"}]},
        p_cb_analytics_alert={"results": [{"id": "A", "report_id": "R3"}]},
    )
    responses_dir = save(
        tmp_path / "answers",
        R1={
            "id": "R1",
            "tags": ["t1059", "T1059"],
            "owner": {"team": "blue"},
            "visibility": "all",
        },
        R2="<html>bad gateway</html>",
        R3={"id": "R3", "tags": ["t1566"]},
    )
    report = watchlist_report(
        spark, alerts_dir, responses_dir, f"{tmp_path}/out", "p", run_time=NOON
    )
    folder = Path(report.folder)

    assert layer_scores(folder / "20240222-120000_p_watchlist.json") == {"T1059": 1}
    (unresolved,) = csv_records(folder / "p_unresolved_reports.csv")
    assert unresolved == {"report_id": "R2", "n_alerts": "2"}
    columns = ("id", "report_owner.team", "report_tags", "report_visibility")
    records = csv_records(folder / "p_watchlist_alerts.csv")
    assert sorted(tuple(record[name] for name in columns) for record in records) == [
        ("", "blue", '["t1059","T1059"]', "all"),
        ("W1", "blue", '["t1059","T1059"]', "all"),
    ]
    quarantined = spark.read.parquet(f"{folder}/quarantine/answers")
    assert collect_sorted_tuples(quarantined, "requested_id", "problem", "body") == [
        ("R2", "malformed", "<html>bad gateway</html>")
    ]


def test_org_coverage_resumes_after_interruption(spark, tmp_path, monkeypatch):
    alerts = [
        alert("A1", "T1", "T1", org_key="A"),
        alert("A2", org_key="A", type="WATCHLIST", report_id="R1"),
        alert("B1", "T1", org_key="b/1"),
        alert("old", "T1", org_key="C", create_time=at(days=-8)),
    ]
    catalog = table(spark, "techniques", [technique("T1", "x")])
    reports = table(spark, "reports", [{"id": "R1", "tags": ["t1059"]}])

    def run_job(rows):
        return org_coverage(
            table(spark, "alerts", rows), catalog, reports, str(tmp_path), NOON
        )

    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(org_coverage_module, "layer_document", raise_interrupted)
        run_job(alerts)
    folder = tmp_path / "20240222-120000_7d"
    assert not (folder / "layers").exists()

    # Rerun with no alerts so the result can only come from previously completed steps.
    assert collect_sorted_tuples(run_job([]), "org_key", "layer", "score") == [
        ("A", "score", 2),
        ("A", "watchlist", 1),
        ("b/1", "score", 1),
    ]
    scores_by_partition = {
        path.parts[-3:-1]: layer_scores(path)
        for path in folder.glob("layers/*/*/part-*")
    }
    assert scores_by_partition == {
        ("org=A", "layer=score"): {"T1": 2},
        ("org=A", "layer=watchlist"): {"T1059": 1},
        ("org=b%2F1", "layer=score"): {"T1": 1},
        ("org=b%2F1", "layer=watchlist"): {},
        ("org=C", "layer=score"): {},
        ("org=C", "layer=watchlist"): {},
    }
    assert values(spark.read.parquet(f"{folder}/alerts/org=A"), "id") == ["A1", "A2"]

    paths_before_rerun = set(tmp_path.rglob("*"))
    run_job(alerts)
    assert set(tmp_path.rglob("*")) == paths_before_rerun


def test_audit_writes_each_row_with_its_verdict(spark, tmp_path):
    rows = [
        alert("fine"),
        alert("bad", severity=0, device_name="", first_event_time=at(1)),
    ]
    audit_alerts(table(spark, "alerts", rows), f"{tmp_path}/out")
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out"), "id", "verdict", "broken_rules"
    ) == [
        (
            "bad",
            "quarantined",
            ["bad_severity", "event_after_creation", "missing_device_name"],
        ),
        ("fine", "passed", []),
    ]


def test_audit_error_lists_missing_columns(spark, tmp_path):
    with pytest.raises(ValueError, match="missing column.* severity, report_id"):
        audit_alerts(
            table(spark, "alerts", []).drop("severity", "report_id"), str(tmp_path)
        )
