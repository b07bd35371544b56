import re
from pathlib import Path

import pytest

from tacticmap.cli import main


@pytest.fixture
def run(spark, data_root, tmp_path, capsys):
    """Provide a CLI runner that expands the DATA and OUT directory placeholders and returns stdout."""

    def run_command(command: str) -> str:
        data_dir = str(data_root / "sf0.001")
        output_dir = str(tmp_path)
        main(
            [
                arg.replace("DATA", data_dir).replace("OUT", output_dir)
                for arg in command.split()
            ]
        )
        return capsys.readouterr().out.strip()

    return run_command


def test_alert_export_to_analytics_and_watchlist_reports(run):
    export_path = run(
        "export-alerts --data DATA --output OUT --project p --type ALL --days 30 --as-of 2024-02-26"
    )
    common_args = f"--alert-files {export_path} --output OUT --project p"
    analytics_dir = Path(
        run(f"analytics-report {common_args} --catalog-file DATA/catalog_files.parquet")
    )
    assert (
        len(list(analytics_dir.glob("2*.json"))),
        len(list(analytics_dir.glob("*.csv"))),
    ) == (5, 4)
    watchlist_dir = Path(
        run(f"watchlist-report {common_args} --answers DATA/report_responses.parquet")
    )
    assert (watchlist_dir / "p_watchlist_alerts.csv").is_dir()
    for layer in [*analytics_dir.glob("2*.json"), *watchlist_dir.glob("2*.json")]:
        assert "techniqueID" in layer.read_text(encoding="utf-8")


@pytest.mark.parametrize(
    ("line", "written"),
    [
        ("answer-searches", "summary"),
        ("org-coverage --as-of 2024-02-26T00:00Z", "20240226-000000_7d/layers"),
        ("audit-alerts", "verdict=quarantined"),
        ("merge-exports --alert-files DATA/alert_exports.parquet", "alerts/manifests"),
        ("merge-answers --answers DATA/report_responses.parquet", "reports/manifests"),
        (
            "refresh-catalog --catalog-file DATA/catalog_files.parquet",
            "techniques/manifests",
        ),
        ("load-scores --load DATA/alerts.parquet", "scores/manifests"),
        ("stream score-layer", "layers/live_score_00000000.json"),
        ("stream export-facts", "facts/manifests"),
        ("stream report-resolution", "lookups/manifests"),
        (
            "backfill-layers --project p --first 2024-02-05 --last 2024-02-12 --title score S",
            "20240212-000000_p_score.json",
        ),
        ("query layer_score", "_SUCCESS"),
    ],
)
def test_command_writes_its_output(run, tmp_path, line, written):
    assert run(f"{line} --data DATA --output OUT/new")
    assert (tmp_path / "new" / written).exists()


def test_export_and_retention_commands(run):
    common_args = "--output OUT --project p"
    indicators_dir = run(
        f"export-indicators --alert-files DATA/alert_exports.parquet {common_args}"
    )
    reports_dir = run(
        f"export-reports --answers DATA/report_responses.parquet {common_args}"
    )
    assert Path(indicators_dir).is_dir() and Path(reports_dir).is_dir()
    tiers = run(
        "retain-alerts --store OUT/s --archive OUT/a --load DATA/alerts.parquet"
    )
    assert "expired" in tiers and "superseded" in tiers


def test_store_compaction_leaves_one_data_directory(run, tmp_path):
    run(
        "merge-exports --alert-files DATA/alert_exports.parquet --data DATA --output OUT"
    )
    assert len(list(tmp_path.glob("alerts/data/*"))) == 2
    assert run("compact alert-store --data DATA --output OUT") == ""
    assert len(list(tmp_path.glob("alerts/data/*"))) == 1


def test_rejects_unknown_alert_type(run):
    with pytest.raises(SystemExit):
        run("export-alerts --data DATA --output OUT --project p --type EVENTS")
