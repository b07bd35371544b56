import json
from datetime import timedelta
from pathlib import Path
from random import Random

import pytest

from tacticmap.jobs.alert_export import answer_searches, export_alerts, read_page
from tacticmap.operators import ordering, search
from tacticmap.sources.exports import (
    read_alert_export,
    read_export_files,
    read_saved_searches,
)
from tacticmap.sources.stored import read_table
from tests.building import (
    NOON,
    alert,
    at,
    shuffled_rows_per_write,
    table,
    collect_sorted_tuples,
    values,
)

TICK = timedelta(microseconds=1)


def test_lookback_window_bounds_are_inclusive(spark):
    times = [at(days=-7) - TICK, at(days=-7), NOON, NOON + TICK, None]
    alerts = table(
        spark, "alerts", [alert(str(n), create_time=t) for n, t in enumerate(times)]
    )
    assert values(search.search_alerts(alerts, NOON.replace(tzinfo=None)), "id") == [
        "1",
        "2",
    ]


def test_search_filters_on_latest_alert_version(spark):
    update_fields = {"last_update_time": at(1)}
    versions = [
        alert("calmed"),
        alert("calmed", severity=0, **update_fields),
        alert("moved"),
        alert("moved", create_time=at(days=-30), **update_fields),
        alert("raised", severity=0),
        alert("raised", severity=9, **update_fields),
        alert("raised", severity=9, **update_fields),
    ]
    matches = search.search_alerts(table(spark, "alerts", versions), NOON)
    assert collect_sorted_tuples(matches, "id", "severity") == [("raised", 9)]


@pytest.mark.parametrize("max_merged_rows", [ordering.MAX_MERGED_ROWS, 0])
def test_pagination_has_no_overlaps_or_gaps(unkind_spark, monkeypatch, max_merged_rows):
    monkeypatch.setattr(ordering, "MAX_MERGED_ROWS", max_merged_rows)
    times = {"a": at(5), "b": at(1), "c": at(1), "d": at(0), "e": None}
    alerts = table(
        unkind_spark, "alerts", [alert(a, first_event_time=t) for a, t in times.items()]
    )
    pages = [
        collect_sorted_tuples(
            search.paginate_alerts(alerts, 2, offset), "position", "id"
        )
        for offset in (0, 2, 4)
    ]
    assert pages == [[(1, "a"), (2, "b")], [(3, "c"), (4, "d")], [(5, "e")]]


@pytest.mark.parametrize("criteria", [{"alert_type": "watchlist"}, {"days": 0}])
def test_invalid_search_raises_before_writing(spark, tmp_path, criteria):
    with pytest.raises(ValueError):
        export_alerts(table(spark, "alerts", []), str(tmp_path), "p", NOON, **criteria)
    assert not list(tmp_path.iterdir())


def test_saved_search_round_trip_preserves_rows_and_order(
    unkind_spark, awkward_dir, tmp_path
):
    alerts = read_table(unkind_spark, awkward_dir, "alerts")
    as_of = at(days=2)
    folder = export_alerts(
        alerts, str(tmp_path), "a/b", as_of, alert_type="ALL", page_size=25
    )

    def collect_by_id(df):
        return {
            row["id"]: row for row in df.select(alerts.columns).toArrow().to_pylist()
        }

    expected = collect_by_id(
        search.search_alerts(alerts, as_of, search.resolve_alert_types("ALL"))
    )
    saved = read_saved_searches(unkind_spark, folder)
    assert collect_by_id(saved) == expected
    assert collect_by_id(read_alert_export(unkind_spark, folder)) == expected

    largest_export = saved.filter("export_name = 'BIG_cb_analytics_alert'")
    reordered = search.paginate_alerts(largest_export.drop("position"), rows=1_000)
    assert collect_sorted_tuples(
        largest_export, "position", "id"
    ) == collect_sorted_tuples(reordered, "position", "id")
    pages = Path(folder, "export_name=BIG_cb_analytics_alert").glob("part-*")
    page_sizes = [len(json.loads(page.read_bytes())["results"]) for page in pages]
    assert len(page_sizes) > 2 and max(page_sizes) == 25


def test_rerun_overwrites_only_requested_searches(spark, tmp_path):
    old_alerts = table(
        spark, "alerts", [alert(f"old-{org}", org_key=org) for org in "ABC"]
    )
    export_alerts(old_alerts, str(tmp_path), "p", NOON)
    new_alerts = table(
        spark, "alerts", [alert(f"new-{org}", org_key=org) for org in "AC"]
    )
    folder = export_alerts(
        new_alerts, str(tmp_path), "p", NOON, organisations=["A", "B"]
    )

    assert values(read_saved_searches(spark, folder), "id") == ["new-A", "old-C"]
    files = read_export_files(spark, folder)
    assert collect_sorted_tuples(files, "project", "alert_type") == [
        (org, "CB_ANALYTICS") for org in "ABC"
    ]


def test_grouped_export_keeps_latest_alert_per_group(spark, tmp_path):
    rows = [
        alert("old"),
        alert("new", first_event_time=at(1)),
        alert("mild", severity=2),
    ]
    alerts = table(spark, "alerts", [*rows, alert("elsewhere", org_key="B")])
    folder = export_alerts(
        alerts, str(tmp_path), "p", NOON, min_severity=3, group_by=["device_id"]
    )
    (page,) = Path(folder).glob("export_name=ORG_*/part-*")
    (saved,) = json.loads(page.read_bytes())["results"]
    assert (saved["id"], saved["group_size"]) == ("new", 2)


@pytest.mark.parametrize("page_size", [3, 40])
def test_batched_searches_match_individual_searches(unkind_spark, tmp_path, page_size):
    rng = Random(page_size)
    alerts = [
        alert(
            f"a{n}",
            org_key=rng.choice(["BIG"] * 9 + ["small"]),
            type=rng.choice(["CB_ANALYTICS"] * 3 + ["WATCHLIST"]),
            create_time=at(days=-rng.randrange(40) / 2),
            first_event_time=rng.choice([None, at(rng.randrange(300))]),
        )
        for n in range(2_000)
    ]
    requests = [
        {
            "request_id": n,
            "org_key": rng.choice(["BIG", "BIG", "small"]),
            "alert_type": rng.choice(["CB_ANALYTICS", "WATCHLIST", "ALL"]),
            "lookback_days": rng.choice([1, 5, 30]),
            "requested_at": at(days=-rng.randrange(6)),
        }
        for n in range(60)
    ]
    invalid_requests = [
        requests[0] | {"request_id": 98, "alert_type": "EVENTS"},
        requests[0] | {"request_id": 99, "lookback_days": 0},
    ]
    summary = answer_searches(
        table(unkind_spark, "search_requests", requests + invalid_requests),
        table(unkind_spark, "alerts", alerts),
        str(tmp_path),
        page_size,
    )

    def find_matching_ids(request):
        end = request["requested_at"]
        matches = [
            (NOON - (row["first_event_time"] or at(days=-99)), row["id"])
            for row in alerts
            if row["org_key"] == request["org_key"]
            and request["alert_type"] in (row["type"], "ALL")
            and end - timedelta(request["lookback_days"]) <= row["create_time"] <= end
        ]
        return [alert_id for _, alert_id in sorted(matches)]

    expected_ids = [find_matching_ids(request) for request in requests]
    assert collect_sorted_tuples(summary.filter("status = 'done'")) == [
        (n, "done", len(ids), len(ids[:page_size]), ids[0], ids[:page_size][-1])
        for n, ids in enumerate(expected_ids)
    ]
    assert collect_sorted_tuples(unkind_spark.read.parquet(f"{tmp_path}/pages")) == [
        (n, position, alert_id)
        for n, ids in enumerate(expected_ids)
        for position, alert_id in enumerate(ids[:page_size], 1)
    ]
    page = read_page(unkind_spark, str(tmp_path), 7).collect()
    assert [row.id for row in page] == expected_ids[7][:page_size]
    assert {row.device_name for row in page} == {"host"}
    rejected = unkind_spark.read.parquet(f"{tmp_path}/rejected_requests")
    assert collect_sorted_tuples(rejected, "request_id", "rejection") == [
        (98, "unknown_alert_type"),
        (99, "lookback_below_one_day"),
    ]


def test_overlapping_pages_are_built_without_shuffling_page_rows(
    unkind_spark, tmp_path
):
    alerts = [
        alert(f"a{n:03}", create_time=at(n), first_event_time=at(n)) for n in range(600)
    ]
    alerts += [alerts[300], alerts[301] | {"last_update_time": at(1), "severity": 9}]
    requests = [
        {"request_id": n, "org_key": "ORG", "requested_at": at(n)}
        for n in range(350, 600)
    ]
    inputs = table(unkind_spark, "search_requests", requests), table(
        unkind_spark, "alerts", alerts
    )
    with shuffled_rows_per_write() as shuffled_row_counts:
        answer_searches(*inputs, str(tmp_path), page_size=300)
    expected_page_rows = [
        (n, k + 1, f"a{n - k:03}") for n in range(350, 600) for k in range(300)
    ]
    assert (
        collect_sorted_tuples(unkind_spark.read.parquet(f"{tmp_path}/pages"))
        == expected_page_rows
    )
    assert collect_sorted_tuples(
        unkind_spark.read.parquet(f"{tmp_path}/alerts"), "id", "severity"
    ) == [(f"a{n:03}", 9 if n == 301 else 5) for n in range(51, 600)]
    assert sum(shuffled_row_counts) < len(expected_page_rows) / 4
