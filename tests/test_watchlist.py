"""Tests for watchlist alerts and their reports against hand-computed results."""

import pytest

from tacticmap.operators import layers, watchlist
from tests.building import alert, table, collect_sorted_tuples, values

REPORT_ID_BY_ALERT = {
    "W1": "R1",
    "W2": "R1",
    "W3": "R2",
    "W4": "R3",
    "W5": "R404",
    "W6": None,
}

REPORTS = [
    {
        "id": "R1",
        "title": "new",
        "owner": {"team": "blue"},
        "tags": ["x", "t1059", "T1055.012"],
    },
    {"id": "R2", "tags": ["T1059", "t1003 t1098", "port8080"]},
    {"id": "R3"},
    {"id": "R9", "tags": ["t1566"]},
]


@pytest.fixture(scope="module")
def alerts(spark):
    rows = [
        alert(a, type="WATCHLIST", report_id=r, report_title="old")
        for a, r in REPORT_ID_BY_ALERT.items()
    ]
    return table(spark, "alerts", rows).select("report_title", "report_id", "id")


@pytest.fixture(scope="module")
def reports(spark):
    return table(spark, "reports", REPORTS).select("id", "title", "owner", "tags")


def test_every_referenced_report_is_either_found_or_unresolved(alerts, reports):
    report_ids_df = watchlist.distinct_report_ids(alerts)
    assert values(report_ids_df, "report_id") == ["R1", "R2", "R3", "R404"]
    assert values(watchlist.lookup_reports(reports, report_ids_df), "id") == [
        "R1",
        "R2",
        "R3",
    ]
    assert values(
        watchlist.unresolved_reports(report_ids_df, reports), "report_id"
    ) == ["R404"]


def test_joined_columns_are_sorted_prefixed_and_disambiguated(alerts, reports):
    joined_df = watchlist.enrich_watchlist_alerts(alerts, reports)
    assert joined_df.columns == [
        "id",
        "report_id",
        "report_title_x",
        "report_title_y",
        "report_owner.team",
        "report_owner.feed",
        "report_tags",
    ]
    assert collect_sorted_tuples(
        joined_df, "id", "report_title_x", "report_title_y", "`report_owner.team`"
    ) == [
        ("W1", "old", "new", "blue"),
        ("W2", "old", "new", "blue"),
        ("W3", "old", None, None),
        ("W4", "old", None, None),
    ]


def test_explode_preserves_reports_without_tags(reports):
    tags_df = watchlist.explode_report_tags(reports, keep_list=True)
    assert collect_sorted_tuples(
        tags_df.filter("id IN ('R3', 'R9')"), "id", "tags", "tag_pos", "technique_id"
    ) == [
        ("R3", None, None, None),
        ("R9", ["t1566"], 0, "T1566"),
    ]


def test_layer_lists_distinct_techniques_from_referenced_reports(alerts, reports):
    entries_df = layers.layer_watchlist(alerts, reports)
    assert values(entries_df, "technique_id") == ["T1003", "T1055", "T1059", "T8080"]
