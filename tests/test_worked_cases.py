"""Tests for named queries on a small synthetic alert dataset against hand-computed results."""

import json
from datetime import date

import pytest

from tacticmap.plans.listing import discover_queries
from tests.building import (
    NOON,
    alert,
    at,
    indicator,
    technique,
    collect_sorted_tuples,
    write_tables,
)

QUERIES = discover_queries()

CATALOG = [
    technique("T1001", "x", "y", platform=["windows"]),
    technique("T1002", "y"),
    technique("T1003", "x"),
    technique("T1004", "x", revoked=True),
    technique("T1001.001", x_mitre_is_subtechnique=True),
]
NEW_RELEASE = [technique("T1001"), technique("T1004")]

A = alert(
    "A",
    severity=9,
    sensor_action="DENY",
    device_os="WINDOWS",
    threat_indicators=[
        indicator("MITRE_T1001_001_X", "MITRE_T1001_X", sha256="AA"),
        indicator("MITRE_T1002_X", sha256="bb"),
    ],
)
WATCHLIST_FIELDS = {
    "type": "WATCHLIST",
    "report_id": "R1",
    "workflow": {"state": "DISMISSED"},
}

# A is duplicated, and B is revised from T1002 to T1001. C is a week older than the others.
ALERTS = [
    A,
    A,
    alert("B", "T1002", severity=3, first_event_time=at(10), last_update_time=at(-5)),
    alert("B", "T1001", severity=8, first_event_time=at(10)),
    alert(
        "C", "T1002", device_id=2, create_time=at(days=-7), sensor_action="TERMINATE"
    ),
    alert("D", "T1004", "T1001.001", "T9999", org_key="TWO", device_id=3, severity=8),
    alert("E", org_key="TWO", device_id=3, threat_indicators=None),
    alert(
        "W",
        first_event_time=at(5),
        severity=6,
        last_update_time=at(days=1),
        **WATCHLIST_FIELDS,
    ),
]

EXPORTS = [
    {"results": [{"id": "a", "type": "CB_ANALYTICS"}, {"id": None}], "num_found": 5},
    {"results": [{"id": "b"}]},
    {"results": []},
    {"message": "forbidden"},
]

EXPECTED = {
    "combined_coverage": [
        ("ORG", "T1001", 2, 1, "both"),
        ("ORG", "T1002", 2, 0, "analytics"),
        ("ORG", "T8443", 0, 1, "watchlist"),
    ],
    "tactic_coverage_gaps": [
        ("ORG", "x", 2, 1, 0.5, "T1003"),
        ("ORG", "y", 2, 2, 1.0, ""),
        ("TWO", "x", 2, 0, 0.0, "T1001,T1003"),
        ("TWO", "y", 2, 0, 0.0, "T1001,T1002"),
    ],
    "omitted_alerts": [
        ("ORG", "included", 3, 2, 1.0),
        ("TWO", "no_indicators", 1, 0, 0.5),
        ("TWO", "unmatched", 1, 1, 0.5),
    ],
    "unmatched_ttp_tokens": [
        ("MITRE_T1001.001_X", "T1001.001", "subtechnique", 1, 1),
        ("MITRE_T1004_X", "T1004", "revoked", 1, 1),
        ("MITRE_T9999_X", "T9999", "unknown_id", 1, 1),
    ],
    "catalog_release_impact": [
        ("T1001", 10, 5, -5),
        ("T1002", 4, 0, -4),
        ("T1004", 0, 1, 1),
    ],
    "subtechnique_scores": [("T1001.001", "T1001", 2, 2, True)],
    "platform_layer_scores": [
        ("other", "T1001", 1, 1, False),
        ("other", "T1002", 1, 1, False),
        ("windows", "T1001", 1, 1, True),
        ("windows", "T1002", 1, 1, False),
    ],
    "weekly_layer_diff": [
        ("ORG", "T1001", 0, 2, "new"),
        ("ORG", "T1002", 1, 1, "same"),
    ],
    "daily_tactic_trend": [
        *(("x", date(2024, 2, day), 0, 0) for day in range(15, 22)),
        ("x", date(2024, 2, 22), 2, 2),
        ("y", date(2024, 2, 15), 1, 1),
        *(("y", date(2024, 2, day), 0, 1) for day in range(16, 22)),
        ("y", date(2024, 2, 22), 2, 2),
    ],
    "technique_transitions": [
        ("T1001", "T1001", 1, 1, 1.0),
        ("T1002", "T1001", 1, 1, 1.0),
    ],
    "watchlist_analytics_correlation": [("W", 2, 9, "A")],
    "watchlist_technique_scores": [
        ("T1001", 1, 1, 1, 6, True),
        ("T8443", 1, 1, 1, 6, False),
    ],
    "technique_cooccurrence": [("T1001", "T1002", 1, 2, 2, 0.75)],
    "hash_prevalence": [("aa", 4, 3, 2, NOON, 2), ("bb", 1, 1, 1, NOON, 1)],
    "tactic_severity_totals": [
        ("both", "x", 8, 1, 1, 1),
        ("both", "x", 9, 4, 1, 1),
        ("both", "y", 3, 1, 1, 1),
        ("both", "y", 5, 1, 1, 1),
        ("both", "y", 8, 1, 1, 1),
        ("both", "y", 9, 6, 1, 1),
        ("severity", None, 3, 1, 1, 1),
        ("severity", None, 5, 1, 1, 1),
        ("severity", None, 8, 2, 1, 1),
        ("severity", None, 9, 10, 1, 1),
        ("tactic", "x", None, 5, 2, 1),
        ("tactic", "y", None, 9, 3, 2),
        ("total", None, None, 14, 3, 2),
    ],
    "top_alerts_per_technique": [
        ("ORG", "T1001", 1, "A", 9, NOON, "host"),
        ("ORG", "T1001", 2, "B", 8, at(10), "host"),
        ("ORG", "T1002", 1, "A", 9, NOON, "host"),
        ("ORG", "T1002", 2, "C", 5, NOON, "host"),
    ],
    "device_triage_ranking": [
        ("ORG", 1, 1, 2, 2, 2, 2, at(10)),
        ("ORG", 2, 2, 1, 0, 1, 1, NOON),
    ],
    "sensor_action_rates": [
        ("T1001", 2, 1, 0, 1, 1, 0.5),
        ("T1002", 2, 1, 1, 0, 0, 1.0),
    ],
    "report_effectiveness": [
        ("R1", None, None, 1, 1, 1, 0, NOON, 1.0, "unclear"),
        ("R2", None, None, 0, 0, 0, 0, None, None, "dormant"),
    ],
    "triage_backlog": [
        ("ORG", date(2024, 2, 15), 1, 0, 1, 0),
        ("ORG", date(2024, 2, 22), 3, 0, 4, 2),
        ("ORG", date(2024, 2, 23), 0, 1, 3, 2),
        ("TWO", date(2024, 2, 22), 2, 0, 2, 1),
    ],
    "alert_revisions": [
        ("ORG", change, 1, 1)
        for change in ("any", "severity_raised", "technique_added", "technique_removed")
    ],
    "layer_score_breakdown": [
        ("T1001", 10, 2, 1, 0, 2, 5),
        ("T1002", 4, 2, 0, 1, 1, 0),
    ],
    "org_peer_benchmark": [
        ("ORG", "T1001", 2, 1, 0.5, 0.25, 1),
        ("ORG", "T1002", 2, 2, 1.0, 0.5, 1),
        ("TWO", "T1001", 1, 0, 0.0, 0.25, 2),
        ("TWO", "T1002", 1, 0, 0.0, 0.5, 2),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        alerts=ALERTS,
        techniques=CATALOG,
        reports=[
            {"id": "R1", "tags": ["t1001", "T1001.002", "port8443"]},
            {"id": "R2"},
        ],
        catalog_files=[{"release_id": 1, "body": json.dumps(NEW_RELEASE)}],
        alert_exports=[
            {
                "export_id": n,
                "alert_type": "CB_ANALYTICS",
                "exported_at": at(-n),
                "body": body,
            }
            for n, body in enumerate(map(json.dumps, EXPORTS))
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, data_dir, name):
    assert collect_sorted_tuples(QUERIES[name](spark, data_dir)) == EXPECTED[name]


@pytest.fixture
def run(unkind_spark, tmp_path):
    def run_query(query_name, alerts, techniques=CATALOG):
        input_dir = write_tables(tmp_path, alerts=alerts, techniques=techniques)
        return collect_sorted_tuples(QUERIES[query_name](unkind_spark, input_dir))

    return run_query


def test_spike_requires_five_alerts_and_three_times_full_window_baseline(run):
    counts = {("T1001", -14): 28, ("T1001", 0): 6, ("T1002", -1): 29, ("T1002", 0): 6}
    counts["T1003", 0] = 4
    alerts = [
        alert(f"{technique_id} {day} {n}", technique_id, create_time=at(days=day))
        for (technique_id, day), count in counts.items()
        for n in range(count)
    ]
    assert run("technique_spikes", alerts) == [("T1001", NOON.date(), 6, 2.0)]


def test_frequent_itemsets_require_min_support_of_three_alerts(run):
    technique_sets = [("T1001", "T1002", "T1003")] * 2 + [
        ("T1001", "T1002"),
        ("T1003",),
        (),
    ]
    alerts = [
        alert(str(n), *technique_ids) for n, technique_ids in enumerate(technique_sets)
    ]
    assert run("frequent_technique_sets", alerts) == [("T1001,T1002", 2, 3, 0.75)]


def test_escalation_lookback_window_is_exactly_24_hours(run):
    tactics = [f"t{n:02}" for n in range(70)]
    catalog = [
        technique("T0", *tactics),
        technique("T1", *tactics[:6]),
        technique("T2", "t69"),
    ]
    alerts = [
        alert("first", "T1", severity=9),
        alert("same time 1", "T2", first_event_time=at(days=1)),
        alert("same time 2", "T2", first_event_time=at(days=1), severity=None),
        alert("too late", "T2", first_event_time=at(0.001, days=1)),
        alert("other device", "T2", device_id=2),
        alert("no tactic", "T9", severity=10),
    ]
    common_fields = ("ORG", 1, at(days=1), 3, 7, "t00,t01,t02,t03,t04,t05,t69", 9)
    expected = [("same time 1", *common_fields), ("same time 2", *common_fields)]
    assert run("multi_tactic_escalations", alerts, catalog) == expected
