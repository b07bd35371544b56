"""Test facts, charts and layer entries built from analytics alerts against hand-computed results."""

import pytest

from tacticmap.operators import catalog as catalogs
from tacticmap.operators import charts, enrich, layers, triage
from tests.building import (
    alert,
    indicator,
    table,
    technique,
    collect_sorted_tuples,
    values,
)


def seen(alert_id, severity, device_name, sensor_action, *indicators):
    return alert(
        alert_id,
        severity=severity,
        device_name=device_name,
        sensor_action=sensor_action,
        threat_indicators=[indicator(*tokens.split()) for tokens in indicators],
    )


ALERTS = [
    seen(
        "A1",
        9,
        "host-b",
        "DENY",
        "MITRE_T1059_A MITRE_T1055_B NETWORK",
        "MITRE_T1059_A",
    ),
    seen("A2", 3, "host-a", None, "MITRE_T1055_B MITRE_T1059_001_C"),
    seen(
        "A3",
        8,
        "host-a",
        "TERMINATE",
        "MITRE_T1098_D MITRE_T1059.001_C MITRE_T1003 mitre_t1003_x MITRE_T1400_X MITRE_T9002_X",
    ),
    seen("A4", 5, "host-c", None),
    seen("A5", 2, "host-c", None, ""),
    seen("A6", 1, "host-c", None, "MITRE_T9001_X"),
    alert("W1", "T1059", type="WATCHLIST"),
]

CATALOG = [
    technique("T1059", "execution"),
    technique("T1055", "evasion", "escalation"),
    technique("T1098", "persistence", technique="Account Manipulation"),
    technique("T1003", "credentials"),
    technique("T1059.001", "execution", x_mitre_is_subtechnique=True),
    technique("T1400", "persistence", x_mitre_is_subtechnique=None),
    technique("T9001"),
    technique("T9002", "execution", revoked=True),
]


@pytest.fixture(scope="module")
def alerts(spark):
    return table(spark, "alerts", ALERTS)


@pytest.fixture(scope="module")
def catalog(spark):
    return table(spark, "techniques", CATALOG)


@pytest.fixture(scope="module")
def facts(alerts, catalog):
    return enrich.build_facts(alerts, catalog)


def test_catalog_filters_keep_only_active_top_level_techniques(catalog):
    assert catalogs.drop_revoked(catalog).count() == 7
    assert catalogs.drop_subtechniques(catalog).count() == 6
    bridge = catalogs.technique_tactic_bridge(catalog)
    assert values(bridge, "technique_id") == [
        "T1003",
        "T1055",
        "T1055",
        "T1059",
        "T1098",
        "T9001",
    ]


def test_empty_indicators_yield_no_rows_and_empty_ttps_yield_null_token(alerts):
    tokens = enrich.ttp_tokens(alerts)
    assert tokens.count() == 14
    without_tokens = tokens.filter("id IN ('A4', 'A5')")
    assert collect_sorted_tuples(without_tokens, "id", "threat_indicators_ttps") == [
        ("A5", None)
    ]


def test_unknown_columns_and_indicator_fields_pass_through(alerts, catalog):
    extended_alerts = alerts.filter("id = 'A6'").selectExpr(
        "id",
        "type",
        "'mine' AS tactic",
        "7 AS `odd.name`",
        "array(struct(threat_indicators[0].ttps AS ttps, 'cmd' AS path)) AS threat_indicators",
    )
    facts = enrich.build_facts(extended_alerts, catalog)
    columns = ("tactic_x", "tactic", "`odd.name`", "threat_indicators_path")
    assert collect_sorted_tuples(facts, *columns) == [("mine", None, 7, "cmd")]


def test_charts_count_facts_not_alerts(facts):
    assert collect_sorted_tuples(charts.count_by_severity(facts)) == [
        (1, 1, 1),
        (2, 3, 3),
        (3, 8, 1),
        (4, 9, 4),
    ]
    assert collect_sorted_tuples(charts.tactic_radar_series(facts)) == [
        (["persistence", "escalation", "evasion", "execution"], [1, 2, 2, 3])
    ]


def test_high_severity_threshold_is_inclusive(facts):
    top = triage.top_high_severity(facts, k=9)
    assert collect_sorted_tuples(top, "position", "id") == list(
        enumerate(["A1"] * 4 + ["A3"], 1)
    )
    assert values(triage.top_for_technique(facts, "Account Manipulation"), "id") == [
        "A3"
    ]
    assert triage.top_for_technique(facts, "account manipulation").isEmpty()


def test_null_tactic_is_in_basic_layer_but_not_device_layer(facts):
    assert ("T9001", None) in collect_sorted_tuples(
        layers.layer_basic(facts), "technique_id", "tactic"
    )
    assert "T9001" not in values(layers.layer_devices(facts), "technique_id")


def test_sensor_action_layer_uses_score_layer_scale(facts):
    assert collect_sorted_tuples(layers.layer_score(facts)) == [
        ("T1055", 4, 4),
        ("T1059", 3, 4),
        ("T1098", 1, 4),
        ("T9001", 1, 4),
    ]
    entry = layers.layer_sensor_action(facts).filter("technique_id = 'T1055'")
    assert collect_sorted_tuples(entry, "label", "score", "max_value") == [
        ("A1 (DENY)", 2, 4),
        ("A2", 2, 4),
    ]


@pytest.mark.parametrize(("distinct", "repeats"), [(False, [2, 1]), (True, [1, 1])])
def test_alert_ids_are_deduplicated_only_when_distinct_is_set(facts, distinct, repeats):
    ids = layers.alert_ids_by_technique(facts, distinct).filter(
        "technique_id = 'T1059'"
    )
    assert collect_sorted_tuples(ids, "id", "repeats") == list(
        zip(["A1", "A2"], repeats)
    )


def test_evidence_cap_truncates_repeated_items_and_preserves_total(facts):
    capped = layers.capped_evidence(
        layers.layer_items(facts, [layers.ALERT_COUNT]), max_items=3
    )
    entry = capped.filter("technique_id = 'T1055'")
    assert collect_sorted_tuples(entry, "n_items", "evidence") == [
        (4, "A1,\n\nA1,\n\nA2")
    ]


def test_long_revocation_chain_resolves_to_final_successor(spark):
    chain = [
        technique(f"T{n}", revoked=True, revoked_by=f"T{n + 1}") for n in range(33)
    ]
    successors = catalogs.revoked_successors(
        table(spark, "techniques", [*chain, technique("T33")])
    )
    assert collect_sorted_tuples(successors) == sorted(
        (f"T{n}", "T33", 33 - n) for n in range(33)
    )
