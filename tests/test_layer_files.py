"""Test written layer documents against a plain Python reference implementation."""

import json
from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path

import pytest

from tacticmap.filesystem import FileSystem
from tacticmap.operators import layers
from tacticmap.operators.enrich import build_facts
from tacticmap.plans.inputs import read_facts
from tacticmap.sources import layer_files
from tests.building import NOON, alert, table, technique, collect_sorted_tuples


def entry(technique_id, tactic, score, metadata):
    return {
        "techniqueID": technique_id,
        **({} if tactic is None else {"tactic": tactic}),
        "score": score,
        "color": "",
        "comment": "",
        "enabled": True,
        "metadata": metadata,
        "showSubtechniques": False,
    }


def document(name, entries, max_value=None):
    legend = [
        {"color": "#ffffff", "label": "No alerts or events"},
        {"color": "#0091da", "label": "TTP identified"},
    ]
    return {
        "name": name,
        "description": "analytics",
        "domain": "enterprise-attack",
        "version": "4.2",
        "filters": {"platforms": ["windows", "linux", "macOS"]},
        "sorting": 3,
        "techniques": sorted(
            entries, key=lambda e: (e["techniqueID"], "tactic" in e, e.get("tactic"))
        ),
        "gradient": {"colors": ["#ffffff", "#78BE20"], "minValue": 0, "maxValue": 1},
        "legendItems": legend if max_value else [],
        "metadata": [],
        "showTacticRowBackground": True,
        "tacticRowBackground": "#1d428a",
        **({"maxValue": max_value} if max_value else {}),
    }


def expected_documents(facts, name):
    rows = collect_sorted_tuples(facts, *layers.LAYER_INPUT_COLUMNS)
    devices = defaultdict(set)
    alert_ids = defaultdict(list)
    actions = defaultdict(dict)
    for technique_id, tactic, device, alert_id, action in rows:
        devices[technique_id, tactic] |= {device} - {None}
        alert_ids[technique_id].append(alert_id)
        label = alert_id if action is None else f"{alert_id} ({action})"
        actions[technique_id][device, alert_id, action] = label
    scores = Counter(row[0] for row in rows)
    max_score = max(scores.values(), default=None)

    def build_alert_entry(technique_id, items):
        value = ",\n\n".join(sorted(items))
        return entry(
            technique_id, None, len(items), [{"name": "Alert ID", "value": value}]
        )

    device_entries = [
        entry(*key, 1, [{"name": "Device(s)", "value": ", ".join(sorted(names))}])
        for key, names in devices.items()
        if key[1] is not None
    ]
    return {
        "basic": document(name, [entry(*key, 1, "") for key in devices]),
        "devices": document(name, device_entries),
        "score": document(
            name, [entry(t, None, n, []) for t, n in scores.items()], max_score
        ),
        "sensor_action": document(
            name,
            [build_alert_entry(t, a.values()) for t, a in actions.items()],
            max_score,
        ),
        "alert_count": document(
            name, [build_alert_entry(t, ids) for t, ids in alert_ids.items()], max_score
        ),
    }


def read_text(path: str) -> str:
    return Path(path).read_text(encoding="utf-8")


@pytest.fixture(params=["copied by a task", "spliced in place"])
def file_system(request, monkeypatch):
    """Use the local file system, with checksums disabled to test in-place concatenation."""
    original_init = FileSystem.__init__

    def init_without_checksums(fs, *args):
        original_init(fs, *args)
        fs._fs = fs._fs.getRawFileSystem()

    if request.param == "spliced in place":
        monkeypatch.setattr(FileSystem, "__init__", init_without_checksums)
        monkeypatch.delattr(FileSystem, "resolve")


def test_part_files_are_merged_into_one_file_per_layer(
    unkind_spark, awkward_dir, tmp_path, file_system
):
    facts = read_facts(unkind_spark, awkward_dir)
    name = 'Prüfung, "2"/b'
    written = layer_files.write_layers(
        layers.layer_items(facts), f"{tmp_path}/a %20b", name, NOON
    )
    expected = expected_documents(facts, name)
    assert {
        kind.name: json.loads(read_text(p)) for kind, p in written.paths.items()
    } == expected
    assert "Ünï 要 🔒" in read_text(written.paths[layers.DEVICES])

    entries = layer_files.read_layer_entries(unkind_spark, list(written.paths.values()))
    assert Counter(collect_sorted_tuples(entries)) == Counter(
        (Path(path).name, name, e["techniqueID"], e.get("tactic"), e["score"])
        for kind, path in written.paths.items()
        for e in expected[kind.name]["techniques"]
    )

    totals = layer_files.read_layer_totals(unkind_spark, written.paths).drop(
        "file_name"
    )
    assert collect_sorted_tuples(totals) == sorted(
        (
            layer,
            len(entries := content["techniques"]),
            sum(e["score"] for e in entries),
            sum(len(item["value"]) for e in entries for item in e["metadata"]),
            content.get("maxValue"),
        )
        for layer, content in expected.items()
    )


@pytest.mark.parametrize(
    "alerts",
    [
        [],
        [
            alert("b", *["T1"] * 2_500, device_name=None),
            alert("c", *["T1", "T2"] * 1_000),
        ],
    ],
    ids=["no alerts", "thousands of repeats"],
)
def test_layers_handle_empty_input_and_repeated_techniques(spark, tmp_path, alerts):
    catalog = table(
        spark, "techniques", [technique("T1", "x"), technique("T2", "x", "y")]
    )
    facts = build_facts(table(spark, "alerts", alerts), catalog)
    written = layer_files.write_layers(
        layers.layer_items(facts), str(tmp_path), "p", NOON
    )
    expected = expected_documents(facts, "p")
    assert {
        kind.name: json.loads(read_text(p)) for kind, p in written.paths.items()
    } == expected
    assert Path(written.paths[layers.BASIC]).name == "20240222-120000_p_basic.json"

    items = layers.layer_items(facts, [layers.SCORE])
    single_layer_path = layer_files.write_layer(
        items, layers.SCORE, "p", f"{tmp_path}/alone.json"
    )
    assert read_text(single_layer_path) == read_text(written.paths[layers.SCORE])


def test_capping_items_preserves_scores_and_scaled_gradient(spark, tmp_path):
    alerts = [
        alert("a", "T1", "T1", "T1", "T2", device_name=None),
        *(alert(name, "T1", device_name=name) for name in "bcd"),
    ]
    catalog = table(spark, "techniques", [technique("T1", "x"), technique("T2", "x")])
    kinds = [
        replace(kind, scale_gradient=True)
        for kind in (layers.DEVICES, layers.ALERT_COUNT)
    ]
    items = layers.layer_items(
        build_facts(table(spark, "alerts", alerts), catalog), kinds
    )
    written = layer_files.write_layers(
        layers.cap_items(items, 2), str(tmp_path), "p", NOON, kinds
    )

    def summarize_layer(path):
        content = json.loads(read_text(path))
        entries = [
            (e["score"], e["metadata"][0]["value"]) for e in content["techniques"]
        ]
        return content["gradient"]["maxValue"], entries

    assert [summarize_layer(path) for path in written.paths.values()] == [
        (1, [(1, "b, c"), (1, "")]),
        (6, [(6, "a,\n\na"), (1, "a")]),
    ]


def test_write_layer_does_not_overwrite_existing_file(spark, awkward_dir, tmp_path):
    (tmp_path / "layer.json").write_text("mine")
    items = layers.layer_items(read_facts(spark, awkward_dir), [layers.SCORE])
    with pytest.raises(FileExistsError):
        layer_files.write_layer(items, layers.SCORE, "p", f"{tmp_path}/layer.json")
    assert (tmp_path / "layer.json").read_text() == "mine"


def test_write_layer_rejects_layers_with_evidence_lists(spark, awkward_dir, tmp_path):
    items = layers.layer_items(read_facts(spark, awkward_dir), [layers.DEVICES])
    with pytest.raises(ValueError, match="write_layers"):
        layer_files.write_layer(items, layers.DEVICES, "p", f"{tmp_path}/layer.json")
