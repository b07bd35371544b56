"""Tests for reading JSON of arbitrary size and structure. The malformed documents are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tacticmap.jobs.analytics_report import analytics_report
from tacticmap.jobs.watchlist_report import watchlist_report
from tacticmap.sources import exports
from tacticmap.sources.stored import table_path
from tests.awkward_data import TEXTS
from tests.building import (
    alert,
    indicator,
    table,
    technique,
    collect_sorted_tuples,
    values,
    write_tables,
)
from tests.test_report_jobs import csv_records, save

DEEPLY_NESTED_DOCUMENT = {
    "a": {"b": {"c": {"d": {"e": {"f": {"g": [[[[[{"h": 1}]]]], {}, [], None]}}}}}}
}


def test_reads_all_alerts_from_export_over_128_mb(spark, tmp_path):
    alerts = [{"id": str(n), "reason": "x" * 14_000} for n in range(9_999)]
    path = save(tmp_path, large={"results": alerts})
    alerts_df = exports.read_alert_export(spark.newSession(), path)
    assert collect_sorted_tuples(
        alerts_df, "count(DISTINCT id)", "min(length(reason))"
    ) == [(9_999, 14_000)]


def test_export_must_be_single_complete_object_with_results(spark):
    valid_json = '{"results": [{"id": "a", "note": 1, "note": 2}, {"id": "b"}]}'
    expected = {
        f" {valid_json}\n": None,
        f"{valid_json} x": "malformed",
        f"{valid_json}{valid_json}": "malformed",
        f"{valid_json}, {valid_json}": "malformed",
        f"{valid_json}, null": "malformed",
        f"{valid_json}]": "malformed",
        f'{valid_json}], "more": [1': "malformed",
        valid_json[:-1]: "malformed",
        valid_json.replace("1", "tru"): "malformed",
        valid_json.replace("1", "NaN"): "malformed",
        valid_json.replace('"', "'"): "malformed",
        '{"other": [tru], "results": []}': "malformed",
        '{"results": {"id": "a"}}': "no_results",
        '{"results": ""}': "no_results",
        f"[{valid_json}]": "no_results",
        "null": "no_results",
        " ": "blank",
        None: "blank",
    }
    files = table(
        spark.newSession(), "alert_exports", [{"body": body} for body in expected]
    )
    assert (
        dict(collect_sorted_tuples(exports.open_exports(files), "body", "problem"))
        == expected
    )


def test_undeclared_alert_and_indicator_fields_become_columns(spark, tmp_path):
    extra_fields = {f"field{n}": str(n) for n in range(501)}
    indicators = [
        indicator("MITRE_T1_X") | {"size": 7},
        indicator("MITRE_T1_X") | {"by": DEEPLY_NESTED_DOCUMENT},
    ]
    alert_record = alert(
        "A", threat_indicators=indicators, workflow={"note": "seen"}, **extra_fields
    )
    save(tmp_path, alerts={"results": [alert_record]}, catalog=[technique("T1", "x")])
    paths = (f"{tmp_path}/alerts.json", f"{tmp_path}/catalog.json", f"{tmp_path}/out")
    report_dir = analytics_report(spark, *paths, "p", csv=True).folder
    records = csv_records(Path(report_dir, "p_alerts.csv"))
    assert all(
        record.items() >= (extra_fields | {"workflow.note": "seen"}).items()
        for record in records
    )
    columns = ("threat_indicators_size", "threat_indicators_by.a.b.c.d.e.f.g")
    assert [tuple(record[name] for name in columns) for record in records] == [
        ("7", ""),
        ("", '[[[[[{"h":1}]]]],{},[],null]'),
    ]


def test_undeclared_report_objects_are_flattened(spark, tmp_path):
    save(tmp_path, alerts={"results": [{"report_id": "R"}]})
    responses_path = save(
        tmp_path / "answers", R={"id": "R", "owner": {"site": "Köln"}, "ioc": {"n": 2}}
    )
    report_dir = watchlist_report(
        spark, f"{tmp_path}/alerts.json", responses_path, str(tmp_path), "p"
    ).folder
    (record,) = csv_records(Path(report_dir, "p_watchlist_alerts.csv"))
    assert (record["report_owner.site"], record["report_ioc.n"]) == ("Köln", "2")


def iter_json_objects(data_dir, name):
    for row in pq.read_table(table_path(data_dir, name)).to_pylist():
        try:
            document = json.loads(row["body"] or "")
        except ValueError:
            continue
        if isinstance(document, dict):
            yield row, document


def flatten_record(record, prefix):
    for key, value in record.items():
        if isinstance(value, dict):
            yield from flatten_record(value, f"{prefix}{key}.")
        else:
            yield prefix + key, value


def iter_scalars(value, *path):
    if isinstance(value, dict | list):
        for key, child in (
            value.items() if isinstance(value, dict) else enumerate(value)
        ):
            yield from iter_scalars(child, *path, str(key))
    elif isinstance(value, float):
        yield ".".join(path), f"{value:.15g}"
    elif value not in (None, ""):
        yield ".".join(path), value if isinstance(value, str) else json.dumps(value)


@pytest.fixture(params=["sample", "awkward", "nested"])
def data_dir(request, tmp_path):
    if request.param != "nested":
        return request.getfixturevalue(f"{request.param}_dir")
    edge_case_fields = {
        "texts": TEXTS,
        "[not json": "[1",
        "": "x",
        "On": True,
        "on": False,
        **DEEPLY_NESTED_DOCUMENT,
    }
    edge_case_fields |= {f"text{n}": text for n, text in enumerate(TEXTS)}
    alert_record = {
        "type": "CB_ANALYTICS",
        "threat_indicators": [edge_case_fields, None, {}],
        "whole": DEEPLY_NESTED_DOCUMENT,
    }
    return write_tables(
        tmp_path,
        alert_exports=[
            {
                "export_id": 1,
                "body": json.dumps({"results": [7, alert_record, alert_record]}),
            }
        ],
        report_responses=[
            {"response_id": 1, "body": json.dumps({"id": " R ", **edge_case_fields})}
        ],
    )
