"""Tests for column expressions. All tokens, tags, reasons and malformed JSON are synthetic."""

from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql.types import StructType

from tacticmap.functions import json_values, labels, techniques, text, times
from tests.building import create_df


def evaluate(spark, input_type, expression, inputs):
    """Evaluate the expression for each input, supplied in column ``x``."""
    df = create_df(spark, f"n int, x {input_type}", enumerate(inputs))
    return df.orderBy("n").select(expression).toArrow().column(0).to_pylist()


def assert_evaluates_to(spark, input_type, expression, expected: dict):
    assert (
        dict(zip(expected, evaluate(spark, input_type, expression, expected)))
        == expected
    )


def test_extracts_ttp_technique_up_to_next_underscore(spark):
    expected = {
        "MITRE_T1059_CMD_LINE": "T1059",
        "MITRE_T1059_001_X": "T1059",
        "MITRE_T1059.001_X": "T1059.001",
        "PRE_MITRE_T1_MITRE_T2_X": "T1",
        "MITRE_ T1 _X": " T1 ",
        "MITRE_T1003": None,
        "mitre_t1003_x": None,
        "MITRE__X": None,
        "MITRE__MITRE_T1_X": None,
        None: None,
    }
    assert_evaluates_to(
        spark, "string", techniques.extract_ttp_technique("x"), expected
    )


def test_extracts_subtechnique_from_first_marker_only(spark):
    expected = {
        "MITRE_T1059_001_X": "T1059.001",
        "A_MITRE_T1059.001_": "T1059.001",
        "MITRE_T1059.001": None,
        "MITRE_T1059_0011_X": None,
        "MITRE_X_MITRE_T1059_001_X": None,
    }
    assert_evaluates_to(spark, "string", techniques.extract_subtechnique("x"), expected)


def test_extracts_first_technique_id_anywhere_in_tag(spark):
    expected = {
        "t1059": "T1059",
        "T1055.012": "T1055",
        "t1003 t1098": "T1003",
        "port8080": "T8080",
        "T123": None,
        "T１２３４": None,
        "": None,
    }
    extracted = techniques.normalize_technique_id(techniques.extract_tag_technique("x"))
    assert_evaluates_to(spark, "string", extracted, expected)


def test_tag_techniques_returns_distinct_sorted_ids(spark):
    tags = [["t2000", None, "T1000", "t1000", "plain"], [], None]
    actual = evaluate(spark, "array<string>", techniques.tag_techniques("x"), tags)
    assert actual == [["T1000", "T2000"], [], []]


def test_label_includes_action_unless_null(spark):
    label = labels.alert_action_label("n", "x")
    assert evaluate(spark, "string", label, ["DENY", "", None]) == [
        "0 (DENY)",
        "1 ()",
        "2",
    ]


def test_array_join_and_size_are_independent_of_sql_mode(unkind_spark):
    lists = [["a", None, "b"], [], None]
    joined = evaluate(
        unkind_spark, "array<string>", labels.join_values("x", ", "), lists
    )
    assert joined == ["a, b", "", None]
    assert evaluate(unkind_spark, "array<string>", labels.list_score("x"), lists) == [
        3,
        0,
        None,
    ]


@pytest.mark.parametrize(
    ("project", "expected"),
    [
        ("weekly", "weekly_x.csv"),
        ("Prüfung 2/b", "Prüfung%202%2Fb_x.csv"),
        ("../up", "%2E.%2Fup_x.csv"),
        ("_a*[1]", "%5Fa%2A%5B1%5D_x.csv"),
    ],
)
def test_project_name_is_escaped_to_single_non_hidden_path_segment(project, expected):
    assert labels.artifact_name("x.csv", project) == expected


def test_artifact_name_uses_utc_timestamp():
    run_time = datetime(2024, 2, 26, 1, 2, 3, tzinfo=timezone(timedelta(hours=2)))
    assert (
        labels.artifact_name("basic.json", "p", run_time)
        == "20240225-230203_p_basic.json"
    )


def test_dates_and_hour_buckets_use_utc_in_any_session_timezone(unkind_spark):
    timestamps = [
        datetime(2024, 2, 29, 23, 59, 59, 999_999, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 30, tzinfo=UTC),
        None,
    ]
    days = evaluate(unkind_spark, "timestamp", times.utc_date("x"), timestamps)
    assert days == [date(2024, 2, 29), date(1969, 12, 31), None]
    hours = evaluate(
        unkind_spark, "timestamp", times.time_bucket("x", times.HOUR), timestamps[:2]
    )
    assert hours == [ts.timestamp() // 3_600 for ts in timestamps[:2]]


def test_parse_document_requires_exactly_one_complete_json_value(spark):
    expected = {
        ' {"a": [1]}\r\n': True,
        "null": True,
        '{"a": 1} x': False,
        '{"a": 1}{"a": 1}': False,
        '{"a": 1}, 2': False,
        '{"a": 1}, 2]': False,
        '{"a": 1}]': False,
        '{"a": [1': False,
        '"open': False,
        "{'a': 1}": False,
        "": False,
        None: False,
    }
    assert_evaluates_to(
        spark, "string", json_values.parse_document("x").isNotNull(), expected
    )


def test_type_mismatch_becomes_null_without_affecting_other_values(unkind_spark):
    schema = StructType.fromDDL(
        "s string, i int, b boolean, d double, l array<struct<k: string>>"
    )
    documents = [
        '{"s": "x", "i": -3, "b": false, "d": 2, "l": [{"k": "v"}, 5, {"k": 5}, null]}',
        '{"s": 1, "i": "3", "b": "true", "d": "2", "l": {"k": "v"}}',
        '{"S": "x", "i": 3.0, "b": 1}',
        '{"i": 3000000000}',
        "[]",
    ]
    all_nulls = dict.fromkeys(schema.names)
    cast_expr = json_values.cast_variant("parse_json(x)", schema)
    assert evaluate(unkind_spark, "string", cast_expr, documents) == [
        {
            "s": "x",
            "i": -3,
            "b": False,
            "d": 2.0,
            "l": [{"k": "v"}, None, {"k": None}, None],
        },
        all_nulls,
        all_nulls,
        all_nulls,
        None,
    ]


def test_timestamps_must_be_iso_8601_and_default_to_utc(unkind_spark):
    timestamp = datetime(2024, 1, 4, 10, 33, 56, tzinfo=UTC)
    expected = {
        '"2024-01-04T10:33:56.077Z"': timestamp.replace(microsecond=77_000),
        '"2024-01-04T12:33:56+02:00"': timestamp,
        '"2024-01-04T10:33:56"': timestamp,
        '"20240104T103356Z"': timestamp,
        '"20240104T093356-0100"': timestamp,
        '"2024-01-04T10:33:56,077Z"': timestamp.replace(microsecond=77_000),
        '"2024-01-04T10:33Z"': timestamp.replace(second=0),
        '"2024-02-30T10:33:56Z"': None,
        '"2024"': None,
        '"now"': None,
        "1704364436": None,
    }
    timestamp_type = StructType.fromDDL("t timestamp")["t"].dataType
    assert_evaluates_to(
        unkind_spark,
        "string",
        json_values.cast_variant("parse_json(x)", timestamp_type),
        expected,
    )


def test_template_masks_numbers_paths_and_hashes(spark):
    reasons = [
        "Ran 12 times in D:\\a\\b.tmp via 203.0.113.7, hash 00ff00ff00ff00ff00",
        None,
    ]
    assert evaluate(spark, "string", text.template_words("x"), reasons) == [
        [
            "ran",
            "<number>",
            "times",
            "in",
            "<path>",
            "via",
            "<number>",
            "hash",
            "<hash>",
        ],
        [],
    ]
