"""Test the physical plan properties that the library relies on to scale."""

import re

import pytest

from tacticmap.operators import charts, triage
from tacticmap.operators.joins import (
    broadcast_if_small,
    join_salting_hot_keys,
    join_to_aggregate,
)
from tacticmap.plans.inputs import alerts_and_catalog, read_facts
from tacticmap.plans.listing import discover_queries
from tests.building import final_plan, create_df, collect_sorted_tuples


@pytest.fixture
def session(spark):
    """Return an isolated session that prints plans without truncating scan metadata."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


@pytest.fixture
def plan_of(session, sample_dir):
    return lambda name: final_plan(discover_queries()[name](session, sample_dir))


def alert_scans(plan: str) -> list[str]:
    return re.findall(r"FileScan .*/alerts\.parquet.*", plan)


def test_enrichment_uses_no_shuffle_and_one_regexp_extract(plan_of):
    plan = plan_of("enrich_alerts")
    assert "BroadcastHashJoin" in plan and "ShuffleQueryStage" not in plan
    assert plan.count("regexp_extract") == 1


def test_score_layer_pushes_down_type_filter_and_prunes_columns(plan_of):
    (scan,) = alert_scans(plan_of("layer_score"))
    assert "EqualTo(type,CB_ANALYTICS)" in scan
    assert scan.endswith(
        "struct<type:string,threat_indicators:array<struct<ttps:array<string>>>>"
    )


@pytest.mark.parametrize(
    "name",
    [
        "layer_devices",
        "layer_sensor_action",
        "layer_alert_count",
        "tactic_severity_totals",
        "technique_review_sample",
        "combined_coverage",
        "omitted_alerts",
        "catalog_release_impact",
    ],
)
def test_alerts_are_scanned_once_with_hash_columns_pruned(plan_of, name):
    (scan,) = alert_scans(plan_of(name))
    assert "sha256" not in scan


def test_subtotals_match_cube_without_grouping_by_alert_and_level(spark):
    rows = [
        ([None, "x", "y"][n % 3], [None, 1, 2, 3][n % 4], f"a{n // 5}", n % 7 or None)
        for n in range(100)
    ]
    facts = create_df(
        spark, "tactic string, severity int, id string, device_id bigint", rows * 2
    )
    totals = charts.tactic_severity_totals(facts)
    assert not re.search(r"Aggregate\(keys?=\[alert[^]]*level", final_plan(totals))
    cube_sql = """SELECT array('both', 'tactic', 'severity', 'total')[int(grouping_id())], tactic,
                     severity, count(*), count(DISTINCT id), count(DISTINCT device_id)
              FROM {facts} GROUP BY CUBE (tactic, severity)"""
    assert collect_sorted_tuples(totals) == collect_sorted_tuples(
        spark.sql(cube_sql, facts=facts)
    )


def test_search_predicates_are_pushed_down(plan_of):
    plan = plan_of("group_alerts")
    assert (
        "GreaterThanOrEqual(create_time," in plan
        and "GreaterThanOrEqual(severity,1)" in plan
    )


@pytest.mark.parametrize("name", ["top_by_severity", "newest_alerts_page"])
def test_top_k_avoids_global_sort(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name", ["top_alerts_per_technique", "technique_review_sample"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


def test_bucketed_alerts_are_deduplicated_without_shuffle(
    session, sample_dir, tmp_path
):
    alerts, catalog = alerts_and_catalog(session, sample_dir)
    alerts.write.bucketBy(4, "id").option("path", f"{tmp_path}/alerts").saveAsTable(
        "bucketed"
    )
    plan = final_plan(triage.sensor_action_rates(session.table("bucketed"), catalog))
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["technique_id"]


def test_join_to_aggregate_splits_skewed_partition(session):
    for key, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }.items():
        session.conf.set(key, value)
    df = session.range(50_000, numPartitions=8).selectExpr(
        "id", "if(id % 5 > 0, 0, id) AS key"
    )
    joined = join_to_aggregate(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in final_plan(joined)
    assert joined.filter("count = 40001").count() == 40_001


def test_salted_join_matches_plain_join_and_distributes_hot_key(unkind_spark):
    df = unkind_spark.range(9_000, numPartitions=8).selectExpr(
        "CASE WHEN id % 9 < 7 THEN 0 WHEN id % 9 = 7 THEN id END AS key", "id"
    )
    lookup = unkind_spark.range(0, 9_000, 2).selectExpr("id AS key", "-id AS `a.b`")
    joined = join_salting_hot_keys(df, lookup, "key", "left")
    assert collect_sorted_tuples(joined) == collect_sorted_tuples(
        df.join(lookup, "key", "left")
    )
    key_partitions = joined.selectExpr("key", "spark_partition_id() AS task").distinct()
    assert key_partitions.filter("key = 0").count() > 1


def test_catalog_is_broadcast_only_within_size_limit(
    unkind_spark, awkward_dir, monkeypatch
):
    assert "Broadcast" in final_plan(read_facts(unkind_spark, awkward_dir))
    monkeypatch.setattr("tacticmap.sources.stored.MAX_BROADCAST_CATALOG_BYTES", 100)
    assert "Broadcast" not in final_plan(read_facts(unkind_spark, awkward_dir))


def test_broadcast_if_small_respects_max_rows(unkind_spark):
    df = unkind_spark.range(100)
    assert "Broadcast" in final_plan(
        df.join(broadcast_if_small(df, max_rows=100), "id")
    )
    assert "Broadcast" not in final_plan(
        df.join(broadcast_if_small(df, max_rows=99), "id")
    )
