"""Test the ordering operators against plain Python, with a hot key spanning several partitions."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tacticmap.operators.ordering import (
    asof_join,
    top_k_rows,
    top_per_group,
    with_position,
    with_preceding,
)
from tests.building import final_plan, create_df, collect_sorted_tuples


@pytest.fixture(scope="module")
def rows():
    rng = Random(0)
    keys = ["hot"] * 6 + ["a", "z", None]
    return [
        (
            rng.choice(keys),
            step,
            rng.randrange(-50, 50) if rng.random() < 0.03 else None,
        )
        for step in rng.sample(range(600), 600)
    ]


@pytest.fixture(scope="module")
def numbers(unkind_spark, rows):
    return create_df(unkind_spark, "key string, step int, value int", rows)


def groups(rows):
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), row[1]))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


def test_positions_are_consecutive_across_partitions(numbers, rows):
    numbered = with_position(numbers, ["key"], [desc("step")])
    expected = [
        (row[1], n) for group in groups(rows) for n, row in enumerate(group[::-1], 1)
    ]
    assert collect_sorted_tuples(numbered, "step", "position") == sorted(expected)


def test_hot_key_is_distributed_across_partitions(numbers):
    hot_key_df = with_position(numbers, ["key"], ["step"]).filter("key = 'hot'")
    partition_sizes = [
        size
        for _, size in collect_sorted_tuples(
            hot_key_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_running_aggregates_include_all_preceding_rows(numbers, rows):
    aggregates = ("sum", "min", "max", "last")
    result = with_preceding(
        numbers, ["key"], ["step"], {f"x_{agg}": (agg, "value") for agg in aggregates}
    )
    expected = []
    for group in groups(rows):
        preceding = []
        for key, step, value in group:
            min_max_last = (
                (min(preceding), max(preceding), preceding[-1])
                if preceding
                else (None, None, None)
            )
            expected.append((step, key, sum(preceding), *min_max_last))
            preceding += [] if value is None else [value]
    assert collect_sorted_tuples(
        result, "step", "key", *(f"x_{agg}" for agg in aggregates)
    ) == sorted(expected)


@pytest.mark.parametrize("k", [3, 5_000])
def test_top_per_group(numbers, rows, k):
    expected = [
        (row[1], n) for group in groups(rows) for n, row in enumerate(group[:k], 1)
    ]
    top_k = top_per_group(numbers, ["key"], ["step"], k)
    assert collect_sorted_tuples(top_k, "step", "position") == sorted(expected)


def test_top_k_uses_tree_merge_above_max_merged_rows(numbers, monkeypatch):
    monkeypatch.setattr("tacticmap.operators.ordering.MAX_MERGED_ROWS", 40)
    top_k = top_k_rows(numbers.repartition("step"), [desc("step")], 20)
    assert collect_sorted_tuples(top_k, "position", "step") == [
        (n, 600 - n) for n in range(1, 21)
    ]
    assert final_plan(top_k).count("REPARTITION_BY_NUM") == 2


def test_asof_join_matches_latest_version_at_or_before_event(unkind_spark):
    rng = Random(1)

    def generate_rows(count):
        keys = ["hot", "hot", "hot", "rare", None]
        times = [*range(25), None]
        return [(rng.choice(keys), rng.choice(times), n) for n in range(count)]

    events = generate_rows(300) + [("alone", 3, 300)]
    versions = generate_rows(30)
    joined = asof_join(
        create_df(unkind_spark, "key string, time int, event int", events),
        create_df(unkind_spark, "key string, since int, number int", versions),
        ["key"],
        ["time", "event"],
        ["since", "number"],
    )

    def get_version_at(key, time):
        candidates = [
            (since, n)
            for k, since, n in versions
            if k == key and None not in (k, since)
        ]
        valid = [
            (since, n) for since, n in candidates if time is not None and since <= time
        ]
        return max(valid)[1] if valid else None

    expected = [(event, get_version_at(key, time)) for key, time, event in events]
    assert collect_sorted_tuples(joined, "event", "version.number") == expected
