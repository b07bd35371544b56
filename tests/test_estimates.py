"""Test that sketches and samples match exact results within their documented error bounds."""

import math
from collections import Counter

import pytest

from tacticmap.operators import sketches
from tacticmap.plans import estimates
from tacticmap.plans.shared_sql import CURRENT_ALERTS_CTE, CURRENT_FACTS_CTE, FACTS_CTE
from tacticmap.plans.triage import technique_review_sample
from tests.building import collect_sorted_tuples
from tests.comparing import sql_rows


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return str(data_root / "sf0.1") if request.param == "large" else awkward_dir


def assert_close_counts(estimated, exact, n_exact_columns):
    assert [row[:n_exact_columns] for row in estimated] == [
        row[:n_exact_columns] for row in exact
    ]
    for estimated_row, exact_row in zip(estimated, exact):
        for estimate, exact_count in zip(
            estimated_row[n_exact_columns:], exact_row[n_exact_columns:]
        ):
            assert estimate == pytest.approx(exact_count, rel=0.03, abs=2)


def test_technique_reach(spark, data_dir):
    exact_sql = f"""WITH {FACTS_CTE}
        SELECT technique_id, count(*), count(DISTINCT id), count(DISTINCT device_id),
               count(DISTINCT lower(indicator.sha256))
        FROM facts GROUP BY 1 ORDER BY 1"""
    estimated = collect_sorted_tuples(estimates.approx_technique_reach(spark, data_dir))
    assert_close_counts(estimated, sql_rows(exact_sql, data_dir), 2)


def test_lookback_devices(spark, data_dir):
    exact_sql = f"""WITH {FACTS_CTE},
        seen AS (SELECT DISTINCT tactic, create_time::DATE AS day, device_id FROM facts
                 WHERE device_id IS NOT NULL)
        SELECT tactic, days.day, count(DISTINCT device_id) FILTER (seen.day = days.day),
               count(DISTINCT device_id)
        FROM (SELECT DISTINCT tactic, day FROM seen) AS days JOIN seen USING (tactic)
        WHERE days.day - seen.day BETWEEN 0 AND 6 GROUP BY 1, 2 ORDER BY 1, 2"""
    estimated = collect_sorted_tuples(
        estimates.approx_lookback_devices(spark, data_dir)
    )
    assert_close_counts(estimated, sql_rows(exact_sql, data_dir), 2)


def test_detection_delay(spark, data_dir):
    exact_sql = f"""WITH {CURRENT_ALERTS_CTE}
        SELECT org_key, type, list(delay ORDER BY delay)
        FROM (SELECT *, (epoch_us(create_time) - epoch_us(first_event_time)) / 1e6 AS delay
              FROM current_alerts)
        WHERE delay >= 0 GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST"""
    estimated = collect_sorted_tuples(estimates.approx_detection_delay(spark, data_dir))
    for row, (org_key, alert_type, delays) in zip(
        estimated, sql_rows(exact_sql, data_dir), strict=True
    ):
        n = len(delays)
        assert row[:3] == (org_key, alert_type, n)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = max(math.floor((quantile - 0.002) * n), 1)
            max_rank = min(math.ceil((quantile + 0.002) * n + 1), n)
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


def assert_frequent(reported, counts):
    total = sum(counts.values())
    assert {name for name, n in counts.items() if n >= 0.01 * total} <= {
        row[0] for row in reported
    }
    for name, estimate, n_total in reported:
        assert counts[name] >= 0.009 * total and n_total == total
        assert abs(estimate - counts[name]) <= 0.001 * total


def test_frequent_hashes(spark, data_dir):
    exact_sql = """SELECT lower(i.sha256), count(*)
               FROM (SELECT unnest(threat_indicators) AS i FROM alerts)
               WHERE i.sha256 IS NOT NULL GROUP BY 1"""
    reported = collect_sorted_tuples(
        estimates.frequent_indicator_hashes(spark, data_dir)
    )
    assert_frequent(reported, dict(sql_rows(exact_sql, data_dir)))


def test_frequent_hashes_when_cardinality_exceeds_sketch_capacity(spark):
    sha256 = """CASE WHEN id < 6000 THEN 'EARLY' WHEN id % 99 = 0 THEN 'even'
                     WHEN id % 99 = 1 AND id < 500000 THEN 'almost' ELSE string(id) END"""
    alerts = spark.range(600_000, numPartitions=3).selectExpr(
        f"array(struct({sha256} AS sha256)) AS threat_indicators"
    )
    hashes = alerts.selectExpr("lower(threat_indicators[0].sha256)")
    counts = Counter(hashes.toArrow()[0].to_pylist())
    reported = collect_sorted_tuples(sketches.frequent_indicator_hashes(alerts))
    assert [row[0] for row in reported] == ["early", "even"]
    assert_frequent(reported, counts)


def test_review_sample_is_correctly_sized_unbiased_and_deterministic(
    spark, unkind_spark, data_dir
):
    population_sql = f"""WITH {CURRENT_FACTS_CTE}
        SELECT technique_id, list(id ORDER BY last_update_time, id)
        FROM alert_techniques GROUP BY 1"""
    population = dict(sql_rows(population_sql, data_dir))
    sample = collect_sorted_tuples(technique_review_sample(spark, data_dir))
    assert sample == collect_sorted_tuples(
        technique_review_sample(unkind_spark, data_dir)
    )

    sizes = Counter(
        (technique_id, n_alerts) for technique_id, _, n_alerts in set(sample)
    )
    assert sizes == {
        (technique_id, len(ids)): min(len(ids), 20)
        for technique_id, ids in population.items()
    }
    relative_ranks = [
        (population[technique_id].index(alert_id) + 0.5) / n
        for technique_id, alert_id, n in sample
    ]
    assert abs(sum(relative_ranks) / len(relative_ranks) - 0.5) <= 1 / math.sqrt(
        len(relative_ranks)
    )
