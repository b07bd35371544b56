"""Test the models for held-out accuracy, data leakage and behaviour on synthetic cases."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import geometric_mean

import numpy as np
import pytest

from tacticmap.functions.text import alert_terms
from tacticmap.models import (
    anomalies,
    device_clusters,
    dismissal,
    forecast,
    technique_suggestions,
)
from tacticmap.plans import predictions
from tacticmap.plans.inputs import WEEK_START, alerts_and_catalog
from tacticmap.plans.shared_sql import (
    CURRENT_ALERTS_CTE,
    CURRENT_FACTS_CTE,
    REPORT_TECHNIQUES_CTE,
)
from tests.building import (
    NOON,
    alert,
    at,
    create_df,
    indicator,
    table,
    technique,
    collect_sorted_tuples,
    values,
)
from tests.comparing import sql_rows

TAGGED_ALERTS_SQL = f"""WITH {CURRENT_FACTS_CTE}
    SELECT id, last_update_time < '2024-02-15',
           (SELECT list(technique_id) FROM alert_techniques AS t WHERE t.id = a.id)
    FROM current_alerts AS a WHERE type = 'CB_ANALYTICS'"""

TAGGED_REPORTS_SQL = f"""WITH {REPORT_TECHNIQUES_CTE}
    SELECT id, fetched_at < '2024-02-01',
           (SELECT list(technique_id) FROM report_techniques WHERE report_id = id)
    FROM reports"""


@pytest.mark.parametrize(
    ("query", "scale", "truth"),
    [
        (predictions.predict_untagged_techniques, "sf0.01", TAGGED_ALERTS_SQL),
        (predictions.suggest_report_techniques, "sf0.1", TAGGED_REPORTS_SQL),
    ],
    ids=["alerts", "reports"],
)
def test_suggestions_outperform_most_frequent_baseline(
    spark, data_root, query, scale, truth
):
    rows = sql_rows(truth, str(data_root / scale))
    train_counts = Counter(
        label
        for _, before_cutoff, labels in rows
        if before_cutoff
        for label in labels or []
    )
    held_out = {
        key: labels
        for key, before_cutoff, labels in rows
        if not (before_cutoff and labels)
    }
    suggestions = collect_sorted_tuples(query(spark, str(data_root / scale)))

    splits = sorted(
        (key, "test" if labels else "untagged") for key, labels in held_out.items()
    )
    assert [row[:2] for row in suggestions] == splits
    assert all(
        label in train_counts and 0 <= confidence <= 1
        for *_, label, confidence in suggestions
    )
    test_pairs = [
        (label, held_out[key])
        for key, split, label, _ in suggestions
        if split == "test"
    ]
    ((baseline_label, _),) = train_counts.most_common(1)
    assert sum(label in labels for label, labels in test_pairs) > 3 * sum(
        baseline_label in labels for _, labels in test_pairs
    )


def test_technique_tokens_are_excluded_from_features(spark):
    tokens = indicator("READ_PIPE", "MITRE_T1_X", "a_mitre_t1_x", None)
    rows = [
        alert(
            "a", reason="Hid 2 files", threat_indicators=[tokens, None], severity=None
        )
    ]
    terms = table(spark, "alerts", rows).select(alert_terms(with_techniques=False))
    expected = ["<program>", "<severity>", "<action>", "hid", "files", "READ_PIPE"]
    assert collect_sorted_tuples(terms) == [(expected,)]


@pytest.mark.parametrize(
    ("tags", "expected"), [(["t1000"], ("T1000", 1.0)), ([], (None, None))]
)
def test_suggestions_handle_empty_text_and_empty_training_set(
    spark, tmp_path, tags, expected
):
    rows = [
        {"id": "known", "tags": tags, "fetched_at": at(-1)},
        {"id": "new", "fetched_at": NOON},
    ]
    suggestions = technique_suggestions.suggest_report_techniques(
        table(spark, "reports", rows), NOON, f"{tmp_path}/model"
    )
    assert collect_sorted_tuples(suggestions)[-1] == ("new", "untagged", *expected)


def test_dismissed_alerts_rank_above_confirmed_alerts(spark, sample_dir):
    expected_sql = f"""WITH {CURRENT_ALERTS_CTE}
        SELECT id, if(label IS NULL, 'undecided', 'test'), label
        FROM (SELECT *, list_position(['CONFIRMED', 'DISMISSED'], workflow.state) - 1 AS label
              FROM current_alerts)
        WHERE type = 'CB_ANALYTICS' AND (label IS NULL OR last_update_time >= '2024-02-15')
        ORDER BY id"""
    scored = collect_sorted_tuples(
        predictions.predict_alert_dismissal(spark, sample_dir)
    )
    assert [row[:3] for row in scored] == sql_rows(expected_sql, sample_dir)
    assert all(0 <= row[3] <= 1 for row in scored)

    confirmed, dismissed = (
        sorted(row[3] for row in scored if row[2] == label) for label in (0, 1)
    )
    u_statistic = (
        sum(bisect_left(confirmed, p) + bisect_right(confirmed, p) for p in dismissed)
        / 2
    )
    assert u_statistic / (len(confirmed) * len(dismissed)) >= 0.68


def test_single_class_training_set_predicts_smoothed_rate(spark, tmp_path):
    rows = [alert(str(n), workflow={"state": "DISMISSED"}) for n in range(3)] + [
        alert("open")
    ]
    scored = dismissal.predict_alert_dismissal(
        table(spark, "alerts", rows), at(1), f"{tmp_path}/m"
    )
    assert collect_sorted_tuples(scored) == [("open", "undecided", None, 0.8)]


def test_clusters_are_compact_with_correct_centroid_distances(spark, sample_dir):
    device_tactics_sql = f"""WITH {CURRENT_FACTS_CTE}
        SELECT device_id, count(DISTINCT id), list(tactic) FROM alert_tactics
        WHERE device_id IS NOT NULL GROUP BY 1 ORDER BY 1"""
    devices = sql_rows(device_tactics_sql, sample_dir)
    tactics = sorted({tactic for *_, observed in devices for tactic in observed})
    features = np.array(
        [
            [observed.count(t) / len(observed) for t in tactics]
            for *_, observed in devices
        ]
    )

    clustering = device_clusters.cluster_devices_by_tactic(
        *alerts_and_catalog(spark, sample_dir)
    )
    assignments = collect_sorted_tuples(clustering.devices)
    assert [row[:2] for row in assignments] == [row[:2] for row in devices]
    clusters, actual_distances = (
        np.array([row[index] for row in assignments]) for index in (2, 3)
    )
    assert set(clusters) == set(range(6))

    centroids = np.array(
        [features[clusters == cluster].mean(axis=0) for cluster in range(6)]
    )
    shares = [
        share
        for *_, share in collect_sorted_tuples(
            clustering.profiles, "cluster", "tactic", "share"
        )
    ]
    assert shares == pytest.approx(centroids.ravel())
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert actual_distances == pytest.approx(
        distances[np.arange(len(features)), clusters]
    )
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.98
    assert (actual_distances**2).sum() <= 0.65 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


def test_fewer_devices_than_clusters(spark):
    alerts = table(
        spark, "alerts", [alert("a", "T1"), alert("b", "T1", device_id=None)]
    )
    catalog = table(spark, "techniques", [technique("T1", "x", "y")])
    clustering = device_clusters.cluster_devices_by_tactic(alerts, catalog)
    assert collect_sorted_tuples(clustering.devices) == [(1, 1, 0, 0)]


def test_forecast_outperforms_four_week_mean_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    daily_sql = f"""WITH {CURRENT_FACTS_CTE}
        SELECT tactic, create_date, count(*) FROM alert_tactics GROUP BY ALL"""
    counts = defaultdict(
        int, {(tactic, day): n for tactic, day, n in sql_rows(daily_sql, data_dir)}
    )
    rows = collect_sorted_tuples(predictions.forecast_tactic_volume(spark, data_dir))

    week = [WEEK_START + timedelta(n) for n in range(7)]
    tactics = sorted({tactic for tactic, day in counts if day and day < WEEK_START})
    assert [row[:3] for row in rows] == [
        (t, day, counts[t, day]) for t in tactics for day in week
    ]
    history = [WEEK_START - timedelta(n + 1) for n in range(28)]
    means = {
        tactic: sum(counts[tactic, day] for day in history) / 28 for tactic in tactics
    }
    error = sum(abs(predicted - actual) for *_, actual, predicted in rows)
    assert error <= 0.6 * sum(
        abs(means[tactic] - actual) for tactic, _, actual, _ in rows
    )


def test_forecast_keeps_weekly_seasonality_and_ignores_outliers_and_future_data(spark):
    start = date(2024, 2, 19)
    counts = {start + timedelta(n): 10 if n % 7 >= 5 else 40 for n in range(-35, 0)}
    counts |= {start - timedelta(4): 900, start: 5_000}
    rows = [("x", day, n) for day, n in counts.items()] + [("later", start, 1)]
    daily_counts = create_df(
        spark, "tactic string, create_date date, n_alerts bigint", rows
    )
    predicted = [
        row[3]
        for row in collect_sorted_tuples(
            forecast.forecast_tactic_volume(daily_counts, start)
        )
    ]
    assert predicted == pytest.approx([40] * 5 + [10] * 2)


def test_injected_anomalies_rank_above_noisy_device_and_org_wide_spike(spark):
    def make_daily_alerts(device, day, n_alerts, name="T1"):
        fields = {"device_id": device, "create_time": at(days=day)}
        return [
            alert(f"{device}/{day}/{name}/{n}", name, **fields) for n in range(n_alerts)
        ]

    noisy_device = 0
    spike_device = 1
    new_technique_device = 2
    alerts = [
        alert("no device", "T1", device_id=None),
        alert("no time", "T1", create_time=None),
    ]
    for day in range(12):
        for device in range(8):
            if (device, day) == (new_technique_device, 9):
                alerts += make_daily_alerts(device, day, 2, "T3")
            else:
                alerts += make_daily_alerts(
                    device, day, 30 if device == noisy_device else 2
                )
            if day == 11:
                alerts += make_daily_alerts(device, day, 20, "T2")
    alerts += make_daily_alerts(spike_device, 8, 30, "unlisted")

    catalog = table(
        spark, "techniques", [technique(name) for name in ("T1", "T2", "T3")]
    )
    scored = anomalies.unusual_device_days(table(spark, "alerts", alerts), catalog)
    assert scored.count() == 12 * 8
    assert all(math.isfinite(score) and score >= 0 for score in values(scored, "score"))
    top_anomalies = collect_sorted_tuples(
        scored, "score", "device_id", "create_date", "odd_technique_id"
    )[-2:]
    assert [row[1:] for row in top_anomalies] == [
        (new_technique_device, at(days=9).date(), "T3"),
        (spike_device, at(days=8).date(), "T1"),
    ]


def compute_surprise_scores(
    daily_alerts: dict, org_key: str, device: int, day: date
) -> list[float]:
    """Return the own-volume, peer-volume, own-mix and peer-mix surprise scores for a device-day.

    ``daily_alerts[org_key, day][device]`` holds one list of technique IDs per alert.
    """
    past_days = [day - timedelta(n + 1) for n in range(anomalies.HISTORY_DAYS)]
    current_alerts = daily_alerts[org_key, day][device]
    peers = [
        alerts for peer, alerts in daily_alerts[org_key, day].items() if peer != device
    ]
    history = [
        names
        for d in past_days
        for names in daily_alerts.get((org_key, d), {}).get(device, [])
    ]

    def compute_baseline(d):
        alert_counts = [
            len(alerts) for alerts in daily_alerts.get((org_key, d), {}).values()
        ]
        return (
            geometric_mean(alert_counts + [1] * anomalies.PRIOR_DEVICES)
            if alert_counts
            else 0
        )

    def deviance(observed, expected):
        return (
            (observed * math.log(observed / expected) if observed else 0)
            - observed
            + expected
        )

    n = len(current_alerts)
    total = len(current_alerts) + len(history)
    pooled = (
        total * compute_baseline(day) / sum(map(compute_baseline, [day, *past_days]))
    )
    own_volume = (
        deviance(n, pooled) + deviance(total - n, total - pooled) if n > pooled else 0
    )
    peer_mean = geometric_mean([len(alerts) for alerts in peers] or [1])

    current_counts, history_counts = (
        Counter(sum(alerts, [])) for alerts in (current_alerts, history)
    )
    peer_counts = Counter(
        name for alerts in peers for names in alerts for name in names
    )
    own_mix = peer_mix = 0
    for name, count in current_counts.items():
        share = count / current_counts.total()
        peer_share = (peer_counts[name] + 0.5) / (peer_counts.total() + 1)
        prior = anomalies.PRIOR_OBSERVATIONS
        own_share = (history_counts[name] + prior * peer_share) / (
            history_counts.total() + prior
        )
        own_mix += share * math.log(share / own_share)
        peer_mix += share * math.log(share / peer_share)
    return [
        own_volume,
        deviance(n, peer_mean) if n > peer_mean else 0,
        max(own_mix, 0),
        max(peer_mix, 0),
    ]


def test_surprise_scores_match_reference_implementation(unkind_spark, awkward_dir):
    alert_techniques_sql = f"""WITH {CURRENT_FACTS_CTE}
        SELECT org_key, create_date, device_id,
               (SELECT list(technique_id) FROM alert_techniques AS t WHERE t.id = a.id)
        FROM current_alerts AS a
        WHERE type = 'CB_ANALYTICS' AND device_id IS NOT NULL AND create_date IS NOT NULL"""
    daily_alerts = defaultdict(lambda: defaultdict(list))
    for org_key, day, device, technique_ids in sql_rows(
        alert_techniques_sql, awkward_dir
    ):
        daily_alerts[org_key, day][device].append(technique_ids or [])

    scored = anomalies.unusual_device_days(
        *alerts_and_catalog(unkind_spark, awkward_dir)
    )
    columns = (
        f"{baseline}_{metric}_surprise"
        for metric in ("volume", "mix")
        for baseline in ("own", "peer")
    )
    rows = collect_sorted_tuples(
        scored, "org_key", "device_id", "create_date", *columns
    )
    assert len(rows) == sum(map(len, daily_alerts.values()))
    for org_key, device, day, *actual in rows:
        assert actual == pytest.approx(
            compute_surprise_scores(daily_alerts, org_key, device, day), abs=1e-9
        )
