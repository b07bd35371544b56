"""Tests for alert clustering against hand-computed results and a brute-force Python reference."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from tacticmap.functions.text import template_words
from tacticmap.operators import threat_groups
from tacticmap.sources.stored import read_table
from tests.building import (
    alert,
    at,
    indicator,
    shuffled_rows_per_write,
    table,
    collect_sorted_tuples,
)


def test_alerts_are_grouped_by_text_similarity_or_rare_file_hash(spark):
    def make_alert(
        alert_id,
        reason,
        minute=0,
        file_hash="own binary",
        process_name="tool.exe",
        **fields,
    ):
        return alert(
            alert_id,
            reason=reason and f"The program tool.exe {reason}",
            process_name=process_name,
            device_id=minute,
            first_event_time=at(minute),
            threat_indicators=[indicator(sha256=file_hash)],
            **fields,
        )

    def make_filler_text(letters):
        return " ".join("".join(pair) for pair in combinations(letters, 2))

    # The reason strings are synthetic test data.
    alerts = [
        make_alert("hid-1", "hid a journal 3 times.", 1),
        make_alert("hid-2", "HID a journal 41 times.  ", 2, process_name="Tool.exe "),
        make_alert("hid-3", "hid a journal 7 times. Urgent", 3, severity=9),
        make_alert("drop-1", "wrote to D:\\a\\b.tmp", 4, file_hash="payload"),
        make_alert(
            "drop-2", "opened a tunnel through 203.0.113.9", 5, file_hash="PAYLOAD"
        ),
        make_alert("other-deed", "erased the backup catalog"),
        make_alert("other-program", "hid a journal 3 times.", process_name="sh"),
        make_alert("other-org", "hid a journal 3 times.", org_key="ELSE"),
        make_alert(
            "long-1",
            f"ran {make_filler_text('abcdefgh')} {make_filler_text('ijklmnop')}",
        ),
        make_alert(
            "long-2",
            f"ran {make_filler_text('abcdefgh')} {make_filler_text('stuvwxyz')}",
        ),
        make_alert("silent-1", None),
        make_alert("silent-2", None),
    ]
    groups_df = threat_groups.similar_alert_groups(table(spark, "alerts", alerts * 2))
    expected_merges = {"hid-1": "hid-3", "hid-2": "hid-3", "drop-1": "drop-2"}
    assert (
        dict(collect_sorted_tuples(groups_df, "id", "group_id"))
        == {a["id"]: a["id"] for a in alerts} | expected_merges
    )
    summary_cols = (
        "group_size",
        "n_devices",
        "max_severity",
        "first_seen",
        "last_seen",
    )
    assert collect_sorted_tuples(groups_df.filter("id = 'hid-1'"), *summary_cols) == [
        (3, 3, 9, at(1), at(3))
    ]


def test_shared_payload_forms_one_group_regardless_of_device_count(spark):
    def make_alert(prefix, n, *file_hashes):
        # Generate synthetic reasons so that no two match on text similarity.
        reason = prefix + "".join("abcdefghij"[int(digit)] for digit in str(n))
        indicators = [
            indicator(sha256=file_hash) for file_hash in ("own binary", *file_hashes)
        ]
        return alert(reason, reason=reason, device_id=n, threat_indicators=indicators)

    device_counts = {"five": 5, "six": 6, "many": 500}
    alerts = [
        make_alert(payload, n, payload)
        for payload, count in device_counts.items()
        for n in range(count)
    ]
    alerts += [make_alert("alone", n) for n in range(3)]
    groups_df = threat_groups.similar_alert_groups(table(spark, "alerts", alerts))
    sizes = dict(collect_sorted_tuples(groups_df, "group_id", "n_devices"))
    assert sorted(sizes.values()) == [1, 1, 1, 5, 6, 500]


def test_pairs_below_similarity_threshold_are_pruned_before_shuffle(unkind_spark):
    # Synthetic reasons. Any two with the same noun fall just below the similarity threshold.
    tokens = ["".join(letters) for letters in combinations("abcdefghij", 2)]
    verbs, nouns = tokens[:30], tokens[:40]
    reasons = [
        f"The program tool.exe {verb}ed a {noun} today"
        for verb in verbs
        for noun in nouns
    ]
    alerts = [
        alert(reason, reason=reason) for reason in (*reasons, f"{reasons[0]} again")
    ]
    with shuffled_rows_per_write() as shuffled_row_counts:
        groups_df = threat_groups.similar_alert_groups(
            table(unkind_spark, "alerts", alerts)
        )
    assert collect_sorted_tuples(groups_df.filter("group_size > 1"), "id") == [
        (reasons[0],),
        (f"{reasons[0]} again",),
    ]
    n_near_misses = len(nouns) * len(list(combinations(verbs, 2)))
    assert max(shuffled_row_counts) < 2 * n_near_misses


def exact_groups(latest_alerts: list[dict]) -> dict[str, frozenset]:
    """Map each alert ID to its group by comparing all template pairs per org, type and process."""
    ids_by_scope = defaultdict(lambda: defaultdict(set))
    templates_by_hash = defaultdict(set)
    alert_counts = Counter()
    hash_occurrences = defaultdict(lambda: defaultdict(dict))
    for row in latest_alerts:
        process_name = row["process_name"] and row["process_name"].strip().lower()
        scope = (row["org_key"], row["type"], process_name)
        template = tuple(row["words"]) or (row["id"],)
        ids_by_scope[scope][template].add(row["id"])
        alert_counts[process_name] += bool(row["threat_indicators"])
        for threat_indicator in filter(None, row["threat_indicators"] or []):
            if threat_indicator["sha256"]:
                templates_by_hash[scope, threat_indicator["sha256"].lower()].add(
                    template
                )
                hash_occurrences[process_name][threat_indicator["sha256"].lower()][
                    row["id"]
                ] = row["org_key"]

    def is_process_binary(process_name, file_hash):
        orgs = list(hash_occurrences[process_name][file_hash].values())
        if 10 * len(orgs) < alert_counts[process_name]:
            return False
        return len(set(orgs)) > 1 or len(orgs) == max(
            map(len, hash_occurrences[process_name].values())
        )

    edges = [
        (scope, a, b)
        for (scope, file_hash), templates in templates_by_hash.items()
        for a, b in pairwise(templates)
        if not is_process_binary(scope[2], file_hash)
    ]
    for scope, templates in ids_by_scope.items():
        bigrams = {words: set(pairwise((None, *words))) for words in templates}
        for a, b in combinations(templates, 2):
            if 10 * len(bigrams[a] & bigrams[b]) >= 7 * len(bigrams[a] | bigrams[b]):
                edges.append((scope, a, b))

    initial_groups = [
        frozenset(ids)
        for templates in ids_by_scope.values()
        for ids in templates.values()
    ]
    groups = {alert_id: ids for ids in initial_groups for alert_id in ids}
    for scope, a, b in edges:
        merged_group = (
            groups[min(ids_by_scope[scope][a])] | groups[min(ids_by_scope[scope][b])]
        )
        groups |= dict.fromkeys(merged_group, merged_group)
    return groups


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_groups_match_brute_force_reference(spark, request, data):
    alerts_df = read_table(spark, request.getfixturevalue(data), "alerts")
    versions = alerts_df.withColumn("words", template_words("reason")).toArrow()
    latest_by_id = {
        row["id"]: row for row in versions.sort_by("last_update_time").to_pylist()
    }
    expected = exact_groups(list(latest_by_id.values()))

    actual = collect_sorted_tuples(
        threat_groups.similar_alert_groups(alerts_df), "id", "group_id", "group_size"
    )
    sizes = Counter(group_id for _, group_id, _ in actual)
    assert [row[0] for row in actual] == sorted(latest_by_id)
    assert all(
        group_id in expected[alert_id] and size == sizes[group_id]
        for alert_id, group_id, size in actual
    )
    assert all(size == len(expected[alert_id]) for alert_id, _, size in actual)
