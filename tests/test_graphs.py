"""Test graph and similarity operators against brute-force reference implementations."""

from collections import defaultdict
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pytest

from tacticmap.operators import graphs, patterns, similarity
from tests.building import alert, create_df, table, technique, collect_sorted_tuples


def edge_table(spark, edges):
    return create_df(spark, "src bigint, dst bigint", edges)


def shortest_distances(edges, start):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def reference_pagerank(nodes, weights, damping):
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(300):
        contributions = dict.fromkeys(nodes, 0.0)
        for (source, target), weight in weights.items():
            out_weight = sum(w for (s, _), w in weights.items() if s == source)
            contributions[target] += damping * ranks[source] * weight / out_weight
        teleport = (1 - sum(contributions.values())) / len(nodes)
        ranks = {
            node: contribution + teleport
            for node, contribution in contributions.items()
        }
    return ranks


def test_connected_components_with_long_chain_hub_and_random_edges(spark):
    rng = Random(0)
    edges = [
        *pairwise(rng.sample(range(300), 300)),
        *((1_500, spoke) for spoke in range(1_000, 1_400)),
        *((rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(110)),
        (9_000, 9_000),
    ]
    connected_nodes = {node for edge in edges if edge[0] != edge[1] for node in edge}
    expected = [
        (node, min(shortest_distances(edges, node))) for node in sorted(connected_nodes)
    ]
    assert (
        collect_sorted_tuples(graphs.connected_components(edge_table(spark, edges)))
        == expected
    )


def test_nearest_source_breaks_ties_by_smallest_id(unkind_spark):
    rng = Random(1)
    edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(100)]
    sources = [3, 40, 41, 77, 500]
    expected = {}
    for source in sources:
        for node, hops in shortest_distances(edges, source).items():
            expected[node] = min(expected.get(node, (hops, source)), (hops, source))
    sources_df = create_df(
        unkind_spark, "node bigint", [(source,) for source in sources * 2]
    )
    result_df = graphs.find_nearest_sources(edge_table(unkind_spark, edges), sources_df)
    assert collect_sorted_tuples(result_df) == sorted(
        (node, *nearest) for node, nearest in expected.items()
    )


def test_page_rank_with_dangling_and_isolated_nodes(spark):
    weights = {("a", "b"): 3, ("a", "c"): 1, ("b", "a"): 2, ("b", "d"): 5}
    damping = 0.3
    ranks = graphs.page_rank(
        create_df(spark, "node string", [(node,) for node in "abcde"]),
        create_df(
            spark,
            "src string, dst string, weight int",
            [(*e, w) for e, w in weights.items()],
        ),
        damping,
    )
    assert dict(collect_sorted_tuples(ranks)) == pytest.approx(
        reference_pagerank("abcde", weights, damping), abs=1e-9
    )


def test_centrality_weights_edges_by_shared_alert_count(spark):
    alert_techniques = [
        ("T1", "T2", "T3"),
        ("T1", "T2", "T2"),
        ("T3", "T4", "T9"),
        ("T5",),
        (),
    ]
    technique_ids = ["T1", "T2", "T3", "T4", "T5"]
    weights = defaultdict(int)
    for techniques in alert_techniques:
        for a, b in combinations(set(techniques) & set(technique_ids), 2):
            weights[a, b] += 1
            weights[b, a] += 1
    result_df = patterns.technique_centrality(
        table(
            spark,
            "alerts",
            [alert(str(n), *ids) for n, ids in enumerate(alert_techniques)] * 2,
        ),
        table(
            spark,
            "techniques",
            [technique(technique_id) for technique_id in [*technique_ids, "T1", "T6"]],
        ),
    )
    assert collect_sorted_tuples(result_df, "technique_id", "n_neighbours") == list(
        zip(technique_ids, [2, 2, 3, 1, 0])
    )
    centrality = dict(collect_sorted_tuples(result_df, "technique_id", "centrality"))
    assert centrality == pytest.approx(
        reference_pagerank(technique_ids, weights, 0.85), abs=1e-12
    )


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(1, 2)])
def test_similar_devices_finds_all_pairs_across_split_blocks(spark, threshold):
    rng = Random(2)
    technique_ids = [f"T{n}" for n in range(150)]
    base_profiles = [
        rng.sample(technique_ids, size) for size in (5, 6, 8, 10, 14, 20, 40, 100)
    ]
    profiles = {}
    for device in range(300):
        sampled_ids = [
            technique_id
            for technique_id in rng.choice(base_profiles)
            if rng.random() < 0.85
        ]
        profiles[rng.choice("AAB"), device] = {
            *sampled_ids,
            *rng.sample(technique_ids, rng.randrange(2)),
        }
    alerts = [
        alert(str(d), *ids, org_key=org, device_id=d)
        for (org, d), ids in profiles.items()
    ]

    expected = [
        (org, device_a, device_b, len(a & b), len(a & b) / len(a | b))
        for ((org, device_a), a), ((other_org, device_b), b) in combinations(
            profiles.items(), 2
        )
        if org == other_org
        and min(len(a), len(b)) >= 5
        and len(a & b) >= threshold * len(a | b)
    ]
    catalog = table(
        spark, "techniques", [technique(technique_id) for technique_id in technique_ids]
    )
    alerts_df = table(spark, "alerts", alerts)
    pairs = similarity.similar_devices(alerts_df, catalog, threshold, block_size=3)
    assert len(expected) > 500
    assert collect_sorted_tuples(pairs) == sorted(expected)
