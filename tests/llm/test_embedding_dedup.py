from math import cos, inf, nan, radians, sin

import numpy as np

from tacticmap.llm.embedding_dedup import cluster_by_embedding, required_passes
from tacticmap.llm.queries import corpus_table, embedding_near_dedup
from tests.llm.brute_force import connected_components
from tests.llm.corpus import (
    to_multiset,
    embeddings,
    has_clashing_columns,
    with_clashing_columns,
)

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1)[:, None]


def random_vectors_at_cosine(originals, cosine, rng):
    """For each unit vector in ``originals``, return a random one with similarity ``cosine``."""
    noise = rng.standard_normal(originals.shape)
    orthogonal = normalize_rows(
        noise - (noise * originals).sum(axis=1)[:, None] * originals
    )
    return cosine * originals + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(matrix):
    """Compute the expected result by all-pairs comparison, using zero-based row indices as ids."""
    similar = normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.95
    roots = connected_components(
        range(len(matrix)), np.argwhere(np.triu(similar, 1)).tolist()
    )
    return [
        (n, int(similar[n].sum()) - 1, roots[n], roots[n] == n)
        for n in range(len(matrix))
    ]


def test_chain_forms_one_component_and_invalid_vectors_are_isolated(unkind_spark):
    def from_polar(degrees, length=1.0):
        return [length * cos(radians(degrees)), length * sin(radians(degrees))]

    vectors = [
        (3, from_polar(0)),
        (2, from_polar(18, 50)),
        (4, from_polar(36, 1e-9)),
        (5, from_polar(55)),
        (6, [2.0]),
        (6, [2.0]),
    ]
    vectors += [(7, from_polar(180)), (8, from_polar(180)), (None, from_polar(180))]
    vectors += enumerate(
        [None, [], *[[0.0, 0.0]] * 2, [1.0, None], [nan, 1.0], [inf, 0.0]], 10
    )
    df = with_clashing_columns(embeddings(unkind_spark, vectors), "kept", "n_links")
    rows = cluster_by_embedding(df).collect()
    expected = [
        (2, 3, 2, True),
        (3, 2, 2, False),
        (4, 1, 2, False),
        *[(6, 2, 2, False)] * 2,
    ]
    expected += [(7, 1, 7, True), (8, 1, 7, False), (None, 0, None, True)]
    expected += [(n, 0, n, True) for n in (5, *range(10, 17))]
    assert to_multiset(rows, *RESULT_COLUMNS) == to_multiset(
        expected
    ) and has_clashing_columns(rows)


def test_link_counts_are_exact_for_clusters_larger_than_window(spark):
    rng = np.random.default_rng(0)

    def make_cluster(size, noise):
        return rng.standard_normal(32) + noise * rng.standard_normal((size, 32))

    tight = make_cluster(300, 0.05)
    mixed = make_cluster(200, np.linspace(0.05, 0.19, 200)[:, None])
    matrix = np.vstack(
        [
            tight,
            mixed,
            tight[:9],
            mixed[-9:],
            make_cluster(400, 0),
            make_cluster(300, 9),
        ]
    )
    df = embeddings(spark, list(enumerate(matrix.tolist())), "double")
    rows = cluster_by_embedding(df, window=8, block_rows=64).collect()
    assert to_multiset(rows, *RESULT_COLUMNS) == to_multiset(brute_force_dedup(matrix))


def test_original_links_to_all_near_duplicates_in_star_shaped_cluster(spark):
    rng = np.random.default_rng(2)
    originals = normalize_rows(rng.standard_normal((500, 64)))
    matrix = np.vstack(
        [originals, random_vectors_at_cosine(originals[[0] * 5000], 0.955, rng)]
    )
    result = cluster_by_embedding(
        embeddings(spark, list(enumerate(matrix.tolist())), "double")
    )
    result = result.select(*RESULT_COLUMNS).orderBy("vec_id").collect()
    assert result[0].n_links == 5000
    assert to_multiset(result) == to_multiset(brute_force_dedup(matrix))


def test_merges_adjacent_dense_clusters_without_double_counting_links(spark):
    rng = np.random.default_rng(3)
    centres = random_vectors_at_cosine(
        normalize_rows(rng.standard_normal((1, 64)))[[0] * 12], 0.968, rng
    )
    matrix = random_vectors_at_cosine(np.repeat(centres, 60, axis=0), 0.998, rng)
    matrix = np.vstack([matrix, matrix[::7]])
    df = embeddings(spark, list(enumerate(matrix.tolist())), "double")
    rows = cluster_by_embedding(df, window=2, block_rows=64).collect()
    assert to_multiset(rows, *RESULT_COLUMNS) == to_multiset(brute_force_dedup(matrix))


def test_finds_pairs_just_above_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    originals = normalize_rows(rng.standard_normal((2000, 64)))
    noise = rng.standard_normal((2000, 64))
    orthogonal = normalize_rows(
        noise - (noise * originals).sum(axis=1)[:, None] * originals
    )
    cosines = np.repeat([0.9501, 0.9499], 1000)[:, None]
    matrix = np.vstack(
        [originals, cosines * originals + np.sqrt(1 - cosines**2) * orthogonal]
    )
    df = embeddings(spark, list(enumerate(matrix.tolist())), "double")
    pair_ids = {
        row.vec_id % 2000
        for row in cluster_by_embedding(df).filter("n_links > 0").collect()
    }
    assert pair_ids <= set(range(1000)) and len(pair_ids) >= 990


def test_finds_pairs_in_large_cluster_of_similar_vectors(spark):
    rng = np.random.default_rng(4)
    cluster = random_vectors_at_cosine(
        normalize_rows(rng.standard_normal((1, 64)))[[0] * 5000], 0.9**0.5, rng
    )
    matrix = np.vstack([cluster, random_vectors_at_cosine(cluster[:500], 0.951, rng)])
    df = embeddings(spark, list(enumerate(matrix.tolist())), "double")
    rows = (
        cluster_by_embedding(df, window=8, block_rows=512)
        .select(*RESULT_COLUMNS)
        .collect()
    )
    actual = np.array(sorted(rows))
    expected = np.array(brute_force_dedup(matrix))
    assert np.count_nonzero(actual[:500, 2] == actual[5000:, 2]) >= 495
    assert (actual[:, 1] <= expected[:, 1]).all()
    assert actual[:, 1].sum() >= 0.99 * expected[:, 1].sum()


def test_required_passes_grows_with_row_count():
    assert (
        required_passes(10**3, 0.95, 64, 0.99)
        < required_passes(10**9, 0.95, 64, 0.99)
        < 100
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_embedding(embeddings(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    rows = corpus_table(spark, sample_dir, "embeddings").orderBy("vec_id").collect()
    expected = brute_force_dedup(np.array([row.embedding for row in rows]))
    assert to_multiset(
        embedding_near_dedup(spark, sample_dir).collect()
    ) == to_multiset(expected)
