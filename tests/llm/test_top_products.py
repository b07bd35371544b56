from math import floor, inf, nan

import numpy as np
import pytest

from tacticmap.llm.queries import corpus_table, exact_top_k
from tacticmap.llm.top_products import Bucket, top_inner_products
from tests.llm.corpus import to_multiset, embeddings, with_clashing_columns

SMALL_TILES = {"bucket_rows": 40, "shard_buckets": 3, "block_queries": 16}


def brute_force_top_k(queries, vectors, k):
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in vectors
            if i != query_id
        ]
        ranked = enumerate(sorted(scored)[:k], 1)
        results += [(query_id, rank, i, -neg_score) for rank, (neg_score, i) in ranked]
    return results


def test_breaks_ties_by_smaller_id_and_excludes_self_matches(spark):
    vectors = embeddings(
        spark, [(1, [9, 0]), (2, [1, 5]), (3, [1, -5]), (4, [-2, 0])], "int"
    )
    rows = top_inner_products(vectors.filter("vec_id = 1"), vectors).collect()
    assert sorted(map(tuple, rows)) == [(1, 1, 2, 9), (1, 2, 3, 9), (1, 3, 4, -18)]


@pytest.mark.parametrize(
    ("kind", "width", "k"), [("bigint", 3, 5), ("double", 12, 150)]
)
def test_skewed_norms_and_edge_cases_match_brute_force(unkind_spark, kind, width, k):
    rng = np.random.default_rng(width)
    matrix = np.round(rng.standard_normal((500, width)) * rng.lognormal(2, 1, (500, 1)))
    scalar_type = int if kind == "bigint" else float
    vectors = [(n, list(map(scalar_type, row))) for n, row in enumerate(matrix)]
    vectors += [(n, vectors[0][1]) for n in range(500, 700)]
    vectors += [
        (700, [scalar_type(0)] * width),
        (710, []),
        (720, [scalar_type(3)] * (width + 5)),
    ]
    ignored_rows = [
        (None, vectors[1][1]),
        (730, None),
        (740, [scalar_type(1), None]),
        *vectors[:20],
    ]
    ignored_rows += (
        [(750, [nan]), (760, [-inf])] if kind == "double" else [(750, [2**62])]
    )
    vectors_df = with_clashing_columns(
        embeddings(unkind_spark, vectors + ignored_rows, kind), "rank"
    )
    rows = top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, k, **SMALL_TILES
    ).collect()
    queries = [row for row in vectors if row[0] % 10 == 0]
    assert to_multiset(rows) == to_multiset(brute_force_top_k(queries, vectors, k))


def test_scores_beyond_double_precision_are_exact(spark):
    vectors = [(n, [2 * 10**9, n]) for n in range(1, 30)]
    vectors_df = embeddings(spark, vectors, "bigint")
    rows = top_inner_products(vectors_df.filter("vec_id = 1"), vectors_df, 3).collect()
    assert to_multiset(rows) == to_multiset(brute_force_top_k(vectors[:1], vectors, 3))


def test_empty_input_returns_no_rows(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    assert top_inner_products(empty_df, single_row_df).collect() == []
    assert top_inner_products(single_row_df, empty_df).collect() == []


def test_bucket_prunes_candidates_by_local_cosine_threshold():
    unit_vectors = np.random.default_rng(0).standard_normal((1000, 8))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1)[:, None]
    vectors = unit_vectors * np.linspace(1, 0.999, 1000)[:, None]
    bucket = Bucket(vectors, np.arange(1000))

    def check_candidates(threshold):
        steps = bucket.candidates(vectors[:1], np.array([threshold]), 1000)
        by_coordinate, *by_norm = (set(columns) for _, columns in steps)
        true_matches = set(np.flatnonzero(vectors @ unit_vectors[0] >= threshold))
        assert by_coordinate.union(*by_norm) >= true_matches
        return len(by_coordinate), len(by_norm)

    assert check_candidates(1.1) == (0, 0)
    assert check_candidates(0.1) == (0, 1)
    n_coordinate_candidates, n_norm_batches = check_candidates(0.97)
    assert 0 < n_coordinate_candidates < 60 and not n_norm_batches


def test_query_matches_brute_force(spark, sample_dir):
    rows = corpus_table(spark, sample_dir, "embeddings").collect()
    vectors = [(row.vec_id, [floor(64 * x) for x in row.embedding]) for row in rows]
    expected = brute_force_top_k(
        [row for row in vectors if row[0] % 20 == 0], vectors, 20
    )
    assert to_multiset(exact_top_k(spark, sample_dir).collect()) == to_multiset(
        expected
    )


def test_query_excludes_non_finite_vectors(spark, tmp_path):
    rows = [
        (0, [1.0, -0.01]),
        (1, [0.5, 1.0]),
        (2, [nan, 1.0]),
        (20, [inf, 1.0]),
        (3, [None, 1.0]),
    ]
    embeddings(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert to_multiset(exact_top_k(spark, str(tmp_path)).collect()) == to_multiset(
        [(0, 1, 1, 64 * 32 - 64)]
    )
