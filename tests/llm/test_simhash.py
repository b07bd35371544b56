import random
from itertools import combinations

import pytest
from pyspark.sql.functions import lit, xxhash64

from tacticmap.llm.components import find_connected_components
from tacticmap.llm.queries import simhash_near_dedup
from tacticmap.llm.simhash import (
    fingerprint,
    find_near_fingerprints,
    cluster_by_simhash,
)
from tests.llm.brute_force import connected_components, simhash
from tests.llm.corpus import (
    to_multiset,
    documents,
    has_clashing_columns,
    with_clashing_columns,
    words,
)


def signed(value):
    return value - (value >> 63 << 64)


def near_pairs(fingerprints, max_distance):
    pairs = combinations(sorted(fingerprints), 2)
    return {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance}


def expected_classes(docs, max_distance):
    fingerprints = [simhash(text, 3) for _, text in docs]
    roots = connected_components(
        set(fingerprints), near_pairs(set(fingerprints), max_distance)
    )
    min_doc_ids = {}
    for (doc_id, _), fp in zip(docs, fingerprints):
        if doc_id is not None:
            min_doc_ids[roots[fp]] = min(doc_id, min_doc_ids.get(roots[fp], doc_id))
    return [
        (doc_id, fp, min_doc_ids.get(roots[fp]))
        for (doc_id, _), fp in zip(docs, fingerprints)
    ]


def test_short_text_is_one_shingle_and_tied_bits_are_zero(spark):
    shingles = ("two wÖrds", "a b c", "b c d")
    short_hash, abc_hash, bcd_hash = (
        spark.range(1).select(*(xxhash64(lit(text)) for text in shingles)).first()
    )
    assert fingerprint(" TWO\n\twÖrds ".encode(), 3) == short_hash
    assert fingerprint(b"a b c d", 3) == abc_hash & bcd_hash
    assert fingerprint(b" \r\n", 3) == 0


@pytest.mark.parametrize(
    ("max_distance", "n_segments"), [(0, 2), (1, 2), (2, 2), (3, 2), (5, 3)]
)
def test_finds_exactly_the_pairs_within_hamming_distance(
    spark, max_distance, n_segments
):
    rng = random.Random(max_distance)

    def flip_bits(centre, bits, max_flips):
        return centre ^ sum(
            1 << bit for bit in rng.sample(bits, rng.randrange(max_flips + 1))
        )

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(8))]
    fingerprints = {
        flip_bits(centre, range(64), 4) for centre in centres for _ in range(60)
    }
    # These share their lower 32 bits, which creates one skewed bucket.
    fingerprints |= {flip_bits(centres[2], range(32, 64), 4) for _ in range(1600)}
    fingerprints = set(map(signed, fingerprints))
    nodes_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "node bigint"
    )
    rows = find_near_fingerprints(nodes_df, max_distance, n_segments).collect()
    actual = {
        tuple(sorted((row.node, neighbour)))
        for row in rows
        for neighbour in row.neighbours
    }
    assert actual == near_pairs(fingerprints, max_distance)


def test_edge_case_rows_match_brute_force(unkind_spark):
    base_text = words(2000, 0)
    long_text = words(150_000, 1)
    docs = [(n, f"{base_text} {words(n, n)}") for n in range(5, 45)]
    docs += [
        (50, None),
        (51, ""),
        (52, " "),
        (None, None),
        (None, "only here"),
        (None, base_text),
    ]
    docs += [(53, "a b")] * 2 + [(54, "A  B"), (54, "other")]
    docs += [(55, long_text), (-1, long_text + " x")]
    df = with_clashing_columns(documents(unkind_spark, docs), "fingerprint", "first_id")
    rows = cluster_by_simhash(df).collect()
    expected = [
        (i, signed(fp), min_id, i == min_id)
        for i, fp, min_id in expected_classes(docs, 2)
    ]
    assert to_multiset(
        rows, "doc_id", "fingerprint", "component_id", "kept"
    ) == to_multiset(expected)
    assert has_clashing_columns(rows)


def test_distinct_keeps_exactly_one_row_per_component(spark):
    docs = [(2, "a b"), (1, "a  b"), (1, "A b"), (1, "A b"), (None, "a b")]
    docs += [(None, "c"), (None, "C")]
    rows = cluster_by_simhash(documents(spark, docs), distinct=True).collect()
    assert len(rows) == 6 and to_multiset(
        [row for row in rows if row.kept], "doc_id"
    ) == to_multiset([[1], [None]])


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_simhash(documents(spark, [])).collect() == []


def test_chain_across_partitions_forms_one_component(spark):
    chain = random.Random(0).sample(range(300), 300)
    adjacency = [(a, [b]) for a, b in zip(chain, chain[1:])] + [
        (400, [401, 402]),
        (500, []),
    ]
    adjacency_df = spark.createDataFrame(
        adjacency, "node bigint, neighbours array<bigint>"
    )
    expected = dict.fromkeys(chain, 0) | dict.fromkeys([400, 401, 402], 400)
    assert (
        dict(find_connected_components(adjacency_df.repartition(4)).collect())
        == expected
    )


def test_query_matches_brute_force(spark, sample_dir, sample_documents):
    expected = [
        (i, f"{fp:016x}", min_id)
        for i, fp, min_id in expected_classes(sample_documents, 2)
    ]
    assert to_multiset(simhash_near_dedup(spark, sample_dir).collect()) == to_multiset(
        expected
    )
