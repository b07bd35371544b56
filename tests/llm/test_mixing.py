from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest

from tacticmap.llm.mixing import compute_capped_shares, mix_sources
from tacticmap.llm.queries import source_mixing
from tests.llm.corpus import (
    to_multiset,
    documents,
    has_clashing_columns,
    with_clashing_columns,
    words,
)


def make_corpus(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return documents(
        spark, [(n, f"text {n}", source) for n, source in enumerate(sources)]
    )


def simulate_edf_schedule(shares, n_slots):
    """Return each slot's source under sequential earliest-deadline-first (EDF) scheduling."""
    weights = {
        source: Fraction(share, sum(shares.values()))
        for source, share in shares.items()
    }
    slot_counts, order = Counter(), []
    for slot in range(n_slots):
        released = [
            s for s, weight in weights.items() if floor(slot_counts[s] / weight) <= slot
        ]
        order.append(
            min(released, key=lambda s: (ceil((slot_counts[s] + 1) / weights[s]), s))
        )
        slot_counts[order[-1]] += 1
    return order


@pytest.mark.parametrize(
    "shares",
    [
        {"a": 7, "b": 4, "c": 2},
        {"heavy": 10} | {f"light{n}": 1 for n in range(10)},
        {"only": 3},
    ],
)
def test_slots_match_edf_schedule_with_lag_under_one_block(spark, shares):
    period = sum(shares.values())
    df = make_corpus(spark, {source: 2 * 3 * share for source, share in shares.items()})
    rows = mix_sources(df, shares, 2).orderBy("position").collect()
    assert [row.position for row in rows] == list(range(len(rows)))
    assert all(row.in_mix and row.release <= row.slot < row.deadline for row in rows)
    order = [row.source for row in rows[::2]]
    assert (
        order
        == simulate_edf_schedule(shares, 3 * period)
        == [row.source for row in rows[1::2]]
    )
    for n_slots in range(len(order)):
        for source, share in shares.items():
            assert (
                abs(order[:n_slots].count(source) - Fraction(n_slots * share, period))
                < 1
            )


def test_mix_ends_when_a_source_is_exhausted(spark):
    df = make_corpus(spark, {"a": 100, "b": 10, "unlisted": 5})
    rows = mix_sources(df, {"a": 1, "b": 1}, 1).collect()
    assert Counter(row.source for row in rows if row.in_mix) == {"a": 11, "b": 10}
    assert {(r.slot, r.target_weight) for r in rows if r.source == "unlisted"} == {
        (None, 0)
    }
    assert len(rows) == 115
    assert mix_sources(df, {"a": 1, "absent": 1}, 1).filter("in_mix").count() == 1
    assert (
        mix_sources(df, {"a": 1, "b": 1}, 1, dry_tolerance=1).filter("in_mix").count()
        == 110
    )


def test_supports_weighting_by_size_column(spark):
    df = make_corpus(spark, {"long": 60, "short": 600}).selectExpr(
        "*", "if(source = 'long', 10, NULL) AS n_tokens"
    )
    shares = compute_capped_shares(df, 1.0, size_column="n_tokens")
    assert shares == {"long": 5000, "short": 5000}
    first_rows = (
        mix_sources(df, shares, 20, size_column="n_tokens")
        .filter("slot < 10")
        .collect()
    )
    assert Counter(row.source for row in first_rows) == {"long": 10, "short": 100}


def test_capped_shares_downsample_only_dominant_source_and_pool_small_sources(spark):
    sizes = {"hot": 1198, "tiny": 1, None: 1} | {f"s{n}": 100 for n in range(8)}
    df = make_corpus(spark, sizes)
    shares = compute_capped_shares(df)
    assert shares == {"hot": 1996, None: 20} | {f"s{n}": 998 for n in range(8)}
    mix_counts = Counter(
        row.source for row in mix_sources(df, shares, 1).filter("in_mix").collect()
    )
    assert 200 <= mix_counts.pop("hot") <= 202
    assert mix_counts == {
        source: size for source, size in sizes.items() if source != "hot"
    }


def test_pooled_sources_are_evenly_spaced_and_keep_their_weights(spark):
    sizes = {f"s{n}": 4 + 4 * (n % 2) for n in range(1500)} | {None: 8}
    df = make_corpus(spark, sizes)
    shares = compute_capped_shares(df)
    assert list(shares) == [None]
    rows = mix_sources(df, shares).orderBy("position").collect()
    running_counts = Counter()
    assert [row.position for row in rows] == list(range(sum(sizes.values())))
    for row in rows:
        weight = sizes[row.source] / len(rows)
        assert abs(running_counts[row.source] + 0.5 - row.position * weight) < 1
        assert row.target_weight == pytest.approx(weight)
        running_counts[row.source] += 1


def test_edge_case_rows_get_unique_positions_independent_of_partitioning(
    spark, unkind_spark
):
    docs = [(n, words(3, n), ["a", "b", None, ""][n % 4]) for n in range(40)]
    docs += [(None, None, None)] * 2 + [
        (1, "", "a"),
        (2, words(200_000, 0), "b"),
        *docs[:3],
    ]

    def run_mix(session, n_partitions, seed=0):
        df = with_clashing_columns(
            documents(session, docs, n_partitions), "slot", "first_slot"
        )
        return mix_sources(df, {"a": 2, "b": 1, None: 2}, 2, seed=seed).collect()

    rows = run_mix(unkind_spark, 5)
    assert to_multiset(rows, "doc_id", "text", "source") == to_multiset(
        docs
    ) and has_clashing_columns(rows)
    assert len({row.position for row in rows} - {None}) == len(docs)
    assert to_multiset(rows, "doc_id", "position") == to_multiset(
        run_mix(spark, 1), "doc_id", "position"
    )
    assert to_multiset(rows, "doc_id", "position") != to_multiset(
        run_mix(spark, 1, seed=1), "doc_id", "position"
    )


def test_empty_input_returns_no_rows(spark):
    df = documents(spark, [])
    assert mix_sources(df, compute_capped_shares(df)).collect() == []


@pytest.mark.parametrize(
    "shares", [{}, {"a": 0}, {"a": -1, "b": 2}, {"a": 0.5}, {"a": 10**6}]
)
def test_rejects_invalid_shares(spark, shares):
    with pytest.raises(ValueError):
        mix_sources(documents(spark, []), shares)


def test_query_schedules_every_document_without_python_operators(
    spark, sample_dir, sample_documents, python_steps
):
    rows = source_mixing(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        doc_id for doc_id, _ in sample_documents
    )
    assert all(abs(row.block - row.slot * row.target_weight) < 1 for row in rows)
    assert len({row.position for row in rows}) == len(rows)
    assert not python_steps()
