import random
from hashlib import sha256
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tacticmap.llm.phrases import PhraseChunker
from tacticmap.llm.queries import suffix_array_dedup
from tacticmap.llm.spans import merge_spans, positions_in
from tacticmap.llm.suffix_array import adjacent_common_prefixes, suffix_array
from tacticmap.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.brute_force import remove_duplicate_bytes
from tests.llm.corpus import (
    to_multiset,
    documents,
    has_clashing_columns,
    with_clashing_columns,
    words,
)


def results(rows):
    return to_multiset(
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            len(row.removed_spans),
            bytes(row.kept_bytes),
        )
        for row in rows
    )


def make_overlapping_texts(n_docs, length, seed):
    """Generate synthetic texts from overlapping slices of one another, many near ``length`` bytes."""
    rng = random.Random(seed)
    texts = [words(2 * length, seed)]
    for _ in range(n_docs):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            source = rng.choice(texts)
            start = rng.randrange(len(source))
            size = rng.choice(
                [length - 1, length, length + 1, rng.randrange(3 * length)]
            )
            parts += [
                source[start : start + size],
                rng.choice(["", "é", "è", words(9, start)]),
            ]
        texts.append("".join(parts) or "x")
    return list(enumerate(texts))


def test_suffix_order_and_common_prefixes_match_brute_force(spark):
    rng, depth = random.Random(3), 20
    strings = [
        [rng.choice([-5, 0, 0, 0, 7]) for _ in range(n)] for n in (1, 2, 3, 50, 61, 90)
    ]
    strings += [[0] * 70, [0, 7] * 35, strings[4], strings[5][1:]]
    symbols = spark.createDataFrame(
        [
            (run, pos, symbol)
            for run, string in enumerate(strings)
            for pos, symbol in enumerate(string)
        ],
        "run bigint, pos int, symbol bigint",
    )
    suffixes = suffix_array(symbols, depth)
    ranked = suffixes.orderBy("rank").collect()
    prefixes = [strings[row.run][row.pos : row.pos + depth] for row in ranked]
    assert [row.rank for row in ranked] == list(range(1, symbols.count() + 1))
    assert prefixes == sorted(prefixes)

    expected = []
    for (left, right), prefix_pair in zip(pairwise(ranked), pairwise(prefixes)):
        preceding = [strings[row.run][row.pos - 1] for row in (left, right) if row.pos]
        extends_left = len(preceding) == 2 and preceding[0] == preceding[1]
        if lcp_length := len(commonprefix(prefix_pair)):
            expected += [
                (row.run, row.pos, lcp_length, extends_left) for row in (left, right)
            ]
    assert to_multiset(
        adjacent_common_prefixes(symbols, suffixes, depth).collect()
    ) == to_multiset(expected)


def test_removes_all_occurrences_without_crossing_document_boundaries(spark):
    docs = [
        (1, "xabcdy"),
        (2, "abcdz"),
        (3, "ab"),
        (4, "cd"),
        (5, "qqqqq"),
        (6, "rrrr"),
    ]
    rows = remove_repeated_bytes(documents(spark, docs), 4).orderBy("doc_id").collect()
    assert [row.kept_bytes for row in rows] == [b"xy", b"z", b"ab", b"cd", b"", b"rrrr"]
    assert list(map(tuple, rows[0].removed_spans)) == [(1, 5)]


@pytest.mark.parametrize("length", [37, 400])
def test_edge_cases_match_brute_force(unkind_spark, length):
    docs = make_overlapping_texts(150, length, length)
    long_text = words(100_000, 1)
    docs += [
        (200, None),
        (201, ""),
        (None, None),
        (None, words(200, 2)),
        (None, words(100, 2)),
    ]
    docs += [(202, words(200, 3))] * 2 + [(203, words(200, 4)), (203, words(150, 4))]
    docs += [
        (204, "a" * length),
        (205, "b" * (length + 1)),
        (206, "ab " * length + docs[3][1]),
    ]
    docs += [
        (207, words(12, 5) * 30),
        (208, long_text),
        (209, "é" + long_text[-900:-100]),
    ]
    docs_df = with_clashing_columns(documents(unkind_spark, docs), "n_bytes", "sure")
    rows = remove_repeated_bytes(docs_df, length).collect()
    assert results(rows) == to_multiset(remove_duplicate_bytes(docs, length))
    assert has_clashing_columns(rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []


@settings(deadline=None, database=None)
@given(st.text("abc ", min_size=64, max_size=400), st.integers(1, 64))
def test_bare_windows_are_exactly_those_without_a_complete_phrase(text, length):
    chunker = PhraseChunker(length)
    boundaries = chunker.edges(text.encode())
    starts = boundaries[:-1]
    ends = boundaries[1:] + chunker.overlap
    phrase_counts = [
        ((starts >= p) & (ends <= p + length)).sum()
        for p in range(len(text) - length + 1)
    ]
    assert list(positions_in(chunker.bare_windows(boundaries))) == [
        p for p, count in enumerate(phrase_counts) if not count
    ]
    assert max(phrase_counts) + 2 <= chunker.depth


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30))))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    merged = merge_spans(*np.array(spans, int).reshape(-1, 2).T)
    assert list(positions_in(merged)) == sorted(
        {p for span in spans for p in range(*span)}
    )
    assert (np.diff(merged.ravel()) > 0).all()


def test_query_matches_brute_force(spark, sample_dir, sample_documents):
    expected = remove_duplicate_bytes(sample_documents, 400)
    digests = [
        (*counts, sha256(kept_bytes).hexdigest()) for *counts, kept_bytes in expected
    ]
    assert to_multiset(suffix_array_dedup(spark, sample_dir).collect()) == to_multiset(
        digests
    )
