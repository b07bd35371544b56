import random
from hashlib import sha256

import numpy as np
import pytest

from tacticmap.llm.queries import substring_dedup
from tacticmap.llm.window_dedup import (
    _bucket_windows,
    remove_repeated_windows,
    window_hashes,
)
from tacticmap.session import temporary_settings
from tests.llm.brute_force import remove_duplicate_windows
from tests.llm.corpus import (
    to_multiset,
    documents,
    has_clashing_columns,
    with_clashing_columns,
    words,
)

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def test_merges_overlapping_windows_and_keeps_them_in_first_document(spark):
    docs = [(1, "a b c d x a b c"), (2, "p a b\tc\nd q A b c"), (3, "p a b z d q A")]
    rows = (
        remove_repeated_windows(documents(spark, docs), 3).orderBy("doc_id").collect()
    )
    # Document 3 is deduplicated against document 2's original windows, even partly removed ones.
    assert [row.kept_text for row in rows] == ["a b c d x a b c", "p q A b c", "z"]
    assert [list(map(tuple, row.removed_spans)) for row in rows] == [
        [],
        [(1, 5)],
        [(0, 3), (4, 7)],
    ]


def test_edge_cases_match_brute_force(unkind_spark):
    rng = random.Random(1)
    long_text = words(200_000, 0)
    docs = [
        (rng.randrange(-9, 40), words(rng.randrange(30), seed, 4)) for seed in range(60)
    ]
    docs += [
        (50, None),
        (51, ""),
        (52, " \n "),
        (None, None),
        (None, docs[0][1]),
        *docs[:5],
    ]
    docs += [(53, "é\u00a0x ü ß ø"), (54, "é\u00a0x\x0bü\x0cß\rø"), (60, long_text)]
    docs += [(61, f"new {long_text[-3000:]}"), (None, "n o i d"), (62, "n o i d")]
    docs_df = with_clashing_columns(documents(unkind_spark, docs), "N_Words", "kept")
    rows = remove_repeated_windows(docs_df, 4).collect()
    assert to_multiset(rows, *RESULT_COLUMNS) == to_multiset(
        remove_duplicate_windows(docs, 4)
    )
    assert has_clashing_columns(rows) and "N_Words" not in rows[0].asDict()


def test_empty_input_returns_no_rows_and_zero_window_size_raises(spark):
    assert remove_repeated_windows(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        remove_repeated_windows(documents(spark, []), 0)


def test_window_hash_depends_on_words_and_order_but_not_offset():
    hashes = window_hashes(b"a b c x a b c b a".split(), 3)
    assert hashes[0] == hashes[4]
    assert len(set(hashes)) == len(hashes) - 1


@pytest.mark.parametrize("n_tasks", [1, 3])
def test_hash_collisions_are_not_treated_as_duplicates(spark, n_tasks):
    # Synthetic words, found by searching for two windows with the same hash.
    text = "w421 w13545 w73669 w18557"
    colliding_text = "w164339 w144415 w142494 w133268"
    assert window_hashes(text.encode().split(), 4) == window_hashes(
        colliding_text.encode().split(), 4
    )
    docs = spark.range(3, numPartitions=n_tasks).selectExpr(
        "id AS doc_id", f"if(id = 1, '{colliding_text}', '{text}') AS text"
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        rows = remove_repeated_windows(docs, 4).orderBy("doc_id").collect()
    assert [row.kept_text for row in rows] == [text, colliding_text, ""]


def test_window_shared_by_all_documents_does_not_skew_buckets():
    window = np.array([[77], [5]])
    bucket_rows = _bucket_windows(list(range(800)), [window] * 800, 8).to_pylist()
    assert max(len(row["ids"]) for row in bucket_rows) <= 100
    assert [row["ids"] for row in bucket_rows if not row["settled"]] == [[0]]


def test_query_matches_brute_force(spark, sample_dir, sample_documents):
    expected = remove_duplicate_windows(sample_documents, 50)
    digests = [
        (*counts, sha256(kept_text.encode()).hexdigest())
        for *counts, kept_text in expected
    ]
    assert to_multiset(substring_dedup(spark, sample_dir).collect()) == to_multiset(
        digests
    )
