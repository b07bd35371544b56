import random
from hashlib import sha256

import pytest

from tacticmap.llm.line_dedup import drop_common_lines
from tacticmap.llm.queries import line_dedup
from tacticmap.llm.sorted_runs import SortedRuns
from tests.llm.brute_force import remove_common_lines
from tests.llm.corpus import (
    to_multiset,
    documents,
    has_clashing_columns,
    get_executed_plan,
    with_clashing_columns,
)

RESULT_COLUMNS = ("doc_id", "n_lines", "n_dropped", "kept_text")


def test_common_line_is_kept_only_in_document_with_highest_id(spark):
    docs = [
        (1, "Footer\nfirst\ntwice\nab\nfooter"),
        (2, " \tFOOTER\r\ntwice\nab\nÉtude"),
        (3, "footer\nab\nfooter\nétude\n"),
        (0, "footer"),
        (4, "étude"),
    ]
    rows = (
        drop_common_lines(documents(spark, docs), min_chars=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.n_lines, row.n_dropped, row.kept_text) for row in rows] == [
        (1, 1, ""),
        (5, 2, "first\ntwice\nab"),
        (4, 1, "twice\nab\nÉtude"),
        (5, 0, docs[2][1]),
        (1, 0, "étude"),
    ]


@pytest.mark.parametrize(("n_batches", "min_documents"), [(1, 3), (6, 3), (3, 2)])
def test_edge_case_rows_match_brute_force(unkind_spark, n_batches, min_documents):
    rng = random.Random(n_batches)

    def make_line():
        return rng.choice(
            ["{} line", " {} LINE\x0b", "{}\u00a0line", "{}𝄞𝄞", ""]
        ).format(rng.randrange(60))

    docs = [
        (rng.randrange(-5, 50), "\n".join(make_line() for _ in range(6)))
        for _ in range(60)
    ]
    docs += [
        (None, docs[0][1]),
        (None, None),
        (70, None),
        (71, ""),
        (72, "\n\n"),
        *docs[:4],
    ]
    docs += [
        (-(2**63), "\n".join(make_line() for _ in range(60_000))),
        (2**63 - 1, docs[1][1]),
    ]
    df = with_clashing_columns(documents(unkind_spark, docs), "n_lines")
    rows = drop_common_lines(df, 4, min_documents, n_batches=n_batches).collect()
    assert to_multiset(rows, *RESULT_COLUMNS) == to_multiset(
        remove_common_lines(docs, 4, min_documents)
    )
    assert has_clashing_columns(rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(documents(spark, [])).collect() == []


def test_sorted_runs_deduplicate_hashes_compact_by_level_and_can_be_reopened(
    spark, tmp_path
):
    def make_batch(start):
        return spark.range(start, start + 15).selectExpr(
            "id AS hash", f"{start} AS added_by"
        )

    for starts in ((0, 10, 20), (30, 40, 50)):
        with SortedRuns(spark, f"{tmp_path}/it's") as index:
            for start in starts:
                index.admit(make_batch(start))
    with SortedRuns(spark, f"{tmp_path}/it's") as index:
        assert sorted(run[1:4] for run in index.runs) == [
            (0, 4, 4),
            (0, 5, 5),
            (2, 0, 3),
        ]
        assert dict(index.entries().collect()) == {
            n: max(n - 5, 0) // 10 * 10 for n in range(65)
        }
        assert index.unseen(make_batch(60)).count() == 10
        plan = get_executed_plan(index.unseen(make_batch(0)))
        assert (plan.count("SortMergeJoin"), plan.count("Exchange")) == (3, 1)
    assert not [table for table in spark.catalog.listTables() if "_run_" in table.name]


def test_incremental_load_drops_lines_seen_in_earlier_load(
    spark, unkind_spark, tmp_path
):
    def run_load(session, *docs):
        df = documents(session, docs)
        options = {"n_batches": 1, "index_folder": str(tmp_path)}
        rows = drop_common_lines(df, 1, 2, **options).orderBy("doc_id").collect()
        return [row.kept_text for row in rows]

    assert run_load(spark, (1, "old\nshared")) == ["old\nshared"]
    new_docs = [(2, "shared\nnew"), (3, "new\nown")]
    assert (
        run_load(unkind_spark, *new_docs)
        == run_load(spark, *new_docs)
        == ["", "new\nown"]
    )


def test_query_matches_brute_force_without_python_operators(
    spark, sample_dir, sample_documents, python_steps
):
    expected = remove_common_lines(sample_documents, 20, 3)
    digests = [
        (*fields, sha256(kept_text.encode()).hexdigest())
        for *fields, kept_text in expected
    ]
    assert to_multiset(line_dedup(spark, sample_dir).collect()) == to_multiset(digests)
    assert not python_steps()
