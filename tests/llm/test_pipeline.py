from collections import Counter

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES
from tacticmap.llm.cluster import stage
from tacticmap.llm.queries import corpus_table
from tests.llm.brute_force import remove_common_lines
from tests.llm.corpus import (
    to_multiset,
    documents,
    has_clashing_columns,
    with_clashing_columns,
    words,
)

FOOTER = "a footer that many pages share"


def test_each_stage_transforms_previous_stage_output(spark, sample_dir):
    docs_df = corpus_table(spark, sample_dir)
    dfs = [
        docs_df.selectExpr(
            "* EXCEPT (source)", "if(doc_id % 3 = 0, 'hot', source) AS source"
        )
    ]
    for _, transform in STAGES:
        dfs.append(stage(transform(spark, dfs[-1], sample_dir)))
    assert all(df.dtypes == dfs[0].dtypes for df in dfs[:-1])
    raw, filtered, trimmed, deduped, mixed, pieces = (df.collect() for df in dfs)

    assert to_multiset(filtered) < to_multiset(raw) and len(filtered) > 0.8 * len(raw)
    expected = remove_common_lines([(row.doc_id, row.text) for row in filtered], 20, 3)
    assert to_multiset(trimmed, "doc_id", "text") == to_multiset(
        (i, text) for i, _, _, text in expected
    )
    assert to_multiset(trimmed) != to_multiset(filtered) and all(
        row.n_chars == len(row.text) for row in trimmed
    )
    assert (
        to_multiset(deduped) < to_multiset(trimmed)
        and max(to_multiset(deduped, "text").values()) == 1
    )
    counts_before, counts_after = (
        Counter(row.source for row in rows) for rows in (deduped, mixed)
    )
    assert to_multiset(mixed) < to_multiset(deduped) and counts_after[
        "hot"
    ] < 0.16 * len(mixed)
    assert len(mixed) - counts_after["hot"] == len(deduped) - counts_before["hot"]
    assert {row.doc_id for row in pieces} == {row.doc_id for row in mixed}


@pytest.mark.parametrize("dominant", ["hot", None])
def test_mixing_downsamples_only_dominant_source(spark, dominant):
    sizes = {f"s{n}": 1000 // n for n in range(1, 301)}
    sources = list(Counter(sizes | {dominant: 6000}).elements())
    df = documents(
        spark, [(n, f"text {n}", source) for n, source in enumerate(sources)]
    )
    mixed_df = corpus_pipeline.mix_to_target_weights(spark, df, "")
    mix_counts = Counter(row.source for row in mixed_df.collect())
    n_dominant = mix_counts.pop(dominant)
    assert mix_counts.total() == sum(sizes.values()) and mix_counts == sizes
    assert n_dominant == pytest.approx(len(sources) / 10, rel=0.01)


@pytest.mark.parametrize("name", [name for name, _ in STAGES])
def test_each_stage_handles_edge_case_rows_and_clashing_columns(unkind_spark, name):
    docs = [(n, f"{words(30, n)}\n{FOOTER}", "ab"[n % 2]) for n in range(6)]
    docs += [docs[0], (None, "no id", None), (7, None, None), (8, "", "")]
    docs += [(9, words(100_000, 9), "a")]
    output_columns = (
        "kept",
        "kept_text",
        "n_dropped",
        "fingerprint",
        "position",
        "in_mix",
    )
    input_df = with_clashing_columns(documents(unkind_spark, docs), *output_columns)
    result_df = dict(STAGES)[name](unkind_spark, input_df, "")
    rows = result_df.collect()
    id_counts = Counter(row.doc_id for row in rows)
    if name == "mixture_packing":
        assert set(id_counts) == {doc_id for doc_id, _, _ in docs}
        return
    assert result_df.dtypes == input_df.dtypes and has_clashing_columns(rows)
    assert all(row[column] == column for row in rows for column in output_columns)
    if name == "line_dedup":
        assert len(rows) == len(docs) and (7, None) in to_multiset(
            rows, "doc_id", "text"
        )
        assert [row.doc_id for row in rows if FOOTER in (row.text or "")] == [5]
    else:
        assert to_multiset(rows, "doc_id", "text", "source") <= to_multiset(docs)
    if name == "simhash_near_dedup":
        assert id_counts == dict.fromkeys([0, 1, 2, 3, 4, 5, None, 7, 9], 1)
    if name == "quality_classifier":
        assert not {7, 8} & set(id_counts)


def test_empty_corpus_returns_no_rows(spark, sample_dir, tmp_path):
    corpus_table(spark, sample_dir).limit(0).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
