import numpy as np
import pytest

from tacticmap.llm.quality import (
    _sample_training_texts,
    classify_quality,
    fit_quality_model,
)
from tacticmap.llm.queries import corpus_table, quality_classifier
from tacticmap.llm.text_profile import TextProfile
from tacticmap.llm.weak_labels import fit_label_model
from tests.llm.corpus import documents, has_clashing_columns, with_clashing_columns


def accuracy_by_label(spark, sample_dir, predictions_df):
    labelled_df = predictions_df.join(
        corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    correctness_df = labelled_df.selectExpr(
        "quality", "int(kept = (quality = 1)) AS right"
    )
    return dict(correctness_df.groupBy("quality").avg("right").collect())


def test_signals_are_normalized_by_word_count():
    signals = TextProfile(b"The cat sat sat. BUY!! | the end").signals()
    scaled = {
        name: value * 8
        for name, value in signals._asdict().items()
        if name != "variety"
    }
    assert scaled == {
        **{"n_words": 64, "plain": 6, "capitals": 1, "symbolic": 1, "punctuated": 3},
        **{
            "sentence_ends": 1,
            "stop_words": 2,
            "top_word": 2,
            "stutter": 0,
            "repeated_pairs": 0,
        },
    }


def test_expectation_maximisation_recovers_accuracies_and_outperforms_majority_vote(
    spark,
):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.6, 0.6, 0.55])
    labels = np.where(rng.random(20_000) < 0.7, 1, -1)
    agreement = np.where(rng.random((20_000, 5)) < accuracies, 1, -1)
    votes = labels[:, None] * agreement * (rng.random((20_000, 5)) < 0.8)
    votes_df = spark.createDataFrame(
        [(row,) for row in votes.tolist()], "votes array<int>"
    )
    model = fit_label_model(votes_df, 5)
    assert model.accuracies == pytest.approx(accuracies, abs=0.03)
    assert model.good_fraction == pytest.approx(0.7, abs=0.03)
    model_preds = model.posterior(votes) > 0.5
    majority_preds = votes.sum(axis=1) >= 0
    assert (model_preds == (labels > 0)).mean() > (
        majority_preds == (labels > 0)
    ).mean() + 0.05


def test_classifier_is_accurate_on_held_out_documents(spark, sample_dir):
    df = corpus_table(spark, sample_dir)
    model = fit_quality_model(df.filter("doc_id % 2 = 0"), max_training_docs=300)
    predictions_df = classify_quality(df.filter("doc_id % 2 = 1"), model)
    assert min(accuracy_by_label(spark, sample_dir, predictions_df).values()) >= 0.95


def test_edge_case_scores_depend_only_on_text(
    spark, unkind_spark, sample_dir, sample_documents
):
    positive_labels = (
        corpus_table(spark, sample_dir, "labels").filter("quality = 1").collect()
    )
    prose = "\n".join(dict(sample_documents)[row.doc_id] for row in positive_labels)
    # The synthetic spam follows a clean prefix, so detecting it requires scanning the full text.
    spam = prose[:20_000] + " BUY!! NOW!! |" * 100_000
    edge_cases = [
        (-1, None),
        (-2, ""),
        (-3, " \n"),
        (-4, spam),
        (-5, prose),
        (-5, prose),
        (None, prose),
    ]

    def classify_edge_cases(session, n_partitions):
        df = documents(session, sample_documents[:300] + edge_cases, n_partitions)
        predictions_df = classify_quality(with_clashing_columns(df, "kept", "votes"))
        return (
            predictions_df.filter("(doc_id >= 0) IS NOT TRUE")
            .orderBy("doc_id")
            .collect()
        )

    rows = classify_edge_cases(unkind_spark, 5)
    assert [row.kept for row in rows] == [True] * 3 + [
        False
    ] * 4 and has_clashing_columns(rows)
    scores = [row.quality_score for row in rows]
    assert len(set(scores[:3])) == 1 and scores[4:] == [0, 0, 0]
    assert scores == [row.quality_score for row in classify_edge_cases(spark, 1)]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_keeps_no_rows_when_input_has_no_text(spark, rows):
    predictions = classify_quality(documents(spark, rows)).collect()
    assert [row.kept for row in predictions] == [False] * len(rows)


def test_training_sample_respects_row_and_byte_limits(spark):
    texts_df = spark.range(900).selectExpr(
        "binary(lpad(string(id % 300), 10, '0')) AS text"
    )
    assert _sample_training_texts(texts_df, 50, 10**6, 100).count() == 50
    assert _sample_training_texts(texts_df, 50, 205, 100).count() == 20
    assert _sample_training_texts(texts_df, 1000, 10**6, 100).count() == 300


def test_query_agrees_with_held_out_labels(spark, sample_dir):
    predictions_df = quality_classifier(spark, sample_dir)
    assert min(accuracy_by_label(spark, sample_dir, predictions_df).values()) >= 0.98
