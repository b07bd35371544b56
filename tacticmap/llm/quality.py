"""Weakly supervised quality classifier: a hashed linear model trained on heuristic labels."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, when, xxhash64

from tacticmap.llm.arrays import (
    to_padded_matrix,
    to_list_array,
    iter_numpy_arrays,
    python_values,
)
from tacticmap.llm.cluster import ship_package
from tacticmap.llm.columns import pack_row, unpack_row, utf8_bytes
from tacticmap.llm.text_profile import Signals, TextProfile
from tacticmap.llm.weak_labels import (
    LABELING_FUNCTIONS,
    LabelingFunction,
    LabelModel,
    fit_label_model,
    sigmoid,
    votes_column,
)
from tacticmap.operators.ordering import top_k_rows

MIN_SCORE = 0.5
N_FEATURES = 1 << 18
MAX_TRAINING_DOCS = 10_000
MAX_TRAINING_BYTES = 48 << 20

_TARGET_SGD_UPDATES = 100_000
_MAX_EPOCHS = 100
_LEARNING_RATE = 1.0


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression over hashed features, with the label model used to train it."""

    label_model: LabelModel
    weights: np.ndarray

    def score(self, text: bytes) -> float:
        """Return the probability that a UTF-8 text is high quality, or 0 if it has no words."""
        profile = TextProfile(text)
        indices, values = profile.features(len(self.weights))
        return sigmoid(self.weights[indices] @ values) if profile.n_words else 0.0


def classify_quality(
    docs: DataFrame,
    model: QualityModel | None = None,
    min_score: float = MIN_SCORE,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add ``quality_score`` (probability of good prose) and ``kept`` (score >= ``min_score``).

    If no ``model`` is given, one is fitted on ``docs``. Null, empty or blank text scores 0, and
    long text is never truncated. The score depends only on the text, so identical texts score the
    same regardless of id. Empty input gives empty output. Other columns pass through, unless an
    added column replaces them.
    """
    ship_package(docs.sparkSession)
    scorer = model or fit_quality_model(docs, text_column=text_column)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(map(scorer.score, python_values(texts)), pa.float64())

    # Mark as nondeterministic to prevent filter pushdown from scoring every text twice.
    score_udf = score.asNondeterministic()
    scored_docs = pack_row(docs, quality_score=score_udf(utf8_bytes(text_column)))
    return unpack_row(
        scored_docs, "quality_score", kept=col("quality_score") >= min_score
    )


def fit_quality_model(
    docs: DataFrame,
    labeling_functions: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    *,
    n_features: int = N_FEATURES,
    max_training_docs: int = MAX_TRAINING_DOCS,
    max_training_bytes: int = MAX_TRAINING_BYTES,
    text_column: str = "text",
) -> QualityModel:
    """Estimate labeling function accuracies on all documents, then train a quality classifier.

    The classifier is fitted to the posterior labels of a hash-based sample of distinct, untruncated
    texts. The sample is limited to ``max_training_docs`` texts and ``max_training_bytes``. Each
    text counts for at most ``n_features`` bytes, as it cannot have more features than that. With no
    training text, all weights are zero and the classifier is neutral.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(utf8_bytes(text_column).alias("text"))
    label_model = fit_label_model(
        _apply_labeling_functions(texts, labeling_functions), len(labeling_functions)
    )
    sample = _sample_training_texts(
        texts, max_training_docs, max_training_bytes, n_features
    )
    training_table = _apply_labeling_functions(
        sample, labeling_functions, n_features
    ).toArrow()
    labels = label_model.posterior(
        to_padded_matrix(training_table["votes"], len(labeling_functions))
    )
    features = zip(
        *(
            iter_numpy_arrays(training_table[name].combine_chunks())
            for name in ("indices", "values")
        )
    )
    return QualityModel(label_model, _train(list(zip(features, labels)), n_features))


def _apply_labeling_functions(
    texts: DataFrame,
    labeling_functions: Sequence[LabelingFunction],
    n_features: int = 0,
) -> DataFrame:
    """Return the labeling function ``votes`` for each text that contains words.

    If ``n_features`` is set, also populates the feature ``indices`` and ``values``. One UDF
    computes both signals and features, since separate UDFs would each need a Python worker per core.
    """
    signals_schema = ", ".join(f"{name}: double" for name in Signals._fields)

    @arrow_udf(
        f"signals struct<{signals_schema}>, indices array<int>, values array<float>"
    )
    def profile_texts(texts: pa.Array) -> pa.Array:
        signals, features = [], []
        for profile in map(TextProfile, python_values(texts)):
            signals.append(profile.signals())
            features.append(profile.features(n_features) if n_features else ((), ()))
        columns = [
            pa.array(signals, pa.struct(dict.fromkeys(Signals._fields, pa.float64()))),
            to_list_array((indices for indices, _ in features), np.int32),
            to_list_array((values for _, values in features), np.float32),
        ]
        return pa.StructArray.from_arrays(columns, ["signals", "indices", "values"])

    return (
        texts.select(profile_texts.asNondeterministic()("text").alias("own"))
        .select("own.signals.*", "own.indices", "own.values")
        .filter("n_words > 0")
        .select(votes_column(labeling_functions).alias("votes"), "indices", "values")
    )


def _sample_training_texts(
    texts: DataFrame, max_docs: int, max_bytes: int, max_bytes_per_text: int
) -> DataFrame:
    hashed_texts = texts.withColumn("ticket", xxhash64("text"))
    sizes = hashed_texts.selectExpr(
        "ticket", f"least(length(text), {max_bytes_per_text}) AS size"
    )
    cutoff_hash = (
        top_k_rows(sizes.distinct(), ["ticket"], max_docs)
        .withColumn("total", F.sum("size").over(Window.orderBy("ticket")))
        .agg(F.max(when(col("total") <= max_bytes, col("ticket"))))
        .first()[0]
    )
    return (
        hashed_texts.filter(col("ticket") <= lit(cutoff_hash)).select("text").distinct()
    )


def _train(examples: list, n_features: int) -> np.ndarray:
    """Fit logistic regression on soft labels using SGD in a deterministic order.

    Small samples get more epochs so that the model also learns their few low-quality examples.
    """
    examples.sort(key=lambda example: [array.tobytes() for array in example[0]])
    weights = np.zeros(n_features)
    shuffle = np.random.default_rng(0).permutation
    n_epochs = min(_MAX_EPOCHS, _TARGET_SGD_UPDATES // max(len(examples), 1) + 1)
    for epoch in range(n_epochs):
        learning_rate = _LEARNING_RATE * (1 - epoch / n_epochs)
        for index in shuffle(len(examples)):
            (indices, values), label = examples[index]
            weights[indices] += (
                learning_rate * (label - sigmoid(weights[indices] @ values)) * values
            )
    return weights
