"""Suggest techniques for untagged alerts and reports, using models trained on tagged ones.

Both models use multinomial naive Bayes, which trains in a single aggregation regardless of the
number of techniques. Tagged rows at or after ``cutoff`` are held out as the ``test`` split for
measuring accuracy; the ``untagged`` split contains the suggestions for analysts.
"""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    CountVectorizer,
    IndexToString,
    SQLTransformer,
    StringIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_max,
    col,
    concat_ws,
    expr,
    least,
    lit,
)

from tacticmap.functions.techniques import tag_techniques
from tacticmap.functions.text import alert_terms, words
from tacticmap.functions.times import as_utc
from tacticmap.operators.enrich import alert_technique_sets
from tacticmap.workspace import materialize

SMOOTHING = 0.3

# Terms are hashed, so none is dropped and the model's size does not depend on the vocabulary.
N_FEATURES = 1 << 14


def predict_untagged_techniques(
    alerts: DataFrame, catalog: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on tagged current alerts last updated before ``cutoff`` and predict the rest.

    Technique tokens are excluded from the features. The model is saved to ``model_path``.
    """
    examples = alert_technique_sets(
        alerts,
        catalog,
        alert_terms(with_techniques=False).alias("terms"),
        (col("last_update_time") < as_utc(cutoff)).alias("early"),
    )
    return _train_and_suggest(examples, "id", model_path)


def suggest_report_techniques(
    reports: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on the text of tagged reports fetched before ``cutoff`` and predict the rest."""
    terms = array_append(words(concat_ws(" ", "title", "description")), "<report>")
    examples = reports.select(
        expr("id AS report_id"),
        tag_techniques("tags").alias("technique_ids"),
        terms.alias("terms"),
        (col("fetched_at") < as_utc(cutoff)).alias("early"),
    )
    return _train_and_suggest(examples, "report_id", model_path)


def train_suggester(
    examples: DataFrame, model_path: str, n_features: int = N_FEATURES
) -> None:
    """Fit and save a model on ``terms`` and ``technique_ids``.

    Each example's weight is split evenly across its technique ids.
    """
    weighted_examples = examples.selectExpr(
        "terms",
        "1 / size(technique_ids) AS vote",
        "explode(technique_ids) AS technique_id",
    )
    label_indexer = StringIndexer(inputCol="technique_id", outputCol="label").fit(
        weighted_examples
    )
    techniques = label_indexer.labels
    buckets_sql = (
        f"transform(terms, term -> string(pmod(xxhash64(term), {n_features})))"
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {buckets_sql} AS buckets FROM __THIS__"),
        # The vocabulary can fit every bucket but omits empty ones, which smoothing would count.
        CountVectorizer(inputCol="buckets", outputCol="features", vocabSize=n_features),
        NaiveBayes(smoothing=SMOOTHING, weightCol="vote"),
        IndexToString(
            inputCol="prediction", outputCol="predicted_technique_id", labels=techniques
        ),
    ]
    Pipeline(stages=stages).fit(label_indexer.transform(weighted_examples)).save(
        model_path
    )


def suggest_techniques(df: DataFrame, model_path: str) -> DataFrame:
    """Score ``terms`` with a saved model, adding ``predicted_technique_id`` and ``confidence``."""
    confidence = least(array_max(vector_to_array("probability")), lit(1.0))
    predictions = PipelineModel.load(model_path).transform(df)
    return predictions.select(
        *df.columns, "predicted_technique_id", confidence.alias("confidence")
    )


def _train_and_suggest(examples: DataFrame, key: str, model_path: str) -> DataFrame:
    split_sql = "if(size(technique_ids) = 0, 'untagged', if(early, 'train', 'test'))"
    examples = materialize(examples.withColumn("split", expr(split_sql)))
    train_df = examples.filter("split = 'train'")
    scoring_df = examples.filter("split != 'train'")
    if train_df.isEmpty():
        return scoring_df.selectExpr(
            key,
            "split",
            "string(NULL) AS predicted_technique_id",
            "double(NULL) AS confidence",
        )
    train_suggester(train_df, model_path)
    return suggest_techniques(
        scoring_df.select(key, "split", "terms"), model_path
    ).drop("terms")
