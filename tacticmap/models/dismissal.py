"""Predict the probability that an alert is dismissed, based on past analyst verdicts."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tacticmap.functions.text import alert_terms
from tacticmap.functions.times import as_utc
from tacticmap.operators.versions import current_alerts
from tacticmap.schemas import ANALYTICS, CONFIRMED, DISMISSED
from tacticmap.workspace import materialize

N_FEATURES = 1 << 16
REGULARIZATION = 0.01
MAX_ITERATIONS = 20


def predict_alert_dismissal(
    alerts: DataFrame, cutoff: datetime, model_path: str, n_features: int = N_FEATURES
) -> DataFrame:
    """Train on verdicts given before ``cutoff`` and score all other current analytics alerts.

    Returns each alert's ``label`` (1 dismissed, 0 confirmed), its ``split`` (test if it has a
    label, else undecided) and ``dismiss_probability``. The model is saved to ``model_path``.
    If the training set lacks either class, no model is fitted and every alert gets the smoothed
    dismissal rate. Terms are hashed into ``n_features`` features, so none is dropped regardless of
    vocabulary size.
    """
    state = col("workflow.state")
    current = current_alerts(
        alerts,
        when(state == DISMISSED, 1).when(state == CONFIRMED, 0).alias("label"),
        alert_terms(with_techniques=True).alias("terms"),
        (col("last_update_time") < as_utc(cutoff)).alias("early"),
        alert_type=ANALYTICS,
    )
    split_sql = "CASE WHEN label IS NULL THEN 'undecided' WHEN early THEN 'train' ELSE 'test' END"
    examples = materialize(
        current.selectExpr("id", f"{split_sql} AS split", "label", "terms")
    )
    train_df = examples.filter("split = 'train'")
    scoring_df = examples.filter("split != 'train'")
    n_train, n_dismissed = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if n_dismissed in (0, n_train):
        smoothed_rate = lit((n_dismissed + 1) / (n_train + 2))
        return scoring_df.withColumn("dismiss_probability", smoothed_rate).drop("terms")

    hasher = HashingTF(
        inputCol="terms", outputCol="features", binary=True, numFeatures=n_features
    )
    # Without standardization all features are penalized equally, keeping rare-term weights near 0.
    classifier = LogisticRegression(
        regParam=REGULARIZATION, maxIter=MAX_ITERATIONS, standardization=False
    )
    Pipeline(stages=[hasher, classifier]).fit(train_df).save(model_path)
    return score_dismissal(scoring_df, model_path).drop("terms")


def score_dismissal(df: DataFrame, model_path: str) -> DataFrame:
    """Score the ``terms`` column with a saved model, adding ``dismiss_probability``."""
    predictions = PipelineModel.load(model_path).transform(df)
    probability = vector_to_array("probability")[1]
    return predictions.select(*df.columns, probability.alias("dismiss_probability"))
