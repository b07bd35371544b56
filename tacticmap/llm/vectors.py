"""Column helpers for embeddings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tacticmap.llm.columns import as_long


def norm(vector_column: str) -> Column:
    """Return the Euclidean norm as a double, or null if any component is null."""
    return expr(
        f"sqrt(aggregate({vector_column}, 0D, (total, x) -> total + double(x) * double(x)))"
    )


def filter_finite_vectors(df: DataFrame, id_column: str, vector: Column) -> DataFrame:
    """Return ``id``, ``vector`` and ``norm`` for rows with a non-null id and a finite norm.

    Valid rows are deduplicated by id, keeping the vector that sorts first.
    """
    return (
        df.select(as_long(id_column).alias("id"), vector.alias("vector"))
        .filter(col("id").isNotNull() & (norm("vector") < float("inf")))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("norm", norm("vector"))
    )
