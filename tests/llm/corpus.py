"""Helpers for building small synthetic corpora and comparing results."""

import random
from collections import Counter

# Column names the operators use internally, plus some that need quoting or escaping.
CLASHING_NAMES = (
    *(
        "row",
        "id",
        "key",
        "content",
        "hash",
        "hashes",
        "node",
        "component",
        "queue",
        "ticket",
    ),
    *(
        "size",
        "share",
        "turn",
        "cell",
        "dropped",
        "lines",
        "cut",
        "doc",
        "unique",
        "fit",
        "stack",
    ),
    *("_slice", "_run", "norm", "vector", "a.b", "odd `name`"),
)


def words(n, seed, vocab_size=5000):
    """Generate a string of ``n`` random synthetic words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n))


def documents(spark, rows, n_partitions=3):
    """Create a DataFrame from (id, text) or (id, text, source) tuples."""
    schema = "doc_id bigint, text string, source string"
    padded_rows = [(*row, "web")[:3] for row in rows]
    return spark.createDataFrame(padded_rows, schema).repartition(n_partitions)


def embeddings(spark, rows, dtype="float"):
    """Create a DataFrame from (id, vector) tuples."""
    return spark.createDataFrame(
        rows, f"vec_id bigint, embedding array<{dtype}>"
    ).repartition(3)


def with_clashing_columns(df, *names):
    """Add a column for each of ``CLASHING_NAMES`` and ``names``, with its name as its value."""
    exprs = [
        f"'{name}' AS `{name.replace('`', '``')}`" for name in (*CLASHING_NAMES, *names)
    ]
    return df.selectExpr("*", *exprs)


def has_clashing_columns(rows):
    """Return whether every ``CLASHING_NAMES`` column is unchanged in the collected ``rows``."""
    return all(row[name] == name for row in rows for name in CLASHING_NAMES)


def to_multiset(rows, *columns):
    """Count ``rows`` by ``columns`` (all by default) for order-insensitive comparison."""
    return Counter(
        tuple(row[name] for name in columns) if columns else tuple(row) for row in rows
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
