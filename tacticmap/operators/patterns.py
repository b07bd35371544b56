"""Co-occurrence analysis of techniques within current alerts."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tacticmap.operators.enrich import alert_technique_sets
from tacticmap.operators.graphs import page_rank
from tacticmap.workspace import checkpoint

# A frequent itemset must meet both support thresholds: an alert count and a ratio (1 in N alerts).
FREQUENT_MIN_ALERTS = 3
FREQUENT_ONE_IN = 500


def _technique_sets(alerts: DataFrame, catalog: DataFrame) -> DataFrame:
    technique_sets = alert_technique_sets(alerts, catalog)
    return technique_sets.filter("size(technique_ids) > 0").select("technique_ids")


def _pair_counts(alerts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the alerts per technique pair ``a <= b`` as ``n``, in a single pass.

    Every alert also gets an empty-string sentinel id, which sorts first, so ``('', '')`` counts all
    alerts just as ``(a, a)`` counts those with technique ``a``. Identical sets are pre-aggregated
    before pairs are generated. The catalog size bounds both the set size and the result.
    """
    counts = (
        _technique_sets(alerts, catalog)
        .groupBy(expr("concat(array(''), technique_ids) AS ids"))
        .count()
        .selectExpr("count", "ids", "posexplode(ids) AS (index, a)")
        .selectExpr("count", "a", "explode(slice(ids, index + 1, size(ids))) AS b")
        .groupBy("a", "b")
        .agg(expr("sum(count) AS n"))
    )
    return checkpoint(counts)


def technique_cooccurrence(alerts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return co-occurring technique pairs with alert counts and ``lift`` (observed / expected)."""
    counts = _pair_counts(alerts, catalog)
    marginals = counts.filter("a = b")
    return (
        counts.filter("a != '' AND a < b")
        .join(marginals.selectExpr("a", "n AS n_a"), "a")
        .join(marginals.selectExpr("b", "n AS n_b"), "b")
        .withColumn("n_all", marginals.filter("a = ''").select("n").scalar())
        .selectExpr(
            "a AS technique_a",
            "b AS technique_b",
            "n AS n_both",
            "n_a",
            "n_b",
            "double(n) * n_all / (double(n_a) * n_b) AS lift",
        )
    )


def technique_centrality(alerts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each observed technique's PageRank, with edges weighted by co-occurrence count."""
    counts = _pair_counts(alerts, catalog).filter("a != ''")
    nodes = counts.filter("a = b").selectExpr("a AS node")
    edges = counts.filter("a < b").selectExpr(
        "stack(2, a, b, b, a) AS (src, dst)", "n AS weight"
    )
    degrees = edges.groupBy(expr("src AS node")).count()
    return (
        page_rank(nodes, edges)
        .join(degrees, "node", "left")
        .selectExpr(
            "node AS technique_id",
            "coalesce(count, 0) AS n_neighbours",
            "rank AS centrality",
        )
    )


def frequent_technique_sets(
    alerts: DataFrame,
    catalog: DataFrame,
    min_alerts: int = FREQUENT_MIN_ALERTS,
    support_denominator: int = FREQUENT_ONE_IN,
) -> DataFrame:
    """Mine frequent itemsets of two or more techniques with FP-growth."""
    technique_sets = checkpoint(_technique_sets(alerts, catalog))
    total = max(technique_sets.count(), 1)
    min_count = max(min_alerts, -(-total // support_denominator))
    # Subtract 0.5 so that floating-point error cannot push the threshold above min_count.
    fp_growth = FPGrowth(
        itemsCol="technique_ids", minSupport=min((min_count - 0.5) / total, 1.0)
    )
    return (
        fp_growth.fit(technique_sets)
        .freqItemsets.filter(f"size(items) >= 2 AND freq >= {min_count}")
        .selectExpr(
            "sort_array(items) AS technique_ids",
            "size(items) AS set_size",
            "freq AS n_alerts",
            f"freq / {total} AS support",
        )
    )
