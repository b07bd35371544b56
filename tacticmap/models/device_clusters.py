"""Cluster devices by their tactic distribution."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tacticmap.operators.enrich import alert_tactics
from tacticmap.operators.versions import mark_one_row_per_alert
from tacticmap.workspace import materialize

N_CLUSTERS = 6
MAX_ITERATIONS = 40

# Centroids are proportions; once none moves further than this, few devices change cluster.
_TOLERANCE = 0.002


class ClusteringResult(NamedTuple):
    """Cluster assignments (``devices``) and mean ``share`` by cluster and tactic (``profiles``)."""

    devices: DataFrame
    profiles: DataFrame


def cluster_devices_by_tactic(
    alerts: DataFrame, catalog: DataFrame, k: int = N_CLUSTERS, seed: int = 0
) -> ClusteringResult:
    """Run k-means on each device's share of current alerts per tactic.

    Each device row has ``n_alerts``, its ``cluster`` and the ``distance`` to the cluster centroid.
    """
    counts = materialize(
        alert_tactics(alerts, catalog, "device_id")
        .filter("device_id IS NOT NULL")
        .transform(mark_one_row_per_alert)
        .groupBy("device_id", "tactic")
        .agg(expr("count(*) AS n"), expr("count_if(counted) AS n_alerts"))
    )
    tactics = counts.agg(expr("sort_array(collect_set(tactic))")).scalar()
    devices = materialize(
        counts.groupBy("device_id")
        .agg(
            expr("sum(n_alerts) AS n_alerts"),
            expr("sum(n) AS total"),
            expr("map_from_entries(collect_list(struct(tactic, n))) AS counts"),
        )
        .withColumn("tactics", tactics)
        .selectExpr(
            "device_id",
            "n_alerts",
            "tactics",
            "transform(tactics, tactic -> coalesce(counts[tactic] / total, 0D)) AS mix",
        )
    )
    # MLlib's k-means fails with fewer than two distinct points.
    if not devices.selectExpr("min(mix) != max(mix)").first()[0]:
        assignments = devices.withColumn("cluster", lit(0))
    else:
        features = devices.withColumn("features", array_to_vector("mix"))
        kmeans = KMeans(
            predictionCol="cluster",
            k=k,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            tol=_TOLERANCE,
        )
        assignments = kmeans.fit(features).transform(features)

    profiles = materialize(
        assignments.selectExpr(
            "cluster", "inline(arrays_zip(tactics, mix)) AS (tactic, share)"
        )
        .groupBy("cluster", "tactic")
        .agg(expr("avg(share) AS share"), expr("count(*) AS n_devices"))
    )
    centroids = profiles.groupBy("cluster").agg(
        expr("sort_array(collect_list(struct(tactic, share))).share AS centre")
    )
    squared_diffs = "zip_with(mix, centre, (a, b) -> pow(a - b, 2))"
    clustered_devices = assignments.join(centroids, "cluster").selectExpr(
        "device_id",
        "n_alerts",
        "cluster",
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance",
    )
    return ClusteringResult(clustered_devices, profiles)
