"""Graph algorithms on edge tables with the columns ``src`` and ``dst``.

Each pass is materialized to shared storage. This truncates the lineage, so losing an executor only
recomputes the work since the last pass. Adjacency lists are never collected: neighbours are only
aggregated and joined.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tacticmap.operators.joins import join_to_aggregate
from tacticmap.workspace import discard, materialize

DAMPING = 0.85
RANK_TOLERANCE = 1e-11
RANK_ITERATIONS_PER_PASS = 12


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by its smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which need a logarithmic number of passes even on long chains.
    """
    # Orient each edge from the larger node to the smaller.
    oriented = materialize(
        edges.filter("src != dst")
        .selectExpr("greatest(src, dst) AS src", "least(src, dst) AS dst")
        .distinct()
    )
    while not _is_star_forest(oriented):
        previous = oriented
        oriented = materialize(_small_star(_large_star(oriented)))
        discard(previous)
    members = oriented.selectExpr("src AS node", "dst AS component")
    return members.union(oriented.selectExpr("dst", "dst AS component").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(expr("src AS dst")).agg(expr("min(dst) AS smallest"))
    joined = join_to_aggregate(edges, min_neighbours, ["dst"], "left")
    return joined.selectExpr("src", "coalesce(smallest, dst) AS dst").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("src").agg(expr("min(dst) AS smallest"))
    joined = join_to_aggregate(edges, min_neighbours, ["src"])
    return joined.selectExpr(
        "if(dst = smallest, src, dst) AS src", "smallest AS dst"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every ``src`` node has exactly one outgoing edge and no incoming edges."""
    endpoints = edges.selectExpr("stack(2, src, true, dst, false) AS (node, points)")
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(points) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and the distance in ``hops``.

    Runs a multi-source breadth-first search over undirected edges, breaking ties by the smallest
    source. A neighbour of the frontier can only have been visited in the last two levels, so only
    those are checked.
    """
    undirected_edges = materialize(_symmetrize_edges(edges).distinct())
    levels = [
        materialize(
            sources.selectExpr("node", "0 AS hops", "node AS source").distinct()
        )
    ]
    for hops in count(1):
        reached = (
            levels[-1]
            .join(undirected_edges, expr("node = src"))
            .groupBy(expr("dst AS node"))
            .agg(expr(f"{hops} AS hops"), expr("min(source) AS source"))
        )
        frontier = materialize(
            reached.join(reduce(DataFrame.union, levels[-2:]), "node", "anti")
        )
        if frontier.isEmpty():
            return reduce(DataFrame.union, levels)
        levels.append(frontier)


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = DAMPING
) -> DataFrame:
    """Compute PageRank per ``node`` over directed edges with a ``weight``; ``rank`` sums to 1.

    Teleportation is uniform, including from dangling nodes, so it only scales the ranks. It is
    enough to iterate ``visits = 1 + damped inflow`` and normalize at the end. An iteration then
    needs no global sum, so ``RANK_ITERATIONS_PER_PASS`` of them can run in one query plan.
    """
    out_weights = edges.groupBy("src").agg(expr("sum(weight) AS outgoing"))
    transitions = materialize(
        join_to_aggregate(edges, out_weights, ["src"]).selectExpr(
            "src AS node", "dst", f"{damping}D * weight / outgoing AS share"
        )
    )
    teleport = materialize(nodes.selectExpr("node", "1D AS visits"))

    def run_iteration(current_visits: DataFrame) -> DataFrame:
        inflow = current_visits.join(transitions, "node").selectExpr(
            "dst", "visits * share"
        )
        return teleport.union(inflow).groupBy("node").agg(expr("sum(visits) AS visits"))

    visits = teleport.withColumn("visits", lit(1 / (1 - damping)))
    while True:
        previous = visits
        for _ in range(RANK_ITERATIONS_PER_PASS):
            visits = run_iteration(visits)
        visits = materialize(visits)
        joined = visits.join(previous.withColumnRenamed("visits", "before"), "node")
        delta, total = joined.selectExpr(
            "sum(abs(visits - before))", "sum(visits)"
        ).first()
        discard(previous)
        if not total or delta < RANK_TOLERANCE * total:
            discard(transitions, teleport)
            return visits.select("node", (col("visits") / total).alias("rank"))
