"""Cluster near duplicates by finding the connected components of verified pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tacticmap.llm.cluster import STEP_SETTINGS, ship_package
from tacticmap.operators.graphs import connected_components
from tacticmap.session import temporary_settings

_EDGES_PER_FOREST = 1 << 21


def find_connected_components(adjacency: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by the smallest node id in it.

    The input has ``node`` and ``neighbours`` columns. Near-duplicate clusters are dense, so each
    task first reduces its edges to a star forest with the same components. Isolated nodes are
    omitted.
    """
    ship_package(adjacency.sparkSession)
    edges = adjacency.select("node", "neighbours").mapInArrow(
        _build_spanning_forests, "src bigint, dst bigint"
    )
    with temporary_settings(adjacency.sparkSession, STEP_SETTINGS):
        return connected_components(edges)


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges, n_edges = [], 0
    for batch in batches:
        neighbours = batch["neighbours"]
        nodes = np.repeat(
            batch["node"].to_numpy(), neighbours.value_lengths().to_numpy()
        )
        edges.append(np.stack([nodes, neighbours.flatten().to_numpy()]))
        n_edges += len(nodes)
        if n_edges >= _EDGES_PER_FOREST:
            yield pa.record_batch(
                list(contract_to_stars(np.hstack(edges))), ["src", "dst"]
            )
            edges, n_edges = [], 0
    if n_edges:
        yield pa.record_batch(list(contract_to_stars(np.hstack(edges))), ["src", "dst"])


def contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Pair each node in ``edges`` with the smallest node in its component.

    Both input and output have two rows and one column per edge. Hooks roots onto smaller roots
    and applies path compression until no edge connects two trees.
    """
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[parent]])
