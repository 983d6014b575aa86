"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the node with the smallest hash among itself and its neighbours. This
shrinks any graph, including long chains, by a constant factor. It needs only aggregations and lookup joins,
so the edges of a high-degree node are never collected in a single task.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from lakelens.operators.joins import lookup
from lakelens.sources.storage import materialize, materialize_with_count

MAX_EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, scope_col: str, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return `(scope_col, node, component)` labels for the nodes of the undirected edges `(scope_col, a, b)`.

    Node IDs are longs, unique within a scope. A component is identified by one of its nodes. The graph is
    contracted until at most `max_edges_per_task` edges remain, which are then resolved locally per scope.
    """
    edges = materialize(_normalize_edges(edges, scope_col))
    merge_mappings = []
    for seed in count():
        merge_mappings.append(
            materialize(_choose_merge_targets(edges, scope_col, seed))
        )
        edges, n_edges = materialize_with_count(
            _contract_edges(edges, merge_mappings[-1], scope_col)
        )
        if n_edges <= max_edges_per_task:
            break
    labels = edges.groupBy(scope_col).applyInArrow(
        _compute_local_components, merge_mappings[-1].schema
    )
    for merge_mapping in reversed(merge_mappings):
        final_labels = labels.toDF(scope_col, "component", "final")
        labels = lookup(
            merge_mapping, final_labels, [scope_col, "component"], "left"
        ).select(scope_col, "node", coalesce("final", "component").alias("component"))
    return labels


def find_component_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the smallest node in each one's connected component."""
    nodes, endpoints = np.unique([a, b], return_inverse=True)
    a, b = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return nodes, nodes[root]


def _normalize_edges(edges: DataFrame, scope_col: str) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(scope_col, *endpoints).distinct()


def _choose_merge_targets(edges: DataFrame, scope_col: str, seed: int) -> DataFrame:
    candidates = array(
        *(
            struct(col(x).alias("node"), col(y).alias("target"))
            for x in "ab"
            for y in "ab"
        )
    )
    merge_target = min_by("target", xxhash64(lit(seed), "target"))
    return (
        edges.select(scope_col, inline(candidates))
        .groupBy(scope_col, "node")
        .agg(merge_target.alias("component"))
    )


def _contract_edges(
    edges: DataFrame, merge_mapping: DataFrame, scope_col: str
) -> DataFrame:
    for endpoint in "ab":
        joined = lookup(
            edges,
            merge_mapping.withColumnRenamed("node", endpoint),
            [scope_col, endpoint],
        )
        edges = joined.drop(endpoint).withColumnRenamed("component", endpoint)
    return _normalize_edges(edges, scope_col)


def _compute_local_components(edges: pa.Table) -> pa.Table:
    nodes, roots = find_component_roots(edges["a"].to_numpy(), edges["b"].to_numpy())
    scope = pa.repeat(edges.column(0)[0], len(nodes))
    return pa.table(
        [scope, nodes, roots], names=[edges.column_names[0], "node", "component"]
    )
