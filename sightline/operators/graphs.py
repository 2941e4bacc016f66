"""Connected components and shortest paths in undirected graphs, given as edge lists with columns ``a``, ``b``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sightline.operators.frames import aggregate, union
from sightline.operators.skew import LookupTable
from sightline.scratch import (
    checkpoint,
    checkpoint_with_aggregates,
    materialize_to_table,
)
from sightline.settings import HOT_GROUP_ROWS

_BIDIRECTIONAL_EDGES = (
    "inline(array(named_struct('a', a, 'b', b), named_struct('a', b, 'b', a)))"
)


def _label_chunk(edges: pa.Table) -> pa.RecordBatch:
    """Label each node with the smallest node in its connected component within this chunk, using union-find."""
    nodes, node_indices = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    a, b = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return pa.record_batch({"node": nodes, "label": nodes[root]})


def _label_in_chunks(edges: DataFrame, chunk_size: int) -> DataFrame:
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield _label_chunk(pa.Table.from_batches(chunk))
                chunk = []
        if chunk:
            yield _label_chunk(pa.Table.from_batches(chunk))

    return edges.selectExpr("a", "b").mapInArrow(
        label_partition, "node BIGINT, label BIGINT"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has an edge, with the smallest node in its component as ``component``.

    Each task contracts bounded chunks of edges locally. A node that receives several labels links
    those labels, and the much smaller label graph is contracted in the next iteration. The first
    iteration does most of the work if adjacent edges are in the same partition.
    """
    chunk_size = 10 * HOT_GROUP_ROWS.of(edges)
    levels = []
    while True:
        labels = materialize_to_table(_label_in_chunks(edges, chunk_size))
        parents, node_count = checkpoint_with_aggregates(
            aggregate(labels, ["node"], "min(label) AS component"), "count(*)"
        )
        levels.append((parents, node_count))
        label_edges = (
            labels.join(parents, "node")
            .filter("label <> component")
            .selectExpr("label AS a", "component AS b")
        )
        label_edges, edge_count = checkpoint_with_aggregates(
            label_edges.distinct().selectExpr(_BIDIRECTIONAL_EDGES), "count(*)"
        )
        if not edge_count:
            break
        if edge_count < chunk_size:
            edges = label_edges.coalesce(1)
        else:
            edges = label_edges.repartitionByRange(
                edge_count // chunk_size + 1, "a", "b"
            ).sortWithinPartitions("a")
    components, row_count = levels.pop()
    for parents, node_count in reversed(levels):
        roots = LookupTable(components.toDF("component", "root"), row_count)
        resolved = roots.onto(parents, ["component"], "left")
        components = checkpoint(
            resolved.selectExpr("node", "coalesce(root, component) AS component")
        )
        row_count = node_count
    return components


def shortest_paths_to_root(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its smallest reachable node (``root``), distance (``hops``) and next hop (``via``).

    In each iteration, only the nodes whose route just improved propagate it to their neighbours.
    """
    adjacency = checkpoint(edges.selectExpr(_BIDIRECTIONAL_EDGES))
    initial_route = (
        "named_struct('root', node, 'hops', 0, 'via', bigint(NULL)) AS route"
    )
    routes, improved_count = checkpoint_with_aggregates(
        nodes.selectExpr("node AS a", initial_route, "true AS is_new"), "count(*)"
    )
    while improved_count:
        frontier = routes.filter("is_new").selectExpr(
            "a AS b",
            "named_struct('root', route.root, 'hops', route.hops + 1, 'via', a) AS offer",
        )
        candidate_routes = LookupTable(frontier, improved_count).onto(adjacency, ["b"])
        best_routes = aggregate(
            union([routes, candidate_routes]),
            ["a"],
            "min(route) AS known",
            "min(offer) AS offer",
        )
        is_new = "offer IS NOT NULL AND (offer.root, offer.hops) < (known.root, known.hops) AS is_new"
        updated_routes = best_routes.selectExpr(
            "a", "least(known, offer) AS route", is_new
        )
        routes, improved_count = checkpoint_with_aggregates(
            updated_routes, "count_if(is_new)"
        )
    return routes.selectExpr("a AS node", "route.*")
