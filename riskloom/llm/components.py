"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.groups import with_group_aggregates
from riskloom.llm.tasks import prepare_workers
from riskloom.operators.frames import aggregate, project
from riskloom.session import stage

# Target edges per task (enough to make local contraction worthwhile) and the limit on edges contracted at once.
LINKS_PER_TASK = 100_000
LINKS_IN_MEMORY = 1_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected edge list with ``root``, the smallest node in its component.

    The edge count never grows, a node's neighbours never have to fit in a single task, and each iteration
    is staged to shared storage. ``edges_df`` has integer columns ``a`` and ``b``. It is read twice, so pass
    a scan or a staged table.
    """
    prepare_workers(edges_df.sparkSession)
    num_tasks = 1 + edges_df.count() // LINKS_PER_TASK
    edges = _contract_within_partitions(
        project(
            edges_df.where("a != b"), [], child="greatest(a, b)", parent="least(a, b)"
        ),
        num_tasks,
    )
    while not _is_forest_of_stars(edges):
        edges = _contract_within_partitions(
            _small_star(_contract_within_partitions(_large_star(edges), num_tasks)),
            num_tasks,
        )
    return project(
        edges, [], node="explode(array(child, parent))", root="parent"
    ).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = "array(struct(child AS node, parent AS other), struct(parent AS node, child AS other))"
    return edges.selectExpr(f"inline({both_directions})")


def _is_forest_of_stars(edges: DataFrame) -> bool:
    neighbour_range_df = aggregate(
        _symmetrize_edges(edges), ["node"], lowest="min(other)", highest="max(other)"
    )
    return neighbour_range_df.where("lowest < node AND highest > lowest").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    neighbours_df = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], ["other"], lowest="min(other)"
    )
    return project(
        neighbours_df.where("other > node"),
        [],
        child="other",
        parent="least(lowest, node)",
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    neighbours_df = with_group_aggregates(
        edges, ["child"], ["parent"], lowest="min(parent)"
    )
    return project(
        neighbours_df, [], child="if(parent = lowest, child, parent)", parent="lowest"
    )


def _contract_within_partitions(edges: DataFrame, num_tasks: int) -> DataFrame:
    """Contract the edges within each partition into stars to reduce the number of iterations."""
    return stage(
        edges.distinct()
        .coalesce(num_tasks)
        .mapInArrow(_contract_batches, "child long, parent long")
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(
            np.stack(
                [batch["child"].to_numpy(), batch["parent"].to_numpy()], dtype=np.int64
            )
        )
        num_edges += len(batch)
        if num_edges >= LINKS_IN_MEMORY:
            yield _contract_to_stars(np.hstack(buffer))
            buffer, num_edges = [], 0
    if buffer:
        yield _contract_to_stars(np.hstack(buffer))


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = nodes != nodes[parents]
    return pa.record_batch(
        {"child": nodes[is_child], "parent": nodes[parents[is_child]]}
    )
