"""Connected components of a graph whose edges only connect nodes within the same ``group``.

Groups and ids are strings. An edge always points from the greater id, ``child``, to the smaller, ``parent``.
The algorithm has converged when every component is a star graph rooted at its smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from wattledger.functions.sql import aggregate_by, union_all
from wattledger.operators.partitioning import salted_join
from wattledger.sources.scratch import ScratchFolder


def connected_components(
    edges: DataFrame, scratch: ScratchFolder, max_nodes_in_memory: int = 500_000
) -> DataFrame:
    """Return every non-root node as ``child``, with the smallest id in its component as ``parent``.

    Components are first merged within each partition, so related ``edges`` should be co-located. A group that
    spans several partitions is then resolved by alternating the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), until convergence.
    """
    edges = scratch.keep(_merge_within_partitions(edges, max_nodes_in_memory))
    converged = []
    while not (non_star_nodes := scratch.keep(_find_non_star_nodes(edges))).isEmpty():
        active_groups = non_star_nodes.selectExpr("group", "true AS is_open").distinct()
        flagged = salted_join(
            edges, active_groups, ["group"], salt_by="child", how="left"
        )
        converged.append(flagged.filter("is_open IS NULL"))
        edges = scratch.keep(
            _small_star(
                scratch.keep(_large_star(flagged.filter("is_open"), non_star_nodes))
            )
        )
    return union_all(
        star_edges.select("child", "parent") for star_edges in [*converged, edges]
    )


def _merge_within_partitions(edges: DataFrame, max_nodes_in_memory: int) -> DataFrame:
    """Replace each partition's edges with stars of the same connectivity, using union-find on a bounded number of nodes."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict[tuple, tuple] = {}

        def find_root(node: tuple) -> tuple:
            while (parent := parents.get(node, node)) != node:
                parents[node] = node = parents.get(parent, parent)
            return node

        def flush() -> pa.RecordBatch:
            star_edges = [(*node, find_root(node)[1]) for node in list(parents)]
            parents.clear()
            return pa.record_batch(
                [pa.array(column) for column in zip(*star_edges)],
                names=["group", "child", "parent"],
            )

        for batch in batches:
            for group, child, parent in zip(*batch.to_pydict().values()):
                min_root, max_root = sorted(
                    (find_root((group, child)), find_root((group, parent)))
                )
                if min_root != max_root:
                    parents[max_root] = min_root
                if len(parents) >= max_nodes_in_memory:
                    yield flush()
        if parents:
            yield flush()

    projected = edges.select("group", "child", "parent")
    return projected.mapInArrow(merge_partition, projected.schema)


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that violate the star structure: those with several parents, or with both a parent and children."""
    endpoints = edges.selectExpr(
        "group", "stack(2, child, parent, parent, NULL) AS (node, above)"
    )
    nodes = aggregate_by(
        endpoints, ["group", "node"], lowest_parent="min(above)", degree="count(*)"
    )
    return nodes.filter("lowest_parent IS NOT NULL AND degree > 1")


def _large_star(edges: DataFrame, non_star_nodes: DataFrame) -> DataFrame:
    """Reattach every node's children to its lowest parent."""
    grandparents = non_star_nodes.selectExpr("node AS parent", "lowest_parent")
    joined = salted_join(edges, grandparents, ["parent"], salt_by="child", how="left")
    return joined.selectExpr(
        "group", "child", "nvl(lowest_parent, parent) AS parent"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach every node and its other parents to its lowest parent."""
    multi_parent_nodes = aggregate_by(
        edges, ["child"], lowest_parent="min(parent)", parents="count(*)"
    ).filter("parents > 1")
    joined = salted_join(
        edges, multi_parent_nodes, ["child"], salt_by="parent", how="left"
    )
    return joined.selectExpr(
        "group",
        "IF(parent > lowest_parent, parent, child) AS child",
        "nvl(lowest_parent, parent) AS parent",
    ).distinct()
