"""Connected components and longest paths for graphs with integer node ids.

Both algorithms materialize every iteration, so losing an executor recomputes at most one iteration.
Each task processes at most about ``edges_per_task`` edges.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from itertools import count
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from feedweir.distributed.joins import join_lookup
from feedweir.distributed.scratch import materialize, new_scratch_path, scratch_scope
from feedweir.distributed.sequences import add_running_total
from feedweir.frames import with_columns, alias_aggregates, project, union_by_name

logger = logging.getLogger(__name__)

EDGES_PER_TASK = 500_000

_ROUTE_DDL = "block BIGINT, node BIGINT, via BIGINT, steps BIGINT"


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return a ``component`` label for each ``node`` in the undirected edges (``a``, ``b``).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration merges every node
    into its first neighbour in a new random order, removing a constant fraction of the nodes
    regardless of graph diameter. Once the remaining edges fit in one task, they are solved there.
    The label is one of the component's node ids. Self-loops are ignored.
    """
    merge_history = []
    for seed in count():
        normalized = project(edges.where("a <> b"), a="least(a, b)", b="greatest(a, b)")
        edges = materialize(normalized.distinct())
        edge_count = edges.count()
        logger.info("%d edges remain after %d contractions", edge_count, seed)
        if edge_count <= edges_per_task:
            break
        merge_targets = materialize(_select_merge_targets(edges, seed))
        merge_history.append(merge_targets)
        for endpoint in ("a", "b"):
            joined = join_lookup(
                edges, merge_targets.withColumnRenamed("node", endpoint), endpoint
            )
            edges = with_columns(joined, **{endpoint: "merged_into"}).drop(
                "merged_into"
            )
    labels = edges.coalesce(1).mapInPandas(
        _label_remaining_components, "node BIGINT, component BIGINT"
    )
    for merge_targets in reversed(merge_history):
        labelled = join_lookup(
            merge_targets,
            labels.toDF("merged_into", "component"),
            "merged_into",
            "left",
        )
        labels = materialize(
            project(labelled, "node", component="coalesce(component, merged_into)")
        )
    return labels


def find_local_components(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge array and the lowest node id in each one's component.

    Uses vectorised union-find: link roots to lower roots and compress paths until no edges remain.
    """
    nodes, indices = np.unique(edges, return_inverse=True)
    pairs = indices.reshape(-1, 2)
    root = np.arange(len(nodes))
    while len(pairs):
        np.minimum.at(root, pairs.max(axis=1), pairs.min(axis=1))
        while not np.array_equal(root, root[root]):
            root = root[root]
        pairs = root[pairs]
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    return nodes, nodes[root]


def compute_longest_path_lengths(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the longest path ``length``, in nodes, to each ``node`` with an incoming edge.

    Edges point from an ``earlier`` node to a higher-numbered ``later`` node. Nodes are
    range-partitioned into blocks. A *sweep* of a block selects each node's best route: the external
    node ``via`` which its path enters the block, and the number of ``steps`` from there. Resolving
    the routes propagates increased lengths across all blocks without reading the edges, and only
    blocks with an incoming edge from an updated node are swept again. This is Howard's policy
    iteration. It converges in about ten sweeps on complex graphs with hundreds of blocks, and in
    two on a linear chain.
    """
    edges = materialize(edges.select("earlier", "later").distinct())
    blocks, block_count = _blocks(edges, edges_per_task)
    block_edges = materialize(join_lookup(edges, blocks, "later"))
    cross_block_edges = block_edges.where("earlier < block_start").select(
        "earlier", "block"
    )
    routes = materialize(_sweep(with_columns(block_edges, length="1L")))
    if block_count <= 1:
        return project(routes, "node", length="steps + 1")
    lengths = project(routes, earlier="node", length="1L")
    while True:
        lengths, previous_lengths = _resolve_route_lengths(routes), lengths
        updated_nodes = lengths.join(previous_lengths, ["earlier", "length"], "anti")
        stale_blocks = materialize(
            join_lookup(cross_block_edges, updated_nodes, "earlier", "semi")
            .select("block")
            .distinct()
        )
        if stale_blocks.isEmpty():
            return lengths.toDF("node", "length")
        pending_edges = join_lookup(
            join_lookup(block_edges, stale_blocks, "block", "semi"),
            lengths,
            "earlier",
            "left",
        )
        new_routes = _sweep(with_columns(pending_edges, length="coalesce(length, 1L)"))
        routes = materialize(
            union_by_name(
                new_routes, join_lookup(routes, stale_blocks, "block", "anti")
            )
        )


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Set each node's ``merged_into`` to the lowest-hashing of itself and its neighbours."""
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"IF(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b) AS first",
    )
    return candidates.groupBy("node").agg(
        *alias_aggregates(merged_into=f"min_by(first, xxhash64(first, {seed}))")
    )


def _label_remaining_components(
    chunks: Iterable[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    edges = np.concatenate(
        [np.empty((0, 2), np.int64), *(chunk.to_numpy() for chunk in chunks)]
    )
    nodes, components = find_local_components(edges)
    yield pd.DataFrame({"node": nodes, "component": components})


def _blocks(edges: DataFrame, edges_per_task: int) -> tuple[DataFrame, int]:
    """Return each ``later`` node's block and that block's lowest node, plus the block count."""
    in_degrees = materialize(edges.groupBy("later").count())
    running_totals, edge_count = add_running_total(
        in_degrees, "later", "count", "so_far"
    )
    assignments = project(
        running_totals, "later", block=f"(so_far - 1) DIV {edges_per_task}"
    )
    blocks = with_columns(
        assignments, block_start="min(later) OVER (PARTITION BY block)"
    )
    return blocks, ceil(edge_count / edges_per_task)


def _sweep(edges: DataFrame) -> DataFrame:
    """Compute the best routes per block, given the path ``length`` at each ``earlier`` node."""
    by_block = edges.select("block", "earlier", "later", "length").groupBy("block")
    return by_block.applyInPandas(_compute_block_routes, _ROUTE_DDL)


def _compute_block_routes(key: tuple[int], edges: pd.DataFrame) -> pd.DataFrame:
    best_routes: dict[int, tuple[int, int, int]] = {}
    for _, earlier, later, known_length in (
        edges.sort_values("later").to_numpy().tolist()
    ):
        length, via, steps = best_routes.get(earlier) or (known_length, earlier, 0)
        best_routes[later] = max(
            best_routes.get(later, ()), (length + 1, via, steps + 1)
        )
    rows = [(*key, node, via, steps) for node, (_, via, steps) in best_routes.items()]
    return pd.DataFrame(rows, columns=["block", "node", "via", "steps"], dtype=np.int64)


def _resolve_route_lengths(routes: DataFrame) -> DataFrame:
    """Compute each node's path ``length`` by pointer jumping, returning the node as ``earlier``."""
    routes, output_path = routes.drop("block"), new_scratch_path(routes.sparkSession)
    with scratch_scope():
        while not (unresolved := routes.where("via IS NOT NULL")).isEmpty():
            joined = join_lookup(
                unresolved, routes.toDF("via", "onward", "more"), "via", "left"
            )
            extended = project(
                joined, "node", via="onward", steps="steps + coalesce(more, 0)"
            )
            routes = materialize(union_by_name(extended, routes.where("via IS NULL")))
        project(routes, earlier="node", length="steps + 1").write.parquet(output_path)
    return routes.sparkSession.read.schema("earlier BIGINT, length BIGINT").parquet(
        output_path
    )
