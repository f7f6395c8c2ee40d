"""Connected components of a graph with integer nodes."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import first, lit, row_number, xxhash64

from tidemark.storage import materialize

EDGES_PER_TASK = 500_000

# Below this size, a second partition is not worth the extra iteration it requires.
_MIN_EDGES_PER_TASK = 25_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with a representative node as its `component`.

    Each iteration splits the edges into partitions of bounded size and picks a root for each local
    component. The edges of a high-degree node simply span several partitions. The next iteration
    runs on the roots, linked where their components share a node. The root is the node with the
    smallest hash, reseeded in each iteration, which contracts any graph by a constant factor:
    n nodes take about log n iterations at worst.
    """
    label_history = []
    while True:
        edges = materialize(
            edges.filter("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        num_partitions = _get_partition_count(edges, edges_per_task)
        local_roots = materialize(
            _find_local_components(edges, num_partitions, seed=len(label_history))
        )
        labels = local_roots.filter("is_first").select("node", "component")
        if num_partitions == 1:
            break
        label_history.append(labels)
        edges = local_roots.selectExpr("leader AS a", "component AS b")
    for previous_labels in reversed(label_history):
        component_mapping = labels.selectExpr(
            "node AS component", "component AS merged_into"
        )
        relabelled = previous_labels.join(component_mapping, "component", "left")
        labels = materialize(
            relabelled.selectExpr(
                "node", "coalesce(merged_into, component) AS component"
            )
        )
    return labels


def _get_partition_count(edges: DataFrame, edges_per_task: int) -> int:
    count = edges.count()
    cores = edges.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(count / edges_per_task), min(count // _MIN_EDGES_PER_TASK, cores), 1
    )


def _find_local_components(
    edges: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    """Find each node's root per partition (`leader`) and its lowest-hash root (`component`)."""
    partitioned = (
        edges.repartitionByRange(num_partitions, "a", "b")
        if num_partitions > 1
        else edges.coalesce(1)
    )
    hashed = partitioned.select(
        "a",
        "b",
        *(xxhash64(lit(seed), endpoint).alias(f"{endpoint}_hash") for endpoint in "ab"),
    )
    node_window = Window.partitionBy("node").orderBy("hash")
    return hashed.mapInArrow(
        _make_local_components_fn(), "node bigint, leader bigint, hash bigint"
    ).select(
        "node",
        "leader",
        first("leader").over(node_window).alias("component"),
        (row_number().over(node_window) == 1).alias("is_first"),
    )


def _make_local_components_fn() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build the `mapInArrow` function that runs union-find on one partition.

    The closure is serialized by value, so executors do not need to import this module.
    """

    def find_roots(batches):
        if not (batches := list(batches)):
            return
        edges = pa.Table.from_batches(batches)
        a, b, a_hash, b_hash = (column.to_numpy() for column in edges.columns)
        hashes, first_indexes, endpoint_indexes = np.unique(
            np.r_[a_hash, b_hash], return_index=True, return_inverse=True
        )
        nodes = np.r_[a, b][first_indexes]
        left, right = np.split(endpoint_indexes, 2)
        parent = np.arange(len(nodes))
        while len(left):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            unmerged = parent[left] != parent[right]
            left = parent[left[unmerged]]
            right = parent[right[unmerged]]
        yield pa.record_batch(
            [nodes, nodes[parent], hashes[parent]], ["node", "leader", "hash"]
        )

    return find_roots
