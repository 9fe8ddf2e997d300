"""Connected components by iterative graph contraction.

Each task finds the components of its own edges and labels each one with its lowest-priority node.
When tasks assign different labels to the same node, those labels are connected by edges that form
the next, smaller graph. Priorities are rehashed on every iteration, which roughly halves even a
path graph each time. No task holds more than its share of a component in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymetrics.operators.skew import SALT_COLUMN, SaltPlan, skew_join
from staymetrics.sources.scratch import materialize

# Maximum number of Arrow batches of edges that a task holds in memory at once.
MAX_BATCHES_PER_CHUNK = 500


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` (smallest node id) and its ``size`` for each non-isolated ``node``.

    ``edges`` holds the endpoints of each edge in the bigint columns ``node`` and ``other``.
    """
    edges = materialize(edges.select("node", "other").filter("node != other"))
    label_history = []
    for seed in count():
        local_labels = materialize(_compute_local_labels(edges, seed))
        label_history.append(local_labels.selectExpr("node", "names[0] AS name"))
        edges = local_labels.filter("size(names) > 1").selectExpr(
            "explode(slice(names, 2, size(names))) AS node", "names[0] AS other"
        )
        if edges.isEmpty():
            break

    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        joined = skew_join(
            previous_labels, labels.toDF("name", "later_name"), "name", "left"
        )
        labels = materialize(
            joined.selectExpr("node", "coalesce(later_name, name) AS name")
        )
    components = labels.groupBy("name").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_join(labels, components, "name").select("node", "component", "size")


def _compute_local_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node with its task-local component labels in ``names``.

    Edges are sorted so that a retried task groups them into the same chunks.
    """

    # Nested so they are serialized with the task and executors don't need this package installed.
    def find_roots(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
        root = np.arange(num_nodes)
        while (unmerged := left != right).any():
            left, right = left[unmerged], right[unmerged]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(root[root], root):
                root = root[root]
            left, right = root[left], root[right]
        return root

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, MAX_BATCHES_PER_CHUNK)):
            columns = [
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            ]
            endpoints = np.concatenate(columns[:2])
            hashes = np.concatenate(columns[2:])
            priority, first_idx, inverse = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            nodes = endpoints[first_idx]
            root = find_roots(*np.split(inverse, 2), len(first_idx))
            yield pa.record_batch(
                {"node": nodes, "priority": priority[root], "name": nodes[root]}
            )

    priority_exprs = (
        f"xxhash64({seed}, {column}) AS {column}_priority"
        for column in ("node", "other")
    )
    return (
        SaltPlan.of(edges, "other")
        .deal(edges)
        .repartition("other", SALT_COLUMN)
        .sortWithinPartitions("other", "node")
        .selectExpr("node", "other", *priority_exprs)
        .mapInArrow(label_components, "node bigint, priority bigint, name bigint")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_set(F.struct("priority", "name")))["name"].alias(
                "names"
            )
        )
    )
