"""Distributed connected components for graphs of any size."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, posexplode

from tailrace.storage.staging import Staging

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, staging: Staging, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component, given edges as two long columns.

    Nodes that are their own root are omitted. Each iteration contracts the edges within a task to
    stars, hooks each node's other roots to its smallest root, and applies pointer jumping. High-degree
    nodes only pass through aggregations or joins between staged tables, where Spark splits skewed keys.
    """
    edges = staging.keep(edges.toDF("node", "root"))
    while True:
        n_tasks = max(1, math.ceil(edges.count() / edges_per_task))
        contracted = edges.coalesce(n_tasks).mapInArrow(
            lambda batches: _contract_to_stars(batches, edges_per_task), edges.schema
        )
        stars = staging.keep(contracted)
        if _are_disjoint(stars):
            return stars
        edges = staging.keep(_hook_and_jump(stars, staging))


def find_local_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes of an in-memory edge list and the smallest node reachable from each."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        src, dst = parent[src], parent[dst]
    return nodes, nodes[parent]


def _contract_to_stars(
    batches: Iterator[pa.RecordBatch], flush_threshold: int
) -> Iterator[pa.RecordBatch]:
    def contract(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        nodes, roots = find_local_roots(
            *(column.to_numpy() for column in pa.Table.from_batches(buffer).columns)
        )
        return pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= flush_threshold:
            yield contract(buffer)
            buffer = []
    if buffer:
        yield contract(buffer)


def _are_disjoint(stars: DataFrame) -> bool:
    """Return whether every node that has a root appears in exactly one edge."""
    endpoints = stars.select(posexplode(array("root", "node")).alias("has_root", "id"))
    return (
        endpoints.groupBy("id")
        .agg(((F.max("has_root") == 1) & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )


def _hook_and_jump(stars: DataFrame, staging: Staging) -> DataFrame:
    min_roots = staging.keep(stars.groupBy("node").agg(F.min("root").alias("smallest")))
    hook_edges = (
        stars.join(min_roots, "node")
        .filter("root != smallest")
        .select("root", "smallest")
    )
    grandparents = min_roots.join(
        min_roots.toDF("smallest", "above"), "smallest", "left"
    )
    jump_edges = grandparents.select(
        "node", coalesce("above", "smallest").alias("root")
    )
    return jump_edges.union(hook_edges).distinct()
