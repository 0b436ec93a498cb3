"""Distributed connected components using joins and aggregations (after Liu and Tarjan, 2019)."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarelens.llm import corpus

# Number of edges a task buffers before contracting them.
TASK_LINKS = 500_000


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    ``links`` is an edge list with columns ``(node, other)``. Roots get no output row of their own.

    Each task first contracts bounded batches of edges into stars. Then, in each iteration, every
    node hooks onto its smallest neighbour and shortcuts to that neighbour's parent, while its other
    edges are relabelled with the parents of their endpoints. The edge count never grows and no
    adjacency lists are collected, so node degree is unbounded. Every iteration is materialised, so
    losing an executor costs at most one iteration.
    """
    oriented = links.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    edges, n_active = corpus.store_and_sum(oriented.filter("node > other"), F.lit(1))
    coalesced = edges.coalesce(max(1, math.ceil(n_active / TASK_LINKS)))
    edges = corpus.store(
        corpus.map_batches(coalesced, _contract_edges, "node long, other long")
    )
    while n_active:
        parents = corpus.store(
            edges.groupBy("node").agg(F.min("other").alias("parent"))
        )
        joined = edges.join(parents, "node").join(
            parents.toDF("other", "above"), "other", "left"
        )
        is_parent_edge = F.col("other") == F.col("parent")
        new_src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
        new_dst = F.coalesce("above", "other")
        relabelled = joined.select(
            F.greatest(new_src, new_dst).alias("node"),
            F.least(new_src, new_dst).alias("other"),
            (~is_parent_edge | F.col("above").isNotNull()).alias("changed"),
        )
        grouped = relabelled.filter("node > other").groupBy("node", "other")
        edges, n_active = corpus.store_and_sum(
            grouped.agg(F.max("changed").alias("changed")), F.col("changed")
        )
    return edges.select("node", F.col("other").alias("root"))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    buffer = np.zeros((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["node"].to_numpy(), batch["other"].to_numpy()]]
        )
        if buffer.shape[1] >= TASK_LINKS:
            yield _build_star_edges(buffer)
            buffer = buffer[:, :0]
    yield _build_star_edges(buffer)


def _build_star_edges(links: np.ndarray) -> list:
    """Return an edge from each non-root node to the smallest node of its component in ``links``."""
    nodes, endpoints = np.unique(links, return_inverse=True)
    endpoints = endpoints.reshape(links.shape)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = nodes != nodes[parent]
    return [nodes[is_child], nodes[parent][is_child]]
