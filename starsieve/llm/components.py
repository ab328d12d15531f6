"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a min aggregation with a map-side combine, followed by a join that adaptive query
execution can split on skew, so even a node with a third of all edges never lands in a single task.
Every iteration is written to shared storage to truncate the lineage. Edges are first sparsified
within each partition to reduce the number of iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.llm.tasks import map_batches
from starsieve.sources.folders import stage_table

# Each task sparsifies about 4 MB of edges at a time.
MAX_TASK_LINKS = 1 << 18


def connected_components(id_pairs: DataFrame) -> DataFrame:
    """Map each `node` in `id_pairs` to its `component`, the smallest reachable id. Root nodes are omitted."""
    input_edges = stage_table(id_pairs.toDF("a", "b").where("a != b"))
    edges = stage_table(
        _canonicalize_edges(
            map_batches(input_edges, _sparsify_partition, "node long, component long")
        )
    )
    while not _is_star_forest(edges):
        edges = stage_table(_small_star(stage_table(_large_star(edges))))
    return edges.toDF("node", "component")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.toDF("a", "b").where("a != b")
    return pairs.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    ).distinct()


def _min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(key_col)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(stage_table(_min_neighbours(edges, "low")), "low", "left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = stage_table(_min_neighbours(edges, "high"))
    return _canonicalize_edges(
        edges.join(min_neighbours, "high")
        .select("low", "smallest")
        .union(min_neighbours)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star centre or a leaf connected only to one centre."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, is_leaf)")
    return (
        endpoints.groupBy("node")
        .agg(F.max("is_leaf").alias("leaf"), F.count("*").alias("degree"))
        .where("leaf = 1 AND degree > 1")
        .isEmpty()
    )


def _sparsify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with star graphs that preserve connectivity."""
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_edges := num_edges + len(batch)) >= MAX_TASK_LINKS:
            yield from _contract_partition(buffer)
            buffer, num_edges = [], 0
    yield from _contract_partition(buffer)


def _contract_partition(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs = np.concatenate(
        [np.zeros((2, 0), np.int64), *(np.array(batch.columns) for batch in batches)],
        axis=1,
    )
    nodes, endpoints = np.unique(pairs, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := roots[endpoints.reshape(2, -1)])[
        :, endpoints[0] != endpoints[1]
    ].size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_leaf = nodes != nodes[roots]
    yield pa.record_batch(
        [nodes[is_leaf], nodes[roots][is_leaf]], ["node", "component"]
    )
