"""Decision trees stored as flat arrays, with traversal vectorized over batches of rows.

Expressing thousands of nodes as nested CASE expressions would exceed the JVM's code size limits.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from starsieve.functions.arrow import to_matrix
from starsieve.sources.folders import Folder

NODE_SCHEMA = "node bigint, left bigint, right bigint, feature bigint, threshold double, value double, is_root boolean"


def find_leaves(
    matrix: np.ndarray,
    root: int,
    feature: np.ndarray,
    threshold: np.ndarray,
    children: np.ndarray,
) -> np.ndarray:
    """Traverse the tree at `root` and return the leaf index for each row of `matrix`."""
    flat_values = matrix.ravel()
    offsets = np.arange(len(matrix)) * matrix.shape[1]
    nodes = np.full(len(matrix), root)
    for _ in range(len(feature) + 1):
        next_nodes = children.take(
            2 * nodes
            + (flat_values.take(offsets + feature.take(nodes)) > threshold.take(nodes))
        )
        if np.array_equal(next_nodes, nodes):
            return nodes
        nodes = next_nodes
    raise ValueError("a tree has a cycle")


class Forest(NamedTuple):
    """Trees stored as parallel arrays indexed by node. A row goes left if its feature is at most the threshold."""

    feature: np.ndarray
    threshold: np.ndarray
    # Left and right child indices; for a leaf, both point to the leaf itself.
    children: np.ndarray
    value: np.ndarray
    roots: np.ndarray

    @classmethod
    def from_table(cls, nodes: pa.Table) -> Forest:
        """Build a forest from a `NODE_SCHEMA` table with one row per node. Node ids may use any numbering."""
        nodes = nodes.sort_by("node")
        children = [
            pc.index_in(nodes[side], nodes["node"].combine_chunks())
            for side in ("left", "right")
        ]
        if nodes["feature"].null_count or any(side.null_count for side in children):
            raise ValueError("a tree refers to an unknown feature or node")
        feature, threshold, value = (
            nodes[name].to_numpy() for name in ("feature", "threshold", "value")
        )
        return cls(
            feature,
            threshold,
            np.column_stack(children).astype(int),
            value,
            np.flatnonzero(nodes["is_root"]),
        )

    def total(self, vector_col: Column | str) -> Column:
        """Return the sum of all trees' predictions for each feature vector."""
        feature, threshold, children, value, roots = self

        def sum_leaf_values(vectors):
            matrix = to_matrix(vectors)
            return pa.array(
                sum(
                    value[find_leaves(matrix, root, feature, threshold, children)]
                    for root in roots
                )
            )

        return F.arrow_udf(sum_leaf_values, DoubleType())(vector_col)

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(output_col, self.total("vector") / len(self.roots))

    def save(self, folder: Folder) -> None:
        node_ids = np.arange(len(self.value))
        left, right = self.children.T
        columns = {
            "node": node_ids,
            "left": left,
            "right": right,
            "feature": self.feature,
            "threshold": self.threshold,
        }
        nodes = pa.table(
            columns | {"value": self.value, "is_root": np.isin(node_ids, self.roots)}
        )
        folder.write_table("nodes", folder.spark.createDataFrame(nodes))

    @classmethod
    def load(cls, folder: Folder) -> Forest:
        return cls.from_table(folder.read_table("nodes").toArrow())
