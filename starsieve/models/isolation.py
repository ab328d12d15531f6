"""Isolation forests (Liu, Ting and Zhou): rows isolated by only a few random splits are anomalous."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.domain.features import SEED
from starsieve.functions.arrow import to_matrix
from starsieve.functions.numbers import deterministic_uniform
from starsieve.models.forest import NODE_SCHEMA, Forest

TREES = 100
# The algorithm uses small subsamples because anomalies mask each other in large ones.
ROWS_PER_TREE = 256


def _average_path_length(n: int) -> float:
    """Return the expected number of splits needed to isolate one of `n` rows."""
    return (
        2 * (math.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
        if n > 2
        else max(n - 1, 0)
    )


def _grow_tree(sample: pa.Table, max_depth: int, seed: int) -> pa.Table:
    """Build one isolation tree with heap-indexed nodes. Each leaf's value is the path length of its rows."""
    tree_id = sample["tree"][0].as_py()
    rng = np.random.default_rng([seed, tree_id])
    ids_per_tree = 2 << max_depth
    nodes = []
    stack = [(1, to_matrix(sample["vector"]))]
    while stack:
        node, rows = stack.pop()
        depth = node.bit_length() - 1
        nonconstant_features = np.flatnonzero(rows.min(axis=0) < rows.max(axis=0))
        feature, threshold, children = 0, 0.0, (node, node)
        if depth < max_depth and len(nonconstant_features):
            feature, children = int(rng.choice(nonconstant_features)), (
                2 * node,
                2 * node + 1,
            )
            low = rows[:, feature].min()
            high = rows[:, feature].max()
            threshold = min(rng.uniform(low, high), np.nextafter(high, low))
            stack += zip(
                children,
                (
                    rows[rows[:, feature] <= threshold],
                    rows[rows[:, feature] > threshold],
                ),
            )
        node_ids = (tree_id * ids_per_tree + heap_idx for heap_idx in (node, *children))
        nodes.append(
            (
                *node_ids,
                feature,
                float(threshold),
                float(depth + _average_path_length(len(rows))),
                node == 1,
            )
        )
    return pa.table(
        list(map(list, zip(*nodes))),
        ["node", "left", "right", "feature", "threshold", "value", "is_root"],
    )


def with_anomaly_score(
    df: DataFrame,
    id_col: str,
    seed: int = SEED,
    num_trees: int = TREES,
    rows_per_tree: int = ROWS_PER_TREE,
) -> DataFrame:
    """Add `anomaly_score` in (0, 1], computed from each row's `vector`. Inliers score about 0.5 or less.

    Each tree is trained on a sample of about `rows_per_tree` rows. All rows are scored.
    """
    num_rows = df.count()
    if num_rows < 2:
        return df.withColumn("anomaly_score", F.lit(0.5))
    sample_size = min(num_rows, rows_per_tree)

    # Downsample to a bounded pool before drawing each tree's sample from it.
    pool_size = min(num_rows, num_trees * sample_size)
    samples_df = (
        df.where(deterministic_uniform(F.lit(seed), id_col) < pool_size / num_rows)
        .withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(num_trees - 1))))
        .where(
            deterministic_uniform(F.lit(seed), id_col, "tree") < sample_size / pool_size
        )
        .select("tree", "vector")
    )
    max_depth = math.ceil(math.log2(sample_size))
    nodes_df = samples_df.groupBy("tree").applyInArrow(
        lambda sample: _grow_tree(sample, max_depth, seed), NODE_SCHEMA
    )
    scored_df = Forest.from_table(nodes_df.toArrow()).score(df, "anomaly_score")
    return scored_df.withColumn(
        "anomaly_score",
        F.pow(2, -F.col("anomaly_score") / _average_path_length(sample_size)),
    )
