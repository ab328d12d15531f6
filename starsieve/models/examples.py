"""Training data containers and the protocols that all learners and models implement."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from typing import Protocol, Self

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.domain.features import LABEL_COL
from starsieve.functions.arrow import to_matrix
from starsieve.operators.bounded import for_sketching
from starsieve.operators.splits import count_by_class
from starsieve.session import materialize
from starsieve.sources.folders import Folder

# Partial sums are merged on the driver if all tasks together produce at most this many values.
MAX_COLLECTED_SUMS = 1 << 23
CUT_SKETCH_ACCURACY = 1_000

# Training weight of each class, indexed by label. None weights all rows equally.
ClassWeights = tuple[float, ...] | None
BatchAggregator = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _sum_over_batches(
    df: DataFrame,
    aggregate_batch: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    size: int,
    num_partitions: int,
) -> np.ndarray:
    """Sum the arrays of length `size` that `aggregate_batch` yields for all batches, in a single pass."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size)
        for batch in filter(len, batches):
            for batch_sums in aggregate_batch(batch):
                sums += batch_sums
        indices = np.flatnonzero(sums)
        yield pa.record_batch({"slot": indices, "amount": sums[indices]})

    sums_df = df.mapInArrow(sum_partition, "slot bigint, amount double")
    if num_partitions * size > MAX_COLLECTED_SUMS:
        sums_df = sums_df.groupBy("slot").agg(F.sum("amount").alias("amount"))
    sums = sums_df.toArrow()
    return np.bincount(sums["slot"].to_numpy(), sums["amount"].to_numpy(), size)


@dataclass(frozen=True)
class Examples:
    """Materialized rows with an `is_confirmed` label and a `vector` of `width` features with no missing values."""

    rows: DataFrame
    width: int
    partitions: int
    classes: int = 2

    def where(self, condition: Column) -> Examples:
        return replace(self, rows=self.rows.where(condition))

    def balanced_weights(self) -> tuple[float, ...]:
        """Return class weights that give each observed class equal total weight, with a mean row weight of 1."""
        counts = count_by_class(self.rows, LABEL_COL)
        mean_count = sum(counts.values()) / len(counts)
        return tuple(
            mean_count / counts.get(label, mean_count) for label in range(self.classes)
        )

    def with_features(self) -> Examples:
        """Add the MLlib vector column `features` if it is missing."""
        if "features" in self.rows.columns:
            return self
        return replace(
            self, rows=self.rows.withColumn("features", array_to_vector("vector"))
        )

    def for_many_fits(self) -> Examples:
        """Materialize the rows with features stored only as MLlib vectors, since each fit scans them repeatedly."""
        materialized_df = materialize(self.with_features().rows.drop("vector"))
        return replace(
            self, rows=materialized_df.withColumn("vector", vector_to_array("features"))
        )

    def for_mllib(self, class_weights: ClassWeights = None) -> DataFrame:
        """Build the MLlib training input. Label metadata ensures that even unseen classes get a probability."""
        label = F.col(LABEL_COL).alias(
            "label", metadata={"ml_attr": {"type": "nominal", "num_vals": self.classes}}
        )
        features = F.col("features").alias(
            "features", metadata={"ml_attr": {"num_attrs": self.width}}
        )
        weight = (
            F.lit(list(class_weights))[F.col(LABEL_COL).cast("int")]
            if class_weights
            else F.lit(1.0)
        )
        return self.with_features().rows.select(label, features, weight.alias("weight"))

    def total(self, aggregator: BatchAggregator, size: int) -> np.ndarray:
        """Sum `aggregator(vectors, labels)`, an array of length `size`, over all batches in a single pass."""

        def aggregate_batch(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            yield aggregator(to_matrix(batch["vector"]), batch[LABEL_COL].to_numpy())

        return _sum_over_batches(
            self.rows.select("vector", LABEL_COL),
            aggregate_batch,
            size,
            self.partitions,
        )

    def cut_points(self, num_bins: int) -> list[np.ndarray]:
        """Return each feature's candidate split thresholds: its distinct approximate quantiles, ascending."""
        quantile_levels = ", ".join(
            f"{step / num_bins}d" for step in range(1, num_bins)
        )
        quantiles_df = (
            for_sketching(self.rows)
            .select(F.posexplode("vector").alias("feature_no", "value"))
            .groupBy("feature_no")
            .agg(
                F.expr(
                    f"percentile_approx(value, array({quantile_levels}), {CUT_SKETCH_ACCURACY})"
                )
            )
        )
        return [np.unique(cuts) for _, cuts in sorted(quantiles_df.collect())]

    def binned(self, num_bins: int) -> BinnedExamples:
        """Discretize the features at their cut points, since split search only needs bin indices."""
        cuts = self.cut_points(num_bins)
        bin_type = np.min_scalar_type(num_bins - 1)

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                columns = [
                    *map(np.searchsorted, cuts, to_matrix(batch["vector"]).T),
                    batch[LABEL_COL].to_numpy(),
                ]
                yield pa.record_batch(
                    {"block": [np.array(columns, bin_type).tobytes()]}
                )

        blocks_df = materialize(
            self.rows.select("vector", LABEL_COL).mapInArrow(
                encode_batches, "block binary"
            )
        )
        return BinnedExamples(blocks_df, cuts, bin_type, self.partitions)


@dataclass(frozen=True)
class BinnedExamples:
    """Discretized training data. A value's bin counts the cut points below it, so value > cut i iff bin > i."""

    # Each `block` stores a batch of rows in column-major order: feature bins followed by labels.
    blocks: DataFrame
    cuts: list[np.ndarray]
    bin_type: np.dtype
    partitions: int

    def bins_of(self, features: ArrayLike, values: ArrayLike) -> np.ndarray:
        """Return the bin index of each value, using the cut points of the corresponding feature."""
        features = np.asarray(features)
        values = np.asarray(values)
        bins = np.zeros(values.shape, self.bin_type)
        for feature in np.unique(features):
            mask = features == feature
            bins[mask] = self.cuts[feature].searchsorted(values[mask])
        return bins

    def total(self, aggregator: BatchAggregator, size: int) -> np.ndarray:
        """Aggregate like `Examples.total`, passing bin indices instead of feature values."""
        bin_type = self.bin_type
        num_columns = len(self.cuts) + 1

        def aggregate_batch(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            for encoded in batch["block"]:
                block = np.frombuffer(encoded.as_buffer(), bin_type).reshape(
                    num_columns, -1
                )
                yield aggregator(block[:-1].T, block[-1].astype(int))

        return _sum_over_batches(self.blocks, aggregate_batch, size, self.partitions)


class Model(Protocol):
    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a score computed from `vector` as `output_col`; higher means more likely to be a planet."""

    def save(self, folder: Folder) -> None: ...

    @classmethod
    def load(cls, folder: Folder) -> Self: ...


class Learner(Protocol):
    """A dataclass whose fields are the hyperparameters recorded with its fitted models."""

    def fit(self, examples: Examples) -> Model: ...
