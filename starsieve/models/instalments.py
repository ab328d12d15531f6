"""Batched training and scoring for forests too large to keep in memory on one machine.

The trees of a forest are independent, so they are trained, saved and scored in fixed-size
batches. Only the current batch is held in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.models.examples import Model
from starsieve.session import materialize
from starsieve.sources.folders import Folder, create_scratch_folder

TREES_PER_BATCH = 100
# Each model or batch is sent to every executor. One that exceeds this limit is rejected, never truncated.
MAX_SHIPPED_NODES = 8_000_000


def check_node_limit(num_nodes: int) -> None:
    if num_nodes > MAX_SHIPPED_NODES:
        raise ValueError(
            f"trees that are applied together have over {MAX_SHIPPED_NODES:,} nodes; "
            "take fewer of them at a time, a smaller depth or larger leaves"
        )


@dataclass(frozen=True)
class BatchedTreeEnsemble:
    """Averages predictions over all trees, stored as batches in numbered subfolders of `home`."""

    home: Folder
    trees: list[int]
    kind: ClassVar[type[Model]]

    @classmethod
    def grow(
        cls,
        spark: SparkSession,
        trees: int,
        at_once: int,
        grow_some: Callable[[int, int], Model],
    ) -> Model:
        """Train each batch with `grow_some(num_trees, batch_idx)`. If one batch suffices, return its model directly."""
        if trees <= at_once:
            return grow_some(trees, 0)
        ensemble = cls(
            create_scratch_folder(spark),
            [min(at_once, trees - n) for n in range(0, trees, at_once)],
        )
        for batch_idx, num_trees in enumerate(ensemble.trees):
            grow_some(num_trees, batch_idx).save(ensemble.home / str(batch_idx))
        return ensemble

    def parts(self) -> Iterator[tuple[Model, float]]:
        """Lazily load each batch's model and yield it with its fraction of the total tree count."""
        for batch_idx, num_trees in enumerate(self.trees):
            yield self.kind.load(self.home / str(batch_idx)), num_trees / sum(
                self.trees
            )

    def accumulate(
        self,
        df: DataFrame,
        output_col: str,
        score_fn: Callable[[Model, DataFrame, str], DataFrame],
        merge: Callable[[Column, Column, float], Column],
    ) -> DataFrame:
        """Score one batch at a time, updating `output_col` to `merge(accumulator, batch_score, batch_weight)`."""
        for model, weight in self.parts():
            df = (
                score_fn(model, df, "_part")
                .withColumn(
                    output_col, merge(F.col(output_col), F.col("_part"), weight)
                )
                .drop("_part")
            )
            df = df if df.isStreaming else materialize(df)
        return df

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        def add_weighted(acc: Column, batch_score: Column, weight: float) -> Column:
            return F.least(acc + weight * batch_score, F.lit(1.0))

        return self.accumulate(
            df.withColumn(output_col, F.lit(0.0)),
            output_col,
            self.kind.score,
            add_weighted,
        )

    def save(self, folder: Folder) -> None:
        folder.write_json("trees.json", self.trees)
        self.home.copy_to(folder / "instalments")

    @classmethod
    def load(cls, folder: Folder) -> Self:
        return cls(folder / "instalments", folder.read_json("trees.json"))
