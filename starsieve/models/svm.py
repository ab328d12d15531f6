"""A soft-margin support vector classifier on features scaled to [0, 1].

An exact kernel requires all pairs of rows, so the RBF kernel is approximated with random Fourier
features (Rahimi and Recht), which are then passed to MLlib's linear solver.

These features are strongly correlated, so convergence would slow as more rows weaken the
regularization. To avoid this, they are first rotated onto their principal axes. A rotation
preserves all margins and the weight norm, so the optimal hyperplane is unchanged.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from starsieve.domain.features import LABEL_COL, SEED
from starsieve.functions.arrow import VECTOR_TYPE, from_matrix, to_matrix
from starsieve.models.examples import Examples
from starsieve.sources.folders import Folder

KERNELS = ("rbf", "linear")
GAMMA_RULES = ("scale", "auto")
MAX_ITERATIONS = 10_000


@dataclass(frozen=True)
class KernelMap:
    """Min-max scaling, followed by a random Fourier feature map if `frequencies` is set."""

    low: list[float]
    span: list[float]
    gamma: float | None = None
    frequencies: list[list[float]] | None = None

    def apply(self, values: np.ndarray) -> np.ndarray:
        scaled = (values - self.low) / self.span
        if self.frequencies is None:
            return scaled
        angles = scaled @ np.array(self.frequencies)
        return np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(angles.shape[1])


def _covariance(examples: Examples, kernel: KernelMap) -> np.ndarray:
    """Compute the covariance matrix of the mapped features in a single pass."""
    size = kernel.apply(np.array([kernel.low])).shape[1] + 1

    def compute_gram_matrix(values: np.ndarray, _: np.ndarray) -> np.ndarray:
        design_matrix = np.column_stack([np.ones(len(values)), kernel.apply(values)])
        return (design_matrix.T @ design_matrix).ravel()

    sums = examples.total(compute_gram_matrix, size**2).reshape(size, size)
    moments = sums / sums[0, 0]
    return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])


def _solver_axes(covariance: np.ndarray, reg_param: float) -> np.ndarray:
    """Return an orthonormal basis in which the objective is well conditioned after the solver's standardization.

    Standardizing an axis with near-zero variance would inflate its penalty, so the lowest-variance
    principal axes are mixed evenly: as many as have a mean variance of at most `reg_param`, plus one.
    """
    variances, axes = np.linalg.eigh(covariance)
    n_mixed = min(
        np.count_nonzero(np.cumsum(variances - reg_param) <= 0) + 1, len(variances)
    )
    # This discrete cosine transform is orthogonal and has no zero entries.
    grid = np.arange(n_mixed) + 0.5
    axes[:, :n_mixed] = (
        axes[:, :n_mixed]
        @ np.cos(np.pi / n_mixed * np.outer(grid, grid))
        * math.sqrt(2 / n_mixed)
    )
    return axes


@dataclass(frozen=True)
class SupportVectorModel:
    kernel: KernelMap
    weights: list[float]
    intercept: float
    # Number of iterations the solver took to converge.
    iterations: int

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the decision function value as `output_col`. A positive value predicts a planet."""

        def decision_function(vectors):
            return pa.array(
                self.kernel.apply(to_matrix(vectors)) @ self.weights + self.intercept
            )

        return df.withColumn(
            output_col, F.arrow_udf(decision_function, DoubleType())("vector")
        )

    def save(self, folder: Folder) -> None:
        folder.write_json("hyperplane.json", asdict(self))

    @classmethod
    def load(cls, folder: Folder) -> SupportVectorModel:
        state = folder.read_json("hyperplane.json")
        return cls(**state | {"kernel": KernelMap(**state["kernel"])})


@dataclass(frozen=True)
class SupportVectorMachine:
    cost: float = 1.0
    kernel: str = "rbf"
    # A number, 'auto' for 1 / n_features, or 'scale' for 1 / (n_features * variance of all scaled values).
    gamma: float | str = "scale"
    fourier_frequencies: int = 128
    tolerance: float = 1e-6
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.kernel not in KERNELS:
            raise ValueError(
                f"kernel must be one of {', '.join(KERNELS)}, not {self.kernel!r}"
            )

    def fit(self, examples: Examples) -> SupportVectorModel:
        summarizer = Summarizer.metrics("count", "min", "max", "mean", "variance")
        n_rows, *stats = (
            examples.for_mllib()
            .select(summarizer.summary(F.col("features")))
            .first()[0]
        )
        kernel = self._kernel_map(n_rows, *(stat.toArray() for stat in stats))
        # MLlib averages the hinge loss, so the equivalent regularization parameter is 1 / (cost * n_rows).
        reg_param = 1 / (self.cost * n_rows)
        axes = _solver_axes(_covariance(examples, kernel), reg_param)
        kernel_udf = F.arrow_udf(
            lambda vectors: from_matrix(kernel.apply(to_matrix(vectors)) @ axes),
            VECTOR_TYPE,
        )
        solver = LinearSVC(
            labelCol=LABEL_COL, regParam=reg_param, standardization=False
        )
        solver.setTol(self.tolerance).setMaxIter(MAX_ITERATIONS)
        model = solver.fit(
            examples.rows.select(
                LABEL_COL, array_to_vector(kernel_udf("vector")).alias("features")
            )
        )
        iterations = model.summary().totalIterations
        if iterations >= MAX_ITERATIONS:
            raise ValueError(
                f"the solver did not converge in {MAX_ITERATIONS:,} iterations; try a smaller cost"
            )
        return SupportVectorModel(
            kernel,
            (axes @ model.coefficients.toArray()).tolist(),
            model.intercept,
            iterations,
        )

    def _kernel_map(
        self,
        n_rows: int,
        low: np.ndarray,
        high: np.ndarray,
        mean: np.ndarray,
        variance: np.ndarray,
    ) -> KernelMap:
        span = np.where(high > low, high - low, 1)
        if self.kernel == "linear":
            return KernelMap(low.tolist(), span.tolist())
        pooled_variance = np.mean(
            variance * (n_rows - 1) / n_rows / span**2
        ) + np.var((mean - low) / span)
        gamma_by_rule = {
            "auto": 1 / len(low),
            "scale": 1 / (len(low) * (pooled_variance or 1)),
        }
        gamma = float(gamma_by_rule.get(self.gamma, self.gamma))
        shape = (len(low), self.fourier_frequencies)
        frequencies = np.random.default_rng(self.seed).normal(
            0, math.sqrt(2 * gamma), shape
        )
        return KernelMap(low.tolist(), span.tolist(), gamma, frequencies.tolist())
