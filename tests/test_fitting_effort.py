import numpy as np
import pytest
from pyspark.sql import functions as F

from starsieve.functions.arrow import VECTOR_TYPE
from starsieve.models import ensembles
from starsieve.models.adaboost import AdaBoost
from starsieve.models.examples import Examples
from starsieve.models.extra_trees import ExtraTrees
from starsieve.models.mllib_trees import RandomForest
from tests.test_training import make_experiment

ROWS = 600


@pytest.fixture(scope="module")
def noisy(spark) -> Examples:
    x, y, noise = np.random.default_rng(23).normal(size=(3, ROWS))
    return make_experiment(
        spark, x=x, y=y.round(), is_confirmed=(x + y + noise > 0).astype(int)
    ).train


@pytest.mark.parametrize("learner", [AdaBoost(6), ExtraTrees(2, 4)])
def test_fit_reads_vectors_twice_regardless_of_iteration_count(spark, noisy, learner):
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(vectors):
        read_count.add(len(vectors))
        return vectors

    df = noisy.rows.withColumn(
        "vector", F.arrow_udf(count_reads, VECTOR_TYPE).asNondeterministic()("vector")
    )
    learner.fit(Examples(df, noisy.width, noisy.partitions))
    assert read_count.value == 2 * ROWS


@pytest.mark.parametrize("bins", [4, 256, 400])
def test_binned_splits_match_raw_value_splits(noisy, bins):
    binned = noisy.binned(bins)
    features = np.repeat([0, 1], list(map(len, binned.cuts)))
    splits = np.concatenate(binned.cuts)
    split_bins = binned.bins_of(features, splits)
    by_value = noisy.total(
        lambda values, labels: (1 + ROWS * labels) @ (values[:, features] > splits),
        len(splits),
    )
    by_bin = binned.total(
        lambda values, labels: (1 + ROWS * labels) @ (values[:, features] > split_bins),
        len(splits),
    )
    assert by_value.any() and by_bin.tolist() == by_value.tolist()


def test_folds_train_sequentially_when_cache_limit_is_exceeded(noisy, monkeypatch):
    learners = {"forest": RandomForest(trees=2, max_depth=1)}
    parallel = ensembles.fit_blend(learners, noisy, "id")
    concurrency_deltas = []
    original_fit = ensembles.fit_recorded

    def fit_spy(learners, examples):
        concurrency_deltas.append(1)
        fitted = original_fit(learners, examples)
        concurrency_deltas.append(-1)
        return fitted

    monkeypatch.setattr(ensembles, "fit_recorded", fit_spy)
    monkeypatch.setattr(ensembles, "MAX_CACHED_VALUES_PER_CORE", 1)
    sequential = ensembles.fit_blend(learners, noisy, "id")
    assert concurrency_deltas == [1, -1] * ensembles.STACKING_FOLDS
    assert [sequential.intercept, *sequential.weights] == pytest.approx(
        [parallel.intercept, *parallel.weights]
    )
