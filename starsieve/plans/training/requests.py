"""Train models on request, given an algorithm name and a JSON object of hyperparameters."""

from __future__ import annotations

import json
import logging
import math

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starsieve.jobs import job
from starsieve.models.examples import Learner
from starsieve.models.experiment import MARGIN_SCALE, PROBABILITY_SCALE, Experiment
from starsieve.models.mllib_trees import MAX_DEPTH, BoostedTrees, RandomForest
from starsieve.models.svm import GAMMA_RULES, SupportVectorMachine
from starsieve.operators.bounded import collect_bounded, local_table
from starsieve.operators.metrics import RATE_EXPRESSIONS, threshold_metrics
from starsieve.plans.training.classifiers import read_experiment
from starsieve.session import map_concurrently
from starsieve.sources.tables import read_table

log = logging.getLogger(__name__)

# Supported algorithms and their default hyperparameters.
DEFAULT_HYPERPARAMETERS = {
    "random_forest": {
        "n_estimators": 100,
        "max_depth": 10,
        "min_samples_split": 2,
        "bootstrap": True,
    },
    "boosted_trees": {
        "n_estimators": 100,
        "max_depth": 6,
        "learning_rate": 0.1,
        "subsample": 1.0,
    },
    "svm": {"C": 1.0, "kernel": "rbf", "gamma": "scale"},
}
# Keeps one mistyped request from occupying the cluster for days.
MAX_TREES = 10_000
RESPONSE_SCHEMA = f"config_id bigint, status string, message string, {', '.join(f'{rate} double' for rate in RATE_EXPRESSIONS)}"


def _get_positive_setting(
    settings: dict, name: str, at_most: float = math.inf, whole: bool = False
) -> float:
    value = settings[name]
    if type(value) not in (int, float) or not 0 < value < math.inf:
        raise ValueError(f"{name} must be a positive number, not {json.dumps(value)}")
    if value > at_most:
        raise ValueError(f"{name} can be at most {at_most}, not {value}")
    if whole and value % 1:
        raise ValueError(f"{name} must be a whole number, not {value}")
    return int(value) if whole else float(value)


def build_learner(algorithm: str, hyperparameters: str | None) -> Learner:
    """Build the learner for a request. Unknown hyperparameters are ignored; invalid values raise ValueError."""
    if algorithm not in DEFAULT_HYPERPARAMETERS:
        raise ValueError(
            f"unknown algorithm {algorithm!r}; choose from {', '.join(DEFAULT_HYPERPARAMETERS)}"
        )
    try:
        overrides = json.loads(hyperparameters or "null")
    except (ValueError, RecursionError) as error:
        raise ValueError(f"hyperparameters are not valid JSON: {error}") from None
    if not isinstance(overrides, dict):
        raise ValueError("hyperparameters must be a JSON object")
    settings = DEFAULT_HYPERPARAMETERS[algorithm] | overrides

    if algorithm == "svm":
        gamma = (
            settings["gamma"]
            if settings["gamma"] in GAMMA_RULES
            else _get_positive_setting(settings, "gamma")
        )
        return SupportVectorMachine(
            _get_positive_setting(settings, "C"), settings["kernel"], gamma
        )
    num_trees = _get_positive_setting(settings, "n_estimators", MAX_TREES, whole=True)
    max_depth = _get_positive_setting(settings, "max_depth", MAX_DEPTH, whole=True)
    if algorithm == "boosted_trees":
        learning_rate, subsample = (
            _get_positive_setting(settings, name, at_most=1)
            for name in ("learning_rate", "subsample")
        )
        return BoostedTrees(num_trees, max_depth, learning_rate, row_share=subsample)
    if _get_positive_setting(settings, "min_samples_split", whole=True) > 2:
        raise ValueError(
            "min_samples_split above 2 cannot be honoured: MLlib limits the size of leaves, not of splits"
        )
    if not isinstance(settings["bootstrap"], bool):
        raise ValueError(
            f"bootstrap must be one of true, false, not {json.dumps(settings['bootstrap'])}"
        )
    return RandomForest(
        num_trees, max_depth, min_leaf_rows=1, bootstrap=settings["bootstrap"]
    )


def _compute_test_metrics(learner: Learner, experiment: Experiment) -> list[float]:
    scale = (
        MARGIN_SCALE if isinstance(learner, SupportVectorMachine) else PROBABILITY_SCALE
    )
    scored_df = learner.fit(experiment.train).score(experiment.test_rows, scale.column)
    metrics = threshold_metrics(
        scored_df, [], F.col(scale.column) > scale.threshold
    ).first()
    return [round(metrics[rate], 3) for rate in RATE_EXPRESSIONS]


@job
def train_from_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate one model per request in `train_configs`, all on the same split.

    An invalid or failed request produces an error row with the reason and does not stop the others.
    """
    requests = collect_bounded(
        read_table(spark, data_dir, "train_configs"), "training requests"
    )
    experiment = read_experiment(spark, data_dir)

    def process_request(request: Row) -> tuple:
        try:
            learner = build_learner(request.algorithm_name, request.hyperparameters)
            return (
                request.config_id,
                "success",
                None,
                *_compute_test_metrics(learner, experiment),
            )
        except Exception as error:
            log.warning("request %s failed: %s", request.config_id, error)
            return (
                request.config_id,
                "error",
                str(error).partition("\n")[0],
                *[None] * len(RATE_EXPRESSIONS),
            )

    return local_table(
        spark,
        map_concurrently(spark, process_request, sorted(requests)),
        RESPONSE_SCHEMA,
    )
