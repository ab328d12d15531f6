"""Test scores that fall exactly on a threshold against hand-calculated results."""

from datetime import datetime

import pandas as pd
import pytest

from starsieve.plans.evaluation.combining import model_agreement, soft_vote
from starsieve.plans.evaluation.distribution import confidence_buckets, score_box_stats
from tests.helpers import assert_same_rows, write_tables


@pytest.fixture
def log_of(tmp_path):
    def write_prediction_log(labels: list[int], **models: list[float]) -> str:
        rows = [
            (object_id, name, label, probability)
            for name, probabilities in models.items()
            for object_id, (label, probability) in enumerate(zip(labels, probabilities))
        ]
        log = pd.DataFrame(
            rows,
            columns=["object_id", "model_name", "is_confirmed", "planet_probability"],
        )
        log = log.assign(
            score_id=log.index, eval_set="test", scored_at=datetime(2025, 3, 1)
        )
        return write_tables(
            tmp_path, prediction_log=log.astype({"scored_at": "datetime64[us]"})
        )

    return write_prediction_log


def test_confidence_buckets(spark, log_of):
    data_dir = log_of([0] * 7, a=[0.0, 0.2, 0.4, 0.5, 0.6, 0.8, 1.0])
    assert_same_rows(
        confidence_buckets(spark, data_dir), [("a", 7, 0.5, 1, 1, 3, 1, 1, 1)]
    )


def test_soft_vote_predicts_negative_on_tie_and_uses_top_four_models(spark, log_of):
    data_dir = log_of(
        [0, 1, 1],
        a=[0.1, 0.9, 0.9],
        b=[0.7, 0.8],
        c=[0.8, 0.9],
        d=[0.4, 0.6],
        worst=[1.0, 0.0],
    )
    assert_same_rows(soft_vote(spark, data_dir), [(0, 0.5, 0), (1, 0.8, 1)])


def test_cohens_kappa(spark, log_of):
    data_dir = log_of([0] * 4, a=[0.9, 0.9, 0.5, 0.1], b=[0.9, 0.5, 0.1, 0.1], c=[0.51])
    expected = [
        ("a", "b", 4, 0.75, 0.5),
        ("a", "c", 1, 1.0, None),
        ("b", "c", 1, 1.0, None),
    ]
    assert_same_rows(model_agreement(spark, data_dir), expected)


def test_score_on_iqr_fence_is_not_outlier(spark, log_of):
    data_dir = log_of([0] * 6, a=[0.05, 0.2, 0.25, 0.3, 0.5, 0.7])
    expected = [
        ("a", 0, 5, 0.2, 0.25, 0.3, 0.05, 0.3, 1),
        ("a", 1, 1, 0.7, 0.7, 0.7, 0.7, 0.7, 0),
    ]
    assert_same_rows(score_box_stats(spark, data_dir), expected)
