import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from starsieve.models import examples, instalments
from starsieve.models.adaboost import AdaBoost
from starsieve.models.ensembles import fit_blend, load_model, save_model
from starsieve.models.experiment import Experiment
from starsieve.models.extra_trees import ExtraTrees
from starsieve.models.mllib_trees import BoostedTrees, RandomForest
from starsieve.models.svm import SupportVectorMachine
from starsieve.plans.training.candidates import (
    classify_three_way,
    pseudo_label_candidates,
)
from starsieve.plans.training.requests import build_learner, train_from_configs
from starsieve.plans.training.validation import (
    cross_mission_validation,
    cross_validate_model,
)
from starsieve.sources.tables import read_signals
from tests.helpers import (
    average_precision,
    read_pandas,
    roc_auc,
    to_pandas,
    write_tables,
)


def held_out_auc(
    predictions: pd.DataFrame, score_col: str = "planet_probability"
) -> float:
    test_pdf = predictions[predictions.split == "test"]
    return roc_auc(test_pdf.is_confirmed, test_pdf[score_col])


def make_experiment(spark, **columns) -> Experiment:
    pdf = pd.DataFrame(columns).rename_axis("id").reset_index().assign(split="train")
    return Experiment.on_split(
        spark.createDataFrame(pdf),
        "id",
        [name for name in columns if name != "is_confirmed"],
    )


def test_adaboost_stops_early_on_perfect_or_chance_level_stump(spark):
    separable = make_experiment(
        spark, x=[1.0, 2.0, 3.0, 4.0], is_confirmed=[1, 1, 0, 0]
    )
    assert AdaBoost(50).fit(separable.train).stumps == [(0, 2.0, 1, 0, 0.0, 1.0)]
    non_separable = make_experiment(spark, x=[1.0] * 4, is_confirmed=[1, 1, 0, 0])
    assert AdaBoost(50).fit(non_separable.train).stumps == []


@pytest.mark.parametrize(
    "learner",
    [
        ExtraTrees(3, 20, min_leaf_rows=1, trees_per_instalment=2),
        RandomForest(3, 20, min_leaf_rows=1, bootstrap=False, trees_per_instalment=2),
    ],
)
def test_batched_training_grows_full_trees_or_raises_over_node_limit(
    spark, out, monkeypatch, learner
):
    experiment = make_experiment(spark, x=np.arange(8.0), is_confirmed=[0, 1] * 4)
    # The node limit allows two fully grown trees (one leaf per row), but not three.
    monkeypatch.setattr(instalments, "MAX_SHIPPED_NODES", 30)
    save_model(learner.fit(experiment.train), out)
    forest = load_model(out)
    scored = to_pandas(forest.score(experiment.rows, "p"))
    assert forest.trees == [2, 1] and scored.p.tolist() == scored.is_confirmed.tolist()
    if isinstance(learner, RandomForest):
        assert forest.importances == [1] and forest.class_probabilities(
            experiment.rows, "p"
        ).first().p == [1, 0]

    monkeypatch.setattr(instalments, "MAX_SHIPPED_NODES", 29)
    with pytest.raises(ValueError, match="over 29 nodes"):
        learner.fit(experiment.train)


def test_balanced_weights_equalize_class_contributions(spark):
    imbalanced = make_experiment(
        spark, x=[0.0] * 10 + [1.0] * 10, is_confirmed=[0] * 18 + [1] * 2
    )
    weights = imbalanced.train.balanced_weights()
    assert weights == pytest.approx((20 / 36, 5))
    for learner in (RandomForest(2, 1, bootstrap=False), ExtraTrees(2, 1, bins=2)):
        scores = to_pandas(
            replace(learner, class_weights=weights)
            .fit(imbalanced.train)
            .score(imbalanced.rows, "p")
        ).p
        assert scores.tolist() == pytest.approx([0] * 10 + [9 / 13] * 10)
    assert AdaBoost(1, class_weights=weights).fit(imbalanced.train).stumps[0][
        2:5
    ] == pytest.approx((0, 1, 2 / 9))


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_produces_probabilities(spark, label):
    experiment = make_experiment(spark, x=np.arange(12.0), is_confirmed=[label] * 12)
    for learner in (
        RandomForest(3, 2),
        BoostedTrees(2, 2),
        ExtraTrees(3, 2),
        AdaBoost(5),
    ):
        scores = to_pandas(learner.fit(experiment.train).score(experiment.rows, "p")).p
        assert (scores.round() == label).all()


def test_blend_is_fitted_only_on_out_of_fold_probabilities(spark):
    rng = np.random.default_rng(12)
    noise = make_experiment(
        spark,
        x=rng.random(300),
        y=rng.random(300),
        is_confirmed=rng.integers(0, 2, 300),
    )
    overfitting_learners = {
        "forest": RandomForest(trees=5, max_depth=14, min_leaf_rows=1, bootstrap=False)
    }
    assert abs(fit_blend(overfitting_learners, noise.train, "id").weights[0]) < 1


def test_cross_validation_scores_every_row_once(spark, large):
    metrics = {row.metric: row for row in cross_validate_model(spark, large).collect()}
    assert list(metrics) == ["accuracy", "precision", "recall", "f1", "roc_auc"]
    assert metrics["roc_auc"].mean_value >= 0.85 and metrics["f1"].scored_rows == 10_000
    assert metrics["f1"].std_value == pytest.approx(np.std(metrics["f1"].fold_values))


def test_model_generalizes_to_held_out_mission(spark, large, tmp_path):
    scored = (
        to_pandas(cross_mission_validation(spark, large))
        .set_index("signal_id")
        .sort_index()
    )
    assert roc_auc(scored.is_confirmed, scored.planet_probability) >= 0.75

    # Check for label leakage: changing the held-out mission's labels must not affect the predictions.
    signals = read_pandas(large, "training_signals")
    signals.loc[signals.dataset_source == "toi", "is_confirmed"] = 1
    rescored = to_pandas(
        cross_mission_validation(
            spark, write_tables(tmp_path, training_signals=signals)
        )
    )
    assert (
        rescored.set_index("signal_id")
        .sort_index()
        .planet_probability.equals(scored.planet_probability)
    )


@pytest.mark.parametrize(
    ("algorithm", "settings", "complaint"),
    [
        ("Random_Forest", "{}", "unknown algorithm"),
        ("svm", None, "JSON object"),
        ("svm", "[1]", "JSON object"),
        ("svm", '{"C": 1,', "not valid JSON"),
        ("svm", '{"C": NaN}', "positive number"),
        ("svm", '{"kernel": "poly"}', "one of"),
        ("random_forest", '{"n_estimators": true}', "positive number"),
        ("random_forest", '{"n_estimators": 2.5}', "whole number"),
        ("random_forest", '{"bootstrap": 1}', "one of"),
        ("random_forest", '{"min_samples_split": 10}', "cannot be honoured"),
        ("boosted_trees", '{"max_depth": 31}', "at most 30"),
        ("boosted_trees", '{"subsample": 1.5}', "at most 1"),
    ],
)
def test_invalid_config_raises_descriptive_error(algorithm, settings, complaint):
    with pytest.raises(ValueError, match=complaint):
        build_learner(algorithm, settings)


def test_invalid_configs_do_not_block_valid_configs(spark, small):
    assert build_learner("svm", '{"gamma": 2, "note": []}') == SupportVectorMachine(
        1.0, "rbf", 2.0
    )
    results = to_pandas(train_from_configs(spark, small)).set_index("config_id")
    succeeded = results.status == "success"
    assert list(results.index[succeeded]) == [1, 2, 3, 4]
    assert results.message.isna().equals(succeeded) and results.f1.notna().equals(
        succeeded
    )
    assert (
        results.accuracy.loc[:3]
        > 1 - read_pandas(small, "training_signals").is_confirmed.mean()
    ).all()


def test_three_way_classifier_beats_baseline_and_exports_predictions(spark, large, out):
    classified = to_pandas(classify_three_way(spark, large, out.path))
    test_pdf = classified[classified.split == "test"]
    true_classes = test_pdf.label.map(
        {0: "False Positive", 1: "Planet Candidate", 2: "Confirmed Exoplanet"}
    )
    assert (
        test_pdf.classification == true_classes
    ).mean() >= true_classes.value_counts(normalize=True).max() + 0.1
    assert (classified.split == "unlabelled").equals(
        classified.label.isna()
    ) and classified.confidence.between(1 / 3, 1).all()
    export_df = spark.read.csv(
        (out.latest("classified_koi") / "csv").path,
        header=True,
        multiLine=True,
        escape='"',
    )
    assert export_df.columns == [
        *read_pandas(large, "koi_catalog"),
        "classification",
        "confidence",
    ]
    assert out.latest("classification_status").read_json("status.json") == {
        "status": "completed",
        "rows_processed": export_df.count(),
    }


def test_only_high_confidence_candidates_are_pseudo_labelled(spark, small, out):
    candidates = to_pandas(pseudo_label_candidates(spark, small, out.path))
    labelled = candidates.dropna()
    assert candidates.pseudo_label.notna().equals(
        abs(candidates.first_probability - 0.5) > 0.3
    )
    assert 0 < len(labelled) < len(candidates) and labelled.pseudo_label.equals(
        labelled.first_probability.round()
    )
    metrics = out.latest("pseudo_labelling").read_json("settled_toi_metrics.json")
    assert len(metrics) == 2 and all(
        model_metrics["test"]["roc_auc"] > 0.75 for model_metrics in metrics.values()
    )


def test_linear_svm_converges_quickly_on_correlated_features(spark):
    rng = np.random.default_rng(21)
    latent_factors = rng.normal(size=(4_000, 12))
    features = (latent_factors * np.geomspace(1, 0.003, 12)) @ rng.normal(size=(12, 12))
    labels = np.sign(latent_factors.sum(axis=1) + rng.normal(0, 2, 4_000))
    columns = {f"x{i}": column for i, column in enumerate(features.T)}
    train = make_experiment(
        spark, is_confirmed=(labels > 0).astype(int), **columns
    ).train
    model = SupportVectorMachine(cost=100, kernel="linear").fit(train)
    scaled = model.kernel.apply(features)

    def objective(coefs: np.ndarray) -> float:
        return (
            coefs[1:] @ coefs[1:] / 2
            + 100 * np.maximum(0, 1 - labels * (scaled @ coefs[1:] + coefs[0])).sum()
        )

    fitted_coefs = np.array([model.intercept, *model.weights])
    directions = np.linalg.svd(
        np.column_stack([np.ones(4_000), scaled]), full_matrices=False
    ).Vh
    perturbed_coefs = [
        fitted_coefs + step * direction
        for direction in directions
        for step in (-1, -0.1, -0.01, 0.01, 0.1, 1)
    ]
    assert objective(fitted_coefs) <= min(map(objective, perturbed_coefs)) * (1 + 1e-4)
    assert model.iterations < 50
