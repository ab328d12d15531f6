import numpy as np
import pandas as pd
import pytest

from starsieve.jobs import all_jobs
from starsieve.operators import isotonic
from starsieve.operators.isotonic import fit_isotonic_rates
from starsieve.operators.metrics import (
    approximate_auc_metrics,
    is_at_least_half,
    operating_points,
    summarize_points,
)
from starsieve.plans.evaluation.distribution import calibrate_scores
from tests.helpers import (
    average_precision,
    read_pandas,
    roc_auc,
    run_sql,
    to_pandas,
    write_tables,
)


def make_labelled_scores(**models: np.ndarray) -> pd.DataFrame:
    """Attach random labels to each model's scores, with higher-ranked scores more likely to be positive."""
    rng = np.random.default_rng(8)
    scores = pd.concat(
        pd.DataFrame({"model": name, "planet_probability": values})
        for name, values in models.items()
    )
    return scores.assign(
        is_confirmed=1
        * (
            rng.random(len(scores))
            < scores.groupby("model").planet_probability.rank(pct=True) ** 3
        )
    )


def brute_force_isotonic(positives: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit isotonic regression with the max-min formula over the positive rates of intervals containing each point."""
    positives = np.append(0, np.cumsum(positives))
    counts = np.append(0, np.cumsum(counts))
    fitted = np.zeros(len(counts) - 1)
    for start in range(len(fitted)):
        rates = (positives[start + 1 :] - positives[start]) / (
            counts[start + 1 :] - counts[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(rates[::-1])[::-1]
        )
    return fitted


@pytest.mark.parametrize("slices", [None, 9])
def test_auc_metrics_match_reference_with_tied_scores(spark, slices):
    rng = np.random.default_rng(9)
    scores = make_labelled_scores(
        smooth=rng.random(900), coarse=rng.random(900).round(1), flat=np.full(50, 0.5)
    )
    scores = pd.concat(
        [scores, scores[scores.is_confirmed == 1].assign(model="one class")]
    )
    points_df = operating_points(
        spark.createDataFrame(scores), ["model"], slices=slices
    )
    for row in summarize_points(points_df, ["model"], is_at_least_half()).collect():
        labels, values = scores[scores.model == row.model][
            ["is_confirmed", "planet_probability"]
        ].T.to_numpy()
        aucs = (
            (0, 0)
            if row.model == "one class"
            else (roc_auc(labels, values), average_precision(labels, values))
        )
        assert (
            row.roc_auc,
            row.average_precision,
            row.accuracy,
        ) == pytest.approx((*aucs, np.mean((values >= 0.5) == labels)))


def test_approximate_auc_metrics_are_accurate_across_score_distributions(spark):
    rng = np.random.default_rng(10)
    uniform = rng.random(60_000)
    scores_df = spark.createDataFrame(
        make_labelled_scores(
            spread=uniform,
            tight=0.7 + uniform * 1e-9,
            tied=np.where(uniform < 0.8, 0, uniform),
        )
    )
    exact_metrics = {
        row.model: row
        for row in summarize_points(
            operating_points(scores_df, ["model"]), ["model"], is_at_least_half()
        ).collect()
    }
    for row in approximate_auc_metrics(scores_df, ["model"]).collect():
        assert row.roc_auc == pytest.approx(
            exact_metrics[row.model].roc_auc, abs=0.0002
        )
        assert row.average_precision == pytest.approx(
            exact_metrics[row.model].average_precision, abs=0.004
        )


@pytest.mark.parametrize("points_per_slice", [isotonic.POINTS_PER_SLICE, 140])
def test_isotonic_fit_pools_across_slices(spark, monkeypatch, points_per_slice):
    monkeypatch.setattr(isotonic, "POINTS_PER_SLICE", points_per_slice)
    monkeypatch.setattr(isotonic, "SLICES_PER_MERGE", 2)
    rng = np.random.default_rng(11)
    x = np.linspace(0, 1, 300)
    counts = rng.integers(1, 6, 300)
    trends = {"rising": x, "falling": 1 - x, "wavy": (1 + np.sin(20 * x)) / 2}
    points = pd.concat(
        pd.DataFrame(
            {"key": key, "x": x, "hits": rng.binomial(counts, p), "rows": counts}
        )
        for key, p in trends.items()
    )
    actual = to_pandas(fit_isotonic_rates(spark.createDataFrame(points), "key"))
    assert len(actual) == len(points)
    for _, group in actual.sort_values("x").groupby("key"):
        np.testing.assert_allclose(
            group.fitted, brute_force_isotonic(group.hits, group.rows)
        )


def test_calibration_uses_each_held_out_score_once(spark, odd):
    scores = (
        run_sql(odd, "valid_scores")
        .to_pandas()
        .query("is_confirmed in (0, 1) and eval_set != 'train'")
    )
    points = scores.groupby(["model_name", "planet_probability"]).is_confirmed.agg(
        ["sum", "count"]
    )
    actual = (
        to_pandas(calibrate_scores(spark, odd))
        .set_index(points.index.names)
        .sort_index()
    )
    assert actual.score_count.equals(points["count"])
    for model, group in points.groupby("model_name"):
        np.testing.assert_allclose(
            actual.calibrated_probability[model],
            brute_force_isotonic(group["sum"], group["count"]),
        )


@pytest.mark.parametrize(
    "name",
    [name for name, job in all_jobs().items() if ".evaluation." in job.__module__],
)
def test_evaluation_is_empty_when_all_predictions_failed(spark, tiny, tmp_path, name):
    log = read_pandas(tiny, "prediction_log").assign(
        planet_probability=-1.0, is_confirmed=np.int32(1)
    )
    assert all_jobs()[name](spark, write_tables(tmp_path, prediction_log=log)).isEmpty()
