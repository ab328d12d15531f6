import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starsieve.operators import bounded, splits
from starsieve.operators.splits import (
    grouped_folds,
    holdout_split,
    stratified_folds,
    stratified_sample,
)
from starsieve.plans.preparation.splitting import (
    kfold_grouped,
    kfold_stratified,
    sample_stratified,
    split_random,
    split_three_way,
)
from tests.helpers import read_pandas, to_sorted_rows, to_pandas


def make_labelled_df(spark, negatives, positives):
    return spark.range(negatives + positives).select(
        "id", (F.col("id") < positives).cast("int").alias("label")
    )


def test_holdout_split_is_stratified_and_independent_of_partitioning(
    spark, monkeypatch
):
    df = spark.range(60_000).selectExpr(
        "id",
        "CASE WHEN id < 55 THEN string(int(sqrt(id))) WHEN id % 3 = 0 THEN 'hot' END AS s",
    )
    split_df = holdout_split(df, "id", F.col("s"))
    counts = (
        to_pandas(split_df)
        .fillna("null")
        .groupby("s")
        .split.agg(rows="size", test=lambda assignments: (assignments == "test").sum())
    )
    assert counts.rows.sum() == 60_000
    assert (abs(counts.test - 0.3 * counts.rows) <= 0.5).all()
    assert to_sorted_rows(
        holdout_split(df, "id", F.col("s"), seed=1)
    ) != to_sorted_rows(split_df)

    # With too many strata to broadcast, the split thresholds fall back to a shuffle join.
    monkeypatch.setattr(bounded, "MAX_BROADCAST_ROWS", 2)
    assert to_sorted_rows(
        holdout_split(df.repartition(3, "s"), "id", F.col("s"))
    ) == to_sorted_rows(split_df)


def test_three_way_split_preserves_class_proportions(spark, odd, out):
    split_pdf = to_pandas(split_three_way(spark, odd, out.path))
    assert sorted(split_pdf.signal_id) == sorted(
        read_pandas(odd, "training_signals").signal_id
    )
    counts = pd.crosstab(split_pdf.is_confirmed, split_pdf.split)
    assert (abs(counts.test - 0.15 * counts.sum(axis=1)) <= 0.5).all()
    assert (abs(counts.val - 0.15 * (counts.train + counts.val)) <= 0.5).all()
    class_pct = 100 * counts / counts.sum()
    np.testing.assert_allclose(
        split_pdf.class_pct,
        [class_pct.loc[key] for key in zip(split_pdf.is_confirmed, split_pdf.split)],
    )
    report = out.latest("split_report").read_json("class_shares.json")
    assert {
        (row["is_confirmed"], row["split"]): row["row_count"] for row in report
    } == counts.stack().to_dict()


def test_random_split_does_not_leak_duplicates_across_splits(spark, odd):
    split_pdf = to_pandas(split_random(spark, odd))
    assert sorted(split_pdf.request_id) == sorted(
        set(read_pandas(odd, "uploaded_signals").request_id)
    )
    assert (split_pdf.split == "test").sum() == math.ceil(len(split_pdf) * 3 / 10)


@pytest.mark.parametrize(
    ("negatives", "positives", "size"),
    [
        (2_000, 199, 2_199),
        (700, 200, 400),
        (3_001, 409, 1_023),
        (250, 0, 200),
        (0, 0, 0),
    ],
)
def test_sample_size_accounts_for_minority_class(spark, negatives, positives, size):
    sample = to_pandas(
        stratified_sample(
            make_labelled_df(spark, negatives, positives), "id", "label", 0.3, 200
        )
    )
    assert (sample.sample_size == size).all() and sample.in_sample.sum() == size
    for _, class_rows in sample.groupby("label"):
        assert (
            abs(class_rows.in_sample.sum() - size * len(class_rows) / len(sample)) < 1
        )


def test_sample_report_counts_rows_before_and_after_sampling(spark, small, out):
    sampled_count = sample_stratified(spark, small, out.path).where("in_sample").count()
    report = pd.DataFrame(out.latest("sample_report").read_json("class_shares.json"))
    assert report.groupby("stage").row_count.sum().to_dict() == {
        "before": 1_000,
        "after": sampled_count,
    }


@pytest.mark.parametrize(("negatives", "positives"), [(3, 1), (13, 8), (1_004, 333)])
def test_stratified_fold_sizes_differ_by_at_most_one_row(spark, negatives, positives):
    folds = to_pandas(
        stratified_folds(make_labelled_df(spark, negatives, positives), "id", "label")
    )
    counts = (
        pd.crosstab(folds.label, folds.fold)
        .reindex(columns=range(1, 6), fill_value=0)
        .to_numpy()
    )
    assert counts.sum() == negatives + positives
    assert np.ptp(counts, axis=1).max() <= 1 and np.ptp(counts.sum(axis=0)) <= 1


def test_fold_assignment_is_uncorrelated_with_signal_id(spark, small):
    folds = to_pandas(kfold_stratified(spark, small))
    assert abs(folds.fold.corr(folds.signal_id)) < 0.1


@pytest.mark.parametrize("planned", [splits.MAKE_UPS_PER_TASK, 20])
def test_grouped_folds_balance_uneven_groups(spark, monkeypatch, planned):
    monkeypatch.setattr(splits, "MAKE_UPS_PER_TASK", planned)
    rng = np.random.default_rng(3)
    star_ids = np.repeat(np.arange(600), rng.integers(1, 25, 600))
    pdf = pd.DataFrame(
        {
            "id": np.arange(len(star_ids)),
            "star": star_ids,
            "label": 1 * (rng.random(len(star_ids)) < star_ids / 900),
        }
    )
    df = spark.createDataFrame(pdf).withColumn(
        "star", F.when(F.col("star") >= 100, F.col("star"))
    )
    folds = to_pandas(grouped_folds(df, "id", "label", "star"))
    assert len(folds) == len(pdf) and folds.groupby("star").fold.nunique().max() == 1
    assert folds[folds.star.isna()].fold.nunique() == 5
    counts = pd.crosstab(folds.fold, folds.label)
    assert (abs(counts - counts.mean()) <= 0.01 * counts.sum() + 3 * 24).all(axis=None)


def test_grouped_folds_are_determined_by_seed(spark, odd):
    folds = to_sorted_rows(kfold_grouped(spark, odd))
    assert (
        folds
        == to_sorted_rows(kfold_grouped(spark, odd))
        != to_sorted_rows(kfold_grouped(spark, odd, seed=7))
    )
