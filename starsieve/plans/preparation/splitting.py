"""Splits, samples and folds, deterministic for a given seed regardless of row order or partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.domain.features import LABEL_COL, SEED
from starsieve.jobs import job
from starsieve.operators.bounded import materialize_summary
from starsieve.operators.splits import (
    class_shares,
    grouped_folds,
    random_split,
    stratified_folds,
    stratified_sample,
    three_way_split,
)
from starsieve.session import materialize
from starsieve.sources.folders import Folder, resolve_output_folder
from starsieve.sources.tables import REQUEST_ID, SIGNAL_ID, read_table


def _read_labels(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return read_table(spark, data_dir, "training_signals").select(
        SIGNAL_ID, *extra_cols, LABEL_COL
    )


def _report_split_proportions(
    df: DataFrame, split_col: str, output_folder: Folder, report_name: str
) -> DataFrame:
    proportions = materialize_summary(
        class_shares(df, split_col, LABEL_COL), "parts and classes"
    )
    with output_folder.publishing(report_name) as version:
        version.write_summary("class_shares.json", proportions)
    return proportions


@job
def split_three_way(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Create a stratified split: 15% for test, 15% of the remainder for validation and the rest for training.

    Counts and proportions per split and class are published as `split_report`.
    """
    split_df = three_way_split(
        _read_labels(spark, data_dir), SIGNAL_ID, LABEL_COL, seed=seed
    )
    proportions = _report_split_proportions(
        split_df, "split", resolve_output_folder(spark, out_dir), "split_report"
    )
    return split_df.join(F.broadcast(proportions), ["split", LABEL_COL]).select(
        SIGNAL_ID, LABEL_COL, "split", "class_pct"
    )


@job
def split_random(
    spark: SparkSession, data_dir: str, test_share: float = 0.3, seed: int = SEED
) -> DataFrame:
    """Randomly split the uploaded requests without stratification, as a fallback for unlabelled data."""
    requests = (
        read_table(spark, data_dir, "uploaded_signals")
        .select(REQUEST_ID, "upload_id")
        .distinct()
    )
    return random_split(materialize(requests), REQUEST_ID, test_share, seed)


@job
def sample_stratified(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fraction: float = 0.3,
    min_per_class: int = 200,
    seed: int = SEED,
) -> DataFrame:
    """Flag a stratified sample for quick experiments, or all signals if a class is too small.

    The class proportions before and after sampling are published as `sample_report`.
    """
    sampled = stratified_sample(
        _read_labels(spark, data_dir),
        SIGNAL_ID,
        LABEL_COL,
        fraction,
        min_per_class,
        seed,
    )
    stages = sampled.select(
        LABEL_COL,
        F.expr(
            "explode(if(in_sample, array('before', 'after'), array('before'))) AS stage"
        ),
    )
    _report_split_proportions(
        stages, "stage", resolve_output_folder(spark, out_dir), "sample_report"
    )
    return sampled.select(SIGNAL_ID, LABEL_COL, "sample_size", "in_sample")


@job
def kfold_stratified(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Assign the signals to shuffled, stratified folds."""
    return stratified_folds(
        _read_labels(spark, data_dir), SIGNAL_ID, LABEL_COL, folds, seed
    )


@job
def kfold_grouped(
    spark: SparkSession,
    data_dir: str,
    group: str = "star_id",
    folds: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Assign the signals to stratified folds, keeping each group (a star by default) in a single fold."""
    fold_assignments = grouped_folds(
        _read_labels(spark, data_dir, group), SIGNAL_ID, LABEL_COL, group, folds, seed
    )
    return fold_assignments.select(SIGNAL_ID, group, LABEL_COL, "fold")
