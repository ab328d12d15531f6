"""Classification metrics for many models and datasets at once.

The input has one row per score, with `is_confirmed` (0 or 1), `planet_probability` and the
grouping keys. It is first aggregated to one row per distinct score, so tied scores share a
threshold and, unlike in MLlib's evaluator, no binning is applied.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from starsieve.domain.features import LABEL_COL, PROBABILITY_COL
from starsieve.functions.confidence import DECISION_THRESHOLD
from starsieve.functions.numbers import array_from_sql
from starsieve.operators.bounded import collect_bounded, for_sketching
from starsieve.operators.cumulative import with_running_totals

CONFUSION_COUNT_COLUMNS = ("tn", "fp", "fn", "tp")
RATE_EXPRESSIONS = {
    "accuracy": "try_divide(tp + tn, tp + tn + fp + fn)",
    "precision": "try_divide(tp, tp + fp)",
    "recall": "try_divide(tp, tp + fn)",
    "f1": "try_divide(2 * tp, 2 * tp + fp + fn)",
}
AUC_METRICS = ("roc_auc", "average_precision")

# Approximate AUC metrics bucket the scores by this many quantiles of each group's positives.
SCORE_QUANTILES = 4_000
SCORE_SKETCH_ACCURACY = 20_000
# Each pass sends the quantiles of about this many groups (8 MB) to the executors. More groups need more passes.
GROUPS_PER_PASS = 250


def confusion_counts(
    predicted: Column, positives: Column, negatives: Column
) -> list[Column]:
    """Build the tn, fp, fn and tp aggregates from per-row counts of positives and negatives."""
    cells = (
        (~predicted, negatives),
        (predicted, negatives),
        (~predicted, positives),
        (predicted, positives),
    )
    return [
        F.sum(F.when(condition, count).otherwise(0)).alias(name)
        for name, (condition, count) in zip(CONFUSION_COUNT_COLUMNS, cells)
    ]


def with_rates(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and f1 to confusion counts; an undefined rate is 0."""
    return counts.selectExpr(
        "*",
        *(f"coalesce({rate}, 0) AS {name}" for name, rate in RATE_EXPRESSIONS.items()),
    )


def threshold_metrics(
    scores: DataFrame, keys: Sequence[Column | str], predicted: Column
) -> DataFrame:
    """Compute confusion counts and rates per group with a single partial aggregation."""
    label = F.col(LABEL_COL)
    return with_rates(
        scores.groupBy(*keys).agg(*confusion_counts(predicted, label, 1 - label))
    )


def operating_points(
    scores: DataFrame,
    keys: Sequence[str],
    score_col: str = PROBABILITY_COL,
    slices: int | None = None,
) -> DataFrame:
    """Return one row per group and distinct score, with the score as `threshold`.

    `positives` and `negatives` count rows with exactly that score; `tp` and `fp` count rows with
    at least that score; `total_positives` and `total_negatives` are the group totals.
    """
    score_counts = scores.groupBy(*keys, F.col(score_col).alias("threshold")).agg(
        F.count_if(F.col(LABEL_COL) == 1).alias("positives"),
        F.count_if(F.col(LABEL_COL) == 0).alias("negatives"),
    )
    totals = with_running_totals(
        score_counts, keys, [F.desc("threshold")], ["positives", "negatives"], slices
    )
    return totals.withColumnsRenamed(
        {"running_positives": "tp", "running_negatives": "fp"}
    )


def _build_auc_aggregates(precision_sql: str = "tp / (tp + fp)") -> list[Column]:
    """Build ROC-AUC and average precision aggregates over operating points; both are 0 for a single class."""
    auc_exprs = (
        "sum(negatives * (tp - positives / 2)) / (double(sum(positives)) * sum(negatives))",
        f"sum(positives * ({precision_sql})) / sum(positives)",
    )
    has_both_classes = "sum(positives) > 0 AND sum(negatives) > 0"
    return [
        F.expr(f"if({has_both_classes}, least({expr}, 1), 0) AS {name}")
        for name, expr in zip(AUC_METRICS, auc_exprs)
    ]


def summarize_points(
    points: DataFrame, keys: Sequence[str], predicted: Column
) -> DataFrame:
    """Compute confusion counts, rates and AUC metrics per group; `predicted` is a condition on `threshold`."""
    counts = confusion_counts(predicted, F.col("positives"), F.col("negatives"))
    return with_rates(
        points.groupBy(*keys).agg(*counts, *_build_auc_aggregates())
    ).select(*keys, *CONFUSION_COUNT_COLUMNS, *RATE_EXPRESSIONS, *AUC_METRICS)


def is_at_least_half() -> Column:
    """Return the evaluation decision rule, which classifies a probability of exactly 0.5 as positive."""
    return F.col("threshold") >= DECISION_THRESHOLD


def is_above_half() -> Column:
    """Return the training decision rule, which classifies a probability of exactly 0.5 as negative."""
    return F.col("threshold") > DECISION_THRESHOLD


def classification_metrics(
    scores: DataFrame, keys: Sequence[str], predicted: Column
) -> DataFrame:
    return summarize_points(operating_points(scores, keys), keys, predicted)


def curve_points(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ROC and precision-recall curve points for the groups that have both classes."""
    return points.where("total_positives > 0 AND total_negatives > 0").selectExpr(
        *keys,
        "threshold",
        "tp",
        "fp",
        "tp / total_positives AS recall",
        "fp / total_negatives AS false_positive_rate",
        "tp / (tp + fp) AS precision",
        "total_positives / (total_positives + total_negatives) AS baseline",
    )


def with_f1_rank(metrics: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
    f1_window = Window.partitionBy(*partition_cols).orderBy(F.desc("f1"), "model_name")
    return metrics.withColumn("f1_rank", F.row_number().over(f1_window))


def best_model_gap(metrics: DataFrame, quality_col: str) -> DataFrame:
    """Compute the drop in f1, precision and recall from the best model on 'good' rows to the best on 'bad'."""
    best_models = with_f1_rank(metrics, [quality_col]).where("f1_rank = 1")
    unpivoted = best_models.unpivot(
        [quality_col, "model_name"], ["f1", "precision", "recall"], "metric", "value"
    )
    aggregates = [
        F.max(F.when(F.col(quality_col) == quality, F.col(input_col))).alias(
            f"{quality}_{suffix}"
        )
        for suffix, input_col in (("model", "model_name"), ("value", "value"))
        for quality in ("good", "bad")
    ]
    return (
        unpivoted.groupBy("metric")
        .agg(*aggregates)
        .dropna()
        .selectExpr(
            "*",
            "good_value - bad_value AS difference",
            "try_divide(100 * (good_value - bad_value), good_value) AS drop_pct",
        )
    )


def _bucketize_score(scores: DataFrame, keys: Sequence[str]) -> Column:
    """Return a bucket index increasing with the score: odd at a quantile of any group's positives, even in between."""
    levels = array_from_sql(
        f"{step / SCORE_QUANTILES}d" for step in range(SCORE_QUANTILES + 1)
    )
    positives = for_sketching(scores.where(F.col(LABEL_COL) == 1))
    sketches = positives.groupBy(*keys).agg(
        F.percentile_approx(PROBABILITY_COL, levels, SCORE_SKETCH_ACCURACY).alias(
            "cuts"
        )
    )
    boundaries = np.unique(
        [
            row.cuts
            for row in collect_bounded(
                sketches, "groups of scores", 4 * GROUPS_PER_PASS
            )
        ]
    )

    def find_buckets(probabilities):
        return pa.array(
            sum(
                np.searchsorted(boundaries, probabilities.to_numpy(), side)
                for side in ("left", "right")
            )
        )

    return F.arrow_udf(find_buckets, LongType())(PROBABILITY_COL)


def approximate_auc_metrics(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact class counts and approximate AUC metrics per group, without shuffling the scores.

    Scores are aggregated into buckets: one per approximate quantile of the positives, which keeps
    heavy ties exact, and one per interval in between. An interval holds at most about 1/3,000 of
    the positives regardless of the score distribution. This bounds the error by 0.0002 for
    ROC-AUC and 0.004 for average precision.
    """
    num_passes = scores.select(*keys).distinct().count() // GROUPS_PER_PASS + 1
    batches = (
        scores.where(F.pmod(F.xxhash64(*keys), F.lit(num_passes)) == i)
        for i in range(num_passes)
    )
    return reduce(
        DataFrame.unionByName, (_compute_bucketed_auc(batch, keys) for batch in batches)
    )


def _compute_bucketed_auc(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    bucket_counts = (
        scores.withColumn("cell", _bucketize_score(scores, keys))
        .groupBy(*keys, "cell")
        .agg(
            F.count_if(F.col(LABEL_COL) == 1).alias("positives"),
            F.count_if(F.col(LABEL_COL) == 0).alias("negatives"),
            (F.min(PROBABILITY_COL) == F.max(PROBABILITY_COL)).alias("tied"),
        )
    )
    points = with_running_totals(
        bucket_counts, keys, [F.desc("cell")], ["positives", "negatives"], slices=1
    )
    points = points.withColumnsRenamed(
        {"running_positives": "tp", "running_negatives": "fp"}
    )
    midpoint_precision = (
        "(tp - (positives - 1) / 2) / (tp - (positives - 1) / 2 + fp - negatives / 2)"
    )
    return points.groupBy(*keys).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        *_build_auc_aggregates(f"if(tied, tp / (tp + fp), {midpoint_precision})"),
    )
