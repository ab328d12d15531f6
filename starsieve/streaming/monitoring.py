"""Streaming model monitoring over the prediction log.

A score may be duplicated or arrive days late and must still be counted exactly once, on its event
date. These streams therefore use no watermark: state holds one ID per score and one row per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starsieve.domain.features import LABEL_COL, PROBABILITY_COL
from starsieve.domain.schemas import PREDICTION_LOG_TYPES
from starsieve.functions.confidence import (
    DECISION_THRESHOLD,
    HIGH_CONFIDENCE,
    prediction,
)
from starsieve.jobs import job
from starsieve.operators.metrics import confusion_counts
from starsieve.session import materialize
from starsieve.sources.folders import Folder, resolve_output_folder
from starsieve.sources.score_log import MODEL_NAME, SCORE_ID, valid_scores
from starsieve.streaming.landing import FILES_PER_BATCH, run_stream, read_landing
from starsieve.streaming.ledger import RETAINED_BATCHES, Ledger

MIN_PRECISION = 0.7
MAX_FALSE_POSITIVE_RATE = 0.15
LOW_PROBABILITY = 0.3


def _read_score_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int, labelled: bool
) -> DataFrame:
    log_df = read_landing(
        spark, data_dir, "prediction_log", PREDICTION_LOG_TYPES, files_per_batch
    )
    return (
        valid_scores(log_df, labelled)
        .select(SCORE_ID, MODEL_NAME, LABEL_COL, PROBABILITY_COL, "scored_at")
        .dropDuplicates([SCORE_ID])
    )


def _upsert_aggregates(
    aggregates_df: DataFrame,
    keys: Sequence[str],
    folder: Folder,
    follow: bool,
    retained_batches: int,
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into the job's `table`, and return that table.

    Each batch writes only changed rows. Values are cumulative, so only the latest row per key is kept.
    """

    def get_latest_records(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(F.max_by(F.struct(*df.columns), "batch_id").alias("row"))
            .select("row.*")
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize even on replay: Spark commits a batch's state only if the batch is computed.
        table.append(
            materialize(batch_df).withColumn(
                "batch_id", F.lit(batch_id).cast("bigint")
            ),
            batch_id,
        )

    schema = StructType([*aggregates_df.schema, StructField("batch_id", LongType())])
    table = Ledger(folder / "table", schema, get_latest_records, retained_batches)
    run_stream(
        aggregates_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        folder,
        follow,
    )
    return get_latest_records(table.read()).drop("batch_id")


@job
def stream_prediction_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
    retained_batches: int = RETAINED_BATCHES,
) -> DataFrame:
    """Keep running totals of each model's planet and non-planet predictions."""
    is_planet = prediction(F.col(PROBABILITY_COL))
    totals_df = (
        _read_score_stream(spark, data_dir, files_per_batch, labelled=False)
        .groupBy(MODEL_NAME)
        .agg(
            F.count("*").alias("total_predictions"),
            F.sum(is_planet).alias("planet_predictions"),
            F.sum(1 - is_planet).alias("non_planet_predictions"),
            (100 * F.avg(is_planet)).alias("planet_pct"),
            F.max("scored_at").alias("last_scored_at"),
        )
    )
    folder = resolve_output_folder(spark, out_dir) / "streams/prediction_stats"
    return _upsert_aggregates(totals_df, [MODEL_NAME], folder, follow, retained_batches)


@job
def stream_monitor_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
    retained_batches: int = RETAINED_BATCHES,
) -> DataFrame:
    """Track each model's daily error rates, and alert on low precision or a high false positive rate."""
    probability = F.col(PROBABILITY_COL)
    label = F.col(LABEL_COL)
    daily_metrics_df = (
        _read_score_stream(spark, data_dir, files_per_batch, labelled=True)
        .groupBy(MODEL_NAME, F.col("scored_at").cast("date").alias("score_date"))
        .agg(
            *confusion_counts(probability >= DECISION_THRESHOLD, label, 1 - label),
            F.avg(F.when(probability > HIGH_CONFIDENCE, label)).alias(
                "high_confidence_precision"
            ),
            F.count_if((probability < LOW_PROBABILITY) & (label == 1)).alias(
                "low_confidence_misses"
            ),
        )
        .selectExpr(
            MODEL_NAME,
            "score_date",
            "tn + fp + fn + tp AS labelled_rows",
            "try_divide(tp, tp + fp) AS precision",
            "try_divide(fp, fp + tn) AS false_positive_rate",
            "try_divide(fn, fn + tp) AS false_negative_rate",
            "high_confidence_precision",
            "low_confidence_misses",
        )
    )
    alerts = {
        "precision_alert": F.col("precision") < MIN_PRECISION,
        "false_positive_alert": F.col("false_positive_rate") > MAX_FALSE_POSITIVE_RATE,
    }
    daily_metrics_df = daily_metrics_df.withColumns(
        {
            name: F.coalesce(condition, F.lit(False))
            for name, condition in alerts.items()
        }
    )
    folder = resolve_output_folder(spark, out_dir) / "streams/monitor_alerts"
    return _upsert_aggregates(
        daily_metrics_df, [MODEL_NAME, "score_date"], folder, follow, retained_batches
    )
