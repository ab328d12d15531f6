"""Streaming inference on uploaded signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.domain.features import PROBABILITY_COL
from starsieve.domain.schemas import UPLOAD_TYPES
from starsieve.functions.confidence import build_prediction_columns
from starsieve.functions.numbers import finite_or_null, flag
from starsieve.jobs import job
from starsieve.models.released import load_models
from starsieve.models.saved import BEST_MODEL
from starsieve.operators.cleaning import nullify_out_of_range
from starsieve.sources.folders import resolve_output_folder
from starsieve.sources.tables import REQUEST_ID
from starsieve.streaming.landing import FILES_PER_BATCH, run_stream, read_landing

# Plausible range for each measurement; both bounds are exclusive.
PLAUSIBLE_RANGES = {
    "orbital_period": (0, 10_000),
    "planet_radius": (0, 50),
    "equilibrium_temp": (0, 5_000),
    "insolation_flux": (0, 10_000),
    "stellar_temp": (2_000, 10_000),
    "stellar_radius": (0, 100),
    "stellar_mass": (0, 10),
}


@job
def stream_score_uploads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
    model_dir: str | None = None,
) -> DataFrame:
    """Nullify out-of-range values in new uploads, score them, and append one prediction per request.

    Duplicate requests can arrive at any time, so deduplication uses no watermark. Scoring runs
    first because it is a narrow transformation that leaves a few columns to shuffle instead of fifty.
    """
    models = load_models(spark, model_dir or data_dir)
    uploads_df = read_landing(
        spark, data_dir, "uploaded_signals", UPLOAD_TYPES, files_per_batch
    )
    out_of_range_count = sum(
        flag(
            (finite_or_null(F.col(name)) <= low) | (finite_or_null(F.col(name)) >= high)
        )
        for name, (low, high) in PLAUSIBLE_RANGES.items()
    )
    cleaned_df = nullify_out_of_range(
        uploads_df.withColumn("blanked_values", out_of_range_count), PLAUSIBLE_RANGES
    )
    scored_df = models.score(
        models.vectorize(cleaned_df, [REQUEST_ID, "sent_at", "blanked_values"]),
        BEST_MODEL,
    ).drop("vector")
    predictions_df = scored_df.dropDuplicates([REQUEST_ID]).withColumns(
        build_prediction_columns(F.col(PROBABILITY_COL))
    )

    folder = resolve_output_folder(spark, out_dir) / "streams/scored_uploads"
    output_path = (folder / "predictions").path
    run_stream(
        predictions_df.writeStream.format("parquet").option("path", output_path),
        folder,
        follow,
    )
    return spark.read.schema(predictions_df.schema).parquet(output_path)
