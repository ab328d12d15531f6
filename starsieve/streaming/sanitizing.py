"""Incrementally update the sanitized KOI table from catalogue rows that may arrive out of order.

Streaming state holds the minimum row ID per star, so a batch is validated without reading earlier
data. Its rows are appended to a segment log with their original values and any reject reason.
A star's valid first row stays in the table until a row with a smaller ID arrives and supersedes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.domain.catalogs import KOI, ROW_ID_COL
from starsieve.domain.schemas import KOI_TYPES, to_ddl
from starsieve.jobs import job
from starsieve.operators.cleaning import (
    DUPLICATE_REASON,
    REJECT_REASON_COL,
    flag_first_per_key,
    first_rule_violation,
)
from starsieve.session import materialize
from starsieve.sources.folders import Folder, resolve_output_folder
from starsieve.streaming.landing import FILES_PER_BATCH, run_stream, read_landing
from starsieve.streaming.ledger import RETAINED_BATCHES, Ledger

OUTPUT_PATH = "streams/sanitized_koi"
VALIDATED_SCHEMA = to_ddl(KOI_TYPES | {REJECT_REASON_COL: "string"})


def _with_top_row_markers(stream_df: DataFrame) -> DataFrame:
    """Union the input with one marker row per star, holding only its minimum row ID in `leading_row`."""
    markers_df = (
        stream_df.groupBy(KOI.key)
        .agg(F.min(ROW_ID_COL).alias("leading_row"))
        .select("leading_row")
    )
    return stream_df.unionByName(markers_df, allowMissingColumns=True)


def _validate_batch(batch_df: DataFrame) -> DataFrame:
    records_df = batch_df.where("leading_row IS NULL").drop("leading_row")
    markers_df = batch_df.where("leading_row IS NOT NULL").selectExpr(
        f"leading_row AS {ROW_ID_COL}", "true AS leads"
    )
    violation = first_rule_violation(records_df, KOI, KOI.resolve(records_df.columns))
    reason = F.when(F.col("leads"), violation).otherwise(DUPLICATE_REASON)
    return (
        records_df.join(markers_df, ROW_ID_COL, "left")
        .withColumn(REJECT_REASON_COL, reason)
        .drop("leads")
    )


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return each invalid, duplicate or superseded row seen so far, once, with its original values.

    Reject reasons match the batch sanitizer: an invalid row that was later superseded is a duplicate.
    """
    validated_df = Ledger(
        Folder(spark, str(out_dir)) / OUTPUT_PATH / "table", VALIDATED_SCHEMA
    ).read()
    reason = F.when(F.col("is_first"), F.col(REJECT_REASON_COL)).otherwise(
        DUPLICATE_REASON
    )
    return (
        flag_first_per_key(validated_df, F.col(KOI.key), ROW_ID_COL)
        .withColumn(REJECT_REASON_COL, reason)
        .drop("is_first")
        .dropna(subset=REJECT_REASON_COL)
    )


@job
def stream_sanitize_koi(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
    retained_batches: int = RETAINED_BATCHES,
) -> DataFrame:
    """Merge new KOI rows into the sanitized table, and return that table's validated columns.

    The resulting rows match those kept by the batch sanitizer, regardless of arrival order.
    """
    folder = resolve_output_folder(spark, out_dir) / OUTPUT_PATH
    table = Ledger(
        folder / "table", VALIDATED_SCHEMA, retained_batches=retained_batches
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(_validate_batch(materialize(batch_df)), batch_id)

    stream_df = read_landing(spark, data_dir, KOI.table, KOI_TYPES, files_per_batch)
    run_stream(
        _with_top_row_markers(stream_df)
        .writeStream.outputMode("update")
        .foreachBatch(append_batch),
        folder,
        follow,
    )
    candidates_df = table.read().where(
        ~F.col(REJECT_REASON_COL).eqNullSafe(DUPLICATE_REASON)
    )
    valid_df = flag_first_per_key(candidates_df, F.col(KOI.key), ROW_ID_COL).where(
        F.col("is_first") & F.col(REJECT_REASON_COL).isNull()
    )
    return valid_df.selectExpr(
        ROW_ID_COL,
        KOI.key,
        KOI.disposition,
        *(f"nanvl({name}, NULL) AS {name}" for name in KOI.ranges),
    )
