"""Helpers for reading a table as a file stream and running streaming queries.

Each streaming job processes the files that arrived since its last run with the same `out_dir`,
then stops unless `follow` is set. Progress and state are checkpointed in `out_dir`, so a job is
safe to rerun and an interrupted run resumes from its checkpoint.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starsieve.domain.schemas import to_ddl
from starsieve.sources.folders import Folder
from starsieve.sources.tables import get_table_path

FILES_PER_BATCH = 10_000
TRIGGER_INTERVAL = "5 seconds"


def read_landing(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    column_types: dict[str, str],
    files_per_batch: int,
) -> DataFrame:
    # The file source needs a directory or a glob. A table may be a single file, so use an escaped glob.
    parent, _, name = re.sub(
        r"[][{}*?\\]", r"\\\g<0>", get_table_path(spark, data_dir, table_name)
    ).rpartition("/")
    reader = spark.readStream.schema(to_ddl(column_types)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(f"{parent}/{{{name}}}")


def run_stream(writer: DataStreamWriter, folder: Folder, follow: bool) -> None:
    """Process all available files. With `follow`, keep processing new files until the query is stopped."""
    writer = (
        writer.trigger(processingTime=TRIGGER_INTERVAL)
        if follow
        else writer.trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", (folder / "progress").path).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
