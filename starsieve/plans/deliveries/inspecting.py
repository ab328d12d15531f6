"""Validate, parse and profile delivered files. Each file is processed independently, so no shuffle is needed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.functions.labels import certain_label, numeric_label
from starsieve.functions.numbers import parse_number
from starsieve.jobs import job
from starsieve.sources.deliveries import (
    cell_text,
    get_field_index,
    parse_files,
    read_deliveries,
    parse_usable_files,
)

# Label columns in order of preference.
LABEL_HEADERS = ("is_confirmed", "disposition", "koi_disposition", "tfopwg_disp")


@job
def validate_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each delivered file is a usable table, and report its row and column counts."""
    files = parse_files(read_deliveries(spark, data_dir))
    return files.select("file_id", "file_format", "status", "row_count", "column_count")


@job
def parse_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all usable files, regardless of schema, into one long-format table of typed cells."""
    cells = _read_file_columns(spark, data_dir).select(
        "*", F.posexplode("fields").alias("place", "field")
    )
    return cells.where(cell_text(F.col("field")).isNotNull()).select(
        "file_id",
        (F.col("place") + 1).cast("bigint").alias("row_no"),
        "column_no",
        "column_name",
        parse_number(F.col("field")).alias("number_value"),
        F.when(F.col("number_value").isNull(), F.col("field")).alias("text_value"),
    )


def _extract_column_fields(field_idx: Column) -> Column:
    """Extract one column of a file as an array, with null where a record is too short."""
    return F.transform("records", lambda record: F.get(record, field_idx))


def _read_file_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per column of every usable file, with its `fields` in record order."""
    columns = F.transform(
        "header",
        lambda name, field_idx: F.struct(
            (field_idx + 1).alias("column_no"),
            name.alias("column_name"),
            _extract_column_fields(field_idx).alias("fields"),
        ),
    )
    return parse_usable_files(read_deliveries(spark, data_dir)).select(
        "file_id", F.inline(columns)
    )


def _with_parsed_values(columns: DataFrame) -> DataFrame:
    """Split each row's `fields` into `numbers` and `texts`, dropping missing values."""
    parsed = columns.withColumn("parsed", F.transform("fields", parse_number))
    texts = F.zip_with(
        "fields",
        "parsed",
        lambda field, number: F.when(number.isNull(), cell_text(field)),
    )
    # Adding zero normalizes -0.0 to 0.0; `array_distinct` would otherwise treat them as distinct.
    numbers = F.transform(F.array_compact("parsed"), lambda number: number + 0.0)
    return parsed.withColumns({"numbers": numbers, "texts": F.array_compact(texts)})


@job
def profile_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of every usable file: inferred type, missing and distinct counts, minimum and maximum."""
    present_count = F.size("numbers") + F.size("texts")
    is_numeric = F.size("texts") == 0
    counts = {
        "present_count": present_count,
        "missing_count": F.size("fields") - present_count,
        "unique_count": F.size(F.array_distinct("numbers"))
        + F.size(F.array_distinct("texts")),
    }
    return _with_parsed_values(_read_file_columns(spark, data_dir)).select(
        "file_id",
        "column_no",
        "column_name",
        F.when(present_count == 0, "all_missing")
        .when(is_numeric, "numeric")
        .otherwise("categorical")
        .alias("column_kind"),
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
        F.when(is_numeric, F.array_min("numbers")).alias("min_value"),
        F.when(is_numeric, F.array_max("numbers")).alias("max_value"),
    )


@job
def label_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each usable file's label column, text or numeric, and count the rows per class."""
    exact_match = F.get(F.array_intersect(F.lit(list(LABEL_HEADERS)), "header"), 0)
    partial_match = F.get(
        F.filter("header", lambda name: F.lower(name).contains("disp")), 0
    )
    is_numeric = F.size("texts") == 0
    labels = F.when(is_numeric, F.transform("numbers", numeric_label)).otherwise(
        F.transform("texts", certain_label)
    )
    files = (
        parse_usable_files(read_deliveries(spark, data_dir))
        .withColumn("label_column", F.coalesce(exact_match, partial_match))
        .withColumn(
            "fields", _extract_column_fields(get_field_index(F.col("label_column")))
        )
        .transform(_with_parsed_values)
        .withColumn("labels", F.array_compact(labels))
    )
    label_stats = {
        "is_numeric": is_numeric,
        "positives": F.size(F.array_remove("labels", 0)).cast("bigint"),
        "negatives": F.size(F.array_remove("labels", 1)).cast("bigint"),
        "unlabelled": F.col("row_count") - F.size("labels"),
    }
    has_label_col = F.col("label_column").isNotNull()
    return files.select(
        "file_id",
        "label_column",
        *(
            F.when(has_label_col, stat).alias(name)
            for name, stat in label_stats.items()
        ),
    )
