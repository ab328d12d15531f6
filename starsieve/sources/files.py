"""Read CSV, JSON and Parquet files, and write CSV."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starsieve.domain.catalogs import ROW_ID_COL
from starsieve.functions.numbers import NUMERIC_TEXT, column, is_text
from starsieve.operators.cumulative import with_running_totals
from starsieve.operators.joins import lookup_join
from starsieve.session import materialize

# Strings treated as missing values, matched exactly.
MISSING_TOKENS = (
    *(
        "",
        "NaN",
        "nan",
        "-NaN",
        "-nan",
        "NA",
        "N/A",
        "n/a",
        "<NA>",
        "#NA",
        "#N/A",
        "#N/A N/A",
    ),
    *("NULL", "null", "None", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)
INFINITY_PATTERN = r"(?i)\A *[+-]?inf(inity)? *\z"

# RFC 4180 with nothing trimmed or normalized, so that any text survives a round trip.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Multiline CSV is not splittable, so cap the file size to limit the input of each read task.
ROWS_PER_CSV_FILE = 250_000
CORRUPT_RECORD_COL = "_ragged_record"


def write_csv(df: DataFrame, path: str) -> None:
    df.write.options(
        **CSV_DIALECT, lineSep="\n", quoteAll=True, maxRecordsPerFile=ROWS_PER_CSV_FILE
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by `write_csv`. A header mismatch or a malformed record fails the job."""
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "unescapedQuoteHandling": "RAISE_ERROR",
    }
    return spark.read.options(
        **CSV_DIALECT, **strict_options, lineSep="\n", multiLine=True
    ).csv(path, schema)


def read_flat_file(
    spark: SparkSession, path: str, type_overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a flat file, choosing the reader by extension and numbering the rows in `source_row`.

    In CSV and JSON, missing-value tokens become null. CSV column types come from `type_overrides`, or are
    inferred as the narrowest of bigint, double and string that fits all values. A short CSV record is
    padded with nulls. An unclosed quote, text after a closing quote, or a record that is longer
    than the header is an error, since continuing would lose rows or cells.
    """
    extension = path.rstrip("/").rpartition(".")[2].lower()
    if extension == "parquet":
        return _with_row_numbers(spark.read.parquet(path))
    if extension == "json":
        return _nullify_missing_tokens(
            _with_row_numbers(spark.read.json(path, multiLine=True, mode="FAILFAST"))
        )
    if extension == "csv":
        raw_df = _nullify_missing_tokens(_with_row_numbers(_read_raw_csv(spark, path)))
        types = _infer_column_types(raw_df) | dict(type_overrides or {})
        return raw_df.select(
            *(column(name).try_cast(types[name]).alias(name) for name in raw_df.columns)
        )
    raise ValueError(
        f"unsupported file format: {path} is neither .csv, .json nor .parquet"
    )


def _read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    if malformed_file := _find_files_with_unclosed_quotes(spark, path).first():
        raise ValueError(f"{malformed_file.file} has an unclosed quote")
    reader = spark.read.options(
        **CSV_DIALECT, multiLine=True, unescapedQuoteHandling="RAISE_ERROR"
    )
    header_schema = reader.csv(path).schema
    schema = StructType([*header_schema, StructField(CORRUPT_RECORD_COL, StringType())])
    # Materialize to prevent column pruning: the reader only checks the field count when all columns are read.
    raw_df = materialize(
        _with_row_numbers(
            reader.csv(path, schema, columnNameOfCorruptRecord=CORRUPT_RECORD_COL)
        )
    )
    delimiter_count = F.regexp_count(
        F.regexp_replace(CORRUPT_RECORD_COL, r'(?<![^,\n])(?:"[^"]*+")++', ""),
        F.lit(","),
    )
    if (
        overlong_row := raw_df.where(delimiter_count >= len(header_schema))
        .select(ROW_ID_COL)
        .first()
    ):
        raise ValueError(
            f"row {overlong_row[ROW_ID_COL]} of {path} has more fields than the header"
        )
    return raw_df.drop(CORRUPT_RECORD_COL)


def _find_files_with_unclosed_quotes(spark: SparkSession, path: str) -> DataFrame:
    """Find files with an unclosed quoted field, which the CSV reader would extend to the end of the file.

    Escaped (doubled) quotes are ignored. A mid-field quote resets the state to unquoted, and a quote at
    a possible field start toggles it. A file is unclosed if an odd number of toggles follows the last reset.
    """
    line = F.replace("value", F.lit('""'))
    quoted_lines_df = (
        spark.read.text(path)
        .where(line.contains('"'))
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.struct(
                "_metadata.file_block_start", F.monotonically_increasing_id()
            ).alias("place"),
            line.rlike('[^,]"').alias("settles"),
            F.regexp_count(
                F.regexp_replace(line, r'(?s)\A.*[^,]"', ""), F.lit('"')
            ).alias("toggles"),
        )
    )
    last_reset_position = F.max(F.when(F.col("settles"), F.col("place"))).over(
        Window.partitionBy("file")
    )
    trailing_lines_df = quoted_lines_df.withColumn(
        "settled", last_reset_position
    ).where("settled IS NULL OR place >= settled")
    return (
        trailing_lines_df.groupBy("file")
        .agg(F.sum("toggles").alias("toggles"))
        .where("toggles % 2 = 1")
    )


def _nullify_missing_tokens(df: DataFrame) -> DataFrame:
    string_cols = [field.name for field in df.schema if is_text(field)]
    return df.withColumns(
        {
            name: F.when(~column(name).isin(*MISSING_TOKENS), column(name))
            for name in string_cols
        }
    )


def _infer_column_types(df: DataFrame) -> dict[str, str]:
    type_names = ("bigint", "double", "string")

    def get_widest_type_index(name: str):
        text = column(name).cast("string")
        is_numeric = text.rlike(NUMERIC_TEXT)
        is_integer = is_numeric & text.try_cast("bigint").isNotNull()
        return F.max(
            F.when(is_integer, 0)
            .when(is_numeric | text.rlike(INFINITY_PATTERN), 1)
            .when(text.isNotNull(), 2)
        )

    type_indices = df.agg(*map(get_widest_type_index, df.columns)).first()
    return {
        name: "double" if index is None else type_names[index]
        for name, index in zip(df.columns, type_indices)
    }


def _with_row_numbers(scan_df: DataFrame) -> DataFrame:
    """Add 1-based row numbers ordered by file path and position in the file, unless already present."""
    if ROW_ID_COL in scan_df.columns:
        return scan_df
    # Ids are consecutive within a task, and therefore within each file split that it reads.
    file_split = F.struct("_metadata.file_path", "_metadata.file_block_start")
    indexed_df = materialize(
        scan_df.select(
            "*",
            file_split.alias("_stretch"),
            F.monotonically_increasing_id().alias("_id"),
        )
    )
    split_stats_df = indexed_df.groupBy("_stretch").agg(
        F.count("*").alias("rows"), F.max("_id").alias("last_id")
    )
    offsets_df = with_running_totals(
        split_stats_df, [], ["_stretch"], ["rows"]
    ).selectExpr("_stretch", "running_rows - last_id AS _shift")
    joined_df = lookup_join(indexed_df, offsets_df, ["_stretch"], "_id")
    return joined_df.select(
        (F.col("_id") + F.col("_shift")).alias(ROW_ID_COL),
        *map(column, scan_df.columns),
    )
