"""Parse landed files, which arrive as one row per file holding its full CSV or JSON text.

Every file has its own header, so Spark's file readers do not apply. CSV is tokenized with regular
expressions in the JVM. JSON is parsed with Python's decoder, because Spark's JSON functions accept
malformed text and do not preserve key order.
"""

import json
import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from starsieve.functions.markup import WHITESPACE_PATTERN
from starsieve.sources.files import MISSING_TOKENS
from starsieve.sources.tables import read_repartitioned

BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers never backtrack, so matching takes linear time and constant stack. \G anchors
# each match to the end of the previous one, so matching stops at the first malformed record.
CSV_FIELD = r'(?:(?:"[^"]*+")++|(?!")(?:[^,\r\n]++|\r(?!\n))*+)'
CSV_RECORD = rf"\G{CSV_FIELD}(?:,{CSV_FIELD})*+\r?\n"
CSV_NEXT_FIELD = rf"\G({CSV_FIELD})(?:,|\r?\n)"

RECORDS_TYPE = ArrayType(ArrayType(StringType()))


def _reject_json_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _parse_float_or_text(literal: str) -> float | str:
    number = float(literal)
    return number if math.isfinite(number) else literal


def _encode_cell(value: object) -> bytes | None:
    if value is None:
        return None
    text = (
        value
        if isinstance(value, str)
        else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    )
    # JSON escapes can produce unpaired surrogates, which UTF-8 cannot encode.
    return text.encode(errors="replace")


def _parse_json_file(text: str) -> list[list[bytes | None]] | None:
    try:
        objects = json.loads(
            text, parse_constant=_reject_json_constant, parse_float=_parse_float_or_text
        )
        if not isinstance(objects, list) or not all(
            isinstance(item, dict) for item in objects
        ):
            return None
        header = list(dict.fromkeys(key for item in objects for key in item))
        return [
            list(map(_encode_cell, values))
            for values in (header, *(map(item.get, header) for item in objects))
        ]
    except (ValueError, RecursionError):
        return None


@F.arrow_udf(RECORDS_TYPE)
def _parse_json_records(texts: pa.Array) -> pa.Array:
    """Parse each text into a header and one row of strings per object, or null if it is not a JSON array of objects."""
    records = [
        None if text is None else _parse_json_file(text) for text in texts.to_pylist()
    ]
    return pa.array(records, pa.list_(pa.list_(pa.string())))


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _parse_csv_records(text: Column, lines: Column) -> Column:
    """Split each non-empty line into fields. Return null if the matched lines do not cover the whole text."""
    records = F.transform(
        F.filter(lines, lambda line: ~line.isin("\n", "\r\n")),
        lambda line: F.transform(
            F.regexp_extract_all(line, F.lit(CSV_NEXT_FIELD), 1), _unquote
        ),
    )
    return F.when(
        F.octet_length(F.array_join(lines, "")) > F.octet_length(text), records
    )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a generator, so the optimizer cannot inline it into later filters and lambdas."""
    return df.withColumn(name, F.explode(F.array(value)))


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "landed_files", weight=8)


def file_format(file_name: Column) -> Column:
    return F.nullif(
        F.lower(F.regexp_extract(file_name, r"(?i)\.(csv|json)\z", 1)), F.lit("")
    )


def parse_files(files_df: DataFrame) -> DataFrame:
    """Replace `file_text` with `file_format`, `status` and, for usable files, the parsed contents.

    The status is 'ok', 'empty', 'corrupt' or 'unsupported'; bad content never fails the job. Contents
    are returned in `header`, `records`, `row_count` and `column_count`. A record may have fewer fields
    than the header.
    """
    raw_text = F.col("file_text")
    text = F.col("_text")
    fmt = F.col("file_format")
    table = F.col("_table")
    text_without_bom = F.when(
        raw_text.startswith(BYTE_ORDER_MARK), F.substr(raw_text, F.lit(2))
    ).otherwise(raw_text)
    parsed_df = files_df.withColumns(
        {"file_format": file_format(F.col("file_name")), "_text": text_without_bom}
    )
    lines = F.regexp_extract_all(F.concat(text, F.lit("\r\n")), F.lit(CSV_RECORD), 0)
    parsed_df = with_column_evaluated_once(
        parsed_df, "_lines", F.when(fmt == "csv", lines)
    )
    records = F.coalesce(
        _parse_csv_records(text, F.col("_lines")),
        _parse_json_records(F.when(fmt == "json", text)),
    )
    parsed_df = with_column_evaluated_once(parsed_df, "_table", records)

    header = F.get(table, 0)
    status = (
        F.when(fmt.isNull(), "unsupported")
        .when(text.isNull() | text.rlike(rf"\A{WHITESPACE_PATTERN}*+\z"), "empty")
        .when(
            table.isNull()
            | F.exists(table, lambda record: F.size(record) > F.size(header)),
            "corrupt",
        )
        .when(F.size(table) < 2, "empty")
        .otherwise("ok")
    )
    content_cols = {
        "row_count": (F.size(table) - 1).cast("bigint"),
        "column_count": F.size(header),
        "header": header,
        "records": F.slice(table, 2, F.size(table)),
    }
    return (
        parsed_df.withColumn("status", status)
        .withColumns(
            {
                name: F.when(F.col("status") == "ok", value)
                for name, value in content_cols.items()
            }
        )
        .drop("file_text", "_text", "_lines", "_table")
    )


def parse_usable_files(files_df: DataFrame) -> DataFrame:
    return parse_files(files_df).where("status = 'ok'")


def explode_records(parsed_df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return one row per record, with its file's `passthrough_cols`, a 1-based `row_no` and `fields`."""
    files_df = parsed_df.select(*passthrough_cols, "records")
    exploded_df = files_df.select(
        *files_df.columns[:-1], F.posexplode("records").alias("row_no", "fields")
    )
    return exploded_df.withColumn("row_no", (F.col("row_no") + 1).cast("bigint"))


def get_field_index(name: Column) -> Column:
    """Return the 0-based index of the first matching header, or -1 if absent (for which `get` returns null)."""
    return (F.array_position("header", name) - 1).cast("int")


def cell_text(field: Column) -> Column:
    return F.when(~field.isin(*MISSING_TOKENS), field)
