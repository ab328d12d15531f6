"""Score user-supplied files with arbitrary columns and no row ids."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.domain.catalogs import CATALOGS, ROW_ID_COL
from starsieve.domain.features import FEATURES, PROBABILITY_COL, feature_columns
from starsieve.functions.confidence import build_prediction_columns
from starsieve.functions.numbers import array_from_sql, parse_number
from starsieve.jobs import job
from starsieve.models.released import load_models
from starsieve.models.saved import BEST_MODEL
from starsieve.operators.bounded import local_table
from starsieve.operators.unifying import resolve_feature_columns
from starsieve.plans.scoring.uploads import SUMMARY, publish_verdicts
from starsieve.session import run_concurrently
from starsieve.sources.deliveries import (
    get_field_index,
    explode_records,
    parse_files,
    read_deliveries,
)
from starsieve.sources.files import read_flat_file
from starsieve.sources.folders import resolve_output_folder, stage_table

# Accepted headers for each feature, in priority order: the feature name, then its catalog aliases.
FEATURE_HEADERS = {
    feature: [
        feature,
        *(
            columns[feature]
            for columns in map(feature_columns, CATALOGS)
            if feature in columns
        ),
    ]
    for feature in FEATURES
}


def _with_feature_records(parsed_df: DataFrame) -> DataFrame:
    """Convert each record to the 51 numeric feature values, and list the features missing from each file's header."""
    headers = array_from_sql(
        f"array({', '.join(map(repr, names))})" for names in FEATURE_HEADERS.values()
    )
    field_indices = F.transform(
        headers,
        lambda names: get_field_index(F.get(F.array_intersect(names, "header"), 0)),
    )
    feature_values = F.transform(
        "records",
        lambda record: F.transform("places", lambda i: parse_number(F.get(record, i))),
    )
    absent_features = F.filter(
        array_from_sql(map(repr, FEATURES)), lambda _, i: F.col("places")[i].isNull()
    )
    columns = {
        "records": feature_values,
        "absent_features": F.when(F.col("status") == "ok", absent_features),
    }
    return parsed_df.withColumn("places", field_indices).withColumns(columns)


@job
def score_landed_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    model: str = BEST_MODEL,
) -> DataFrame:
    """Score every row of each usable landed file, using the features available in its header.

    Feature columns are resolved once per file, and a cell without a finite number is treated as missing.
    A bad file never fails the job. The `file_predictions` output contains the scored `rows`, per-file
    `summaries`, and a `files` table with the status, size and absent features of every file.
    """
    saved_models = load_models(spark, model_dir or data_dir)
    landed_df = read_deliveries(spark, data_dir).withColumn(
        "size_bytes", F.zeroifnull(F.octet_length("file_text"))
    )
    metadata_cols = ["file_id", "file_name", "status", "size_bytes", "absent_features"]
    files_df = stage_table(
        _with_feature_records(parse_files(landed_df)).select(*metadata_cols, "records")
    )

    passthrough_cols = ["file_id", "row_no", "present_features"]
    features_df = explode_records(files_df, "file_id").selectExpr(
        "file_id",
        "row_no",
        "size(array_compact(fields)) AS present_features",
        *(f"fields[{i}] AS {feature}" for i, feature in enumerate(FEATURES)),
    )
    scored_df = saved_models.score(
        saved_models.vectorize(features_df, passthrough_cols), model
    ).select(*passthrough_cols, PROBABILITY_COL)
    with resolve_output_folder(spark, out_dir).publishing(
        "file_predictions"
    ) as version:
        predictions_df, _ = run_concurrently(
            spark,
            lambda: version.write_table(
                "rows",
                scored_df.withColumns(build_prediction_columns(F.col(PROBABILITY_COL))),
            ),
            lambda: version.write_table("files", files_df.select(metadata_cols)),
        )
        version.write_table(
            "summaries", predictions_df.groupBy("file_id").agg(*map(F.expr, SUMMARY))
        )
    return predictions_df


def _parse_observation(spark: SparkSession, text: str) -> DataFrame:
    values = json.loads(text)
    if not isinstance(values, dict):
        raise ValueError("an observation is a JSON object of measurements")
    feature_cols = [
        name
        for name in values
        if any(name in headers for headers in FEATURE_HEADERS.values())
    ]
    schema = ", ".join(
        [f"{ROW_ID_COL} bigint", *(f"{name} string" for name in feature_cols)]
    )
    return local_table(
        spark, [(1, *(str(values[name]) for name in feature_cols))], schema
    )


@job
def score_own_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file: str | None = None,
    observation: str | None = None,
    model_dir: str | None = None,
    model: str = BEST_MODEL,
) -> DataFrame:
    """Score one CSV, JSON or Parquet `file` of any size, or a single `observation` given as a JSON object.

    Columns are matched as in `score_landed_files`. Rows are numbered in `source_row`, and published
    with their summary as `predictions`.
    """
    if (file is None) == (observation is None):
        raise ValueError("give either a file or an observation")
    saved_models = load_models(spark, model_dir or data_dir)
    input_df = (
        read_flat_file(spark, file) if file else _parse_observation(spark, observation)
    )
    features_df = input_df.select(
        ROW_ID_COL, *resolve_feature_columns(input_df, FEATURE_HEADERS)
    )
    scored_df = saved_models.score(
        saved_models.vectorize(features_df, [ROW_ID_COL]), model
    ).select(ROW_ID_COL, PROBABILITY_COL)
    absent_features = [
        feature
        for feature, headers in FEATURE_HEADERS.items()
        if set(headers).isdisjoint(input_df.columns)
    ]
    predictions_df = scored_df.withColumns(
        build_prediction_columns(F.col(PROBABILITY_COL))
    )
    return publish_verdicts(
        predictions_df,
        resolve_output_folder(spark, out_dir),
        model=model,
        absent_features=absent_features,
    )
