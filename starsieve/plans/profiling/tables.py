"""Table-level data quality summaries, recommendations and overview dashboard data."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from starsieve.domain.catalogs import K2
from starsieve.functions.numbers import (
    column,
    is_floating,
    is_numeric,
    is_text,
    is_time,
)
from starsieve.jobs import job
from starsieve.operators.bounded import local_table
from starsieve.operators.describing import compute_histograms, text_columns
from starsieve.operators.melting import melt_finite_values, with_column_names
from starsieve.operators.quality import (
    MissingCounts,
    count_distinct_rows,
    count_missing,
    count_distinct_values,
    most_frequent,
    value_counts,
)
from starsieve.plans.profiling.columns import CATALOG_TABLES
from starsieve.session import map_concurrently, run_concurrently
from starsieve.sources.datasets import read_data_columns, get_dataset_size_bytes
from starsieve.sources.folders import resolve_output_folder

HIGH_MISSING_PCT = 50
MODERATE_MISSING_PCT = 20
HIGH_DUPLICATE_PCT = 10
HIGH_CARDINALITY = 50
LARGE_ROWS = 10_000
SMALL_ROWS = 1_000
MAX_CHART_ITEMS = 10
MAX_CHART_CATEGORIES = 20

# Maps each advice type to its severity and suggested action.
ADVICE = {
    "high_missing_data": (
        "high",
        "Mostly empty: drop the column, or find out why it is not filled.",
    ),
    "moderate_missing_data": (
        "medium",
        "Many gaps: fill them, for instance with the median or from neighbours.",
    ),
    "high_duplicates": (
        "medium",
        "Remove repeated rows before splitting, or they will leak into the test set.",
    ),
    "high_cardinality": (
        None,
        "Too many categories for one-hot columns: group rare ones or encode by frequency.",
    ),
    "scaling": (
        None,
        "Bring the numeric columns to a common scale before distances or margins are computed.",
    ),
    "feature_interactions": (
        None,
        "Try ratios and products of the numeric columns as features.",
    ),
    "large_dataset": (None, "There are enough rows for forests and boosted trees."),
    "small_dataset": (
        None,
        "Few rows: prefer simple models, and judge them by cross-validation.",
    ),
    "dataset_overview": (
        None,
        "Check that each of the columns is a feature, a label or an identifier.",
    ),
    "completeness": (
        None,
        "The closer to 100%, the less a model depends on filled-in values.",
    ),
}

SUMMARY_SCHEMA = """
    table_name string, row_count bigint, column_count int, numeric_columns int, text_columns int, time_columns int,
    missing_cells bigint, completeness_pct double, duplicate_rows bigint, duplicate_pct double
"""
ADVICE_SCHEMA = "table_name string, advice_type string, column_name string, severity string, figure double, suggestion string"


def _get_string_cardinalities(df: DataFrame) -> dict[str, int]:
    string_cols = text_columns(df)
    return dict.fromkeys(string_cols, 0) | dict(
        count_distinct_values(df, string_cols).collect()
    )


@job
def table_quality_summary(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = (*CATALOG_TABLES, "uploaded_signals", "prediction_log"),
    out_dir: str | None = None,
) -> DataFrame:
    """Summarize each table's shape, completeness and exact duplicate rows.

    The summary is published as `table_overview`, which also includes each table's size in bytes.
    """

    def summarize_table(table: str) -> tuple:
        df = read_data_columns(spark, data_dir, table)
        null_stats, distinct_count = run_concurrently(
            spark, lambda: count_missing(df), lambda: count_distinct_rows(df)
        )
        type_counts = [
            sum(map(predicate, df.schema))
            for predicate in (is_numeric, is_text, is_time)
        ]
        duplicate_count = null_stats.rows - distinct_count
        shape = (null_stats.rows, len(df.columns), *type_counts)
        return (
            table,
            *shape,
            null_stats.missing_cells,
            null_stats.completeness_pct,
            duplicate_count,
            null_stats.pct(duplicate_count),
        )

    summary = local_table(
        spark, map_concurrently(spark, summarize_table, tables), SUMMARY_SCHEMA
    )
    report = [
        row.asDict()
        | {"size_bytes": get_dataset_size_bytes(spark, data_dir, row.table_name)}
        for row in summary.collect()
    ]
    with resolve_output_folder(spark, out_dir).publishing("table_overview") as version:
        version.write_json("tables.json", report)
    return summary


def _iter_findings(
    null_stats: MissingCounts,
    distinct_count: int,
    cardinalities: dict[str, int],
    numeric_col_count: int,
) -> Iterator[tuple[str, str, float | None]]:
    """Yield (advice type, column name, metric) per finding. The column name is empty for table-level findings."""
    high_missing_cols = null_stats.above(HIGH_MISSING_PCT)
    for name in null_stats.above(MODERATE_MISSING_PCT):
        advice_type = (
            "high_missing_data"
            if name in high_missing_cols
            else "moderate_missing_data"
        )
        yield advice_type, name, null_stats.pct(null_stats.missing[name])
    yield from (
        ("high_cardinality", name, count)
        for name, count in cardinalities.items()
        if count > HIGH_CARDINALITY
    )

    duplicate_count = null_stats.rows - distinct_count
    table_checks = {
        "high_duplicates": (
            duplicate_count * 100 > null_stats.rows * HIGH_DUPLICATE_PCT,
            null_stats.pct(duplicate_count),
        ),
        "scaling": (numeric_col_count >= 1, numeric_col_count),
        "feature_interactions": (numeric_col_count >= 2, numeric_col_count),
        "large_dataset": (null_stats.rows > LARGE_ROWS, null_stats.rows),
        "small_dataset": (null_stats.rows < SMALL_ROWS, null_stats.rows),
        "dataset_overview": (True, len(null_stats.missing)),
        "completeness": (True, null_stats.completeness_pct),
    }
    yield from (
        (advice_type, "", metric)
        for advice_type, (applies, metric) in table_checks.items()
        if applies
    )


@job
def advise_on_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = (*CATALOG_TABLES, "uploaded_signals"),
) -> DataFrame:
    """Generate rule-based data quality, preprocessing and modelling recommendations for each table."""

    def build_advice_rows(table: str) -> list[tuple]:
        df = read_data_columns(spark, data_dir, table)
        table_stats = run_concurrently(
            spark,
            lambda: count_missing(df),
            lambda: count_distinct_rows(df),
            lambda: _get_string_cardinalities(df),
        )
        return [
            (
                table,
                advice_type,
                name,
                ADVICE[advice_type][0],
                metric,
                ADVICE[advice_type][1],
            )
            for advice_type, name, metric in _iter_findings(
                *table_stats, sum(map(is_numeric, df.schema))
            )
        ]

    return local_table(
        spark,
        (
            row
            for rows in map_concurrently(spark, build_advice_rows, tables)
            for row in rows
        ),
        ADVICE_SCHEMA,
    )


def _get_type_family(field: StructField) -> str:
    if isinstance(field.dataType, IntegralType):
        return "integer"
    return "double" if is_floating(field) else field.dataType.typeName()


@job
def overview_chart_data(
    spark: SparkSession, data_dir: str, table: str = K2.table
) -> DataFrame:
    """Compute the data for the overview dashboard panels.

    The panels show table size, column types, the columns with the most missing values, and the
    most frequent values of the first low-cardinality string column.
    """
    df = read_data_columns(spark, data_dir, table)
    null_stats, cardinalities = run_concurrently(
        spark, lambda: count_missing(df), lambda: _get_string_cardinalities(df)
    )
    top_missing_cols = sorted(
        null_stats.above(0), key=lambda name: (-null_stats.missing[name], name)
    )[:MAX_CHART_ITEMS]
    panels = {
        "size": {
            "rows": null_stats.rows,
            "columns": len(df.columns),
            "completeness": null_stats.completeness_pct,
        },
        "types": Counter(map(_get_type_family, df.schema)),
        "missing": {
            name: null_stats.pct(null_stats.missing[name]) for name in top_missing_cols
        },
    }
    rows = [
        (panel, item, None, metric)
        for panel, metrics in panels.items()
        for item, metric in metrics.items()
    ]
    if categorical_cols := [
        name for name, count in cardinalities.items() if count <= MAX_CHART_CATEGORIES
    ]:
        top_values = most_frequent(
            value_counts(df, categorical_cols[:1]), ["column_name"], MAX_CHART_ITEMS
        ).collect()
        rows += [
            ("top_values", row.text_value, row.column_name, row.row_count)
            for row in top_values
        ]
    return local_table(
        spark, rows, "panel string, item string, column_name string, amount double"
    )


@job
def catalog_histograms(
    spark: SparkSession,
    data_dir: str,
    table: str = K2.table,
    bins: int = 30,
    logarithmic: Sequence[str] = ("pl_orbper", "koi_period"),
) -> DataFrame:
    """Compute histograms of every floating-point column and of log10 of the `logarithmic` columns."""
    df = read_data_columns(spark, data_dir, table)
    log_scale_cols = [name for name in logarithmic if name in df.columns]
    df = df.withColumns(
        {
            f"log10_{name}": F.log10(column(name).try_cast("double"))
            for name in log_scale_cols
        }
    )
    float_cols = [field.name for field in df.schema if is_floating(field)]
    return with_column_names(
        compute_histograms(melt_finite_values(df, float_cols), "column_no", bins),
        float_cols,
        "series",
    )
