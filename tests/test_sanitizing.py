from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from starsieve.domain.catalogs import KOI, TOI
from starsieve.operators.bounded import local_table
from starsieve.operators.cleaning import clean_catalog
from tests.helpers import assert_same_rows, to_pandas

DISPOSITION_COLUMNS = {
    "koi": "koi_disposition",
    "toi": "tfopwg_disp",
    "k2": "disposition",
}
MARKUP_COLUMNS = ["pl_refname", "pl_orbperstr", "pl_radestr", "st_teffstr"]


def index_by_source_row(df) -> pd.DataFrame:
    return to_pandas(df).set_index("source_row").sort_index()


def test_closed_ranges_reject_rows_and_deduplication_includes_rejected_rows(spark):
    reasons_by_row = {
        (1, 1, "confirmed", 0.0, 50.0): None,
        (2, 2, "CANDIDATE", np.nan, None): None,
        (3, 3, " CONFIRMED", -1.0, 1.0): "disposition",
        (4, 3, "CONFIRMED", 1.0, 1.0): "duplicate",
        (5, None, "CONFIRMED", np.inf, 51.0): "koi_period",
        (6, None, "CONFIRMED", 1.0, 1.0): "duplicate",
        (7, 4, "False Positive", 10_000.0, 50.01): "koi_prad",
        (8, 5, None, 1.0, 1.0): "disposition",
    }
    raw_df = local_table(
        spark,
        reasons_by_row,
        "source_row bigint, id bigint, disposition string, period double, radius double",
    )
    assert_same_rows(
        clean_catalog(raw_df, KOI).judged,
        [(*row, reason) for row, reason in reasons_by_row.items()],
    )


def test_open_ranges_set_invalid_values_to_null(spark):
    periods = {" 3.5 ": 3.5, "+.5": 0.5, "1.2e+03": 1200.0, "7.": 7.0}
    periods |= dict.fromkeys(
        [
            "0",
            "10000",
            "n/a",
            "NaN",
            "inf",
            "<2.1",
            "3,7",
            "4.2d",
            "0x10",
            "",
            "\t2",
            "2\n",
            "1e999",
        ]
    )
    raw_df = local_table(
        spark,
        [(i, "apc", text) for i, text in enumerate(periods)],
        "source_row bigint, disposition string, period string",
    )
    valid_rows = clean_catalog(raw_df, TOI).kept.orderBy("source_row").collect()
    assert [row.period for row in valid_rows] == list(periods.values())


def test_column_is_sparse_only_above_90_percent_missing(spark):
    raw_df = spark.range(20).selectExpr(
        "id AS source_row",
        "if(id < 2, 1d, NULL) AS tenth",
        "if(id < 1, 1d, double('nan')) AS less",
    )
    assert clean_catalog(raw_df, TOI).sparse_columns == ["less"]
    assert clean_catalog(raw_df, KOI).sparse_columns == []
