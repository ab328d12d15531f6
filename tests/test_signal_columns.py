import pytest

from starsieve.domain.catalogs import CATALOGS, ROW_ID_COL
from starsieve.operators.cleaning import clean_catalog
from starsieve.operators.unifying import (
    get_disposition,
    mapped_features,
    select_signal_columns,
)
from starsieve.sources.tables import read_catalog
from tests.helpers import assert_same_rows


@pytest.mark.parametrize(
    ("source", "unused"),
    [("koi", "koi_comment"), ("toi", "rastr"), ("k2", "pl_refname")],
)
def test_column_pruning_does_not_change_cleaned_signals(spark, tiny, source, unused):
    def extract_signals(df):
        cleaned_df = clean_catalog(df, CATALOGS[source]).kept
        return cleaned_df.select(
            ROW_ID_COL,
            get_disposition(cleaned_df, source).alias("disposition"),
            *mapped_features(cleaned_df, source)
        )

    raw_df = read_catalog(spark, tiny, CATALOGS[source])
    pruned_df = select_signal_columns(raw_df, source)
    assert unused in raw_df.columns and unused not in pruned_df.columns
    assert_same_rows(extract_signals(pruned_df), extract_signals(raw_df))
