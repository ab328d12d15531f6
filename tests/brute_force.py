"""Brute-force reference implementations used to verify the distributed operators."""

from __future__ import annotations

import html
import re

import numpy as np
import pandas as pd

from starsieve.domain.features import ERROR_FEATURES, FEATURES, feature_columns
from tests.helpers import (
    read_arrow_tables,
    mask_non_finite,
    read_pandas,
    run_sql,
    run_sql_on_tables,
)

PLANETARY_FEATURES = list(FEATURES[:24])
PLANETARY_MEASURES = PLANETARY_FEATURES[::3]


def compute_distances(query: np.ndarray, donors: np.ndarray) -> np.ndarray:
    """Return the RMS distance to each donor over features present in both rows, or NaN if there are none."""
    squared_diffs = (donors - query) ** 2
    with np.errstate(invalid="ignore"):
        return np.sqrt(
            np.nansum(squared_diffs, axis=1) / (~np.isnan(squared_diffs)).sum(axis=1)
        )


def nearest(query: np.ndarray, donors: pd.DataFrame, k: int) -> pd.Series:
    """Return the distances to the k nearest donors, indexed by ID, breaking ties by smallest ID."""
    distances = pd.Series(
        compute_distances(np.asarray(query), np.ascontiguousarray(donors)), donors.index
    )
    return distances.dropna().sort_index().sort_values(kind="stable").head(k)


def average_by_inverse_distance(distances: pd.Series, values: pd.Series) -> float:
    return np.average(
        values[distances.index],
        weights=(distances == 0) if (distances == 0).any() else 1 / distances,
    )


def to_feature_frame(df: pd.DataFrame, key: str) -> pd.DataFrame:
    return mask_non_finite(
        df.drop_duplicates(key).set_index(key).reindex(columns=FEATURES)
    ).sort_index()


def impute(
    df: pd.DataFrame,
    training_df: pd.DataFrame,
    feature_cols: list[str] = PLANETARY_FEATURES,
) -> pd.DataFrame:
    imputed_df = df.copy()
    for measure in (name for name in feature_cols if name not in ERROR_FEATURES):
        donors = training_df.loc[training_df[measure].notna(), feature_cols]
        for row_id, query in df.loc[df[measure].isna(), feature_cols].iterrows():
            distances = nearest(query, donors, 5)
            imputed_df.loc[row_id, measure] = (
                average_by_inverse_distance(distances, donors[measure])
                if len(distances)
                else donors[measure].mean()
            )
    return (
        imputed_df.fillna(dict.fromkeys(ERROR_FEATURES, 0))
        .fillna(training_df.median())
        .fillna(0)
    )


def median_filled(features: pd.DataFrame) -> pd.DataFrame:
    return features.fillna(features.median()).fillna(0)


def to_plain_text(cell: str | None) -> str | None:
    if cell is None:
        return None
    spans = re.findall(r'<span class="(\w+)">([^<]+)</span>', cell)
    if [css_class for css_class, _ in spans] == [
        "supersubNumber",
        "superscript",
        "subscript",
    ] and "\n" not in cell:
        return spans[0][1].strip() or None
    text = html.unescape(re.sub("<[^>]+>", "", cell))
    for entity in "plusmn aacute eacute iacute oacute uacute nbsp amp lt gt".split():
        text = text.replace(f"&{entity};", html.unescape(f"&{entity};"))
    return " ".join(text.split()) or None


def sanitize_reference(data_dir: str, source: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return a catalogue's cleaned valid rows and its unmodified rejected rows. Markup is not stripped."""
    raw_df = (
        read_pandas(data_dir, f"{source}_catalog").set_index("source_row").sort_index()
    )
    validated_df = (
        run_sql(data_dir, f"{source}_verdicts")
        .to_pandas()
        .set_index("source_row")
        .sort_index()
    )
    is_valid = validated_df.pop("reject_reason").isna()
    valid_df = raw_df.assign(**validated_df)[is_valid]
    return (
        valid_df if source == "koi" else valid_df.loc[:, valid_df.isna().mean() <= 0.9]
    ), raw_df[~is_valid]


def extract_catalog_features(df: pd.DataFrame, source: str) -> pd.DataFrame:
    available_features = {
        name: df[column]
        for name, column in feature_columns(source).items()
        if column in df
    }
    return mask_non_finite(
        pd.DataFrame(available_features).apply(pd.to_numeric, errors="coerce")
    ).reindex(columns=FEATURES)


def best_model_verdicts(features: pd.DataFrame, data_dir: str) -> pd.DataFrame:
    """Return the best saved model's probability and prediction for each row, indexed like `features`."""
    signals_df = features.reset_index(drop=True).rename_axis("signal_id").reset_index()
    predictions_df = run_sql_on_tables(
        "best_model_verdicts",
        signals=signals_df,
        **read_arrow_tables(data_dir, "saved_features", "saved_trees"),
    )
    return predictions_df.set_index("signal_id").sort_index().set_axis(features.index)
