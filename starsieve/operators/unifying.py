"""Union catalogues with different schemas into one feature table, without a shuffle."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.domain.catalogs import CATALOGS, ROW_ID_COL
from starsieve.domain.features import (
    ALIAS_FEATURES,
    FEATURES,
    LABEL_COL,
    SOURCE_COL,
    feature_columns,
)
from starsieve.functions.labels import (
    certain_label,
    holdout_label,
    keyword_label,
    numeric_label,
)
from starsieve.functions.numbers import column, is_numeric, finite_double_sql

log = logging.getLogger(__name__)

DISPOSITION_RULES = {"certain": certain_label, "keyword": keyword_label}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def label_column(df: DataFrame, source: str) -> str | None:
    """Return the source's disposition column name, falling back to the first one containing 'disp'."""
    catalog = CATALOGS[source]
    fallback = next((name for name in df.columns if "disp" in name.lower()), None)
    return catalog.resolve(df.columns).get(catalog.disposition, fallback)


def get_disposition(df: DataFrame, source: str) -> Column:
    label_col = label_column(df, source)
    return (column(label_col) if label_col else F.lit(None)).cast("string")


def get_holdout_label(df: DataFrame, source: str) -> Column:
    """Return the evaluation label. If the preferred flag column is missing, published rows count as preferred."""
    catalog = CATALOGS[source]
    preferred = None
    if catalog.preferred_flag in df.columns:
        preferred = F.col(catalog.preferred_flag)
    elif catalog.stratify_by_presence_of in df.columns:
        preferred = F.col(catalog.stratify_by_presence_of).isNotNull().cast("int")
    return holdout_label(get_disposition(df, source), preferred)


def resolve_feature_columns(
    df: DataFrame, candidate_cols: Mapping[str, Sequence[str]]
) -> list[Column]:
    """Resolve each feature to its first candidate column present in `df`, or null if there is none."""
    fields = {field.name: field for field in df.schema}
    expressions = {
        feature: next(
            (finite_double_sql(fields[name]) for name in names if name in fields),
            "double(NULL)",
        )
        for feature, names in candidate_cols.items()
    }
    return [F.expr(f"{expr} AS {feature}") for feature, expr in expressions.items()]


def mapped_features(df: DataFrame, source: str) -> list[Column]:
    """Return a catalogue's 51 feature columns, with non-finite values replaced by null."""
    columns = feature_columns(source)
    physical_names = CATALOGS[source].resolve(df.columns)
    candidate_cols = {
        feature: [physical_names.get(name, name)] for feature, name in columns.items()
    }
    return resolve_feature_columns(
        df, {feature: candidate_cols.get(feature, []) for feature in FEATURES}
    )


def select_signal_columns(raw_df: DataFrame, source: str) -> DataFrame:
    """Select only the raw catalogue columns needed for row validation, labelling and feature mapping."""
    required_cols = {ROW_ID_COL, *feature_columns(source).values()}.union(
        *CATALOGS[source].aliases
    )
    return raw_df.select(
        *(
            column(name)
            for name in raw_df.columns
            if name in required_cols or "disp" in name.lower()
        )
    )


def _union_labelled_rows(
    catalogs: Mapping[str, DataFrame],
    get_features: Callable[[DataFrame, str], list[Column]],
    label_rule: Callable[[Column], Column],
) -> DataFrame:
    dfs = []
    for source, df in catalogs.items():
        label_col = label_column(df, source)
        if label_col is None:
            log.warning("skipping %s, which has no label column", source)
            continue
        label = (numeric_label if is_numeric(df.schema[label_col]) else label_rule)(
            column(label_col)
        )
        dfs.append(
            df.select(
                F.lit(source).alias(SOURCE_COL),
                ROW_ID_COL,
                label.alias(LABEL_COL),
                *get_features(df, source),
            )
        )
    if not dfs:
        raise ValueError("no catalogue has a label column")
    return union_all(dfs).where(F.col(LABEL_COL).isNotNull())


def unify_catalogs(
    catalogs: Mapping[str, DataFrame],
    label_rule: Callable[[Column], Column] = certain_label,
) -> DataFrame:
    """Union the rows that `label_rule` can label, with source, row number, label and the 51 features."""
    return _union_labelled_rows(catalogs, mapped_features, label_rule)


def unify_by_alias(catalogs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the rows that can be labelled by keyword, with source, row number, label and the 35 alias features."""
    return _union_labelled_rows(
        catalogs,
        lambda df, _: resolve_feature_columns(df, ALIAS_FEATURES),
        keyword_label,
    )


def unify_for_evaluation(
    catalogs: Mapping[str, DataFrame], label_rule: str = "holdout"
) -> DataFrame:
    """Union the rows that `label_rule` can label, with the 51 features. 'holdout' labels all rows, including candidates."""
    if label_rule in DISPOSITION_RULES:
        return unify_catalogs(catalogs, DISPOSITION_RULES[label_rule])
    if label_rule != "holdout":
        raise ValueError(
            f"the label rule must be holdout, {' or '.join(DISPOSITION_RULES)}, not {label_rule!r}"
        )
    return union_all(
        df.select(
            F.lit(source).alias(SOURCE_COL),
            ROW_ID_COL,
            get_holdout_label(df, source).alias(LABEL_COL),
            *mapped_features(df, source),
        )
        for source, df in catalogs.items()
    )


def signal_id(row_number: Column, source: Column, synthetic: bool = False) -> Column:
    """Build a globally unique id, since each source numbers its real and synthetic rows independently."""
    source_idx = F.array_position(F.lit(list(CATALOGS)), source)
    return F.shiftleft(row_number, 3) + source_idx + 4 * synthetic
