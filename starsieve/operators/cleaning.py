"""Validation, deduplication and cleaning of raw catalogue rows."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.domain.catalogs import ROW_ID_COL, CatalogConfig
from starsieve.functions.labels import contains_any
from starsieve.functions.markup import to_plain_text
from starsieve.functions.numbers import column, is_text, finite_double_sql, parse_number
from starsieve.operators.markup import marked_up_columns, wholly_numeric
from starsieve.operators.quality import MissingCounts, count_missing
from starsieve.sources.folders import stage_table

log = logging.getLogger(__name__)

REJECT_REASON_COL = "reject_reason"
DUPLICATE_REASON = "duplicate"
DISPOSITION = "disposition"
MAX_MISSING_PCT = 90


@dataclass(frozen=True)
class CleanedCatalog:
    """A catalogue after cleaning. Every raw row is in either `kept` or `rejected`."""

    catalog: CatalogConfig
    # Maps logical column names to source column names.
    mapping: dict[str, str]
    # All rows and columns with cleaned values, plus `reject_reason`.
    judged: DataFrame
    # Rejected rows with their original values, plus `reject_reason`.
    rejected: DataFrame

    @cached_property
    def gaps(self) -> MissingCounts:
        """Missing-value counts for the valid rows, before sparse columns are dropped."""
        return count_missing(self._kept_rows)

    @property
    def sparse_columns(self) -> list[str]:
        return [] if self.catalog.strict else sorted(self.gaps.above(MAX_MISSING_PCT))

    @property
    def _kept_rows(self) -> DataFrame:
        return self.judged.where(F.col(REJECT_REASON_COL).isNull()).drop(
            REJECT_REASON_COL
        )

    @property
    def kept(self) -> DataFrame:
        return self._kept_rows.drop(*self.sparse_columns)

    def logical(self, name: str, data_type: str = "string") -> Column:
        """Return the source column for a logical name, or a null column of `data_type` if it is unmapped."""
        return (
            column(self.mapping[name])
            if name in self.mapping
            else F.lit(None).cast(data_type)
        ).alias(name)


def flag_first_per_key(df: DataFrame, key: Column, order_col: str) -> DataFrame:
    """Add `is_first`, true for the row with the smallest `order_col` per key. Null keys form one group.

    The minimum is partially aggregated before the shuffle and joined back on `order_col`, which
    must be unique, so even a hot key with a third of all rows causes no task skew.
    """
    first_df = df.groupBy(key.alias("_key")).agg(F.min(order_col).alias(order_col))
    flagged_df = df.join(
        first_df.select(order_col, F.lit(True).alias("is_first")), order_col, "left"
    )
    return flagged_df.withColumn("is_first", F.col("is_first").isNotNull())


def first_rule_violation(
    df: DataFrame, catalog: CatalogConfig, mapping: Mapping[str, str]
) -> Column:
    """Return the first row-level validation rule each row fails: 'disposition', a column name, or null if none."""
    violations = []
    if catalog.disposition in mapping:
        label = column(mapping[catalog.disposition]).cast("string")
        is_known = (
            F.upper(label).isin(*catalog.dispositions)
            if catalog.strict
            else contains_any(label, catalog.dispositions)
        )
        violations.append(F.when(label.isNull() | ~is_known, DISPOSITION))
    for name, (low, high) in catalog.ranges.items():
        if catalog.strict and name in mapping:
            value = column(mapping[name])
            value = parse_number(value) if is_text(df.schema[mapping[name]]) else value
            violations.append(F.when(~F.isnan(value) & ~value.between(low, high), name))
    return F.coalesce(*violations, F.lit(None).cast("string"))


def nullify_out_of_range(
    df: DataFrame, ranges: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Cast the given columns to double and set values to null unless they are strictly inside their range."""
    doubles = {name: F.expr(finite_double_sql(df.schema[name])) for name in ranges}
    return df.withColumns(
        {
            name: F.when((doubles[name] > low) & (doubles[name] < high), doubles[name])
            for name, (low, high) in ranges.items()
        }
    )


def clean_catalog(raw_df: DataFrame, catalog: CatalogConfig) -> CleanedCatalog:
    """Strip markup, reject duplicate and invalid rows, and set out-of-range values to null.

    A rule whose column is missing is skipped with a warning. Reject reasons are staged with the
    original values, so the raw table is shuffled once regardless of how many outputs derive from it.
    """
    mapping = catalog.resolve(raw_df.columns)
    if missing_cols := [name for name in catalog.essentials if name not in mapping]:
        log.warning(
            "%s lacks the essential columns %s", catalog.table, ", ".join(missing_cols)
        )

    markup_cols = marked_up_columns(raw_df, ROW_ID_COL) if catalog.has_markup else []
    backup_cols = {name: f"_original_{i}" for i, name in enumerate(markup_cols)}
    df = raw_df.withColumns(
        {backup_col: column(name) for name, backup_col in backup_cols.items()}
        | {name: to_plain_text(column(name)) for name in markup_cols}
    )
    df = flag_first_per_key(
        df, column(mapping.get(catalog.key, ROW_ID_COL)), ROW_ID_COL
    )
    reason = F.when(~F.col("is_first"), DUPLICATE_REASON).otherwise(
        first_rule_violation(df, catalog, mapping)
    )
    df = stage_table(df.withColumn(REJECT_REASON_COL, reason).drop("is_first"))

    restored_df = df.withColumns(
        {name: F.col(backup_col) for name, backup_col in backup_cols.items()}
    )
    rejected_df = restored_df.where(F.col(REJECT_REASON_COL).isNotNull()).drop(
        *backup_cols.values()
    )

    cleaned_df = df.drop(*backup_cols.values())
    cleaned_df = cleaned_df.withColumns(
        {
            name: parse_number(column(name))
            for name in wholly_numeric(cleaned_df, markup_cols)
        }
    )
    if not catalog.strict:
        ranges = {
            mapping[name]: bounds
            for name, bounds in catalog.ranges.items()
            if name in mapping
        }
        cleaned_df = nullify_out_of_range(cleaned_df, ranges)
    return CleanedCatalog(catalog, mapping, cleaned_df, rejected_df)
