"""Helpers for filtering and joining rows by key without shuffling the text of unmatched rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.sources.folders import stage_table

# Keeps the broadcast hash table under 256 MB, assuming rows of at most four 64-bit values.
MAX_BROADCAST_KEYS = 1 << 21


def text_or_empty(column: str | Column) -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )


def row_key(id_col: str, text_col: str) -> Column:
    """Build a composite key of id and text hash. Only duplicate rows share a key, even with null or reused ids."""
    return F.struct(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("content")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class KeyTable:
    """A materialized numeric table whose first column is the join key. It is broadcast if small enough."""

    table: DataFrame
    size: int

    @classmethod
    def of(cls, keys: DataFrame) -> KeyTable:
        staged = stage_table(keys)
        return cls(staged, staged.count())

    @property
    def is_small(self) -> bool:
        return self.size <= MAX_BROADCAST_KEYS

    def by(self, column: str) -> KeyTable:
        return KeyTable(self.table.select(column), self.size)

    def joined(self, rows: DataFrame, key: Column, how: str) -> DataFrame:
        """Join `rows` to this table using null-safe equality. This table's columns come last."""
        right = self.table.toDF(
            *(unique_column_name(rows, name) for name in self.table.columns)
        )
        return rows.join(
            F.broadcast(right) if self.is_small else right,
            key.eqNullSafe(F.col(right.columns[0])),
            how,
        )

    def listed(self, rows: DataFrame, key: Column) -> DataFrame:
        return self.joined(rows, key, "left_semi")

    def unlisted(self, rows: DataFrame, key: Column) -> DataFrame:
        return self.joined(rows, key, "left_anti")


def join_sparse_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Left- or inner-join `rows` to `lookup`, which has at most one row, of any width, per key.

    If the lookup keys are few enough to broadcast, only the matching rows are shuffled.
    """
    staged = KeyTable.of(lookup)
    lookup, lookup_keys = staged.table, staged.by(key)
    if not lookup_keys.is_small:
        return rows.join(lookup, key, how)
    matched = lookup_keys.listed(rows, F.col(key)).join(lookup, key)
    return (
        matched
        if how == "inner"
        else matched.unionByName(lookup_keys.unlisted(rows, F.col(key)), True)
    )
