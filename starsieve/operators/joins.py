"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.operators.bounded import broadcast_if_small, local_table

MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 500
MAX_SALTS = 4_096


def _null_safe_left_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join on `keys` using null-safe equality, so that null keys match each other."""
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), condition, "left").drop(
        *key_aliases.values()
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Left join `lookup`, which must have one row per key, salting hot keys to spread them across tasks.

    A counting pass finds the hottest keys. Each is salted in proportion to its row count, and its
    lookup row is replicated per salt. Any other key holds under 1 / MAX_HOT_KEYS of the rows.
    """
    key_hash = F.xxhash64(*keys)
    key_counts_df = (
        rows.groupBy(key_hash.alias("_digest"))
        .count()
        .where(F.col("count") > ROWS_PER_SALT)
    )
    hot_keys = key_counts_df.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    if not hot_keys:
        return _null_safe_left_join(rows, lookup, keys)
    salt_counts = [
        (key, min(math.ceil(count / ROWS_PER_SALT), MAX_SALTS))
        for key, count in hot_keys
    ]
    salt_counts_df = F.broadcast(
        local_table(rows.sparkSession, salt_counts, "_digest bigint, _salts int")
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(
            salt_counts_df, key_hash == F.col("_digest"), "left"
        ).fillna({"_salts": 1})
        return joined_df.withColumn("_salt", salt).drop("_digest", "_salts")

    row_salt = F.pmod(F.hash(row_id), "_salts")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    return _null_safe_left_join(
        add_salt(rows, row_salt), add_salt(lookup, all_salts), [*keys, "_salt"]
    ).drop("_salt")


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Left join `lookup`, broadcasting it if small to avoid shuffling `rows` and using `salted_join` otherwise."""
    broadcast_df = broadcast_if_small(lookup)
    return (
        salted_join(rows, lookup, keys, row_id)
        if broadcast_df is None
        else _null_safe_left_join(rows, broadcast_df, keys)
    )
