"""Remove boilerplate lines, defined as lines that appear on many distinct sites.

Each line hash gets a HyperLogLog sketch of its sites. Sketches merge during aggregation, so a line
on a billion pages costs one small sketch per task. Estimates are used only when they are far from
the threshold; lines near it get an exact count. Only built-in Spark expressions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.llm.rows import KeyTable, join_sparse_lookup, row_key, text_or_empty
from starsieve.sources.folders import stage_table

# Minimum distance from the threshold, in standard errors, for an estimate to be trusted.
SKETCH_MARGIN_STD_ERRORS = 6


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int = 10
) -> DataFrame:
    """Find lines that appear on at least `min_sites` distinct sites.

    Takes (`line_hash`, `site`) rows and returns `line_hash`, `n_sites` and `is_exact`.
    """
    margin = 1 + SKETCH_MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**sketch_bits) * min_sites
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias(
        "n_sites"
    )
    approx_counts = stage_table(
        occurrences.groupBy("line_hash")
        .agg(estimate)
        .where(F.col("n_sites") >= min_sites - margin)
    )
    is_above_margin = F.col("n_sites") > min_sites + margin

    borderline = KeyTable.of(
        approx_counts.where(~is_above_margin).select("line_hash")
    ).listed(occurrences, F.col("line_hash"))
    exact_counts = borderline.groupBy("line_hash").agg(
        F.count_distinct("site").alias("n_sites")
    )
    confirmed = exact_counts.where(F.col("n_sites") >= min_sites).withColumn(
        "is_exact", F.lit(True)
    )
    return (
        approx_counts.where(is_above_margin)
        .withColumn("is_exact", F.lit(False))
        .unionByName(confirmed)
    )


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 5,
    sketch_bits: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
) -> DataFrame:
    """Remove lines that appear on at least `min_sites` distinct sites.

    Returns `doc_id`, the cleaned `text`, `n_lines` and `n_removed` for each row.

    Lines are split on line feeds and trimmed for comparison. Blank lines are always kept. A null or
    empty text counts as one blank line, and texts are never truncated. A null site does not add to
    any line's site count, but its documents are still cleaned. Duplicate rows do not add to the
    count either, and all of them are returned.
    """
    rows = docs.select(
        row_key(id_col, text_col).alias("row"),
        F.when(F.col(site_col).isNotNull(), F.xxhash64(site_col)).alias("site"),
        text_or_empty(text_col).alias("text"),
    )
    trimmed_line = F.btrim("line", F.lit(" \t\r"))
    occurrences = stage_table(
        rows.select(
            "row", "site", F.posexplode(_lines(F.col("text"))).alias("line_no", "line")
        )
        .where(trimmed_line != "")
        .select("row", "site", "line_no", F.xxhash64(trimmed_line).alias("line_hash"))
    )
    boilerplate = KeyTable.of(
        find_boilerplate_lines(occurrences, min_sites, sketch_bits).select("line_hash")
    )
    removals = boilerplate.listed(occurrences, F.col("line_hash")).groupBy("row")
    with_removals = join_sparse_lookup(
        rows.drop("site"),
        removals.agg(F.collect_set("line_no").alias("removed")),
        "row",
    ).select(
        "row",
        _lines(F.col("text")).alias("lines"),
        F.coalesce("removed", F.array()).alias("removed"),
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    return with_removals.select(
        F.col("row.id").alias("doc_id"),
        F.array_join(
            F.transform(retained_indices, lambda line_no: F.get("lines", line_no)), "\n"
        ).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("removed").cast("long").alias("n_removed"),
    )
