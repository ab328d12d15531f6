"""Exact substring deduplication: remove long passages that occur more than once in the corpus.

The corpus is too large to index on one machine, so it is sharded without losing matches: texts are
split into stretches such that identical windows share a key (see `stretches`). A stretch with a
unique key has no duplicates elsewhere. Identical stretches are deduplicated and counted before any
text is shuffled. The distinct stretches of a key go to one shard, where a run-length Burrows-Wheeler
index streams their matching statistics and marks the long matches (see `run_length_index`).

A skewed key with too many distinct stretches for one shard, such as a short passage in millions of
contexts, is split recursively with longer anchors, up to the length of the window itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsieve.llm.arrays import strings
from starsieve.llm.rows import KeyTable, join_sparse_lookup, row_key, shuffle_partitions
from starsieve.llm.run_length_index import RunLengthIndex
from starsieve.llm.stretches import CHUNK_BYTES, split_into_stretches
from starsieve.sources.folders import stage_table

SHARD_BYTES = 1 << 18
# Each recursive split divides the number of windows per stretch by this factor.
NARROWING = 16


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every substring of `min_length` bytes that also occurs at another position in the corpus.

    Each output row has `doc_id`, `n_bytes`, the maximal removed `spans` (`start`, `end`), and the
    remaining UTF-8 bytes as `kept`. A span boundary may fall inside a character. All occurrences
    are removed, even if they overlap or are in the same document. Matches never cross documents.

    Null texts are treated as empty, and long texts are not truncated. Duplicate rows count as
    repeats of each other. Ids are only passed through, so they may be null or non-unique.
    """
    if not 2 <= min_length <= CHUNK_BYTES // 2:
        raise ValueError(f"min_length must lie between 2 and {CHUNK_BYTES // 2}")
    text_bytes = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(
        row_key(id_col, text_col).alias("owner"), text_bytes.alias("text")
    )
    ranges = _find_repeated_ranges(
        texts, min_length, max(1, min_length // 3), shard_bytes
    )

    spans = F.coalesce("spans", F.array())
    n_bytes = F.octet_length("text").cast("long")
    gap_starts = F.array_prepend(F.col("spans.end"), 0)
    gap_ends = F.array_append(F.col("spans.start"), n_bytes)
    gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: _slice_text_bytes(start, end).cast("string"),
    )
    return join_sparse_lookup(texts, _merge_ranges(ranges), "owner").select(
        F.col("owner.id").alias("doc_id"),
        n_bytes.alias("n_bytes"),
        spans.alias("spans"),
        F.coalesce(F.array_join(gaps, "").cast("binary"), "text").alias("kept"),
    )


def _slice_text_bytes(start: Column, end: Column) -> Column:
    return F.col("text").substr((start + 1).cast("int"), (end - start).cast("int"))


def _find_repeated_ranges(
    texts: DataFrame, window: int, anchor: int, shard_bytes: int
) -> DataFrame:
    """Return possibly overlapping ranges (`owner`, `start`, `end`) that cover exactly the repeated windows."""
    stretches = stage_table(split_into_stretches(texts, window, anchor))
    needs_matching = (F.min("digest") != F.max("digest")) | F.bool_or("recurs")
    key_stats = stretches.groupBy("key").agg(
        F.count("*").alias("count"), needs_matching.alias("varied")
    )
    # Stage the aggregate: joining it directly would prevent splitting a skewed key across tasks.
    repeated_keys = stage_table(key_stats.where("count > 1 OR varied").drop("count"))
    candidates = stage_table(stretches.drop("recurs").join(repeated_keys, "key"))

    representative = F.min(F.struct("owner", "start", "end")).alias("example")
    variants = (
        candidates.where("varied")
        .groupBy("key", "digest")
        .agg(F.count("*").alias("copies"), representative)
    )
    matches = _find_variant_matches(
        stage_table(variants), texts, window, anchor, shard_bytes
    )
    # A stretch is shorter than two windows, so its matches all overlap and each copy only needs their union.
    match_bounds = matches.groupBy("key", "digest").agg(
        F.min("start").alias("match_start"), F.max("end").alias("match_end")
    )
    partial_matches = candidates.where("varied").join(
        stage_table(match_bounds), ["key", "digest"]
    )
    full_matches = candidates.where("NOT varied").select("owner", "start", "end")
    return full_matches.union(
        partial_matches.selectExpr("owner", "start + match_start", "start + match_end")
    )


def _find_variant_matches(
    variants: DataFrame, texts: DataFrame, window: int, anchor: int, shard_bytes: int
) -> DataFrame:
    """Return the repeated ranges (`key`, `digest`, `start`, `end`) within each distinct stretch."""
    length = F.col("example.end") - F.col("example.start")
    key_sizes = variants.groupBy("key").agg(F.sum(length + 1).alias("bytes"))
    skewed_keys = KeyTable.of(
        key_sizes.where((F.col("bytes") > shard_bytes) & F.lit(anchor < window)).select(
            "key"
        )
    )

    duplicates = variants.where("copies > 1").select(
        "key", "digest", F.lit(0).alias("start"), length.alias("end")
    )
    unskewed_variants = _attach_variant_text(
        skewed_keys.unlisted(variants, F.col("key")), texts
    )
    matches = duplicates.union(
        _match_with_index(unskewed_variants, window, shard_bytes)
    )
    if not skewed_keys.size:
        return matches
    skewed_variants = _attach_variant_text(
        skewed_keys.listed(variants, F.col("key")), texts
    )
    skewed_texts = stage_table(
        skewed_variants.select(F.struct("key", "digest").alias("owner"), "text")
    )
    skewed_matches = _find_repeated_ranges(
        skewed_texts, window, window - (window - anchor) // NARROWING, shard_bytes
    )
    return matches.union(skewed_matches.select("owner.*", "start", "end"))


def _attach_variant_text(variants: DataFrame, texts: DataFrame) -> DataFrame:
    spans = F.collect_list(
        F.struct("key", "digest", "example.start", "example.end")
    ).alias("wanted")
    joined = join_sparse_lookup(
        texts,
        variants.groupBy(F.col("example.owner").alias("owner")).agg(spans),
        "owner",
        "inner",
    )
    substrings = F.transform(
        "wanted",
        lambda x: F.struct(
            x.key.alias("key"),
            x.digest.alias("digest"),
            _slice_text_bytes(x.start, x.end),
        ),
    )
    return joined.select(F.inline(substrings)).toDF("key", "digest", "text")


def _iter_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[list[tuple[int, int, bytes]]]:
    """Group rows already sorted by key into shards of about `shard_bytes`, never splitting a key across shards."""
    shard, size = [], 0
    for batch in batches:
        for key, digest, text in zip(*map(strings, batch.columns)):
            if size >= shard_bytes and key != shard[-1][0]:
                yield shard
                shard, size = [], 0
            shard.append((key, digest, text))
            size += len(text) + 1
    if shard:
        yield shard


def _match_with_index(variants: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, shard_bytes):
            keys, digests, texts = zip(*shard)
            text_indices, starts, ends = RunLengthIndex.build(texts).long_matches(
                window
            )
            columns = [
                np.array(keys)[text_indices],
                np.array(digests)[text_indices],
                starts,
                ends,
            ]
            yield pa.record_batch(columns, ["key", "digest", "start", "end"])

    partitioned = variants.repartition(
        shuffle_partitions(variants.sparkSession), "key"
    ).sortWithinPartitions("key")
    return partitioned.mapInArrow(
        find_matches, "key long, digest long, start long, end long"
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent ranges into a sorted `spans` array per `owner`."""
    window_spec = Window.partitionBy("owner").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = ranges.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    numbered = flagged.withColumn("span_no", F.count_if("opens").over(window_spec))
    spans = numbered.groupBy("owner", "span_no").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("owner").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
