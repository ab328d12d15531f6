"""Incremental exact deduplication of a corpus ingested in batches.

Every immutable snapshot has an index: exact hash buckets (digest to document ids) and static binary
fuse filters over the digests. A new batch groups its own digests, probes each snapshot's filters
with them, and looks up only the positives in the buckets. Documents that share a digest are then
compared byte for byte, so hash collisions cannot affect the result. Only their texts are shuffled.

Texts are equal if they are identical after collapsing each run of ASCII whitespace to one space.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.llm.fuse_filter import FuseFilter
from starsieve.llm.rows import (
    KeyTable,
    select_id_and_text,
    text_or_empty,
    unique_column_name,
)
from starsieve.operators.joins import salted_join
from starsieve.sources.folders import Folder, stage_table

KEYS_PER_FILTER = 1 << 20


def normalized(text: Column) -> Column:
    # Single spaces are not matched, which saves one replacement per word.
    return F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def digest_of(normalized_text: Column) -> Column:
    return F.unhex(F.sha2(normalized_text, 256))


@dataclass(frozen=True)
class Snapshot:
    """An immutable set of documents and its index. The index stores no text."""

    documents: DataFrame
    buckets: DataFrame
    filters: DataFrame
    shards: int

    @classmethod
    def build(
        cls, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> Snapshot:
        documents = select_id_and_text(docs, id_col, text_col)
        return cls.from_buckets(documents, _build_hash_buckets(documents))

    @classmethod
    def from_buckets(cls, documents: DataFrame, buckets: DataFrame) -> Snapshot:
        parallelism = documents.sparkSession.sparkContext.defaultParallelism
        n_shards = max(parallelism, math.ceil(buckets.count() / KEYS_PER_FILTER))
        keys = (
            buckets.select("key")
            .distinct()
            .withColumn("shard", F.pmod("key", F.lit(n_shards)))
        )
        schema = "shard long, seed long, segment_length long, fingerprints binary"
        return cls(
            documents,
            buckets,
            stage_table(keys.groupBy("shard").applyInArrow(_build_filter, schema)),
            n_shards,
        )

    def save(self, folder: Folder) -> None:
        folder.write_table("buckets", self.buckets)
        folder.write_table("filters", self.filters)
        folder.write_json("index.json", {"shards": self.shards})

    @classmethod
    def load(
        cls,
        folder: Folder,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> Snapshot:
        """Load the saved index for `docs` from `folder`."""
        tables = map(folder.read_table, ("buckets", "filters"))
        return cls(
            select_id_and_text(docs, id_col, text_col),
            *tables,
            folder.read_json("index.json")["shards"],
        )

    def screen(self, keys: KeyTable) -> DataFrame:
        """Filter the distinct `keys` to those that may be in the buckets.

        Each shard is split into subpartitions (`lane`) to bound the number of keys probed per task.
        """
        lanes_per_shard = max(1, math.ceil(keys.size / (self.shards * KEYS_PER_FILTER)))
        shard_lanes = F.explode(
            F.sequence(
                "shard", F.lit(self.shards * lanes_per_shard - 1), F.lit(self.shards)
            )
        )
        grouped_keys = keys.table.select(
            "key", F.pmod("key", F.lit(self.shards * lanes_per_shard)).alias("lane")
        ).groupBy("lane")
        filters = self.filters.withColumn("lane", shard_lanes).groupBy("lane")
        return grouped_keys.cogroup(filters).applyInArrow(_probe_filters, "key long")


def _build_filter(keys: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.build(keys["key"].to_numpy())
    row = vars(fuse_filter) | {
        "shard": keys["shard"][0].as_py(),
        "fingerprints": fuse_filter.fingerprints.tobytes(),
    }
    return pa.Table.from_pylist([row])


def _probe_filters(keys: pa.Table, filters: pa.Table) -> pa.Table:
    match_mask = np.zeros(len(keys), bool)
    for row in filters.to_pylist():
        fuse_filter = FuseFilter(
            row["seed"],
            row["segment_length"],
            np.frombuffer(row["fingerprints"], np.uint8),
        )
        match_mask |= fuse_filter.might_contain(keys["key"].to_numpy())
    return keys.select(["key"]).filter(match_mask)


def _build_hash_buckets(documents: DataFrame) -> DataFrame:
    digests = documents.select(
        "doc_id", digest_of(normalized(F.col("text"))).alias("digest")
    )
    return stage_table(digests.withColumn("key", F.xxhash64("digest")))


def _find_candidate_ids(
    batch_buckets: DataFrame, snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Return the ids of snapshot and batch documents that share a bucket with another document in the batch."""
    keys = KeyTable.of(batch_buckets.groupBy("key").count())
    candidates = [batch_buckets.join(keys.table.where("count > 1"), "key", "left_semi")]
    for snapshot in snapshots:
        hits = KeyTable.of(snapshot.screen(keys)).listed(snapshot.buckets, F.col("key"))
        candidates += [
            hits,
            batch_buckets.join(
                stage_table(hits.select("key").distinct()), "key", "left_semi"
            ),
        ]
    return reduce(DataFrame.unionByName, candidates).select("doc_id")


def _verdicts(
    documents: DataFrame, buckets: DataFrame, candidate_ids: DataFrame
) -> DataFrame:
    """Group candidates by normalized text and mark the one to keep: earliest `arrival`, then smallest id."""
    candidates = KeyTable.of(candidate_ids.distinct())
    texts = stage_table(
        candidates.listed(documents, F.col("doc_id")).withColumn(
            "text", normalized(F.col("text"))
        )
    )
    canonical = F.min(F.struct("arrival", F.isnull("doc_id"), "doc_id"))
    groups = texts.groupBy("text").agg(
        canonical["doc_id"].alias("keep_id"), F.count("*").alias("group_size")
    )
    verified = salted_join(texts, groups, ["text"], "doc_id").withColumn(
        "digest", digest_of(F.col("text"))
    )
    singletons = candidates.unlisted(buckets, F.col("doc_id")).withColumns(
        {"keep_id": "doc_id", "group_size": F.lit(1)}
    )
    return verified.unionByName(singletons, allowMissingColumns=True).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "arrival",
    )


def _union_with_arrival_order(tables: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        (table.withColumn("arrival", F.lit(i)) for i, table in enumerate(tables)),
    )


def match_batch(
    batch: DataFrame,
    snapshots: Sequence[Snapshot],
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find duplicates in `batch` like `find_exact_duplicates`, giving precedence to copies in earlier snapshots."""
    documents = select_id_and_text(batch, id_col, text_col)
    buckets = _build_hash_buckets(documents)
    results = _verdicts(
        _union_with_arrival_order(
            [*(snapshot.documents for snapshot in snapshots), documents]
        ),
        buckets.withColumn("arrival", F.lit(len(snapshots))),
        _find_candidate_ids(buckets, snapshots),
    )
    return results.where(F.col("arrival") == len(snapshots)).drop("arrival")


def find_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", batches: int = 2
) -> DataFrame:
    """Assign each row to a group of exact duplicates.

    Returns `doc_id`, `keep_id` (the smallest id with the same text), `group_size`, `kept` and
    `text_sha256` for each row.

    The input is split into `batches` id ranges. Each is checked against the snapshots of the
    preceding ranges, and the result does not depend on the number of batches.

    Null and empty texts are equal, and texts are compared in full regardless of length. Null ids
    sort last. Identical rows each count toward `group_size` and get the same result.
    """
    documents = select_id_and_text(docs, id_col, text_col)
    buckets = _build_hash_buckets(documents)
    boundaries = (
        buckets.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)
        if batches > 1
        else []
    )
    id_ranges = list(itertools.pairwise([-math.inf, *boundaries, math.inf]))
    range_key = F.coalesce("doc_id", F.lit(0))

    snapshots, candidates = [], []
    for low, high in id_ranges:
        in_batch = (range_key > low) & (range_key <= high)
        candidates.append(_find_candidate_ids(buckets.where(in_batch), snapshots))
        if len(candidates) < len(id_ranges):
            snapshots.append(
                Snapshot.from_buckets(
                    documents.where(in_batch), buckets.where(in_batch)
                )
            )
    results = _verdicts(
        _union_with_arrival_order([documents]),
        _union_with_arrival_order([buckets]),
        reduce(DataFrame.unionByName, candidates),
    )
    return results.drop("arrival")


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, with all columns. Identical rows are returned once."""
    results = stage_table(find_exact_duplicates(docs, id_col, text_col))
    doc_id = F.col(id_col).cast("long")
    duplicate_ids = KeyTable.of(
        results.where("group_size > 1").select("doc_id").distinct()
    )

    join_key = unique_column_name(docs, "key")
    sha256 = F.lower(F.hex(digest_of(normalized(text_or_empty(text_col)))))
    canonical = duplicate_ids.listed(results.where("kept"), F.col("doc_id"))
    candidates = duplicate_ids.listed(docs, doc_id).withColumn(
        join_key, F.concat_ws(":", doc_id, sha256)
    )
    retained_docs = candidates.join(
        canonical.select(F.concat_ws(":", "doc_id", "text_sha256").alias(join_key)),
        join_key,
        "left_semi",
    )
    return duplicate_ids.unlisted(docs, doc_id).union(
        retained_docs.dropDuplicates([join_key]).drop(join_key)
    )
