"""Near-duplicate detection based on the Jaccard similarity of word shingles.

1. Compute a similarity sketch for each document and split it into LSH bands (see `shingles`).
   Documents with identical shingle sets are first collapsed into a single node.
2. Bucket the nodes by band. Verify each node on the full shingle sets against the leaders of its
   buckets rather than against all members. This connects a cluster of any size with only a few
   comparisons per member.
3. A larger bucket that still spans several components may contain a missed link. Apply an exact
   prefix filter (Xiao et al., 2008) to its nodes: two sets can only be similar if they share a
   shingle in their rarest-first prefixes. Only such pairs from different components are verified,
   so thousands of documents that merely share a passage produce no candidates.

Every link between nodes that share a band is therefore found directly or transitively. With the
default bands, a pair exactly at the 0.8 threshold shares no band with probability 5e-6.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from starsieve.functions.arrow import from_matrix
from starsieve.llm.arrays import rebatch_by_bytes, sizes_to_offsets
from starsieve.llm.components import connected_components
from starsieve.llm.rows import KeyTable, select_id_and_text
from starsieve.llm.shingles import band_keys, shingle_sets, similarity_sketches
from starsieve.llm.tasks import map_batches
from starsieve.operators.joins import salted_join
from starsieve.sources.folders import stage_table

BATCH_BYTES = 2 << 20
LEADERS_PER_NODE = 3
# Prefix buckets with more members than this outside their largest component are first merged through a leader.
LARGE_BUCKET_SIZE = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking sets of `words`-word shingles with a Jaccard similarity of at least `threshold`."""

    words: int = 5
    threshold: float = 0.8
    bands: int = 40
    rows_per_band: int = 6

    def is_enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets with these sizes and this overlap meet the threshold, using integer arithmetic."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()
        )
        return (
            overlap.cast("long") * (numerator + denominator)
            >= (size.cast("long") + other_size) * numerator
        )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `kept` for each row.

    Null or empty texts have no shingles and no links. Texts are never truncated. Rows with a null id
    have no links either and are kept with a null component. Rows that share an id are treated as one
    document, linked through any of their texts, and are all returned.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    sketches = stage_table(_compute_sketches(texts, similarity))
    valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    node_aggs = [
        F.min("doc_id").alias("node"),
        F.count("*").alias("count"),
        F.first("bands").alias("bands"),
    ]
    nodes = stage_table(valid_sketches.groupBy("digest").agg(*node_aggs))
    duplicate_links = valid_sketches.join(nodes.where("count > 1"), "digest").select(
        "doc_id", "node"
    )

    members = _bucket_members(nodes)
    candidates = KeyTable.of(members.select("node").distinct())
    sets = stage_table(
        _build_shingle_table(
            candidates.listed(texts, F.col("doc_id")), similarity.words
        )
    )
    components = connected_components(
        _verified(_leader_pairs(members), sets, similarity).union(duplicate_links)
    )
    components = _merge_missed_links(components, members, sets, similarity)

    documents = sketches.select(F.col("doc_id").alias("node"), "n_shingles")
    return _assign_components(documents, components).select(
        F.col("node").alias("doc_id"),
        "n_shingles",
        F.col("component").alias("component_id"),
        F.col("node").eqNullSafe(F.col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the input rows that `find_near_duplicates` marks as kept, unchanged."""
    duplicate_ids = (
        find_near_duplicates(docs, similarity, id_col, text_col)
        .where("NOT kept")
        .select("doc_id")
    )
    return KeyTable.of(duplicate_ids).unlisted(docs, F.col(id_col).cast("long"))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    words = similarity.words
    bands = similarity.bands
    bins = similarity.bands * similarity.rows_per_band

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            sizes, hashes = shingle_sets(batch["text"], words)
            digests = pa.array(
                [
                    xxh3_128_digest(doc_hashes)
                    for doc_hashes in np.split(hashes, np.cumsum(sizes)[:-1])
                ]
            )
            keys = from_matrix(
                band_keys(similarity_sketches(sizes, hashes, bins), bands)
            )
            yield pa.record_batch(
                [batch["doc_id"], sizes, digests, keys],
                ["doc_id", "n_shingles", "digest", "bands"],
            )

    return map_batches(
        texts,
        sketch_batches,
        "doc_id long, n_shingles long, digest binary, bands array<long>",
    )


def _build_shingle_table(texts: DataFrame, words: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            sizes, hashes = shingle_sets(batch["text"], words)
            shingles = pa.ListArray.from_arrays(
                sizes_to_offsets(sizes).astype(np.int32), hashes.view(np.int64)
            )
            yield pa.record_batch([batch["doc_id"], shingles], ["node", "shingles"])

    return map_batches(texts, shingle_batches, "node long, shingles array<long>")


def _assign_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return `bucket`, `node`, `leader` and `members` (the bucket size) for buckets with at least two nodes."""
    entries = nodes.select(F.explode("bands").alias("bucket"), "node")
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("members")
    )
    shared = KeyTable.of(buckets.where("members > 1"))
    return stage_table(
        shared.joined(entries, F.col("bucket"), "inner").select(
            "bucket", "node", "leader", "members"
        )
    )


def _leader_pairs(members: DataFrame) -> DataFrame:
    """Pair each node with its most frequent leaders and with the leader of any two-member bucket it is in."""
    grouped_pairs = members.where("node != leader").groupBy("node", "leader")
    pair_counts = grouped_pairs.agg(
        F.count("*").alias("buckets"), F.min("members").alias("members")
    )
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("buckets"), "leader")
    )
    return pair_counts.withColumn("rank", rank).where(
        f"rank <= {LEADERS_PER_NODE} OR members = 2"
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (`node`, `leader`) pairs that meet the threshold. The join is salted to handle skewed leaders."""
    candidates = KeyTable.of(pairs.select("node", "leader"))
    node_sets, leader_sets = (
        candidates.by(side).listed(sets, F.col("node")) for side in ("node", "leader")
    )
    joined = salted_join(
        candidates.table, leader_sets.toDF("leader", "leading"), ["leader"], "node"
    ).join(node_sets, "node")
    overlap = F.size(F.array_intersect("shingles", "leading"))
    return joined.where(
        similarity.is_enough(overlap, F.size("shingles"), F.size("leading"))
    ).select("node", "leader")


def _merge_missed_links(
    components: DataFrame,
    members: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Merge components connected by links that the leader comparisons missed."""
    bucket_nodes = members.where("members > 2").select("bucket", "node")
    bucket_status = (
        _assign_components(bucket_nodes, components)
        .groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("open"))
    )
    unresolved_nodes = KeyTable.of(
        bucket_nodes.join(stage_table(bucket_status.where("open")), "bucket")
        .select("node")
        .distinct()
    )
    if not unresolved_nodes.size:
        return components
    prefixes = _build_prefix_index(
        unresolved_nodes.listed(sets, F.col("node")), similarity
    )

    def verify_and_merge(pairs: DataFrame) -> DataFrame | None:
        links = stage_table(_verified(pairs, sets, similarity))
        return (
            None if links.isEmpty() else connected_components(components.union(links))
        )

    while not (entries := _cross_component_entries(prefixes, components)).isEmpty():
        large_buckets = entries.where(F.col("outsiders") > LARGE_BUCKET_SIZE)
        merged = (
            None
            if large_buckets.isEmpty()
            else verify_and_merge(
                _find_candidate_pairs(
                    large_buckets,
                    _select_likeliest_outsiders(large_buckets),
                    similarity,
                )
            )
        )
        if merged is None:
            return (
                verify_and_merge(
                    _find_candidate_pairs(
                        entries, entries.where("is_outsider"), similarity
                    )
                )
                or components
            )
        components = merged
    return components


def _build_prefix_index(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Index the shingles that could be the rarest one a set shares with a similar set.

    With a set's shingles ordered rarest first, `rest` is the length of the suffix starting at this one.
    It bounds any overlap that starts here, so it must meet the threshold for the smallest set that has
    the shingle in its prefix.
    """
    sized_sets = sets.select(
        "node",
        F.hash("shingles").alias("variant"),
        F.size("shingles").alias("size"),
        "shingles",
    )
    entries = sized_sets.select(
        "node", "variant", "size", F.explode("shingles").alias("shingle")
    )
    shared = entries.join(
        stage_table(entries.groupBy("shingle").count().where("count > 1")), "shingle"
    )
    suffix_length = F.row_number().over(
        Window.partitionBy("node", "variant").orderBy(F.desc("count"), "shingle")
    )
    ranked = shared.select("shingle", "node", "size", suffix_length.alias("rest"))
    prefixes = stage_table(
        ranked.where(similarity.is_enough(F.col("rest"), F.col("size"), F.col("rest")))
    )

    buckets = prefixes.groupBy("shingle").agg(
        F.min("size").alias("smallest"), F.count("*").alias("count")
    )
    shared_prefixes = prefixes.join(stage_table(buckets.where("count > 1")), "shingle")
    candidates = shared_prefixes.where(
        similarity.is_enough(F.col("rest"), F.col("size"), F.col("smallest"))
    )
    return candidates.select(prefixes.columns)


def _cross_component_entries(prefixes: DataFrame, components: DataFrame) -> DataFrame:
    """Return entries of prefix buckets that span components, flagging those outside the bucket's largest one."""
    entries = stage_table(_assign_components(prefixes, components))
    component_counts = (
        entries.groupBy("shingle", "component").count().groupBy("shingle")
    )
    buckets = component_counts.agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    cross_component = entries.join(
        stage_table(buckets.where("outsiders > 0")), "shingle"
    )
    return stage_table(
        cross_component.withColumn(
            "is_outsider", F.col("component") != F.col("largest")
        )
    )


def _select_likeliest_outsiders(entries: DataFrame) -> DataFrame:
    """For each bucket, select the `is_outsider` entry with the fewest shingles before the shared one."""
    entry = F.struct(F.col("size") - F.col("rest"), "node", "component", "size", "rest")
    leaders = (
        entries.where("is_outsider").groupBy("shingle").agg(F.min(entry).alias("entry"))
    )
    return stage_table(leaders.select("shingle", "entry.*"))


def _find_candidate_pairs(
    entries: DataFrame, leaders: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair nodes with same-bucket leaders from other components where the overlap bound meets the threshold."""
    leader_entries = leaders.select(
        "shingle", F.struct("node", "component", "size", "rest").alias("other")
    )
    can_match = similarity.is_enough(
        F.least("rest", "other.rest"), F.col("size"), F.col("other.size")
    )
    pairs = entries.join(leader_entries, "shingle").where(
        (F.col("component") != F.col("other.component")) & can_match
    )
    return pairs.select("node", F.col("other.node").alias("leader")).distinct()
