"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last only filter `docs` and preserve its schema. Null text is treated as empty, so null and
empty documents deduplicate to a single row. A null source is treated as its own source, duplicate
rows are kept once, text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsieve.llm.exact_dedup import drop_exact_duplicates
from starsieve.llm.mixing import mix_sources, compute_training_times
from starsieve.llm.near_dedup import drop_near_duplicates
from starsieve.llm.packing import (
    split_into_pieces,
    renumber_sequences_by_time,
    pack_pieces,
)
from starsieve.llm.queries import fit_on_training_labels, read_documents
from starsieve.llm.toxicity import drop_toxic
from starsieve.sources.folders import create_scratch_folder


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a toxicity model on the `labels` table in `sf_dir` and drop documents scoring 0.5 or higher."""
    return drop_toxic(docs, fit_on_training_labels(spark, docs, sf_dir))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents on whitespace-normalized text, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def mixed_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample larger-than-average sources and interleave all sources evenly."""
    return mix_sources(docs)


def packed_into_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pack 2,048-token sequences in training order. Return one row per piece with its token ids and position."""
    return renumber_sequences_by_time(
        pack_pieces(split_into_pieces(docs)), compute_training_times(docs)
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed_to_target_weights),
    ("packing", packed_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is materialized as Parquet in shared storage and deleted once the next is written.
    """
    docs = read_documents(spark, sf_dir)
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark)
        docs = folder.write_table(name, stage(spark, docs, sf_dir))
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs
