"""Queries that run the corpus operators with production settings over full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.llm.exact_dedup import find_exact_duplicates
from starsieve.llm.html_extraction import extract_main_text, fit_content_weights
from starsieve.llm.line_dedup import remove_boilerplate
from starsieve.llm.mixing import schedule_sources
from starsieve.llm.near_dedup import SimilarityConfig, find_near_duplicates
from starsieve.llm.packing import split_into_pieces, pack_pieces
from starsieve.llm.substring_dedup import remove_repeated_passages
from starsieve.llm.tokens import count_tokens
from starsieve.llm.top_k import quantize, top_inner_products
from starsieve.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from starsieve.sources.tables import read_repartitioned, read_table

TOKEN_LIMIT = 1_024
FOLDS = 5
QUERY_EVERY = 100


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "documents")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and mark the document to keep in each group, so that no text is trained on twice."""
    return find_exact_duplicates(read_documents(spark, data_dir))


EXACT_COPY_GROUPS_SQL = r"""
WITH normal AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM normal
WINDOW copies AS (PARTITION BY text)
"""


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources, such as licences and footers, from each document."""
    return remove_boilerplate(read_documents(spark, data_dir))


TEXTS_WITHOUT_BOILERPLATE_SQL = """
WITH split AS (
    SELECT doc_id, source, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM split
), contents AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines
), judged AS (
    SELECT *, content <> '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 5 AS removed FROM contents
)
SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT removed), '') AS text,
       count(*) AS n_lines, count(*) FILTER (removed) AS n_removed
FROM judged
GROUP BY doc_id
"""


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is removed by dropping all repeated passages of at least 400 bytes."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 neighbours by inner product for every 100th embedding."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("embedding")
    )
    return top_inner_products(
        vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def is_held_out() -> Column:
    """Check whether a document is in the 20% holdout set, whose labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def fit_on_training_labels(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    return fit_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag the holdout set for unbiased evaluation."""
    docs = read_documents(spark, data_dir)
    return score_toxicity(docs, fit_on_training_labels(spark, docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece with a checksum of its token ids."""
    pieces = split_into_pieces(read_documents(spark, data_dir))
    return pack_pieces(
        pieces.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in a training order that interleaves the sources evenly."""
    return schedule_sources(read_documents(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed the 1,024-token context limit."""
    return count_tokens(read_documents(spark, data_dir)).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with a word-bigram Jaccard similarity of at least 0.8 and mark the one to keep per group."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(words=2)
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, using weights fitted on pages that mark up their main content."""
    pages = read_repartitioned(spark, data_dir, "pages").select(
        "page_id", "url", "html"
    )
    return extract_main_text(pages, fit_content_weights(pages)).withColumn(
        "n_chars", F.length("text").cast("long")
    )
