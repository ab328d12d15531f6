"""Tests for the production queries, run against the shared test tables."""

import hashlib
import html
import re
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starsieve.llm import queries
from starsieve.llm.tokens import Vocabulary
from tests.helpers import (
    assert_same_rows,
    read_arrow,
    read_pandas,
    roc_auc,
    to_sorted_rows,
    to_pandas,
)
from tests.llm import test_near_dedup, test_substring_dedup
from tests.llm.test_packing import assert_contiguous
from tests.test_executor_loss import simulate_executor_loss


@pytest.fixture(scope="module")
def texts(odd) -> dict[int, str]:
    return {
        doc_id: text or ""
        for doc_id, text in to_sorted_rows(
            read_arrow(odd, "documents").select(["doc_id", "text"])
        )
    }


@pytest.fixture(scope="module")
def token_ids(texts) -> dict[int, list[int]]:
    encodings = Tokenizer.from_buffer(Vocabulary.read().content).encode_batch_fast(
        list(texts.values())
    )
    return {doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings)}


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copy_groups, queries.EXACT_COPY_GROUPS_SQL),
        (queries.texts_without_boilerplate, queries.TEXTS_WITHOUT_BOILERPLATE_SQL),
        (queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL),
    ],
    ids=["copies", "boilerplate", "nearest"],
)
def test_query_matches_reference_sql(spark, odd, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.register(name, read_arrow(odd, name))
        expected = pa.table(connection.sql(sql))
    actual = query(spark, odd).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def test_repeated_passages_match_brute_force(spark, tiny):
    rows = to_sorted_rows(
        read_arrow(tiny, "documents").select(["doc_id", "text", "source"])
    )
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in test_substring_dedup.brute_force_substring_dedup(
            rows, 400
        )
    ]
    assert_same_rows(queries.repeated_passage_report(spark, tiny), expected)


def test_near_duplicates_match_brute_force(spark, odd, texts):
    assert_same_rows(
        queries.near_copy_groups(spark, odd),
        test_near_dedup.brute_force_near_dedup(texts, 2),
    )


def test_toxicity_model_generalizes_to_held_out_documents(spark, large):
    scores = to_pandas(queries.toxicity_scores(spark, large))
    assert len(scores) == 10_000 and scores.score.between(0, 1).all()
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    holdout = scores[scores.held_out].merge(read_pandas(large, "labels"))
    assert (
        roc_auc(holdout.toxic, holdout.score) > 0.95
        and (holdout.predicted == holdout.toxic).mean() > 0.97
    )


def test_token_counts_match_reference_tokenizer(spark, odd, texts, token_ids):
    expected = [
        (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 1_024)
        for doc_id, ids in token_ids.items()
    ]
    assert_same_rows(queries.token_counts(spark, odd), expected)


def test_every_token_is_packed_once_with_little_padding(spark, odd, token_ids):
    packed = to_pandas(queries.packed_pieces(spark, odd)).sort_values(
        ["doc_id", "start"]
    )
    assert_contiguous(packed, 2_048)
    assert packed.length.sum() > 0.99 * 2_048 * packed.sequence_id.nunique()
    assert (
        packed.groupby("doc_id").length.cumsum() == packed.start + packed.length
    ).all()
    assert packed.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(ids) + 1 for doc_id, ids in token_ids.items()
    }
    for piece in packed.itertuples():
        ids = np.array([*token_ids[piece.doc_id], 1], "<u4")
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(ids),
            zlib.crc32(ids[piece.start :][: piece.length]),
        )


def test_every_document_is_scheduled_within_its_window(spark, odd, texts):
    schedule = to_pandas(queries.source_schedule(spark, odd))
    assert (
        sorted(schedule.doc_id) == sorted(texts) and 0.8 < schedule.selected.mean() < 1
    )
    assert schedule.time.between(schedule.release, schedule.deadline - 1).all()
    assert schedule.groupby("time").source.nunique(dropna=False).max() == 1


def test_main_text_extraction_returns_article_content(spark, odd):
    expected = []
    for page_id, url, page in to_sorted_rows(read_arrow(odd, "pages")):
        blocks = re.split(
            "<[^>]*>", (page or "").partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_main_texts(spark, odd), expected)


@pytest.mark.parametrize("query", [queries.packed_pieces, queries.source_schedule])
def test_assigned_positions_are_stable_after_executor_loss(spark, tiny, query):
    result = query(spark, tiny)
    before = result.collect()
    simulate_executor_loss(spark)
    assert_same_rows(result.collect(), before)
