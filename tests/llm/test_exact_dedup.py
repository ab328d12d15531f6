import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsieve.llm import exact_dedup
from starsieve.llm.exact_dedup import (
    Snapshot,
    drop_exact_duplicates,
    find_exact_duplicates,
    match_batch,
)
from starsieve.llm.fuse_filter import FuseFilter
from starsieve.llm.rows import KeyTable
from tests.helpers import assert_same_rows
from tests.llm.corpora import documents, table


def brute_force_exact_dedup(rows) -> list[tuple]:
    normalized_docs = [
        (doc_id, re.sub("[ \t-\r]+", " ", text or "")) for doc_id, text, _ in rows
    ]
    results = []
    for doc_id, text in normalized_docs:
        matching_ids = [
            other_id for other_id, other_text in normalized_docs if other_text == text
        ]
        keep_id = min(
            (match_id for match_id in matching_ids if match_id is not None),
            default=None,
        )
        results.append(
            (
                doc_id,
                keep_id,
                len(matching_ids),
                doc_id == keep_id,
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    return results


@pytest.mark.parametrize("size", [0, 1, 2, 50, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    members, non_members = np.split(
        np.random.default_rng(size).integers(-(2**63), 2**63, size + 50_000), [size]
    )
    fuse_filter = FuseFilter.build(np.tile(members, 2))
    assert (
        fuse_filter.might_contain(members).all()
        and fuse_filter.might_contain(non_members).mean() < 0.006
    )
    assert len(fuse_filter.fingerprints) <= 1.2 * size + 100


def test_normalizes_only_ascii_whitespace(spark, join_style):
    texts = [
        "a b",
        "a \t\r\n b",
        "a\x0bb",
        "a b ",
        " a b",
        "a\xa0b",
        "A b",
        "ab",
        *["hot"] * 1_200,
    ]
    rows = [(doc_id, text, "a") for doc_id, text in enumerate(reversed(texts))]
    assert_same_rows(
        find_exact_duplicates(table(spark, rows), batches=3),
        brute_force_exact_dedup(rows),
    )


def test_resolves_hash_collisions_by_comparing_bytes(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup,
        "digest_of",
        lambda text: F.length(text).cast("string").cast("binary"),
    )
    result_df = find_exact_duplicates(
        documents(spark, ["aa", "bb", "aa", "cc", "bb", "d"])
    )
    assert_same_rows(
        result_df.select("doc_id", "keep_id"), enumerate([0, 1, 0, 3, 1, 5])
    )


def test_matches_batch_against_saved_snapshots(spark, out, monkeypatch):
    monkeypatch.setattr(exact_dedup, "KEYS_PER_FILTER", 20)
    first_df = table(spark, [(900, "old", "a"), (901, "older", "a")])
    second_df = table(spark, [(800, "old", "a")])
    Snapshot.build(first_df).save(out)
    snapshots = [Snapshot.load(out, first_df), Snapshot.build(second_df)]
    result_df = match_batch(
        documents(spark, ["old", "new", "new", *map(str, range(400))]), snapshots
    )
    expected = [
        (0, 900, 3, False),
        (1, 1, 2, True),
        (2, 1, 2, False),
        *((doc_id, doc_id, 1, True) for doc_id in range(3, 403)),
    ]
    assert_same_rows(result_df.drop("text_sha256"), expected)
    assert snapshots[0].screen(KeyTable.of(spark.range(2_000).toDF("key"))).count() < 20


def test_handles_edge_case_rows(odd_docs, odd_rows):
    assert_same_rows(find_exact_duplicates(odd_docs), brute_force_exact_dedup(odd_rows))
    deduplicated_df = drop_exact_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "source"),
        set(odd_rows) - {(2, "", None)},
    )


def test_handles_empty_input(no_docs):
    assert find_exact_duplicates(no_docs).isEmpty()
