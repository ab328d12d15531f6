import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsieve.llm.run_length_index import RunLengthIndex
from starsieve.llm.stretches import StretchSplitter
from starsieve.llm.substring_dedup import (
    _find_repeated_ranges,
    remove_repeated_passages,
)
from tests.helpers import assert_same_rows
from tests.llm.corpora import apply_random_edits, generate_text, table


def brute_force_substring_dedup(rows, length: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    counts = Counter(
        text[offset : offset + length]
        for _, text in texts
        for offset in range(len(text) - length + 1)
    )
    results = []
    for doc_id, text in texts:
        removed = np.zeros(len(text), bool)
        for offset in range(len(text) - length + 1):
            if counts[text[offset : offset + length]] > 1:
                removed[offset : offset + length] = True
        boundaries = (
            np.flatnonzero(np.diff(removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        spans = [{"start": start, "end": end} for start, end in boundaries]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                np.frombuffer(text, np.uint8)[~removed].tobytes(),
            )
        )
    return results


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.text("ab\0", min_size=1, max_size=30).map(str.encode), min_size=1, max_size=6
    )
)
def test_matching_statistics_match_brute_force(texts):
    suffixes = [text[offset:] for text in texts for offset in range(len(text))]
    prefixes = Counter(
        suffix[:length] for suffix in suffixes for length in range(1, len(suffix) + 1)
    )
    expected = [
        sum(prefixes[suffix[:length]] > 1 for length in range(1, len(suffix) + 1))
        for suffix in suffixes
    ]
    assert RunLengthIndex.build(texts).matching_statistics().tolist() == expected


def test_index_of_near_duplicates_has_few_runs():
    rng = random.Random(2)
    original = generate_text(rng, 300)
    near_duplicates = [
        apply_random_edits(rng, original, 1).encode() for _ in range(100)
    ]
    assert (
        len(RunLengthIndex.build(near_duplicates).moves)
        < sum(map(len, near_duplicates)) / 30
    )


def test_splitter_covers_each_window_once_with_a_content_defined_key():
    text = (generate_text(random.Random(3), 4_000) * 3 + "ab" * 200).encode()
    keys = {}
    window_starts = []
    for start, end, key, _, _ in StretchSplitter(window=50, anchor=16).stretches(text):
        for offset in range(start, end - 49):
            window_starts.append(offset)
            assert keys.setdefault(text[offset : offset + 50], key) == key
    assert window_starts == list(range(len(text) - 49))


@pytest.mark.parametrize(("length", "shard_bytes"), [(400, 1 << 18), (60, 2_000)])
def test_substring_dedup_matches_brute_force(spark, length, shard_bytes):
    """The shared passages overflow the small shards, so their hot keys must be split further."""
    rng = random.Random(4)
    original = generate_text(rng, 600)
    passage = generate_text(rng, 400)
    repeated = generate_text(rng, 70)
    passage = passage.encode("ascii", "replace").decode()
    texts = [
        original,
        original,
        *(apply_random_edits(rng, original, num_edits) for num_edits in (1, 3, 10, 60)),
    ]
    for i, size in enumerate((length - 1, length, length + 1, length - 8)):
        substring = passage[i * 500 :][:size]
        texts += [
            f"{generate_text(rng, 9)}{chr(33 + j)}{substring}{chr(33 + j)}{generate_text(rng, 9)}"
            for j in range(60)
        ]
    texts += [
        f"{repeated} | {repeated}",
        "x" * length,
        "y" * (length + 1),
        "pq" * 3_000,
        "é" * 900,
    ]
    texts += [
        passage[2_100:][: length // 2],
        passage[2_100:][length // 2 : length],
        passage[2_100:][:length],
    ]
    rows = [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    actual = remove_repeated_passages(
        table(spark, rows), length, shard_bytes=shard_bytes
    )
    assert_same_rows(actual, brute_force_substring_dedup(rows, length))


def test_repeated_range_count_is_bounded_by_chunk_count(spark):
    rng = random.Random(5)
    original = generate_text(rng, 120)
    texts = [apply_random_edits(rng, original, 3).encode() for _ in range(200)]
    num_chunks = sum(
        len(list(StretchSplitter(window=100, anchor=33).stretches(text)))
        for text in texts
    )
    docs = spark.createDataFrame(list(enumerate(texts)), "owner long, text binary")
    assert (
        0
        < _find_repeated_ranges(docs, window=100, anchor=33, shard_bytes=2_000).count()
        <= num_chunks
    )


def test_edge_case_rows(odd_docs, odd_rows, join_style):
    assert_same_rows(
        remove_repeated_passages(odd_docs, 100),
        brute_force_substring_dedup(odd_rows, 100),
    )


def test_empty_input(no_docs):
    assert remove_repeated_passages(no_docs).isEmpty()
