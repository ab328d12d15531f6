import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsieve.llm import components, near_dedup
from starsieve.llm.components import connected_components
from starsieve.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from starsieve.llm.shingles import EMPTY_BIN, shingle_sets, similarity_sketches
from tests.helpers import assert_same_rows
from tests.llm.corpora import documents, apply_random_edits, generate_text, table


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_component_roots(nodes, edges) -> dict[int, int]:
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return {node: min(group) for node, group in groups.items()}


def brute_force_near_dedup(texts: dict[int, str], width: int) -> list[tuple]:
    sets = {
        doc_id: set(map(hash, shingles(text, width))) for doc_id, text in texts.items()
    }

    def is_similar(a: set, b: set) -> bool:
        return 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b), 1) and 9 * len(
            a & b
        ) >= 4 * (len(a) + len(b))

    roots = find_component_roots(
        sets,
        [
            (a, b)
            for a, b in itertools.combinations(sets, 2)
            if is_similar(sets[a], sets[b])
        ],
    )
    return [
        (doc_id, len(sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


@pytest.fixture
def verified_pairs(monkeypatch) -> list[int]:
    """Record the number of candidate pairs in each verification round."""
    counts, verify = [], near_dedup._verified

    def count_and_verify(pairs, *args):
        counts.append(pairs.count())
        return verify(pairs, *args)

    monkeypatch.setattr(near_dedup, "_verified", count_and_verify)
    return counts


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("aAéÉ \n\x0b\xa0\x1c", max_size=25), min_size=1, max_size=4),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    sizes, hashes = shingle_sets(pa.array(texts), width)
    hashed = [set(doc_hashes) for doc_hashes in np.split(hashes, np.cumsum(sizes)[:-1])]
    unhashed = [shingles(text, width) for text in texts]
    assert sizes.tolist() == list(map(len, unhashed))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


@pytest.mark.parametrize("size", [9, 90, 9_000])
def test_sketches_have_no_empty_bins_and_match_minhash_accuracy(size):
    unions = np.random.default_rng(9).integers(
        0, 2**64, (100, size * 10 // 9), np.uint64
    )
    sides = unions[:, :size], unions[:, -size:]
    left, right = (
        similarity_sketches(np.full(100, size), sets.ravel(), 240) for sets in sides
    )
    agreement = (left == right).mean(axis=1)
    assert (
        (left != EMPTY_BIN).all()
        and abs(agreement.mean() - 0.8) < 0.01
        and agreement.std() < 1.2 * (0.16 / 240) ** 0.5
    )


@pytest.mark.parametrize("task_links", [0, components.MAX_TASK_LINKS])
def test_connected_components_of_path_star_and_isolated_edges(
    spark, monkeypatch, task_links
):
    monkeypatch.setattr(components, "MAX_TASK_LINKS", task_links)
    path = random.Random(10).sample(range(40), 40)
    edges = [
        *itertools.pairwise(path),
        *((500, node) for node in range(100, 900)),
        (-1, -2),
        (-2, -1),
        (99, 99),
    ]
    roots = find_component_roots(set(itertools.chain(*edges)), edges)
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_same_rows(
        connected_components(table(spark, edges, "a long, b long")), expected
    )


def test_small_multi_partition_graph_uses_star_contraction(spark, monkeypatch):
    rounds, large_star = [], components._large_star
    monkeypatch.setattr(
        components, "_large_star", lambda edges: rounds.append(1) or large_star(edges)
    )
    path = spark.range(0, 40, 1, 4).selectExpr("id", "id + 1")
    assert_same_rows(connected_components(path), [(node, 0) for node in range(1, 41)])
    assert rounds


@pytest.mark.parametrize("leaders", [0, near_dedup.LEADERS_PER_NODE])
def test_near_duplicate_groups_match_brute_force(spark, monkeypatch, leaders):
    """With no leaders, the prefix filter must find every edge in the larger buckets."""
    monkeypatch.setattr(near_dedup, "LEADERS_PER_NODE", leaders)
    rng = random.Random(11)
    original = generate_text(rng, 100)
    passage = generate_text(rng, 100)
    texts = [apply_random_edits(rng, original, rng.randint(0, 9)) for _ in range(150)]
    texts += [f"{passage} {generate_text(rng, rng.randint(8, 30))}" for _ in range(150)]
    texts += itertools.accumulate(
        range(30),
        lambda text, _: apply_random_edits(rng, text, 5),
        initial=generate_text(rng, 100),
    )
    texts += [
        "a b c d e",
        "A  b c d e f",
        "u v w x",
        "u v w x y",
        "one",
        "ONE",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    actual = find_near_duplicates(documents(spark, texts), SimilarityConfig(words=2))
    assert_same_rows(actual, brute_force_near_dedup(dict(enumerate(texts)), 2))


def test_large_groups_need_few_comparisons_per_document(spark, verified_pairs):
    rng = random.Random(12)
    original = generate_text(rng, 100)
    passage = generate_text(rng, 100)
    texts = [apply_random_edits(rng, original, 2) for _ in range(1_500)] + [
        f"{passage} {generate_text(rng, 20)}" for _ in range(1_500)
    ]
    deduplicated = drop_near_duplicates(
        documents(spark, texts), SimilarityConfig(words=2)
    )
    assert sorted(row.doc_id for row in deduplicated.collect()) == [
        0,
        *range(1_500, 3_000),
    ]
    assert sum(verified_pairs) < 5 * len(texts)


def test_edge_case_rows(odd_docs, odd_rows, join_style):
    expected = [
        (doc_id, len(shingles(text, 5)), doc_id, True) for doc_id, text, _ in odd_rows
    ]
    assert_same_rows(find_near_duplicates(odd_docs), expected)


def test_empty_input(no_docs):
    assert find_near_duplicates(no_docs).isEmpty()
