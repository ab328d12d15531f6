import numpy as np
import pyarrow as pa
import pytest

from starsieve.functions.arrow import from_matrix
from starsieve.llm.top_k import (
    ColumnarVectors,
    quantize,
    score_with_pruning,
    top_inner_products,
)
from tests.helpers import assert_same_rows
from tests.llm.corpora import table

SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(queries, candidates, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(map(int.__mul__, query, vec)), vec_id)
            for vec_id, vec in candidates
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    ("rows", "spread", "tile_values"), [(20_000, 3, 1 << 22), (300, 2**28, 400)]
)
def test_top_k_search_matches_brute_force(spark, rows, spread, tile_values):
    """Cover large tiles with many ties and one-third duplicates, and small tiles with sums beyond float64 precision."""
    vectors = np.random.default_rng(5).integers(-spread, spread, (rows, 13))
    vectors[::3] = vectors[0]
    candidates = list(enumerate(vectors.tolist()))
    candidates_df = table(spark, candidates, SCHEMA)
    actual = top_inner_products(
        candidates_df.where("vec_id < 40"), candidates_df, 7, tile_values=tile_values
    )
    assert_same_rows(actual, brute_force_top_k(candidates[:40], candidates, 7))


def test_skips_remaining_dimensions_of_pruned_candidates():
    vectors = np.ones((100, 16), np.int64)
    vectors[0] = 50
    candidates = ColumnarVectors.of(
        pa.table({"id": np.arange(100), "vector": from_matrix(vectors)}), 2, np.float64
    )
    query = ColumnarVectors.of(
        pa.table({"id": [-1], "vector": from_matrix(vectors[:1])}), 2, np.float64
    )
    candidates.values[1:, :, 1:] = 1e6
    _, matches, scores = score_with_pruning(query, candidates, np.array([40_000.0]))
    assert (matches.tolist(), scores.tolist()) == ([0], [40_000])


def test_edge_case_rows(spark):
    rows = [
        (0, [1.0, -0.5]),
        (0, [1.0, -0.5]),
        (1, [-0.0001, 0.5, 9.0]),
        (2, []),
        (3, [2.0]),
        (3, [2.0]),
        (4, None),
    ]
    rows += [
        (5, [1.0, None]),
        (6, [np.nan, 1.0]),
        (7, [np.inf, 1.0]),
        (None, [9.0, 0.0]),
    ]
    raw_df = table(spark, rows, "vec_id long, embedding array<float>")
    vectors = raw_df.withColumn("embedding", quantize("embedding")).selectExpr(
        "*", "'x' AS score", "'x' AS id"
    )
    actual = top_inner_products(vectors.where("vec_id IN (0, 4, 5, 6)"), vectors)
    assert_same_rows(
        actual,
        [(0, 1, 3, 2**21), (0, 2, 3, 2**21), (0, 3, 2, 0), (0, 4, 1, -1024 - 2**18)],
    )


def test_empty_input_and_overflow(spark):
    empty_df = table(spark, [], SCHEMA)
    overflow_df = table(spark, [(1, [2**40])], SCHEMA)
    assert (
        top_inner_products(empty_df, overflow_df).isEmpty()
        and top_inner_products(overflow_df, empty_df).isEmpty()
    )
    with pytest.raises(ValueError, match="overflow"):
        top_inner_products(overflow_df, overflow_df)
