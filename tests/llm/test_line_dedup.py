from starsieve.llm.line_dedup import remove_boilerplate, find_boilerplate_lines
from tests.helpers import assert_same_rows
from tests.llm.corpora import table


def test_removes_lines_by_distinct_site_count_not_frequency(spark, join_style):
    rows = [
        (doc_id, f"own {doc_id}\n Subscribe now\r\n\nhouse style", "a")
        for doc_id in range(20)
    ]
    rows += [
        (20, "Subscribe now\n\nhouse style", "b"),
        (21, "Subscribe now\nSubscribe now", "c"),
    ]
    rows += [(22, "house style\nSubscribe now\n", None)]
    expected = [(doc_id, f"own {doc_id}\n\nhouse style", 4, 1) for doc_id in range(20)]
    expected += [
        (20, "\nhouse style", 3, 1),
        (21, "", 2, 2),
        (22, "house style\n", 3, 1),
    ]
    assert_same_rows(remove_boilerplate(table(spark, rows), min_sites=3), expected)


def test_uses_approximate_counts_only_far_from_threshold(spark):
    site_counts = [1, 20, *range(190, 211), 2_000]
    occurrences_df = table(
        spark,
        [(n, site) for n in site_counts for site in range(n, 2 * n)] * 2,
        "line_hash long, site long",
    )
    rows_by_hash = {
        row.line_hash: row
        for row in find_boilerplate_lines(
            occurrences_df, min_sites=200, sketch_bits=6
        ).collect()
    }
    assert sorted(rows_by_hash) == [*range(200, 211), 2_000]
    assert not rows_by_hash.pop(2_000).is_exact and all(
        row.is_exact and row.n_sites == n for n, row in rows_by_hash.items()
    )


def test_handles_edge_case_rows(odd_docs, odd_rows):
    expected = [
        (doc_id, text or "", (text or "").count("\n") + 1, 0)
        for doc_id, text, _ in odd_rows
    ]
    assert_same_rows(remove_boilerplate(odd_docs, min_sites=2), expected)


def test_handles_empty_input(no_docs):
    assert remove_boilerplate(no_docs).isEmpty()
