import random

import pytest

from starsieve.llm import rows
from tests.llm.corpora import DOCUMENT_SCHEMA, generate_text, table

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row owner key digest count node start length size time score kept site line spans lane".split()


@pytest.fixture(params=["broadcast", "shuffled"])
def join_style(request, monkeypatch):
    """Run a test twice: with the default broadcast threshold, and with key table broadcasts disabled."""
    if request.param == "shuffled":
        monkeypatch.setattr(rows, "MAX_BROADCAST_KEYS", -1)


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Return edge cases: nulls in every column, empty and very long texts, a duplicate row and a duplicate ID."""
    rng = random.Random(1)
    duplicate_row = (5, generate_text(rng, 120), "a")
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\n", "b"),
        (4, generate_text(rng, 40_000), "b"),
        duplicate_row,
        duplicate_row,
        (6, generate_text(rng, 90), "c"),
        (6, generate_text(rng, 90), "c"),
        (None, generate_text(rng, 90), "a"),
        (None, "Ünïcödé \U0001f680 \x00 <|endoftext|>", None),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    extra_cols = [
        f"'x' AS `{name}`" for name in (*CONFLICTING_COLUMN_NAMES, "KEY_", "a.b")
    ]
    return table(spark, odd_rows).selectExpr("*", *extra_cols)


@pytest.fixture(scope="session")
def no_docs(spark):
    return table(spark, [], DOCUMENT_SCHEMA)
