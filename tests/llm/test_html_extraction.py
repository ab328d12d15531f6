import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsieve.llm.html_extraction import (
    ContentWeights,
    find_max_subarray,
    extract_main_text,
    fit_content_weights,
)
from starsieve.llm.html_tokens import tokenize_html
from tests.helpers import assert_same_rows
from tests.llm.corpora import generate_text, table

# Synthetic page template that wraps the content in boilerplate.
PAGE_TEMPLATE = """<!DOCTYPE html><html><head><title>Site title</title><style>p {{}}</style>
<script>if (a < b) write("</p> many words in a script")</script></head><body class="has-sidebar">
<header>The Daily Example</header><nav><ul><li><a href="/">Home<li><a href="/x?a>b">World news</a></ul></nav>
<div class='cookie-notice'><p>We use cookies and a great many words to say so, more than some articles have.</div>
<!-- <p>hidden words</p> -->{}<aside>Read this too</aside>
<section id=comments><article><p>A reader writes at far greater length than the author ever did.</article></section>
<form><label>Your address</label><input name=a></form><footer>&copy; Example</footer>"""


@pytest.fixture(scope="module")
def weights(spark) -> ContentWeights:
    rng = random.Random(14)
    article = "<article><h1>{}</h1><p>{} <a href=x>link</a><br>{}<div class=ad>Buy</div><p><b>{}</b></p><p>{}</article>"
    pages = [
        (
            PAGE_TEMPLATE.format(
                article.format(*(generate_text(rng, 12) for _ in range(5)))
            ),
        )
        for _ in range(200)
    ]
    return fit_content_weights(
        table(spark, [*pages, (None,), ("<p>unlabelled",)], "html string"),
        max_pages=100,
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    max_sum = max(
        sum(scores[start:stop])
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    )
    assert sum(scores[slice(*find_max_subarray(scores))]) == max_sum


@pytest.mark.parametrize(
    ("content", "text"),
    [
        ("<article><h1>Hi</h1><p>One.</p></article>", "Hi\nOne."),
        (
            "<div><h1>No landmark</h1><P>Still  the\n text</P></div>",
            "No landmark\nStill the text",
        ),
        (
            "<p>un<b>bro</b>ken <a href=x>link</a><br>next<p>last",
            "unbroken link\nnext\nlast",
        ),
        (
            "<p>Before it</p><div class=ad>Buy this now</div><p>after it</p>",
            "Before it\nafter it",
        ),
        (
            "<p>1 < 2 &amp;amp; &lt;p&gt; &#x161;&nbsp;&eacute;</p>",
            "1 < 2 &amp; <p> š é",
        ),
        ("<p class=notice>Closed on Sundays<p>The real story", "The real story"),
        ("", ""),
    ],
)
def test_extracts_main_text_without_boilerplate(weights, content, text):
    assert weights.main_text(PAGE_TEMPLATE.format(content)) == text


def test_words_score_positive_and_tags_negative(weights):
    tokens = [
        token
        for token in tokenize_html(PAGE_TEMPLATE.format("<p>Text <x-new>here"))
        if token.tag or token.text.strip()
    ]
    assert all(
        weights.score(token) < 0 if token.tag else weights.score(token) > 0
        for token in tokens
    )


def test_fits_weights_from_explicit_labels(spark):
    page = "<div>Site name</div><center>One</center><center>two words</center><center>three</center>"
    pages_df = table(
        spark, [(page, "One two words three")] * 50, "html string, label string"
    )
    assert (
        fit_content_weights(pages_df, label_col="label").main_text(page)
        == "One\ntwo words\nthree"
    )


@pytest.mark.parametrize(
    "junk", ["<a ", "<a b='", "<!--", "<script>", "<div>", "</p>", "&#1", "<", "<svg "]
)
def test_parses_malformed_html_in_linear_time(weights, junk):
    assert weights.main_text(
        "<p>A few words to start with " + junk * 50_000
    ).startswith("A few")


def test_handles_edge_case_rows(spark, weights):
    long_text = generate_text(random.Random(15), 100_000)
    rows = [
        (1, None, "x"),
        (None, "", None),
        (3, f"<p>{long_text}", "x"),
        (4, "bare text", "x"),
        (4, "bare text", "x"),
    ]
    pages_df = table(spark, rows, "page_id long, html string, text string")
    expected = [(1, ""), (None, ""), (3, long_text), (4, "bare text"), (4, "bare text")]
    assert_same_rows(extract_main_text(pages_df, weights), expected)
    assert extract_main_text(
        pages_df.limit(0), fit_content_weights(pages_df.limit(0))
    ).isEmpty()
