"""Extract the main text of web pages as a maximum-scoring subsequence (Pasternack and Roth, 2009).

Words get positive scores and tags negative scores, and one linear scan finds the contiguous region
with the highest total. The weights are learned from labelled pages: a word scores the probability
that words in its element and zone are content, and a tag is penalized in proportion to the
probability that it is outside the content. Paragraph tags and menu words thus both score near zero.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.llm.arrays import strings
from starsieve.llm.html_tokens import LINK, PLAIN, Token, tokenize_html
from starsieve.llm.rows import text_or_empty
from starsieve.llm.tasks import map_batches, map_column

MAX_LABELLED_PAGES = 10_000
MAX_WEIGHTS = 20_000
# Penalty, measured in words, for a tag that never appears inside the content.
TAG_COST = 3.25
# Prior content probability by zone, the prior for boilerplate zones, and the prior's pseudocount.
PRIOR_CHANCES = {PLAIN: 0.8, LINK: 0.3}
PRIOR_FURNITURE_CHANCE = 0.01
PRIOR_SIGHTINGS = 2


@dataclass(frozen=True)
class ContentWeights:
    """In-content and total occurrence counts for each token feature."""

    sightings: dict[tuple[str, str], tuple[int, int]] = field(default_factory=dict)

    def score(self, token: Token) -> float:
        content_count, total_count = self.sightings.get(token.feature, (0, 0))
        prior = PRIOR_CHANCES.get(token.zone, PRIOR_FURNITURE_CHANCE)
        probability = (content_count + prior * PRIOR_SIGHTINGS) / (
            total_count + PRIOR_SIGHTINGS
        )
        return (
            TAG_COST * (probability - 1)
            if token.tag
            else probability * len(token.text.split())
        )

    def main_text(self, page: str) -> str:
        """Return the text of the highest-scoring region, expanded to block boundaries and with boilerplate removed."""
        tokens = tokenize_html(page)
        start, stop = find_max_subarray(map(self.score, tokens))
        while 0 < start < stop and not tokens[start - 1].ends_block:
            start -= 1
        while start < stop < len(tokens) and not tokens[stop].ends_block:
            stop += 1
        runs = itertools.groupby(tokens[start:stop], lambda token: token.ends_block)
        blocks = (
            "".join(token.text for token in run if not token.is_furniture)
            for _, run in runs
        )
        return "\n".join(filter(None, map(_collapse_whitespace, blocks)))


def _collapse_whitespace(text: str) -> str:
    return " ".join(text.split())


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return (start, stop) of the first maximum-sum subarray, which may be empty (Kadane's algorithm)."""
    best_sum = 0.0
    best_range = (0, 0)
    current_sum = 0.0
    start = 0
    for i, score in enumerate(scores):
        if current_sum <= 0:
            current_sum, start = 0.0, i
        current_sum += score
        if current_sum > best_sum:
            best_sum, best_range = current_sum, (start, i + 1)
    return best_range


def _find_content_indices(tokens: Sequence[Token], main_text: str | None) -> list[int]:
    """Return the indices of tokens that match `main_text` in order, or of those inside landmarks if it is None."""
    text_tokens = [
        (i, token)
        for i, token in enumerate(tokens)
        if token.text.strip() and not token.is_furniture
    ]
    if main_text is None:
        return [i for i, token in text_tokens if token.in_landmark]
    target = "".join(main_text.split())
    offset = 0
    indices = []
    for i, token in text_tokens:
        if target.startswith(chars := "".join(token.text.split()), offset):
            indices.append(i)
            offset += len(chars)
    return indices


def _label_tokens(
    tokens: Sequence[Token], content_indices: Sequence[int]
) -> Iterator[tuple[Token, bool]]:
    """Yield (token, is_content). Content is the text at `content_indices` and tags between or directly around it."""
    if not content_indices:
        return
    first = content_indices[0]
    last = content_indices[-1]
    index_set = set(content_indices)
    enclosing_tags = {
        (first - 1, tokens[first].element),
        (last + 1, f"/{tokens[last].element}"),
    }
    for i, token in enumerate(tokens):
        yield token, (
            first < i < last or (i, token.tag) in enclosing_tags
            if token.tag
            else i in index_set
        )


def _count_token_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        content_counts, total_counts = Counter(), Counter()
        for page, main_text in zip(*map(strings, batch.columns)):
            tokens = tokenize_html(page)
            for token, is_content in _label_tokens(
                tokens, _find_content_indices(tokens, main_text)
            ):
                occurrences = 1 if token.tag else len(token.text.split())
                total_counts[token.feature] += occurrences
                content_counts[token.feature] += occurrences * is_content
        if total_counts:
            rows = [
                (*feature, content_counts[feature], count)
                for feature, count in total_counts.items()
            ]
            yield pa.record_batch(
                list(map(pa.array, zip(*rows))), ["tag", "zone", "inside", "seen"]
            )


def fit_content_weights(
    pages: DataFrame,
    html_col: str = "html",
    label_col: str | None = None,
    max_pages: int = MAX_LABELLED_PAGES,
) -> ContentWeights:
    """Fit the weights on up to roughly `max_pages` labelled pages, sampled by a hash of their HTML.

    The label is the page's main text in `label_col`. If that is missing, the page's <article> or
    <main> element is used instead, and pages with neither are ignored. Landmarks are not a scoring
    feature, so the weights generalize to pages without them. Duplicate pages count once.
    """
    label = F.col(label_col) if label_col else F.lit(None).cast("string")
    is_sampled = F.pmod(F.xxhash64(html_col), F.lit(max(pages.count(), 1))) < max_pages
    sample = (
        pages.where(is_sampled)
        .select(text_or_empty(html_col).alias("html"), label.alias("main_text"))
        .distinct()
    )
    partial_counts = map_batches(
        sample, _count_token_features, "tag string, zone string, inside long, seen long"
    )
    totals = partial_counts.groupBy("tag", "zone").agg(
        F.sum("inside").alias("inside"), F.sum("seen").alias("seen")
    )
    top_features = totals.orderBy(F.desc("seen"), "tag", "zone").take(MAX_WEIGHTS)
    return ContentWeights(
        {
            (tag, zone): (content_count, total_count)
            for tag, zone, content_count, total_count in top_features
        }
    )


def extract_main_text(
    pages: DataFrame,
    weights: ContentWeights,
    html_col: str = "html",
    text_col: str = "text",
) -> DataFrame:
    """Replace each page's HTML with its main text in `text_col`, one block per line. Does not shuffle.

    Character references are decoded, and whitespace within a block is collapsed to one space. Null
    or empty pages, and pages without content, produce an empty text. Pages are never truncated, and
    ties go to the first region. Other columns pass through, except that an existing `text_col` is
    overwritten. Duplicate rows are preserved.
    """

    def extract_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [weights.main_text(page) for page in strings(batch)], pa.string()
            )

    extracted = pages.withColumn(
        text_col, map_column(text_or_empty(html_col), extract_batches, "string")
    )
    return extracted if text_col == html_col else extracted.drop(html_col)
