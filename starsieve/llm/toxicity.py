"""Document-level toxicity scoring on deobfuscated text (see `deobfuscation`).

The classifier is a noisy-OR model over cues, which are words and word prefixes. Each cue in a text
has an independent probability of making the text toxic. A cue's contribution therefore does not
depend on text length, and benign words do not affect the score.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.functions.arrow import group_values_by_row
from starsieve.llm.arrays import rebatch_by_bytes, slice_by_bytes
from starsieve.llm.deobfuscation import Deobfuscator, count_trigrams
from starsieve.llm.rows import KeyTable, select_id_and_text, text_or_empty
from starsieve.llm.tasks import map_batches, map_column
from starsieve.sources.folders import Folder, stage_table

MAX_EXAMPLES = 30_000
MAX_CUES = 4_096
# Cues are prefixes of space-terminated words, so a cue that ends in a space matches a whole word.
STEM_LENGTHS = (4, 5, 6, 7, 8)
# The prior: each cue gets a pseudocount of clean texts, and its expected toxic count is discounted for noise.
PRIOR_CLEAN_TEXTS, CHANCE_BLAME = 1.0, 0.25
EM_ITERATIONS = 300
BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model. `strengths` holds each cue's toxicity probability, and `leak` is the baseline with no cues."""

    trigrams: dict[str, int]
    strengths: dict[str, float]
    leak: float

    def restored(self, text: str | Column) -> Column:
        """Return the lowercased, deobfuscated text that the classifier uses as input."""
        return _map_deobfuscated_text(
            self.trigrams, text, lambda texts: texts, "string"
        )

    def score(self, text: str | Column) -> Column:
        """Return the probability, from 0 to 1, that the text is toxic. Null or empty texts score `leak`."""
        cues = list(self.strengths)
        log_clean_probs = np.log1p(-np.array(list(self.strengths.values())))
        leak = self.leak

        def predict_proba(texts: pa.Array) -> pa.Array:
            text_indices, cue_indices = _match_cues(texts, cues)
            return pa.array(
                1
                - (1 - leak)
                * np.exp(
                    np.bincount(text_indices, log_clean_probs[cue_indices], len(texts))
                )
            )

        return _map_deobfuscated_text(self.trigrams, text, predict_proba, "double")

    def save(self, folder: Folder) -> None:
        folder.write_json("toxicity.json", vars(self))

    @classmethod
    def load(cls, folder: Folder) -> ToxicityModel:
        return cls(**folder.read_json("toxicity.json"))


def _map_deobfuscated_text(
    trigrams: dict[str, int], text: str | Column, func, result_type: str
) -> Column:
    def deobfuscate_and_apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        deobfuscator = Deobfuscator(trigrams)
        for texts in batches:
            for rows in slice_by_bytes(texts, BATCH_BYTES):
                yield func(deobfuscator(texts[rows]))

    return map_column(text_or_empty(text), deobfuscate_and_apply, result_type)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(left.astype(np.int64) << 32 | right)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)


def _extract_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each word's text index and vocabulary index, plus the vocabulary of space-terminated words."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    parts = pc.split_pattern_regex(encoded.dictionary, r"[^\pL\pM\pN]+")
    words = parts.flatten().dictionary_encode()
    word_indices = pa.ListArray.from_arrays(parts.offsets, words.indices).take(
        encoded.indices
    )
    text_indices = tokens.value_parent_indices().take(
        word_indices.value_parent_indices()
    )
    return (
        text_indices.to_numpy(),
        word_indices.flatten().to_numpy(),
        pc.binary_join_element_wise(words.dictionary, "", " "),
    )


def _match_cues(texts: pa.Array, cues: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, cue index) pairs for the cues found in each text."""
    text_indices, word_indices, vocabulary = _extract_words(texts)
    cue_array, pairs = pa.array(cues, pa.string()), []
    for prefixes in (
        vocabulary,
        *(pc.utf8_slice_codeunits(vocabulary, 0, length) for length in STEM_LENGTHS),
    ):
        word_to_cue = pc.index_in(prefixes, cue_array).fill_null(-1).to_numpy()
        hits = np.flatnonzero((word_to_cue >= 0)[word_indices])
        pairs.append((text_indices[hits], word_to_cue[word_indices[hits]]))
    return _distinct_pairs(*np.concatenate(pairs, axis=1))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, BATCH_BYTES):
        text_indices, word_indices, vocabulary = _extract_words(batch["text"])
        text_indices, word_indices = _distinct_pairs(text_indices, word_indices)
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_indices]
        counts = [
            np.bincount(word_indices[mask], minlength=len(vocabulary))
            for mask in (is_toxic, ~is_toxic)
        ]
        yield pa.record_batch([vocabulary, *counts], ["word", "toxic", "clean"])


def _select_candidate_cues(examples: DataFrame, max_cues: int) -> list[str]:
    """Return cues that occur at least twice in toxic texts and no more often in clean ones, most predictive first."""
    sums = [F.sum(label).alias(label) for label in ("toxic", "clean")]
    word_counts = (
        map_batches(examples, _count_words, "word string, toxic long, clean long")
        .groupBy("word")
        .agg(*sums)
    )
    prefixes = F.array_distinct(
        F.array("word", *(F.substring("word", 1, length) for length in STEM_LENGTHS))
    )
    cue_counts = (
        word_counts.where("word != ' '")
        .select(F.explode(prefixes).alias("cue"), "toxic", "clean")
        .groupBy("cue")
        .agg(*sums)
    )
    ranked_cues = cue_counts.where("toxic >= greatest(2, clean)").orderBy(
        F.expr("-toxic * toxic / (toxic + 2 * clean)"), "cue"
    )
    return [row.cue for row in ranked_cues.take(max_cues)]


def fit_noisy_or(
    cue_lists: Sequence[Sequence[int]], labels: np.ndarray, cue_count: int
) -> tuple[np.ndarray, float]:
    """Fit the cue strengths and leak probability by expectation-maximization.

    The cues in a toxic text share responsibility for its label, so a cue that only co-occurs with
    toxic ones converges to 0.
    """
    text_indices = np.repeat(
        np.arange(len(cue_lists)), [len(cues) for cues in cue_lists]
    )
    cues = np.fromiter(itertools.chain.from_iterable(cue_lists), np.int64)
    smoothed_counts = np.bincount(cues, minlength=cue_count) + PRIOR_CLEAN_TEXTS
    strengths, leak = np.full(cue_count, 0.5), 0.01
    # Ramp up the discount gradually; otherwise cues that always co-occur would all shrink to zero together.
    for discount in np.linspace(0, CHANCE_BLAME, EM_ITERATIONS):
        clean_probs = (1 - leak) * np.exp(
            np.bincount(text_indices, np.log1p(-strengths)[cues], len(labels))
        )
        weights = labels / (1 - clean_probs)
        strengths = (
            np.maximum(
                strengths * np.bincount(cues, weights[text_indices], cue_count)
                - discount,
                0,
            )
            / smoothed_counts
        )
        leak = (leak * weights.sum() + CHANCE_BLAME) / (len(labels) + PRIOR_CLEAN_TEXTS)
    return strengths, float(leak)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_cues: int = MAX_CUES,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit the character trigram model on all `docs`, and the classifier on those that have `labels`.

    The classifier trains on at most `max_examples` labelled documents, sampled by id hash, and has
    at most `max_cues` weights. Null labels and null ids are ignored. Duplicate texts count once,
    and conflicting labels resolve to toxic. With no training examples, every text scores below 0.5.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    base_model = ToxicityModel(count_trigrams(texts), {}, 0.0)

    typed_labels = labels.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("boolean").alias("toxic"),
    )
    any_toxic = F.bool_or("toxic").alias("toxic")
    sampled_labels = (
        typed_labels.dropna()
        .groupBy("id")
        .agg(any_toxic)
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    labelled = KeyTable.of(sampled_labels).joined(texts, F.col("doc_id"), "inner")
    deobfuscated = labelled.select(base_model.restored("text").alias("text"), "toxic")
    examples = stage_table(deobfuscated.groupBy("text").agg(any_toxic))
    cues = _select_candidate_cues(examples, max_cues)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            text_indices, cue_indices = _match_cues(batch["text"], cues)
            cue_lists = group_values_by_row(
                text_indices, pa.array(cue_indices, pa.int32()), len(batch)
            )
            yield pa.record_batch([cue_lists, batch["toxic"]], ["cues", "toxic"])

    features = map_batches(examples, extract_features, "cues array<int>, toxic boolean")
    rows = features.orderBy(F.xxhash64("cues"), "toxic").take(max_examples)
    strengths, leak = fit_noisy_or(
        [row.cues for row in rows], np.array([row.toxic for row in rows]), len(cues)
    )
    return ToxicityModel(
        base_model.trigrams,
        {cue: prob for cue, prob in zip(cues, strengths.tolist()) if prob},
        leak,
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id` and the toxicity `score` for each row, without a shuffle.

    Null or empty texts score the same as a text with no cues, and long texts are not truncated.
    Rows are processed independently, so null ids and duplicate rows are allowed.
    """
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), model.score(text_col).alias("score")
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    return docs.where(model.score(text_col) < threshold)
