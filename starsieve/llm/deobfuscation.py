"""Restore words obfuscated by leetspeak, inserted separators or repeated characters.

Obfuscation is modeled as a noisy channel. Each suspicious span is expanded into a lattice of
candidate substitutions, and Viterbi decoding finds the path that minimizes channel cost plus the
cost under a character trigram model of the corpus. The original span is always a candidate, so
"mp3" and "bookkeeper" are preserved if they are common in the corpus.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.llm.arrays import rebatch_by_bytes, strings
from starsieve.llm.rows import text_or_empty
from starsieve.llm.tasks import map_batches
from starsieve.sources.folders import stage_table

# Maps each leetspeak character to the letters it can represent.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "€": "e",
}
SEPARATOR_CHARS = " ._*-"
# Channel costs, in nats: a leetspeak substitution, a repeated letter, a separator between two letters,
# and a real word boundary among such separators.
LEET_COST = 2.0
REPEAT_COST = 5.0
SPACER_COST = 0.5
BREAK_COST = 7.0
# Three or more consecutive single letters are treated as a spelled-out word. Other fragments stay separate
# by default, and joining them is penalized. Anything longer than a fragment is treated as a word.
JOIN_COST, FRAGMENT_LETTERS = 4.0, 3
# A doubled letter is suspicious if the letter is doubled in less than this fraction of its occurrences.
RARE_DOUBLING_THRESHOLD = 0.002
# The corpus also contains obfuscated text. Downweight such trigrams so the model does not learn them as normal.
OBFUSCATED_TRIGRAM_WEIGHT = 0.001

CODE_POINT_BITS = 21
BATCH_BYTES = 1 << 20
CACHE_SIZE = 1 << 16
SENTINEL = "\0"
RUN_PATTERN = re.compile(rf"[{SEPARATOR_CHARS}]+|(.)\1*", re.DOTALL)
LEET_CHARS = "".join(map(re.escape, LEETSPEAK))
# Cases that need context to decode: a leetspeak character, a doubled letter or a single letter between separators.
OBFUSCATION_PATTERN = re.compile(
    rf"[{LEET_CHARS}]|(\w)\1|[{SEPARATOR_CHARS}]\w[{SEPARATOR_CHARS}]"
)
# Matches each separator run with its full trigram context: two characters on either side.
SEPARATOR_CONTEXT_PATTERN = re.compile(
    rf"(?=(.\w)([{SEPARATOR_CHARS}]+)(\w.))", re.DOTALL
)
# Both patterns match against a string of `_classify_run` codes, one per run.
GAP = re.compile("[a!] [a!]")
SPELLED_OUT = re.compile("(?<![a!])(?:[a!] ){2,}[a!](?!!?a)")


def count_trigrams(
    docs: DataFrame, text_col: str = "text", max_trigrams: int | None = None
) -> dict[str, int]:
    """Count the character trigrams in the lowercased texts, ordered by descending frequency.

    The result grows with the number of distinct trigrams. Pass `max_trigrams` to cap the model size;
    the dropped trigrams are then also missing from the model's bigram and unigram counts.
    """

    def count_batch_trigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            text = " ".join(["", *strings(pc.utf8_lower(batch["text"])), ""])
            code_points = np.maximum(
                np.frombuffer(text.encode("utf-32-le"), "<u4"), ord(" "), dtype=np.int64
            )
            codes = (
                code_points[:-2] << CODE_POINT_BITS | code_points[1:-1]
            ) << CODE_POINT_BITS | code_points[2:]
            yield pa.record_batch(
                list(np.unique(codes, return_counts=True)), ["code", "count"]
            )

    def unpack_trigram(code: int) -> str:
        return "".join(
            chr(code >> CODE_POINT_BITS * i & (1 << CODE_POINT_BITS) - 1)
            for i in (2, 1, 0)
        )

    partial_counts = map_batches(
        docs.select(text_or_empty(text_col).alias("text")),
        count_batch_trigrams,
        "code long, count long",
    )
    totals = stage_table(
        partial_counts.groupBy("code").agg(F.sum("count").alias("count"))
    )
    ordered = totals.orderBy(F.desc("count"), "code")
    top_trigrams = (
        ordered if max_trigrams is None else ordered.limit(max_trigrams)
    ).toArrow()
    return dict(
        zip(
            map(unpack_trigram, top_trigrams["code"].to_pylist()),
            top_trigrams["count"].to_pylist(),
        )
    )


def _looks_obfuscated(trigram: str) -> bool:
    has_leet_char = any(char in LEETSPEAK for char in trigram.rstrip("! "))
    return any(map(str.isalpha, trigram)) and (has_leet_char or len(set(trigram)) == 1)


class CharacterModel:
    """Character trigram language model with Witten-Bell interpolation."""

    def __init__(self, trigrams: Mapping[str, int]) -> None:
        self.counts = Counter()
        self._totals = Counter()
        self._kinds = Counter()
        for trigram, count in trigrams.items():
            weight = (
                count * OBFUSCATED_TRIGRAM_WEIGHT
                if _looks_obfuscated(trigram)
                else count
            )
            for ngram in (trigram, trigram[1:], trigram[2:]):
                self.counts[ngram] += weight
        for ngram, count in self.counts.items():
            self._totals[ngram[:-1]] += count
            self._kinds[ngram[:-1]] += 1
        self._surprise = lru_cache(CACHE_SIZE)(
            lambda ngram: -math.log(self.probability(ngram))
        )
        self.cost = lru_cache(CACHE_SIZE)(self._cost)

    def probability(self, ngram: str) -> float:
        """Return the probability of the last character given the preceding ones."""
        context = ngram[:-1]
        backoff = self.probability(ngram[1:]) if context else 1 / (self._kinds[""] + 2)
        n_types = self._kinds[context]
        return (
            (self.counts[ngram] + n_types * backoff) / (self._totals[context] + n_types)
            if n_types
            else backoff
        )

    def _cost(self, context: str, candidate: str) -> float:
        text, total = context + candidate, 0.0
        for end in range(len(context) + 1, len(text) + 1):
            total += self._surprise(text[max(0, end - 3) : end])
        return total


def _classify_run(run: str) -> str:
    """Return " " for separators, "a" for possible letters, "!" for the ambiguous "!", and "," otherwise."""
    char = run[0]
    return (
        " "
        if char in SEPARATOR_CHARS
        else "!" if char == "!" else "a" if char.isalpha() or char in LEETSPEAK else ","
    )


def build_lattice(span: str) -> Iterator[dict[str, float]]:
    """Yield the candidate substitutions and their channel costs for each run of separators or identical characters."""
    runs = [run[0] for run in RUN_PATTERN.finditer(span)]
    run_types = "".join(map(_classify_run, runs))
    spelled_out_indices = {
        i for match in SPELLED_OUT.finditer(run_types) for i in range(*match.span())
    }
    for i, run in enumerate(runs):
        if i and GAP.match(run_types, i - 1):
            yield (
                {"": SPACER_COST, run: BREAK_COST}
                if i in spelled_out_indices
                else {"": JOIN_COST, run: 0.0}
            )
            continue
        char, candidates = run[0], {}
        is_punctuation = i == len(runs) - 1 and (char == "!" or len(run) > 2)
        substitutions = "" if is_punctuation else LEETSPEAK.get(char, "")
        for letter in char if char.isalpha() else substitutions:
            for length in range(1, min(len(run), 2) + 1):
                candidates[letter * length] = LEET_COST * (
                    letter != char
                ) + REPEAT_COST * (length < len(run))
        yield candidates | {run: 0.0}


def decode(span: str, model: CharacterModel) -> str:
    """Viterbi-decode `span`. A state is the last two characters; a path is a (candidate, backpointer) pair."""
    best: dict[str, tuple[float, tuple | None]] = {" ": (0.0, None)}
    for candidates in build_lattice(span):
        next_best = {}
        for context, (path_cost, path) in best.items():
            for candidate, channel_cost in candidates.items():
                state, total = (context + candidate)[
                    -2:
                ], path_cost + channel_cost + model.cost(context, candidate)
                if state not in next_best or total < next_best[state][0]:
                    next_best[state] = total, (candidate, path)
        best = next_best

    cost, last_state = min(
        (path_cost + model.cost(state, " "), state)
        for state, (path_cost, _) in best.items()
    )
    if model.cost(" ", f"{span} ") <= cost:
        return span
    backtrace, path = [], best[last_state][1]
    while path:
        candidate, path = path
        backtrace.append(candidate)
    return "".join(reversed(backtrace))


def build_suspicious_span_pattern(model: CharacterModel) -> str:
    """Build an RE2 pattern for sequences of short fragments and words with leetspeak or excessive repetition."""
    letters = sorted(
        ngram for ngram in model.counts if len(ngram) == 1 and ngram.islower()
    )
    repeats = [
        char
        * (
            2
            if model.counts[char * 2] < RARE_DOUBLING_THRESHOLD * model.counts[char]
            else 3
        )
        for char in letters
    ]
    word_char = rf"[\pL{LEET_CHARS}]"
    boundary = rf"[^\pL{LEET_CHARS}]"
    indicator = "|".join(
        [rf"[{LEET_CHARS}]\pL", rf"\pL[{LEET_CHARS.replace('!', '')}]", *repeats]
    )
    long_runs = [f"{char * FRAGMENT_LETTERS}{char}+" for char in letters]
    fragment = (
        "(?:" + "|".join([f"{word_char}{{1,{FRAGMENT_LETTERS}}}", *long_runs]) + ")!*"
    )
    # A sequence continues across any boundary, because a match consumes the boundary the next one would start with.
    fragment_sequence = (
        rf"(?:^|{boundary}){fragment}(?:{boundary}+{fragment})+(?:{boundary}|$)"
    )
    return f"{fragment_sequence}|{word_char}*(?:{indicator}){word_char}*"


class Deobfuscator:
    """Per-task deobfuscator that caches decoded spans."""

    def __init__(self, trigrams: Mapping[str, int]) -> None:
        self._model = model = CharacterModel(trigrams)
        self._pattern = build_suspicious_span_pattern(model)
        self._restore, self._pays_to_join = map(
            lru_cache(CACHE_SIZE), (self._decoded, self._join_is_cheaper)
        )

    def _join_is_cheaper(self, before: str, gap: str, after: str) -> bool:
        return self._model.cost(before, after) + JOIN_COST < self._model.cost(
            before, gap + after
        )

    def _decoded(self, span: str) -> str:
        """Decode `span`, skipping Viterbi when it cannot change the result.

        Most spans are ordinary short words. Their gaps are independent, so if removing no single gap
        lowers the cost, `decode` would also return the span unchanged.
        """
        stripped = span.strip()
        if OBFUSCATION_PATTERN.search(stripped) or any(
            itertools.starmap(
                self._pays_to_join, SEPARATOR_CONTEXT_PATTERN.findall(f" {stripped} ")
            )
        ):
            return span.replace(stripped, decode(stripped, self._model))
        return span

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Lowercase the texts and decode their suspicious spans."""
        lowercased = pc.replace_substring(pc.utf8_lower(texts), SENTINEL, " ")
        restored = []
        for text in strings(
            pc.replace_substring_regex(
                lowercased, self._pattern, rf"{SENTINEL}\0{SENTINEL}"
            )
        ):
            parts = text.split(SENTINEL)
            parts[1::2] = map(self._restore, parts[1::2])
            restored.append("".join(parts))
        return pa.array(restored, pa.string())
