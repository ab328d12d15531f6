"""Word shingle sets and their similarity sketches for a batch of texts."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from starsieve.llm.arrays import mix64, sizes_to_offsets, strings

EMPTY_BIN = np.uint64(2**64 - 1)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the size of each text's shingle set and the concatenated 64-bit hashes, sorted within each set.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `width` words
    produces a single shingle of all its words, and a text with no words produces none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, strings(encoded.dictionary)), np.uint64
    )[encoded.indices.to_numpy()]
    text_indices = tokens.value_parent_indices().filter(is_word).to_numpy()

    word_counts = np.bincount(text_indices, minlength=len(texts))
    remaining_words = sizes_to_offsets(word_counts)[1:][text_indices] - np.arange(
        len(word_hashes)
    )
    hashes = word_hashes
    for step in range(1, width):
        hashes = np.where(
            remaining_words > step, mix64(hashes) + np.roll(word_hashes, -step), hashes
        )
    is_start = remaining_words >= np.minimum(word_counts, width)[text_indices]
    hashes = hashes[is_start]
    text_indices = text_indices[is_start]

    for start, stop in itertools.pairwise(
        sizes_to_offsets(np.bincount(text_indices)).tolist()
    ):
        hashes[start:stop].sort()
    is_distinct = np.ones(len(hashes), bool)
    is_distinct[1:] = (hashes[1:] != hashes[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return (
        np.bincount(text_indices[is_distinct], minlength=len(texts)),
        hashes[is_distinct],
    )


def similarity_sketches(sizes: np.ndarray, hashes: np.ndarray, bins: int) -> np.ndarray:
    """Compute `bins` values per set using fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017).

    Each round hashes every element to a bin and a random value, and each bin keeps the minimum
    value from the first round that fills it. A set is finished once all its bins are filled, which
    takes one or two rounds for a large set. The second half of the rounds assigns all elements to
    each bin in turn, so no bin stays empty. Two sets match in a bin with probability equal to their
    Jaccard similarity, and the match count obeys the same Chernoff bounds as with independent
    MinHash values.
    """
    round_bits = (2 * bins).bit_length()
    sketches = np.full((len(sizes), bins), EMPTY_BIN)
    active_sets = np.flatnonzero(sizes)
    for round_idx in range(2 * bins):
        if not len(active_sets):
            break
        round_hashes = mix64(hashes, round_idx)
        bin_indices = (
            ((round_hashes & 0xFFFFFFFF) * bins >> 32).view(np.int64)
            if round_idx < bins
            else round_idx - bins
        )
        values = round_hashes >> round_bits | np.uint64(round_idx << 64 - round_bits)
        np.minimum.at(
            sketches.ravel(),
            (active_sets * bins).repeat(sizes[active_sets]) + bin_indices,
            values,
        )
        has_empty_bins = (sketches[active_sets] == EMPTY_BIN).any(axis=1)
        hashes = hashes[has_empty_bins.repeat(sizes[active_sets])]
        active_sets = active_sets[has_empty_bins]
    return sketches


def band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """Return one signed 64-bit LSH key per band of each sketch. Keys from different bands never match."""
    keys = np.arange(bands, dtype=np.uint64)
    for values in np.hsplit(sketches, sketches.shape[1] // bands):
        keys = mix64(keys) + values
    return mix64(keys).view(np.int64)
