"""A run-length Burrows-Wheeler transform (BWT) index and matching statistics for one shard of byte strings.

The index stores a few integers per BWT run, so it is smaller for more repetitive input. It uses only
the suffix array samples at the two ends of each run (Gagie, Navarro and Prezza, 2018). Within a run,
adjacent suffixes stay adjacent when both are extended one byte to the left, and their longest common
prefix (LCP) grows by one. A suffix only gets a new neighbour at a run boundary, where that neighbour
is the sampled end of the next run of the same byte.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from starsieve.llm.arrays import sizes_to_offsets

# Two ranks and a position have to fit into one 64-bit sort key.
MAX_SYMBOLS = 1 << 21


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be unique."""
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"a shard holds at most {MAX_SYMBOLS:,} symbols, not {size:,}")
    position_bits = (size - 1).bit_length()
    positions = np.arange(size, dtype=np.uint64)
    ranks = symbols.astype(np.uint32)
    max_rank = int(symbols.max())
    prefix_length = 1
    while True:
        rank_bits = max(1, max_rank.bit_length())
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks.astype(np.uint64)
        for shift in range(prefix_length, prefix_length * ranks_per_key, prefix_length):
            keys <<= rank_bits
            keys[:-shift] |= ranks[shift:]
        keys <<= position_bits
        keys |= positions
        keys.sort()
        order = (keys & (1 << position_bits) - 1).view(np.int64)
        keys >>= position_bits
        sorted_ranks = np.zeros(size, np.uint32)
        np.cumsum(keys[1:] != keys[:-1], dtype=np.uint32, out=sorted_ranks[1:])
        max_rank = int(sorted_ranks[-1])
        if max_rank == size - 1:
            return order
        ranks[order] = sorted_ranks
        prefix_length *= ranks_per_key


def _common_prefix_lengths(
    data: bytes, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the LCP length for each pair of positions, capped at `limits`. Compares eight bytes at a time."""
    words = np.ndarray(len(data), "<u8", data + bytes(7), strides=1)
    lengths = np.zeros(len(left), np.int64)
    pairs, offset = np.arange(len(left)), 0
    while len(pairs):
        difference = words[left + offset] ^ words[right + offset]
        lengths[pairs] += np.bitwise_count(~difference & (difference - 1)) >> 3
        offset += 8
        active = np.flatnonzero((difference == 0) & (limits[pairs] > offset))
        pairs = pairs[active]
        left = left[active]
        right = right[active]
    return np.minimum(lengths, limits)


@dataclass(frozen=True)
class RunLengthIndex:
    """An index storing each BWT run's row range, LF-mapping offset and LCP lengths at both boundaries."""

    text_lengths: np.ndarray
    first_rows: np.ndarray
    last_rows: np.ndarray
    moves: np.ndarray
    match_above: np.ndarray
    match_below: np.ndarray

    @classmethod
    def build(cls, texts: Sequence[bytes]) -> RunLengthIndex:
        """Build the index. Each text gets a unique terminator, so matches never cross text boundaries."""
        data = b"\0".join([*texts, b""])
        lengths = np.array([len(text) for text in texts])
        ends = np.cumsum(lengths + 1) - 1
        symbols = np.frombuffer(data, np.uint8).astype(np.uint32) + len(texts)
        symbols[ends] = np.arange(len(texts))

        suffixes = build_suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        last_rows = np.append(np.flatnonzero(bwt[1:] != bwt[:-1]), len(data) - 1)
        first_rows = np.append(0, last_rows[:-1] + 1)
        run_heads = bwt[first_rows]
        run_order = np.argsort(
            run_heads.astype(np.min_scalar_type(run_heads.max())), kind="stable"
        )
        run_starts = first_rows[run_order]
        run_ends = last_rows[run_order]

        upper = (suffixes[run_ends[:-1]] - 1) % len(data)
        lower = (suffixes[run_starts[1:]] - 1) % len(data)
        bytes_to_end = (ends.repeat(lengths + 1) - np.arange(len(data))).astype(
            np.int32
        )
        boundary_lcps = _common_prefix_lengths(
            data, upper, lower, np.minimum(bytes_to_end[upper], bytes_to_end[lower])
        )

        lf_offsets, lcp_above, lcp_below = np.zeros((3, len(run_heads)), np.int32)
        lf_offsets[run_order] = (
            sizes_to_offsets(run_ends - run_starts + 1)[:-1] - run_starts
        )
        lcp_above[run_order[1:]] = lcp_below[run_order[:-1]] = boundary_lcps
        return cls(
            lengths,
            first_rows.astype(np.int32),
            last_rows.astype(np.int32),
            lf_offsets,
            lcp_above,
            lcp_below,
        )

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each byte position, in text order.

        All texts are streamed through the index at once, from their last byte to their first.
        """
        ends = np.cumsum(self.text_lengths)
        statistics = np.zeros(ends[-1], np.int32)
        # The terminator of text i is row i. Sorting longest first keeps the active texts in a prefix of the array.
        rows = np.argsort(-self.text_lengths).astype(np.int32)
        positions = ends[rows]
        active_counts = np.searchsorted(
            -self.text_lengths[rows], -np.arange(self.text_lengths.max())
        )
        lcp_above = lcp_below = np.zeros(len(rows), np.int32)
        for n_active in active_counts.tolist():
            rows = rows[:n_active]
            positions = positions[:n_active] - 1
            runs = self.last_rows.searchsorted(rows)
            lcp_above = np.where(
                rows == self.first_rows[runs],
                self.match_above[runs],
                lcp_above[:n_active] + 1,
            )
            lcp_below = np.where(
                rows == self.last_rows[runs],
                self.match_below[runs],
                lcp_below[:n_active] + 1,
            )
            statistics[positions] = np.maximum(lcp_above, lcp_below)
            rows = rows + self.moves[runs]
        return statistics

    def long_matches(
        self, min_length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and end of spans covering all matches of at least `min_length` (>= 2) bytes."""
        edges = np.flatnonzero(
            np.diff(
                self.matching_statistics() >= min_length, prepend=False, append=False
            )
        )
        starts, last_starts = edges[::2], edges[1::2] - 1
        offsets = sizes_to_offsets(self.text_lengths)
        text_indices = np.searchsorted(offsets, starts, side="right") - 1
        return (
            text_indices,
            starts - offsets[text_indices],
            last_starts + min_length - offsets[text_indices],
        )
