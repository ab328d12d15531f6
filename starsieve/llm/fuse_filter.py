"""3-wise binary fuse filter (Graf and Lemire, 2022).

Provides approximate membership queries on a static set using about nine bits per key. It has no
false negatives and a false positive rate of 1/256.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np

from starsieve.llm.arrays import mix64

ARITY = 3


@dataclass(frozen=True)
class FuseFilter:
    seed: int
    segment_length: int
    fingerprints: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        keys = np.unique(keys)
        # Segment length and size factor for this number of keys, as given in the paper.
        log_n_keys = math.log(max(len(keys), 2))
        segment_length = 1 << min(18, int(log_n_keys / math.log(3.33) + 2.25))
        size_factor = max(1.125, 0.875 + 0.25 * math.log(1e6) / log_n_keys)
        size = segment_length * max(
            ARITY, math.ceil(len(keys) * size_factor / segment_length)
        )
        attempts = (
            cls(seed, segment_length, np.zeros(size, np.uint8))
            for seed in itertools.count()
        )
        return next(attempt for attempt in attempts if attempt._fill(keys))

    def might_contain(self, keys: np.ndarray) -> np.ndarray:
        slots, key_fingerprints = self._place(keys)
        return (
            np.bitwise_xor.reduce(self.fingerprints[slots], axis=1) == key_fingerprints
        )

    def _place(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's slots (one in each of three consecutive segments) and its fingerprint."""
        hashes = mix64(keys.astype(np.uint64), self.seed)
        first_segments = (hashes >> 8) % (
            len(self.fingerprints) // self.segment_length - ARITY + 1
        )
        segment_offsets = np.arange(ARITY, dtype=np.uint64)
        slot_offsets = (
            mix64(hashes)[:, None] >> 21 * segment_offsets
        ) % self.segment_length
        slots = (
            first_segments[:, None] + segment_offsets
        ) * self.segment_length + slot_offsets
        return slots.astype(np.int64), hashes.astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots, then assign those slots in reverse order. Return False if peeling fails."""
        slots, key_fingerprints = self._place(keys)
        key_counts = np.bincount(slots.ravel(), minlength=len(self.fingerprints))
        key_index_sums = np.zeros_like(key_counts)
        np.add.at(key_index_sums, slots.ravel(), np.arange(len(keys)).repeat(ARITY))

        peel_rounds = []
        singleton_slots = np.flatnonzero(key_counts == 1)
        while len(singleton_slots):
            peeled, first_indices = np.unique(
                key_index_sums[singleton_slots], return_index=True
            )
            peel_rounds.append((peeled, singleton_slots[first_indices]))
            affected_slots = slots[peeled].ravel()
            np.subtract.at(key_counts, affected_slots, 1)
            np.subtract.at(key_index_sums, affected_slots, peeled.repeat(ARITY))
            singleton_slots = affected_slots[key_counts[affected_slots] == 1]
        if key_counts.any():
            return False

        for peeled, assigned_slots in reversed(peel_rounds):
            other_slots_xor = np.bitwise_xor.reduce(
                self.fingerprints[slots[peeled]], axis=1
            )
            self.fingerprints[assigned_slots] = (
                key_fingerprints[peeled] ^ other_slots_xor
            )
        return True
