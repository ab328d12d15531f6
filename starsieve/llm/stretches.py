"""Split texts so that identical byte windows always land in the same shard.

A window's anchor (minimizer) is its fixed-length substring with the smallest rolling hash, so
identical windows have identical anchors. A stretch is the byte range covered by consecutive windows
with the same anchor. Every window belongs to exactly one stretch, keyed by the hash of the anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from starsieve.llm.arrays import rebatch_by_bytes, mix64, strings
from starsieve.llm.tasks import map_batches

POSITION_BITS = 16
CHUNK_BYTES = 1 << POSITION_BITS
BATCH_BYTES = 4 << 20
# The rolling hash needs a multiplier that is invertible modulo 2 ** 64, which any odd number is.
HASH_MULTIPLIER = 0xD1342543DE82EF95


def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(CHUNK_BYTES, base, np.uint64))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


class StretchSplitter:
    def __init__(self, window: int, anchor: int) -> None:
        self.window, self.anchor = window, anchor
        self._byte_values = mix64(np.arange(256, dtype=np.uint64))
        self._rising = _powers(HASH_MULTIPLIER)
        self._falling = _powers(pow(HASH_MULTIPLIER, -1, 2**64))
        self._places = np.arange(CHUNK_BYTES, dtype=np.uint64)

    def stretches(self, text: bytes) -> Iterator[tuple[int, int, int, int, bool]]:
        """Yield each stretch's start, end, key, digest and whether its anchor recurs.

        The anchor always recurs if the stretch contains two identical windows.
        """
        width = self.window - self.anchor + 1
        for offset in range(
            0, len(text) - self.window + 1, CHUNK_BYTES - self.window + 1
        ):
            chunk = text[offset : offset + CHUNK_BYTES]
            hashes = self._anchor_hashes(chunk)
            sort_keys = (
                hashes >> POSITION_BITS << POSITION_BITS | self._places[: len(hashes)]
            )
            anchor_positions = (
                _sliding_minimum(sort_keys, width) & CHUNK_BYTES - 1
            ).view(np.int64)
            min_hashes = hashes[anchor_positions]
            boundaries = (
                np.flatnonzero(min_hashes[1:] != min_hashes[:-1]) + 1
            ).tolist()
            for run_start, run_end in zip(
                [0, *boundaries], [*boundaries, len(anchor_positions)]
            ):
                for first in range(run_start, run_end, width):
                    last = min(first + width, run_end) - 1
                    pos = anchor_positions.item(first)
                    key = xxh3_64_intdigest(chunk[pos : pos + self.anchor])
                    digest = xxh3_64_intdigest(chunk[first : last + self.window], 1)
                    yield offset + first, offset + last + self.window, key, digest, pos != anchor_positions.item(
                        last
                    )

    def _anchor_hashes(self, chunk: bytes) -> np.ndarray:
        sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(
            self._byte_values.take(np.frombuffer(chunk, np.uint8))
            * self._rising[: len(chunk)],
            out=sums[1:],
        )
        return (sums[self.anchor :] - sums[: -self.anchor]) * self._falling[
            : len(sums) - self.anchor
        ]


def split_into_stretches(texts: DataFrame, window: int, anchor: int) -> DataFrame:
    """Split (`owner`, binary `text`) rows into one row per stretch.

    The result has `owner`, `start`, `end`, `key`, `digest` and `recurs`, but not the text bytes.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = StretchSplitter(window, anchor)
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            rows = [
                (i, *row)
                for i, text in enumerate(strings(batch["text"]))
                for row in splitter.stretches(text)
            ]
            text_indices, *int_columns, recurs = (
                np.array(rows, np.uint64).reshape(-1, 6).view(np.int64).T
            )
            columns = [
                batch["owner"].take(text_indices),
                *int_columns,
                recurs.astype(bool),
            ]
            yield pa.record_batch(
                columns, ["owner", "start", "end", "key", "digest", "recurs"]
            )

    owner_type = texts.schema["owner"].dataType.simpleString()
    return map_batches(
        texts,
        split_batches,
        f"owner {owner_type}, start long, end long, key long, digest long, recurs boolean",
    )
