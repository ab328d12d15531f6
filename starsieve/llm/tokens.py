"""Arrow column functions for token counts and token ids.

Texts are encoded in batches of roughly equal byte size, regardless of row count. A byte-level BPE
vocabulary never merges across certain boundaries, such as the end of a word. Texts are split into
segments at these boundaries, so the unit of work does not grow with text length and each task can
cache the encoding of repeated segments. Other vocabulary types encode whole texts.
"""

from __future__ import annotations

import itertools
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starsieve.llm.arrays import slice_by_bytes, sizes_to_offsets, strings
from starsieve.llm.rows import select_id_and_text, text_or_empty
from starsieve.llm.tasks import map_column

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
BATCH_BYTES = 4 << 20
REMEMBERED_BYTES = 24 << 20
BYTES_PER_CALL = 1 << 15
SEGMENTS_PER_STRING = 64
# The separator contains a split boundary, so it never appears in a segment. It also cannot overlap itself.
SEPARATOR = "< >"


def safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offsets where byte-level BPE starts a new word regardless of wider context.

    A boundary precedes a space or line feed that follows non-whitespace, or a period or comma
    that follows an ASCII letter.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_non_whitespace = prev_bytes > 0x20
    # Non-ASCII whitespace is either two bytes starting with C2, or three starting with E1, E2 or E3.
    is_non_whitespace[1:] &= prev_bytes[:-1] != 0xC2
    is_non_whitespace[2:] &= prev_bytes[:-2] - np.uint8(0xE1) > 2
    is_safe = is_non_whitespace & ((next_bytes == ord(" ")) | (next_bytes == ord("\n")))
    is_safe |= ((prev_bytes | 0x20) - np.uint8(ord("a")) < 26) & (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    return np.flatnonzero(is_safe).astype(np.int32) + 1


def split_safely(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the segments of all texts as a zero-copy view, and the offset of each text's first segment."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    boundaries = (
        safe_boundaries(np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]])
        + offsets[0]
    )
    positions = np.searchsorted(boundaries, offsets)
    splits = np.insert(boundaries, positions, offsets)
    return pa.StringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), data_buffer
    ), positions + np.arange(len(offsets))


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a `tokenizers` (.json) or `sentencepiece` (.model) file, so executors need no local copy."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str = DEFAULT_VOCABULARY) -> Vocabulary:
        """Read a vocabulary file, resolving a relative `path` against the TOKENIZER_DIR environment variable."""
        file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        if file.suffix not in (".json", ".model"):
            raise ValueError(f"{file} is neither a .json nor a .model vocabulary")
        return cls(file.suffix, file.read_bytes())


class Encoder:
    """Encodes texts with the tokenizer library's defaults, without adding special tokens, truncating or padding."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))
        self._separator_id = None
        if vocabulary.suffix == ".model":
            processor = SentencePieceProcessor(model_proto=vocabulary.content)
            self._encode = lambda texts: processor.encode(texts, num_threads=1)
            return
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(vocabulary.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if _is_safe_to_split(tokenizer):
            tokenizer.add_special_tokens([SEPARATOR])
            self._separator_id = tokenizer.token_to_id(SEPARATOR)
        self._encode = lambda texts: [
            enc.ids
            for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def lengths(self, texts: pa.Array) -> pa.Array:
        encoded, cache_indices, text_offsets = self._segments(texts)
        return pa.array(
            np.diff(
                sizes_to_offsets(encoded.value_lengths().to_numpy()[cache_indices])[
                    text_offsets
                ]
            )
        )

    def ids(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids packed as little-endian unsigned 32-bit integers."""
        encoded, cache_indices, text_offsets = self._segments(texts)
        segment_tokens = encoded.take(cache_indices)
        offsets = pa.py_buffer(
            segment_tokens.offsets.to_numpy()[text_offsets].astype(np.int64) * 4
        )
        data = pa.py_buffer(segment_tokens.values.to_numpy().astype("<u4", copy=False))
        return pa.Array.from_buffers(
            pa.large_binary(), len(texts), [None, offsets, data]
        ).cast(pa.binary())

    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the cached token ids, each segment's cache index, and the offset of each text's first segment."""
        texts = texts.cast(pa.string())
        segments, text_offsets = (
            (texts, np.arange(len(texts) + 1))
            if self._separator_id is None
            else split_safely(texts)
        )
        dict_encoded = segments.dictionary_encode()
        cache_indices = self._learn(dict_encoded.dictionary)
        return (
            self._known_ids,
            cache_indices[dict_encoded.indices.to_numpy()],
            text_offsets,
        )

    def _learn(self, segments: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct `segments`, encoding and caching any misses."""
        if self._known.nbytes + self._known_ids.nbytes > REMEMBERED_BYTES:
            # Evict the newer half of the cache, since common segments tend to be seen first.
            self._known, self._known_ids = (
                array[: len(array) // 2] for array in (self._known, self._known_ids)
            )
        matches = pc.index_in(self._known, segments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(segments), -1, np.int32)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)

        misses = segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        encoded = (
            self._encode_each(strings(misses[rows]))
            for rows in slice_by_bytes(misses, BYTES_PER_CALL)
        )
        self._known, self._known_ids = pa.concat_arrays(
            [self._known, misses]
        ), pa.concat_arrays([self._known_ids, *encoded])
        return cache_indices

    def _encode_each(self, segments: list[str]) -> pa.Array:
        if self._separator_id is None:
            return pa.array(self._encode(segments), pa.list_(pa.uint32()))
        joined = [
            SEPARATOR.join([*batch, ""])
            for batch in itertools.batched(segments, SEGMENTS_PER_STRING)
        ]
        ids = np.fromiter(
            itertools.chain.from_iterable(self._encode(joined)), np.uint32
        )
        separator_positions = np.flatnonzero(ids == self._separator_id)
        offsets = np.append(
            0, separator_positions - np.arange(len(separator_positions))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, separator_positions))


def _is_safe_to_split(tokenizer: Tokenizer) -> bool:
    """Check for plain byte-level pre-tokenization with no added tokens that a split boundary could affect."""
    config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    is_plain_byte_level = (
        config.get("type") == "ByteLevel"
        and config["use_regex"]
        and not config["add_prefix_space"]
    )
    is_boundary_sensitive = (
        token.lstrip
        or token.rstrip
        or token.single_word
        or token.normalized
        or set(token.content) & set(" \n.,")
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        is_plain_byte_level
        and tokenizer.normalizer is None
        and not any(is_boundary_sensitive)
    )


def _encode_column(
    spark: SparkSession, vocabulary: str, text: str | Column, method, result_type: str
) -> Column:
    broadcast_vocabulary = spark.sparkContext.broadcast(
        vars(Vocabulary.read(vocabulary))
    )

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(Vocabulary(**broadcast_vocabulary.value))
        for texts in batches:
            for rows in slice_by_bytes(texts, BATCH_BYTES):
                yield method(encoder, texts[rows])

    return map_column(text_or_empty(text), encode, result_type)


def token_count(
    spark: SparkSession, text: str | Column, vocabulary: str = DEFAULT_VOCABULARY
) -> Column:
    """Return the number of tokens in each text. Only the counts are sent back from the Python worker."""
    return _encode_column(spark, vocabulary, text, Encoder.lengths, "long")


def token_ids(
    spark: SparkSession, text: str | Column, vocabulary: str = DEFAULT_VOCABULARY
) -> Column:
    """Return each text's token ids as binary, four little-endian bytes per id."""
    return _encode_column(spark, vocabulary, text, Encoder.ids, "binary")


def count_tokens(
    docs: DataFrame,
    vocabulary: str = DEFAULT_VOCABULARY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row, without a shuffle.

    Null or empty texts have zero tokens, and long texts are not truncated. Rows are processed
    independently, so null ids and duplicate rows are allowed.
    """
    return select_id_and_text(docs, id_col, text_col).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        token_count(docs.sparkSession, "text", vocabulary).alias("n_tokens"),
    )
