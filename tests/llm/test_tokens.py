import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starsieve.llm import tokens
from starsieve.llm.arrays import slice_by_bytes
from starsieve.llm.tokens import Encoder, Vocabulary, count_tokens, split_safely
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpora import generate_text

FRAGMENTS = [*"aZé中1.,'! \n\t\r\x1c\x85\xa0\u1680\u2003\u3000\U0001f680"]
FRAGMENTS += ["'s", "'ll", "  ", "< >", "<|endoftext|>", "the"]
TRICKY_TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(max_size=20)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_buffer(Vocabulary.read().content)


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(Vocabulary.read())


@settings(max_examples=400, deadline=None, database=None)
@given(texts=st.lists(TRICKY_TEXTS, min_size=1, max_size=5))
def test_splitting_preserves_token_ids(library, encoder, texts):
    batch = pa.array(["sliced off", *texts])[1:]
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in encoder.ids(batch).to_pylist()
    ] == expected
    assert encoder.lengths(batch).to_pylist() == list(map(len, expected))


def test_segment_cache_eviction_preserves_token_counts(library, encoder, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 5_000)
    for seed in range(5):
        text = generate_text(random.Random(seed), 1_000)
        assert encoder.lengths(pa.array([text])).to_pylist() == [
            len(library.encode(text))
        ]


def test_long_text_is_split_into_short_segments():
    text = generate_text(random.Random(6), 5_000)
    segments = split_safely(pa.array([text]))[0].to_pylist()
    assert "".join(segments) == text and max(map(len, segments)) < 20


def test_batches_are_balanced_by_bytes():
    texts = pa.array(["a" * size for size in (4, 4, 0, 2, 30, 9, 2)])
    assert list(slice_by_bytes(texts, 10)) == [
        slice(0, 4),
        slice(4, 5),
        slice(5, 6),
        slice(6, 7),
    ]


def test_token_counts_for_other_vocabularies_match_reference_tokenizers():
    texts = ["", "Hello,  World.\nIt's <s> <|endoftext|> 中", " lead"]
    piece_vocab = Vocabulary.read("piece_bpe_32k.model")
    word_vocab = Vocabulary.read("word_bpe_49k.json")
    expected = {
        piece_vocab: SentencePieceProcessor(model_proto=piece_vocab.content).encode(
            texts
        ),
        word_vocab: Tokenizer.from_buffer(word_vocab.content).encode_batch(
            texts, add_special_tokens=False
        ),
    }
    for vocabulary, encoded in expected.items():
        assert Encoder(vocabulary).lengths(pa.array(texts)).to_pylist() == list(
            map(len, encoded)
        )


def test_edge_case_rows(library, odd_docs, odd_rows):
    texts = [(doc_id, text or "") for doc_id, text, _ in odd_rows]
    counts = count_tokens(odd_docs)
    assert_same_rows(
        counts,
        [
            (doc_id, len(text.encode()), len(library.encode(text)))
            for doc_id, text in texts
        ],
    )
    assert "Exchange" not in get_physical_plan(counts)


def test_empty_input(no_docs):
    assert count_tokens(no_docs).isEmpty()
