import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest

from starsieve.llm.deobfuscation import (
    CharacterModel,
    Deobfuscator,
    count_trigrams,
    decode,
    build_lattice,
)
from starsieve.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpora import documents, table

# All texts and insults in this module are synthetic test data.
TOXIC_WORDS = "idiot stupid loser fool".split()
NON_TOXIC_WORDS = "the a i good little book keeper will see you soon at noon in 2024 with my mp3 list too and idea".split()
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(13)
    texts = [
        rng.choices(NON_TOXIC_WORDS, k=30)
        + rng.sample(TOXIC_WORDS, 1 if i % 5 == 0 else 0)
        for i in range(600)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(500)] + [
        (0, 0),
        (None, 1),
        (501, None),
    ]
    docs = documents(spark, [" ".join(rng.sample(text, len(text))) for text in texts])
    return fit_toxicity(docs, table(spark, labels, LABEL_SCHEMA), max_examples=400)


@pytest.mark.parametrize(
    ("written", "restored"),
    [
        ("You 1d10t!", "you idiot!"),
        ("the $tup!d l0s3r", "the stupid loser"),
        ("see s t u p i d book", "see stupid book"),
        ("(i.d.i.o.t)", "(idiot)"),
        ("l 0 s 3 r", "loser"),
        ("i. d. i. o. t", "idiot"),
        ("i d i o t", "idiot"),
        ("i  d  i  o  t", "idiot"),
        ("id iot", "idiot"),
        ("s t uu p i d", "stupid"),
        ("s - t - uuuuu - p - i - d!", "stupid!"),
        ("see the id iot at noon", "see the idiot at noon"),
        ("see you\ni d i o t", "see you\nidiot"),
        ("the id!ot", "the idiot"),
        (
            "you and i see my book. see you at noon",
            "you and i see my book. see you at noon",
        ),
        ("stuuuupiiid fooooool", "stupid fool"),
        ("stuupid$$$", "stupid$$$"),
        ("see a i a i book", "see a i a i book"),
        ("My mp3 list, 2024:\n\ntoo good!", "my mp3 list, 2024:\n\ntoo good!"),
    ],
)
def test_restores_obfuscated_words_and_preserves_plain_text(model, written, restored):
    assert Deobfuscator(model.trigrams)(pa.array([written])).to_pylist() == [restored]


def test_deobfuscation_of_short_fragments_matches_viterbi_decoding(model):
    rng = random.Random(17)
    char_model = CharacterModel(model.trigrams)
    fragments = "id iot i ot stu pid lo ser fo ol the a you at my see l0 s3r".split()
    spans = [
        sep.join(rng.choices(fragments, k=rng.randint(2, 5)))
        for sep in [" ", ". ", "-"] * 700
    ]
    assert Deobfuscator(model.trigrams)(pa.array(spans)).to_pylist() == [
        decode(span, char_model) for span in spans
    ]


def test_count_trigrams_keeps_most_frequent_across_documents(spark):
    assert count_trigrams(documents(spark, ["Éa\néa", "éab x"]), max_trigrams=2) == {
        " éa": 3,
        "éa ": 2,
    }


def test_large_alphabet_model_preserves_all_ngram_counts(spark):
    # Synthetic text of random ideographs. Collapse consecutive repeats, which would count as obfuscation.
    code_points = random.Random(18).choices(range(0x4E00, 0x4E00 + 400), k=520_000)
    text = "".join(chr(code_point) for code_point, _ in itertools.groupby(code_points))
    padded = f" {text} "
    expected = Counter(
        padded[end - size : end]
        for end in range(3, len(padded) + 1)
        for size in (1, 2, 3)
    )
    trigrams = count_trigrams(documents(spark, [text]))
    assert len(trigrams) > 500_000 and CharacterModel(trigrams).counts == expected


@pytest.mark.parametrize("span", ["1d10t", "l1ttl3", "g 0 0 d", "s33 y.o.u"])
def test_viterbi_finds_minimum_cost_path(model, span):
    char_model = CharacterModel(model.trigrams)
    paths = (
        zip(*path)
        for path in itertools.product(
            *(candidates.items() for candidates in build_lattice(span))
        )
    )
    costs = [
        (sum(channel) + char_model.cost(" ", "".join(parts) + " "), "".join(parts))
        for parts, channel in paths
    ]
    assert decode(span, char_model) == min(costs)[1]


def test_detects_single_obfuscated_insult_regardless_of_text_length(spark, model, out):
    model.save(out)
    long_text = "a good idea " * 50_000
    docs = documents(
        spark, ["you 1d10t", long_text + "l o s e r", long_text, "see you soon", None]
    )
    filtered = drop_toxic(docs, ToxicityModel.load(out))
    assert sorted(row.doc_id for row in filtered.collect()) == [
        2,
        3,
        4,
    ] and "Exchange" not in get_physical_plan(filtered)


def test_edge_case_rows(spark, model, odd_docs, odd_rows):
    assert_same_rows(
        score_toxicity(odd_docs, model),
        [(doc_id, model.leak) for doc_id, _, _ in odd_rows],
    )
    negative_only_model = fit_toxicity(
        odd_docs, table(spark, [(1, 0), (6, 0)], LABEL_SCHEMA)
    )
    assert_same_rows(drop_toxic(odd_docs, negative_only_model), odd_docs)


def test_model_fit_on_empty_input_flags_nothing_as_toxic(spark, no_docs):
    empty_model = fit_toxicity(no_docs, table(spark, [], LABEL_SCHEMA))
    assert score_toxicity(no_docs, empty_model).isEmpty()
    assert drop_toxic(documents(spark, ["you 1d10t"]), empty_model).count() == 1
