import random

import pyarrow as pa

import corpus_pipeline
from starsieve.llm.mixing import BLOCK_SIZE, schedule_sources
from starsieve.sources.folders import stage_table
from tests.helpers import to_pandas, write_tables
from tests.llm.corpora import apply_random_edits, generate_text, table
from tests.llm.test_packing import assert_contiguous


def test_each_stage_removes_expected_documents(spark, tmp_path, odd_docs):
    rng = random.Random(16)
    clean = {doc_id: generate_text(rng, 300) for doc_id in range(100, 400)}
    # The toxic examples are synthetic test data.
    toxic = {
        doc_id: f"{generate_text(rng, 20)} {'idiot' if doc_id < 420 else '1d10t'}"
        for doc_id in range(400, 425)
    }
    exact_duplicates = {500: clean[100].replace(" ", "\n ")}
    near_duplicates = {600: apply_random_edits(rng, clean[101], 2)}
    rows = [
        (doc_id, text, "hot" if doc_id % 4 else "cold")
        for doc_id, text in (clean | toxic | exact_duplicates | near_duplicates).items()
    ]
    labelled_ids = range(100, 420)
    data_dir = write_tables(
        tmp_path,
        labels={
            "doc_id": labelled_ids,
            "toxic": [int(doc_id in toxic) for doc_id in labelled_ids],
        },
    )

    docs, removed = (
        table(spark, rows).unionByName(odd_docs, allowMissingColumns=True),
        {},
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        input_rows, docs = set(docs.collect()), stage_table(
            stage(spark, docs, data_dir)
        )
        assert docs.columns == odd_docs.columns and set(docs.collect()) <= input_rows
        removed[name] = {
            row.doc_id: row.source for row in input_rows - set(docs.collect())
        }
    assert set(removed.pop("mixing").values()) == {"hot"}
    assert {name: set(ids) for name, ids in removed.items()} == {
        "toxicity": set(toxic),
        "exact_dedup": {2, *exact_duplicates},
        "near_dedup": set(near_duplicates),
    }

    packed = to_pandas(pack(spark, docs, data_dir))
    assert_contiguous(packed, 2_048)
    assert (packed.start == 0).sum() == docs.count() and (
        packed.ids.map(len) == 4 * packed.length
    ).all()


def test_sequence_ids_follow_mixing_schedule(spark, tmp_path):
    rng = random.Random(19)
    blocks = [
        generate_text(rng, 2_000).encode("ascii", "ignore")[:BLOCK_SIZE].decode()
        for _ in range(60)
    ]
    docs = table(
        spark,
        [
            (doc_id, text, "hot" if doc_id % 4 else "cold")
            for doc_id, text in enumerate(blocks)
        ],
    )
    schedule = to_pandas(
        schedule_sources(docs, {"hot": 3, "cold": 1}).select("doc_id", "time")
    )
    packed = to_pandas(
        corpus_pipeline.packed_into_sequences(spark, docs, str(tmp_path))
    )
    assert_contiguous(packed, 2_048)
    by_length = packed.merge(schedule).sort_values(
        ["length", "offset"], ascending=[False, True]
    )
    assert (
        by_length.groupby("sequence_id").time.first().is_monotonic_increasing
        and packed.doc_id.nunique() == 60
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path, no_docs):
    empty_labels = dict.fromkeys(("doc_id", "toxic"), pa.array([], pa.int64()))
    assert corpus_pipeline.run(
        spark, write_tables(tmp_path, documents=no_docs.toArrow(), labels=empty_labels)
    ).isEmpty()
