"""Test that streaming output matches batch output regardless of micro-batch size, arrival order or restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from starsieve.sources.folders import Folder
from starsieve.streaming.ledger import Ledger
from starsieve.streaming.monitoring import (
    stream_monitor_alerts,
    stream_prediction_stats,
)
from starsieve.streaming.sanitizing import read_quarantine, stream_sanitize_koi
from starsieve.streaming.scoring import stream_score_uploads
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    read_arrow,
    run_sql,
    write_tables,
)

STREAMS = [
    (stream_prediction_stats, "prediction_log"),
    (stream_monitor_alerts, "prediction_log"),
    (stream_score_uploads, "uploaded_signals"),
    (stream_sanitize_koi, "koi_catalog"),
]


@pytest.fixture
def landing(tiny, tmp_path) -> Path:
    return Path(
        write_tables(
            tmp_path / "data",
            **{
                name: read_arrow(tiny, name)
                for name in ("saved_features", "saved_trees")
            },
        )
    )


def delete_last_commit(out_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = next(Path(out_dir).rglob("commits"))
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(("stream", "table"), STREAMS)
def test_stream_matches_batch_after_late_data_and_crash_recovery(
    spark, tiny, landing, out, stream, table
):
    source_table = read_arrow(tiny, table)
    source_dir = landing / f"{table}.parquet"
    source_dir.mkdir()
    for i, row_indices in enumerate(
        np.array_split(np.random.default_rng(14).permutation(source_table.num_rows), 4)
    ):
        pq.write_table(source_table.take(row_indices), source_dir / f"{i}.parquet")
        if i == 1:
            stream(spark, str(landing), out.path, files_per_batch=1)
            delete_last_commit(out.path)
    assert_matches_sql(
        stream(spark, str(landing), out.path, files_per_batch=1), tiny, stream.__name__
    )
    assert_matches_sql(stream(spark, str(landing), out.path), tiny, stream.__name__)

    if stream is stream_sanitize_koi:
        validated = run_sql(tiny, "koi_verdicts")
        assert_same_rows(
            read_quarantine(spark, out.path),
            validated.filter(validated["reject_reason"].is_valid()),
        )


@pytest.mark.parametrize(("stream", "table"), STREAMS)
def test_stream_without_input_files_returns_no_rows(spark, landing, stream, table):
    (landing / f"{table}.parquet").mkdir()
    assert stream(spark, str(landing)).isEmpty()


def test_follow_mode_processes_new_files_until_stopped(spark, tiny, landing, out):
    source_dir = landing / "prediction_log.parquet"
    source_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_prediction_stats, spark, str(landing), out.path, follow=True
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            pq.write_table(read_arrow(tiny, "prediction_log"), source_dir / "_landing")
            (source_dir / "_landing").rename(source_dir / "late.parquet")
            deadline = time.monotonic() + 120
            while time.monotonic() < deadline and not any(
                batch.numInputRows for batch in query.recentProgress
            ):
                query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(future.result(), tiny, "stream_prediction_stats")


def test_segment_log_append_reads_segments_only_during_compaction(
    spark, out, monkeypatch
):
    read_counts, original_rows = [], Ledger._rows
    monkeypatch.setattr(
        Ledger,
        "_rows",
        lambda self, names: read_counts.append(len(names))
        or original_rows(self, names),
    )
    monkeypatch.delattr(Folder, "names")
    segment_log = Ledger(out, "id bigint", retained_batches=2, fan_in=3)
    reads_per_batch = []
    for batch_id in range(14):
        read_counts.clear()
        for _ in range(2):
            segment_log.append(
                spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
            )
        reads_per_batch.append(sum(read_counts))
    # Only compaction reads existing data: three segments per compacted tier.
    assert reads_per_batch == [0, 0, 3, 0, 0, 3, 0, 0, 6, 0, 0, 3, 0, 0]
    assert_same_rows(Ledger(out, "id bigint").read(), spark.range(14))
    assert read_counts == [4] and len(list(Path(out.path, "segments").iterdir())) == 4


def test_restarted_segment_log_retains_segments_from_previous_run(spark, out):
    for batch_id in range(2):
        Ledger(out, "id bigint", retained_batches=0, fan_in=2).append(
            spark.range(1), batch_id
        )
    assert (
        len(list(Path(out.path, "segments").iterdir())) == 2
        and Ledger(out, "id bigint").read().count() == 2
    )
