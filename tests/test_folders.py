from pathlib import Path
from types import SimpleNamespace

import pytest

from starsieve.session import map_skipping_failures, materialize, get_checkpoint_dir
from starsieve.sources.folders import resolve_output_folder, stage_table


def test_rerun_publishes_new_version_and_retains_history(out):
    for run in (1, 2):
        with out.publishing("report") as version:
            version.write_json("run.json", {"run": run, "text": "σ ± 1"})
    assert out.latest("report").read_json("run.json") == {"run": 2, "text": "σ ± 1"}
    assert [
        version.read_json("run.json")["run"] for version in out.history("report")
    ] == [2, 1]


def test_failed_run_removes_partial_output_and_keeps_previous_version(spark, out):
    with out.publishing("table") as previous_version:
        previous_version.write_table("rows", spark.range(3))
    with pytest.raises(ZeroDivisionError), out.publishing("table") as failed_version:
        failed_version.write_table("rows", spark.range(5))
        raise ZeroDivisionError
    assert not failed_version.exists()
    assert out.latest("table").read_table("rows").count() == 3


def test_uncommitted_version_is_ignored(out):
    (Path(out.path) / "table" / "v00000001-0123abcd").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="nothing is published"):
        out.latest("table")


def test_intermediate_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert resolve_output_folder(spark, None).path.startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in path for path in stage_table(spark.range(3)).inputFiles()
    )
    assert materialize(spark.range(3)).count() == 3
    assert list(Path(checkpoint_dir).rglob("rdd-*"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_map_skipping_failures_raises_only_when_all_items_fail(spark):
    assert map_skipping_failures(spark, int, ["1", "x", "3"]) == {"1": 1, "3": 3}
    with pytest.raises(ExceptionGroup):
        map_skipping_failures(spark, int, ["x", "y"])
