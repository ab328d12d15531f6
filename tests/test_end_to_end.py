import inspect

import pandas as pd
import pytest

from starsieve import cli
from starsieve.jobs import all_jobs
from tests.helpers import to_pandas


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: cli.main(list(map(str, args)))


def test_every_job_has_subcommand_with_matching_defaults():
    parser = cli.build_parser()
    assert parser.format_help()
    for name, job in all_jobs().items():
        options = vars(parser.parse_args([name, "--data-dir", "tables"]))
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            assert options[parameter.name] == parameter.default


def test_command_passes_options_and_writes_result(spark, command, tiny, tmp_path):
    assert (
        command(
            "top_values",
            "--data-dir",
            tiny,
            "--tables",
            "k2_catalog",
            "--top",
            1,
            "--result",
            tmp_path / "top",
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10
