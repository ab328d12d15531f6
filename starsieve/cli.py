"""Command-line interface: `python -m starsieve JOB --data-dir DIR [--out-dir DIR] [options]`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from starsieve.jobs import Job, all_jobs, succeeded
from starsieve.session import build_session

log = logging.getLogger(__name__)


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        default = parameter.default
        if isinstance(default, bool):
            kwargs = {"action": argparse.BooleanOptionalAction}
        elif isinstance(default, tuple):
            kwargs = {"nargs": "+"}
        else:
            kwargs = {"type": str if default is None else type(default)}
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            default=default,
            help="default: %(default)s",
            **kwargs,
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starsieve", description="Catalogues of planet candidates on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in all_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.partition("\n")[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder with the input tables"
        )
        subparser.add_argument(
            "--result", help="write the job's result to this new folder as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print otherwise"
        )
        subparser.add_argument(
            "--master", help="a Spark master, if spark-submit gives none"
        )
        _add_job_options(subparser, job)
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and return its exit code: 0 on success, 1 on failure."""
    options = vars(build_parser().parse_args(argv))
    job, master, result_dir, show_rows = (
        options.pop(name) for name in ("job", "master", "result", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starsieve").setLevel(logging.INFO)
    try:
        result_df = job(build_session(master), **options)
        if result_dir:
            result_df.write.parquet(result_dir)
        else:
            result_df.show(show_rows)
        return 0 if succeeded(job, result_df) else 1
    except (FileNotFoundError, ValueError) as error:
        log.error("%s failed: %s", job.__name__, error)
    except Exception:
        log.exception("%s failed", job.__name__)
    return 1
