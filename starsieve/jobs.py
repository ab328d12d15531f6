"""Registry of the jobs exposed by the CLI."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_job_registry: dict[str, Job] = {}
_success_conditions: dict[Job, str] = {}


def job[J: Job](function: J) -> J:
    """Register a function taking `(spark, data_dir, ...)` as a job. Remaining parameters become CLI options."""
    _job_registry[function.__name__] = function
    return function


def succeeds_if[J: Job](condition_sql: str) -> Callable[[J], J]:
    """Require a SQL aggregate over the job's result to be true. Use for jobs that report failures as rows."""

    def decorator(function: J) -> J:
        _success_conditions[function] = condition_sql
        return function

    return decorator


def succeeded(function: Job, result_df: DataFrame) -> bool:
    return function not in _success_conditions or bool(
        result_df.selectExpr(_success_conditions[function]).first()[0]
    )


def all_jobs() -> dict[str, Job]:
    for package in ("starsieve.plans", "starsieve.streaming"):
        for module in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items()))
