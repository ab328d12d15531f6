"""Spark session setup, checkpointing and concurrent job submission."""

from __future__ import annotations

import logging
import tempfile
import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

MAX_CONCURRENT_JOBS = 12

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state retains every id seen, so use RocksDB to keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Wide-table tuning: skip per-column call site capture, keep generated methods small enough for the
    # JIT, and compile each of them only once.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_checkpoint_setup_lock = threading.Lock()


class TableNotFoundError(FileNotFoundError):
    """Raised when an input table does not exist, but not when it exists and is unreadable."""


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("starsieve").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="starsieve-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, so the result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def map_concurrently[T, R](
    spark: SparkSession,
    job: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[R]:
    """Run one independent Spark job per item concurrently, to keep the cluster utilized."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)


def map_skipping_failures[R](
    spark: SparkSession, job: Callable[[str], R], names: Iterable[str]
) -> dict[str, R]:
    """Run `job` for each name and return the successful results. Raise only if every job fails."""

    def try_job(name: str) -> R | Exception:
        try:
            return job(name)
        except Exception as error:
            log.error("%s failed: %s", name, error)
            return error

    names = list(names)
    outcomes = dict(zip(names, map_concurrently(spark, try_job, names)))
    results = {
        name: outcome
        for name, outcome in outcomes.items()
        if not isinstance(outcome, Exception)
    }
    if names and not results:
        raise ExceptionGroup(
            f"all of {', '.join(names)} failed", list(outcomes.values())
        )
    return results


def map_skipping_missing_tables[R](
    spark: SparkSession, job: Callable[[str], R], names: Iterable[str]
) -> dict[str, R]:
    """Run `job` for each name, skipping missing tables. Raise if all are missing or on any other error."""

    def try_job(name: str) -> R | TableNotFoundError:
        try:
            return job(name)
        except TableNotFoundError as error:
            log.warning("skipping %s: %s", name, error)
            return error

    names = list(names)
    outcomes = dict(zip(names, map_concurrently(spark, try_job, names)))
    results = {
        name: outcome
        for name, outcome in outcomes.items()
        if not isinstance(outcome, TableNotFoundError)
    }
    if not results:
        raise TableNotFoundError("; ".join(map(str, outcomes.values())))
    return results
