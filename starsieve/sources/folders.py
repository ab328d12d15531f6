"""Versioned output folders on any file system that Spark can write to.

A job publishes each output as a new version, a subfolder that becomes visible once it is
complete. Readers use the latest version, so a rerun supersedes an output, a failed run leaves the
previous version intact, and output from earlier runs is never deleted.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starsieve.operators.bounded import collect_bounded
from starsieve.session import get_checkpoint_dir

log = logging.getLogger(__name__)

VERSION_PATTERN = re.compile(r"v(\d{8})-[0-9a-f]{8}")
PUBLISHED_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class Folder:
    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def _hadoop(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self._hadoop()
        return fs.exists(path)

    def usage(self) -> tuple[int, int]:
        """Return the file count and total size in bytes under this path."""
        fs, path = self._hadoop()
        summary = fs.getContentSummary(path)
        return summary.getFileCount(), summary.getLength()

    def names(self) -> list[str]:
        fs, path = self._hadoop()
        entries = fs.listStatus(path) if fs.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def copy_to(self, target: Folder) -> None:
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        hadoop.FileUtil.copy(
            *self._hadoop(),
            *target._hadoop(),
            False,
            self.spark._jsc.hadoopConfiguration(),
        )

    def write_text(self, name: str, text: str) -> None:
        fs, path = (self / name)._hadoop()
        with closing(fs.create(path, False)) as stream:
            stream.write(text.encode())

    def write_json(self, name: str, content: Any) -> None:
        self.write_text(
            name, json.dumps(content, indent=2, ensure_ascii=False, default=str)
        )

    def commit_json(self, name: str, content: Any) -> None:
        """Write JSON atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.write_json(temp_name, content)
        fs, path = (self / name)._hadoop()
        if fs.exists(path) or not fs.rename((self / temp_name)._hadoop()[1], path):
            raise FileExistsError(f"{(self / name).path} was written by another run")

    def write_summary(self, name: str, summary_df: DataFrame) -> None:
        """Collect a small summary table (one row per model, class or source) and write it as a JSON array."""
        self.write_json(
            name,
            [row.asDict() for row in collect_bounded(summary_df, f"rows in {name}")],
        )

    def read_json(self, name: str) -> Any:
        fs, path = (self / name)._hadoop()
        with closing(fs.open(path)) as stream:
            return json.loads(stream.readAllBytes())

    def write_table(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> DataFrame:
        """Write `df` as Parquet and read it back, truncating its lineage."""
        path = (self / name).path
        df.write.partitionBy(*partition_by).parquet(path, compression=compression)
        return self.spark.read.schema(df.schema).parquet(path)

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet((self / name).path)

    def _versions(self) -> list[str]:
        return [name for name in self.names() if VERSION_PATTERN.fullmatch(name)]

    def history(self, name: str) -> Iterator[Folder]:
        """Iterate over the published versions of an output, newest first."""
        output = self / name
        versions = (output / version for version in reversed(output._versions()))
        return (
            version for version in versions if (version / PUBLISHED_MARKER).exists()
        )

    def find(self, name: str) -> Folder | None:
        """Return the latest published version of an output, or None if there is none."""
        return next(self.history(name), None)

    def latest(self, name: str) -> Folder:
        version = self.find(name)
        if version is None:
            raise FileNotFoundError(f"nothing is published at {(self / name).path}")
        return version

    @contextmanager
    def publishing(self, name: str) -> Iterator[Folder]:
        """Yield a new version folder, publishing it if the block succeeds and deleting it if the block fails."""
        output = self / name
        max_version = max(
            (
                int(VERSION_PATTERN.fullmatch(version)[1])
                for version in output._versions()
            ),
            default=0,
        )
        version = output / f"v{max_version + 1:08d}-{uuid.uuid4().hex[:8]}"
        fs, path = version._hadoop()
        fs.mkdirs(path)
        try:
            yield version
        except BaseException:
            fs.delete(path, True)
            raise
        version.write_text(PUBLISHED_MARKER, "")
        log.info("published %s", version.path)


class OwnedFolder(Folder):
    """A uniquely named folder that the current run created and can safely delete."""

    @classmethod
    def make(cls, parent: Folder, prefix: str) -> OwnedFolder:
        folder = cls(parent.spark, (parent / f"{prefix}-{uuid.uuid4().hex}").path)
        fs, path = folder._hadoop()
        fs.mkdirs(path)
        return folder

    def remove(self) -> None:
        fs, path = self._hadoop()
        fs.delete(path, True)


def create_scratch_folder(spark: SparkSession) -> OwnedFolder:
    """Create a folder under the checkpoint directory that is deleted when the application exits."""
    scratch = OwnedFolder.make(Folder(spark, get_checkpoint_dir(spark)), "staged")
    fs, path = scratch._hadoop()
    fs.deleteOnExit(path)
    return scratch


def stage_table(df: DataFrame) -> DataFrame:
    """Stage `df` as Parquet. Unlike `materialize`, this lets readers of a wide table prune columns."""
    return create_scratch_folder(df.sparkSession).write_table("rows", df)


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> Folder:
    """Return the folder at `out_dir`, defaulting to a unique path under the checkpoint directory."""
    return Folder(
        spark, str(out_dir or f"{get_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}")
    )
