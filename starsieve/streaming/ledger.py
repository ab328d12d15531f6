"""A log-structured streaming sink whose per-batch cost does not grow with the table's history.

Each batch writes its rows as one segment, then commits a small manifest of the active segments.
Manifests are named by batch ID, so no directory listing is needed. When a tier reaches `fan_in`
segments, they are compacted into one segment in the next tier. This keeps both read amplification
(segments opened) and write amplification (rewrites per row) logarithmic.
"""

from __future__ import annotations

import bisect
from collections import deque
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starsieve.operators.bounded import local_table
from starsieve.sources.folders import Folder, OwnedFolder

COMPACTION_FAN_IN = 32
RETAINED_BATCHES = 100


class Ledger:
    """A table stored as Parquet segments with tiered compaction.

    `compact` may drop rows that are superseded by later rows in the segments being compacted.

    Segments written by this run are deleted `retained_batches` batches after compaction, giving
    in-flight readers time to finish. Segments written by earlier runs are never deleted.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        compact: Callable[[DataFrame], DataFrame] = lambda df: df,
        retained_batches: int = RETAINED_BATCHES,
        fan_in: int = COMPACTION_FAN_IN,
    ) -> None:
        self._manifests = folder / "manifests"
        self._segments = folder / "segments"
        self._schema = schema
        self._compact = compact
        self._retained_batches = retained_batches
        self._fan_in = fan_in
        self._own: dict[str, OwnedFolder] = {}
        self._retired: deque[tuple[int, OwnedFolder]] = deque()

    def read(self) -> DataFrame:
        return self._rows(
            [name for tier in self._tiers(self._last_batch()) for name in tier]
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, skipping replays after a crash. Batch IDs must be sequential from 0."""
        if self._has(batch_id):
            return
        tiers, compacted_segments = self._tiers(batch_id - 1), []
        new_segment = self._write(df)
        for tier in tiers:
            tier.append(new_segment)
            if len(tier) < self._fan_in:
                break
            new_segment = self._write(self._compact(self._rows(tier)))
            compacted_segments += tier
            tier.clear()
        else:
            tiers.append([new_segment])
        self._manifests.commit_json(f"{batch_id}.json", tiers)

        self._retired += [
            (batch_id, self._own.pop(name))
            for name in compacted_segments
            if name in self._own
        ]
        while (
            self._retired and self._retired[0][0] + self._retained_batches <= batch_id
        ):
            self._retired.popleft()[1].remove()

    def _write(self, df: DataFrame) -> str:
        segment = OwnedFolder.make(self._segments, "segment")
        segment.write_table("rows", df)
        self._own[segment.name] = segment
        return segment.name

    def _rows(self, segment_names: list[str]) -> DataFrame:
        spark = self._segments.spark
        paths = [(self._segments / name / "rows").path for name in segment_names]
        return (
            spark.read.schema(self._schema).parquet(*paths)
            if paths
            else local_table(spark, [], self._schema)
        )

    def _has(self, batch_id: int) -> bool:
        return (self._manifests / f"{batch_id}.json").exists()

    def _tiers(self, batch_id: int) -> list[list[str]]:
        return self._manifests.read_json(f"{batch_id}.json") if batch_id >= 0 else []

    def _last_batch(self) -> int:
        upper_bound = 1
        while self._has(upper_bound):
            upper_bound *= 2
        return (
            bisect.bisect_left(
                range(upper_bound), True, key=lambda batch_id: not self._has(batch_id)
            )
            - 1
        )
