"""Pfair scheduling (Baruah et al., 1996), computed in parallel over time ranges.

Block j of a source with weight w has release time floor(j / w) and deadline ceil((j + 1) / w). Each
step schedules the released block with the earliest deadline, using only integer arithmetic.

A range depends on earlier ones only through its backlog, which is at most one block per source. The
first pass therefore simulates each range with an empty backlog. A backlog can only fill that pass's
idle steps and displace its lowest-priority blocks, which determines the next range's backlog. A second
pass with those backlogs produces the same times as a serial run.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starsieve.llm.rows import shuffle_partitions
from starsieve.llm.tasks import map_batches
from starsieve.sources.folders import stage_table

MIN_BLOCKS_PER_RANGE = 1 << 14
STEPS_PER_BATCH = 1 << 14
STEP_COLUMNS = ["source_no", "block", "time", "release", "deadline"]


@dataclass(frozen=True)
class Pfair:
    """Scheduler in which source i has weight `slots[i] / period` and `supply[i]` blocks (0 if it has no slots).

    Blocks are passed between ranges as integer codes: block * number of sources + source.
    """

    slots: Sequence[int]
    supply: Sequence[int]
    period: int

    def steps(
        self, start: int, stop: int, backlog: Iterable[int] = ()
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (source, block, time, release, deadline) for the backlog and all blocks released in the range.

        Blocks scheduled at or after `stop` overflow into the next range; their times are not final.
        """
        pending = []
        ready = sorted(map(self._urgency, backlog))
        time = start

        def enqueue_block(source: int, block: int) -> None:
            if (
                block < self.supply[source]
                and (release := self._release(source, block)) < stop
            ):
                heapq.heappush(pending, (release, source, block))

        for source, n_slots in enumerate(self.slots):
            enqueue_block(source, -(-start * n_slots // self.period))
        while pending or ready:
            if not ready:
                time = max(time, pending[0][0])
            while pending and pending[0][0] <= time:
                release, source, block = heapq.heappop(pending)
                heapq.heappush(
                    ready, (self._deadline(source, block), source, block, release)
                )
                enqueue_block(source, block + 1)
            deadline, source, block, release = heapq.heappop(ready)
            yield source, block, time, release, deadline
            time += 1

    def ranges(self, count: int) -> list[tuple[int, int]]:
        """Split the time up to the last deadline into at most `count` ranges, balanced by blocks released."""
        final_deadlines = sorted(
            (self._deadline(i, blocks - 1), blocks)
            for i, blocks in enumerate(self.supply)
            if blocks
        )
        if not final_deadlines:
            return []
        if (horizon := final_deadlines[-1][0]) >= 1 << 63:
            raise ValueError(
                "a weight is so small that its source's deadlines do not fit 64 bits"
            )
        times, blocks = np.array(final_deadlines, float).T
        rates = np.cumsum((blocks / times)[::-1])[::-1]
        n_released = np.cumsum(rates * np.diff(times, prepend=0))
        boundaries = np.interp(
            np.arange(count) * n_released[-1] / count, [0, *n_released], [0, *times]
        )
        return list(itertools.pairwise(sorted({*map(int, boundaries), horizon})))

    def trial(self, start: int, stop: int) -> tuple[int, list[int], list[int]]:
        """Simulate a range with no backlog and return its idle step count, lowest-priority blocks and overflow."""
        n_idle = stop - start
        lowest_priority = []
        overflow = []
        n_sources = len(self.slots)
        for source, block, time, _, deadline in self.steps(start, stop):
            code = block * n_sources + source
            if time >= stop:
                overflow.append(code)
            else:
                n_idle -= 1
                (
                    heapq.heappush
                    if len(lowest_priority) < n_sources
                    else heapq.heappushpop
                )(lowest_priority, (deadline, source, code))
        return n_idle, [code for *_, code in lowest_priority], overflow

    def backlogs(
        self, trials: Iterable[tuple[int, list[int], list[int]]]
    ) -> Iterator[list[int]]:
        """Yield the backlog at the start of each range, given the trial results of all ranges in order."""
        backlog = []
        for n_idle, lowest_priority, overflow in trials:
            yield backlog
            backlog = overflow + heapq.nlargest(
                max(len(backlog) - n_idle, 0), backlog + lowest_priority, self._urgency
            )

    def _release(self, source: int, block: int) -> int:
        return block * self.period // self.slots[source]

    def _deadline(self, source: int, block: int) -> int:
        return -(-(block + 1) * self.period // self.slots[source])

    def _urgency(self, code: int) -> tuple[int, int, int, int]:
        block, source = divmod(code, len(self.slots))
        return (
            self._deadline(source, block),
            source,
            block,
            self._release(source, block),
        )


def build_timetable(spark: SparkSession, pfair: Pfair) -> DataFrame:
    """Return one STEP_COLUMNS row per block. Data collected to the driver scales with sources and tasks, not blocks."""
    ranges = pfair.ranges(
        min(
            math.ceil(sum(pfair.supply) / MIN_BLOCKS_PER_RANGE),
            shuffle_partitions(spark),
        )
    )
    range_ids = spark.range(0, len(ranges), 1, max(len(ranges), 1))

    def iter_range_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[int]:
        return (range_id for batch in batches for range_id in batch["id"].to_pylist())

    def run_trials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for range_id in iter_range_ids(batches):
            n_idle, *code_lists = pfair.trial(*ranges[range_id])
            code_arrays = (
                pa.array([codes], pa.list_(pa.int64())) for codes in code_lists
            )
            yield pa.record_batch(
                [[range_id], [n_idle], *code_arrays], ["id", "idle", "last", "left"]
            )

    trial_table = map_batches(
        range_ids, run_trials, "id long, idle long, last array<long>, left array<long>"
    ).toArrow()
    trials = (
        [cell.as_py() for cell in row]
        for row in zip(*trial_table.sort_by("id").columns[1:])
    )
    backlogs = [np.array(backlog, np.int64) for backlog in pfair.backlogs(trials)]

    def schedule_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for range_id in iter_range_ids(batches):
            start, stop = ranges[range_id]
            steps = (
                step
                for step in pfair.steps(start, stop, backlogs[range_id].tolist())
                if step[2] < stop
            )
            for step_batch in itertools.batched(steps, STEPS_PER_BATCH):
                yield pa.record_batch(
                    list(np.array(step_batch, np.int64).T), STEP_COLUMNS
                )

    return stage_table(
        map_batches(
            range_ids,
            schedule_ranges,
            ", ".join(f"{name} long" for name in STEP_COLUMNS),
        )
    )
