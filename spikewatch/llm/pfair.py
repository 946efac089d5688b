"""Build a proportionate-fair (Pfair) schedule in parallel.

With a share ``w`` of the slots, a lane's turn ``j`` is released at slot ``floor(j / w)`` and due by
slot ``ceil((j + 1) / w)``. Every slot goes to the released turn with the earliest deadline.

Each slot thus depends on all earlier slots, but only through the backlog of pending turns. The
backlog size follows from the release times alone. Its contents follow from the earlier minima of
that size, since at each minimum all but that many turns had been served, earliest deadline first.
So a first pass finds the minima within each segment of the schedule (the ``stretch`` column), and a
second schedules every segment from the minima before it. The result is identical to that of a
single sequential pass.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, batched, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spikewatch.llm import frames
from spikewatch.sources.scratch import materialize, scratch_tables

TURNS_PER_SEGMENT = 2**20

_MAX_SLOT = 2**62
_SLOTS_PER_BATCH = 50_000
_MINIMA_SCHEMA = "stretch INT, slot BIGINT, surplus BIGINT"
_SCHEDULE_SCHEMA = "block BIGINT, lane INT, turn BIGINT"


@dataclass(frozen=True)
class Lanes:
    """Each lane's integer share of the slots and its maximum number of turns."""

    shares: Sequence[int]
    limits: Sequence[int]

    @cached_property
    def total(self) -> int:
        """The sum of the shares."""
        return sum(self.shares)

    def release(self, lane: int, turn: int) -> int:
        """Return the earliest slot in which a turn may be scheduled."""
        return turn * self.total // self.shares[lane]

    def deadline(self, lane: int, turn: int) -> int:
        """Return the slot before which a turn must be scheduled."""
        return -(-(turn + 1) * self.total // self.shares[lane])

    def released(self, slot: int) -> list[int]:
        """Count each lane's turns released before ``slot``."""
        uncapped_counts = (-(-slot * share // self.total) for share in self.shares)
        return list(map(min, uncapped_counts, self.limits))

    def slot_after(self, num_turns: int) -> int:
        """Return the first slot preceded by ``num_turns`` releases, or ``_MAX_SLOT`` if none is."""
        return bisect_left(
            range(_MAX_SLOT), num_turns, key=lambda slot: sum(self.released(slot))
        )

    def turns(
        self, start: int = 0, backlogs: Iterable[tuple[int, int]] = ()
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(slot, lane, turn)`` for each occupied slot from ``start`` onwards.

        Deadline ties go to the lower lane. ``backlogs`` pairs slots up to ``start`` with their
        number of pending turns. It must include every slot with a smaller backlog than all later
        ones.
        """
        release_heap = [
            (self.release(lane, turn), lane, turn)
            for lane, turn in enumerate(self._next_turns(start, backlogs))
            if turn < self.limits[lane]
        ]
        heapq.heapify(release_heap)
        slot, ready_heap = start, []
        while release_heap or ready_heap:
            if not ready_heap:
                slot = max(slot, release_heap[0][0])
            while release_heap and release_heap[0][0] <= slot:
                _, lane, turn = heapq.heappop(release_heap)
                heapq.heappush(ready_heap, (self.deadline(lane, turn), lane, turn))
            _, lane, turn = heapq.heappop(ready_heap)
            yield slot, lane, turn
            slot += 1
            if turn + 1 < self.limits[lane]:
                heapq.heappush(
                    release_heap, (self.release(lane, turn + 1), lane, turn + 1)
                )

    def lows(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the strict suffix minima of releases minus slots, as slots and surplus values."""
        released_before = self.released(start)
        turn_ranges = enumerate(map(range, released_before, self.released(stop)))
        slots = np.sort(
            [
                *(
                    self.release(lane, turn)
                    for lane, turns in turn_ranges
                    for turn in turns
                ),
                stop,
            ]
        )
        surplus = sum(released_before) + np.arange(len(slots)) - slots
        is_minimum = np.append(
            surplus[:-1] < np.minimum.accumulate(surplus[:0:-1])[::-1], True
        )
        return slots[is_minimum], surplus[is_minimum]

    def _next_turns(self, start: int, backlogs: Iterable[tuple[int, int]]) -> list[int]:
        """Return each lane's next turn at ``start``. Only its latest release can be pending."""
        next_turns, ready_heap = self.released(start), []
        arrivals = [
            (self.release(lane, count - 1), lane)
            for lane, count in enumerate(next_turns)
            if count
        ]
        arrivals.sort(reverse=True)
        for slot, backlog in sorted(backlogs):
            while arrivals and arrivals[-1][0] < slot:
                _, lane = arrivals.pop()
                heapq.heappush(
                    ready_heap, (self.deadline(lane, next_turns[lane] - 1), lane)
                )
            while len(ready_heap) > backlog:
                heapq.heappop(ready_heap)
        for _, lane in ready_heap:
            next_turns[lane] -= 1
        return next_turns


def build_schedule(
    spark: SparkSession, lanes: Lanes, stretch_turns: int = TURNS_PER_SEGMENT
) -> DataFrame:
    """Assign a slot (``block``) to every ``lane`` and ``turn``, using one task per segment."""
    # The last segment is never full, so it is unbounded and drains all the remaining turns.
    num_segments = sum(lanes.limits) // stretch_turns + 1
    segments_df = spark.range(0, num_segments, numPartitions=num_segments).selectExpr(
        "int(id) AS stretch"
    )
    with scratch_tables(spark, "pfair-lows") as store:
        non_final_df = segments_df.filter(f"stretch < {num_segments - 1}")
        minima_df = store(
            frames.map_batches(
                non_final_df,
                partial(_find_surplus_minima, lanes, stretch_turns),
                _MINIMA_SCHEMA,
            )
        )
        inputs_df = segments_df.unionByName(
            _compute_backlogs(minima_df, num_segments), allowMissingColumns=True
        )
        schedule_fn = partial(_schedule_segments, lanes, stretch_turns)
        schedule_df = frames.map_batches(
            inputs_df.repartitionById(num_segments, "stretch"),
            schedule_fn,
            _SCHEDULE_SCHEMA,
        )
        return materialize(schedule_df, "mix-timetable")


def _compute_backlogs(minima_df: DataFrame, num_segments: int) -> DataFrame:
    """Return each segment's latest earlier minimum per backlog size (at most one per lane)."""
    # A surplus below zero and below all earlier minima means that slots were left idle.
    segment_minima = sorted(minima_df.groupBy("stretch").min("surplus").collect())
    running_minima = list(
        accumulate((min(surplus, 0) for _, surplus in segment_minima), min)
    )
    backlog = (
        F.col("surplus")
        - frames.constant(running_minima, "ARRAY<BIGINT>")[F.col("stretch")]
    )
    valid_through = F.lead("stretch", 1, num_segments - 1).over(
        Window.partitionBy("backlog").orderBy("stretch")
    )
    return (
        minima_df.withColumn("backlog", backlog)
        .withColumn("renewed", valid_through)
        .selectExpr(
            "explode(sequence(stretch + 1, renewed)) AS stretch", "slot", "backlog"
        )
    )


def _segment_bounds(lanes: Lanes, stretch_turns: int, segment: int) -> list[int]:
    return [lanes.slot_after(index * stretch_turns) for index in (segment, segment + 1)]


def _find_surplus_minima(
    lanes: Lanes, stretch_turns: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[frames.Columns]:
    for segment in (
        segment for batch in batches for segment in batch["stretch"].to_pylist()
    ):
        slots, surplus = lanes.lows(*_segment_bounds(lanes, stretch_turns, segment))
        yield [[segment] * len(slots), slots, surplus]


def _schedule_segments(
    lanes: Lanes, stretch_turns: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[frames.Columns]:
    rows = [row for batch in batches for row in batch.to_pylist()]
    start, stop = _segment_bounds(lanes, stretch_turns, rows[0]["stretch"])
    backlogs = [
        (row["slot"], row["backlog"]) for row in rows if row["slot"] is not None
    ]
    assignments = takewhile(
        lambda assignment: assignment[0] < stop, lanes.turns(start, backlogs)
    )
    return (list(zip(*chunk)) for chunk in batched(assignments, _SLOTS_PER_BATCH))
