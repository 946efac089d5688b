"""Size-balanced sharding by sampled range partitioning, using only DataFrame functions.

The key space is split into many more ranges than shards. Range boundaries are quantiles of a
size-weighted sample; range sizes are then computed exactly, and oversized ranges are resampled and
split again. Consecutive ranges form partitions, each sorted by one task, and consecutive partitions
form shards. This avoids loading a whole large shard, or all records of a hot key, into one task.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from spikewatch.functions.keys import quoted
from spikewatch.llm.frames import bucket_count, pack_row, constant, unpack_row
from spikewatch.sources.scratch import scratch_tables

RECORD_OVERHEAD = 8
PART_BYTES = 2**29
MAX_PARTS = 2**15

_RANGES_PER_SHARD = 128
_SAMPLES_PER_RANGE = 16
# Maximum subranges per range in one pass. This bounds the sample that a single task sorts.
_FAN_OUT = 4096


def document_size() -> Column:
    """Return a document's size in bytes: its UTF-8 text (0 if null) plus its id."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_OVERHEAD


def write_shards(
    rows: DataFrame, path: str, n_shards: int, **options: Column | int
) -> DataFrame:
    """Write :func:`assign_shards` output to ``path``, partitioned by shard, and read it back.

    If ``path`` already exists, the write fails and leaves it unchanged.
    """
    sharded_df = assign_shards(rows, n_shards, **options)
    sharded_df.write.partitionBy("shard").parquet(path)
    stored_df = rows.sparkSession.read.schema(sharded_df.schema).parquet(path)
    return stored_df.select(*map(quoted, sharded_df.columns))


def assign_shards(
    rows: DataFrame,
    n_shards: int,
    key: Column | None = None,
    tie: Column | None = None,
    size: Column | None = None,
    part_bytes: int = PART_BYTES,
    max_parts: int = MAX_PARTS,
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, a contiguous zero-based row index per shard.

    Shards and slots are ordered by ``key`` (default: a hash of the text), then by the tiebreaker
    ``tie`` (default: ``doc_id``). Both are integers or strings and sort nulls first. Rows with the
    same key stay together unless they fill about 1% of a shard or half a partition. Each shard's
    total ``size`` is within 2% of the mean, plus or minus the largest record. ``size`` defaults to
    :func:`document_size`; nulls and values below 1 count as 1. Rows with equal key and tiebreaker
    are treated as one record and get adjacent slots. Small inputs may leave some shards empty, and
    an empty input returns no rows. Existing ``shard`` and ``slot`` columns are overwritten.

    Each task sorts a partition of about ``part_bytes``. If the measured input would need more than
    ``max_parts`` partitions, they grow instead and their sorts spill to disk. The data collected to
    the driver is therefore bounded for any input size: one row per range, with about 128 ranges per
    shard or two per partition, whichever is more.
    """
    if n_shards < 1 or max_parts < 1:
        raise ValueError(
            f"shards and max_parts must be at least 1: {n_shards}, {max_parts}"
        )
    sort_key = F.struct(
        (F.xxhash64("text") if key is None else key).alias("key"),
        (F.col("doc_id") if tie is None else tie).alias("tie"),
    )
    row_size = F.greatest(
        (document_size() if size is None else size).cast("long"), F.lit(1)
    )
    packed_df = pack_row(rows, place=sort_key, size=row_size)

    with scratch_tables(rows.sparkSession, "shard-keys") as materialise:
        keys = materialise(packed_df.drop("row"))
        boundaries = _RangeBoundaries([], keys.schema["place"].dataType)
        range_stats = _collect_range_sizes(keys, boundaries)
        total_size = sum(stats.size for stats in range_stats)
        part_bytes = max(part_bytes, math.ceil(total_size / max_parts))
        target_size = min(total_size / (n_shards * _RANGES_PER_SHARD), part_bytes / 2)
        boundaries, range_stats = _split_oversized_ranges(
            keys, boundaries, range_stats, target_size
        )
    parts_per_shard = math.ceil(
        bucket_count(rows.sparkSession, total_size, part_bytes) / n_shards
    )
    n_parts = n_shards * parts_per_shard

    part_by_range = [0] * (len(boundaries.places) + 1)
    first_slot_by_part = {}
    cumulative_size, shard_row_counts = 0, Counter()
    for stats in range_stats:
        part = part_by_range[stats.range] = (
            (2 * cumulative_size + stats.size) * n_parts // (2 * total_size)
        )
        first_slot_by_part.setdefault(part, shard_row_counts[part // parts_per_shard])
        shard_row_counts[part // parts_per_shard] += stats.rows
        cumulative_size += stats.size

    first_slots = constant(
        [first_slot_by_part.get(part) for part in range(n_parts)], "ARRAY<BIGINT>"
    )
    part_window = Window.partitionBy("shard", "part").orderBy("place.key", "place.tie")
    sharded_df = (
        packed_df.withColumn(
            "part", constant(part_by_range, "ARRAY<INT>")[boundaries.range_of("place")]
        )
        .repartitionById(n_parts, "part")
        .withColumn("shard", F.expr(f"int(part DIV {parts_per_shard})"))
        .withColumn(
            "slot", first_slots[F.col("part")] + F.row_number().over(part_window) - 1
        )
    )
    return unpack_row(sharded_df, "shard", "slot")


@dataclass(frozen=True)
class _RangeBoundaries:
    """Sorted inclusive lower bounds of ranges, as JSON values of the struct type ``kind``."""

    places: list[dict]
    kind: DataType

    def range_of(self, place: str) -> Column:
        """Return the range id: the number of boundaries at or below ``place``, by binary search."""
        bounds = constant(self.places, ArrayType(self.kind))
        steps = [2**bit for bit in reversed(range(len(self.places).bit_length()))]

        def search_step(index: Column, step: Column) -> Column:
            can_advance = F.get(bounds, index + step - 1) <= F.col(place)
            return F.when(can_advance, index + step).otherwise(index)

        return F.aggregate(constant(steps, "ARRAY<INT>"), F.lit(0), search_step)

    def including(self, split_points: list[Row]) -> _RangeBoundaries:
        """Return these boundaries merged with the ``split_points`` sampled within their ranges."""
        existing = [
            (range_id, 0, bound) for range_id, bound in enumerate(self.places, 1)
        ]
        added = [
            (point.range, point.piece, json.loads(point.place))
            for point in split_points
        ]
        merged = [
            bound for *_, bound in sorted(existing + added, key=lambda entry: entry[:2])
        ]
        distinct = [
            bound
            for bound, previous in zip(merged, [None, *merged])
            if bound != previous
        ]
        return _RangeBoundaries(distinct, self.kind)


def _split_oversized_ranges(
    keys: DataFrame,
    boundaries: _RangeBoundaries,
    range_stats: list[Row],
    target_size: float,
) -> tuple[_RangeBoundaries, list[Row]]:
    """Split ranges until none exceeds twice the target size, excluding its largest record."""
    while oversized := {
        r.range: r.size for r in range_stats if r.size - r.largest > 2 * target_size
    }:
        subrange_sizes = [
            (
                max(target_size, oversized[range_id] / _FAN_OUT)
                if range_id in oversized
                else None
            )
            for range_id in range(len(boundaries.places) + 1)
        ]
        refined = boundaries.including(
            _sample_split_points(keys, boundaries, subrange_sizes)
        )
        if refined == boundaries:
            break
        boundaries, range_stats = refined, _collect_range_sizes(keys, refined)
    return boundaries, range_stats


def _collect_range_sizes(keys: DataFrame, boundaries: _RangeBoundaries) -> list[Row]:
    stats_df = keys.groupBy(boundaries.range_of("place").alias("range")).agg(
        F.count("*").alias("rows"),
        F.sum("size").alias("size"),
        F.max("size").alias("largest"),
    )
    return sorted(stats_df.collect())


def _sample_split_points(
    keys: DataFrame, boundaries: _RangeBoundaries, subrange_sizes: list[float | None]
) -> list[Row]:
    """Pick split points from a size-weighted sample of each range that has a subrange size."""
    stride = F.col("piece_size") / _SAMPLES_PER_RANGE
    uniform = (
        F.pmod(F.xxhash64("place", F.lit(len(subrange_sizes))), F.lit(2**53)) / 2**53
    )
    range_window = Window.partitionBy("range").orderBy("place.key", "place.tie")
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    key_window = range_window.orderBy("place.key").rangeBetween(
        Window.currentRow, Window.currentRow
    )
    is_hot_key = F.sum("weight").over(key_window) > F.col("piece_size")
    split_point = F.struct(
        "place.key", F.when(is_hot_key, F.col("place.tie")).alias("tie")
    )
    return (
        keys.withColumn("range", boundaries.range_of("place"))
        .withColumn(
            "piece_size", constant(subrange_sizes, "ARRAY<DOUBLE>")[F.col("range")]
        )
        .filter(uniform * stride < F.col("size"))
        .groupBy("range", "place", "piece_size")
        .agg(F.sum(F.greatest("size", stride)).alias("weight"))
        .withColumn(
            "before", F.coalesce(F.sum("weight").over(preceding_window), F.lit(0))
        )
        .withColumns(
            {
                "piece": F.floor(F.col("before") / F.col("piece_size")),
                "cut": split_point,
            }
        )
        .withColumn("opens", F.col("piece") > F.lag("piece").over(range_window))
        .filter(F.col("opens") & (boundaries.range_of("cut") == F.col("range")))
        .select("range", "piece", F.to_json("cut").alias("place"))
        .collect()
    )
