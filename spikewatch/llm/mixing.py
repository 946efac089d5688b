"""Interleave sources to match target weights, using a proportionate-fair (Pfair) schedule.

Each source is shuffled and split into blocks of documents. Its blocks get release times and
deadlines from its share of the mix, and every slot goes to the released block with the earliest
deadline. After any number of slots, every source is therefore within less than one block of its
target share. Weights are never rounded, so this holds at any length.

Sources of equal weight have equal release times and deadlines. They are scheduled round-robin in
one lane with their combined weight, which still meets each source's deadlines. The schedule, which
:mod:`~spikewatch.llm.pfair` builds in parallel, thus has one lane per distinct weight, regardless
of the number of sources. Only keys are joined to the schedule; the full rows are shuffled once.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import starmap
from typing import Literal

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from spikewatch.llm import frames, pfair
from spikewatch.operators.ordering import number_rows
from spikewatch.session import get_shuffle_partitions
from spikewatch.sources.scratch import materialize
from spikewatch.sources.tables import create_literal_df

BLOCK_DOCS = 4

Weights = DataFrame | Mapping[str | None, float]

_BUCKETS_PER_TASK = 8
_POSITION_COLUMNS = ("block", "position", "epoch")
_PLAN_SCHEMA = "lane INT, weight DOUBLE, first BIGINT, members BIGINT, take BIGINT"


def natural_weights(docs: DataFrame) -> DataFrame:
    """Return each ``source`` with its row count as ``weight``, so each document is used once."""
    return docs.groupBy("source").agg(F.count("*").alias("weight"))


def tempered_weights(docs: DataFrame) -> DataFrame:
    """Return each ``source`` with a ``weight``, in documents, that downweights large sources.

    Sources up to the mean size are weighted by their size, and larger ones by the geometric mean of
    their size and the mean. Rows with a null source count as one source. Many tiny sources lower
    the mean and so downweight all the others; merge or drop them first to avoid that.
    """
    source_counts = docs.groupBy("source").count()
    size = F.col("count")
    mean_size = F.lit(source_counts.agg(F.avg(size)).first()[0] or 0.0)
    weight = F.bround(F.sqrt(size * F.least(size, mean_size)))
    return source_counts.select("source", weight.cast("long").alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    until: Literal["all", "first"] = "all",
    block_docs: int = BLOCK_DOCS,
    seed: int = 0,
) -> DataFrame:
    """Interleave ``docs`` by source weight, adding ``block``, ``position`` and ``epoch``.

    ``weights`` are relative document shares: either a DataFrame of ``source`` and ``weight``, or a
    mapping in which the key None covers null and all unlisted sources together. Sources without a
    weight are excluded, and weights without documents are ignored.

    With ``until="all"``, the stream runs until every document has appeared, and exhausted sources
    restart with a higher ``epoch``. With ``"first"``, no document repeats: the source with the
    fewest documents relative to its weight is used in full, and the others are sampled in
    proportion, rounded up to a whole document. ``block`` (the slot) and ``position`` are
    zero-based. They have gaps only with ``"first"``: after a source's final partial block, and near
    the end, where some sources have met their quota and others still have a block pending.

    The order within a source depends only on ``doc_id`` and ``seed``. The text is not inspected,
    and duplicate rows or rows with a null id are treated like any other document. Empty input
    returns no rows. Input columns with the same names as the three new ones are overwritten.
    """
    scheduled_df = _schedule_documents(docs, weights, until, block_docs, seed)
    return frames.unpack_row(scheduled_df, *_POSITION_COLUMNS)


def take_mix(docs: DataFrame, weights: Weights, seed: int = 0) -> DataFrame:
    """Return the longest mix without repeats, sorted by position, with the columns of ``docs``."""
    return frames.unpack_row(
        _schedule_documents(docs, weights, "first", BLOCK_DOCS, seed).orderBy(
            "position"
        )
    )


def assign_mix_positions(docs: DataFrame, weights: Weights, seed: int = 0) -> DataFrame:
    """Return the rows of :func:`take_mix` with a ``position`` column, avoiding the global sort."""
    return frames.unpack_row(
        _schedule_documents(docs, weights, "first", BLOCK_DOCS, seed), "position"
    )


def to_integer_weights(weights: Sequence[float | Fraction]) -> list[int]:
    """The smallest whole numbers in the exact ratios of ``weights``. Floats count as they print."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    scale = math.lcm(*(weight.denominator for weight in exact_weights))
    slot_counts = [int(weight * scale) for weight in exact_weights]
    divisor = math.gcd(*slot_counts)
    return [count // divisor for count in slot_counts]


def _schedule_documents(
    docs: DataFrame, weights: Weights, until: str, block_docs: int, seed: int
) -> DataFrame:
    if until not in ("all", "first") or block_docs < 1:
        raise ValueError(
            f"until is 'all' or 'first', block_docs positive: {until}, {block_docs}"
        )
    packed_df = frames.pack_row(
        docs, name=_source_join_key(), draw=F.xxhash64("doc_id", F.lit(seed))
    )
    if isinstance(weights, Mapping):
        _validate_weights(list(weights.values()))
        weight_rows = ((source, float(weight)) for source, weight in weights.items())
        weights = create_literal_df(
            docs.sparkSession, weight_rows, "source STRING, weight DOUBLE"
        )
        listed_sources = F.broadcast(weights.select(_source_join_key().alias("listed")))
        packed_df = packed_df.join(
            listed_sources, F.col("name") == F.col("listed"), "left"
        )
        packed_df = packed_df.select(
            "row", "draw", F.coalesce("listed", F.lit("")).alias("name")
        )
    keys_df = packed_df.select("name", "draw")
    sources = _index_sources(keys_df, weights)
    schedule_df, plan_df = _plan_schedule(sources, until == "all", block_docs)
    positions_df = (
        _rank_within_source(keys_df, sources)
        .join(F.broadcast(plan_df), "weight")
        .filter("rank < take")
        .selectExpr("*", "explode(sequence(0, (take - 1 - rank) DIV size)) AS epoch")
        .selectExpr("*", "epoch * size + rank AS index")
        .selectExpr("*", f"index DIV {block_docs} * members + number - first AS turn")
        .join(schedule_df.hint("shuffle_hash"), ["lane", "turn"])
        .selectExpr("*", f"block * {block_docs} + index % {block_docs} AS position")
    )
    return _join_rows(
        positions_df.select("name", "draw", "copy", *_POSITION_COLUMNS), packed_df
    )


def _join_rows(positions_df: DataFrame, packed_df: DataFrame) -> DataFrame:
    """Attach the packed ``row`` to each position, using ``copy`` to distinguish duplicate keys.

    Both windows share one shuffle, whereas a join on the new row number would need a second.
    """
    key_window = Window.partitionBy("name", "draw")
    copy_window = key_window.orderBy(F.asc_nulls_first("copy"), "row.doc_id")
    fill_window = key_window.orderBy("copy", "position").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        packed_df.unionByName(positions_df, allowMissingColumns=True)
        .withColumn("copy", F.coalesce("copy", F.row_number().over(copy_window) - 1))
        .withColumn("row", F.last("row", True).over(fill_window))
        .filter("position IS NOT NULL")
    )


def _source_join_key() -> Column:
    """Build a non-null join key from ``source``. A null source maps to the empty string."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _validate_weights(weights: list[float]) -> None:
    if not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("weights must be finite and not negative")


def _index_sources(keys_df: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each source's ``size``, ``weight`` and ``number``, consecutive within a lane."""
    keyed_weights = weights.select(
        _source_join_key().alias("name"), F.col("weight").cast("double")
    )
    sources = (
        keys_df.select("name", F.lit(1).alias("size"))
        .unionByName(keyed_weights, allowMissingColumns=True)
        .groupBy("name")
        .agg(
            F.count("size").alias("size"),
            F.coalesce(F.sum("weight"), F.lit(0.0)).alias("weight"),
        )
    )
    return number_rows(sources.filter("size > 0"), ["weight", "name"], "number")


def _collect_lanes(sources: DataFrame) -> list[Row]:
    """Collect one row per weight: fewer than ``sqrt(2 * n)`` for integer weights summing to n."""
    lanes_df = (
        sources.filter("weight != 0")
        .groupBy("weight")
        .agg(
            F.min("number").alias("first"),
            F.count("*").alias("members"),
            F.min("size").alias("smallest"),
            F.max(F.struct("blocks", "number")).alias("last"),
        )
    )
    lanes = sorted(lanes_df.collect(), reverse=True)
    _validate_weights([lane.weight for lane in lanes])
    return lanes


def _last_turn(lane: Row) -> int:
    """Return the first turn by which every document in the lane has been scheduled."""
    return (lane.last.blocks - 1) * lane.members + lane.last.number - lane.first


def _plan_schedule(
    sources: DataFrame, repeat: bool, block_docs: int
) -> tuple[DataFrame, DataFrame]:
    """Return the schedule and the lane plan, where ``take`` is the document quota per source."""
    spark = sources.sparkSession
    lanes = _collect_lanes(
        sources.withColumn("blocks", F.ceil(F.col("size") / block_docs))
    )
    weights = [Fraction(str(lane.weight)) for lane in lanes]
    shares = to_integer_weights(
        [weight * lane.members for weight, lane in zip(weights, lanes)]
    )

    if repeat:
        schedule_df = _schedule_until_covered(
            spark, shares, list(map(_last_turn, lanes))
        )
        turn_counts = dict(schedule_df.groupBy("lane").count().collect())
        quotas = [
            math.ceil(turn_counts[i] / lane.members) * block_docs
            for i, lane in enumerate(lanes)
        ]
    else:
        scale = min(
            (lane.smallest / weight for weight, lane in zip(weights, lanes)), default=0
        )
        quotas = [math.ceil(scale * weight) for weight in weights]
        turn_limits = [
            math.ceil(quota / block_docs) * lane.members
            for quota, lane in zip(quotas, lanes)
        ]
        schedule_df = pfair.build_schedule(spark, pfair.Lanes(shares, turn_limits))
    plan_rows = (
        (i, lane.weight, lane.first, lane.members, quotas[i])
        for i, lane in enumerate(lanes)
    )
    return schedule_df, create_literal_df(spark, plan_rows, _PLAN_SCHEMA)


def _schedule_until_covered(
    spark: SparkSession, shares: list[int], last_turns: list[int]
) -> DataFrame:
    """Schedule unbounded lanes until every lane has reached its turn in ``last_turns``."""
    unbounded_lanes = pfair.Lanes(shares, [math.inf] * len(shares))
    horizon = max(starmap(unbounded_lanes.deadline, enumerate(last_turns)), default=0)
    schedule_df = pfair.build_schedule(
        spark, pfair.Lanes(shares, unbounded_lanes.released(horizon))
    )
    is_last_turn = (
        F.col("turn") == frames.constant(last_turns, "ARRAY<BIGINT>")[F.col("lane")]
    )
    last_block = schedule_df.filter(is_last_turn).agg(F.max("block")).first()[0] or 0
    return schedule_df.filter(F.col("block") <= last_block)


def _rank_within_source(keys_df: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the columns of ``sources``, ``rank`` within the source and ``copy`` within each ``draw``.

    Large sources are ranked in equal-sized buckets to avoid skew. Only a few sources per task can
    be that large, so their bucket counts are safe to broadcast.
    """
    total_docs = sources.agg(F.sum("size")).first()[0] or 1
    bucket_size = total_docs / (
        _BUCKETS_PER_TASK * get_shuffle_partitions(keys_df.sparkSession)
    )
    buckets_per_source = sources.select(
        "name", F.ceil(F.col("size") / bucket_size).alias("buckets")
    )
    bucketed_df = keys_df.join(
        F.broadcast(buckets_per_source.filter("buckets > 1")), "name", "left"
    )
    # Buckets are ranges of the hash in `draw`, so the order is independent of the bucket count.
    bucket = F.expr("((draw >> 32) + 2147483648) * coalesce(buckets, 1) >> 32")
    bucketed_df = bucketed_df.withColumn("bucket", bucket)

    running_count = F.sum("count").over(Window.partitionBy("name").orderBy("bucket"))
    counts_df = bucketed_df.groupBy("name", "bucket").count()
    offsets_df = counts_df.select(
        "name", "bucket", (running_count - F.col("count")).alias("before")
    )
    offsets_df = materialize(offsets_df.join(sources, "name"), "mix-buckets")
    joined_df = bucketed_df.join(offsets_df, ["name", "bucket"])
    bucket_window = Window.partitionBy("name", "bucket").orderBy("draw")
    row_number = F.row_number().over(bucket_window)
    return joined_df.withColumns(
        {
            "rank": F.col("before") + row_number - 1,
            "copy": row_number - F.rank().over(bucket_window),
        }
    )
