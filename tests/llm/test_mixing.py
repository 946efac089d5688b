"""Source mixing stays within one block of its weights and drops or repeats rows only as specified."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spikewatch.llm import queries
from spikewatch.llm.mixing import (
    mix_sources,
    natural_weights,
    take_mix,
    tempered_weights,
    to_integer_weights,
)
from spikewatch.llm.pfair import Lanes, build_schedule
from tests.llm.corpora import frame, assign_doc_ids, results
from tests.support import records, read_table_rows

SOURCE_SIZES = {"web": 900, "books": 130, "code": 41, "spam": 20, "stray": 6, None: 9}
SOURCE_WEIGHTS = {"web": 5, "books": 3, "code": 1, "spam": 0, "absent": 4, None: 2}


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, assign_doc_ids(Counter(SOURCE_SIZES).elements())).withColumn(
        "source", F.col("text")
    )


def _assert_proportional(schedule: list, shares: dict) -> None:
    period, counts = sum(shares.values()), Counter()
    for num_slots, source in enumerate(schedule, 1):
        counts[source] += 1
        assert all(
            abs(counts[name] * period - num_slots * shares[name]) < period
            for name in shares
        )


def _assert_within_deadlines(blocks: dict, shares: dict) -> None:
    total, counts = sum(shares.values()), Counter()
    for slot, source in sorted(blocks.items()):
        assert counts[source] * total // shares[source] <= slot
        counts[source] += 1
        assert slot * shares[source] < counts[source] * total


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=12))
def test_every_schedule_prefix_is_within_one_block_of_its_weights(shares):
    schedule = [(slot, lane) for slot, lane, _ in Lanes(shares, shares).turns()]
    assert [slot for slot, _ in schedule] == list(range(sum(shares)))
    _assert_proportional(
        [source for _, source in schedule] * 2, dict(enumerate(shares))
    )


def _reference_schedule(
    shares: list[int], limits: list[int]
) -> list[tuple[int, int, int]]:
    rates = [Fraction(share, sum(shares)) for share in shares]
    counts = Counter()
    schedule = []
    for slot in range(
        max(math.ceil(limit / rate) for limit, rate in zip(limits, rates))
    ):
        eligible = [
            (math.ceil((counts[lane] + 1) / rate), lane)
            for lane, rate in enumerate(rates)
            if counts[lane] < limits[lane] and counts[lane] // rate <= slot
        ]
        if eligible:
            _, lane = min(eligible)
            schedule.append((slot, lane, counts[lane]))
            counts[lane] += 1
    return schedule


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 60), st.integers(0, 3)), min_size=1, max_size=9),
    st.data(),
)
def test_schedule_resumes_at_any_slot_from_preceding_surplus_minima(specs, data):
    lanes = Lanes(
        [share for share, _ in specs], [share // 2 + extra for share, extra in specs]
    )
    full_schedule = _reference_schedule(lanes.shares, lanes.limits)
    start = data.draw(st.integers(0, 150))
    slots, surplus = lanes.lows(0, start)
    resumed = lanes.turns(start, zip(slots, surplus - surplus.min()))
    assert list(resumed) == [entry for entry in full_schedule if entry[0] >= start]


@pytest.mark.parametrize(
    "limits", [[1400, 622, 194, 26, 6, 2, 2], [300, 622, 9, 0, 6, 3, 1]]
)
def test_partitioned_schedule_matches_single_pass(spark, limits):
    shares = [700, 311, 97, 13, 3, 1, 1]
    schedule_df = build_schedule(spark, Lanes(shares, limits), stretch_turns=101)
    assert len(schedule_df.inputFiles()) == math.ceil(sum(limits) / 101)
    assert sorted(schedule_df.collect()) == _reference_schedule(shares, limits)


def test_blocks_pending_at_end_of_full_partition_are_scheduled(spark):
    schedule_df = build_schedule(spark, Lanes([1, 1, 1], [2, 2, 2]), stretch_turns=3)
    assert sorted(schedule_df.collect()) == _reference_schedule([1, 1, 1], [2, 2, 2])


def test_source_mix_keeps_every_source_within_a_block_of_its_tempered_weight(
    spark, small_tables
):
    sizes = Counter(row["source"] for row in read_table_rows(small_tables, "documents"))
    mean = sizes.total() / len(sizes)
    weights = {
        name: round(math.sqrt(size * min(size, mean))) for name, size in sizes.items()
    }
    rows = queries.source_mix(spark, small_tables).orderBy("position").collect()
    assert [row.position for row in rows] == list(range(len(rows)))
    assert Counter(row.source for row in rows if row.epoch == 0) == sizes
    _assert_proportional([row.source for row in rows[::4]], weights)


def test_converts_weights_to_integers():
    assert to_integer_weights([6, 9, 3.0]) == [2, 3, 1]
    assert to_integer_weights([0.5, 0.3, 0.2]) == [5, 3, 2]
    assert to_integer_weights([1, 1e-12]) == [10**12, 1]


def test_long_mix_does_not_drift_from_weights(spark):
    sizes = {"tiny": 1, "books": 100_001, "web": 200_003}
    source_expr = "CASE WHEN id = 0 THEN 'tiny' WHEN id <= 100001 THEN 'books' ELSE 'web' END AS source"
    docs_df = spark.range(sum(sizes.values())).selectExpr("id AS doc_id", source_expr)
    blocks = dict(
        mix_sources(docs_df, sizes, block_docs=1).select("block", "source").collect()
    )
    assert Counter(blocks.values()) == sizes
    _assert_within_deadlines(blocks, sizes)


def test_full_mix_oversamples_small_sources_until_all_documents_are_emitted(docs):
    columns = ("position", "block", "epoch", "doc_id", "source")
    rows = sorted(results(mix_sources(docs, SOURCE_WEIGHTS, block_docs=4), *columns))
    assert [row[:2] for row in rows] == [(n, n // 4) for n in range(len(rows))]
    lanes = [source if source in SOURCE_WEIGHTS else None for *_, source in rows]
    assert lanes == [lane for lane in lanes[::4] for _ in range(4)]
    _assert_proportional(lanes[::4], {"web": 5, "books": 3, "code": 1, None: 2})
    for name, size in {"web": 900, "books": 130, "code": 41, None: 15}.items():
        sampled = [row[2:4] for row, lane in zip(rows, lanes) if lane == name]
        assert len({doc_id for _, doc_id in sampled[:size]}) == size
        assert sampled == [
            (n // size, sampled[n % size][1]) for n in range(len(sampled))
        ]
    assert lanes.count("web") == 900 and lanes[-1] == "web"


def test_mix_without_replacement_stops_at_first_exhausted_source_regardless_of_partitioning(
    docs, configure
):
    weights = {"web": 0.75, "books": 0.25}
    sampled = records(take_mix(docs, weights))
    assert list(sampled[0]) == docs.columns
    assert len({row["doc_id"] for row in sampled}) == len(sampled)
    counts = Counter(row["source"] for row in sampled)
    assert counts.keys() == weights.keys() and counts["books"] == 130
    assert 3 * 130 <= counts["web"] <= 3 * 136
    configure("spark.sql.shuffle.partitions", "5")
    assert records(take_mix(docs.repartition(7), weights)) == sampled
    assert records(take_mix(docs, weights, seed=1)) != sampled


def test_tiny_source_does_not_truncate_long_mix(docs):
    counts = Counter(
        row["source"] for row in records(take_mix(docs, {"web": 900, "stray": 6}))
    )
    assert counts["web"] > 850 and counts["stray"] == 6


def test_tempered_weights_downweight_large_sources_and_include_every_source(docs):
    assert dict(tempered_weights(docs).collect()) == SOURCE_SIZES | {"web": 407}


def test_keeps_all_documents_with_thousands_of_equal_sources(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "string(id % 2000) AS source"
    )
    sampled = take_mix(docs_df, tempered_weights(docs_df)).collect()
    assert sorted(row.doc_id for row in sampled) == list(range(20_000))


def test_many_skewed_sources_each_meet_their_weight_and_deadlines(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    sizes = {f"site{n}": 1 + n % 9 for n in range(1200)} | {"hot": 3000, "": 2, None: 3}
    mean = sum(sizes.values()) / len(sizes)
    weights = {
        name: round(math.sqrt(size * min(size, mean))) for name, size in sizes.items()
    }
    docs_df = frame(spark, assign_doc_ids(Counter(sizes).elements())).selectExpr(
        "doc_id", "text AS source"
    )
    no_repeat_mix, full_mix = (
        mix_sources(docs_df, tempered_weights(docs_df), until)
        .orderBy("position")
        .collect()
        for until in ("first", "all")
    )
    assert Counter(row.source for row in no_repeat_mix) == weights
    assert (
        len({row.doc_id for row in no_repeat_mix})
        == len({row.position for row in no_repeat_mix})
        == len(no_repeat_mix)
    )
    assert Counter(row.source for row in full_mix if row.epoch == 0) == sizes
    assert [row.position for row in full_mix] == list(range(len(full_mix)))
    assert full_mix[-4].epoch == 0
    for rows in (no_repeat_mix, full_mix):
        _assert_within_deadlines({row.block: row.source for row in rows}, weights)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, docs):
    edge_case_df = frame(spark, [(1, None), (1, None), (None, "")]).withColumn(
        "source", F.lit("web")
    )
    assert results(
        take_mix(edge_case_df, tempered_weights(edge_case_df)), "doc_id"
    ) == [(1,), (1,), (None,)]
    conflicting_df = edge_case_df.withColumns(
        {"position": F.lit("old"), "copy": F.lit("mine")}
    )
    mixed_df = mix_sources(conflicting_df, natural_weights(edge_case_df), "first")
    assert results(mixed_df, "position", "copy") == [
        (position, "mine") for position in range(3)
    ]
    empty_df = docs.limit(0)
    assert results(mix_sources(empty_df, tempered_weights(empty_df)), "position") == []
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(docs, {"web": -1})
