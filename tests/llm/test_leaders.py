"""Leader selection matches a per-shingle reference without exploding to one row per shingle."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from spikewatch.llm import leaders, parcels
from spikewatch.llm.jaccard import cluster_near_duplicates
from spikewatch.sources.tables import create_literal_df
from tests.llm.corpora import frame, assign_doc_ids, generate_words
from tests.plans import recorded_writes

TEXTS_SCHEMA = "node BIGINT, typical DOUBLE, n_shingles BIGINT, n_shared INT, base INT, prefix ARRAY<LONG>"


@pytest.mark.parametrize("fan_out", [2, parcels.FAN_OUT])
def test_selects_most_typical_text_as_leader_of_each_shingle(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(leaders, "BLOCK_SHINGLES", 50)
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    rng = random.Random(5)
    texts = []
    inverted_index = defaultdict(list)
    expected = defaultdict(set)
    shingles = [rng.getrandbits(64) - 2**63 for _ in range(600)]
    for i in range(300):
        size = rng.randint(30, 40)
        base = rng.randint(1, 6)
        prefix = rng.sample(shingles, 8)
        texts.append((i % 280 - 100, i % 7 / 2, size, size - 3, base, prefix))
        for position, shingle in enumerate(prefix[:base]):
            inverted_index[shingle].append(
                (texts[-1][1], texts[-1][0], size, size - 3 - position)
            )
    for postings in (
        postings for postings in inverted_index.values() if len(postings) > 1
    ):
        for _, node, size, remaining in postings:
            if 175 * remaining >= 75 * (size + min(other[2] for other in postings)):
                expected[node].add(max(postings)[1])
    actual = leaders.find_leaders(
        create_literal_df(spark, texts, TEXTS_SCHEMA), 75
    ).collect()
    assert sorted((row.node, sorted(row.leaders)) for row in actual) == sorted(
        (node, sorted(leader_ids)) for node, leader_ids in expected.items()
    )


def test_near_duplicate_corpus_is_not_exploded_to_one_row_per_shingle(spark):
    docs = assign_doc_ids(
        " ".join([*generate_words(n % 10, 200), f"copy{n}"]) for n in range(30)
    )
    with recorded_writes() as plans:
        rows = cluster_near_duplicates(frame(spark, docs), count_links=True).collect()
    assert {row.n_links for row in rows} == {2}
    assert plans and not any("posexplode" in plan for plan in plans.values())
