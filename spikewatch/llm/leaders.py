"""Blocking keys for the Jaccard join: one leader per shingle of a minimal prefix.

A shingle's leader is the most representative text (highest ``typical`` score) that contains it.

A quarter of a near duplicate's shingles lie in its prefix, so one row per shingle would be larger
than the corpus. Instead, texts are hash-partitioned into blocks. Each block sends one claim (a
proposed leader) per distinct shingle, in packed rows, and receives the selected leader in response.
A shingle that occurs in a third of all texts thus costs only one entry per block.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.llm import frames, parcels, ragged
from spikewatch.llm.parcels import MessageBatch

BLOCK_SHINGLES = 2**18

_CLAIM = np.dtype(
    [
        ("shingle", "<u8"),
        ("typical", "<f8"),
        ("node", "<i8"),
        ("smallest", "<u4"),
        ("texts", "<u4"),
    ]
)
_VERDICT = np.dtype([("node", "<i8"), ("smallest", "<u4"), ("texts", "<u4")])
_MEETINGS = "node BIGINT, n_shared INT, leaders ARRAY<BIGINT>"


def find_leaders(texts: DataFrame, percent: int) -> DataFrame:
    """Return each candidate ``node`` with its ``leaders`` and the maximum ``n_shared`` of its texts.

    Two texts only need to be grouped at their first common shingle, and the shingles from there on
    bound their overlap. A positional filter thus skips a shingle if that bound is below the
    threshold even against the smallest text containing it. This avoids comparing texts that share
    only boilerplate.
    """
    total_shingles = texts.agg(F.sum("base")).first()[0] or 0
    n_blocks = max(
        -(-total_shingles // BLOCK_SHINGLES),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    blocked = texts.selectExpr(
        f"pmod(hash(node), {n_blocks}) AS block",
        "node",
        "typical",
        "n_shingles",
        "n_shared",
        "slice(prefix, 1, base) AS probes",
    ).repartition("block")
    send = partial(parcels.sent, span=parcels.balanced_fan_out(n_blocks))
    claims = send(blocked, "block", partial(_emit_claims, n_blocks))
    responses = send(claims, "receiver", _resolve_claims).withColumnRenamed(
        "receiver", "block"
    )
    return frames.map_groups(
        [blocked, responses], ["block"], partial(_assign_leaders, percent), _MEETINGS
    )


def _prefix_shingles(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's flattened prefix shingles and the length of each prefix."""
    prefixes = block["probes"].combine_chunks()
    return prefixes.flatten().to_numpy().view(np.uint64), ragged.list_lengths(prefixes)


def _select_best_claims(claims: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one aggregated claim per shingle, sorted by shingle, and the inverse indices."""
    shingles, inverse = np.unique(claims["shingle"], return_inverse=True)

    def aggregate(
        field: str, ufunc: np.ufunc, initial: float, mask=slice(None)
    ) -> np.ndarray:
        values = np.full(len(shingles), initial, _CLAIM[field])
        ufunc.at(values, inverse[mask], claims[field][mask])
        return values

    max_scores = aggregate("typical", np.maximum, -np.inf)
    nodes = aggregate(
        "node", np.maximum, -(2**63), claims["typical"] == max_scores[inverse]
    )
    min_sizes = aggregate("smallest", np.minimum, 2**32 - 1)
    # Cap the count at 2: it only matters whether a shingle occurs in more than one text.
    text_counts = np.minimum(aggregate("texts", np.add, 0), 2)
    return (
        np.rec.fromarrays(
            [shingles, max_scores, nodes, min_sizes, text_counts], _CLAIM
        ),
        inverse,
    )


def _emit_claims(buckets: int, block: pa.Table) -> MessageBatch:
    shingles, lengths = _prefix_shingles(block)
    fields = (
        np.repeat(block[name].to_numpy(), lengths)
        for name in ("typical", "node", "n_shingles")
    )
    claims, _ = _select_best_claims(
        np.rec.fromarrays([shingles, *fields, np.ones_like(shingles)], _CLAIM)
    )
    bucket = (claims["shingle"] >> 32) * buckets >> 32
    starts, sizes = ragged.runs(bucket)
    senders = np.full(len(sizes), block["block"][0].as_py())
    return MessageBatch.holding(senders, bucket[starts], sizes, claims)


def _resolve_claims(rows: pa.Table) -> MessageBatch:
    """Respond to the claims in request order, so that shingles need not be shuffled back."""
    requests = MessageBatch.of(rows)
    sizes, claims = requests.records(_CLAIM)
    best_claims, inverse = _select_best_claims(claims)
    responses = np.rec.fromarrays(
        [best_claims[name][inverse] for name in _VERDICT.names], _VERDICT
    )
    return MessageBatch.holding(
        requests.receivers, requests.senders, sizes, responses
    ).by_receiver()


def _assign_leaders(percent: int, block: pa.Table, answers: pa.Table) -> frames.Columns:
    shingles, lengths = _prefix_shingles(block)
    _, responses = MessageBatch.of(answers).by_sender().records(_VERDICT)
    responses = responses[np.unique(shingles, return_inverse=True)[1]]
    node, n_shingles, n_shared = (
        block[name].to_numpy() for name in ("node", "n_shingles", "n_shared")
    )
    text_idx = ragged.sequence_indices(lengths)
    max_overlap = n_shared[text_idx] - ragged.concat_ranges(0, lengths)
    can_match = (100 + percent) * max_overlap >= percent * (
        n_shingles[text_idx] + responses["smallest"]
    )
    mask = can_match & (responses["texts"] > 1)
    text_idx = text_idx[mask]
    leaders = pa.table(
        {
            "node": node[text_idx],
            "shared": n_shared[text_idx],
            "leader": responses["node"][mask],
        }
    )
    aggregations = [("shared", "max"), ("leader", "distinct")]
    leaders = leaders.group_by("node", use_threads=False).aggregate(aggregations)
    return [
        leaders[name].combine_chunks()
        for name in ("node", "shared_max", "leader_distinct")
    ]
