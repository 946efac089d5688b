"""Align two tokenizers on a corpus and count the co-occurrences of their aligned tokens.

The counts map one vocabulary onto the other, for embedding transfer or distillation between models.
There is one record per id pair and document that links it, roughly one per token, so they are
aggregated with an external merge sort:

1. Each block of texts is tokenized once. Its records are radix-partitioned by their first id and
   spilled as sorted, zstd-compressed runs to a table on shared storage.
2. Each partition's runs go through a multi-level heap merge with bounded fan-in. The final run
   holds each pair's count, with all pairs that share a first id stored contiguously.
3. The final run is joined with each slice of its partition's spilled runs. Its sort order gives the
   maximum count per first id, and each document's contributions are shuffled back to its block.

This handles skew: a token found in every document is merged and joined by as many tasks as needed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.llm import frames, spill_runs
from spikewatch.llm.byte_tokens import WordTokenCache, load_tokenizer
from spikewatch.llm.token_links import AlignedBlock
from spikewatch.sources.scratch import materialize, scratch_tables

RADIX_BITS = 6
FAN_IN = 32
SLICE_BYTES = 2**24

_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
# Each row of the spill table holds either one run or one document of a block.
_RUN_FIELDS = ("part INT", "size BIGINT", "heads ARRAY<BINARY>", "postings BINARY")
_DOCUMENT_FIELDS = (
    "slot BIGINT",
    "doc_id BIGINT",
    *(f"{n} BIGINT" for n in _COUNT_COLUMNS),
    "groups STRING",
)
_SPILL_SCHEMA = ", ".join(["block BIGINT", *_RUN_FIELDS, *_DOCUMENT_FIELDS])
_MERGED_SCHEMA = "part INT, heads ARRAY<BINARY>"
_CONTRIBUTIONS_SCHEMA = "block BIGINT, shares BINARY"
_SUMS_SCHEMA = "block BIGINT, slot BIGINT, n_best BIGINT, count_sum BIGINT"
_PAIRS_SCHEMA = "a_id BIGINT, b_id BIGINT, n_documents BIGINT, is_best BOOLEAN"


class Alignment(NamedTuple):
    """The result of :func:`align_tokenizers`.

    Attributes:
        documents: One row per input row, with ``doc_id``, token counts ``n_a`` and ``n_b``,
            ``n_groups``, ``n_links``, ``n_best`` (number of links whose pair is best),
            ``count_sum`` (sum of ``n_documents`` over its links) and ``groups``.
        pairs: One row per linked ``a_id`` and ``b_id``, with ``n_documents`` (number of documents
            that link them) and ``is_best`` (whether that is the maximum for the ``a_id``).
    """

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(
    docs: DataFrame,
    tokenizer_a_path: str,
    tokenizer_b_path: str,
    describe: Callable[[bytes], str] = bytes.decode,
    radix_bits: int = RADIX_BITS,
    fan_in: int = FAN_IN,
    slice_bytes: int = SLICE_BYTES,
) -> Alignment:
    """Encode each text, prefixed with a space, with two tokenizers and link the aligned tokens.

    A group ends at every byte offset where both tokenizers end a token. Each A token in a group is
    linked to each B token in it. Pairs that tie for the highest count of their A id are all best.

    Null or empty texts, and texts that don't round-trip exactly through both tokenizers, have no
    tokens, so all their counts are 0. Long texts are not truncated. Every row counts as a document,
    including duplicates and rows with a null id. Other columns are ignored regardless of name, and
    an empty input produces an empty result.

    Args:
        docs: The input documents.
        tokenizer_a_path, tokenizer_b_path: A byte-level BPE ``.json`` file or SentencePiece model.
        describe: Maps a document's groups, serialized like ``a1,a2|b1;a3|b2,b3``, to ``groups``.
            The serialized form is several times the size of the text, so hashing it saves storage.
        radix_bits: Records are spilled to ``2**radix_bits`` partitions.
        fan_in: Approximate number of runs that a task merges at once.
        slice_bytes: Approximate size of the spilled runs that a task joins with the totals at once.
    """
    if not 0 <= radix_bits <= spill_runs.MAX_RADIX_BITS or fan_in < 2:
        raise ValueError(
            f"radix_bits is 0 to 15, and fan_in 2 or more: {radix_bits}, {fan_in}"
        )
    spark = docs.sparkSession
    # Python workers reuse broadcast values across tasks, so the word cache stays warm.
    token_cache = spark.sparkContext.broadcast(
        WordTokenCache([*map(load_tokenizer, (tokenizer_a_path, tokenizer_b_path))])
    )
    texts = docs.select(F.col("doc_id").cast("long"), frames.whole_text().alias("text"))
    spill_fn = partial(_align_and_spill, token_cache, describe, radix_bits)
    with scratch_tables(spark, "token-runs") as write_scratch:
        spilled = write_scratch(frames.map_batches(texts, spill_fn, _SPILL_SCHEMA))
        runs = spilled.filter("part IS NOT NULL")
        partition_stats = (
            runs.groupBy("part")
            .agg(F.count("*").alias("runs"), F.sum("size"))
            .collect()
        )
        max_runs = max((row.runs for row in partition_stats), default=1)
        totals = materialize(
            _merge_runs_by_partition(runs, max_runs, fan_in), "token-pairs"
        )

        partition_sizes = {part: size for part, _, size in partition_stats}
        slice_counts = [
            math.ceil(partition_sizes.get(part, 1) / slice_bytes)
            for part in range(2**radix_bits)
        ]
        docs_with_stats = spilled.filter("part IS NULL").join(
            _compute_document_link_stats(runs, totals, slice_counts),
            ["block", "slot"],
            "left",
        )
        output_cols = ["doc_id", *_COUNT_COLUMNS, "n_best", "count_sum", "groups"]
        documents = docs_with_stats.select(*output_cols).fillna(
            0, ["n_best", "count_sum"]
        )
        return Alignment(
            materialize(documents, "token-alignment"),
            frames.map_batches(totals, _decode_pairs, _PAIRS_SCHEMA),
        )


def _merge_runs_by_partition(runs: DataFrame, max_runs: int, fan_in: int) -> DataFrame:
    """Merge each partition's runs, at most ``max_runs`` of them, into a single run."""
    level_runs = runs.select("part", "heads", F.xxhash64("block").alias("draw"))
    while True:
        max_runs = math.ceil(max_runs / fan_in)
        bucketed = level_runs.withColumn("draw", F.pmod("draw", F.lit(max_runs)))
        level_runs = frames.map_groups(
            [bucketed],
            ["part", "draw"],
            _merge_run_group,
            f"{_MERGED_SCHEMA}, draw BIGINT",
        )
        if max_runs == 1:
            return level_runs.drop("draw")


def _compute_document_link_stats(
    runs: DataFrame, totals: DataFrame, slice_counts: list[int]
) -> DataFrame:
    """Return ``n_best`` and ``count_sum`` for each ``block`` and ``slot`` that has links."""
    num_slices = frames.constant(slice_counts, "ARRAY<BIGINT>")[F.col("part")]
    group_keys = ["part", "slice"]

    def with_slice(df: DataFrame, slice_id: Column, *extra_cols: str) -> DataFrame:
        return df.select("part", slice_id.alias("slice"), "heads", *extra_cols)

    cogroup_inputs = [
        with_slice(totals, F.explode(F.sequence(F.lit(0), num_slices - 1))),
        with_slice(runs, F.pmod(F.xxhash64("block"), num_slices), "block", "postings"),
    ]
    contributions = frames.map_groups(
        cogroup_inputs, group_keys, _compute_contributions, _CONTRIBUTIONS_SCHEMA
    )
    return frames.map_groups(
        [contributions], ["block"], _sum_contributions, _SUMS_SCHEMA
    )


def _align_and_spill(
    memory: Broadcast,
    describe: Callable[[bytes], str],
    radix_bits: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[frames.Columns]:
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, chunk in enumerate(frames.iter_text_chunks(batches), first_block_id):
        block, slots = AlignedBlock(chunk["text"], memory.value), np.arange(len(chunk))
        doc_columns = [
            slots,
            chunk["doc_id"],
            *block.sizes(),
            list(map(describe, block.listings())),
        ]
        yield [
            [block_id] * len(slots),
            *[[None] * len(slots)] * len(_RUN_FIELDS),
            *doc_columns,
        ]
        runs = [
            (block_id, part, len(postings) + sum(map(len, heads)), heads, postings)
            for part, heads, postings in spill_runs.spill(block.records(radix_bits))
        ]
        if runs:
            yield [*zip(*runs), *[[None] * len(runs)] * len(_DOCUMENT_FIELDS)]


def _merge_run_group(runs: pa.Table) -> frames.Columns:
    merged = spill_runs.merge(runs["heads"].to_pylist())
    return [[runs["part"][0].as_py()], [merged], [runs["draw"][0].as_py()]]


def _compute_contributions(totals: pa.Table, runs: pa.Table) -> frames.Columns:
    run_payloads = (
        (heads.as_py(), postings.as_py())
        for heads, postings in zip(runs["heads"], runs["postings"])
    )
    contributions = spill_runs.pack_run_contributions(
        totals["heads"][0].as_py(), run_payloads
    )
    return [runs["block"].to_numpy(), list(contributions)]


def _sum_contributions(rows: pa.Table) -> frames.Columns:
    slots, *contributions = map(
        np.concatenate, zip(*map(spill_runs.unpack, rows["shares"].to_pylist()))
    )
    sums = np.zeros((len(contributions), slots.max() + 1), np.int64)
    for slot_sums, values in zip(sums, contributions):
        np.add.at(slot_sums, slots, values)
    return [
        np.full(sums.shape[1], rows["block"][0].as_py()),
        np.arange(sums.shape[1]),
        *sums,
    ]


def _decode_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[frames.Columns]:
    for heads in (heads for batch in batches for heads in batch["heads"]):
        for pairs, doc_counts, is_best in spill_runs.flag_maxima(heads.as_py()):
            yield [*spill_runs.decode_pairs(pairs), doc_counts, is_best]
