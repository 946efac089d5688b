"""A Bloom filter built from DataFrame functions, to avoid shuffling rows that can't match.

Spark's runtime filters don't apply to outer joins, which must preserve unmatched rows. Each key
sets a few bits in a single 64-bit word, so probing a row takes one hash and one lookup. Words are
broadcast in blocks, because one row per word would take several times the memory of the bits.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.sources.scratch import materialize

BITS_PER_KEY = 16
MAX_WORDS = 2**21

_NUM_HASHES = 5
_WORDS_PER_BLOCK = 32
_HASH = "bloom_hash"
_BLOCK = "bloom_block"
_SLOT = "bloom_slot"
_BITS = "bloom_bits"
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int({_HASH} >> {6 * n} & 63))" for n in range(_NUM_HASHES)
)


class BloomFilter:
    """A broadcast Bloom filter over a table's keys, capped at ``max_words`` (16 MB by default).

    The false positive rate is about 1 in 200 for up to eight million keys and rises beyond that.
    There are no false negatives. The table is counted first unless ``row_count`` is given.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        max_words: int = MAX_WORDS,
        row_count: int | None = None,
    ) -> None:
        row_count = df.count() if row_count is None else row_count
        self._types = {key: df.schema[key].dataType for key in keys}
        self._size = min(max(math.ceil(row_count * BITS_PER_KEY / 64), 1), max_words)
        masks = self._hashed(df).selectExpr(_BLOCK, _SLOT, f"{_BIT_MASK_SQL} AS mask")
        word_exprs = (
            f"bit_or(mask) FILTER (WHERE {_SLOT} = {n})"
            for n in range(_WORDS_PER_BLOCK)
        )
        blocks = masks.groupBy(_BLOCK).agg(
            F.expr(f"array({', '.join(word_exprs)}) AS {_BITS}")
        )
        self._blocks = materialize(blocks, "bloom-filter")

    def split(
        self, df: DataFrame, prefilter: Column | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose key may be in the table and rows whose key definitely isn't.

        ``prefilter`` is a predicate, such as a date range, that every matching row must satisfy.
        It is pushed down to the scan for the first result, which enables file skipping.
        """
        probed = self._hashed(df).join(F.broadcast(self._blocks), _BLOCK, "left")
        may_match = F.expr(f"(({_BIT_MASK_SQL}) & ~coalesce({_BITS}[{_SLOT}], 0L)) = 0")
        cannot_match = ~may_match
        if prefilter is not None:
            may_match, cannot_match = (
                prefilter & may_match,
                ~prefilter.eqNullSafe(True) | cannot_match,
            )
        splits = (probed.filter(condition) for condition in (may_match, cannot_match))
        return tuple(split_df.drop(_HASH, _BLOCK, _SLOT, _BITS) for split_df in splits)

    def _hashed(self, df: DataFrame) -> DataFrame:
        key_hash = F.xxhash64(
            *(F.col(key).try_cast(data_type) for key, data_type in self._types.items())
        )
        word_index_sql = f"({_HASH} >>> {6 * _NUM_HASHES}) % {self._size}"
        block_sql = f"{word_index_sql} DIV {_WORDS_PER_BLOCK}"
        slot_sql = f"int({word_index_sql} % {_WORDS_PER_BLOCK})"
        return df.withColumn(_HASH, key_hash).withColumns(
            {_BLOCK: F.expr(block_sql), _SLOT: F.expr(slot_sql)}
        )
