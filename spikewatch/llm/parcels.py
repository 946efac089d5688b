"""All-to-all exchange of counts between tasks, in packed rows that stay large at any scale.

With thousands of receivers, a row per sender-receiver pair would hold a single entry. So above
:data:`FAN_OUT` receivers, a sender writes one row per span (contiguous range) of receivers. An
intermediate stage groups those rows by sender span and receiver span, and repacks them by receiver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spikewatch.llm import frames, ragged

FAN_OUT = 1024
SCHEMA = "sender INT, receiver INT, labels BINARY, counters BINARY, counts BINARY"


class MessageBatch(NamedTuple):
    """Each message's sender, receiver and size, with all 32-bit payload entries concatenated."""

    senders: np.ndarray
    receivers: np.ndarray
    sizes: np.ndarray
    counters: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> MessageBatch:
        """Deserialize a batch from rows with :data:`SCHEMA`."""
        headers, counters, counts = (
            np.frombuffer(b"".join(rows[name].to_pylist()), "<u4")
            for name in ("labels", "counters", "counts")
        )
        header_fields = headers.astype(np.int64).reshape(-1, 3).T
        return cls(*header_fields, counters.astype(np.uint64), counts.astype(np.int64))

    @classmethod
    def holding(
        cls,
        senders: np.ndarray,
        receivers: np.ndarray,
        sizes: np.ndarray,
        records: np.ndarray,
    ) -> MessageBatch:
        """Build messages of ``sizes`` fixed-width records, using one entry per eight bytes."""
        word_pairs = np.asarray(records).view("<u4").reshape(-1, 2).T
        return cls(senders, receivers, sizes * (records.itemsize // 8), *word_pairs)

    def records(self, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
        """Return the sizes and the records of dtype ``kind`` passed to :meth:`holding`."""
        word_pairs = np.stack(
            [self.counters, self.counts], axis=1, dtype="<u4", casting="unsafe"
        )
        return self.sizes // (kind.itemsize // 8), word_pairs.ravel().view(kind)

    def by_receiver(self) -> MessageBatch:
        """Return the messages sorted by receiver."""
        return self._ordered_by(self.receivers)

    def by_sender(self) -> MessageBatch:
        """Return the messages sorted by sender."""
        return self._ordered_by(self.senders)

    def _ordered_by(self, sort_keys: np.ndarray) -> MessageBatch:
        order = np.argsort(sort_keys, kind="stable")
        entry_order = ragged.concat_ranges(
            ragged.lengths_to_offsets(self.sizes)[order], self.sizes[order]
        )
        return MessageBatch(
            *(header[order] for header in self[:3]),
            *(payload[entry_order] for payload in self[3:]),
        )

    def rows(self, span: int) -> frames.Columns:
        """Serialize one row per ``span`` of receivers (must be sorted), capping counts at 32 bits."""
        starts, lengths = ragged.runs(self.receivers // span)
        headers = np.column_stack([column.astype("<u4") for column in self[:3]])
        payloads = self.counters.astype("<u4"), np.minimum(
            self.counts, 2**32 - 1
        ).astype("<u4")
        entry_starts, entry_stops = ragged.lengths_to_offsets(self.sizes)[
            [starts, starts + lengths]
        ]
        return [
            self.senders[starts],
            self.receivers[starts],
            [
                headers[start : start + length].tobytes()
                for start, length in zip(starts, lengths)
            ],
            *(
                [
                    payload[start:stop].tobytes()
                    for start, stop in zip(entry_starts, entry_stops)
                ]
                for payload in payloads
            ),
        ]


def balanced_fan_out(tasks: int) -> int:
    """Return the span that balances fan-out across both stages, or 1 if one stage is enough."""
    return 1 if tasks <= FAN_OUT else math.isqrt(tasks - 1) + 1


def sent(
    groups: DataFrame, key: str, write: Callable[[pa.Table], MessageBatch], span: int
) -> DataFrame:
    """Apply ``write`` to each group and route its messages with :func:`route_to_receivers`."""
    rows = frames.map_groups(
        [groups], [key], lambda group: write(group).rows(span), SCHEMA
    )
    return route_to_receivers(rows, span)


def route_to_receivers(rows: DataFrame, span: int) -> DataFrame:
    """Repack rows that were packed by ``span`` so that each has a single ``receiver``."""
    if span == 1:
        return rows
    keyed_df = rows.selectExpr(
        "*", f"sender DIV {span} AS origin", f"receiver DIV {span} AS target"
    )
    return frames.map_groups(
        [keyed_df],
        ["origin", "target"],
        lambda group: MessageBatch.of(group).by_receiver().rows(1),
        SCHEMA,
    )
