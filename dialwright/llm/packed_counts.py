"""Aggregate per-block counts into corpus-wide totals, shuffled as packed arrays.

Each block sends its local counts to the buckets that partition the counter space and receives the
totals. Even a hot counter shared by a third of all documents is sent at most once per block.

An all-to-all exchange between blocks and buckets would make the row count quadratic in corpus size
and shrink the arrays to single values. Counts are routed through a butterfly network instead: at
each level, a node sums the counts from a bounded number of senders and forwards them to a bounded
number of nodes, chosen by the next digit of the bucket id. Totals return along the same path. The
row count per level is linear in the number of blocks, and three levels are enough for 100 TB.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dialwright.llm.batches import (
    arrow_schema,
    to_binary_array,
    byte_view,
    sizes_to_offsets,
)
from dialwright.sources.workspace import materialize

MAX_FAN_OUT = 512
# Counters saturate at this value, so it is a lower bound on the true count.
MAX_COUNT = 2**32 - 1
_BLOCKS_PER_BUCKET = 2

COUNTS_SCHEMA = "receiver bigint, sender bigint, counters binary, counts binary"
_REPLIES_SCHEMA = "sender bigint, receiver bigint, totals binary"


@dataclass(frozen=True)
class CountingNetwork:
    """A butterfly network of depth ``levels`` in which each node sends to ``fan_out`` others."""

    fan_out: int
    levels: int

    @classmethod
    def between(cls, n_blocks: int) -> CountingNetwork:
        """Create the network with the fewest levels that supports ``n_blocks`` blocks."""
        n_buckets = math.ceil(n_blocks / _BLOCKS_PER_BUCKET)
        levels = next(n for n in count(1) if MAX_FAN_OUT**n >= n_buckets)
        return cls(next(n for n in count(1) if n**levels >= n_buckets), levels)

    @property
    def n_counters(self) -> int:
        """The exclusive upper bound on counter ids, each a bucket id followed by 32 low bits."""
        return self.fan_out**self.levels << 32

    def tallies(
        self, sender: int, counters: np.ndarray, counts: np.ndarray, level: int = 0
    ) -> pa.Table:
        """Pack a block's or node's sorted counters into one ``COUNTS_SCHEMA`` row per receiver."""
        stride = self.fan_out ** (self.levels - 1 - level)
        digits, sizes = np.unique(
            (counters >> 32) // stride % self.fan_out, return_counts=True
        )
        node = sender if level else sender // _BLOCKS_PER_BUCKET
        receivers = (
            node + (digits.astype(np.int64) - node // stride % self.fan_out) * stride
        )
        arrays = counters.astype(self._counter_type(level)), _clip_counts(counts)
        packed = (_pack(values, sizes_to_offsets(sizes)) for values in arrays)
        columns = [receivers, np.full(len(sizes), sender), *packed]
        return pa.table(columns, names=["receiver", "sender", "counters", "counts"])

    def replies(self, partial_counts: DataFrame, level: int = 0) -> DataFrame:
        """Return one row of corpus-wide counter totals per input row; see ``unpack_totals``."""
        schema = arrow_schema(_REPLIES_SCHEMA)

        def sum_by_counter(
            received: pa.Table,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            received_counters = _unpack(
                received["counters"], self._counter_type(level)
            )[0]
            counters, inverse = np.unique(received_counters, return_inverse=True)
            return (
                counters,
                np.bincount(inverse, _unpack(received["counts"])[0]),
                inverse,
            )

        def build_replies(received: pa.Table, totals: np.ndarray) -> pa.Table:
            packed = _pack(_clip_counts(totals), _unpack(received["counts"])[1])
            return pa.table(
                [received["sender"], received["receiver"], packed], schema=schema
            )

        def aggregate_and_reply(received: pa.Table) -> pa.Table:
            _, sums, inverse = sum_by_counter(received)
            return build_replies(received, sums[inverse])

        def aggregate_and_forward(received: pa.Table) -> pa.Table:
            counters, sums, _ = sum_by_counter(received)
            return self.tallies(
                received["receiver"][0].as_py(), counters, sums, level + 1
            )

        def relay_totals(received: pa.Table, downstream_replies: pa.Table) -> pa.Table:
            return build_replies(
                received, unpack_totals(downstream_replies)[sum_by_counter(received)[2]]
            )

        if level == self.levels - 1:
            return partial_counts.groupBy("receiver").applyInArrow(
                aggregate_and_reply, _REPLIES_SCHEMA
            )
        nodes = materialize(partial_counts, "tallies").groupBy("receiver")
        downstream_replies = self.replies(
            nodes.applyInArrow(aggregate_and_forward, COUNTS_SCHEMA), level + 1
        )
        return nodes.cogroup(downstream_replies.groupBy("sender")).applyInArrow(
            relay_totals, _REPLIES_SCHEMA
        )

    def _counter_type(self, level: int) -> type:
        """Return the counter id dtype. The last level implies the bucket id, so 32 bits suffice."""
        return np.uint32 if level == self.levels - 1 else np.uint64


def unpack_totals(replies: pa.Table) -> np.ndarray:
    """Unpack the totals for one ``sender``, in the order its counters were sent."""
    return _unpack(replies.sort_by("receiver")["totals"])[0]


def _clip_counts(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, MAX_COUNT).astype(np.uint32)


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_binary_array(values, values.itemsize * offsets).cast(pa.binary())


def _unpack(
    packed: pa.ChunkedArray, kind: type = np.uint32
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = byte_view(packed.combine_chunks())
    return data.view(kind), offsets // np.dtype(kind).itemsize
