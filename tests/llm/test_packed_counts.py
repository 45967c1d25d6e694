"""Test the counting network against directly summed counts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dialwright.llm import packed_counts
from dialwright.llm.packed_counts import COUNTS_SCHEMA, CountingNetwork, unpack_totals


def test_three_level_network_returns_counter_totals_to_each_block(spark, monkeypatch):
    monkeypatch.setattr(packed_counts, "MAX_FAN_OUT", 3)
    network = CountingNetwork.between(45)
    rng = np.random.default_rng(1)
    assert (network.fan_out, network.levels) == (3, 3)
    counter_ids = np.unique(rng.integers(network.n_counters, size=400, dtype=np.uint64))
    counts = rng.integers(3, size=(45, len(counter_ids)))
    count_tables = [
        network.tallies(
            i, counter_ids[block_counts > 0], block_counts[block_counts > 0]
        )
        for i, block_counts in enumerate(counts)
    ]

    replies = network.replies(
        spark.createDataFrame(pa.concat_tables(count_tables), COUNTS_SCHEMA)
    ).toArrow()
    for block_id, block_counts in enumerate(counts):
        totals = unpack_totals(replies.filter(pc.field("sender") == block_id))
        assert totals.tolist() == counts.sum(axis=0)[block_counts > 0].tolist()


def test_row_count_scales_linearly_with_block_count():
    rng = np.random.default_rng(2)
    for n_blocks in (10, 1_000, 250_000, 25_000_000):
        network = CountingNetwork.between(n_blocks)
        counter_ids = np.unique(
            rng.integers(network.n_counters, size=100_000, dtype=np.uint64)
        )
        rows = network.tallies(n_blocks - 1, counter_ids, np.ones(len(counter_ids)))
        assert len(rows) <= packed_counts.MAX_FAN_OUT and network.levels <= 3
        assert n_blocks / 2 <= network.n_counters >> 32 <= n_blocks
