"""Pair each document with the next one by id, avoiding an unpartitioned window."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lead, lit

from dialwright.llm.sampling import bounded_sample

_RANGES_PER_PARTITION = 16


def with_next_row(documents: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``doc_id``, ``columns`` and, as ``next_NAME``, the next row's values by descending id.

    The last row wraps around to the first. Null ids sort lowest, and ties are broken by
    ``columns``. Each input row produces one output row; empty input yields empty output.

    Rows are shuffled once, into id ranges whose upper bounds are existing ids. Each boundary row is
    replicated to the end of the next higher range, and the highest wraps around to the lowest.
    """
    key = coalesce("doc_id", lit(np.iinfo(np.int64).min)).alias("key")
    keyed = documents.select("doc_id", *columns, key)
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = bounded_sample(
        keyed.select("key"), "key", _RANGES_PER_PARTITION * n_partitions
    )
    bounds = np.unique(
        sample.union(keyed.agg(F.max("key"))).dropna().toArrow()["key"].to_numpy()
    )

    def assign_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            range_ids = np.searchsorted(bounds, keys)
            is_boundary = bounds[range_ids] == keys
            for rows, ranges, is_replica in (
                (batch, range_ids, False),
                (
                    batch.filter(is_boundary),
                    (range_ids[is_boundary] + 1) % len(bounds),
                    True,
                ),
            ):
                with_range = rows.append_column("range", pa.array(ranges))
                yield with_range.append_column(
                    "guest", pa.array(np.full(len(ranges), is_replica))
                )

    bucketed = keyed.mapInArrow(
        assign_ranges, f"{keyed.schema.toDDL()}, range bigint, guest boolean"
    )
    window = Window.partitionBy("range").orderBy("guest", desc("key"), *columns)
    lead_cols = {f"next_{name}": lead(name).over(window) for name in columns}
    return (
        bucketed.withColumns(lead_cols)
        .filter(~col("guest"))
        .select("doc_id", *columns, *lead_cols)
    )
