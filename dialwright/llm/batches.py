"""Convert text and list columns between Spark's Arrow batches and flat NumPy arrays.

A ragged array is a flat array with ``offsets``: item i is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays are many times larger than the input text, so batches are split to this size.
BATCH_BYTES = 2 << 20
# Vectors are padded to a common width, so a single very long vector would inflate all the others.
MAX_WIDTH = 16_384


def whole_text(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col(name), lit(""))).alias(name)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and ``text`` sanitized by ``whole_text``."""
    return documents.select(col("doc_id").cast("bigint"), whole_text("text"))


def bit_mask(bit_index: Column) -> Column:
    """Return a 64-bit mask with only bit ``bit_index`` modulo 64 set."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), bit_index.bitwiseAND(63).cast("int")
    )


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """The Arrow form of a column list such as ``"doc_id bigint, text string"``."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def map_batches(
    df: DataFrame,
    size_column: str,
    function: Callable[[pa.RecordBatch], Sequence],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``function`` to each sub-batch. It must return one sequence per column in ``schema_ddl``."""
    schema = arrow_schema(schema_ddl)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, size_column):
            yield pa.record_batch(list(function(batch)), schema=schema)

    return df.mapInArrow(map_partition, schema_ddl)


def split_batches(
    batches: Iterable[pa.RecordBatch], size_column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into sub-batches of roughly ``BATCH_BYTES``.

    A row's size is the byte length, list length or integer value of ``size_column``.
    """
    for batch in batches:
        sizes = batch[size_column]
        if pa.types.is_list(sizes.type):
            sizes = pc.list_value_length(sizes)
        elif not pa.types.is_integer(sizes.type):
            sizes = pc.binary_length(sizes)
        row_offsets = sizes_to_offsets(sizes.fill_null(0).to_numpy())[:-1]
        start_rows = np.flatnonzero(np.diff(row_offsets // BATCH_BYTES, prepend=-1))
        for start, end in pairwise([*start_rows, batch.num_rows]):
            yield batch.slice(start, end - start)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item sizes to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of non-null strings or binaries, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``byte_view``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert non-null vectors to rows of a float64 matrix, truncated or zero-padded to ``width``."""
    vectors = pc.list_slice(vectors, 0, width)
    has_value = np.arange(width) < np.asarray(pc.list_value_length(vectors))[:, None]
    matrix = np.zeros(has_value.shape)
    matrix[has_value] = np.asarray(pc.list_flatten(vectors))
    return matrix


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine parallel arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def objects(values: pa.Array | pa.ChunkedArray) -> list:
    """Convert strings or binaries to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. On 64-bit hashes, this is much faster than hash-based ``np.unique``."""
    values = np.sort(values)
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return values[is_new]
