"""Label preparation and bounded sampling for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from dialwright.llm.batches import bit_mask

# Size of the bitmap of labelled ids, in 64-bit words. The false positive rate stays low up to
# millions of labels.
_BITMAP_WORDS = 1 << 18


def join_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join documents to their labels; ``labels`` must have one row per ``doc_id``.

    Most documents are unlabelled. A bitmap of hashed ids filters out nearly all of them before the
    join shuffles any text. Its size is fixed, so it can be broadcast for any number of labels.
    """
    id_hash = xxhash64(col("doc_id").cast("bigint"))
    word_index = pmod(shiftright(id_hash, 6), lit(_BITMAP_WORDS))
    bitmap = labels.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask(id_hash)).alias("bits")
    )
    in_bitmap = (word_index == col("word")) & (
        col("bits").bitwiseAND(bit_mask(id_hash)) != 0
    )
    return documents.join(broadcast(bitmap), in_bitmap, "semi").join(labels, "doc_id")


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 label per ``doc_id``, ignoring other values and dropping conflicting ids."""
    return (
        labels.filter(col("doc_id").isNotNull() & col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min(label_col).cast("int").alias(label_col),
            F.max(label_col).alias("highest"),
        )
        .filter(col(label_col) == col("highest"))
        .drop("highest")
    )


def bounded_sample(df: DataFrame, key_col: str, limit: int) -> DataFrame:
    """Deterministically sample at most ``limit`` rows by a hash of their unique key."""
    bucket = pmod(xxhash64(key_col), lit(max(df.count(), 1)))
    # Prefilter to about twice the limit so the top-k merge does not grow with the number of tasks.
    return df.filter(bucket < 2 * limit).orderBy(bucket, key_col).limit(limit)
