"""A byte-level document quality classifier.

The ``byte_network`` model is trained on a bounded sample of labelled documents and shipped to the
executors in the task closure. Documents are scored in full, without shuffling any text.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, octet_length, xxhash64

from dialwright.llm.batches import select_id_and_text, split_batches, whole_text
from dialwright.llm.byte_network import Network, predict, train
from dialwright.llm.sampling import get_consistent_labels, bounded_sample
from dialwright.sources.workspace import materialize_with_metrics, short_lived_folders

log = logging.getLogger(__name__)

QUALITY_THRESHOLD = 0.7


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 4000,
    max_sample_bytes: int = 64 << 20,
    steps: int = 300,
    seed: int = 0,
) -> Network:
    """Train the classifier on ``(doc_id, text)`` rows and binary ``(doc_id, quality)`` labels.

    Labels other than 0 or 1, null ids, and ids with conflicting labels or no document are ignored.
    Duplicate ids use the first text in code point order. If only one class remains, the model
    scores every text as that class; if none remains, it scores every text 1. Both log a warning.

    Args:
        documents: The document texts.
        labels: Training labels; the caller must exclude held-out rows.
        max_examples: Maximum number of labelled documents to sample, by a hash of their id.
        max_sample_bytes: Sampling also stops once the total text size reaches this limit. Sampled
            texts are never truncated, and no document is excluded because of its own length.
        steps: Number of gradient steps.
        seed: Random seed for weight initialization and batch sampling.
    """
    sampled_labels = bounded_sample(
        get_consistent_labels(labels, "quality"), "doc_id", max_examples
    )
    labelled_texts = select_id_and_text(documents).join(
        broadcast(sampled_labels), "doc_id"
    )
    with short_lived_folders(documents.sparkSession):
        examples_df, (total_bytes,) = materialize_with_metrics(
            labelled_texts.groupBy("doc_id", "quality").agg(
                F.min("text").alias("text")
            ),
            "examples",
            F.sum(octet_length("text")),
        )
        if (total_bytes or 0) > max_sample_bytes:
            examples_df = _sample_to_byte_budget(examples_df, max_sample_bytes)
        examples = examples_df.toArrow().sort_by("doc_id")
    if len(examples["quality"].unique()) < 2:
        log.warning(
            "quality needs texts of both labels to learn from; all will score alike"
        )
    return train(
        examples["text"].combine_chunks(), examples["quality"].to_numpy(), steps, seed
    )


def _sample_to_byte_budget(examples: DataFrame, byte_budget: int) -> DataFrame:
    """Take examples in id hash order until their total text size reaches ``byte_budget``.

    Hashes and sizes are collected to the driver, so the number of examples must be bounded.
    """
    id_hash = xxhash64("doc_id")
    hashes, sizes = (
        examples.select(id_hash.alias("lot"), octet_length("text"))
        .toArrow()
        .sort_by("lot")
    )
    return examples.filter(
        id_hash <= hashes[np.searchsorted(np.cumsum(sizes), byte_budget)].as_py()
    )


def score_documents(documents: DataFrame, model: Network) -> DataFrame:
    """Return ``(doc_id, score)`` for each document, where the score is the probability of label 1.

    The score depends only on the full text; null is scored as an empty string. The output has
    exactly one row per input row, including rows with null or duplicate ids.
    """
    return documents.select("doc_id", _score_column(model).alias("score"))


def filter_by_quality(
    documents: DataFrame, model: Network, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving all columns."""
    return documents.filter(_score_column(model) >= threshold)


def _score_column(model: Network) -> Column:
    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})], "text")
        return pa.array(
            np.concatenate([[], *(predict(model, batch["text"]) for batch in batches)])
        )

    return quality_score(whole_text("text"))
