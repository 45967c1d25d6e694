"""Pipeline from raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage reads the full output of the previous one and is materialized as Parquet in the shared
directory before the next one starts. All stages but the last preserve their input columns,
including extra ones. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dialwright.llm.byte_bpe import Vocabulary, encode_documents
from dialwright.llm.jaccard_join import drop_near_duplicates
from dialwright.llm.mixing import mix_sources
from dialwright.llm.quality import filter_by_quality
from dialwright.llm.queries import MIX_RECIPE, quality_model, read_corpus_table
from dialwright.sources.workspace import materialize_with_cleanup


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``sf_dir``.

    Each row is scored only on its full text, with null treated as empty, so duplicates get the
    same result. Neither training nor scoring has a text length limit.
    """
    return filter_by_quality(docs, quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Duplicate rows collapse to one. Texts with no words and rows with no id are always kept. Texts
    are compared in full, regardless of length.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, keeping its id, to match the target source weights.

    Null is treated as a separate source, null text has zero words, and duplicate rows count once.
    Long texts are never truncated: a document is either included in full or skipped.
    """
    return mix_sources(docs, MIX_RECIPE)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, into ``(doc_id, n_tokens, ids)``.

    Each text yields one row with all its tokens, regardless of length. Null text has no tokens.
    """
    return encode_documents(docs, Vocabulary.from_ranks(), offsets=False)


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", deduplicate),
    ("source_mix", mix),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final materialized output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_with_cleanup(
            spark, partial(stage, spark, docs, sf_dir), name
        )
    return docs
