"""Queries that run each operator with its production parameters over a dataset's full tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    flatten,
    length,
    lit,
    sha2,
    size,
    sort_array,
    try_element_at,
)

from dialwright.llm.byte_bpe import Vocabulary, encode_documents
from dialwright.llm.byte_network import Network
from dialwright.llm.chat_reading import compute_conversation_digests, read_turns
from dialwright.llm.chat_trees import build_prefix_trees
from dialwright.llm.hard_negatives import MiningRule, mine_hard_negatives
from dialwright.llm.jaccard_join import jaccard_components
from dialwright.llm.lexical_search import Bm25, search_documents
from dialwright.llm.license_scan import scan_licenses
from dialwright.llm.mixing import MixConfig, plan_mix
from dialwright.llm.neighbours import build_index, nearest_neighbours
from dialwright.llm.quality import QUALITY_THRESHOLD, fit_quality_model, score_documents
from dialwright.llm.site_style import extract_main_text
from dialwright.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from dialwright.llm.web_archives import read_archives, resolve_revisits, write_archives
from dialwright.sources.workspace import create_temp_folder

MIX_RECIPE = MixConfig(weights=(1, 2, 3), share=1.0, max_repeats=3)
QUERY_ID_STEP, NEIGHBOURS = 20, 20
SEARCH_RESULTS = 50
SEARCH_SCORING = Bm25(k1_tenths=20, b_percent=50)
ANCHOR_ID_STEP = 50
MINING_RULE = MiningRule(
    positives=5, negatives=3, least_percent=50, most_percent=95, scale=256
)
# (number of folds, held-out fold) for each classifier's labels.
QUALITY_FOLDS, TOXICITY_FOLDS = (4, 2), (3, 1)
# A fixed value, because the pages table has no capture timestamp.
CAPTURED_AT = datetime(2026, 3, 18)


def read_corpus_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = extract_main_text(read_corpus_table(spark, sf_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def conversation_round_trips(turns: DataFrame) -> DataFrame:
    """Return digests of each conversation's turns and loss text after a prefix tree round trip."""
    vocabulary = Vocabulary.from_ranks()
    return compute_conversation_digests(
        read_turns(build_prefix_trees(turns, vocabulary), vocabulary)
    )


def token_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    encoded = encode_documents(documents, Vocabulary.from_ranks(), round_trip=True)
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        coalesce(try_element_at("ends", lit(-1)), lit(0)).alias("last_offset"),
    )


def license_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document's exact license name positions and all matched licenses.

    ``score`` is the highest containment of any template, or 0 if nothing matches.
    """

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    exact_matches = F.filter("matches", lambda match: size(match["places"]) > 0)
    positions = flatten("matches.places")
    return scan_licenses(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(positions).cast("bigint").alias("n_base"),
        array_min(positions).alias("first_word"),
        array_max(positions).alias("last_word"),
        format_labels(exact_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count each document adds to the mix, with its source's size and target."""
    plan = plan_mix(read_corpus_table(spark, sf_dir, "documents"), MIX_RECIPE)
    n_sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def quality_model(spark: SparkSession, sf_dir: str) -> Network:
    """Fit the quality classifier, holding out a quarter of the labels."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(
        ~_is_in_fold(*QUALITY_FOLDS)
    )
    return fit_quality_model(read_corpus_table(spark, sf_dir, "documents"), labels)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    scores = score_documents(documents, quality_model(spark, sf_dir))
    return _with_predictions(scores, _is_in_fold(*QUALITY_FOLDS), QUALITY_THRESHOLD)


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Fit and calibrate the toxicity dictionaries, holding out a third of the labels."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(
        ~_is_in_fold(*TOXICITY_FOLDS)
    )
    return fit_toxicity_model(read_corpus_table(spark, sf_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    scores = score_toxicity(documents, toxicity_model(spark, sf_dir))
    return _with_predictions(scores, _is_in_fold(*TOXICITY_FOLDS), TOXICITY_THRESHOLD)


def _is_in_fold(n_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _with_predictions(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    documents, items = (
        read_corpus_table(spark, sf_dir, t) for t in ("documents", "benchmark")
    )
    return search_documents(documents, items, SEARCH_RESULTS, SEARCH_SCORING)


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine (anchor, positive, hard negative) triples, using every 50th id as an anchor."""
    anchors = embeddings.filter(col("vec_id") % ANCHOR_ID_STEP == 0)
    return mine_hard_negatives(embeddings, anchors, MINING_RULE)


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the nearest neighbours of every 20th id among all embeddings."""
    vectors = read_corpus_table(spark, sf_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_ID_STEP == 0)
    return nearest_neighbours(build_index(vectors), queries, NEIGHBOURS)


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return jaccard_components(read_corpus_table(spark, sf_dir, "documents"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages with payload deduplication, then read back each record's metadata."""
    folder = f"{create_temp_folder(spark, 'archives')}/pages"
    write_archives(read_corpus_table(spark, sf_dir, "pages"), folder, CAPTURED_AT)
    return resolve_revisits(read_archives(spark, folder)).select(
        "page_id",
        "payload_bytes",
        col("payload_sha1").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
