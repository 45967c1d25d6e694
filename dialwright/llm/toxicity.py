"""Toxicity scoring by compression distance: toxic text compresses better with a toxic dictionary.

Most of a toxic document is ordinary prose, so dictionaries built from each class's frequent content
are nearly identical and discriminate poorly. They are therefore trained contrastively. Spark counts
words per class; the toxic dictionary gets the words that are rare in ordinary text, and both get
the ordinary words that resemble them. Each window of a document is compressed with both, and bytes
saved above a threshold count as evidence of toxicity. A document is scored by its most toxic
passage, so surrounding harmless text cannot dilute the score.

The threshold and the mapping from evidence to probability are calibrated on all examples using
out-of-fold dictionaries. Only dictionary entries and a histogram are collected to the driver.
Scoring requires no shuffle.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    split,
    substring,
    when,
    xxhash64,
)

from dialwright.llm.batches import (
    select_id_and_text,
    map_batches,
    objects,
    split_batches,
    whole_text,
)
from dialwright.llm.compression_windows import (
    MATCH_BYTES,
    WINDOW_BYTES,
    WINDOW_STRIDE,
    Dictionaries,
    WindowScorer,
    normalize_words,
    shares_toxic_ngram,
    mask_non_word_chars,
    window_spans,
)
from dialwright.llm.sampling import get_consistent_labels, join_labels
from dialwright.llm.words import shingle_sets
from dialwright.operators.ranking import keep_first_per_key
from dialwright.sources.sinks import read_stored_table, write_table
from dialwright.sources.workspace import (
    materialize,
    materialize_with_metrics,
    short_lived_folders,
)

log = logging.getLogger(__name__)

TOXICITY_THRESHOLD = 0.7
PASSAGE_WINDOWS = 32
# Candidate thresholds for calibration, in bytes saved per window.
SAVINGS_THRESHOLDS = (0, 1, 2, 3)

_NUM_FOLDS = 3
_SHINGLE_WORDS = 5
# Inflected forms are too rare to be significant individually, so counts are pooled by prefix.
_STEM_LENGTHS = (4, 5, 6, 7)
# Minimum lift (relative frequency in toxic versus ordinary text) for a word and for a stem.
_WORD_LIFT, _STEM_LIFT = 8, 4
_RIDGE, _NEWTON_STEPS = 0.1, 30

_PASSAGE_SCHEMA = (
    "doc_id bigint, start bigint, end bigint, score double, passage string"
)
_MODEL_SCHEMA = "toxic binary, ordinary binary, threshold int, weights array<double>, geometry array<int>"
# A calibration is only valid for the window and passage settings it was fitted with.
_GEOMETRY = [WINDOW_BYTES, WINDOW_STRIDE, MATCH_BYTES, PASSAGE_WINDOWS]


class ToxicityModel(NamedTuple):
    """Compression dictionaries, per-window noise threshold in bytes saved, and logistic weights."""

    dictionaries: Dictionaries
    threshold: int
    weights: np.ndarray


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_toxic_words: int = 4096,
    max_confusable_words: int = 65_536,
) -> ToxicityModel:
    """Fit a model on the full texts of ``(doc_id, text)`` with 0/1 ``(doc_id, toxic)`` labels.

    Other label values, null ids, and ids with conflicting labels or no document are ignored. Exact
    duplicates and most near-duplicates count as one example, so their rare words are not
    overrepresented. If either class has no words, a warning is logged and every text scores roughly
    the fraction of toxic examples, or 0.5 if there are no examples.

    Args:
        documents: Input texts, in a language with word delimiters.
        labels: Training labels, excluding any held-out rows.
        max_toxic_words: Maximum number of toxic words; the most frequent are kept.
        max_confusable_words: The equivalent limit for ordinary words that resemble toxic words.
    """
    with short_lived_folders(documents.sparkSession):
        examples = materialize(_deduplicate_examples(documents, labels), "examples")
        count_cols = [
            f"{kind}_{fold}"
            for kind in ("ordinary", "toxic")
            for fold in range(_NUM_FOLDS)
        ]
        counts, (n_words, *totals) = materialize_with_metrics(
            _word_counts(examples), "words", F.count("*"), *map(F.sum, count_cols)
        )
        totals_by_col = {
            name: total or 0 for name, total in zip(count_cols, totals, strict=True)
        }
        if not any(totals[:_NUM_FOLDS]) or not any(totals[_NUM_FOLDS:]):
            log.warning(
                "toxicity needs texts of both labels to learn from; all will score alike"
            )

        def train_dictionaries(held_out_fold: int | None) -> Dictionaries:
            toxic_cols, ordinary_cols = (
                [
                    f"{kind}_{fold}"
                    for fold in range(_NUM_FOLDS)
                    if fold != held_out_fold
                ]
                for kind in ("toxic", "ordinary")
            )
            class_counts = (
                sum(map(col, names)) for names in (toxic_cols, ordinary_cols)
            )
            words = counts.select("word", *class_counts).toDF(
                "word", "toxic", "ordinary"
            )
            class_totals = [
                sum(map(totals_by_col.get, names))
                for names in (toxic_cols, ordinary_cols)
            ]
            if not all(class_totals):
                return Dictionaries.of([], [])
            toxic_words = _most_frequent_words(
                _select_toxic_words(words, *class_totals, n_words),
                "toxic",
                max_toxic_words,
            )
            confusable_words = _most_frequent_words(
                _find_confusable_words(words, toxic_words),
                "ordinary",
                max_confusable_words,
            )
            return Dictionaries.of(toxic_words, confusable_words)

        calibration = _calibrate(
            examples, list(map(train_dictionaries, range(_NUM_FOLDS)))
        )
        return ToxicityModel(train_dictionaries(None), *calibration)


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Save a model for later batch and streaming jobs. An overwritten model can be restored."""
    row = (*model.dictionaries, model.threshold, model.weights.tolist(), _GEOMETRY)
    write_table(spark.createDataFrame([row], _MODEL_SCHEMA).repartition(1), path)


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a model written by ``save_toxicity_model``.

    Raises:
        FileNotFoundError: No model exists at the path.
        ValueError: The model was calibrated with different window or passage settings.
    """
    row = read_stored_table(spark, path, _MODEL_SCHEMA).first()
    if row is None or row.geometry is None:
        raise FileNotFoundError(f"{path} holds no toxicity model")
    if row.geometry != _GEOMETRY:
        raise ValueError(
            f"the model in {path} was calibrated for other windows; fit it again"
        )
    dictionaries = Dictionaries(bytes(row.toxic), bytes(row.ordinary))
    return ToxicityModel(dictionaries, row.threshold, np.array(row.weights))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score)`` with the toxicity probability of each ``(doc_id, text)`` row.

    The score depends only on the text, which is never truncated; null is treated as empty. Each
    input row produces one output row, even with a null or duplicate id. Empty input yields no rows.
    """
    return documents.select("doc_id", _score_column(model).alias("score"))


def drop_toxic_documents(
    documents: DataFrame,
    model: ToxicityModel,
    score_threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Keep the rows that ``score_toxicity`` scores below ``score_threshold``, with all columns."""
    return documents.filter(_score_column(model) < score_threshold)


def find_toxic_passages(
    documents: DataFrame,
    model: ToxicityModel,
    score_threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return each text's toxic passages as ``(doc_id, start, end, score, passage)`` for review.

    Within runs of windows scoring at least ``score_threshold``, a passage spans the whole words
    from the first to the last window with evidence. Evidence a full run apart starts a new passage.
    ``start`` and ``end`` are zero-based code point offsets, as in a Python slice.

    A document has passages exactly when ``drop_toxic_documents`` drops it, and its score equals its
    highest passage score. Texts are never truncated, and null is treated as empty. Rows with a null
    or duplicate id are processed normally; empty input yields empty output.
    """

    def extract_passages(batch: pa.RecordBatch) -> list:
        scorer = WindowScorer(model.dictionaries)
        texts = batch["text"]
        passages = []
        for row, normalized in enumerate(normalize_words(texts)):
            first_windows, last_windows, scores = _find_toxic_spans(
                scorer.savings(normalized), model, score_threshold
            )
            if len(scores):
                doc_id = batch["doc_id"][row].as_py()
                text = texts[row].as_py()
                spans = window_spans(
                    next(mask_non_word_chars(texts.slice(row, 1))),
                    first_windows,
                    last_windows,
                )
                for (start, end), score in zip(
                    spans.tolist(), scores.tolist(), strict=True
                ):
                    passages.append((doc_id, start, end, score, text[start:end]))
        return [
            [passage[i] for passage in passages]
            for i in range(_PASSAGE_SCHEMA.count(",") + 1)
        ]

    return map_batches(
        select_id_and_text(documents), "text", extract_passages, _PASSAGE_SCHEMA
    )


def _find_toxic_spans(
    savings: np.ndarray, model: ToxicityModel, score_threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first window index, last window index and score of each toxic passage."""
    bytes_saved, length = _rolling_savings(savings, model.threshold)
    run_scores = np.pad(
        _sigmoid(_build_features(bytes_saved, length) @ model.weights), length - 1
    )
    scores = np.lib.stride_tricks.sliding_window_view(run_scores, length).max(axis=1)
    is_toxic = scores >= score_threshold
    has_evidence = is_toxic & (savings > model.threshold)
    # If the score threshold is met without any evidence, the whole text is flagged.
    flagged = np.flatnonzero(has_evidence if has_evidence.any() else is_toxic)
    starts = np.flatnonzero(np.diff(flagged, prepend=-math.inf) >= PASSAGE_WINDOWS)
    ends = np.flatnonzero(np.diff(flagged, append=math.inf) >= PASSAGE_WINDOWS)
    return flagged[starts], flagged[ends], np.maximum.reduceat(scores[flagged], starts)


def _score_column(model: ToxicityModel) -> Column:
    @arrow_udf("double")
    def toxicity_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = WindowScorer(model.dictionaries)
        for texts in batches:
            chunks = split_batches([pa.record_batch({"text": texts})], "text")
            normalized = (
                text for chunk in chunks for text in normalize_words(chunk["text"])
            )
            max_savings = [
                _max_passage_savings(scorer.savings(text), model.threshold)
                for text in normalized
            ]
            yield pa.array(
                _sigmoid(
                    _build_features(*np.reshape(max_savings, (-1, 2)).T) @ model.weights
                )
            )

    return toxicity_score(whole_text("text"))


def _deduplicate_examples(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one ``(toxic, fold, plain)`` per label and MinHash, removing most near-duplicates."""

    def compute_minhashes(batch: pa.RecordBatch) -> list:
        normalized = pa.array(normalize_words(batch["text"]), pa.binary())
        sets = shingle_sets(normalized, _SHINGLE_WORDS)
        minhashes = np.array(
            [shingles[0] if len(shingles) else 0 for shingles in sets], np.uint64
        )
        return [batch["toxic"], minhashes.view(np.int64), normalized]

    labelled = join_labels(
        select_id_and_text(documents), get_consistent_labels(labels, "toxic")
    )
    hashed = map_batches(
        labelled, "text", compute_minhashes, "toxic int, family bigint, plain binary"
    )
    fold = pmod(xxhash64("family"), lit(_NUM_FOLDS)).alias("fold")
    deduplicated = keep_first_per_key(hashed, ["toxic", "family"], [xxhash64("plain")])
    return deduplicated.select("toxic", fold, "plain")


def _word_counts(examples: DataFrame) -> DataFrame:
    """Compute document frequency per class and fold for each word that fits in a window."""
    words = explode(array_distinct(split(col("plain").cast("string"), " "))).alias(
        "word"
    )
    count_exprs = (
        count_if((col("toxic") == label) & (col("fold") == fold)).alias(
            f"{kind}_{fold}"
        )
        for label, kind in enumerate(("ordinary", "toxic"))
        for fold in range(_NUM_FOLDS)
    )
    fits_window = octet_length("word").between(1, WINDOW_BYTES)
    return (
        examples.select("toxic", "fold", words)
        .filter(fits_window)
        .groupBy("word")
        .agg(*count_exprs)
    )


def _select_toxic_words(
    words: DataFrame, toxic_total: int, ordinary_total: int, n_words: int
) -> DataFrame:
    """Select words with high lift in toxic text, where the word or its stem is significant."""
    toxic = col("toxic")
    ordinary = col("ordinary")
    toxic_share = toxic_total / (toxic_total + ordinary_total)

    def has_min_lift(lift: int) -> Column:
        return (toxic > 0) & (toxic / toxic_total >= lift * ordinary / ordinary_total)

    def llr_term(count: Column, expected_share: float) -> Column:
        return coalesce(
            count * F.log(count / (toxic + ordinary) / expected_share), lit(0.0)
        )

    # Across n words, the largest log-likelihood ratio (LLR) expected by chance is about ln n.
    is_significant = (
        llr_term(toxic, toxic_share) + llr_term(ordinary, 1 - toxic_share)
        > math.log(n_words) + 2
    )
    stems = (substring(concat("word", lit(" ")), 1, length) for length in _STEM_LENGTHS)
    stemmed = words.withColumn("stem", explode(array_distinct(array(*stems))))
    significant_stems = (
        stemmed.groupBy("stem")
        .agg(F.sum(toxic).alias("toxic"), F.sum(ordinary).alias("ordinary"))
        .filter(when(has_min_lift(_STEM_LIFT), is_significant))
    )
    stem_matches = stemmed.filter(has_min_lift(_WORD_LIFT)).join(
        significant_stems, "stem", "semi"
    )
    word_matches = words.filter(when(has_min_lift(_WORD_LIFT), is_significant))
    return word_matches.union(stem_matches.select(*words.columns)).distinct()


def _find_confusable_words(words: DataFrame, toxic_words: Sequence[str]) -> DataFrame:
    """Find non-toxic words in ordinary text that a compressor would partly match to toxic words."""
    toxic_set = set(toxic_words)

    def filter_confusable(batch: pa.RecordBatch) -> list:
        candidates = batch.filter(shares_toxic_ngram(batch["word"], toxic_words))
        is_non_toxic = [word not in toxic_set for word in objects(candidates["word"])]
        return candidates.filter(pa.array(is_non_toxic, pa.bool_())).columns

    ordinary_words = words.filter(col("ordinary") > 0).select("word", "ordinary")
    return map_batches(
        ordinary_words, "word", filter_confusable, "word string, ordinary bigint"
    )


def _most_frequent_words(words: DataFrame, count_col: str, limit: int) -> list[str]:
    return (
        words.orderBy(desc(count_col), "word")
        .limit(limit)
        .toArrow()["word"]
        .to_pylist()
    )


def _calibrate(
    examples: DataFrame, fold_dictionaries: list[Dictionaries]
) -> tuple[int, np.ndarray]:
    """Return the threshold and weights with the lowest log loss, using out-of-fold dictionaries."""

    def compute_savings(batch: pa.RecordBatch) -> zip:
        scorers = list(map(WindowScorer, fold_dictionaries))
        rows = []
        for toxic, fold, normalized in zip(*map(objects, batch.columns), strict=True):
            savings = scorers[fold].savings(normalized)
            rows.extend(
                (t, toxic, *_max_passage_savings(savings, t))
                for t in SAVINGS_THRESHOLDS
            )
        return zip(*rows, strict=True)

    # Windows and bytes per passage are bounded, so the histogram is safe to collect.
    savings_df = map_batches(
        examples, "plain", compute_savings, "threshold int, toxic int, saved int, n int"
    )
    histogram = savings_df.groupBy(savings_df.columns).count().toArrow()
    histogram = histogram.sort_by([(name, "ascending") for name in savings_df.columns])
    thresholds, toxic, bytes_saved, n_windows, counts = (
        column.to_numpy() for column in histogram
    )
    features = _build_features(bytes_saved, n_windows)
    fits = {
        threshold: _fit_logistic(features[mask], toxic[mask], counts[mask])
        for threshold in SAVINGS_THRESHOLDS
        for mask in [thresholds == threshold]
    }
    best_threshold = min(fits, key=lambda threshold: fits[threshold][0])
    return best_threshold, fits[best_threshold][1]


def _max_passage_savings(savings: np.ndarray, threshold: int) -> tuple[int, int]:
    """Return the maximum rolling sum of savings above the threshold, and its length in windows."""
    bytes_saved, length = _rolling_savings(savings, threshold)
    return int(bytes_saved.max()), length


def _rolling_savings(savings: np.ndarray, threshold: int) -> tuple[np.ndarray, int]:
    length = min(len(savings), PASSAGE_WINDOWS)
    prefix_sums = np.concatenate([[0], np.maximum(savings - threshold, 0).cumsum()])
    return prefix_sums[length:] - prefix_sums[:-length], length


def _build_features(bytes_saved: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
    """Build features: intercept, log savings, and log of savings scaled to full passage length."""
    scaled_savings = bytes_saved * PASSAGE_WINDOWS / n_windows
    return np.column_stack(
        [np.ones(len(bytes_saved)), np.log1p(bytes_saved), np.log1p(scaled_savings)]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a count-weighted, L2-regularized logistic regression and return its loss and weights."""
    weights = np.zeros(features.shape[1])
    ridge = _RIDGE * np.eye(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + ridge @ weights
        hessian = (features.T * (counts * probs * (1 - probs))) @ features + ridge
        weights -= np.linalg.solve(hessian, gradient)
    return counts @ np.logaddexp(0, (1 - 2 * labels) * (features @ weights)), weights
