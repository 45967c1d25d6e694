"""Test the byte network's numerical correctness and the classifier's held-out accuracy."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dialwright.llm import byte_network, quality, queries
from dialwright.llm.quality import fit_quality_model, filter_by_quality, score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df_with_conflicting_columns,
    create_documents_df,
    random_text,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_low_quality_text(rng, count):
    """Return ``7 * count`` random symbols, digits and spaces."""
    return "".join(rng.choices("#$%&*0123456789 ", k=7 * count))


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    good_texts = [random_text(rng, rng.randint(20, 150)) for _ in range(40)]
    bad_texts = [
        random_text(rng, rng.randint(0, 50)) + generate_low_quality_text(rng, 60)
        for _ in range(40)
    ]
    return byte_network.train(
        pa.array(bad_texts + good_texts), np.repeat([0, 1], 40), steps=40, seed=0
    )


@pytest.fixture
def examples_only(monkeypatch):
    """Stub out training so that fitting returns the (text, label) training examples."""

    def fake_train(texts, labels, *_):
        return list(zip(texts.to_pylist(), labels.tolist(), strict=True))

    monkeypatch.setattr(quality, "train", fake_train)


def test_classifies_held_out_sample_documents(spark, sample_dir):
    scores = queries.quality_scores(spark, sample_dir).toPandas()
    assert len(scores) == pq.read_metadata(f"{sample_dir}/documents.parquet").num_rows
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.7)).all()
    )

    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    held_out = scores[scores.held_out].merge(labels)
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().mean() >= 0.9


@pytest.mark.usefixtures("examples_only")
def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    ids = range(60)
    create_documents_df(spark, [(doc_id, str(doc_id)) for doc_id in ids]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_df_with_conflicting_columns(
        spark, LABELS_SCHEMA, [(doc_id, 1) for doc_id in ids]
    ).write.parquet(f"{tmp_path}/labels.parquet")
    expected = [
        (str(doc_id), 1) for doc_id in ids if zlib.crc32(b"%d" % doc_id) % 4 != 2
    ]
    assert queries.quality_model(spark, str(tmp_path)) == expected


@pytest.mark.usefixtures("examples_only")
def test_training_ignores_invalid_and_conflicting_labels(spark):
    documents_df = create_documents_df(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "torn"), (4, "odd"), (None, "x")]
    )
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, None),
        (4, 7),
        (None, 1),
        (9, 1),
    ]
    assert fit_quality_model(
        documents_df, create_df_with_conflicting_columns(spark, LABELS_SCHEMA, labels)
    ) == [("a", 1), ("", 0)]


@pytest.mark.usefixtures("examples_only")
def test_training_sample_is_bounded_and_deterministic(spark):
    documents_df = create_documents_df(spark, [(i, str(i)) for i in range(500)])
    labels_df = create_df_with_conflicting_columns(
        spark, LABELS_SCHEMA, [(i, i % 2) for i in range(500)]
    )
    sample = fit_quality_model(documents_df, labels_df, max_examples=30)
    assert len(sample) == 30
    assert sample == fit_quality_model(
        documents_df, labels_df.repartition(7), max_examples=30
    )


@pytest.mark.usefixtures("examples_only")
def test_byte_budget_limits_sample_without_length_bias(spark):
    documents_df = create_documents_df(
        spark, [(i, "x" * (20_000 if i % 2 else 10)) for i in range(400)]
    )
    labels_df = create_df_with_conflicting_columns(
        spark, LABELS_SCHEMA, [(i, i % 2) for i in range(400)]
    )
    sample = fit_quality_model(documents_df, labels_df, max_sample_bytes=1_000_000)
    assert 1_000_000 <= sum(len(text) for text, _ in sample) < 1_020_000
    assert 0.35 < np.mean([label for _, label in sample]) < 0.65


def test_learns_class_with_only_long_texts(spark):
    rng = random.Random(5)
    rows = [
        (i, random_text(rng, 2600) if i % 2 else generate_low_quality_text(rng, 50))
        for i in range(40)
    ]
    assert all(len(text) > 16_384 for _, text in rows[1::2])
    labels_df = create_df_with_conflicting_columns(
        spark, LABELS_SCHEMA, [(i, i % 2) for i in range(30)]
    )
    fitted_model = fit_quality_model(
        create_documents_df(spark, rows), labels_df, steps=25
    )
    filtered_df = filter_by_quality(create_documents_df(spark, rows[30:]), fitted_model)
    assert [row.doc_id for row in filtered_df.collect()] == list(range(31, 40, 2))


def test_predictions_match_reference_forward_pass(model):
    def encode_chunk(chunk):
        def get_ngram(end):
            return (bytes(5) + chunk)[end : end + 6]

        vectors = [model.embedding[256]] * 256
        for i, byte in enumerate(chunk):
            is_repeat = any(
                get_ngram(i) == get_ngram(j) for j in range(max(i - 24, 0), i)
            )
            vectors[i] = model.embedding[byte] + is_repeat * model.echo
        conv_outputs = [
            np.concatenate(vectors[i : i + 4]) @ model.filters for i in range(253)
        ]
        features = np.maximum(np.max(conv_outputs, axis=0) + model.filter_bias, 0)
        return np.tanh(features @ model.hidden + model.hidden_bias)

    def predict_probability(data):
        last_start = max(len(data) - 256, 0)
        chunk_vectors = [
            encode_chunk(data[start : start + 256])
            for start in [*range(0, last_start, 232), last_start]
        ]
        pooled = np.concatenate(
            [np.mean(chunk_vectors, axis=0), np.max(chunk_vectors, axis=0)]
        )
        return 1 / (1 + math.exp(-pooled @ model.output - model.output_bias[0]))

    rng = random.Random(6)
    texts = [
        "",
        "é",
        "again and " * 3,
        random_text(rng, 150),
        random_text(rng, 60) + generate_low_quality_text(rng, 9),
    ]
    expected = [predict_probability(text.encode()) for text in texts]
    assert byte_network.predict(model, pa.array(texts)) == pytest.approx(
        expected, rel=1e-4
    )


@pytest.mark.parametrize("chunks_traced", [2, 2048])
def test_gradients_match_finite_differences(monkeypatch, chunks_traced):
    monkeypatch.setattr(byte_network, "_CHUNKS_TRACED", chunks_traced)
    text_rng = random.Random(2)
    weight_rng = np.random.default_rng(2)
    initial_network = byte_network.init_network(weight_rng)
    network = byte_network.Network(
        *(values.astype(float) for values in initial_network)
    )
    texts = pa.array(
        [
            random_text(text_rng, 90),
            generate_low_quality_text(text_rng, 50),
            "again " * 9,
        ]
    )
    labels = np.array([1, 0, 0])
    gradients = byte_network.compute_gradients(network, texts, labels, np.ones(3))

    def compute_loss(name, values):
        probabilities = byte_network.predict(network._replace(**{name: values}), texts)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).sum()

    for name, values in network._asdict().items():
        step = 1e-7 * weight_rng.normal(size=values.shape)
        central_difference = (
            compute_loss(name, values + step) - compute_loss(name, values - step)
        ) / 2
        assert central_difference == pytest.approx(
            (getattr(gradients, name) * step).sum(), rel=1e-3
        )


@pytest.mark.parametrize("size", [0, 1, 256, 257, 488, 489, 100_000])
def test_chunks_overlap_and_cover_the_whole_text(size):
    starts, ends, _ = byte_network.chunk_spans(pa.array(["x" * size]))
    assert (starts[0], ends[-1]) == (0, size) and (starts[1:] < ends[:-1]).all()


def test_score_uses_full_text_and_is_independent_of_batch(spark, model):
    rng = random.Random(3)
    long_text = random_text(rng, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + generate_low_quality_text(rng, 20_000),
    ]
    rows = score_documents(
        create_documents_df(spark, [(None, text) for text in texts]), model
    ).collect()
    unbatched_scores = [
        byte_network.predict(model, pa.array([text or ""]))[0] for text in texts
    ]
    assert [row.score for row in rows] == pytest.approx(unbatched_scores, abs=1e-6)
    assert rows[-2].score > 0.9 and rows[-1].score < 0.1


def test_filter_drops_low_quality_documents_and_preserves_columns(spark, model):
    rng = random.Random(4)
    good_text = random_text(rng, 80)
    input_df = create_documents_df(
        spark,
        [
            (1, good_text),
            (1, good_text),
            (2, generate_low_quality_text(rng, 80)),
            (None, good_text),
        ],
    )
    filtered_df = filter_by_quality(input_df, model)
    assert filtered_df.columns == input_df.columns
    assert [row.doc_id for row in filtered_df.collect()] == [1, 1, None]


@pytest.mark.parametrize(("labels", "score"), [([], 1), ([(1, 1)], 1), ([(1, 0)], 0)])
def test_scores_are_constant_when_a_class_is_missing(spark, caplog, labels, score):
    documents_df = create_documents_df(spark, [(1, "a text"), (2, None)])
    fitted_model = fit_quality_model(
        documents_df, create_df_with_conflicting_columns(spark, LABELS_SCHEMA, labels)
    )
    assert [
        row.score for row in score_documents(documents_df, fitted_model).collect()
    ] == [score, score]
    assert "both labels" in caplog.text


def test_empty_input_returns_no_rows(spark, model):
    assert score_documents(create_documents_df(spark, []), model).collect() == []
