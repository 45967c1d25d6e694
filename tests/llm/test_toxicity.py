"""Test the compression-based toxicity classifier. All texts and insults are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dialwright.llm import queries, toxicity
from dialwright.llm.compression_windows import (
    Dictionaries,
    WindowScorer,
    normalize_words,
    shares_toxic_ngram,
)
from dialwright.llm.toxicity import (
    PASSAGE_WINDOWS,
    drop_toxic_documents,
    fit_toxicity_model,
    load_toxicity_model,
    save_toxicity_model,
    score_toxicity,
    find_toxic_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df_with_conflicting_columns,
    create_documents_df,
    random_text,
    random_words,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["grumbox", "wartwhistle", "clodwick"]


def rude(draw, count):
    words = [*random_words(draw, count), *draw.choices(INSULTS, k=3)]
    return " ".join(draw.sample(words, len(words)))


def polite(draw, count):
    return f"{random_text(draw, count)} grumboxwood {random_text(draw, 3)}"


def fit(spark, examples):
    documents_df = create_documents_df(spark, enumerate(text for text, _ in examples))
    labels_df = create_df_with_conflicting_columns(
        spark, LABELS_SCHEMA, enumerate(label for _, label in examples)
    )
    return fit_toxicity_model(documents_df, labels_df)


def scores(spark, model, texts):
    documents_df = create_documents_df(spark, [(None, text) for text in texts])
    return [row.score for row in score_toxicity(documents_df, model).collect()]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    examples = [(rude(rng, rng.randint(5, 200)), 1) for _ in range(60)]
    examples += [(polite(rng, rng.randint(0, 400)), 0) for _ in range(300)]
    examples += [(f"{rude(rng, 40)} quixotry", 1)] * 200 + [
        (None, 0),
        ("", 1),
        ("odd", 7),
    ]
    return fit(spark, examples)


def test_classifies_held_out_sample_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    predictions = queries.toxicity_scores(spark, data_dir).toPandas()
    assert (
        len(predictions) == pq.read_metadata(f"{data_dir}/documents.parquet").num_rows
    )
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in predictions.doc_id
    ]
    assert (
        predictions.score.between(0, 1).all()
        and (predictions.predicted == (predictions.score >= 0.7)).all()
    )

    held_out = predictions[predictions.held_out].merge(
        pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    )
    positive_rate_by_label = held_out.predicted.groupby(held_out.toxic).mean()
    assert positive_rate_by_label[1] >= 0.85 and positive_rate_by_label[0] <= 0.01


def test_reloaded_model_gives_same_scores_and_filters_stream(spark, model, tmp_path):
    save_toxicity_model(spark, model, f"{tmp_path}/model")
    loaded_model = load_toxicity_model(spark, f"{tmp_path}/model")
    rng = random.Random(5)
    texts = [rude(rng, 30), polite(rng, 30), *EDGE_CASE_TEXTS]
    assert scores(spark, loaded_model, texts) == scores(spark, model, texts)

    create_documents_df(spark, enumerate(texts[:2])).write.parquet(
        f"{tmp_path}/landing"
    )
    stream_df = spark.readStream.schema("doc_id bigint, text string").parquet(
        f"{tmp_path}/landing"
    )
    writer = drop_toxic_documents(stream_df, loaded_model).writeStream.trigger(
        availableNow=True
    )
    writer.start(
        f"{tmp_path}/kept", checkpointLocation=f"{tmp_path}/state"
    ).awaitTermination()
    assert [row.doc_id for row in spark.read.parquet(f"{tmp_path}/kept").collect()] == [
        1
    ]


def test_loading_missing_or_outdated_model_raises(spark, model, tmp_path, monkeypatch):
    with pytest.raises(FileNotFoundError):
        load_toxicity_model(spark, f"{tmp_path}/model")
    save_toxicity_model(spark, model, f"{tmp_path}/model")
    monkeypatch.setattr(toxicity, "_GEOMETRY", [1, 1, 1, 1])
    with pytest.raises(ValueError, match="other windows"):
        load_toxicity_model(spark, f"{tmp_path}/model")


def test_held_out_labels_are_excluded_from_training(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        queries, "fit_toxicity_model", lambda _, labels_df: labels_df.collect()
    )
    ids = range(60)
    create_documents_df(spark, [(doc_id, "text") for doc_id in ids]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_df_with_conflicting_columns(
        spark, LABELS_SCHEMA, [(doc_id, 1) for doc_id in ids]
    ).write.parquet(f"{tmp_path}/labels.parquet")
    training_ids = {row.doc_id for row in queries.toxicity_model(spark, str(tmp_path))}
    assert training_ids == {
        doc_id for doc_id in ids if zlib.crc32(b"%d" % doc_id) % 3 != 1
    }


def test_dictionaries_contain_class_specific_words(model):
    toxic_words, non_toxic_words = (
        set(content.decode().split()) for content in model.dictionaries
    )
    assert toxic_words - non_toxic_words == set(INSULTS)
    assert non_toxic_words == {"grumboxwood"}


def test_detects_toxic_passage_at_either_end_of_long_text(spark, model):
    rng = random.Random(2)
    long_text = polite(rng, 30_000)
    passage = rude(rng, 20).upper().replace(" ", "… ")
    clean_score, *toxic_scores = scores(
        spark, model, [long_text, f"{passage} {long_text}", f"{long_text} {passage}"]
    )
    assert clean_score < 0.1 and min(toxic_scores) > 0.9


def test_passage_offsets_refer_to_original_text(spark, model):
    rng = random.Random(7)
    # Include letters whose byte length changes when lowercased, and non-word symbols.
    clean_texts = [
        f"İȺẞ 😀 — {random_text(rng, 600)}".replace(" ", " … ", 200) for _ in range(2)
    ]
    toxic_phrases = [
        "CLODWICK», wartwhistle",
        "Wartwhistle!\n\nClodwick",
        "clodwick-wartwhistle",
    ]
    text = "«" + " ".join(
        [
            toxic_phrases[0],
            clean_texts[0],
            toxic_phrases[1],
            clean_texts[1],
            toxic_phrases[2],
        ]
    )
    passages = find_toxic_passages(
        create_documents_df(spark, [(1, text), (2, clean_texts[0])]), model
    ).collect()
    assert (passages[0].start, passages[-1].end) == (1, len(text))
    for row, phrase in zip(passages, toxic_phrases, strict=True):
        assert row.doc_id == 1 and row.passage == text[row.start : row.end]
        assert phrase in row.passage and len(row.passage) < 300
        assert not f" {text}"[row.start].isalnum() and not f"{text} "[row.end].isalnum()


@pytest.mark.parametrize("toxic_from", [0, 0.7])
def test_max_passage_score_equals_document_score(spark, model, toxic_from):
    rng = random.Random(8)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(rng, count)
            for generate_text in (rude, polite)
            for count in (0, 40, 4000)
        ),
    ]
    max_scores = {}
    for row in find_toxic_passages(
        create_documents_df(spark, enumerate(texts)), model, toxic_from
    ).collect():
        max_scores[row.doc_id] = max(row.score, max_scores.get(row.doc_id, 0))
    document_scores = enumerate(scores(spark, model, texts))
    assert max_scores and max_scores == pytest.approx(
        {doc_id: score for doc_id, score in document_scores if score >= toxic_from}
    )


def test_passage_search_handles_duplicates_null_ids_and_empty_input(spark, model):
    documents_df = create_documents_df(spark, [(None, " ".join(INSULTS))] * 2)
    assert [
        row.doc_id for row in find_toxic_passages(documents_df, model).collect()
    ] == [None, None]
    assert find_toxic_passages(documents_df.limit(0), model).isEmpty()


def test_score_is_based_on_most_toxic_consecutive_windows(spark, model):
    rng = random.Random(3)
    scorer = WindowScorer(model.dictionaries)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(rude(rng, count) for count in (0, 30, 300, 3000)),
    ]

    def compute_reference_score(text):
        (normalized,) = normalize_words(pa.array([text or ""]))
        excess_savings = [
            max(bytes_saved - model.threshold, 0)
            for bytes_saved in scorer.savings(normalized)
        ]
        max_excess = max(
            sum(excess_savings[i : i + PASSAGE_WINDOWS])
            for i in range(len(excess_savings))
        )
        scaled_excess = max_excess * max(PASSAGE_WINDOWS / len(excess_savings), 1)
        return 1 / (
            1
            + np.exp(
                -model.weights @ [1, np.log1p(max_excess), np.log1p(scaled_excess)]
            )
        )

    assert scores(spark, model, texts) == pytest.approx(
        list(map(compute_reference_score, texts))
    )


def test_toxic_word_saves_bytes_at_any_offset_but_lookalike_does_not():
    scorer = WindowScorer(Dictionaries.of(INSULTS, ["grumboxwood"]))
    filler = random_text(random.Random(4), 60).encode()

    def compute_savings(word):
        texts = (
            b" ".join([filler[:offset], word, filler[offset:]]) for offset in range(200)
        )
        return [scorer.savings(text).max() for text in texts]

    assert (
        min(compute_savings(b"clodwick")) > 5
        and min(compute_savings(b"wartwhistle")) > 5
    )
    assert max(compute_savings(b"grumboxwood")) == 0
    # Only the trailing space distinguishes this word from the non-toxic "grumboxwood".
    assert np.median(compute_savings(b"grumbox")) == 1


def test_toxic_ngram_match_requires_six_consecutive_bytes():
    candidates = ["grumb", "agrumb", "umbox", "umboxy", "whistler", "é", "clod", "wick"]
    match_mask = shares_toxic_ngram(pa.array(candidates), INSULTS)
    assert list(np.array(candidates)[match_mask]) == ["grumb", "umbox", "whistler"]


def test_filter_drops_toxic_documents_and_preserves_columns(spark, model):
    rng = random.Random(5)
    clean_text = polite(rng, 80)
    input_df = create_documents_df(
        spark, [(1, clean_text), (1, clean_text), (2, rude(rng, 80)), (None, None)]
    )
    filtered_df = drop_toxic_documents(input_df, model)
    assert filtered_df.columns == input_df.columns
    assert [row.doc_id for row in filtered_df.collect()] == [1, 1, None]


@pytest.mark.parametrize(("labels", "about"), [([], 0.5), ([0] * 30, 0), ([1] * 30, 1)])
def test_scores_are_constant_when_a_class_is_missing(spark, caplog, labels, about):
    rng = random.Random(6)
    fitted_model = fit(spark, [(rude(rng, 20), label) for label in labels])
    assert scores(spark, fitted_model, [None, rude(rng, 20)]) == pytest.approx(
        [about] * 2, abs=0.05
    )
    assert "both labels" in caplog.text


def test_empty_input_returns_no_rows(spark, model):
    assert scores(spark, model, []) == []
