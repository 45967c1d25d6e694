"""Tests comparing byte-level BPE with tiktoken and the tokenizers library on full texts."""

import base64
import os
import random
import sys
from hashlib import sha256
from itertools import batched, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dialwright.llm import byte_bpe, queries
from dialwright.llm.byte_bpe import (
    Encoder,
    Vocabulary,
    decode_documents,
    encode_documents,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, random_text
from tests.tables import create_df

# Pre-tokenization regex used with the rank file.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], byte_bpe.DEFAULT_RANK_FILE)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


def test_edge_case_documents_round_trip(spark, vocabulary, expected_ids):
    texts = [*EDGE_CASE_TEXTS, random_text(random.Random(1), 400_000)]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    encoded_table = encode_documents(
        create_documents_df(spark, rows), vocabulary, offsets=False
    ).toArrow()
    assert encoded_table["ids"].to_pylist() == [
        expected_ids(text or "") for _, text in rows
    ]
    decoded_df = decode_documents(
        spark.createDataFrame(encoded_table), vocabulary
    ).select("doc_id", "text")
    assert decoded_df.collect() == [(doc_id, text or "") for doc_id, text in rows]


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.text(" \n\t\r\x1c\x85\xa0\u3000'stlA9²٣.!é\u0301東😀"), max_size=4
    )
)
def test_arbitrary_texts_match_tiktoken(encoder, expected_ids, texts):
    actual = encoder.encode(pa.array(texts, pa.string()))
    assert actual.to_pylist() == list(map(expected_ids, texts))


def test_all_unicode_letters_and_ascii_pairs_match_tiktoken(encoder, expected_ids):
    letters = filter(str.isalpha, map(chr, range(sys.maxunicode + 1)))
    texts = [" é" + "".join(batch) for batch in batched(letters, 8)]
    texts += [
        f"a{chr(first)}{chr(second)}s"
        for first, second in product(range(128), repeat=2)
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


def test_cache_eviction_does_not_change_token_ids(encoder, expected_ids, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_MEMO_BYTES", 0)
    for text in ("old words and new", "new words and old"):
        assert encoder.encode(pa.array([text])).to_pylist() == [expected_ids(text)]


def test_offsets_match_tokenizers_library(spark, vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    for row in encode_documents(
        create_documents_df(spark, enumerate(EDGE_CASE_TEXTS)), vocabulary
    ).collect():
        offsets = tokenizer.encode(EDGE_CASE_TEXTS[row.doc_id] or "").offsets
        assert list(zip(row.starts, row.ends, strict=True)) == offsets
        assert row.n_tokens == len(offsets)


def test_decode_preserves_bytes_of_partial_utf8_sequence(
    spark, vocabulary, expected_ids
):
    ids = expected_ids("a😀")
    rows = [(1, ids), (2, ids[:-1]), (3, ids[-1:]), (4, None), (5, [None, ids[0]])]
    decoded_df = decode_documents(
        create_df(spark, "doc_id bigint, ids array<int>", rows), vocabulary
    )
    full, head, tail, null_array, null_element = decoded_df.collect()
    assert head.decoded + tail.decoded == full.decoded == "a😀".encode()
    assert (full.text, head.text, null_array.text, null_element.text) == (
        "a😀",
        "a\ufffd",
        "",
        "a",
    )


def test_unknown_token_id_raises(vocabulary):
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([[len(vocabulary.tokens)]]))


def test_rank_file_must_cover_all_bytes(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\nYg== 1\n")
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary.from_ranks(f"{tmp_path}/ranks")


def test_sample_document_digests_match_reference(spark, sample_dir, expected_ids):
    def build_expected_row(text):
        ids = expected_ids(text)
        parts = " ".join(map(str, ids)), text
        return (
            len(ids),
            *(sha256(part.encode()).hexdigest() for part in parts),
            len(text),
        )

    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    actual = {
        row.doc_id: row[1:]
        for row in queries.token_round_trips(spark, sample_dir).collect()
    }
    assert actual == {
        row["doc_id"]: build_expected_row(row["text"] or "") for row in rows
    }


def test_empty_input_returns_no_rows(spark, vocabulary):
    encoded_df = encode_documents(create_documents_df(spark, []), vocabulary)
    assert decode_documents(encoded_df, vocabulary).collect() == []
