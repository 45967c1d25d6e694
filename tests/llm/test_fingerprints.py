"""Test piecewise hashing against a byte-by-byte reference and check its sensitivity to edits."""

import random
import string
from itertools import product

import pytest
from pyspark.sql.functions import col
from xxhash import xxh3_64_intdigest

from dialwright.llm.fingerprints import fingerprint, fingerprint_similarity
from dialwright.llm.words import HASH_MULTIPLIER
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, random_text
from tests.tables import create_df

BASE64_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"


def slow_fingerprint(text):
    data, block_size = (text or "").encode(), 2
    while 96 * block_size < len(data):
        block_size *= 2

    def compute_signature(size):
        chunks, start, window = [], 0, 0
        for end, byte in enumerate(data, 1):
            window = window >> 8 | byte << 56
            is_boundary = (
                window * int(HASH_MULTIPLIER) % 2**64 < 2**64 // size
                and end - start >= size // 4
            )
            if is_boundary or end - start == 4 * size or end == len(data):
                chunks.append(data[start:end])
                start = end
        return "".join(
            BASE64_ALPHABET[xxh3_64_intdigest(chunk) % 64] for chunk in chunks
        )

    return f"{block_size}:{compute_signature(block_size)}:{compute_signature(2 * block_size)}"


def reference_similarity(first, second):
    def parse_signatures(value):
        block_size, fine, coarse = value.split(":")
        return {int(block_size): fine, 2 * int(block_size): coarse}

    def compare_signatures(left, right):
        if not any(left[i : i + 4] in right for i in range(len(left) - 3)):
            return 0
        row = list(range(len(right) + 1))
        for left_char in left:
            prev_row, row = row, [row[0] + 1]
            for i, right_char in enumerate(right):
                row.append(
                    min(
                        row[-1] + 1,
                        prev_row[i + 1] + 1,
                        prev_row[i] + (left_char != right_char),
                    )
                )
        return 1 - row[-1] / max(len(left), len(right))

    first_sigs = parse_signatures(first)
    second_sigs = parse_signatures(second)
    scores = [
        compare_signatures(first_sigs[size], second_sigs[size])
        for size in first_sigs.keys() & second_sigs.keys()
    ]
    return 1 if first == second else max(scores, default=0)


def compute_similarities(spark, pairs):
    fingerprint_cols = (fingerprint(col(name)) for name in "ab")
    df = create_df(spark, "a string, b string", pairs).select(
        fingerprint_similarity(*fingerprint_cols)
    )
    return [value for (value,) in df.collect()]


def test_fingerprints_match_reference_over_full_text(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(random_text(rng, count) for count in (3, 27, 28, 400, 20_000)),
    ]
    df = create_documents_df(spark, [(None, text) for text in texts]).select(
        fingerprint(col("text"))
    )
    assert [value for (value,) in df.collect()] == list(map(slow_fingerprint, texts))


def test_similarity_uses_edit_distance_at_common_block_size(spark):
    text = random_text(random.Random(2), 2000)
    fingerprints = [
        slow_fingerprint(text[:size])
        for size in (0, 3, 1400, 1500, 1600, 3000, 3100, 9000)
    ]
    pairs = list(product(fingerprints, repeat=2))
    df = create_df(
        spark,
        "a string, b string",
        [*pairs, (None, fingerprints[2]), (fingerprints[2], None)],
    )
    actual = [
        value
        for (value,) in df.select(fingerprint_similarity(col("a"), col("b"))).collect()
    ]
    assert actual[:-2] == pytest.approx([reference_similarity(*pair) for pair in pairs])
    assert actual[-2:] == [None, None]


@pytest.mark.parametrize("count", [40, 500, 400_000])
def test_similarity_decreases_with_edit_size(spark, count):
    rng = random.Random(count)
    text = random_text(rng, count)
    other_text = random_text(rng, count)
    midpoint = len(text) // 2
    edits = [
        text,
        f"{text[:midpoint]} new {text[midpoint:]}",
        text[:midpoint] + other_text[midpoint:],
        other_text,
    ]
    identical, small_edit, half_replaced, unrelated = compute_similarities(
        spark, [(text, edit) for edit in edits]
    )
    assert (
        identical == 1
        and small_edit > 0.85
        and 0.3 < half_replaced < 0.7
        and unrelated == 0
    )


def test_empty_input_returns_no_rows(spark):
    assert compute_similarities(spark, []) == []
