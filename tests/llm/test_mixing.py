"""Test source targets against iterative rebalancing, and how closely sampling meets them."""

import json
import math
import random
from collections import Counter
from fractions import Fraction
from hashlib import md5
from itertools import cycle

import pytest
from xxhash import xxh64_intdigest

from dialwright.llm import mixing, queries, queries_sql
from dialwright.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.compare import assert_matches_sql, connect_duckdb
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df_with_conflicting_columns,
    random_text,
)

DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"


def generate_skewed_rows():
    rng = random.Random(1)
    counts = {"web": 600, "Wiki": 60, "books": 4, "": 30, "ﬁ": 150, "😀": 90, None: 50}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(source, random_text(rng, rng.randint(1, 40))) for source in sources]
    rows += [
        *(("web", text) for text in EDGE_CASE_TEXTS),
        ("mute", None),
        ("web", random_text(rng, 3000)),
    ]
    return [
        (None, "web", "no id"),
        *((doc_id, *row) for doc_id, row in enumerate(rows)),
    ]


def compute_rebalanced_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([1, 2, 3])))
    targets = {}
    while True:
        size_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * size_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(
        create_df_with_conflicting_columns(
            spark, DOCUMENTS_SCHEMA, generate_skewed_rows()
        ),
        queries.MIX_RECIPE,
    ).collect()


def test_each_source_is_within_one_document_of_its_target(plan):
    sizes = Counter()
    for _, source, text in generate_skewed_rows():
        sizes[source] += len((text or "").encode().split())
    assert len(plan) == len(generate_skewed_rows())
    for source, target in compute_rebalanced_targets(sizes).items():
        source_rows = [row for row in plan if row.source == source]
        rate = Fraction(target, sizes[source] or 1)
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert all(row.target == pytest.approx(float(target)) for row in source_rows)
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows)


@pytest.mark.usefixtures("everything_is_large")
def test_mix_matches_plan_regardless_of_row_order_and_duplicates(spark, plan):
    input_df = create_df_with_conflicting_columns(
        spark,
        DOCUMENTS_SCHEMA,
        generate_skewed_rows()[::-1] + generate_skewed_rows()[:99],
    ).repartition(5)
    mixed_df = mix_sources(input_df, queries.MIX_RECIPE)
    assert mixed_df.columns == input_df.columns
    copies = Counter(row.doc_id for row in mixed_df.collect())
    assert copies == Counter({row.doc_id: row.copies for row in plan})


def test_mix_respects_named_weights_and_seed(spark):
    documents_df = create_df_with_conflicting_columns(
        spark, DOCUMENTS_SCHEMA, [(i, "abc"[i % 3], "two words") for i in range(300)]
    )
    first, second = (
        mix_sources(
            documents_df, MixConfig({"a": 1, "b": 4}, share=0.5, seed=seed)
        ).collect()
        for seed in (1, 2)
    )
    assert Counter(row.source for row in first) == {"a": 30, "b": 120}
    assert len(first) == len(second) and set(first) != set(second)


def test_sample_targets_match_sql(spark, sample_dir):
    actual_df = queries.source_mix(spark, sample_dir).select(
        "doc_id", "size", "source_size", "target"
    )
    assert_matches_sql(
        actual_df, queries_sql.SOURCE_TARGETS, connect_duckdb(sample_dir)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(
            create_df_with_conflicting_columns(spark, DOCUMENTS_SCHEMA, []),
            queries.MIX_RECIPE,
        ).collect()
        == []
    )


@pytest.mark.parametrize("arguments", [([],), ([1, -1],), ([1], -1), ([1], 1, 0)])
def test_rejects_invalid_mix_config(arguments):
    with pytest.raises(ValueError):
        MixConfig(*arguments)


def test_copy_counts_match_sequential_systematic_sampling(plan):
    texts = {doc_id: text for doc_id, _, text in generate_skewed_rows()}
    seed = queries.MIX_RECIPE.seed
    parts_per_copy = mixing._PARTS_PER_COPY

    def sort_key(row):
        text = texts[row.doc_id]
        fields = {"seed": seed, "doc_id": row.doc_id, "source": row.source}
        fields["text"] = None if text is None else md5(text.encode()).hexdigest()
        non_null_fields = {
            name: value for name, value in fields.items() if value is not None
        }
        serialized = json.dumps(non_null_fields, ensure_ascii=False, separators=",:")
        return row.size, md5(serialized.encode()).digest()

    for source in {row.source for row in plan}:
        offset_hash = xxh64_intdigest(seed.to_bytes(4, "little"), 42)
        offset_hash = (
            offset_hash
            if source is None
            else xxh64_intdigest(source.encode(), offset_hash)
        )
        prefix_sum = (
            int.from_bytes(offset_hash.to_bytes(8), signed=True) % parts_per_copy
        )
        for row in sorted((row for row in plan if row.source == source), key=sort_key):
            previous_sum = prefix_sum
            prefix_sum += round(row.target / (row.source_size or 1) * parts_per_copy)
            assert (
                row.copies
                == prefix_sum // parts_per_copy - previous_sum // parts_per_copy
            )
