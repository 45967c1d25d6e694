"""Test the filtered containment join against a brute-force scan of all block-template pairs."""

import random
import re
from fractions import Fraction
from itertools import pairwise

import pytest

from dialwright.llm import queries, queries_sql
from dialwright.llm.license_scan import scan_licenses
from dialwright.llm.license_templates import Template
from tests.compare import assert_matches_sql, connect_duckdb
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, random_text

# Synthetic license mentions and near misses.
LICENSE_MENTIONS = [
    "MIT License",
    "the mit-LICENSE, the Apache\n\nLicense. mit license mit license",
    "GNU General. Public\nLicense",
    "general public, and public license",
    "license mit; submit license; mit licenses; mité license; mit_license",
    "ends with mit",
    "license starts this one",
]


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_filters_preserve_all_matching_blocks(spark, threshold):
    rng = random.Random(1)

    def random_phrase(min_words, max_words):
        return rng.choices("abcdefg", range(1, 8), k=rng.randint(min_words, max_words))

    templates = [random_phrase(2, 14) for _ in range(15)]
    texts = [
        [
            ["so", *random_phrase(0, 30), *rng.choice([[], *templates]), "on"]
            for _ in range(4)
        ]
        for _ in range(60)
    ]
    expected = []
    for doc_id, blocks in enumerate(texts):
        for block_index, block in enumerate(blocks):
            for template_index, template in enumerate(templates):
                template_bigrams = set(pairwise(template))
                containment = Fraction(
                    len(template_bigrams.intersection(pairwise(block))),
                    len(template_bigrams),
                )
                if containment >= Fraction(str(threshold)):
                    start = sum(map(len, blocks[:block_index]))
                    expected.append(
                        (
                            doc_id,
                            start,
                            len(block),
                            template_index,
                            "any",
                            float(containment),
                        )
                    )

    rows = enumerate(".\n".join(map(" ".join, blocks)) for blocks in texts)
    license_templates = [Template("any", " ".join(template)) for template in templates]
    actual = scan_licenses(
        create_documents_df(spark, rows), license_templates, threshold
    ).collect()
    assert expected
    assert (
        sorted((row.doc_id, *match[:5]) for row in actual for match in row.matches)
        == expected
    )


def assert_names_match_sql(spark, data_dir):
    result_df = queries.license_matches(spark, data_dir).drop("labels", "score")
    assert_matches_sql(result_df, queries_sql.LICENSE_NAMES, connect_duckdb(data_dir))


def test_license_names_in_sample_documents_match_sql(spark, sample_dir):
    assert_names_match_sql(spark, sample_dir)


def test_license_names_in_edge_case_documents_match_sql(spark, tmp_path):
    texts = [
        *LICENSE_MENTIONS,
        *EDGE_CASE_TEXTS,
        random_text(random.Random(2), 50_000) + " apache license",
    ]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_names_match_sql(spark, str(tmp_path))


def test_license_name_positions_match_linear_scan(spark, tmp_path):
    rng = random.Random(3)
    fragments = [*"MIT apache General public License license é".split(), *"   .\n_"]
    texts = [
        "".join(f"{fragment} " for fragment in rng.choices(fragments, k=40))
        for _ in range(200)
    ]
    texts += [*LICENSE_MENTIONS, *EDGE_CASE_TEXTS]
    names = {
        "mit": "mit license",
        "apache": "apache license",
        "gpl": "general public license",
    }

    def scan_words(text):
        words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        matches = {
            i: label
            for i in range(len(words))
            for label, name in names.items()
            if words[i : i + name.count(" ") + 1] == name.encode().split()
        }
        position_bounds = min(matches, default=None), max(matches, default=None)
        return (
            len(words),
            len(matches),
            *position_bounds,
            ",".join(sorted(set(matches.values()))),
        )

    create_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = queries.license_matches(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row[1:6] for row in rows] == list(map(scan_words, texts))


def test_detects_reworded_line_wrapped_notice_in_every_row(spark):
    notice = (
        "Some code.\n\n# Redistribution and use in source and binary forms, with or\n"
        "# without changes, are permitted provided that the following conditions are met:"
    )
    actual = scan_licenses(
        create_documents_df(spark, [(1, notice), (1, notice), (None, notice)])
    ).collect()
    assert len(actual) == 3
    for row in actual:
        (match,) = row.matches
        assert (match.label, match.block_start) == (
            "bsd",
            2,
        ) and 0.8 <= match.containment < 1


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "options", [{"threshold": 0}, {"templates": [Template("one", "word")]}]
)
def test_rejects_invalid_parameters(spark, options):
    with pytest.raises(ValueError):
        scan_licenses(create_documents_df(spark, []), **options)
