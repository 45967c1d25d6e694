"""Test approximate and iterative algorithms against exact brute-force results."""

import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from dialwright.operators.similarity import (
    RECALL_AT_THRESHOLD,
    choose_lsh_bands,
    join_similar,
)
from dialwright.plans.deals import LOST, OPEN_STAGES, WON, stage_win_probability
from dialwright.queries import (
    accounts,
    call_sheets,
    call_sheets_sql,
    common_sql,
    deals,
    reports,
    reports_sql,
)
from dialwright.queries.parameters import AS_OF
from dialwright.sources.schemas import OPPORTUNITIES
from tests.compare import connect_duckdb
from tests.tables import create_export_df, create_df, values


@pytest.fixture(params=["awkward", "sf0.1"])
def data_dir(request, awkward_dir, data_root):
    return awkward_dir if request.param == "awkward" else f"{data_root}/{request.param}"


def run_sql(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql).fetchall()


def assert_quantile(estimate, group, quantile, rank_error):
    assert estimate in group
    assert sum(value < estimate for value in group) <= (quantile + rank_error) * len(
        group
    )
    assert sum(value <= estimate for value in group) >= (quantile - rank_error) * len(
        group
    )


def test_approx_accounts_reached_is_within_tolerance(spark, data_dir):
    exact = sorted(run_sql(data_dir, reports_sql.EXACT_ACCOUNTS_REACHED))
    estimated = sorted(reports.approx_accounts_reached(spark, data_dir).collect())
    for actual, expected in zip(estimated, exact, strict=True):
        assert actual[:3] == expected[:3]
        assert actual.accounts_reached == pytest.approx(expected[3], rel=0.05, abs=2)


def test_approx_deal_size_percentiles_are_within_rank_error(spark, data_dir):
    exact = sorted(run_sql(data_dir, reports_sql.SALE_SIZES))
    estimated = sorted(reports.approx_deal_size_percentiles(spark, data_dir).collect())
    for actual, (*key, sizes) in zip(estimated, exact, strict=True):
        assert actual[:3] == (*key, len(sizes))
        for estimate, quantile in zip(actual[3:], (0.5, 0.9, 0.99), strict=True):
            assert_quantile(estimate, sizes, quantile, 0.005)


def test_approx_tier_thresholds_are_within_rank_error(spark, data_dir):
    exact = sorted(run_sql(data_dir, call_sheets_sql.SCORES_BY_TERRITORY))
    estimated = sorted(call_sheets.approx_tier_thresholds(spark, data_dir).collect())
    for actual, (territory, scores) in zip(estimated, exact, strict=True):
        assert actual[:2] == (territory, len(scores))
        assert_quantile(actual.tier_1_threshold, scores, 0.9, 0.01)
        assert_quantile(actual.tier_2_threshold, scores, 0.5, 0.01)


def test_approx_most_contacted_accounts_finds_all_heavy_hitters(spark, data_dir):
    exact = dict(run_sql(data_dir, reports_sql.ACTIVITIES_PER_ACCOUNT))
    total = sum(exact.values())
    reported = reports.approx_most_contacted_accounts(spark, data_dir).collect()
    heavy_hitters = {
        account_id for account_id, count in exact.items() if count >= 0.003 * total
    }
    assert heavy_hitters and heavy_hitters <= {row.account_id for row in reported}
    for account_id, estimate, reported_total in reported:
        assert reported_total == total and exact[account_id] >= 0.002 * total
        assert estimate == pytest.approx(exact[account_id], abs=0.001 * total)


def brute_force_pairs(left, right):
    def get_trigrams(name):
        text = re.sub(r"[\W_]+", " ", (name or "").lower()).strip()
        return {text[start : start + 3] for start in range(len(text) - 2)}

    left, right = (
        [(key, get_trigrams(name)) for key, name in side] for side in (left, right)
    )
    pairs = {}
    for left_key, left_set in left:
        for right_key, right_set in right:
            shared = len(left_set & right_set)
            if (
                shared
                and (similarity := shared / (len(left_set) + len(right_set) - shared))
                >= 0.8
            ):
                pairs[left_key, right_key] = similarity
    return pairs


def assert_high_recall(matches_df, expected):
    rows = matches_df.collect()
    actual = {
        (left_key, right_key): similarity for left_key, right_key, similarity in rows
    }
    assert len(actual) == len(rows) and actual.items() <= expected.items()
    missed_scores = [expected[pair] for pair in expected.keys() - actual.keys()]
    assert 1 not in missed_scores
    assert len(missed_scores) <= 0.05 * sum(
        similarity < 1 for similarity in expected.values()
    )


@pytest.mark.parametrize("data_dir", ["awkward", "sf0.01"], indirect=True)
def test_similar_prospect_accounts_has_high_recall(spark, data_dir):
    expected = brute_force_pairs(
        run_sql(data_dir, "SELECT src_order, prospect_name FROM prospects"),
        run_sql(
            data_dir,
            f"SELECT account_id, account_name FROM ({common_sql.UNIQUE_ACCOUNTS})",
        ),
    )
    assert_high_recall(accounts.similar_prospect_accounts(spark, data_dir), expected)


def test_similarity_join_matches_names_exactly_at_threshold(spark):
    letters = "abcdefghijklmnopqrstuvwxyzé東𠀀"
    names = ["".join(random.Random(seed).sample(letters, 22)) for seed in range(400)]
    left = list(enumerate([*names, "abab", "aaa"]))
    right = list(enumerate([*(name[:18] for name in names), "baba", "AAAAA"]))
    expected = brute_force_pairs(left, right)
    assert Counter(expected.values()) == {0.8: 400, 1: 2}
    tables = create_df(spark, "a int, name string", left), create_df(
        spark, "b int, name string", right
    )
    assert_high_recall(join_similar(*tables, "name", 0.8), expected)


@pytest.mark.usefixtures("everything_is_large")
def test_similarity_join_keeps_recall_with_skewed_buckets_and_duplicate_names(spark):
    branches = [f"Harbor Glazing Company, branch {number * 37}" for number in range(40)]
    left = list(enumerate(branches + branches[:1] * 20))
    right = list(enumerate(branches))
    tables = create_df(spark, "a int, name string", left), create_df(
        spark, "b int, name string", right
    )
    assert_high_recall(
        join_similar(*tables, "name", 0.8), brute_force_pairs(left, right)
    )


@pytest.mark.parametrize("names", [0, 10**3, 10**6, 10**11])
def test_lsh_bands_meet_target_recall_at_any_input_size(names):
    num_bands, hashes_per_band = choose_lsh_bands(0.8, names)
    assert 1 - (1 - 0.8**hashes_per_band) ** num_bands >= RECALL_AT_THRESHOLD


def test_stage_win_probability_matches_transition_matrix_power(spark, data_dir):
    stages = [*OPEN_STAGES, WON, LOST]
    history = run_sql(
        data_dir,
        f"""SELECT opportunity_id, stage, territory FROM opportunities WHERE stage IN {stages}
        ORDER BY opportunity_id, modified_at, src_order""",
    )
    transition_counts = defaultdict(lambda: np.zeros((6, 6)))
    for (deal_id, source, territory), (next_deal_id, target, _) in pairwise(history):
        if (
            deal_id == next_deal_id
            and source != target
            and source in OPEN_STAGES
            and territory
        ):
            transition_counts[territory][
                stages.index(source), stages.index(target)
            ] += 1
    expected = {}
    for territory, counts in transition_counts.items():
        row_totals = counts.sum(axis=1)
        transition_matrix = (counts + np.diag(row_totals == 0)) / np.maximum(
            row_totals, 1
        )[:, None]
        win_probabilities = np.linalg.matrix_power(transition_matrix, 2**14)[
            :, stages.index(WON)
        ]
        for stage, count, probability in zip(
            stages, row_totals, win_probabilities, strict=True
        ):
            if count:
                expected[territory, stage] = count, pytest.approx(
                    probability, abs=1e-12
                )
    rows = deals.stage_win_probability(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in rows} == expected


def test_stages_in_closed_cycle_have_zero_win_probability(spark):
    stage_paths = [
        ["Prospecting", WON],
        ["Prospecting", "Proposal", "Negotiation", "Proposal"],
    ]
    history = [
        {
            "opportunity_id": deal_id,
            "stage": stage,
            "territory": "East",
            "modified_at": AS_OF,
        }
        for deal_id, stage_path in enumerate(stage_paths)
        for stage in stage_path
    ]
    probabilities_df = stage_win_probability(
        create_export_df(spark, OPPORTUNITIES, history)
    )
    expected = {"Prospecting": 0.5, "Proposal": 0, "Negotiation": 0}
    assert dict(values(probabilities_df, "stage", "win_probability")) == expected
