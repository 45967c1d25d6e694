"""Test rule-based and model-based recommendations against the outreach experiment."""

import random
import shutil
from datetime import datetime, timedelta

import pytest

from dialwright.models.next_step import recommend_and_evaluate
from dialwright.plans.experiments import (
    CONTROL_ARM,
    TREATMENTS,
    get_completed_trials,
    score_trials_at_assignment,
)
from dialwright.queries import leads, leads_sql
from dialwright.queries.common_sql import VALID_ACTIVITIES
from dialwright.queries.parameters import LAST_MONTH
from dialwright.sources.exports import read_tables
from dialwright.sources.schemas import ACCOUNTS, ACTIVITIES, OUTREACH_TRIALS, SALES_LOG
from tests.compare import assert_matches_sql, connect_duckdb
from tests.tables import create_export_df, values, write_export


def assert_trial_results_match_sql(spark, data_dir):
    actual_df = leads.next_action_trial_results(spark, str(data_dir))
    assert_matches_sql(actual_df, leads_sql.TRIAL_RESULTS, connect_duckdb(data_dir))


def test_trial_results_match_sql_on_sample_data(spark, data_root):
    assert_trial_results_match_sql(spark, f"{data_root}/sf0.01")


@pytest.mark.usefixtures("either_size")
def test_trial_results_match_sql_at_activity_time_boundaries(
    spark, awkward_dir, tmp_path
):
    rng = random.Random(1)
    data_dir = shutil.copytree(awkward_dir, tmp_path / "tables")
    sql = f"SELECT account_id, activity_time FROM ({VALID_ACTIVITIES}) ORDER BY ALL"
    events = [
        row
        for row in connect_duckdb(awkward_dir).sql(sql).fetchall()
        if row[1].year < 9000
    ]
    trials = [
        {
            "trial_id": trial_id,
            "account_id": rng.choice([account_id, account_id, account_id, None, -99]),
            "assigned_at": activity_time
            + timedelta(rng.choice([0, 0, 1e-5, 14, 15, 31])),
            "step": rng.choice([CONTROL_ARM, *TREATMENTS, "call", None]),
            "converted": rng.choice([True, False, False, None]),
        }
        for trial_id, (account_id, activity_time) in enumerate(
            rng.choices(events, k=600)
        )
    ]
    write_export(data_dir, OUTREACH_TRIALS, trials + trials[:50])
    assert_trial_results_match_sql(spark, data_dir)


def test_trial_scoring_uses_only_activities_strictly_before_assignment(spark):
    dates = [
        "2026-03-01",
        "2026-03-01",
        "2026-03-04 09:00:00",
        "2026-03-05",
        "03/02/2026",
    ]
    activities = [
        dict(account_id=1, activity_id=1, activity_date=text) for text in dates
    ]
    times = [
        datetime(2026, 3, 1),
        datetime(2026, 3, 4, 9),
        datetime(2026, 3, 4, 9, 0, 1),
    ]
    base_trial = dict(account_id=1, step=CONTROL_ARM, converted=True)
    trials = [
        dict(base_trial, trial_id=i, assigned_at=time) for i, time in enumerate(times)
    ]
    scored_df = score_trials_at_assignment(
        get_completed_trials(create_export_df(spark, OUTREACH_TRIALS, trials)),
        create_export_df(spark, ACCOUNTS, [{"account_id": 1}]),
        create_export_df(spark, ACTIVITIES, activities),
    )
    assert values(scored_df, "total_interactions", "last_contact") == [
        (0, None),
        (2, times[0]),
        (3, times[1]),
    ]


def test_recommendations_achieve_predicted_uplift_on_holdout_trials(spark, data_root):
    exports = ACCOUNTS, ACTIVITIES, SALES_LOG, OUTREACH_TRIALS
    tables = read_tables(spark, f"{data_root}/sf0.1", *exports)
    result = recommend_and_evaluate(*tables, LAST_MONTH)
    pdf = (
        tables[-1].toPandas().drop_duplicates().dropna().merge(result.advice.toPandas())
    )
    pdf = pdf[
        (pdf.assigned_at >= str(LAST_MONTH)) & pdf.step.isin([CONTROL_ARM, *TREATMENTS])
    ]
    converted = pdf.converted.astype(bool)

    arm_rates = converted.groupby(pdf.step).mean()
    policy_rate = converted[pdf.step == pdf.next_action].mean()
    uplifts = (
        policy_rate - arm_rates[CONTROL_ARM],
        policy_rate - arm_rates[list(TREATMENTS)].max(),
    )
    assert tuple(result.held_out) == pytest.approx(
        (len(pdf), *uplifts, pdf.uplift.mean())
    )
    assert min(uplifts) >= 0.07 and abs(uplifts[0] - pdf.uplift.mean()) <= 0.05

    likelihoods = (
        pdf[f"likelihood_{arm.lower()}"] * (pdf.step == arm) for arm in arm_rates.index
    )
    ranks = sum(likelihoods).rank()
    assert 0.5 + (ranks[converted].mean() - ranks[~converted].mean()) / len(pdf) >= 0.65
