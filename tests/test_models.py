"""Test the ML models for holdout accuracy, data leakage and recovery of simulated effects."""

import math
import random
import shutil
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from dialwright.models import coaching, next_step
from dialwright.models.account_forecasts import (
    forecast_account_value,
    predict_conversion,
    train_and_predict_conversion,
)
from dialwright.models.revenue_forecast import forecast_revenue
from dialwright.models.score_weights import fit_score_weights
from dialwright.models.segments import assign_segments
from dialwright.models.training import fit_model, traits
from dialwright.plans.scores import COMPONENT_SCORES
from dialwright.queries import models
from dialwright.queries.models_sql import (
    ACCOUNT_OUTCOMES,
    DEAL_OUTCOMES,
    JANUARY_DAILY_MEANS,
    SCORES_AND_OUTCOMES,
    TERRITORY_OUTCOMES,
)
from dialwright.queries.parameters import LAST_MONTH, TODAY
from dialwright.sources.exports import read_tables
from dialwright.sources.schemas import (
    ACCOUNTS,
    ACTIVITIES,
    OPPORTUNITIES,
    OUTREACH_TRIALS,
    SALES_LOG,
)
from tests.compare import assert_matches_sql, connect_duckdb
from tests.tables import create_export_df, create_df, values

SCORES_SCHEMA = ", ".join(f"{name} double" for name in COMPONENT_SCORES)

# Maps each forecast query to (prediction columns, reference SQL for other columns, cutoff date).
FORECASTS = {
    models.conversion_likelihood: (["likelihood"], ACCOUNT_OUTCOMES, "2026-02-01"),
    models.account_value_forecast: (
        ["predicted_revenue"],
        ACCOUNT_OUTCOMES,
        "2026-02-01",
    ),
    models.revenue_forecast: (["forecast_revenue"], TERRITORY_OUTCOMES, "2026-02-01"),
    models.deal_win_forecast: (
        ["win_probability", "expected_amount"],
        DEAL_OUTCOMES,
        "2026-01-01",
    ),
}


@pytest.fixture
def large_dir(data_root):
    return f"{data_root}/sf0.1"


def area_under_roc(scores, labels):
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


def copy_tables_before(data_dir, output_dir, cutoff):
    """Copy the accounts table in full and only the event rows dated before the cutoff."""
    shutil.copy(f"{data_dir}/accounts.parquet", output_dir)
    time_cols = dict(
        sales_log="call_date", activities="activity_date", opportunities="modified_at"
    )
    for name, time_col in time_cols.items():
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        filtered_table = table.filter(pc.less(table[time_col].cast("string"), cutoff))
        pq.write_table(filtered_table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("query", FORECASTS, ids=lambda query: query.__name__)
def test_forecasts_handle_edge_cases_without_data_leakage(
    spark, awkward_dir, tmp_path, query
):
    prediction_cols, outcomes_sql, cutoff = FORECASTS[query]
    forecast_df = query(spark, awkward_dir)
    actuals_df = forecast_df.drop(*prediction_cols)
    sql = f"SELECT {', '.join(actuals_df.columns)} FROM ({outcomes_sql})"
    assert_matches_sql(actuals_df, sql, connect_duckdb(awkward_dir))

    predictions = values(forecast_df, prediction_cols[0])
    assert all(0 <= value < math.inf for value in predictions)
    point_in_time_df = query(spark, copy_tables_before(awkward_dir, tmp_path, cutoff))
    assert values(point_in_time_df, prediction_cols[0]) == pytest.approx(
        predictions, rel=1e-8
    )


@pytest.mark.parametrize(
    "query",
    [
        models.account_value_forecast,
        models.account_segments,
        models.rep_coaching_advice,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0


def test_conversion_model_is_accurate_and_consistent_after_reload(
    spark, large_dir, tmp_path
):
    args = (*read_tables(spark, large_dir, ACCOUNTS, ACTIVITIES, SALES_LOG), LAST_MONTH)
    trained_pdf, reloaded_pdf = (
        predict_fn(*args, f"{tmp_path}/model").orderBy("account_id").toPandas()
        for predict_fn in (train_and_predict_conversion, predict_conversion)
    )
    assert area_under_roc(trained_pdf.likelihood, trained_pdf.converted) >= 0.68
    assert trained_pdf.likelihood.mean() == pytest.approx(
        trained_pdf.converted.mean(), rel=0.3
    )
    assert np.allclose(trained_pdf.likelihood, reloaded_pdf.likelihood)


def test_top_predicted_quintile_captures_half_of_revenue(spark, large_dir):
    pdf = models.account_value_forecast(spark, large_dir).toPandas().astype(float)
    total = pdf.actual_revenue.sum()
    assert (
        pdf.nlargest(len(pdf) // 5, "predicted_revenue").actual_revenue.sum()
        >= total / 2
    )
    assert pdf.predicted_revenue.sum() == pytest.approx(total, rel=0.25)


def test_deal_model_outperforms_win_rate_baseline(spark, large_dir):
    pdf = models.deal_win_forecast(spark, large_dir).where("won IS NOT NULL").toPandas()
    assert area_under_roc(pdf.win_probability, pdf.won) >= 0.66
    assert ((pdf.win_probability - pdf.won) ** 2).mean() < pdf.won.var(ddof=0)


def test_revenue_forecast_outperforms_previous_month_daily_mean(spark, large_dir):
    pdf = models.revenue_forecast(spark, large_dir).toPandas()
    january_means = connect_duckdb(large_dir).sql(JANUARY_DAILY_MEANS)
    baseline = pdf.territory.map(dict(january_means.fetchall())).fillna(0)
    actual = pdf.actual_revenue.astype(float)
    assert (pdf.forecast_revenue - actual).abs().sum() <= 0.8 * (
        baseline - actual
    ).abs().sum()
    assert pdf.forecast_revenue.sum() == pytest.approx(actual.sum(), rel=0.2)


def test_revenue_forecast_extrapolates_linear_trend_with_weekly_seasonality(spark):
    mondays = [
        date(2026, 1, 26) - timedelta(weeks=weeks_ago) for weeks_ago in range(10)
    ]
    sales = [
        {
            "territory": "East",
            "call_date": str(day),
            "revenue": Decimal(1000 - 10 * weeks_ago),
        }
        for weeks_ago, day in enumerate(mondays)
    ]
    forecast_df = forecast_revenue(
        create_export_df(spark, SALES_LOG, sales), LAST_MONTH
    )
    actual = values(
        forecast_df.where("forecast_revenue > 0"), "forecast_date", "forecast_revenue"
    )
    expected = {2: 1010, 9: 1020, 16: 1030, 23: 1040}
    assert {day.day: revenue for day, revenue in actual} == pytest.approx(expected)


def test_year_old_revenue_affects_territory_and_account_forecasts(spark):
    def run_forecasts(prior_year_revenue):
        bookings = [
            ("2025-01-06", prior_year_revenue),
            *((f"2026-01-2{n}", 50) for n in range(9)),
        ]
        sales = [
            {
                "territory": "East",
                "account_id": 1,
                "call_date": day,
                "revenue": Decimal(amount),
            }
            for day, amount in bookings
        ]
        sales += [{"call_date": f"2025-{month}-01"} for month in (10, 11, 12)]
        sales_df = create_export_df(spark, SALES_LOG, sales)
        accounts_df = create_export_df(spark, ACCOUNTS, [{"account_id": 1}])
        history = accounts_df, create_export_df(spark, ACTIVITIES, []), sales_df
        return (
            values(forecast_revenue(sales_df, LAST_MONTH), "forecast_revenue"),
            values(forecast_account_value(*history, LAST_MONTH), "predicted_revenue"),
        )

    assert all(
        low != high
        for low, high in zip(run_forecasts(1), run_forecasts(900), strict=True)
    )


def test_model_learns_rarest_category_of_high_cardinality_feature(spark):
    rows = [(f"kind {i}", i == 99) for i in range(100) for _ in range(200 - i)]
    train_df = create_df(spark, "kind string, sold boolean", rows).select(
        "*", traits("kind")
    )
    predictions_df = fit_model(train_df, [], col("sold")).transform(train_df.distinct())
    *others, (top_prediction, top_category) = values(
        predictions_df, "prediction", "kind"
    )
    assert top_category == "kind 99" and top_prediction > 3 * others[-1][0]


@pytest.mark.parametrize("tables", ["awkward", "sf0.1"])
def test_fitted_weights_match_newton_method_optimum(
    spark, awkward_dir, large_dir, tables
):
    data_dir = awkward_dir if tables == "awkward" else large_dir
    examples = connect_duckdb(data_dir).sql(SCORES_AND_OUTCOMES).fetchall()
    matrix = np.array([(1, *example) for example in examples], dtype=float)
    features = matrix[:, :4]
    labels = matrix[:, 4]
    l2_penalty = np.diag([0, 1, 1, 1])
    weights = np.zeros(4)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * probs * (1 - probs)) @ features + l2_penalty
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - labels) + l2_penalty @ weights
        )

    (row,) = models.fitted_score_weights(spark, data_dir).collect()
    assert row[:2] == (len(labels), labels.sum())
    assert row[2:] == pytest.approx(weights.tolist(), abs=1e-9)


def test_weights_are_null_for_single_class_input(spark):
    train_df = create_df(
        spark, f"{SCORES_SCHEMA}, label boolean", [(1, 2, 5, False), (3, 4, 5, False)]
    )
    assert fit_score_weights(train_df).first() == (2, 0, None, None, None, None)


def test_segments_have_low_within_cluster_variance(spark, large_dir):
    pdf = models.account_segments(spark, large_dir).toPandas()
    points = pdf[list(COMPONENT_SCORES)].to_numpy()
    centroids = pdf.groupby("segment")[list(COMPONENT_SCORES)].mean()
    sq_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(pdf)), pdf.segment - 1]
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.97
    assert (
        assigned_sq_distances.sum()
        <= 0.35 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("distinct", [1, 5])
def test_low_cardinality_input_gets_one_segment_per_distinct_point(spark, distinct):
    points = [(0, 0, 5), (0.01, 0, 5), (0, 0.01, 5), (10, 10, 8), (10, 9.99, 8)][
        :distinct
    ]
    segmented_df = assign_segments(
        create_df(spark, SCORES_SCHEMA, points + points[:1] * 500)
    )
    assert values(segmented_df.distinct(), "segment") == list(range(1, distinct + 1))


def test_next_step_recommends_meetings_for_large_accounts_and_emails_for_small(spark):
    rng = random.Random(6)
    sizes = {account: 2000.0 if account % 2 else 5.0 for account in range(800)}
    best_steps = {
        account: "Meeting" if size > 5 else "Email" for account, size in sizes.items()
    }
    activities, sales = [], []
    for account in sizes:
        for trial in range(1, 5):
            day = TODAY - timedelta(trial * next_step.TRIAL_DAYS)
            step = rng.choice([*next_step.TREATMENTS, "Note"])
            activities.append(
                dict(account_id=account, activity_type=step, activity_date=str(day))
            )
            if rng.random() < (0.5 if step == best_steps[account] else 0.1):
                sale_date = str(day + timedelta(10))
                sales.append(
                    dict(account_id=account, outcome="Converted", call_date=sale_date)
                )
    accounts = [
        {"account_id": account, "company_size": size} for account, size in sizes.items()
    ]

    advice_pdf = next_step.recommend_steps_from_logs(
        create_export_df(spark, ACCOUNTS, [*accounts, {}]),
        create_export_df(spark, ACTIVITIES, [*activities, {}]),
        create_export_df(spark, SALES_LOG, [*sales, {}]),
        TODAY,
        trials_per_account=4,
    ).toPandas()
    assert len(advice_pdf) == len(sizes)
    assert (
        advice_pdf.next_action == advice_pdf.account_id.map(best_steps)
    ).mean() > 0.95
    assert advice_pdf.uplift.mean() == pytest.approx(0.4, abs=0.1)


def test_learned_policy_outperforms_best_single_treatment_on_holdout_trials(
    spark, large_dir
):
    exports = ACCOUNTS, ACTIVITIES, SALES_LOG, OUTREACH_TRIALS
    *history, trials_df = read_tables(spark, large_dir, *exports)
    raw_advice_df = next_step.recommend_steps_from_experiment(
        *history, trials_df, date(2026, 1, 1)
    )
    advice_df = next_step.default_to_wait_without_uplift(raw_advice_df)
    holdout_df = trials_df.where(
        "assigned_at >= '2026-01-01' AND converted IS NOT NULL"
    )
    pdf = holdout_df.join(advice_df, "account_id").toPandas()
    best_arm_rate = max(
        pdf.converted[pdf.step == arm].mean() for arm in next_step.TREATMENTS
    )
    policy_rate = pdf.converted[pdf.step == pdf.next_action].mean()
    control_rate = pdf.converted[pdf.step == next_step.CONTROL_ARM].mean()
    assert policy_rate > 1.25 * best_arm_rate
    assert pdf.uplift.min() >= 0
    assert pdf.uplift.mean() == pytest.approx(policy_rate - control_rate, rel=0.25)


def test_defaults_to_wait_when_all_treatments_have_negative_uplift(spark):
    trials = [
        dict(
            trial_id=n,
            account_id=1,
            assigned_at=datetime(2026, 1, 5),
            step=step,
            converted=won,
        )
        for n, (step, won) in enumerate(
            [("Wait", True), *zip(next_step.TREATMENTS, [False] * 3)] * 50
        )
    ]
    advice_df = next_step.recommend_steps_from_experiment(
        create_export_df(spark, ACCOUNTS, [{"account_id": 1}]),
        create_export_df(spark, ACTIVITIES, []),
        create_export_df(spark, SALES_LOG, []),
        create_export_df(spark, OUTREACH_TRIALS, trials),
        TODAY,
    )
    assert (
        advice_df.first().next_action in next_step.TREATMENTS
        and advice_df.first().uplift < 0
    )
    fallback_df = next_step.default_to_wait_without_uplift(advice_df)
    assert values(fallback_df, "next_action", "uplift") == [(next_step.CONTROL_ARM, 0)]


def test_significant_habit_effects_keep_their_sign_in_holdout_months(spark, large_dir):
    sales_df, opportunities_df = read_tables(spark, large_dir, SALES_LOG, OPPORTUNITIES)

    def get_effects(predicate):
        counts_df = coaching.count_habits(
            sales_df.where(predicate), opportunities_df.limit(0)
        )
        return {
            row.habit: row
            for row in coaching.estimate_habit_effects(counts_df).dropna().collect()
        }

    train = get_effects("call_date < '2025-12'")
    holdout = get_effects("call_date >= '2025-12'")
    significant = [habit for habit, row in train.items() if abs(row.z_score) > 4]
    assert significant and all(
        train[habit].effect * holdout[habit].effect > 0 for habit in significant
    )


def test_coaching_identifies_underperforming_script_for_each_rep(spark):
    calls = [
        dict(
            rep_name=str(rep),
            call_date="2026-03-04",
            call_script=script,
            outcome=outcome,
        )
        for rep in range(30)
        for script, outcome in [(f"own {rep}", "No Answer"), (None, "Converted")] * 10
    ]
    tables = create_export_df(spark, SALES_LOG, calls), create_export_df(
        spark, OPPORTUNITIES, []
    )
    habits = dict(values(coaching.coaching_advice(*tables), "rep_name", "habit"))
    assert habits == {
        str(rep): f"calls made with the own {rep} script" for rep in range(30)
    }


def test_coaching_detects_call_time_effect_and_ignores_script_confounded_by_rep_skill(
    spark,
):
    rng, calls = random.Random(7), [{}]
    for rep in range(8):
        is_skilled, works_late = rep % 2, rep >= 4
        for _ in range(400):
            is_late_call = rng.random() < (0.8 if works_late else 0.2)
            converted = rng.random() < 0.1 + 0.3 * is_skilled + 0.2 * is_late_call
            calls.append(
                {
                    "rep_name": f"rep {rep}",
                    "call_date": f"2026-03-04 {17 if is_late_call else 11}:00:00",
                    "call_script": "fancy" if is_skilled else "plain",
                    "outcome": "Converted" if converted else "No Answer",
                }
            )
    deal = {"opportunity_id": 1, "rep_name": "closer", "stage": "Closed Won"}
    deals_df = create_export_df(
        spark, OPPORTUNITIES, [{**deal, "modified_at": datetime(2026, 1, 1)}]
    )

    rows = coaching.coaching_advice(
        create_export_df(spark, SALES_LOG, calls), deals_df
    ).collect()
    advice = {row.rep_name: row for row in rows}
    assert {row.habit for row in rows} == {"calls made after 16:00", None}
    assert advice["closer"].advice == coaching.NO_ADVICE
    for rep in range(4):
        assert advice[f"rep {rep}"].advice.startswith(
            "Raise the share of calls made after 16:00"
        )
        assert advice[f"rep {rep}"].expected_extra_sales == pytest.approx(
            400 * 0.6 * 0.2, rel=0.3
        )
