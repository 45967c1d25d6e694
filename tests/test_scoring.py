"""Test the call sheet and lead scoring models against hand-calculated results."""

from datetime import datetime, timedelta

from pyspark.sql.functions import col, lit

from dialwright.functions import scoring
from dialwright.plans import leads
from dialwright.plans.scores import COMPONENT_SCORES, score_leads, score_prospects
from tests.tables import create_df, values

AS_OF = datetime(2026, 3, 4)
SCHEMA = """src_order int, campaign_type string, last_contact timestamp_ntz,
    total_interactions double, company_size double, revenue_potential double,
    historical_conversion_rate double"""


def prospects(spark, *cases):
    """Build a DataFrame from tuples of campaign, days since last contact and four numeric fields."""
    rows = [
        (
            src_order,
            campaign,
            None if days is None else AS_OF - timedelta(days),
            *numeric_values,
        )
        for src_order, (campaign, days, *numeric_values) in enumerate(cases)
    ]
    return create_df(spark, SCHEMA, rows)


def collect_in_source_order(scored_df, *columns):
    return [row[1:] for row in values(scored_df, "src_order", *columns)]


def test_call_sheet_scores(spark):
    df = prospects(
        spark,
        ("Subscription Winback", 2, 10, 300, 15000, 0.8),
        ("Acquisition Winback", 30, 3, 50, 3000, 0.3),
        ("Expired with Payment", 10, 6, 150, 8000, 0.6),
        ("Subscription Winback", 1, 15, 500, 25000, 0.9),
        ("subscription winback", None, 20, None, None, None),
    )
    assert collect_in_source_order(
        score_prospects(df, AS_OF), *COMPONENT_SCORES, "combined_score", "tier"
    ) == [
        (7.76, 3.73, 8.0, 6.41, 2),
        (3.0, 1.05, 6.0, 3.07, 3),
        (6.0, 2.38, 7.0, 4.98, 2),
        (8.88, 5.12, 8.0, 7.34, 1),
        (0.0, 0.0, 5.0, 1.25, 3),
    ]


def test_lead_scores(spark):
    df = prospects(
        spark,
        ("Subscription Winback", 4, 12, 250, 15000, 0.85),
        ("Expired with Payment", 48, 5, 120, 8000, 0.6),
        ("Acquisition Winback", 12, 3, 80, 5000, 0.45),
    )
    assert collect_in_source_order(
        leads.ranked_leads(df, AS_OF), *leads.RANKING_COLUMNS
    ) == [
        (6.4, 3.65, 9.0, 6.09, 1, scoring.FOLLOW_UP),
        (0.95, 2.26, 8.0, 3.17, 3, scoring.WIN_BACK),
        (4.25, 1.62, 6.0, 3.77, 2, scoring.STANDARD_OUTREACH),
    ]


def test_only_the_lead_model_caps_engagement(spark):
    future_contact_df = prospects(spark, (None, -10, 20, 0, 0, 0))
    with_activity_df = future_contact_df.withColumns(
        dict.fromkeys(["calls", "emails", "meetings"], lit(1))
    )
    assert values(score_prospects(with_activity_df, AS_OF), "engagement_score") == [
        11.2
    ]
    assert values(score_leads(with_activity_df, AS_OF), "engagement_score") == [10.0]
    assert values(score_leads(future_contact_df, AS_OF), "engagement_score") == [9.0]


def test_lead_model_scores_null_numerics_as_max_and_missing_columns_as_zero(spark):
    nulls_df = prospects(spark, (None, 0, None, None, float("nan"), None))
    assert collect_in_source_order(score_leads(nulls_df, AS_OF), *COMPONENT_SCORES) == [
        (8.0, 10.0, 5.0)
    ]
    assert collect_in_source_order(
        score_leads(nulls_df, AS_OF, null_as_zero=True), *COMPONENT_SCORES
    ) == [(5.0, 0.0, 5.0)]
    assert collect_in_source_order(
        score_leads(nulls_df.select("src_order"), AS_OF), *COMPONENT_SCORES
    ) == [(0.0, 0.0, 5.0)]


def test_tier_lower_bounds_are_inclusive(spark):
    scores_df = create_df(spark, "score double", zip([4.49, 4.5, 6.99, 7.0]))
    assert [
        row[0] for row in scores_df.select(scoring.tier(col("score"))).collect()
    ] == [3, 2, 2, 1]


def test_next_action_uses_first_matching_rule(spark):
    expected = {
        (7, 7, 99): scoring.CLOSE,
        (5, 0, 14): scoring.FOLLOW_UP,
        (4.99, 7, 99): scoring.RE_ENGAGE,
        (5, 0, 15): scoring.STANDARD_OUTREACH,
        (5, 0, 30): scoring.STANDARD_OUTREACH,
        (5, 7, 31): scoring.WIN_BACK,
        (0, 0, None): scoring.WIN_BACK,
    }
    cases_df = create_df(spark, "engagement double, value double, days int", expected)
    actions_df = cases_df.select(scoring.next_action(*map(col, cases_df.columns)))
    assert [row[0] for row in actions_df.collect()] == [*expected.values()]


def test_top_leads_derive_lead_name_from_available_columns(spark):
    scored_df = score_leads(prospects(spark, (None, 0, 0, 0, 0, 0)), AS_OF)
    account_name_df = scored_df.withColumn("account_name", lit("Acme"))
    both_names_df = account_name_df.withColumn(
        "prospect_name", lit(None).cast("string")
    )
    names = [
        leads.get_top_leads(df).first().lead_name
        for df in (scored_df, account_name_df, both_names_df)
    ]
    assert names == ["Unknown", "Acme", None]
