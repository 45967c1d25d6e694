"""Column expressions for the call sheet and lead scoring models.

Both models share recency, frequency, lifetime value and the campaign fit values; they differ in
engagement and fit. Terms are doubles added in the order written, since regrouping them changes
rounded scores. ``least`` skips nulls, so a null input scores the maximum of 10 for its term.
Callers that want 0 instead must fill nulls first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, least, lit, when

from dialwright.functions.lookups import lookup
from dialwright.functions.numbers import round_scaled

# Weights of engagement, lifetime value and fit in the overall score.
DEFAULT_WEIGHTS = (0.40, 0.35, 0.25)

# Minimum overall scores for tiers 1 and 2, and the label for each tier.
DEFAULT_THRESHOLDS = (7.0, 4.5)
TIER_LABELS = {1: "High", 2: "Medium", 3: "Standard"}

# Prospect fit score by source campaign.
CAMPAIGN_FIT = {
    "Subscription Winback": 8.0,
    "Expired with Payment": 7.0,
    "Acquisition Winback": 6.0,
}
DEFAULT_CAMPAIGN_FIT = 5.0
FIT_BONUS_POTENTIAL = 5000.0

# Recommended next actions shown to reps in the ranked list.
CLOSE = "Schedule demo / close call"
FOLLOW_UP = "Follow-up call — warm lead"
RE_ENGAGE = "Re-engage: personalized email + value prop"
WIN_BACK = "Winback sequence — email drip"
STANDARD_OUTREACH = "Standard outreach call"


def _cap_at_ten(value: Column) -> Column:
    return least(lit(10.0), value)


def _recency(days: Column) -> Column:
    return greatest(lit(0.0), 10.0 - days / 5.0)


def _frequency(interactions: Column) -> Column:
    return _cap_at_ten(interactions / 2.0)


def sheet_engagement(days: Column, interactions: Column) -> Column:
    """Compute unrounded call sheet engagement. A future contact date can push it above 10."""
    score = _recency(days) * 0.6 + _frequency(interactions) * 0.4
    return when(days.isNull(), 0.0).otherwise(score)


def lead_engagement(
    days: Column, interactions: Column, channel_counts: Sequence[Column]
) -> Column:
    """Compute unrounded lead engagement, adding 0.5 for each channel with a positive count."""
    channels_used = sum(when(count > 0, 1).otherwise(0) for count in channel_counts)
    score = _recency(days) * 0.5 + _frequency(interactions) * 0.3 + channels_used * 0.5
    return when(days.isNull(), 0.0).otherwise(_cap_at_ten(score))


def lifetime_value(
    company_size: Column, revenue_potential: Column, conversion_rate: Column
) -> Column:
    """Compute unrounded lifetime value from headcount, revenue potential and past conversion rate."""
    return (
        _cap_at_ten(company_size / 100.0) * 0.40
        + _cap_at_ten(revenue_potential / 10000.0) * 0.35
        + _cap_at_ten(conversion_rate * 10.0) * 0.25
    )


def sheet_fit(campaign: Column) -> Column:
    """Look up the call sheet fit score for a campaign."""
    return lookup(campaign, CAMPAIGN_FIT, DEFAULT_CAMPAIGN_FIT)


def lead_fit(campaign: Column, revenue_potential: Column) -> Column:
    """Compute lead fit as the campaign fit plus a one-point bonus for high revenue potential."""
    bonus = when(revenue_potential > FIT_BONUS_POTENTIAL, 1.0).otherwise(0.0)
    return _cap_at_ten(sheet_fit(campaign) + bonus)


def overall_score(weights: Sequence[Column | float] = DEFAULT_WEIGHTS) -> Column:
    """Compute the weighted sum of the three rounded score columns, to 2 decimal places."""
    engagement_weight, ltv_weight, fit_weight = weights
    total = (
        col("engagement_score") * engagement_weight
        + col("ltv_score") * ltv_weight
        + col("fit_score") * fit_weight
    )
    return round_scaled(total, 2)


def tier(
    score: Column, thresholds: Sequence[Column | float] = DEFAULT_THRESHOLDS
) -> Column:
    """Assign tier 1, 2 or 3, treating the thresholds as inclusive lower bounds."""
    tier1_min, tier2_min = thresholds
    return when(score >= tier1_min, 1).when(score >= tier2_min, 2).otherwise(3)


def next_action(engagement: Column, ltv: Column, days: Column) -> Column:
    """Return the first matching action. Leads that were never contacted count as inactive."""
    return (
        when((engagement >= 7) & (ltv >= 7), CLOSE)
        .when((engagement >= 5) & (days <= 14), FOLLOW_UP)
        .when((ltv >= 7) & (engagement < 5), RE_ENGAGE)
        .when(days.isNull() | (days > 30), WIN_BACK)
        .otherwise(STANDARD_OUTREACH)
    )
