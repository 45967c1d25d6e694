"""Apply the call sheet and lead scoring models to prospects or accounts. Neither model shuffles."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, lit

from dialwright.functions import scoring
from dialwright.functions.dates import days_since, timestamp_ntz_literal
from dialwright.functions.numbers import round_exact
from dialwright.operators.cleaning import (
    coerce_numbers,
    column_as_double,
    column_as_timestamp,
)
from dialwright.plans.master import CHANNELS
from dialwright.sources.settings import DEFAULT_SETTINGS, SheetSettings

VALUE_INPUTS = ("company_size", "revenue_potential", "historical_conversion_rate")
NUMERIC_INPUTS = ("total_interactions", *VALUE_INPUTS)
COMPONENT_SCORES = ("engagement_score", "ltv_score", "fit_score")


def clean_prospects(prospects: DataFrame) -> DataFrame:
    """Prepare call sheet model inputs: parse ``last_contact`` and fill missing numbers with 0."""
    parsed = prospects.withColumn(
        "last_contact", column_as_timestamp(prospects, "last_contact")
    )
    return coerce_numbers(parsed, NUMERIC_INPUTS)


def with_value_and_fit(cleaned: DataFrame) -> DataFrame:
    """Add the time-independent call sheet scores, ``ltv_score`` and ``fit_score``."""
    with_ltv = _with_rounded_scores(
        cleaned, ltv_score=scoring.lifetime_value(*map(col, VALUE_INPUTS))
    )
    return with_ltv.withColumn("fit_score", scoring.sheet_fit(col("campaign_type")))


def with_engagement(cleaned: DataFrame, as_of: Column) -> DataFrame:
    """Add the call sheet's engagement score as of a timestamp that may vary by row."""
    with_recency = cleaned.withColumn("_days", days_since(col("last_contact"), as_of))
    engagement = scoring.sheet_engagement(col("_days"), col("total_interactions"))
    return _with_rounded_scores(with_recency, engagement_score=engagement).drop("_days")


def with_tier(
    scored: DataFrame, settings: SheetSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``combined_score`` and ``tier`` to rows that have the three component scores."""
    combined = scored.withColumn(
        "combined_score", scoring.overall_score(settings.weights)
    )
    return combined.withColumn(
        "tier", scoring.tier(col("combined_score"), settings.thresholds)
    )


def score_prospects(
    prospects: DataFrame, as_of: datetime, settings: SheetSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Clean, score and tier every prospect using the call sheet model."""
    with_static_scores = with_value_and_fit(clean_prospects(prospects))
    return with_tier(
        with_engagement(with_static_scores, timestamp_ntz_literal(as_of)), settings
    )


def score_leads(
    leads: DataFrame, as_of: datetime | Column, *, null_as_zero: bool = False
) -> DataFrame:
    """Add the lead model's four scores and ``next_action``, leaving the input columns unchanged.

    All columns are optional, and a missing numeric column defaults to 0. A blank or non-numeric
    value gets the maximum score for its term, which favours incomplete records; ``null_as_zero``
    treats it as 0 instead. ``as_of`` may be a column, to score each lead at its own timestamp.
    """
    as_of_col = as_of if isinstance(as_of, Column) else timestamp_ntz_literal(as_of)
    numeric_inputs = {
        name: column_as_double(leads, name) for name in (*NUMERIC_INPUTS, *CHANNELS)
    }
    if null_as_zero:
        numeric_inputs = {
            name: coalesce(value, lit(0.0)) for name, value in numeric_inputs.items()
        }
    inputs = {
        **numeric_inputs,
        "days": days_since(column_as_timestamp(leads, "last_contact"), as_of_col),
        "campaign": (
            col("campaign_type") if "campaign_type" in leads.columns else lit("")
        ),
    }
    parsed = {name: col(f"_{name}") for name in inputs}
    components = _with_rounded_scores(
        leads.withColumns({f"_{name}": value for name, value in inputs.items()}),
        engagement_score=scoring.lead_engagement(
            parsed["days"],
            parsed["total_interactions"],
            [parsed[name] for name in CHANNELS],
        ),
        ltv_score=scoring.lifetime_value(*(parsed[name] for name in VALUE_INPUTS)),
    ).withColumn(
        "fit_score", scoring.lead_fit(parsed["campaign"], parsed["revenue_potential"])
    )
    next_action = scoring.next_action(
        col("engagement_score"), col("ltv_score"), parsed["days"]
    )
    return components.withColumns(
        {"priority_score": scoring.overall_score(), "next_action": next_action}
    ).drop(*(f"_{name}" for name in inputs))


def compare_models(prospects: DataFrame, as_of: datetime) -> DataFrame:
    """Return prospect counts and mean scores by tier, next action and missing-input flag."""
    typed = prospects.withColumns(
        {
            "last_contact": column_as_timestamp(prospects, "last_contact"),
            **{name: column_as_double(prospects, name) for name in NUMERIC_INPUTS},
        }
    )
    flagged = typed.withColumn("has_gaps", sum(map(col, NUMERIC_INPUTS)).isNull())
    return (
        score_prospects(score_leads(flagged, as_of), as_of)
        .groupBy("tier", "next_action", "has_gaps")
        .agg(
            count("*").alias("prospects"),
            avg("combined_score").alias("avg_combined_score"),
            avg("priority_score").alias("avg_priority_score"),
        )
    )


def _with_rounded_scores(df: DataFrame, **scores: Column) -> DataFrame:
    unrounded = df.withColumns(scores)
    return unrounded.withColumns({name: round_exact(col(name), 2) for name in scores})
