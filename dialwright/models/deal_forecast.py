"""Predict the win probability of open deals with a model trained on closed deals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    initcap,
    lit,
    max_by,
    struct,
    trim,
    when,
)

from dialwright.functions.dates import timestamp_ntz_literal
from dialwright.models.account_features import ATTRIBUTE_FEATURES, attribute_features
from dialwright.models.training import fit_model, log_features, traits
from dialwright.operators.skew import HotKeys, join_lookup
from dialwright.plans.deals import (
    OPEN_STAGES,
    STATE_ORDER,
    is_open,
    is_won,
    get_latest_states,
)
from dialwright.plans.master import get_unique_accounts
from dialwright.plans.scores import VALUE_INPUTS
from dialwright.sources.workspace import materialize

_DEAL_FEATURES = (
    *ATTRIBUTE_FEATURES,
    "log_amount",
    "no_amount",
    "rep_guess",
    "no_rep_guess",
)


def forecast_open_deals(
    opportunities: DataFrame, accounts: DataFrame, cut_off: date
) -> DataFrame:
    """Predict win probability and expected amount for each deal open at the start of ``cut_off``.

    Each deal closed by then contributes one training example per open stage it passed through.
    ``won`` is the scored deal's eventual outcome, or null if still open; the model never sees it.
    """
    examples = materialize(_build_examples(opportunities, accounts, cut_off), "deals")
    cut_off_state = col("then")
    model = fit_model(
        examples.filter(cut_off_state["won"].isNotNull()),
        _DEAL_FEATURES,
        cut_off_state["won"],
    )
    win_probability = col("prediction")
    return model.transform(
        examples.filter(col("src_order") == cut_off_state["src_order"])
    ).select(
        "opportunity_id",
        "stage",
        "amount",
        win_probability.alias("win_probability"),
        (col("amount") * win_probability).alias("expected_amount"),
        "won",
    )


def _build_examples(
    opportunities: DataFrame, accounts: DataFrame, cut_off: date
) -> DataFrame:
    """Build features and labels for each deal's latest open state per stage before the cutoff."""
    before_cut_off = col("modified_at") < timestamp_ntz_literal(cut_off)
    sort_key = struct(*STATE_ORDER)
    outcome = when(~is_open(), is_won()).alias("won")
    outcomes = opportunities.groupBy("opportunity_id").agg(
        max_by(struct("src_order", outcome), when(before_cut_off, sort_key)).alias(
            "then"
        ),
        max_by(outcome, sort_key).alias("won"),
    )
    # Normalize case and whitespace, and group unknown stages together to bound the states per deal.
    normalized_stage = initcap(trim("stage"))
    open_states = opportunities.filter(before_cut_off & is_open()).withColumn(
        "known_stage", when(normalized_stage.isin(*OPEN_STAGES), normalized_stage)
    )
    states = get_latest_states(open_states, per=["known_stage"]).join(
        outcomes, "opportunity_id"
    )

    categorical_cols = ("campaign_type", "industry")
    attributes = get_unique_accounts(accounts).select(
        "account_id", *VALUE_INPUTS, *categorical_cols
    )
    rep_probability = when(col("probability").between(0, 100), col("probability") / 100)
    features = {
        **attribute_features(),
        **log_features("amount"),
        "rep_guess": coalesce(rep_probability, lit(0.0)),
        "no_rep_guess": rep_probability.isNull().cast("double"),
        "traits": traits("known_stage", *categorical_cols),
    }
    return (
        join_lookup(states, attributes, HotKeys.of(opportunities, ["account_id"]))
        .withColumns(features)
        .select(
            "opportunity_id", "src_order", "stage", "amount", "then", "won", *features
        )
    )
