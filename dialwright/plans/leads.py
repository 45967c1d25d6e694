"""Lead ranking: per-lead scores, ranks and next actions, plus summary metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    collect_list,
    count,
    desc,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
)

from dialwright.functions.lookups import column
from dialwright.functions.numbers import round_exact
from dialwright.operators.ranking import with_dense_rank
from dialwright.plans.scores import COMPONENT_SCORES, score_leads
from dialwright.sources.schemas import EXPORT_ORDER
from dialwright.sources.workspace import materialize

RANKING_COLUMNS = (*COMPONENT_SCORES, "priority_score", "priority_rank", "next_action")

# The display name comes from the first of these columns present in the export, even if it is null.
NAME_COLUMNS = ("prospect_name", "account_name")
UNKNOWN_NAME = "Unknown"


def ranked_leads(
    leads: DataFrame, as_of: datetime, *, null_as_zero: bool = False
) -> DataFrame:
    """Score and dense-rank leads, returning the input columns followed by ``RANKING_COLUMNS``.

    Ranking and sorting each scan the leads, so the scores are materialized to avoid recomputation.
    """
    scored_leads = materialize(
        score_leads(leads, as_of, null_as_zero=null_as_zero), "leads"
    )
    ranked = with_dense_rank(scored_leads, "priority_score", "priority_rank")
    input_cols = [
        column(name) for name in leads.columns if name.lower() not in RANKING_COLUMNS
    ]
    return ranked.select(*input_cols, *RANKING_COLUMNS)


def sort_by_priority(
    scored_leads: DataFrame, row_order: Sequence[str] = EXPORT_ORDER
) -> DataFrame:
    """Sort leads by descending score, breaking ties by export order by default."""
    return scored_leads.orderBy(desc("priority_score"), *row_order)


def build_summary_aggregates() -> list[Column]:
    """Return aggregates for the lead count and mean score. The mean is null for empty input."""
    total = F.sum(col("priority_score").try_cast("decimal(38,2)")).cast("double")
    mean = round_exact(try_divide(total, count("*")), 2)
    return [count("*").alias("leads"), mean.alias("avg_priority_score")]


def get_top_leads(
    scored_leads: DataFrame, limit: int = 10, row_order: Sequence[str] = EXPORT_ORDER
) -> DataFrame:
    """Return the top ``limit`` leads by score, numbered in ``list_position``.

    The result includes every higher-scoring lead, so ranks within it match the global ranks.
    """
    entry = struct(
        (-col("priority_score")).alias("negated"),
        *row_order,
        _lead_name(scored_leads).alias("lead_name"),
        "priority_score",
        "next_action",
    )
    top_leads = sort_by_priority(scored_leads, row_order).limit(limit)
    indexed_leads = top_leads.agg(
        sort_array(collect_list(entry)).alias("entries")
    ).select(
        array_distinct("entries.priority_score").alias("scores"),
        posexplode("entries").alias("ahead", "entry"),
    )
    rank = array_position("scores", col("entry.priority_score"))
    return indexed_leads.select(
        (col("ahead") + 1).alias("list_position"),
        *(f"entry.{name}" for name in row_order),
        rank.cast("int").alias("priority_rank"),
        "entry.lead_name",
        "entry.priority_score",
        "entry.next_action",
    )


def _lead_name(leads: DataFrame) -> Column:
    available_cols = [
        name for name in ("lead_name", *NAME_COLUMNS) if name in leads.columns
    ]
    return col(available_cols[0]) if available_cols else lit(UNKNOWN_NAME)
