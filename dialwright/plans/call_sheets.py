"""Call sheet generation: prospect ranking, rep assignment and workload summaries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from dialwright.functions import scoring
from dialwright.functions.dates import timestamp_ntz_literal
from dialwright.functions.generators import explode_variants
from dialwright.functions.lookups import lookup
from dialwright.operators.cleaning import filter_not_null
from dialwright.operators.quantiles import exact_quantiles
from dialwright.operators.ranking import with_row_number
from dialwright.operators.skew import broadcast_if_small
from dialwright.plans import scores
from dialwright.sources.schemas import EXPORT_ORDER
from dialwright.sources.settings import (
    DEFAULT_CAPACITY,
    DEFAULT_SETTINGS,
    THRESHOLD_KEYS,
    WEIGHT_KEYS,
    SheetSettings,
)

SHEET_COLUMNS = (
    "rep_name",
    "call_position",
    "territory",
    "prospect_name",
    "campaign_type",
    "tier",
    "combined_score",
    *scores.COMPONENT_SCORES,
    "last_contact",
)
BRIEF_COLUMNS = ("rep_name", "call_position", "prospect_name", "tier", "combined_score")


def call_sheet(
    prospects: DataFrame,
    as_of: datetime,
    settings: SheetSettings = DEFAULT_SETTINGS,
    row_order: Sequence[str] = EXPORT_ORDER,
) -> DataFrame:
    """Return each rep's top-scoring prospects across territories; ``row_order`` breaks ties."""
    scored = scores.score_prospects(prospects, as_of, settings)
    return select_sheet_columns(cap_per_rep(scored, settings.cap, row_order), row_order)


def cap_per_rep(
    scored: DataFrame,
    cap: int | None,
    row_order: Sequence[str] = EXPORT_ORDER,
    per: Sequence[str] = (),
) -> DataFrame:
    """Rank each rep's prospects by score as ``call_position`` and keep the top ``cap``.

    Prospects without a rep are dropped if a cap is set; otherwise they get a null position.
    ``per`` lists additional partition columns for ranking several sheets independently.
    """
    has_rep = col("rep_name").isNotNull()
    candidates = scored if cap is None else scored.filter(has_rep)
    ranked = _number_by_score(
        candidates, [*per, "rep_name"], "call_position", row_order, cap
    )
    return ranked.withColumn(
        "call_position", when(has_rep, col("call_position").cast("int"))
    )


def select_sheet_columns(
    df: DataFrame, row_order: Sequence[str] = EXPORT_ORDER
) -> DataFrame:
    """Select the rep-facing columns, including account ID, phone and email when present."""
    output_columns = [*row_order, "account_id", *SHEET_COLUMNS, "phone", "email"]
    return df.select(*(name for name in output_columns if name in df.columns))


def sort_call_sheet(
    sheet: DataFrame, row_order: Sequence[str] = EXPORT_ORDER
) -> DataFrame:
    """Sort a call sheet by tier, then score descending, then ``row_order``."""
    return sheet.orderBy("tier", desc("combined_score"), *row_order)


def master_as_prospects(master: DataFrame) -> DataFrame:
    """Align the account master's column names with the prospect export schema."""
    if "prospect_name" in master.columns:
        return master
    return master.withColumnRenamed("account_name", "prospect_name")


def build_sheets_by_date(
    prospects: DataFrame,
    run_dates: Sequence[date],
    time_of_day: time,
    settings: SheetSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build one call sheet per ``run_date`` in a single scan, each as of ``time_of_day``."""
    runs = (
        {
            "run_date": day,
            "_as_of": timestamp_ntz_literal(datetime.combine(day, time_of_day)),
        }
        for day in run_dates
    )
    base_scores = scores.with_value_and_fit(scores.clean_prospects(prospects))
    scored = scores.with_engagement(
        base_scores.select("*", explode_variants(runs)), col("_as_of")
    )
    capped = cap_per_rep(
        scores.with_tier(scored, settings), settings.cap, per=["run_date"]
    )
    return select_sheet_columns(capped, ["run_date", *EXPORT_ORDER])


def build_sheets_by_config(
    prospects: DataFrame, as_of: datetime, configs: DataFrame
) -> DataFrame:
    """Build one brief call sheet per ``config_name`` in the output of ``parse_sheet_configs``.

    Regardless of the number of configs, capped sheets share one scan and shuffle, and uncapped
    sheets share another.
    """
    scored = scores.score_prospects(prospects, as_of)
    (max_cap,) = configs.agg(F.max("cap")).first()
    capped = _apply_sheet_configs(scored, filter_not_null(configs, "cap"), max_cap or 1)
    return capped.unionByName(
        _apply_sheet_configs(scored, configs.filter(col("cap").isNull()), None)
    )


def _apply_sheet_configs(
    scored: DataFrame, configs: DataFrame, max_cap: int | None
) -> DataFrame:
    # Salted cross join: replicate the configs per salt so no task has to buffer an entire side.
    num_salts = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    replicated_configs = configs.withColumn(
        "lot", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    salt = pmod(F.hash("src_order"), lit(num_salts)).alias("lot")
    rescored = (
        scored.select(
            "src_order", "rep_name", "prospect_name", *scores.COMPONENT_SCORES, salt
        )
        .join(broadcast_if_small(replicated_configs), "lot")
        .withColumn("combined_score", scoring.overall_score([*map(col, WEIGHT_KEYS)]))
        .withColumn(
            "tier", scoring.tier(col("combined_score"), [*map(col, THRESHOLD_KEYS)])
        )
    )
    return (
        cap_per_rep(rescored, max_cap, per=["config_name"])
        .filter(col("cap").isNull() | (col("call_position") <= col("cap")))
        .select("config_name", "src_order", *BRIEF_COLUMNS)
    )


def tier_summary(sheet: DataFrame) -> DataFrame:
    """Count prospects per non-empty tier, with the sheet total on each row."""
    tiers = scoring.TIER_LABELS.items()
    counts = sheet.agg(
        count("*").alias("total_prospects"),
        *(count_if(col("tier") == tier).alias(label) for tier, label in tiers),
    )
    per_tier = explode_variants(
        {"tier": tier, "tier_label": label, "prospects": col(label)}
        for tier, label in tiers
    )
    return counts.select(per_tier, "total_prospects").filter(col("prospects") > 0)


def calls_per_rep(sheet: DataFrame) -> DataFrame:
    """Count call sheet rows per rep, sorted by count descending."""
    counts = (
        filter_not_null(sheet, "rep_name")
        .groupBy("rep_name")
        .agg(count("*").alias("calls"))
    )
    return counts.orderBy(desc("calls"), "rep_name")


def rep_load(
    prospects: DataFrame, as_of: datetime, settings: SheetSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each rep's calls, tier 1 calls and prospects excluded by the cap.

    Tier 1 prospects always come first on a sheet, so an aggregation suffices without ranking.
    """
    cap = lit(settings.cap).cast("bigint")
    calls = least(count("*"), cap)
    return (
        scores.score_prospects(filter_not_null(prospects, "rep_name"), as_of, settings)
        .groupBy("rep_name")
        .agg(
            calls.alias("calls"),
            least(count_if(col("tier") == 1), cap).alias("tier_1_calls"),
            (count("*") - calls).alias("held_back"),
        )
    )


def assign_territory_prospects(
    prospects: DataFrame,
    roster: DataFrame,
    as_of: datetime,
    capacities: Mapping[str, int],
) -> DataFrame:
    """Assign each territory's prospects to its reps round-robin, top score first, up to capacity.

    A prospect's rank in its territory determines both the rep slot and the call position, so the
    assignment is an equi-join. Unassigned prospects are kept with a null ``assigned_rep``.
    """
    reps = (
        filter_not_null(roster, "territory", "rep_name")
        .groupBy("territory", col("rep_name").alias("assigned_rep"))
        .agg(F.min("src_order").alias("listed_at"))
    )
    rep_slots = with_row_number(reps, ["territory"], ["listed_at"], "seat")
    team_sizes = reps.groupBy("territory").agg(count("*").alias("team_size"))

    columns = ["src_order", "territory", "combined_score"]
    scored = scores.score_prospects(prospects, as_of).select(columns)
    prospect_index = col("place") - 1
    team_size = col("team_size")
    position = floor(prospect_index / team_size) + 1
    is_assigned = position <= lookup(col("territory"), capacities, DEFAULT_CAPACITY)
    # Give unassigned prospects distinct, unmatched slots; a shared null would be a hot join key.
    slot = when(is_assigned, prospect_index % team_size + 1).otherwise(-prospect_index)
    return (
        _number_by_score(scored, ["territory"], "place")
        .join(broadcast_if_small(team_sizes), "territory", "left")
        .withColumns(
            {"seat": slot, "call_position": when(is_assigned, position.cast("int"))}
        )
        .join(rep_slots, ["territory", "seat"], "left")
        .select(*columns, "assigned_rep", "call_position")
    )


def suggest_tier_thresholds(
    prospects: DataFrame, as_of: datetime, tier_shares: tuple[float, float] = (0.1, 0.5)
) -> DataFrame:
    """Compute per-territory score thresholds exceeded by roughly the given shares of prospects.

    Rounded scores have low cardinality, so only the counts per score are shuffled.
    """
    quantiles = {
        f"tier_{tier}_threshold": 1 - share for tier, share in enumerate(tier_shares, 1)
    }
    scored = scores.score_prospects(filter_not_null(prospects, "territory"), as_of)
    return exact_quantiles(
        scored, ["territory"], "combined_score", "prospects", quantiles
    )


def _number_by_score(
    scored: DataFrame,
    keys: Sequence[str],
    output_column: str,
    row_order: Sequence[str] = EXPORT_ORDER,
    limit: int | None = None,
) -> DataFrame:
    negated = scored.withColumn("_negated", -col("combined_score"))
    return with_row_number(
        negated, keys, ["_negated", *row_order], output_column, limit
    ).drop("_negated")
