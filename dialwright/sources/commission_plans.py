"""Commission plans: JSON documents that define each territory's rate, weights and goals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    from_json,
    lit,
    map_keys,
    octet_length,
    posexplode,
    size,
)

from dialwright.functions.commission import RULE_FIELDS
from dialwright.functions.json_text import (
    STRICT_JSON,
    is_single_json_value,
    json_fields,
    json_number,
)
from dialwright.sources import files
from dialwright.sources.schemas import COMP_PLANS

CURRENT_PLAN = "current"
MAX_BROADCAST_PLAN_BYTES = 4 * 1024 * 1024

# Entries are parsed individually so that one malformed entry does not invalidate the others.
_PLAN_SCHEMA = "territories map<string, string>, _corrupt_record string"


class PlanError(ValueError):
    """Raised when a commission plan is missing or invalid."""


def parse_plan_rules(plans_df: DataFrame) -> DataFrame:
    """Return one row per plan and territory, with five numeric fields and a ``usable`` flag.

    Duplicate territories keep their last entry. Null entries and malformed plans produce no rows,
    and no defaults are applied. A rule is usable if its rate and both weights are non-null.
    """
    territories = _parsed()["territories"]
    subsequent_names = F.slice("names", col("place") + 2, size("names"))
    numeric_cols = (json_number(col("entry")[name]).alias(name) for name in RULE_FIELDS)
    rules_df = (
        plans_df.filter(_is_valid_plan_json())
        .select(
            "plan_name",
            map_keys(territories).alias("names"),
            territories.alias("entries"),
        )
        .select("*", posexplode("entries").alias("place", "territory", "entry"))
        .filter(
            col("entry").isNotNull()
            & ~array_contains(subsequent_names, col("territory"))
        )
        .withColumn("entry", json_fields(col("entry"), RULE_FIELDS))
        .select("plan_name", "territory", *numeric_cols)
    )
    required_sum = (
        col("base_rate") + col("retention_weight") + col("acquisition_weight")
    )
    return rules_df.withColumn("usable", required_sum.isNotNull())


def read_plan(spark: SparkSession, path: str, name: str = CURRENT_PLAN) -> DataFrame:
    """Read one plan's rules from a ``.json`` file, or by name from a Parquet table of plans.

    The result gets a broadcast hint only if the document is within ``MAX_BROADCAST_PLAN_BYTES``.

    Raises:
        PlanError: The plan is missing or is not a valid JSON object.
    """
    if not files.exists(spark, path):
        raise PlanError(f"the commission plan is missing: {path}")
    if path.lower().endswith(".json"):
        text_df = spark.read.text(path, wholetext=True)
        plan_df = text_df.select(
            lit(name).alias("plan_name"), col("value").alias("plan_json")
        )
    else:
        plan_df = (
            spark.read.schema(COMP_PLANS.schema)
            .parquet(path)
            .filter(col("plan_name") == name)
        )

    size_bytes = octet_length("plan_json")
    plan_info = plan_df.select(
        _is_valid_plan_json().alias("readable"), size_bytes.alias("size")
    ).first()
    if plan_info is None:
        raise PlanError(f"the commission plan {name!r} is missing from {path}")
    if not plan_info["readable"]:
        raise PlanError(f"the commission plan {name!r} in {path} is not readable JSON")
    rules_df = parse_plan_rules(plan_df)
    return (
        broadcast(rules_df)
        if plan_info["size"] <= MAX_BROADCAST_PLAN_BYTES
        else rules_df
    )


def _parsed() -> Column:
    return from_json("plan_json", _PLAN_SCHEMA, STRICT_JSON)


def _is_valid_plan_json() -> Column:
    return (
        is_single_json_value(col("plan_json")) & _parsed()["_corrupt_record"].isNull()
    )
