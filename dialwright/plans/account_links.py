"""Account linkage: duplicate detection, hierarchy rollups and fuzzy matching to prospects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    lower,
    regexp_replace,
    size,
    trim,
    when,
)

from dialwright.functions.numbers import sum_money
from dialwright.operators.cleaning import filter_not_null
from dialwright.operators.graph import connected_components, find_roots
from dialwright.operators.ranking import with_row_number
from dialwright.operators.similarity import join_similar
from dialwright.operators.skew import HotKeys, join_lookup
from dialwright.plans.master import get_unique_accounts
from dialwright.sources.workspace import materialize

# An email or phone shared by more accounts than this is treated as a placeholder, not a match.
PLACEHOLDER_ACCOUNT_THRESHOLD = 20
MIN_PHONE_DIGITS = 7
MIN_NAME_SIMILARITY = 0.8


def find_duplicate_clusters(accounts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Assign each account to a cluster using connected components over shared emails and phones."""
    account_ids = (
        filter_not_null(accounts, "account_id").select("account_id").distinct()
    )
    members = connected_components(_shared_contact_links(account_ids, contacts))
    sizes = members.groupBy("component").agg((count("*") + 1).alias("cluster_size"))
    clustered = join_lookup(
        members, sizes, HotKeys.of(members, ["component"])
    ).unionByName(sizes.withColumn("node", col("component")))
    return account_ids.join(clustered, col("account_id") == col("node"), "left").select(
        "account_id",
        coalesce("component", "account_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _shared_contact_links(account_ids: DataFrame, contacts: DataFrame) -> DataFrame:
    """Build edges from each account to the lowest account ID with the same email or phone."""
    email = lower(trim("email"))
    phone = regexp_replace("phone", "[^0-9]+", "")
    match_keys = array(
        when(email.contains("@"), email), when(length(phone) >= MIN_PHONE_DIGITS, phone)
    )
    known_accounts = account_ids.withColumn("known", lit(True))
    account_keys = (
        join_lookup(contacts, known_accounts, HotKeys.of(contacts, ["account_id"]))
        .filter("known")
        .select("account_id", explode(match_keys).alias("detail"))
        .filter(col("detail").isNotNull())
        .distinct()
    )
    # Keeping threshold + 1 accounts per key is enough to detect a placeholder of any frequency.
    return (
        with_row_number(
            account_keys,
            ["detail"],
            ["account_id"],
            "place",
            PLACEHOLDER_ACCOUNT_THRESHOLD + 1,
        )
        .groupBy("detail")
        .agg(collect_list("account_id").alias("sharers"))
        .filter(size("sharers").between(2, PLACEHOLDER_ACCOUNT_THRESHOLD))
        .select(
            explode("sharers").alias("node"), array_min("sharers").alias("neighbour")
        )
    )


def roll_up_account_hierarchy(accounts: DataFrame, sales_log: DataFrame) -> DataFrame:
    """Return each account's root, depth and own revenue, with totals for its whole hierarchy.

    An account with an unknown parent is a root. Accounts in a cycle, and their descendants, have a
    null root and null hierarchy totals.
    """
    revenue = sales_log.groupBy("account_id").agg(
        sum_money("revenue").alias("own_revenue")
    )
    nodes = materialize(
        get_unique_accounts(accounts)
        .join(revenue, "account_id", "left")
        .select(
            col("account_id").alias("node"),
            col("parent_account_id").alias("parent"),
            coalesce("own_revenue", lit(0)).alias("own_revenue"),
        ),
        "accounts",
    )
    children = filter_not_null(nodes, "parent").select("node", "parent")
    parents = nodes.select(col("node").alias("parent"), lit(True).alias("has_parent"))
    edges = join_lookup(children, parents, HotKeys.of(children, ["parent"])).filter(
        "has_parent"
    )
    is_root = col("has_parent").isNull()
    hierarchy = materialize(
        nodes.join(edges.drop("parent"), "node", "left")
        .join(find_roots(edges), "node", "left")
        .select(
            col("node").alias("account_id"),
            when(is_root, col("node")).otherwise(col("root")).alias("root_account_id"),
            when(is_root, 0).otherwise(col("depth")).cast("int").alias("depth"),
            "own_revenue",
        ),
        "families",
    )
    account_count = count("*")
    total_revenue = sum_money("own_revenue")
    totals_by_root = (
        filter_not_null(hierarchy, "root_account_id")
        .groupBy("root_account_id")
        .agg(
            account_count.alias("family_accounts"),
            total_revenue.alias("family_revenue"),
        )
    )
    return join_lookup(
        hierarchy, totals_by_root, HotKeys.of(hierarchy, ["root_account_id"])
    )


def find_similar_accounts(
    prospects: DataFrame, accounts: DataFrame, threshold: float = MIN_NAME_SIMILARITY
) -> DataFrame:
    """Fuzzy-match prospects to accounts by name and return the matching pairs."""
    return join_similar(
        prospects.select("src_order", col("prospect_name").alias("name")),
        get_unique_accounts(accounts).select(
            "account_id", col("account_name").alias("name")
        ),
        "name",
        threshold,
    )
