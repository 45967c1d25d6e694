"""Exact Jaccard self-join on word shingles, using a token-group matrix (Li, Yu and Koudas, 2021).

1. Documents with too many unique shingles to match are filtered out. Exact duplicates are merged
   into one set, as are near duplicates that differ only in shingles no other document has.
2. The remaining sets are sorted so similar ones are adjacent, then split into bounded-size groups.
3. Each group's token union is stored; these rows form the sparse matrix.
4. Candidate group pairs come from a join on their rarest tokens. A query's overlap with a group's
   union bounds its overlap with every member, so members are compared only if it is high enough.
5. Each comparison emits one edge per matched member rather than every pair, and the edges are
   combined into connected components.

No step introduces false negatives. Shingles are compared by 64-bit hashes.

Counting the links in a family (a large cluster of near duplicates) requires comparing all pairs of
its groups. When only components are needed, a very large family is first connected through one hub
group, and its groups are then compared only with groups outside the family.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    arrays_zip,
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from dialwright.llm.batches import arrow_schema, objects, split_batches
from dialwright.llm.shingle_profiles import shingle_profiles
from dialwright.llm.token_groups import (
    GROUP_SCHEMA,
    NO_FAMILY,
    TokenGroup,
    GroupMember,
    build_groups,
    find_links_between,
)
from dialwright.operators.graph import connected_components
from dialwright.operators.ranking import keep_first_per_key
from dialwright.operators.skew import HotKeys, materialize_and_join_lookup, join_salted
from dialwright.sources.workspace import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

_EDGES_SCHEMA = "node bigint, neighbour bigint, n_links bigint"
_GROUP_BATCH_SIZE = 128
# A token whose groups hold more than _CROWD_SETS sets gets a hub, and a resulting component of more
# than _FAMILY_SETS sets is a family. Both only select between exact strategies; results are equal.
_CROWD_SETS, _FAMILY_SETS = 16_384, 512


def jaccard_components(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    *,
    count_links: bool = True,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for each ``(doc_id, text)`` row.

    Each document is a set of ``width``-word shingles, tokenized on ASCII whitespace with A-Z
    lowercased; a shorter text is a single shingle. Two documents are linked if their Jaccard
    similarity is at least ``threshold``. ``component_id`` is the smallest id in the connected
    component, and ``n_links`` is the number of directly linked documents. If ``count_links`` is
    false, that column is omitted and large near-duplicate clusters are much cheaper to process.

    Null texts and texts without words have no links. Texts are never truncated. Each row is a
    separate document, so duplicate rows are linked to each other. ``component_id`` is null only if
    every id in the component is null. Empty input produces an empty result.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "the width must be positive, and the threshold above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    profiles = materialize(
        shingle_profiles(documents, width, min_similarity), "profiles"
    )
    is_candidate = col("digest").isNotNull()

    def label_linked_sets() -> DataFrame:
        sets = _deduplicate_sets(profiles.filter(is_candidate))
        find_edges = _find_all_edges if count_links else _find_connecting_edges
        return _label_sets(sets, materialize(find_edges(sets, min_similarity), "links"))

    labels = materialize_with_cleanup(
        documents.sparkSession, label_linked_sets, "labels"
    )
    labelled = (
        materialize_and_join_lookup(profiles.filter(is_candidate), labels, ["digest"])
        .unionByName(profiles.filter(~is_candidate), allowMissingColumns=True)
        .select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "doc_id").alias("component_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )
    )
    return labelled if count_links else labelled.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the document with the smallest id in each of the ``jaccard_components``.

    All columns are preserved. If several rows share that id, one is chosen by the hash of its text.
    Rows with a null id cannot be distinguished, so all of them are kept.
    """
    components = jaccard_components(documents, width, threshold, count_links=False)
    canonical_ids = components.filter(col("doc_id") == col("component_id")).select(
        "doc_id"
    )
    rows = documents.filter(col("doc_id").isNotNull()).select(
        "doc_id", struct("*").alias("row")
    )
    # The deduplication and the join share a single shuffle of the texts.
    deduplicated = keep_first_per_key(rows, ["doc_id"], [xxhash64("row.text")]).join(
        canonical_ids, "doc_id", "semi"
    )
    return deduplicated.select("row.*").union(documents.filter(col("doc_id").isNull()))


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return one node per digest. ``shared`` is null if no other set has its rare tokens."""
    common_cols = ("n_shingles", "twins_link", "first_key", "second_key")
    sets = profiles.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"),
        count("*").alias("copies"),
        *(first(name).alias(name) for name in common_cols),
        when(first("reach") > count("*"), first("shared")).alias("shared"),
    )
    return materialize(sets.withColumn("node", monotonically_increasing_id()), "sets")


def _find_all_edges(sets: DataFrame, threshold: Fraction) -> DataFrame:
    groups = _build_token_groups(sets.withColumn("family", lit(NO_FAMILY)), threshold)
    return _open_groups(
        groups,
        _candidate_pairs(groups, _build_pruned_postings(groups), threshold),
        threshold,
    )


def _find_connecting_edges(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Like ``_find_all_edges``, but may skip edges between sets that are already connected."""
    groups = _build_token_groups(sets.withColumn("family", lit(NO_FAMILY)), threshold)
    postings = _build_pruned_postings(groups)
    hub_pairs, (n_hub_pairs,) = materialize_with_metrics(
        _hub_candidate_pairs(postings), "spokes", count("*")
    )
    if not n_hub_pairs:
        return _open_groups(
            groups, _candidate_pairs(groups, postings, threshold), threshold
        )

    hub_edges = materialize(_open_groups(groups, hub_pairs, threshold), "links")
    families, (n_members,) = materialize_with_metrics(
        _find_large_components(hub_edges), "families", count("*")
    )
    if n_members:
        with_family = sets.join(families, "node", "left").fillna({"family": NO_FAMILY})
        groups = _build_token_groups(with_family, threshold)
        postings = _build_pruned_postings(groups)
    return hub_edges.union(
        _open_groups(groups, _candidate_pairs(groups, postings, threshold), threshold)
    )


def _hub_candidate_pairs(postings: DataFrame) -> DataFrame:
    """Pair each group that has a hot token with itself and its hottest token's largest group."""
    hub = max_by("group", struct("members", "group")).alias("hub")
    token_stats = postings.groupBy("token").agg(F.sum("members").alias("crowd"), hub)
    return (
        materialize_and_join_lookup(
            postings, token_stats.filter(col("crowd") > _CROWD_SETS), ["token"]
        )
        .filter(isnotnull("crowd"))
        .groupBy(col("group").alias("first"))
        .agg(max_by("hub", struct("crowd", "hub")).alias("hub"))
        .select("first", explode(array_distinct(array("first", "hub"))).alias("second"))
    )


def _find_large_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, family)`` for components with more than ``_FAMILY_SETS`` nodes."""
    members = connected_components(edges.select("node", "neighbour"))
    large_components = (
        members.groupBy("component").count().filter(col("count") > _FAMILY_SETS)
    )
    family_members = materialize_and_join_lookup(
        members, large_components, ["component"]
    ).filter(isnotnull("count"))
    return family_members.select("node", col("component").alias("family"))


def _build_token_groups(sets: DataFrame, threshold: Fraction) -> DataFrame:
    schema = arrow_schema(GROUP_SCHEMA)

    def split_into_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        members = (
            GroupMember(*fields, np.frombuffer(shared, np.int64), family)
            for batch in split_batches(batches, "shared")
            for *fields, shared, family in zip(
                *map(objects, batch.columns), strict=True
            )
        )
        for rows in batched(build_groups(members, threshold), _GROUP_BATCH_SIZE):
            yield pa.RecordBatch.from_pylist(rows, schema)

    # The sort range-partitions the sets, spreading a large near-duplicate cluster across tasks.
    sorted_sets = sets.filter(col("shared").isNotNull()).orderBy(
        "family", "first_key", "second_key", "n_shingles", "node"
    )
    members = sorted_sets.select("node", "n_shingles", "copies", "shared", "family")
    return materialize(members.mapInArrow(split_into_groups, GROUP_SCHEMA), "groups")


def _candidate_pairs(
    groups: DataFrame, postings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the distinct ``(first, second)`` group pairs that may contain a match.

    Groups in the same family are never paired: a posting joins only to its token's other families.
    The joins are salted so that the pairs for a hot token are generated across many tasks.
    """
    has_no_family = col("family") == NO_FAMILY
    hot_tokens = HotKeys.of(postings, ["token"], paired=True)
    indexed = postings.filter("indexed").selectExpr(
        "token",
        "family AS sought",
        "`group` AS smaller",
        "least AS shortest",
        "most AS longest",
    )
    probes = join_salted(
        postings, indexed.select("token", "sought").distinct(), hot_tokens
    ).filter(has_no_family | (col("family") != col("sought")))
    larger, smaller = col("group"), col("smaller")
    length_filter = (col("shortest") <= col("most")) & (
        col("longest") * threshold.denominator >= col("least") * threshold.numerator
    )
    cross_pairs = (
        join_salted(probes, indexed, hot_tokens, also_on=["sought"])
        .filter((larger != smaller) & length_filter)
        .select(least(larger, smaller), greatest(larger, smaller))
        .toDF("first", "second")
    )
    self_pairs = groups.filter(has_no_family & (size("content.nodes") > 1)).select(
        "group", "group"
    )
    return cross_pairs.distinct().union(self_pairs)


def _build_pruned_postings(groups: DataFrame) -> DataFrame:
    """Build one posting per group and prefix token, pruning tokens that add no candidate pairs.

    All tokens of a common passage occur in the same groups, so one representative token is kept.
    """
    postings = groups.select(
        "group",
        "family",
        size("content.sizes").alias("members"),
        array_min("content.sizes").alias("least"),
        array_max("content.sizes").alias("most"),
        inline(arrays_zip("prefix", "indexed")).alias("token", "indexed"),
    )
    postings_hash = bit_xor(xxhash64("group", "indexed")).alias("holders")
    tokens = (
        postings.groupBy("token")
        .agg(postings_hash, ((count("*") > 1) & bool_or("indexed")).alias("connects"))
        .filter("connects")
        .groupBy("holders")
        .agg(F.min("token").alias("token"))
    )
    # Force a sort-merge join: the planner underestimates exploded tables and might broadcast one.
    return materialize(postings.join(tokens.hint("merge"), "token", "semi"), "postings")


def _open_groups(groups: DataFrame, pairs: DataFrame, threshold: Fraction) -> DataFrame:
    schema = arrow_schema(_EDGES_SCHEMA)

    def compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group_pairs = (
            pair for batch in batches for pair in zip(*batch.columns, strict=True)
        )
        edges = (
            find_links_between(TokenGroup(left), TokenGroup(right), threshold)
            for left, right in group_pairs
        )
        for chunk in batched(edges, _GROUP_BATCH_SIZE):
            yield pa.record_batch(list(np.concatenate(chunk).T), schema=schema)

    # A hub is paired with every group in its family, which skews the join keys.
    materialized_pairs, (n_pairs,) = materialize_with_metrics(
        pairs, "pairs", count("*")
    )
    pairs = materialized_pairs
    for side in ("first", "second"):
        contents = groups.select("group", "content").toDF(side, f"{side}_group")
        hot_groups = HotKeys.of(
            materialized_pairs, [side], at_most=n_pairs, paired=True
        )
        pairs = (
            join_salted(pairs, contents, hot_groups)
            if hot_groups
            else pairs.join(contents, side)
        )
    return pairs.select("first_group", "second_group").mapInArrow(
        compare_groups, _EDGES_SCHEMA
    )


def _label_sets(sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(digest, component_id, n_links)`` for sets whose documents have any links."""
    components = connected_components(edges.select("node", "neighbour"))
    link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    n_duplicate_links = when(col("twins_link"), col("copies") - 1).otherwise(0)
    labelled = materialize(
        sets.join(components, "node", "left")
        .join(link_counts, "node", "left")
        .select(
            "digest",
            "first_id",
            coalesce("component", "node").alias("root"),
            (coalesce("n_links", lit(0)) + n_duplicate_links).alias("n_links"),
        )
        .filter(col("n_links") > 0),
        "linked",
    )
    component_ids = labelled.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return materialize_and_join_lookup(labelled, component_ids, ["root"]).select(
        "digest", "component_id", "n_links"
    )
