"""Mixing sources to target weights by systematic sampling, in built-in expressions alone.

Each document of a source is expected ``target / source size`` times. These expectations are summed
along the source, one random offset is added, and a document is taken once for each whole number
that its stretch of the sum crosses. Documents are lined up by size, so the words taken from a
source miss its target by less than its largest document. The sum is made slice by slice, in whole
numbers, so no source goes through one task and no result depends on partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    isnull,
    least,
    lit,
    md5,
    pmod,
    regexp_count,
    sequence,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from dialwright.operators.ranking import keep_first_per_key, with_row_number
from dialwright.operators.sequences import running_total, scan_in_slices
from dialwright.operators.skew import materialize_and_join_lookup
from dialwright.sources.workspace import materialize, materialize_with_metrics

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Expected copies are counted in parts of a copy, in a type whose sums outgrow 64 bits.
_PARTS_PER_COPY, _PARTS = 10**12, "decimal(24,0)"


@dataclass(frozen=True)
class MixConfig:
    """How to mix.

    Attributes:
        weights: Each source's weight by name, with 0 for those not named. Or a list of weights that
            is dealt round and round to the sources in code point order, null last.
        share: The size of the mix, as a multiple of the size of all documents.
        max_repeats: No source's target exceeds this many times its size. What it cannot take is
            shared among the others by weight; the mix is smaller only if none can take it.
        seed: Chooses the offsets and the order of equally long documents.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.share < 0 or self.max_repeats < 1:
            raise ValueError(
                "weights and the share must be 0 or more, and repeats 1 or more"
            )


def plan_mix(documents: DataFrame, recipe: MixConfig) -> DataFrame:
    """How often the mix takes each of the documents ``(doc_id, source, text)``.

    The columns are ``doc_id``, ``source``, ``size`` (in words between ASCII white space),
    ``source_size``, the source's ``target`` and ``copies``. A null or empty text has size 0, and a
    source without words gives nothing. A text is taken whole or not at all, so a very long one can
    move its source off the target by its own size. Null is a source and an id like any other. Rows
    that agree in all three columns are one document. Equal sizes are ordered by a seeded hash, so
    reruns agree. No documents give no rows.
    """
    return _build_plan(documents, recipe).drop("content")


def mix_sources(documents: DataFrame, recipe: MixConfig) -> DataFrame:
    """The documents with all their columns, each as many times as ``plan_mix`` says."""
    rows = documents.select(_content_hash(recipe), struct("*").alias("row"))
    copies = (
        _build_plan(documents, recipe)
        .filter(col("copies") > 0)
        .select("content", "copies")
    )
    # The texts are shuffled once, for both the removal of repeats and the join.
    taken = keep_first_per_key(rows, ["content"], ["content"]).join(copies, "content")
    return taken.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _content_hash(recipe: MixConfig) -> Column:
    """A seeded digest that tells different rows apart, even under one id."""
    seed = lit(recipe.seed).alias("seed")
    text = md5("text").alias("text")
    return unhex(md5(to_json(struct(seed, "doc_id", "source", text)))).alias("content")


def _build_plan(documents: DataFrame, recipe: MixConfig) -> DataFrame:
    size = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("bigint")
    rows = documents.select(
        "doc_id", _content_hash(recipe), "source", size.alias("size")
    )
    sized = materialize(rows.distinct(), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    rated = materialize_and_join_lookup(
        sized, _compute_targets(sources, recipe), ["source"]
    ).withColumn("expected", (rate * _PARTS_PER_COPY).cast(_PARTS))

    expected = col("expected")
    copy = lit(_PARTS_PER_COPY)
    summed = scan_in_slices(
        rated, ["source"], ["size", "content"], so_far=running_total(expected)
    )
    reached = col("so_far") + pmod(xxhash64(lit(recipe.seed), "source"), copy)
    before, after = (
        call_function("div", parts, copy) for parts in (reached - expected, reached)
    )
    copies = (after - before).cast("int").alias("copies")
    return summed.select(*sized.columns, "source_size", "target", copies)


def _compute_targets(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """Raise the words per unit of weight until the sources below their limit take up the rest."""
    weighed, (total,) = materialize_with_metrics(
        _with_weights(sources, recipe.weights), "sources", F.sum("source_size")
    )
    weight = col("weight")
    limit = col("source_size") * recipe.max_repeats
    level = 0.0
    while True:
        is_full = weight * level > limit
        given, free_weight = weighed.agg(
            F.sum(when(is_full, limit).otherwise(0)), F.sum(when(~is_full, weight))
        ).first()
        raised = (
            (recipe.share * total - given) / float(free_weight)
            if free_weight
            else level
        )
        if raised <= level:
            break
        level = raised
    target = least(weight * level, limit.cast("double"))
    return weighed.select("source", "source_size", target.alias("target"))


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        named = [(source, float(weight)) for source, weight in weights.items()]
        table = sources.sparkSession.createDataFrame(
            named, "source string, weight double"
        )
        sources, weight = materialize_and_join_lookup(
            sources, table, ["source"]
        ), coalesce("weight", lit(0.0))
    else:
        sources = sources.withColumn("unnamed", isnull("source"))
        sources = with_row_number(sources, [], ["unnamed", "source"], "place")
        turn = ((col("place") - 1) % len(weights)).cast("int")
        weight = lit([float(weight) for weight in weights])[turn]
    return sources.select(
        "source", "source_size", weight.cast("decimal(28,12)").alias("weight")
    )
