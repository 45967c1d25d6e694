"""Main text extraction from web pages using site style trees (Yi, Liu and Li, KDD 2003).

The pages of a host are merged into one tree. A node with the same style and text on many pages is
boilerplate; one whose presentation or content varies is important. The tree is a table with one row
per node, built by aggregation, so a host of any size is distributed across all tasks. Pruning runs
once per layout (the part of the tree that a page uses), and the resulting keep masks are joined to
the pages. Only hashes and counts are shuffled while the tree is built.

Entropy cannot distinguish an article from rotating ads or reader comments, and gives no signal for
a single-page host. Markup cues (``nav``, ``class="ad"``, ``article``) are therefore added to a
node's importance as a prior, and link text is down-weighted. The tree can override a prior: an
``article`` that is identical on all pages is removed, and a section with a boilerplate-like name is
kept if its text varies. Comments and teasers without markup cues are detected in the merged tree as
a style that repeats among siblings: a byline or link followed by text.
"""

from __future__ import annotations

from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    inline,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from dialwright.llm.batches import map_batches, objects, whole_text
from dialwright.llm.page_outline import (
    ARTICLE,
    UNCERTAIN,
    FURNITURE,
    MAIN,
    Element,
    subtree_sums,
    parse_page,
    propagate_to_descendants,
)
from dialwright.operators.ranking import keep_first_per_key
from dialwright.operators.skew import materialize_and_join_lookup
from dialwright.sources.workspace import materialize

# Controls how slowly weight shifts from content to presentation as a node's style count grows.
_ATTENUATION = 0.9
# Importance added per markup cue. Ads and comments vary as much as any article, so explicit
# boilerplate must fall below the default threshold even at maximum entropy.
_PRIORS = {ARTICLE: 0.25, UNCERTAIN: -0.3, FURNITURE: -0.7}
# Floor on a site's page count, so that two pages alone never mark a node as boilerplate.
_MIN_SITE_PAGES = 4
# Shares of a page's informative text needed to, respectively, trust a content cue, protect a
# subtree from being pruned entirely, and select a subtree as the main content.
_CREDIBLE_SHARE = 1 / 5
_ESSENTIAL_SHARE = 1 / 3
_DOMINANT_SHARE = 2 / 3
# Minimum share of a host's same-label siblings that must look like entries to count as a list.
_LISTED_SHARE = 0.8

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_OUTLINE_SCHEMA = """host string, layout bigint, content bigint, nodes array<struct<
    node: bigint, parent: int, label: string, cue: string, headline: boolean, parent_node: bigint,
    style: bigint, chars: bigint, link_chars: bigint, entry: boolean,
    features: array<struct<feature: bigint, length: bigint>>>>"""
_BLOCKS_SCHEMA = """page_id bigint, url string, layout bigint,
    blocks array<struct<place: int, text: string>>"""


def extract_main_text(
    pages: DataFrame, threshold: float = 0.4, use_markup: bool = True
) -> DataFrame:
    """Return ``(page_id, url, text)`` with the main text of each ``(page_id, url, html)`` row.

    The text contains the retained blocks in page order, one per line, with character references
    decoded and whitespace collapsed. Null, empty and all-boilerplate pages yield an empty string.
    Pages without a host are treated as one site. Each input row produces one output row regardless
    of id or length, but duplicate pages count once in the tree. Empty input yields empty output.

    Args:
        pages: Input pages. More pages per host improve boilerplate detection.
        threshold: Importance, from 0 to 1, below which a subtree is pruned.
        use_markup: Pass False to ignore cues from tags, roles and class names.
    """
    pages = _with_host(pages)
    outlines = _extract_outlines(pages, use_markup)
    keep_masks = _compute_keep_masks(outlines, _merge_outlines(outlines), threshold)

    def extract_blocks(batch: pa.RecordBatch) -> list:
        parsed = [parse_page(html, use_markup) for html in objects(batch["html"])]
        elements, blocks = zip(*parsed, strict=True)
        layouts = list(map(_layout, objects(batch["host"]), elements))
        return [batch["page_id"], batch["url"], layouts, blocks]

    blocks = map_batches(pages, "html", extract_blocks, _BLOCKS_SCHEMA)
    joined = materialize_and_join_lookup(
        blocks, keep_masks, ["layout"], entries=F.size("keep"), keys_from=outlines
    )
    main_blocks = F.filter("blocks", lambda block: col("keep")[block["place"]])
    return joined.select(
        "page_id", "url", array_join(main_blocks["text"], "\n").alias("text")
    )


def build_site_style_tree(pages: DataFrame, use_markup: bool = True) -> DataFrame:
    """Build each host's style tree, one row per node. Input is as for ``extract_main_text``.

    Each row has ``host``, ``node``, ``parent_node`` and ``label``, the number of ``pages``
    containing the node, its number of ``styles``, its mean ``chars`` and ``link_chars``, and two
    importance scores from 0 to 1: ``presentation``, the entropy of its styles, and ``content``, one
    minus the mean entropy of its text blocks across the host's pages. ``listed`` is true if the
    node belongs to a list of repeated entries, such as comments or teasers.
    """
    return _merge_outlines(_extract_outlines(_with_host(pages), use_markup))


def _with_host(pages: DataFrame) -> DataFrame:
    host = lower(regexp_extract(whole_text("url"), _HOST_PATTERN, 1)).alias("host")
    return pages.select(col("page_id").cast("bigint"), "url", host, whole_text("html"))


def _hash(*parts: object) -> int:
    return xxh3_64_intdigest("\n".join(map(str, parts)).encode()) - 2**63


def _layout(host: str, elements: list[Element]) -> int:
    return _hash(host, *((e.parent, e.label, e.cue, e.headline) for e in elements))


def _extract_outlines(pages: DataFrame, use_markup: bool) -> DataFrame:
    def build_outlines(batch: pa.RecordBatch) -> zip:
        trees = (parse_page(html, use_markup)[0] for html in objects(batch["html"]))
        return zip(*map(_build_outline, objects(batch["host"]), trees), strict=True)

    outlines = map_batches(
        pages.select("host", "html"), "html", build_outlines, _OUTLINE_SCHEMA
    )
    return materialize(outlines, "outlines")


def _build_outline(host: str, elements: list[Element]) -> tuple:
    """Build a page's hashed outline, keying nodes by their path of labels and sibling positions."""
    nodes = []
    content_hashes = []
    sibling_counts = Counter()
    for element in elements:
        parent_id = nodes[element.parent]["node"] if nodes else None
        sibling_counts[parent_id, element.label] += 1
        features = {_hash(text): len(text) for text in element.texts}
        nodes.append(
            vars(element)
            | {
                "node": _hash(
                    host,
                    parent_id,
                    element.label,
                    sibling_counts[parent_id, element.label],
                ),
                "parent_node": parent_id,
                "style": _hash(*element.style),
                "chars": sum(map(len, element.texts)),
                "features": list(features.items()),
            }
        )
        if element.cue != FURNITURE:
            content_hashes.extend(features)
    return host, _layout(host, elements), _hash(*content_hashes), nodes


def _merge_outlines(outlines: DataFrame) -> DataFrame:
    # Deduplicate so that an article served under many URLs is not mistaken for boilerplate.
    deduplicated = materialize(
        keep_first_per_key(outlines, ["layout", "content"], [xxhash64("nodes")]),
        "outlines",
    )
    nodes = deduplicated.select("host", inline("nodes"))
    sibling_window = Window.partitionBy("host", "parent_node", "label")
    entry_share = F.sum("entries").over(sibling_window) / F.sum("pages").over(
        sibling_window
    )
    node_keys = ["host", "node", "parent_node", "label"]
    uses = col("uses")
    n_pages = F.sum("uses")

    style_entropy = try_divide(
        log(n_pages) - F.sum(uses * log(uses)) / n_pages, log(n_pages)
    )
    style_stats = (
        nodes.groupBy(*node_keys, "style")
        .agg(
            count("*").alias("uses"),
            count_if("entry").alias("entries"),
            *(F.sum(c).alias(c) for c in ("chars", "link_chars")),
        )
        .groupBy(*node_keys)
        .agg(
            n_pages.alias("pages"),
            count("*").alias("styles"),
            F.sum("entries").alias("entries"),
            *((F.sum(c) / n_pages).alias(c) for c in ("chars", "link_chars")),
            F.round(coalesce(style_entropy, lit(1.0)), 6).alias("presentation"),
        )
        .withColumn(
            "listed",
            (count("*").over(sibling_window) > 1) & (entry_share >= _LISTED_SHARE),
        )
        .drop("entries")
    )
    text_stats = (
        nodes.select("node", inline("features"))
        .groupBy("node", "feature")
        .agg(count("*").alias("uses"), F.sum("length").alias("length"))
        .groupBy("node")
        .agg((F.sum(col("length") * log(uses)) / F.sum("length")).alias("spread"))
    )
    host_stats = deduplicated.groupBy("host").agg(
        log(greatest(count("*"), lit(_MIN_SITE_PAGES))).alias("widest_spread")
    )
    content_importance = 1 - coalesce("spread", lit(0.0)) / col("widest_spread")
    tree = materialize_and_join_lookup(
        style_stats.join(text_stats, "node", "left"),
        host_stats,
        ["host"],
        keys_from=nodes,
    )
    return tree.select(
        *style_stats.columns, F.round(content_importance, 6).alias("content")
    )


def _compute_keep_masks(
    outlines: DataFrame, tree: DataFrame, threshold: float
) -> DataFrame:
    """Return ``(layout, keep)``, where ``keep`` flags the nodes whose direct text is retained."""
    layout_cols = ["parent", "label", "cue", "headline"]
    stat_cols = ["styles", "presentation", "content", "chars", "link_chars", "listed"]
    nodes = (
        outlines.select("layout", posexplode("nodes").alias("place", "at"))
        .select("layout", "place", "at.node", *(f"at.{name}" for name in layout_cols))
        .distinct()
    )
    layouts = (
        materialize_and_join_lookup(nodes, tree.select("node", *stat_cols), ["node"])
        .groupBy("layout")
        .agg(
            sort_array(collect_list(struct("place", *layout_cols, *stat_cols))).alias(
                "nodes"
            )
        )
    )

    def prune_layouts(batch: pa.RecordBatch) -> list:
        trees = (
            [SimpleNamespace(**node) for node in row.as_py()] for row in batch["nodes"]
        )
        return [batch["layout"], [_prune(nodes, threshold) for nodes in trees]]

    return map_batches(
        layouts, "nodes", prune_layouts, "layout bigint, keep array<boolean>"
    )


def _prune(nodes: list[SimpleNamespace], threshold: float) -> list[bool]:
    parents = [node.parent for node in nodes]
    weights = _suppress_comments_and_teasers(
        nodes, parents, _informative_chars(nodes, parents, threshold)
    )
    subtree_weights = subtree_sums(parents, weights)
    main_idx = _find_main_content_node(nodes, parents, weights, subtree_weights)
    in_main = propagate_to_descendants(
        parents, (node.place == main_idx for node in nodes)
    )
    is_noise = (
        importance < threshold and weight < _ESSENTIAL_SHARE * subtree_weights[0]
        for importance, weight in zip(
            _subtree_importance(nodes, parents), subtree_weights, strict=True
        )
    )
    removed = propagate_to_descendants(parents, is_noise)
    return [weights[i] > 0 and in_main[i] and not removed[i] for i in range(len(nodes))]


def _composite_importance(node: SimpleNamespace, base_score: float) -> float:
    """Boost the importance of a node's contents according to its presentation entropy."""
    return (
        base_score
        + (1 - base_score) * (1 - _ATTENUATION**node.styles) * node.presentation
    )


def _subtree_importance(
    nodes: list[SimpleNamespace], parents: list[int]
) -> list[float]:
    """Compute composite importance bottom-up, weighted by text length."""
    own_chars = [node.chars * (node.cue != FURNITURE) for node in nodes]
    subtree_chars = subtree_sums(parents, own_chars)
    link_chars = subtree_sums(
        parents, (node.link_chars * (node.cue != FURNITURE) for node in nodes)
    )
    weighted_sums = [own_chars[node.place] * node.content for node in nodes]
    importance = [0.0] * len(nodes)
    for node in reversed(nodes):
        if size := subtree_chars[node.place]:
            composite = _composite_importance(node, weighted_sums[node.place] / size)
            weighted_sums[node.parent] += size * composite
            importance[node.place] = composite * (1 - link_chars[node.place] / size)
    return importance


def _informative_chars(
    nodes: list[SimpleNamespace], parents: list[int], threshold: float
) -> list[float]:
    """Weight each node's text length by importance; 0 for noise or outside marked-up content."""

    def compute_weight(node: SimpleNamespace) -> float:
        content_chars = (
            node.chars if node.cue == ARTICLE else node.chars - node.link_chars
        )
        weight = content_chars * _composite_importance(
            node, node.content
        ) + node.chars * _PRIORS.get(node.cue, 0)
        return min(weight, node.chars) if weight >= threshold * node.chars else 0.0

    weights = [compute_weight(node) for node in nodes]
    for cue in (MAIN, ARTICLE):
        cue_mask = propagate_to_descendants(
            parents, (node.cue == cue for node in nodes)
        )
        masked_weights = [
            weight * inside for weight, inside in zip(weights, cue_mask, strict=True)
        ]
        if sum(masked_weights) >= _CREDIBLE_SHARE * sum(weights):
            weights = masked_weights
    return weights


def _suppress_comments_and_teasers(
    nodes: list[SimpleNamespace], parents: list[int], weights: list[float]
) -> list[float]:
    """Zero out the weights of comments, teasers and their list captions.

    An entry is kept if it contains the headline, is embedded among the article's paragraphs, or
    outweighs all text outside the lists, as forum posts do.
    """
    subtree_weights = subtree_sums(parents, weights)
    headlines = subtree_sums(parents, (node.headline for node in nodes))
    is_entry = [node.listed and not headlines[node.place] for node in nodes]
    flagged_weights = zip(
        weights, propagate_to_descendants(parents, is_entry), strict=True
    )
    non_entry_weights = subtree_sums(
        parents, (w * (not in_entry) for w, in_entry in flagged_weights)
    )
    is_minor = [
        is_entry[n.place]
        and weights[n.parent] < subtree_weights[n.place] < non_entry_weights[0]
        for n in nodes
    ]
    captions = {
        parent
        for i, parent in enumerate(parents)
        if is_minor[i]
        and non_entry_weights[parent] < subtree_weights[i]
        and not headlines[parent]
    }
    removed = propagate_to_descendants(parents, is_minor)
    return [0.0 if removed[i] or i in captions else w for i, w in enumerate(weights)]


def _find_main_content_node(
    nodes: list[SimpleNamespace],
    parents: list[int],
    weights: list[float],
    subtree_weights: list[float],
) -> int:
    """Find the deepest node that holds most of the informative text and can be the full article."""
    headlines = subtree_sums(
        parents, (n.headline and weights[n.place] > 0 for n in nodes)
    )
    sibling_counts = Counter(
        (node.parent, node.label) for node in nodes if subtree_weights[node.place]
    )
    main_idx = 0
    for node in nodes[1:]:
        if weights[main_idx] or nodes[main_idx].cue == ARTICLE:
            break
        is_dominant = (
            node.parent == main_idx
            and subtree_weights[node.place] > _DOMINANT_SHARE * subtree_weights[0]
        )
        keeps_headline = headlines[node.place] or not headlines[main_idx]
        if is_dominant and keeps_headline and sibling_counts[main_idx, node.label] == 1:
            main_idx = node.place
    return main_idx
