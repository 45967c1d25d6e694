"""Parse an HTML page into a tree of layout elements and a list of text blocks.

Like a browser, the parser tolerates missing or unmatched end tags and truncated input. Plain
paragraphs, headings and list items are stored as text of the enclosing element rather than as
tree nodes, so the tree structure does not depend on the length of the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Cues: element roles inferred from the markup. FURNITURE marks boilerplate; _SUSPECT marks a
# candidate that is treated as boilerplate unless it wraps the article.
PLAIN = "plain"
ARTICLE = "article"
MAIN = "main"
FURNITURE = "furniture"
_SUSPECT = "suspect"
# A boilerplate candidate that may instead be the article's own header.
_HEADER = "header"
# An element inside the article whose class or id only resembles boilerplate, e.g. "side-effects".
UNCERTAIN = "doubted"


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


_CONTAINER_TAGS = _name_set(
    "article aside center dialog div footer form header main menu nav section"
)
_LIST_AND_TABLE_TAGS = _name_set("dl ol table td tr ul")
_BLOCK_TAGS = (_CONTAINER_TAGS | _LIST_AND_TABLE_TAGS) | _name_set(
    "address blockquote caption dd details dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup "
    "legend li p pre summary th"
)
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_ENTRY_TAGS = _name_set("article div li section")
_VOID_TAGS = _name_set("area base col embed img input link meta param source track wbr")
_NON_TEXT_TAGS = _name_set(
    "audio button canvas datalist object select svg template video"
)
# Maps a start tag to the open tags it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = dict(
    li="li", dd="dd dt", dt="dd dt", td="td th", th="td th", tr="td th tr"
)

# Cues for semantic tags and ARIA roles.
_TAG_CUES = {
    "article": ARTICLE,
    "main": MAIN,
    "form": _SUSPECT,
    **dict.fromkeys(_name_set("aside dialog footer menu nav"), FURNITURE),
    **dict.fromkeys(
        _name_set("alert banner complementary contentinfo navigation search"), FURNITURE
    ),
}
# Class and id tokens commonly used for boilerplate, in three groups: web-specific terms, ambiguous
# words that could also be an article's topic, and generic UI component words.
_STRONG_BOILERPLATE_WORDS = _name_set(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments footer gdpr login "
    "masthead nav navbar newsletter pager pagination popup promo sidebar signup sponsored "
    "subscribe toolbar topbar widget"
)
_BOILERPLATE_WORDS = _STRONG_BOILERPLATE_WORDS | _name_set(
    "advertising alert aside banner consent cookie cookies copyright disclaimer foot header menu "
    "modal navigation notice recommended related replies reply share sharing side social sponsor"
)
_COMPONENT_WORDS = _name_set(
    "area articles bar block box button buttons container form icons item items links list panel "
    "posts slot stories tools wrap wrapper"
)

# Maximum length of a text block that can count as a byline (author and date).
_BYLINE_CHARS = 60

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | (iframe|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?
      | [!?][^>]*>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_HINT = re.compile("hidden|none", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Modifier classes such as "has-sidebar" or "tag-social" do not identify an element's role.
_MODIFIER_CLASS = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_DIGITS = re.compile("[0-9]+")
# int() rejects strings with thousands of digits; eight already exceed the maximum code point.
_LONG_CHAR_REFERENCE = re.compile("&#0*([0-9]{8})[0-9]*")


@dataclass
class Element:
    """A layout element. Elements are stored in document order, so parents precede children.

    Attributes:
        parent: Index of the parent element; the root, at index 0, is its own parent.
        label: The tag, followed by the classes and id with digits removed.
        cue: The role inferred from the markup.
        in_content: Whether this element or an ancestor is marked up as article or main content.
        style: Labels of the direct child blocks and elements.
        texts: Text blocks directly inside this element.
        link_chars: Number of characters in ``texts`` that are link text.
        headline: Whether this element directly contains an ``h1``.
        first_block: Number of text blocks on the page before this element.
        entry: Whether it starts with a byline or link followed by more text, like a comment or
            teaser.
        hinted: Whether the cue is based only on an ambiguous word in the class or id.
    """

    parent: int
    label: str
    cue: str = PLAIN
    in_content: bool = False
    style: list[str] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: int = 0
    headline: bool = False
    first_block: int = 0
    entry: bool = False
    hinted: bool = False


class _OpenTag(NamedTuple):
    tag: str
    place: int
    unseen: bool


def parse_page(
    html: str, use_markup: bool
) -> tuple[list[Element], list[tuple[int, str]]]:
    """Return a page's elements and its ``(element index, text)`` blocks in document order."""
    parser = _PageParser()
    parts = _MARKUP.split(html)
    parser.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        *(parts[i::5] for i in range(2, 6)), strict=True
    ):
        if slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()

    elements = parser.elements
    parents = [element.parent for element in elements]
    block_counts = subtree_sums(parents, (len(element.texts) for element in elements))
    cues = _resolve_cues(elements, parents) if use_markup else [PLAIN] * len(elements)
    for element, cue, n_blocks in zip(elements, cues, block_counts, strict=True):
        element.cue = cue
        if n_blocks > 1 and element.label.partition(".")[0] in _ENTRY_TAGS:
            element.entry = parser.opens_entry[element.first_block]
    return elements, parser.blocks


def subtree_sums(parents: list[int], values: Iterable[float]) -> list[float]:
    """Return, for each tree node, the sum of ``values`` over the node and its descendants."""
    totals = list(values)
    for index in range(len(parents) - 1, 0, -1):
        totals[parents[index]] += totals[index]
    return totals


def propagate_to_descendants(parents: list[int], flags: Iterable[bool]) -> list[bool]:
    """Return, for each tree node, whether it or any of its ancestors is flagged."""
    propagated = list(flags)
    for index, parent in enumerate(parents):
        propagated[index] |= propagated[parent]
    return propagated


class _PageParser:
    def __init__(self) -> None:
        self.elements = [Element(0, "body")]
        self.blocks: list[tuple[int, str]] = []
        self.opens_entry: list[bool] = []
        self._stack = [_OpenTag("", 0, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_depth = self._link_chars = 0

    def add_text(self, text: str) -> None:
        if not self._stack[-1].unseen:
            text = (
                unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._pieces.append(text)
            if self._link_depth:
                self._link_chars += len(" ".join(text.split()))

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            tag, index, _ = self._stack[-1]
            self.blocks.append((index, text))
            self.elements[index].texts.append(text)
            self.elements[index].link_chars += self._link_chars
            is_byline = len(text) <= _BYLINE_CHARS and text[-1] not in ".!?"
            is_link = 2 * self._link_chars > len(text)
            self.opens_entry.append(is_link or (is_byline and tag not in _HEADING_TAGS))
        self._pieces.clear()
        self._link_chars = 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self.end_block()
        elif tag in _BLOCK_TAGS:
            if tag in ("div", "p") and self._stack[-1].tag == "li":
                self._give_item_an_element()
            self.end_block()
            while self._stack[-1].tag in ("p", *_IMPLIED_END_TAGS.get(tag, "").split()):
                self._pop()
            self._push(
                tag,
                self._place_block(tag, attributes),
                self._is_unseen(tag, attributes),
            )
        elif tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        elif self._is_unseen(tag, attributes):
            if not attributes.endswith("/"):
                self._push(tag, self._stack[-1].place, True)
        elif tag == "a" and "href" in attributes.lower():
            # Inside an h1, count only home page links (logos): headlines often link to their article.
            if (
                not self._open_tags["h1"]
                or _parse_attributes(attributes).get("href") == "/"
            ):
                self._link_depth = len(self._stack)

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        elif tag == "a":
            self._link_depth = 0
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def _push(self, tag: str, element_index: int, is_hidden: bool) -> None:
        self._stack.append(_OpenTag(tag, element_index, is_hidden))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag = self._stack.pop().tag
        self._open_tags[tag] -= 1
        if len(self._stack) < self._link_depth:
            self._link_depth = 0
        return tag

    def _is_unseen(self, tag: str, attributes: str) -> bool:
        if self._stack[-1].unseen or tag in _NON_TEXT_TAGS:
            return True
        if not _HIDDEN_HINT.search(attributes):
            return False
        values = _parse_attributes(attributes)
        return "hidden" in values or bool(_HIDDEN_STYLE.search(values.get("style", "")))

    def _place_block(self, tag: str, attributes: str) -> int:
        """Return the index of the element that owns this block's text, creating one if needed."""
        index = self._stack[-1].place
        parent = self.elements[index]
        label, cue, is_ambiguous = _classify_element(tag, attributes)
        if tag == "header" and cue == PLAIN and not parent.in_content:
            cue = _HEADER
        parent.style.append(label)
        is_layout = tag in _CONTAINER_TAGS or (
            tag in _LIST_AND_TABLE_TAGS and not parent.in_content
        )
        if is_layout or label != tag or cue != PLAIN:
            index = self._add_element(index, label, cue)
            self.elements[index].hinted = is_ambiguous
        if tag == "h1":
            self.elements[index].headline = True
        return index

    def _give_item_an_element(self) -> None:
        """Promote the open list item to a layout element once it contains nested blocks."""
        parent, item = self._stack[-2:]
        if item.place == parent.place:
            self._stack[-1] = item._replace(
                place=self._add_element(item.place, item.tag, PLAIN)
            )

    def _add_element(self, parent: int, label: str, cue: str) -> int:
        in_content = self.elements[parent].in_content or cue in (ARTICLE, MAIN)
        self.elements.append(
            Element(parent, label, cue, in_content, first_block=len(self.blocks))
        )
        return len(self.elements) - 1


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }


def _classify_element(tag: str, attributes: str) -> tuple[str, str, bool]:
    """Return an element's label, its cue, and whether the cue is based on an ambiguous name."""
    if not attributes:
        return tag, _TAG_CUES.get(tag, PLAIN), False
    values = _parse_attributes(attributes)
    classes, ids = (
        _MODIFIER_CLASS.sub("", values.get(name, "")) for name in ("class", "id")
    )
    label = ".".join([tag, *_DIGITS.sub("", f"{classes} {ids}").split()])
    cue = _TAG_CUES.get(values.get("role", "").lower()) or _TAG_CUES.get(tag, PLAIN)
    matched_words = _BOILERPLATE_WORDS & _tokenize_names(f"{classes} {ids}")
    if cue not in (PLAIN, ARTICLE) or not matched_words:
        return label, cue, False
    # Ids are often generated from heading text, so even a strong boilerplate word may be a topic.
    is_unambiguous = _STRONG_BOILERPLATE_WORDS & _tokenize_names(classes) or any(
        map(_is_boilerplate_name, f"{classes} {ids}".split())
    )
    cue = _HEADER if matched_words == {"header"} else _SUSPECT
    return label, cue, tag in _HEADING_TAGS or not is_unambiguous


def _tokenize_names(names: str) -> set[str]:
    return set(map(str.lower, _NAME_WORD.findall(names)))


def _is_boilerplate_name(name: str) -> bool:
    """Return whether a name is clearly boilerplate: "comments" or "share-buttons", not "share"."""
    words = _tokenize_names(name)
    topic_words = words - _COMPONENT_WORDS
    return bool(topic_words) and topic_words <= (
        _BOILERPLATE_WORDS if len(words) > 1 else _STRONG_BOILERPLATE_WORDS
    )


def _resolve_cues(elements: list[Element], parents: list[int]) -> list[str]:
    """Resolve boilerplate candidates to final cues and propagate boilerplate to descendants.

    Candidates that wrap the content or are its header become ``PLAIN``. Those inside an article
    that only have an ambiguous name become ``UNCERTAIN``.
    """
    char_counts = subtree_sums(
        parents, (sum(map(len, element.texts)) for element in elements)
    )
    headline_counts = subtree_sums(parents, (element.headline for element in elements))
    content_marker_counts = subtree_sums(
        parents, (e.cue == MAIN or (e.headline and e.in_content) for e in elements)
    )
    boilerplate_counts = subtree_sums(
        parents, (element.cue == FURNITURE for element in elements)
    )
    last_headline = max((i for i, e in enumerate(elements) if e.headline), default=None)
    has_last_headline = subtree_sums(
        parents, (i == last_headline for i in range(len(elements)))
    )
    cues = []
    for index, element in enumerate(elements):
        if index and cues[element.parent] == FURNITURE:
            cues.append(FURNITURE)
        elif element.cue in (_SUSPECT, _HEADER):
            wraps_content = content_marker_counts[index] or (
                headline_counts[index] and 2 * char_counts[index] > char_counts[0]
            )
            is_inner_header = (
                element.cue == _HEADER
                and element.parent
                and not boilerplate_counts[index]
            )
            is_content_header = is_inner_header and has_last_headline[index]
            parent = elements[element.parent]
            in_article = (
                parent.in_content
                or parent.headline
                or (element.parent and parent.texts)
            )
            fallback_cue = UNCERTAIN if element.hinted and in_article else FURNITURE
            cues.append(PLAIN if wraps_content or is_content_header else fallback_cue)
        else:
            cues.append(element.cue)
    return cues
