"""Parse an HTML page into a tree of containers and text blocks, and score each container as main content.

A container's path identifies it and its ancestors by tag and first class or id. Numeric IDs and sibling positions
are omitted, so that pages built from the same template get the same paths.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from operator import attrgetter
from typing import NamedTuple

# HTML tags grouped by their role in text extraction.
_CONTAINER_TAGS = frozenset("article body center div main section table td".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _BOILERPLATE_TAGS
    | _HEADING_TAGS
    | frozenset(
        "address blockquote br caption dd details dl dt fieldset figcaption figure hr li ol p pre summary th tr ul".split()
    )
)

# Keywords in a class, id or role that indicate boilerplate or article content.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr header masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_NON_WRAPPER_KEYWORDS = frozenset(
    "comment comments header masthead related replies reply".split()
)
_ARTICLE_KEYWORDS = frozenset("article body content entry main post story text".split())
_BOOST_BY_TAG = {"article": 4, "main": 1.5}
_MODIFIER_CLASS_PATTERN = re.compile(
    r"\S*\b(?:category|has|no|tag|with|without)[-_]\S+"
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>iframe|noscript|script|style|textarea|title)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
      | <[!?][^>]*+>?
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_CAMEL_CASE_BOUNDARY_PATTERN = re.compile("(?<=[a-z])(?=[A-Z])")
_NUMERIC_ID_PATTERN = re.compile(r"[-_]\d+|\d{3,}")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, repr=False)
class Node:
    """A container. ``furniture`` flags boilerplate, and ``prose`` counts characters outside links and boilerplate."""

    step: str = ""
    parent: Node | None = None
    tag: str = "body"
    words: frozenset[str] = frozenset()
    furniture: bool = False
    children: list[Node] = field(default_factory=list)
    has_headline: bool = False
    prose: int = 0
    score: float = 0.0

    def lineage(self) -> Iterator[Node]:
        """Yield this node, then its ancestors up to the root."""
        node = self
        while node:
            yield node
            node = node.parent

    @property
    def path(self) -> str:
        """The path from the body to this node, such as ``/div.page/article``."""
        return "/".join(node.step for node in reversed(list(self.lineage())))


class Block(NamedTuple):
    """A text block, such as a paragraph, with its container and its non-link character count."""

    node: Node
    text: str
    prose: int


class _Element(NamedTuple):
    tag: str
    node: Node
    hidden: bool = False
    linked: bool = False


def _open_element(
    tag: str, raw_attributes: str, parent: _Element, nodes: list[Node]
) -> _Element:
    """Create the element for a start tag inside ``parent``, appending to ``nodes`` if it is a container."""
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    labels = " ".join(
        attributes[name] for name in ("class", "id", "role") if name in attributes
    )
    labels = (
        _CAMEL_CASE_BOUNDARY_PATTERN.sub("-", labels).lower()
        if labels and tag not in _HEADING_TAGS
        else ""
    )
    keywords = frozenset(
        re.findall("[a-z]+", _MODIFIER_CLASS_PATTERN.sub("", labels)) if labels else ()
    )
    is_boilerplate = tag in _BOILERPLATE_TAGS or not keywords.isdisjoint(
        _BOILERPLATE_KEYWORDS
    )
    is_hidden = (
        parent.hidden
        or tag in _NON_TEXT_TAGS
        or "hidden" in attributes
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    if tag not in _CONTAINER_TAGS and not (is_boilerplate and tag in _BLOCK_TAGS):
        in_code = parent.tag in ("code", "pre")
        is_hidden = is_hidden or is_boilerplate and not in_code
        return _Element(
            tag, parent.node, bool(is_hidden), parent.linked or "href" in attributes
        )
    segment = ".".join(
        [tag, *re.findall(r"[\w-]+", _NUMERIC_ID_PATTERN.sub("", labels))[:1]]
    )
    nodes.append(Node(segment, parent.node, tag, keywords, is_boilerplate))
    parent.node.children.append(nodes[-1])
    return _Element(tag, nodes[-1], bool(is_hidden), parent.linked)


def _parse_html(page: str) -> tuple[list[Node], list[Block]]:
    """Parse a page into nodes (parents first) and blocks in document order. Malformed markup takes no extra time."""
    nodes = [Node()]
    blocks = []
    parts = []
    position = 0
    stack = [_Element("", nodes[0])]
    open_tags = Counter()

    def add_text(text: str) -> None:
        if text and not stack[-1].hidden:
            decoded = (
                html.unescape(
                    _OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
                )
                if "&" in text
                else text
            )
            parts.append((decoded, stack[-1].linked))

    def flush_block() -> None:
        if parts and (text := " ".join("".join(part for part, _ in parts).split())):
            link_chars = sum(
                len(part) + len(" | ") for part, is_link in parts if is_link
            )
            blocks.append(Block(stack[-1].node, text, max(0, len(text) - link_chars)))
        parts.clear()

    def close_element(tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        open_count = open_tags[tag]
        while open_count and open_tags[tag] == open_count:
            if stack[-1].tag in _BLOCK_TAGS:
                flush_block()
            open_tags[stack.pop().tag] -= 1

    for match in _MARKUP_PATTERN.finditer(page):
        add_text(page[position : match.start()])
        position, tag = match.end(), (match["tag"] or "").lower()
        if tag in _BLOCK_TAGS:
            flush_block()
        if tag in ("", "html", "head", "body") or tag in _VOID_TAGS:
            continue
        if (
            match["closing"]
            or tag == "a"
            or tag in ("dd", "dt", "li", "td")
            and stack[-1].tag == tag
        ):
            close_element(tag)
        elif tag in _BLOCK_TAGS:
            close_element("p")
        if not match["closing"] and (
            tag in _BLOCK_TAGS or tag == "a" or not match["attributes"].endswith("/")
        ):
            stack.append(_open_element(tag, match["attributes"], stack[-1], nodes))
            open_tags[tag] += 1
            stack[-1].node.has_headline |= tag == "h1" and not stack[-1].hidden
    add_text(page[position:])
    flush_block()
    return nodes, blocks


class Outline:
    """A parsed page with a content score for each node."""

    def __init__(self, page: str) -> None:
        self._nodes, self._blocks = _parse_html(
            page.removeprefix("\N{BYTE ORDER MARK}")
        )
        for block in self._blocks:
            block.node.prose += block.prose
        self._settle_furniture()
        self._score()

    def _settle_furniture(self) -> None:
        """Clear the boilerplate flag on wrappers, such as a page-wide form, and propagate other flags to descendants.

        A wrapper contains either explicit article markup, or most of the page's text and a weaker article signal.
        """
        subtree_chars = {node: node.prose for node in self._nodes}
        strong_candidates = {
            node
            for node in self._nodes
            if node.tag == "main" or node.tag == "article" and node.has_headline
        }
        weak_candidates = {
            node for node in self._nodes if node.tag == "article" or node.has_headline
        }
        for node in reversed(self._nodes[1:]):
            subtree_chars[node.parent] += subtree_chars[node]
            for candidates in (strong_candidates, weak_candidates):
                if node in candidates:
                    candidates.add(node.parent)
        for node in self._nodes[1:]:
            is_dominant = 3 * subtree_chars[node] > 2 * subtree_chars[
                self._nodes[0]
            ] and node.words.isdisjoint(_NON_WRAPPER_KEYWORDS)
            is_wrapper = (node.tag in _CONTAINER_TAGS or node.tag == "form") and (
                node in strong_candidates or node in weak_candidates and is_dominant
            )
            node.furniture = node.parent.furniture or node.furniture and not is_wrapper

    def _score(self) -> None:
        """Score nodes by content length, weighted fully in its own container and halved at each ancestor level."""
        for node in self._nodes:
            node.score = node.prose = 0 if node.furniture else node.prose
        for node in reversed(self._nodes[1:]):
            if not node.furniture:
                node.parent.prose += node.prose
                node.parent.score += node.score / 2
                node.score *= _BOOST_BY_TAG.get(
                    node.tag, 1.5 if node.words & _ARTICLE_KEYWORDS else 1
                )
                node.score *= 2 if node.has_headline else 1

    def best(self) -> Node | None:
        """Return the article enclosing the highest-scoring container, or ``None`` if the page has no content text."""
        best = max(reversed(self._nodes), key=attrgetter("score"))
        if not best.score:
            return None
        for node in best.lineage():
            if node.tag == "article" or node.has_headline and node.parent:
                return node
        is_section = best.tag == "section" or best.words & _ARTICLE_KEYWORDS
        has_matching_siblings = (
            is_section
            and sum(
                node.step == best.step and node.prose > 0
                for node in best.parent.children
            )
            > 1
        )
        return best.parent if has_matching_siblings else best

    def find(self, path: str) -> Node | None:
        """Return the highest-scoring non-boilerplate container at this path, if any."""
        matches = self._nodes[:1]
        for segment in path.split("/")[1:]:
            children = (node for parent in matches for node in parent.children)
            matches = [
                node for node in children if node.step == segment and not node.furniture
            ]
        return max(matches, key=attrgetter("score"), default=None)

    def text(self, container: Node | None) -> str:
        """Return a container's text, one block per line, excluding boilerplate and link-only containers."""
        included_nodes = {container}
        for node in self._nodes[1:]:
            if (
                node.parent in included_nodes
                and not node.furniture
                and (node.prose or node.has_headline or node.tag == "td")
            ):
                included_nodes.add(node)
        return "\n".join(
            block.text for block in self._blocks if block.node in included_nodes
        )
