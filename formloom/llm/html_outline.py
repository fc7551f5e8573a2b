"""A lenient, single-pass HTML parser that extracts a page's containers and text blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

# HTML tag names, grouped by how the parser treats them.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_IMPLIED = frozenset("body head html".split())
_CONTAINERS = frozenset("article center div form main section td".split())
_BLOCKS = _CONTAINERS | frozenset(
    "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer"
    " h1 h2 h3 h4 h5 h6 header hr li menu nav ol p pre summary table tbody tfoot th thead tr"
    " ul".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSES = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Boilerplate indicators: tag names, and keywords in a class, id or role.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar"
    " navigation newsletter notice pagination popup promo related replies share sidebar social"
    " sponsored subscribe".split()
)
# Inside these tags, an article with a headline is a teaser for another page.
_ASIDES = ("aside", "dialog", "footer", "nav")
# Blog software adds a post's topics as CSS classes. These say nothing about the page's layout.
_ARTICLE_KEYWORDS = frozenset("article entry hentry post".split())
_TOPIC_PREFIXES = ("author-", "category-", "tag-")
# Score multipliers for semantic tags that mark the main content.
_TAG_SCORE_BOOST = {"article": 2.0, "main": 1.5}
# Fraction of a container's score added to its parent, so a parent of two similar children wins.
_SCORE_PROPAGATION_FACTOR = 0.6

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
      | <(/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_END = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT
}
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``box`` and ``block`` are its nearest container and block ancestors."""

    tag: str
    step: str = ""
    furniture: bool = False
    parent: Element | None = None
    box: Element | None = None
    block: Element | None = None
    holds_article: bool = False
    score: float = 0.0

    def nearest_box(self) -> Element:
        return self if self.tag in _CONTAINERS or self.box is None else self.box

    def nearest_block(self) -> Element:
        return self if self.tag in _BLOCKS or self.block is None else self.block

    def steps(self) -> Iterator[str]:
        """Yield the path segments from this container up to the root."""
        element = self
        while element is not None:
            yield element.step
            element = element.box


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str, in_article: bool) -> tuple[str, bool]:
    """Return an element's path segment (classes sorted, digits masked) and its boilerplate flag."""
    attrs = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    classes = attrs.get("class", "").split()
    if not _ARTICLE_KEYWORDS.isdisjoint([tag, *classes]):
        classes = [name for name in classes if not name.startswith(_TOPIC_PREFIXES)]
    segment = ".".join(
        [tag, *sorted({re.sub(r"[\d>]+", "*", name) for name in classes})]
    )
    names = (*classes, attrs.get("id", ""), attrs.get("role", ""))
    own_names = " ".join(
        name for name in names if not name.startswith(("has-", "no-", "with-"))
    )
    # Ignore names on <main>, which describe the surrounding layout (e.g. "sidebar-left").
    keywords = {tag} if tag == "main" else {tag, *re.findall(r"[a-z]+", own_names)}
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_page_header = "header" in keywords and not in_article
    return segment, tag in _BOILERPLATE_TAGS or is_hidden or is_page_header or bool(
        keywords & _BOILERPLATE_KEYWORDS
    )


class Outline:
    """A parsed page. Unclosed elements are closed as in a browser, or at the end of the page."""

    def __init__(self, html: str) -> None:
        self._open = Element("body", "body")
        self._open_tags: Counter[str] = Counter()
        self._elements = [self._open]
        self._has_headline = False
        # Text runs as (text, element, in_link) tuples; None marks a block boundary.
        self._runs: list[tuple[str, Element, bool] | None] = []
        position = 0
        while markup := _MARKUP.search(html, position):
            self._text(html[position : markup.start()])
            position = markup.end()
            closing, tag, attributes = markup.groups()
            if tag is None or (tag := tag.lower()) in _IMPLIED:
                continue
            if closing:
                self._end(tag)
            elif tag in _RAW_TEXT:
                position = _RAW_END[tag].search(html, position).end()
            else:
                self._start(tag, attributes)
        self._text(html[position:])
        for element in self._elements[1:]:
            is_boilerplate = element.furniture and not element.holds_article
            element.furniture = is_boilerplate or element.parent.furniture
        self._boxes = [
            e for e in self._elements if e.nearest_box() is e and not e.furniture
        ]

    def _text(self, text: str) -> None:
        if text:
            self._runs.append((text, self._open, self._open_tags["a"] > 0))

    def _close(self, tag: str) -> None:
        while True:
            closed, self._open = self._open, self._open.parent
            self._open_tags[closed.tag] -= 1
            if closed.tag in _BLOCKS:
                self._runs.append(None)
            if closed.tag == tag:
                return

    def _end(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close(tag)
        elif tag in ("br", "p"):
            self._runs.append(None)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS:
            self._runs.append(None)
            while (
                block_tag := self._open.nearest_block().tag
            ) == "p" or block_tag in _IMPLICITLY_CLOSES.get(tag, ()):
                self._close(block_tag)
        if tag in _VOID or (tag == "svg" and attributes.endswith("/")):
            return
        parent = self._open
        in_article = self._open_tags["article"] > 0
        segment, is_boilerplate = _classify_element(tag, attributes, in_article)
        container = parent.nearest_box()
        block = parent.nearest_block()
        self._open = Element(tag, segment, is_boilerplate, parent, container, block)
        self._open_tags[tag] += 1
        self._elements.append(self._open)
        is_headline = tag == "h1" and in_article and self._awaits_headline()
        if (tag == "main" or is_headline) and not self._open_tags["template"]:
            self._has_headline |= is_headline
            # Ancestors of the article are never boilerplate, even a form or a "sidebar-layout".
            while parent is not None and not parent.holds_article:
                parent.holds_article, parent = True, parent.parent

    def _awaits_headline(self) -> bool:
        """Return whether a headline here would be the page's main headline.

        Only the first one outside an aside counts, since comments may have headlines too.
        """
        return not self._has_headline and not any(
            self._open_tags[tag] for tag in _ASIDES
        )

    def best_path(self) -> str | None:
        """Return the path of the container scoring highest on non-link text (first on ties)."""
        for container in self._boxes:
            container.score = 0.0
        for text, element, in_link in filter(None, self._runs):
            if not element.furniture:
                element.nearest_box().score += len(text.strip()) * (
                    -0.5 if in_link else 1
                )
        for container in reversed(self._boxes[1:]):
            container.box.score += _SCORE_PROPAGATION_FACTOR * container.score
        best = max(self._boxes, key=lambda e: e.score * _TAG_SCORE_BOOST.get(e.tag, 1))
        return ">".join(reversed(list(best.steps()))) if best.score > 0 else None

    def containers_at(self, path: str) -> list[Element]:
        segments = path.split(">")
        depths: dict[Element | None, int] = {None: 0}
        for container in self._boxes:
            depth = depths.get(container.box, len(segments))
            if depth < len(segments) and segments[depth] == container.step:
                depths[container] = depth + 1
        return [
            container for container, depth in depths.items() if depth == len(segments)
        ]

    def text_of(self, containers: Sequence[Element]) -> str:
        """Return the containers' text without boilerplate, one block per line in document order."""
        included = set(containers)
        included.update(
            e for e in self._elements if e.parent in included and not e.furniture
        )
        blocks: list[list[str]] = [[]]
        for run in self._runs:
            if run is None and blocks[-1]:
                blocks.append([])
            elif run is not None and run[1] in included:
                blocks[-1].append(unescape(_OVERLONG_REFERENCE.sub("�", run[0])))
        return "\n".join(
            filter(None, (" ".join("".join(block).split()) for block in blocks))
        )
