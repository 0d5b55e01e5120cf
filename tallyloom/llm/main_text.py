"""Main text extraction from web pages by scoring the DOM tree.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors
with decreasing weight. A container's score is discounted by its link density. The highest-scoring
container is kept, along with any siblings that appear to continue the same article.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyloom.llm.texts import map_texts


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by role.
_VOID_TAGS = _words(
    "area base br col embed hr img input link meta param source track wbr"
)
_HEADING_TAGS = _words("h1 h2 h3 h4 h5 h6")
_PARAGRAPH_TAGS = _HEADING_TAGS | _words(
    "p pre li dt dd address caption figcaption summary"
)
_ARTICLE_INNER_TAGS = _words(
    "ul ol dl blockquote figure table thead tbody tfoot tr hgroup"
)
_BLOCK_TAGS = (_PARAGRAPH_TAGS | _ARTICLE_INNER_TAGS) | _words(
    "article aside center details dialog div fieldset footer form header hr main menu nav section"
    " td th"
)
_PAGE_LAYOUT_TAGS = _words("aside footer header menu nav")
_NON_CONTENT_TAGS = _words(
    "audio button canvas datalist dialog iframe label noscript object script select style svg"
    " template textarea title video"
)

# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": (_words("li"), _words("ul ol menu")),
    "dt": (_words("dt dd"), _words("dl")),
    "dd": (_words("dt dd"), _words("dl")),
    "td": (_words("td th"), _words("table")),
    "th": (_words("td th"), _words("table")),
    "tr": (_words("tr"), _words("table")),
    "a": (_words("a"), _words("table")),
}

# Class, id and role keywords that indicate boilerplate, likely boilerplate and likely content.
_BOILERPLATE_KEYWORDS = _words(
    "ad ads adsbygoogle advert advertisement advertising adverts alertdialog breadcrumb breadcrumbs"
    " comment comments complementary consent contentinfo cookie cookies dialog disqus gdpr modal"
    " newsletter pager pagination popup promo recommended related replies reply respond share"
    " sharing signup social sponsor sponsored subscribe"
)
_UNLIKELY_CONTENT_KEYWORDS = _words(
    "alert aside banner copyright disclaimer discussion foot footer header legal login masthead"
    " menu nav navbar navigation notice rail search side sidebar toolbar topbar widget"
)
_CONTENT_KEYWORDS = _words("article blog body content entry main post story text")
_LAYOUT_STATE_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|with|no|is|tag|category)[-_]\S+|\S+[-_](?:open|closed|enabled|disabled)\b)"
)
# Headings that introduce a comments or related-articles section.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(?:(?:\d+ |reader )?comments?|\d+ (?:replies|responses)|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories))[\W\d]*",
    re.IGNORECASE,
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{600,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Fraction of a paragraph's score added to its container and to each successive ancestor.
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_SHORT_PARAGRAPH, _LONG_PARAGRAPH = 25, 80


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column with the main content of `html`, its blocks separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. Null, empty or
    boilerplate-only HTML yields an empty string. The whole page is parsed, on a best-effort basis
    for malformed markup of any depth, and ties go to the first container. No shuffle is needed.
    All rows are returned, including duplicates, and an existing `text` column is overwritten.
    """
    return pages.withColumn(
        "text", map_texts(_extract_main_text_batch, "string", "html")
    )


def main_text(html: str) -> str:
    page = _Page(html)
    blocks = _filter_candidate_blocks(page)
    if not blocks:
        return ""
    _score_elements(page.elements, blocks)
    if _has_content_landmark(blocks):
        for element in page.elements:
            element.points *= element.in_landmark or element.promising
    _mark_content_elements(page.elements, _find_best_container(page.elements))
    return "\n\n".join(block.text for block in blocks if block.element.kept)


@dataclass(eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    classes: str = ""
    promising: bool = False
    declared: bool = False
    in_landmark: bool = False
    in_main: bool = False
    hidden: bool = False
    dropped: bool = False
    doubted: bool = False
    wraps_page: bool = False
    blocks_before: int = 0
    chars: int = 0
    linked: int = 0
    has_prose: bool = False
    has_headline: bool = False
    # Maximum character count of any one container's own paragraphs within this subtree.
    core_chars: int = 0
    points: float = 0.0
    kept: bool = False

    def link_density(self) -> float:
        return self.linked / max(self.chars, 1)

    def score(self) -> float:
        bonus = 5 * self.promising + 25 * self.declared if self.points else 0
        weight = 1 + self.has_headline + self.promising / 2
        return (self.points * weight + bonus) * (1 - self.link_density())

    def lineage(self) -> Iterator["_Element"]:
        element = self
        while element:
            yield element
            element = element.parent


class _Block(NamedTuple):
    element: _Element
    text: str
    linked: int


class _Page(HTMLParser):
    """HTML parser that collects elements and visible text blocks in document order."""

    def __init__(self, html: str):
        super().__init__()
        root = _Element("body")
        self.elements, self.blocks = [root], []
        self._open, self._open_blocks = [root], [root]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts = []
        self._linked = 0
        self._after_break = False
        # Treat marked sections as comments, as browsers do; HTMLParser would reject most of them.
        self.feed(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", html).replace("<![", "<!-["))
        # Flush pending text with a sentinel tag. Unterminated markup is dropped, as in browsers;
        # close() would scan to the end of the page once for each "<" in that markup.
        self.feed("<hr>")
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            if self._depths["p"]:
                self.handle_endtag("p")
            self._end_block()
        if tag == "br":
            self._line_break()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag in _IMPLIED_END_TAGS:
            self._end_implied(*_IMPLIED_END_TAGS[tag])
        element = _classify_element(tag, dict(attrs), self._open[-1])
        element.blocks_before = len(self.blocks)
        self.elements.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append(element)
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if tag in _HEADING_TAGS and self._open_blocks[-1].tag in _HEADING_TAGS:
            tag = self._open_blocks[-1].tag
        depth = self._innermost(tag)
        while 0 < depth < len(self._open):
            if self._open[-1] is self._open_blocks[-1]:
                self._end_block()
                self._open_blocks.pop()
            self._depths[self._open.pop().tag].pop()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.dropped or element.doubted and not self._open_blocks[-1].doubted:
            return
        self._parts.append(data)
        self._after_break &= data.isspace()
        if self._depths["a"]:
            self._linked += len(data.strip())

    def _line_break(self) -> None:
        if self._after_break:
            self._end_block()
        self._parts.append(" ")
        self._after_break = True

    def _end_implied(
        self, tags_to_close: frozenset[str], scope_tags: frozenset[str]
    ) -> None:
        innermost_tag = max(tags_to_close, key=self._innermost)
        if self._innermost(innermost_tag) > max(map(self._innermost, scope_tags)):
            self.handle_endtag(innermost_tag)

    def _innermost(self, tag: str) -> int:
        """Return the depth of the innermost open element with this tag, or 0 if there is none."""
        depths = self._depths[tag]
        return depths[-1] if depths else 0

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            element = self._open_blocks[-1]
            if element.tag not in _PARAGRAPH_TAGS:
                element = _classify_element("p", {}, element)
                self.elements.append(element)
            if self._opens_box(element) and _BOILERPLATE_HEADING_PATTERN.fullmatch(
                text
            ):
                element.parent.dropped = True
            else:
                self.blocks.append(_Block(element, text, min(self._linked, len(text))))
        self._parts, self._linked = [], 0

    def _opens_box(self, element: _Element) -> bool:
        """Return whether the element is a subheading that starts its container but not the page."""
        container = element.parent
        is_first = 0 < container.blocks_before == len(self.blocks)
        return (
            is_first
            and element.tag in _HEADING_TAGS
            and element.tag != "h1"
            and not container.promising
        )


def _classify_element(
    tag: str, attributes: dict[str, str | None], parent: _Element
) -> _Element:
    element = _Element(
        tag, parent, doubted=parent.doubted, wraps_page=parent.wraps_page
    )
    element.hidden = element.dropped = (
        parent.hidden or tag in _NON_CONTENT_TAGS or _is_hidden(attributes)
    )
    if element.hidden:
        return element
    tokens = set()
    if attributes:
        element.classes = attributes.get("class") or ""
        labels = " ".join(
            attributes.get(key) or "" for key in ("class", "id", "role", "itemprop")
        )
        tokens = {
            word.lower()
            for word in _NAME_TOKEN_PATTERN.findall(
                _LAYOUT_STATE_PATTERN.sub("", labels)
            )
        }
    is_main = "main" in (tag, attributes.get("role"))
    is_boilerplate = bool(tokens & _BOILERPLATE_KEYWORDS) and parent.tag not in (
        "pre",
        "code",
    )
    # Keep the main element: any boilerplate enclosing it is mislabeled or was never closed.
    element.dropped = (
        parent.dropped or tag in _PAGE_LAYOUT_TAGS or is_boilerplate
    ) and not is_main
    if element.dropped:
        return element
    element.in_main = parent.in_main or is_main
    element.in_landmark = parent.in_landmark or is_main or tag == "article"
    if is_main or (tag == "article" and parent.wraps_page):
        element.doubted = element.wraps_page = False
    elif tag == "form" or (tokens & _UNLIKELY_CONTENT_KEYWORDS and tag != "article"):
        element.doubted = True
        element.wraps_page = not parent.doubted and (
            tag == "form" or bool(tokens & _CONTENT_KEYWORDS)
        )
    element.declared = tag == "article"
    element.promising = tag in ("article", "main") or bool(tokens & _CONTENT_KEYWORDS)
    element.wraps_page |= (
        element.doubted
        and element.promising
        and not tokens & _UNLIKELY_CONTENT_KEYWORDS
    )
    return element


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )


def _filter_candidate_blocks(page: _Page) -> list[_Block]:
    """Exclude blocks in forms or likely boilerplate, unless such an element wraps the page."""
    candidates = [block for block in page.blocks if not block.element.doubted]
    wrapped = [block for block in page.blocks if block.element.wraps_page]
    outside_chars, inside_chars = (
        sum(len(b.text) - b.linked for b in group) for group in (candidates, wrapped)
    )
    has_article = any(
        element.declared and not element.doubted for element in page.elements
    )
    return (
        wrapped
        if outside_chars < _LONG_PARAGRAPH < inside_chars / 3 and not has_article
        else candidates
    )


def _score_elements(elements: list[_Element], blocks: list[_Block]) -> None:
    for element, text, link_chars in blocks:
        element.chars += len(text)
        element.linked += link_chars
        element.has_prose |= len(text) - link_chars > max(_LONG_PARAGRAPH, link_chars)
        commas = text.count(",") + text.count("，") + text.count("、") + text.count("،")
        score = min(len(text) / _SHORT_PARAGRAPH, 1) * (1 + commas) + len(text) / 100
        ancestors = islice(element.lineage(), 4 * len(_ANCESTOR_SCORE_WEIGHTS))
        containers = (
            e
            for e in ancestors
            if e.tag not in _PARAGRAPH_TAGS and _is_candidate_container(e)
        )
        for weight, container in zip(_ANCESTOR_SCORE_WEIGHTS, containers):
            container.points += weight * score * (1 - link_chars / len(text))
            if weight == 1:
                container.core_chars += len(text)
                container.has_headline |= (
                    element.tag == "h1" and container.parent is not None
                )
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.linked += element.linked
        element.parent.has_prose |= element.has_prose
        element.parent.core_chars = max(element.parent.core_chars, element.core_chars)


def _has_content_landmark(blocks: list[_Block]) -> bool:
    """Return whether the page has body text in its main element or in an article with a headline.

    If so, containers elsewhere score zero regardless of length, unless they have a content keyword.
    """
    landmark_blocks = [
        b for b in blocks if b.element.in_landmark and 2 * b.linked < len(b.text)
    ]
    paragraphs = [
        block.element
        for block in landmark_blocks
        if block.element.tag not in _HEADING_TAGS
    ]
    has_headline = any(block.element.tag == "h1" for block in landmark_blocks)
    return any(has_headline or element.in_main for element in paragraphs)


def _is_candidate_container(element: _Element) -> bool:
    return not element.parent or (
        element.tag in _BLOCK_TAGS and element.tag not in _ARTICLE_INNER_TAGS
    )


def _find_best_container(elements: list[_Element]) -> _Element:
    """Return the top-scoring element, expanded to its article or to wrappers that add no text."""
    best = max(elements, key=_Element.score)
    best = next((element for element in best.lineage() if element.declared), best)
    while best.parent and not best.declared and best.parent.chars == best.chars:
        best.parent.points = max(best.parent.points, best.points)
        best = best.parent
    return best


def _mark_content_elements(elements: list[_Element], best: _Element) -> None:
    for element in elements:
        if element.parent is best.parent:
            element.kept = (
                best.score() > 0
                if element is best
                else _is_article_continuation(element, best)
            )
        elif element.parent and element.parent.kept:
            exempt_tags = _PARAGRAPH_TAGS if best.declared else _HEADING_TAGS
            max_link_density = 0.9 if element.tag == "p" else 0.5
            is_menu = (
                element.link_density() > max_link_density and not element.has_prose
            )
            element.kept = (
                not is_menu
                or element.tag in exempt_tags
                or element.tag not in _BLOCK_TAGS
            )


def _is_article_continuation(sibling: _Element, best: _Element) -> bool:
    """Return whether a sibling of the best container is part of the same article."""
    if sibling.link_density() > 0.33:
        return False
    has_same_markup = sibling.tag == best.tag and sibling.classes == best.classes
    if best.declared:
        return has_same_markup and sibling.points >= 0.5 * best.points
    if sibling.tag in _HEADING_TAGS or (
        has_same_markup and (best.classes or best.tag == "section")
    ):
        return True
    if best.parent.promising and sibling.tag in _PARAGRAPH_TAGS | _ARTICLE_INNER_TAGS:
        return True
    if sibling.tag in _PARAGRAPH_TAGS or sibling.tag == "blockquote":
        return sibling.chars > _LONG_PARAGRAPH
    # Text spread across many containers indicates a list of comments or teasers.
    has_dominant_container = sibling.core_chars > 0.75 * sibling.chars
    return has_dominant_container and sibling.score() >= max(10, best.score() / 5)


def _extract_main_text_batch(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(html) for html in pages.to_pylist()], pa.string())
