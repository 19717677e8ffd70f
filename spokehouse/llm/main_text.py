"""Extract the main text of web pages by scoring the HTML element tree.

Paragraphs are scored by length and comma count, and the scores propagate to their ancestors. Each
ancestor's score is discounted by its link density. The article consists of the highest-scoring
element and any siblings that also score highly or contain prose.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby, takewhile
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from spokehouse.llm.batches import with_arrow_columns
from spokehouse.llm.columns import utf8_bytes
from spokehouse.operators.rows import repartition_small_scan


def _names(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tag categories.
_VOID_TAGS = _names(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_TEXT_TAGS = _names(
    "audio button canvas datalist iframe noscript object script select style svg template"
    " textarea title video"
)
_BOILERPLATE_TAGS = _names("aside dialog footer form header menu nav")
_HEADING_TAGS = _names("h1 h2 h3 h4 h5 h6")
_PARAGRAPH_TAGS = _HEADING_TAGS | _names(
    "address caption dd dt figcaption legend li p pre summary th"
)
_PROSE_TAGS = _PARAGRAPH_TAGS | _names(
    "blockquote dl figure hgroup ol table tbody tfoot thead ul"
)
_CONTAINER_TAGS = _names("article center details div fieldset main section td tr")
_BLOCK_TAGS = _BOILERPLATE_TAGS | _PROSE_TAGS | _CONTAINER_TAGS | {"hr"}

# Open elements that each start tag implicitly closes, unless another block is nested in between.
_IMPLIED_END_TAGS = {
    "li": _names("li"),
    **dict.fromkeys(["dd", "dt"], _names("dd dt")),
    **dict.fromkeys(["td", "th"], _names("td th")),
    "tr": _names("td th tr"),
}

# Keywords in a class, id or role that identify boilerplate or article content.
_BOILERPLATE_WORDS = _names(
    "ad adbox ads adsense adslot alert alertdialog banner complementary consent contentinfo"
    " copyright dialog disqus gdpr header masthead menubar modal notice pager pagination popup"
    " promo related replies reply search share sharing social subscribe toolbar topbar widget"
)
# Stems that identify boilerplate even inside a longer word, such as `sitefooter` or `cookiebar`.
_BOILERPLATE_STEM = re.compile(
    r"advert|breadcrumb|comment(?!ar|at|ed)|cookie|footer|menu$|nav$|navbar|navigation|newsletter"
    r"|sidebar|sponsor"
)
_POST_WORDS = _names("article entry post story")
_ARTICLE_WORDS = _POST_WORDS | _names("body content main text")
# Classes such as `has-sidebar` describe the layout rather than the element's own role.
_LAYOUT_CLASS = re.compile(
    r"(?<!\S)(?:has|no|with|without|tag|category|\S*-with)[-_]\S*"
)
_STATE_CLASS = re.compile(r"(?<!\S)comments?[-_](?:open|closed|enabled|disabled)(?!\S)")
_LAYOUT_PREFIXES = ("has", "no", "with")
_COMMENTS_HEADING = re.compile(
    r"(?i)(?:\d+ |reader )?(?:comments?|replies)(?: \(\d+\))?|leave a (?:comment|reply)"
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_ARTICLE_BONUS = 25
_SIBLING_SCORE_RATIO = 0.2
_MAX_PROSE_LINK_DENSITY = 0.5
_MIN_MENU_LINKS = 3


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: "_Element | None" = None
    block: "_Element | None" = None
    dropped: bool = False
    furniture: bool = False
    article_like: bool = False
    in_marked_article: bool = False
    in_own_header: bool = False
    holds_main: bool = False
    holds_title: bool = False
    holds_content: bool = False
    texts_before: int = 0
    chars: int = 0
    link_chars: int = 0
    heading_chars: int = 0
    points: float = 0

    @property
    def prose_chars(self) -> int:
        return max(self.chars - self.link_chars - self.heading_chars, 0)

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def score(self) -> float:
        bonus = _ARTICLE_BONUS if self.article_like and self.points else 0
        return (self.points + bonus) * (1 - self.link_density)


class _TextNode(NamedTuple):
    """Text between two tags. Nodes sharing a `paragraph` index have no block tag between them."""

    paragraph: int
    element: _Element
    text: str
    in_link: bool


class _Paragraph(NamedTuple):
    """A block's text. `menu_links` is the link count for link-only text, and 0 otherwise."""

    block: _Element
    text: str
    menu_links: int


class _Page(HTMLParser):
    """Non-recursive parser that collects a page's elements and text nodes in document order."""

    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea", "title")

    def __init__(self, html: str):
        super().__init__()
        self.current = _Element("body")
        self.current.block = self.current
        self.elements = [self.current]
        self.pieces = []
        self.open = Counter()
        self.paragraph = 0
        self.texts = 0
        # The space flushes trailing text. As in browsers, an unterminated tag or comment is dropped.
        self.feed(_OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html) + " ")

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self.handle_endtag("a")
        elif tag in _BLOCK_TAGS:
            self.paragraph += 1
            while (
                block_tag := self.current.block.tag
            ) == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(block_tag)
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return

        element = _Element(tag, self.current, texts_before=self.texts)
        attributes = dict(attrs)
        element.block = element if tag in _BLOCK_TAGS else self.current.block
        words = _hint_words(tag, attributes)
        in_code = self.open["pre"] or self.open["code"]
        boilerplate_hints = (
            set() if in_code else set(filter(_is_boilerplate_word, words))
        )
        boilerplate_hints |= {tag} & _BOILERPLATE_TAGS
        is_article_header = boilerplate_hints == {"header"} and bool(
            self.open["article"] or words & _POST_WORDS
        )
        element.in_own_header = is_article_header or self.current.in_own_header
        element.dropped = tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        element.furniture = bool(boilerplate_hints) and not is_article_header
        element.article_like = tag in ("article", "main") or not words.isdisjoint(
            _ARTICLE_WORDS
        )
        element.in_marked_article = (
            element.article_like or self.current.in_marked_article
        )
        element.holds_main = tag == "main" or attributes.get("role") == "main"
        element.holds_title = tag == "h1"
        element.holds_content = element.article_like and tag in _CONTAINER_TAGS
        self.elements.append(element)
        self.open[tag] += 1
        self.current = element

    def handle_endtag(self, tag):
        self.paragraph += tag in _BLOCK_TAGS
        if not self.open[tag]:
            return
        while True:
            closed, self.current = self.current, self.current.parent
            self.open[closed.tag] -= 1
            self.paragraph += closed.tag in _BLOCK_TAGS
            if closed.tag == tag:
                return

    def handle_data(self, data):
        block, text = self.current.block, data.strip()
        if block.tag not in _HEADING_TAGS:
            if self.current.in_own_header:
                return
        elif block.tag != "h1" and block.parent.texts_before == self.texts:
            # Outside an article, a container that starts with a comments heading is boilerplate.
            if not self.open["article"] and _COMMENTS_HEADING.fullmatch(text):
                block.parent.furniture = True
        self.texts += bool(text)
        self.pieces.append(
            _TextNode(self.paragraph, self.current, data, self.open["a"] > 0)
        )

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i, report)


def with_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add a `text` column by applying `extract_main_text` to each page. Extraction needs no shuffle.

    Null HTML produces an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
    """

    def extract_batch(html_batch: pa.Array):
        decoded = (
            raw_html.as_py().decode("utf-8-sig", "replace") for raw_html in html_batch
        )
        return [list(map(extract_main_text, decoded))]

    return with_arrow_columns(
        repartition_small_scan(pages), extract_batch, [utf8_bytes(html)], "text string"
    )


def extract_main_text(html: str) -> str:
    """Return the article text in document order, with entities decoded and whitespace collapsed.

    Removes menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader
    comments. Other text is kept regardless of length. Only the headline is kept from the article's
    own header. If no markup identifies the article, consecutive link-only paragraphs at its start
    or end are treated as a menu. Returns an empty string if the page has no article.
    """
    page = _Page(html)
    _drop_boilerplate(page)
    text_nodes = [node for node in page.pieces if not node.element.dropped]
    _compute_text_lengths(page.elements, text_nodes)
    paragraphs = list(_iter_paragraphs(text_nodes))
    for block, text, _ in paragraphs:
        _propagate_score(block, text)

    article_elements = _select_article_elements(page.elements)
    for element in page.elements:
        if element.parent in article_elements:
            article_elements.add(element)
    paragraphs = [
        paragraph for paragraph in paragraphs if paragraph.block in article_elements
    ]
    start = _count_menu_paragraphs(paragraphs)
    end = len(paragraphs) - _count_menu_paragraphs(reversed(paragraphs))
    return " ".join(paragraph.text for paragraph in paragraphs[start:end])


def _count_menu_paragraphs(paragraphs: Iterable[_Paragraph]) -> int:
    """Count the leading paragraphs that form a menu."""
    link_counts = list(
        takewhile(bool, (paragraph.menu_links for paragraph in paragraphs))
    )
    return len(link_counts) if sum(link_counts) >= _MIN_MENU_LINKS else 0


def _is_boilerplate_word(word: str) -> bool:
    if word in _BOILERPLATE_WORDS:
        return True
    return bool(_BOILERPLATE_STEM.search(word)) and not word.startswith(
        _LAYOUT_PREFIXES
    )


def _hint_words(tag: str, attributes: dict[str, str | None]) -> set[str]:
    """Return the lowercase keywords in an element's class, id and role.

    A heading's id is ignored because it only repeats the heading text. `header` is ignored on
    headings and table headers or rows, where it means a content heading, not a page header.
    """
    attr_names = ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
    hints = _LAYOUT_CLASS.sub(
        "", " ".join(attributes.get(name) or "" for name in attr_names)
    )
    words = {word.lower() for word in _WORD.findall(_STATE_CLASS.sub("", hints))}
    return (
        words - {"header"}
        if tag in _HEADING_TAGS or tag in ("th", "thead", "tr")
        else words
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


def _compute_text_lengths(
    elements: list[_Element], text_nodes: list[_TextNode]
) -> None:
    """Compute the total, link and heading character counts of each element's subtree, excluding
    boilerplate and dropped descendants."""
    for element in elements:
        element.chars = element.link_chars = element.heading_chars = 0
    for node in text_nodes:
        n_chars = len(node.text.strip())
        node.element.chars += n_chars
        node.element.link_chars += n_chars * node.in_link
        node.element.heading_chars += n_chars * (
            node.element.block.tag in _HEADING_TAGS
        )
    for element in reversed(elements[1:]):
        if not (element.dropped or element.furniture):
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
            element.parent.heading_chars += element.heading_chars


def _drop_boilerplate(page: _Page) -> None:
    """Mark boilerplate elements as dropped, unless they wrap the article.

    Some sites wrap the whole page in a form, and an unclosed menu has the same effect. A wrapper
    is detected when it has more text than the non-boilerplate part of the page, and that part has
    no titled article.
    """
    root, *elements = page.elements
    _compute_text_lengths(page.elements, page.pieces)
    content_elements = {root}
    for element in elements:
        if element.parent in content_elements and not (
            element.furniture or element.dropped
        ):
            content_elements.add(element)
    has_article = root.prose_chars > 0 and any(
        element.tag == "h1" for element in content_elements
    )

    recovered_chars = Counter()
    for element in reversed(elements):
        prose_chars = element.prose_chars + recovered_chars[element]
        has_most_text = prose_chars > root.chars - root.link_chars and not has_article
        if element.tag == "form":
            may_wrap_article = (
                element.holds_title or element.holds_content and not root.prose_chars
            )
        else:
            may_wrap_article = (
                element.holds_title and element.tag not in _BOILERPLATE_TAGS
            )
        element.holds_main |= (
            may_wrap_article and has_most_text and element.tag == "article"
        )
        if element.furniture and (
            element.holds_main or may_wrap_article and has_most_text
        ):
            element.furniture = False
            recovered_chars[element] += element.prose_chars
        recovered_chars[element.parent] += recovered_chars[element]
        if not element.furniture or element.tag == "header":
            element.parent.holds_main |= element.holds_main
            element.parent.holds_title |= element.holds_title
            element.parent.holds_content |= element.holds_content
    for element in elements:
        element.dropped |= element.furniture or element.parent.dropped


def _iter_paragraphs(text_nodes: list[_TextNode]) -> Iterator[_Paragraph]:
    for _, group in groupby(text_nodes, attrgetter("paragraph")):
        nodes = list(group)
        if text := " ".join("".join(node.text for node in nodes).split()):
            block = nodes[0].element.block
            may_be_menu = not (block.in_marked_article or block.tag in _HEADING_TAGS)
            yield _Paragraph(
                block, text, _count_menu_links(nodes) if may_be_menu else 0
            )


def _count_menu_links(text_nodes: list[_TextNode]) -> int:
    link_flags = [
        node.in_link for node in text_nodes if any(map(str.isalnum, node.text))
    ]
    return len(link_flags) if all(link_flags) else 0


def _propagate_score(block: _Element, text: str) -> None:
    """Add a paragraph's score to its enclosing containers, with weights that decay by distance."""
    score = (
        min(len(text) / 25, 1)
        + sum(map(text.count, ",，、،"))
        + min(len(text) / 100, 3)
    )
    ancestor, level = block, 0
    for _ in range(4 * len(_ANCESTOR_WEIGHTS)):
        if (
            ancestor.parent is None
            or ancestor.tag in _CONTAINER_TAGS
            or ancestor.tag in _BOILERPLATE_TAGS
        ):
            ancestor.points += score * _ANCESTOR_WEIGHTS[level]
            level += 1
        if ancestor.parent is None or level == len(_ANCESTOR_WEIGHTS):
            return
        ancestor = ancestor.parent


def _select_article_elements(elements: list[_Element]) -> set[_Element]:
    """Return the highest-scoring container and any siblings that are part of the same article."""
    best = max(elements, key=lambda element: element.score)
    if best.link_density == 1:
        return set()
    threshold = _SIBLING_SCORE_RATIO * best.score

    # Expand to the enclosing <article>, if any, then to wrappers that add no other body text.
    ancestor = best
    while ancestor.parent and ancestor.tag != "article":
        ancestor = ancestor.parent
    best = ancestor if ancestor.parent else best
    is_self_contained = best.tag in ("article", "main")
    while best.parent and (
        best.parent.chars == best.chars or _adds_only_headings(best.parent, best)
    ):
        best = best.parent

    # Rate each sibling by its best container, so that deeply nested content is not missed.
    high_scoring = {element for element in elements if element.score >= threshold}
    for element in reversed(elements):
        if element in high_scoring:
            high_scoring.add(element.parent)

    def is_article_content(sibling: _Element) -> bool:
        is_continuation = (
            sibling.tag in _PROSE_TAGS or sibling.tag == best.tag == "section"
        )
        if sibling.link_density >= _MAX_PROSE_LINK_DENSITY:
            return False
        if is_self_contained:
            return sibling.article_like and sibling in high_scoring
        return is_continuation or sibling in high_scoring

    return {
        best,
        *(e for e in elements if e.parent is best.parent and is_article_content(e)),
    }


def _adds_only_headings(parent: _Element, child: _Element) -> bool:
    """Check whether a non-root parent adds only heading text to a child that has none."""
    adds_headings = parent.chars - parent.heading_chars == child.chars
    return parent.parent is not None and adds_headings and not child.heading_chars
