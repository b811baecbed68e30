"""Parse possibly malformed HTML into a flat list of text blocks with structural features."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser
from itertools import accumulate, pairwise, starmap
from typing import NamedTuple

# Elements that have no content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that do not end a block.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label "
    "mark nobr noscript picture q rp rt ruby s samp script select small source span strike strong "
    "style sub sup svg template time tt u var wbr".split()
)
# Elements whose text is not rendered as prose.
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object rp rt script select "
    "style svg template textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that structure body text, as opposed to layout containers.
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre table tbody td tfoot th thead tr "
    "ul".split()
)
# Maps elements with an optional end tag to the open elements their start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in tag names, roles, classes and ids that indicate the purpose of a page section.
_AD_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement promo sponsor sponsored".split()
)
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | frozenset(
    "alert aside banner breadcrumb breadcrumbs byline comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disclaimer discussion footer form gdpr login "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup recommended "
    "related replies reply respond share sharing sidebar signup social subscribe toolbar topbar "
    "widget".split()
)
_CONTENT_KEYWORDS = frozenset("article content entry main post story".split())
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(\d+ |reader )?(comments?|replies|responses)( \(\d+\))?|leave a (comment|reply)"
    r"|related (articles|posts|stories)|advertisement",
    re.IGNORECASE,
)
# Classes such as has-sidebar or tag-cookies describe the whole page, not a section of it.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MARKUP_PATTERN = re.compile(r"<[A-Za-z/!?]")
# Python's integer string conversion limit rejects numbers with thousands of digits.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{1000,};?")

# Word count below a title that distinguishes an article from a site name with a tagline.
_MIN_ARTICLE_WORDS = 25
# Word count multiplier for containers whose name matches a content keyword.
_CONTENT_WEIGHT = 4


class BlockRole(IntEnum):
    """A block's role, inferred from markup and its position relative to the detected article."""

    FURNITURE = 0  # boilerplate, such as a menu, ad or comment
    OUTSIDE = 1
    UNKNOWN = 2  # the detected article spans the whole page, so classification relies on the text
    IN_STORY = 3
    IN_ARTICLE = 4  # the detected article is an <article> element


class Block(NamedTuple):
    """A run of text between two block boundaries, with whitespace normalised.

    ``company`` is the word count of the block's container as a fraction of the article's, capped
    at 1 and rounded to one decimal place.
    """

    text: str
    words: int
    link_density: float
    standing: BlockRole
    is_heading: bool
    is_paragraph: bool
    in_header: bool
    company: float


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element and its inherited state. It contains the blocks in ``[first, stop)``."""

    tag: str
    parent: _Element | None = None
    first: int = 0
    stop: int = 0
    is_unread: bool = False
    in_link: bool = False
    in_header: bool = False
    is_furniture: bool = False
    is_main: bool = False
    is_content: bool = False
    holds_title: bool = False
    layout: _Element | None = None


class _TextRun(NamedTuple):
    text: str
    words: int
    link_density: float
    element: _Element


def extract_blocks(html: str | None) -> list[Block]:
    """Extract blocks in document order, skipping scripts, styles, controls and hidden elements."""
    parser = _BlockParser()
    parser.feed(_OVERSIZED_CHARREF_PATTERN.sub("�", html or ""))
    parser.close()
    runs, elements = parser.runs, parser.elements

    non_link_words = [run.words * (1 - run.link_density) for run in runs]
    _propagate_flags(elements, [0, *accumulate(non_link_words)])
    weights = [
        0 if run.element.is_furniture else count
        for run, count in zip(runs, non_link_words)
    ]
    container_weights = Counter()
    for run, weight in zip(runs, weights):
        container_weights[run.element.layout] += weight

    article = _find_article(elements, runs, weights, container_weights)
    article_span = range(article.first, article.stop)
    if article.tag == "article":
        article_role = BlockRole.IN_ARTICLE
    else:
        article_role = (
            BlockRole.IN_STORY if len(article_span) < len(runs) else BlockRole.UNKNOWN
        )
    if (
        article.first
        and _is_title_outside_header(runs[article.first - 1].element)
        and not article.holds_title
    ):
        article_span = range(article.first - 1, article.stop)
    article_words = max(sum(weights[position] for position in article_span), 1)

    def build_block(position: int, run: _TextRun) -> Block:
        element = run.element
        role = article_role if position in article_span else BlockRole.OUTSIDE
        return Block(
            run.text,
            run.words,
            run.link_density,
            BlockRole.FURNITURE if element.is_furniture else role,
            element.tag in _HEADING_TAGS,
            element.tag == "p",
            element.in_header,
            round(min(container_weights[element.layout] / article_words, 1.0), 1),
        )

    return list(starmap(build_block, enumerate(runs)))


def _propagate_flags(elements: list[_Element], cumulative_words: list[float]) -> None:
    """Propagate the layout container and boilerplate flag from parents to children.

    An element that contains the title and most of the page's words is not boilerplate.
    """
    elements[0].is_furniture = False
    for element in elements[1:]:
        n_words = cumulative_words[element.stop] - cumulative_words[element.first]
        wraps_page = element.holds_title and 2 * n_words > cumulative_words[-1]
        if wraps_page or element.tag in ("html", "body", "main"):
            element.is_furniture = False
        element.is_furniture |= element.parent.is_furniture
        is_container = (
            element.tag not in _PROSE_TAGS and element.stop - element.first > 1
        )
        element.layout = element if is_container else element.parent.layout


def _find_article(
    elements: list[_Element],
    runs: list[_TextRun],
    weights: list[float],
    container_weights: Counter,
) -> _Element:
    """Find the element most likely to contain the main article.

    Prefers the best ``<article>``, then the innermost element with a title and body text, then the
    highest-scoring container.
    """
    body_weights = [
        0 if run.element.tag in _HEADING_TAGS else weight
        for run, weight in zip(runs, weights)
    ]
    prefix_sums = [0, *accumulate(body_weights)]

    def count_words(element: _Element) -> float:
        return prefix_sums[element.stop] - prefix_sums[element.first]

    eligible = [e for e in elements if not (e.is_furniture or e.in_header)]
    articles = [
        e
        for e in eligible
        if e.tag == "article"
        and (e.holds_title or 3 * count_words(e) >= prefix_sums[-1])
    ]
    if articles:
        return max(
            articles, key=lambda element: (element.holds_title, count_words(element))
        )

    def score(element: _Element) -> float:
        return container_weights[element] * (
            _CONTENT_WEIGHT if element.is_content else 1
        )

    top_container = max(container_weights, key=score, default=elements[0])
    min_words = min(_MIN_ARTICLE_WORDS, prefix_sums[-1] / 10)
    candidates = [
        e
        for e in eligible
        if (e.holds_title or e.is_main) and count_words(e) > min_words
    ]
    innermost = [
        e for e, following in pairwise(candidates) if following.first >= e.stop
    ] + candidates[-1:]
    titled = max(innermost, key=count_words, default=top_container)
    # A title separated from most of the text by a menu is the site name, not the article title.
    leading_runs = (
        runs[titled.first : top_container.first]
        if top_container.stop <= titled.stop
        else []
    )
    has_menu = sum(run.link_density == 1 for run in leading_runs) > 2
    return (
        top_container
        if has_menu and 2 * score(top_container) > count_words(titled)
        else titled
    )


def _is_title_outside_header(element: _Element) -> bool:
    return element.tag in ("h1", "h2") and not element.in_header


class _BlockParser(HTMLParser):
    """HTML parser that collects text runs and block-level elements in linear time."""

    def __init__(self):
        super().__init__()
        root = _Element("")
        root.layout = root
        self.elements, self.runs = [root], []
        self._open, self._block_depths = [root], [0]
        self._depths_of_tag = defaultdict(list)
        self._pending, self._linked = [], []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._line_break()
            return
        if tag == "a":
            self.handle_endtag(tag)
        if tag not in _INLINE_TAGS and not self._in_unread_inline():
            self._end_run()
            while (
                open_tag := self._block().tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_from(self._block_depths[-1])
        if tag not in _VOID_TAGS:
            self._begin(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        depths = self._depths_of_tag[tag]
        # A misnested formatting end tag must not close a block that was opened inside that element.
        is_formatting = tag in _INLINE_TAGS and tag not in _SKIPPED_TAGS and tag != "a"
        if depths and not (is_formatting and depths[-1] < self._block_depths[-1]):
            self._close_from(depths[-1])
        elif tag == "p" and not self._open[-1].is_unread:
            self._end_run()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unread:
            self._pending.append(data)
            if self._open[-1].in_link:
                self._linked.append(data)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; Python rejects unknown section types."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        # An unterminated tag or comment is not text, and HTMLParser takes quadratic time on it.
        if not _MARKUP_PATTERN.match(self.rawdata):
            super().close()
        self._close_from(1)
        self._end_run()
        self.elements[0].stop = len(self.runs)

    def _block(self) -> _Element:
        return self._open[self._block_depths[-1]]

    def _in_unread_inline(self) -> bool:
        return self._open[-1].is_unread and not self._block().is_unread

    def _line_break(self) -> None:
        """Treat one ``<br>`` as whitespace and two in a row as the end of the block.

        A ``None`` sentinel in the pending text records each break.
        """
        if self._open[-1].is_unread:
            return
        if (
            next((p for p in reversed(self._pending) if p is None or p.strip()), "")
            is None
        ):
            self._end_run()
        self._pending.append(None)

    def _begin(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._open[-1]
        block = self._block()
        tokens = _name_tokens(tag, attributes)
        element = _Element(tag, block, first=len(self.runs))
        element.is_unread = (
            parent.is_unread or tag in _SKIPPED_TAGS or _is_hidden(attributes)
        )
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        if tag in _INLINE_TAGS:
            element.is_unread |= not tokens.isdisjoint(_AD_KEYWORDS)
        else:
            element.in_header = block.in_header or "header" in tokens
            element.is_furniture = not tokens.isdisjoint(_BOILERPLATE_KEYWORDS)
            element.is_content = not tokens.isdisjoint(_CONTENT_KEYWORDS)
            element.is_main = "main" in (tag, attributes.get("role"))
            self.elements.append(element)
            self._block_depths.append(len(self._open))
        self._depths_of_tag[tag].append(len(self._open))
        self._open.append(element)

    def _close_from(self, depth: int) -> None:
        if depth <= self._block_depths[-1]:
            self._end_run()
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths_of_tag[element.tag].pop()
            if element.tag not in _INLINE_TAGS:
                self._block_depths.pop()
                element.stop = len(self.runs)
                element.parent.holds_title |= element.holds_title

    def _end_run(self) -> None:
        block = self._block()
        if not self._pending or block.is_unread:
            return
        words = "".join(" " if part is None else part for part in self._pending).split()
        if words:
            text = " ".join(words)
            density = sum(map(len, "".join(self._linked).split())) / (
                len(text) - len(words) + 1
            )
            self.runs.append(_TextRun(text, len(words), density, block))
            block.holds_title |= block.tag == "h1"
            if block.tag in _HEADING_TAGS and block.first == block.parent.first:
                block.parent.is_furniture |= (
                    _BOILERPLATE_HEADING_PATTERN.fullmatch(text) is not None
                )
        self._pending, self._linked = [], []


def _name_tokens(tag: str, attributes: dict[str, str | None]) -> set[str]:
    if not attributes:
        return {tag}
    # A heading's id is a slug of its text, so it does not indicate the heading's role in the page.
    attr_names = ("class", "role") if tag in _HEADING_TAGS else ("class", "role", "id")
    attr_text = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(attributes.get(name) or "" for name in attr_names)
    )
    return {tag, *map(str.lower, _NAME_TOKEN_PATTERN.findall(attr_text))}


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "") is not None
    )
