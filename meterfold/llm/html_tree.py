"""Parse a web page into an element tree and visible text blocks, excluding boilerplate."""

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from html.parser import HTMLParser
from string import digits

SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())
HEADINGS = SUBHEADINGS | {"h1"}
# Paragraph-level elements and their block containers. All other elements are treated as inline.
PARAGRAPHS = HEADINGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
_BLOCK_TAGS = PARAGRAPHS | frozenset(
    """article aside blockquote body center details dialog div dl fieldset figure footer form header
    hgroup hr main menu nav ol section table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags that render no prose, followed by the tags, roles, class words and word stems that
# identify boilerplate.
_NON_TEXT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad adbox ads adsbygoogle adslot adv alert aside byline consent discussion disqus foot gdpr
    legal masthead modal nav pager pagination recommended related replies reply respond responses
    share sharing side signup social teaser toolbar topbar topnav""".split()
)
_BOILERPLATE_STEMS = re.compile(
    """advert|banner|breadcrumb|comment(?!ar)|cookie|copyright|footer|header|menu|navbar|navigat
    |newsletter|notice|popup|promo|sidebar|sponsor|subscri|widget""",
    re.VERBOSE,
)
# Class words that identify main content, and words that mark a class as layout-only.
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
_LAYOUT_WORDS = frozenset("and category has no tag with without".split())
# Comment section headings in English, German, French and Spanish, with an optional count.
_COMMENTS_TITLE = re.compile(
    r"""[\d\W]*(
        (readers?'?\ |user\ )?comments? | replies | (leave|add|post)\ a\ (comment|reply)
        | (leser)?kommentare | commentaires | comentarios
    )[\d\W]*""",
    re.IGNORECASE | re.VERBOSE,
)

_CLASS_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{64,};?")
_UNFINISHED_MARKUP = re.compile(r"<[A-Za-z/!?]")

# Page regions, ordered from main content through boilerplate (_FRAME) to hidden (_UNSEEN).
_CONTENT, _ARTICLE_HEADER, _FORM, _FRAME, _UNSEEN = range(5)


@dataclass(eq=False)
class Element:
    """A block-level element; ``parent`` is the enclosing block element.

    The parser counts skipped boilerplate characters in ``frame_chars``. The scoring pass fills in
    the other metrics and aggregates them up the tree.
    """

    tag: str
    parent: "Element | None"
    classes: str = ""
    content_signs: int = 0
    frame_chars: int = 0
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0


@dataclass
class Block:
    """Text between two block boundaries, with whitespace collapsed."""

    element: Element
    text: str
    link_chars: int


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the block elements and text blocks in document order. Accepts any input string."""
    html = _OVERLONG_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff"))
    parser = _PageParser(wrappers=())
    if wrappers := parser.read(html):
        parser = _PageParser(wrappers)
        parser.read(html)
    return parser.elements, parser.blocks


@dataclass
class _OpenTag:
    tag: str
    element: Element
    region: int
    in_link: bool
    number: int = 0
    prose_before: int = 0
    headlines_before: int = 0
    blocks_before: int = 0


class _PageParser(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea", "title")

    def __init__(self, wrappers: Collection[int]) -> None:
        super().__init__()
        self.elements = [Element("", None)]
        self.blocks: list[Block] = []
        self._open = [_OpenTag("", self.elements[0], _CONTENT, False)]
        self._open_counts: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_chars = self._tags = self._prose = self._headlines = 0
        self._wrappers = wrappers
        self._prose_around_headline: dict[int, int] = {}

    def read(self, html: str) -> set[int]:
        """Parse a page and return the sequence numbers of start tags misclassified as boilerplate.

        An element containing a headline and most of the page's prose is a content wrapper,
        regardless of its tag or class.
        """
        self.feed(html)
        if not _UNFINISHED_MARKUP.match(self.rawdata):
            self.close()
        while len(self._open) > 1:
            self.handle_endtag(self._open[-1].tag)
        self._end_block()
        candidates = self._prose_around_headline
        return {
            number
            for number, prose_chars in candidates.items()
            if 2 * prose_chars > self._prose
        }

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                (open_tag := self._open[-1].element.tag) == "p"
                or open_tag in HEADINGS
                or open_tag in tags_to_close
            ):
                self.handle_endtag(open_tag)
            self._end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        words = _class_words(attributes)
        has_content_signal = tag in (
            "article",
            "main",
        ) or not _CONTENT_WORDS.isdisjoint(words)
        element = parent.element
        if tag in _BLOCK_TAGS:
            element = Element(
                tag, element, attributes.get("class", ""), int(has_content_signal)
            )
            self.elements.append(element)
        self._tags += 1
        region = _inherit_region(parent.region, tag, has_content_signal)
        if self._tags not in self._wrappers:
            region = max(region, self._own_region(tag, attributes, words))
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        start_counts = self._prose, self._headlines, len(self.blocks)
        self._open.append(
            _OpenTag(tag, element, region, in_link, self._tags, *start_counts)
        )
        self._headlines += tag == "h1"
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        closed_tag = None
        while self._open_counts[tag] and closed_tag != tag:
            closed_tag = self._open[-1].tag
            if closed_tag in _BLOCK_TAGS:
                self._end_block()
            popped = self._open.pop()
            self._open_counts[closed_tag] -= 1
            if (
                popped.region in (_FORM, _FRAME)
                and self._headlines > popped.headlines_before
            ):
                self._prose_around_headline[popped.number] = (
                    self._prose - popped.prose_before
                )
            if closed_tag in SUBHEADINGS and self._opens_comments(popped):
                self.blocks.pop()
                self._open[-1].region = _FRAME

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if (
            current.region != _UNSEEN
            and not current.in_link
            and current.element.tag not in HEADINGS
        ):
            self._prose += len(data.strip())
        if current.region == _CONTENT:
            self._texts.append(data)
            if current.in_link:
                self._link_chars += len(" ".join(data.split()))
        elif current.region in (_FORM, _FRAME):
            current.element.frame_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(
                    Block(self._open[-1].element, text, self._link_chars)
                )
            self._texts, self._link_chars = [], 0

    def _opens_comments(self, heading: _OpenTag) -> bool:
        """Return whether a heading starts a comment section.

        It must be the first text in a container that has no content signals.
        """
        container = self._open[-1]
        return (
            container.tag in ("div", "section")
            and not container.element.content_signs
            and container.blocks_before == heading.blocks_before == len(self.blocks) - 1
            and _COMMENTS_TITLE.fullmatch(self.blocks[-1].text) is not None
        )

    def _own_region(self, tag: str, attributes: dict[str, str], words: set[str]) -> int:
        if tag in ("html", "body"):
            return _CONTENT
        if tag in _NON_TEXT_TAGS or (attributes and _is_hidden(attributes)):
            return _UNSEEN
        if (tag == "header" or "header" in words) and self._open_counts["article"]:
            return _CONTENT if tag in HEADINGS else _ARTICLE_HEADER
        if tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES:
            return _FRAME
        if tag != "main" and (
            words & _BOILERPLATE_WORDS or any(map(_BOILERPLATE_STEMS.search, words))
        ):
            return _FRAME
        return _FORM if tag == "form" else _CONTENT


def _inherit_region(parent_region: int, tag: str, has_content_signal: bool) -> int:
    """Return the region that an element inherits from its parent.

    The region resets to content in two cases: a title inside the article's own header, and main
    content on pages that wrap everything in a form or an unclosed boilerplate element.
    """
    is_title = parent_region == _ARTICLE_HEADER and tag in HEADINGS
    is_wrapped = (parent_region == _FORM and has_content_signal) or (
        parent_region == _FRAME and tag == "main"
    )
    return _CONTENT if is_title or is_wrapped else parent_region


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDING_STYLE.search(attributes.get("style", "")))
    )


def _class_words(attributes: dict[str, str]) -> set[str]:
    """Split class, id, itemprop and role into words, skipping layout names like ``has-sidebar``."""
    class_words: set[str] = set()
    for attribute in attributes.keys() & {"class", "id", "itemprop", "role"}:
        for name in attributes[attribute].split():
            words = {word.lower().rstrip(digits) for word in _CLASS_WORD.findall(name)}
            if _LAYOUT_WORDS.isdisjoint(words):
                class_words |= words
    return class_words
