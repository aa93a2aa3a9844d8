"""Segment a web page into a flat list of text blocks, with shallow features of each block and its neighbours."""

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Inline tags do not end a block, void tags have no end tag, and the content of non-text tags is not shown as text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr picture q rb rp rt "
    "ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
CONTAINER_TAGS = frozenset("article div main td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Tags, roles, and class or id keywords that identify boilerplate and main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle adsense advert adverts advertisement advertising promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    "alert alertdialog banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo "
    "cookie cookies copyright dialog disclaimer discussion disqus foot footer gdpr header login masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup related replies reply respond search share sharing "
    "side sidebar signup social subscribe toolbar topbar widget".split()
)
ARTICLE_WORDS = frozenset("article entry post story".split())
CONTENT_WORDS = ARTICLE_WORDS | frozenset("body content main text".split())
# Generic layout words that appear in the names of both boilerplate and content sections.
LAYOUT_WORDS = frozenset(
    "area articles bar block box container links list posts reader section thread user".split()
)
# State and topic classes, such as "comments-open" or "tag-cookies", do not indicate an element's role.
_MODIFIER_CLASS = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S*|(?<!\S)\S+[-_](?:open|closed|enabled|disabled)\b"
)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_UNFINISHED_MARKUP = re.compile(r"<[a-zA-Z/!?]")
# Matches a character reference that exceeds Python's digit limit for string-to-int conversion.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{4000,};?")

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "kind",
    "in_furniture",
    "placement",
)
# Values of the "kind" feature by tag; all other tags map to 0.
TAG_KIND_CODES = {"p": 1, **dict.fromkeys(HEADING_TAGS, 2), "h1": 3}
# Values of the "placement" feature: the main container is absent, plain, or marked as content.
# The value is negated for blocks outside that container.
NO_CONTAINER, IN_PLAIN, IN_MARKED = range(3)
# Main container scoring: the multiplier for words inside article or main, and the bonus (in words) for a title.
SEMANTIC_WEIGHT, TITLE_WEIGHT = 5, 40


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element and the state it inherits from its ancestors.

    Elements are numbered in document order, and ``last`` is the number of the last descendant. ``furniture`` is the
    nearest enclosing boilerplate element, which may be the element itself.
    """

    tag: str
    number: int = 0
    class_names: str | None = None
    last: float = math.inf
    parent: "_Element | None" = None
    container: "_Element | None" = None
    furniture: "_Element | None" = None
    semantic: "_Element | None" = None
    # The number of the nearest non-inline element.
    block_number: int = 0
    marks: frozenset[str] = frozenset()
    is_article: bool = False
    has_paragraph: bool = False
    is_content: bool = False
    in_link: bool = False
    unseen: bool = False


class _Block(NamedTuple):
    text: str
    words: int
    link_density: float
    element: _Element

    @property
    def plain_words(self) -> float:
        return self.words * (1 - self.link_density)


def _extract_role_words(tag: str, attributes: dict) -> frozenset[str]:
    """Extract the keywords that indicate an element's role from its attributes."""
    role_words: set[str] = set()
    for name in attributes.keys() & {"class", "id", "role", "itemprop", "aria-label"}:
        tokens = {
            word.lower()
            for word in _NAME_WORDS.findall(
                _MODIFIER_CLASS.sub("", attributes[name] or "")
            )
        }
        # Labels and section ids often name a topic, such as "side-effects", rather than a role.
        is_free_text = name == "aria-label" or (
            name == "id" and (tag == "section" or tag in HEADING_TAGS)
        )
        if not (
            is_free_text and tokens - BOILERPLATE_WORDS - CONTENT_WORDS - LAYOUT_WORDS
        ):
            role_words |= tokens
    return frozenset(role_words)


class _Segmenter(HTMLParser):
    """HTML parser that splits text into blocks at non-inline tags, tolerating missing and unmatched end tags."""

    def __init__(self):
        super().__init__()
        self.blocks: list[_Block] = []
        self._current = self._holder = _Element("")
        # The element the current block belongs to: ``_holder``, unless all its text so far is inline boilerplate.
        self._owner: _Element | None = None
        self._open_by_tag: dict[str, list[_Element]] = defaultdict(list)
        self._elements = 0
        self._pieces: list[str] = []
        self._linked_chars = 0
        self._after_break = False

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            # Count at least one word per 12 characters to handle languages written without spaces.
            word_count = max(len(words), len(text) // 12)
            self.blocks.append(
                _Block(
                    text,
                    word_count,
                    self._linked_chars / (len(text) - len(words) + 1),
                    self._owner,
                )
            )
            if (
                self._owner.tag == "p"
                and self._owner.semantic
                and not self._owner.furniture
            ):
                self._owner.semantic.has_paragraph = True
        self._pieces, self._linked_chars, self._owner = [], 0, None

    def _close(self, tag: str) -> None:
        """Close an element and its descendants, unless an inline element would close a block-level one."""
        if not (open_elements := self._open_by_tag.get(tag)):
            return
        target = open_elements[-1]
        if tag in INLINE_TAGS and target.number < self._current.block_number:
            return
        while self._current is not target.parent:
            self._open_by_tag[self._current.tag].pop().last = self._elements
            self._current = self._current.parent

    def _ends_blocks(self, tag: str) -> bool:
        return (
            tag not in INLINE_TAGS
            and tag not in NON_TEXT_TAGS
            and not self._current.unseen
        )

    def _open(self, tag: str, attributes: dict) -> None:
        parent = self._current
        role_words = frozenset()
        is_hidden = False
        if attributes and tag not in ("html", "body"):
            role_words = _extract_role_words(tag, attributes)
            is_hidden = "hidden" in attributes or bool(
                _HIDDEN_STYLE.search(attributes.get("style") or "")
            )
            # Treat inline adverts as hidden, since they have no block of their own to filter out.
            is_hidden |= tag in INLINE_TAGS and not role_words.isdisjoint(ADVERT_WORDS)
        self._elements += 1
        self._current = element = _Element(
            tag, self._elements, attributes.get("class"), parent=parent
        )
        self._open_by_tag[tag].append(element)
        roles = tag, attributes.get("role")
        element.block_number = (
            parent.block_number if tag in INLINE_TAGS else element.number
        )
        element.is_article = "article" in roles
        element.semantic = (
            element if element.is_article or "main" in roles else parent.semantic
        )
        element.container = (
            element
            if tag in CONTAINER_TAGS or element.semantic is element
            else parent.container
        )
        element.is_content = not role_words.isdisjoint(CONTENT_WORDS)
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        element.unseen = parent.unseen or is_hidden or tag in NON_TEXT_TAGS
        element.marks = (role_words & BOILERPLATE_WORDS) | ({tag} & BOILERPLATE_TAGS)
        # An article's own header contains its title, while articles nested after its paragraphs are replies.
        is_article_header = element.marks == {"header"} and (
            parent.semantic or role_words & ARTICLE_WORDS
        )
        is_reply = (
            element.is_article
            and (outer := parent.semantic)
            and outer.is_article
            and outer.has_paragraph
        )
        if is_reply or (element.marks and not is_article_header):
            element.furniture = element
        elif "main" not in roles:
            element.furniture = parent.furniture

    def handle_starttag(self, tag: str, attrs: list) -> None:
        starts_block = self._ends_blocks(tag)
        if starts_block:
            self._end_block()
            self._close("p")
            if self._current.tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._current.tag)
        elif tag == "br":
            # Two consecutive line breaks end a paragraph.
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True
        elif tag == "a":
            self._close("a")
        if tag not in VOID_TAGS:
            self._open(tag, dict(attrs))
        if starts_block:
            self._holder = self._current

    def handle_endtag(self, tag: str) -> None:
        ends_block = self._ends_blocks(tag)
        if ends_block:
            self._end_block()
        self._close(tag)
        if ends_block:
            self._holder = self._current

    def handle_data(self, data: str) -> None:
        if not self._current.unseen:
            self._pieces.append(data)
            self._after_break = self._after_break and data.isspace()
            if self._owner is not self._holder and data.strip():
                self._owner = (
                    self._holder
                    if self._current.furniture is self._holder.furniture
                    else self._current
                )
            if self._current.in_link:
                self._linked_chars += len("".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base implementation fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # If the page is truncated inside a tag or comment, the unparsed remainder is markup, not text.
        if not _UNFINISHED_MARKUP.match(self.rawdata):
            super().close()
        self._end_block()


def _flag_boilerplate(blocks: list[_Block]) -> list[bool]:
    """Flag the blocks inside boilerplate elements, ignoring elements that are only page wrappers.

    A wrapper either contains the title and most of the text, or is named as a sidebar but contains the only article.
    """
    word_counts: Counter[_Element | None] = Counter()
    for block in blocks:
        word_counts[block.element.furniture] += block.plain_words
    total_words = word_counts.total()
    wrappers = {None}
    for element in (block.element for block in blocks if block.element.furniture):
        boilerplate = element.furniture
        has_article = element.semantic and element.semantic.number > boilerplate.number
        is_titled_wrapper = (
            element.tag == "h1"
            and (boilerplate.tag != "header" or has_article)
            and 2 * word_counts[boilerplate] > total_words
        )
        if is_titled_wrapper or (
            has_article and boilerplate.marks == {"sidebar"} and not word_counts[None]
        ):
            wrappers.add(boilerplate)
    return [block.element.furniture not in wrappers for block in blocks]


def _filter_titled_article_blocks(blocks: list[_Block]) -> list[_Block]:
    """Return the blocks of articles with a title and a paragraph, which take priority over longer text elsewhere."""
    titled_elements = {
        block.element.semantic for block in blocks if block.element.tag == "h1"
    }
    titled_elements = {
        element
        for element in titled_elements
        if element and element.is_article and element.has_paragraph
    }
    return [block for block in blocks if block.element.semantic in titled_elements]


def _find_main_container(blocks: list[_Block]) -> tuple[_Element | None, int]:
    """Return the container with the most non-link text, expanded to any enclosing content element, and its placement.

    Sibling divs that share a class and each contain a single block are treated as paragraphs, and count towards
    their parent container.
    """
    block_counts = Counter(block.element.container for block in blocks)
    sibling_keys = {
        node: (node.parent, node.class_names)
        for node in block_counts
        if node and block_counts[node] == 1 and node.tag == "div"
    }
    sibling_counts = Counter(sibling_keys.values())
    scores: Counter[tuple] = Counter()
    for block in blocks:
        element = block.element
        sibling_key = sibling_keys.get(block.element.container)
        block_score = block.plain_words + TITLE_WEIGHT * (element.tag == "h1")
        candidate = (
            (element.container.parent.container, sibling_key)
            if sibling_counts[sibling_key] > 1
            else (element.container, None)
        )
        scores[candidate] += block_score * (SEMANTIC_WEIGHT if element.semantic else 1)
    best_container, _ = max(scores, key=scores.get, default=(None, None))
    if best_container is None:
        return None, NO_CONTAINER
    content_element = best_container.semantic or best_container
    while content_element and not (
        content_element.semantic or content_element.is_content
    ):
        content_element = content_element.parent
    return (
        (content_element, IN_MARKED) if content_element else (best_container, IN_PLAIN)
    )


def extract_block_features(html: str) -> tuple[list[str], list[tuple]]:
    """Return the texts of a page's blocks and their ``FEATURES``, in document order."""
    segmenter = _Segmenter()
    segmenter.feed(_OVERSIZED_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
    segmenter.close()
    blocks = segmenter.blocks
    boilerplate_flags = _flag_boilerplate(blocks)
    candidates = [
        block
        for block, is_boilerplate in zip(blocks, boilerplate_flags, strict=True)
        if not is_boilerplate
    ]
    main_container, placement = _find_main_container(
        _filter_titled_article_blocks(candidates) or candidates
    )
    padded_stats = [
        (0, 0.0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    features = []
    for index, (block, is_boilerplate) in enumerate(
        zip(blocks, boilerplate_flags, strict=True), 1
    ):
        in_main = (
            main_container is None
            or main_container.number <= block.element.number <= main_container.last
        )
        markup_features = (
            TAG_KIND_CODES.get(block.element.tag, 0),
            is_boilerplate,
            placement if in_main else -placement,
        )
        features.append(
            (
                *padded_stats[index],
                *padded_stats[index - 1],
                *padded_stats[index + 1],
                *markup_features,
            )
        )
    return [block.text for block in blocks], features
