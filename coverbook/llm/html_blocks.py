"""Parse a web page into text blocks and compute their features for boilerplate detection."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Every alternative may stop at the end of the input, which keeps the scan linear on truncated pages.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    r"|(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)[^>]*+>?|\Z)"
    rf"|(?P<end>/)?(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Python raises an error when parsing an integer with thousands of digits.
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")

# HTML tag names, grouped by role.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE = _HEADINGS | set("p li dd dt pre blockquote figcaption caption".split())
_GROUPING = frozenset("ul ol dl figure table thead tbody tfoot tr".split())
_BOILERPLATE_TAGS = frozenset("nav aside footer header form menu dialog".split())
_BLOCKS = (
    _PROSE
    | _GROUPING
    | _BOILERPLATE_TAGS
    | set(
        "address article body center details div fieldset hr html main section summary td th".split()
    )
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)

# Keywords in class names, ids and roles that indicate boilerplate, an article or the main area.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs byline
    comment comments complementary consent contentinfo cookie cookies copyright disclaimer
    discussion footer gdpr header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo recommended related replies reply share sharing sidebar signup social
    sponsor sponsored subscribe toolbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_MAIN_WORDS = frozenset("content main".split())

UNMARKED, MAIN_AREA, ARTICLE = range(3)
IN_FURNITURE, BESIDE_ARTICLE, ON_UNMARKED_PAGE, IN_ARTICLE = range(4)

# A content mark covering less than this fraction of a page's prose indicates a teaser, not the article.
_MIN_ARTICLE_SHARE = 0.2
_MIN_WRAPPER_WORDS = 30


class BlockFeatures(NamedTuple):
    """Features used to classify a block. Link density is the fraction of characters inside links."""

    zone: int
    link_density: float
    words: int
    previous_link_density: float
    previous_words: int
    next_link_density: float
    next_words: int
    sibling_words: float
    is_heading: bool


@dataclass(slots=True, eq=False)
class _Element:
    """A parsed HTML element. `furniture` is its nearest boilerplate ancestor, including itself.

    On a boilerplate element, `outer` is the next enclosing boilerplate element.
    """

    tag: str
    container: "_Element | None" = None
    mark: int = UNMARKED
    furniture: "_Element | None" = None
    unseen: bool = False
    link: bool = False
    is_header: bool = False
    outer: "_Element | None" = None


class _Block(NamedTuple):
    text: str
    words: int
    link_density: float
    element: _Element

    @property
    def prose(self) -> float:
        return self.words * (1 - self.link_density)


def extract_blocks(page: str) -> list[tuple[str, BlockFeatures]]:
    """Return the text and features of each visible block, in page order.

    Character references are decoded and whitespace is collapsed. `zone` is the block's location
    according to the markup. `sibling_words` is the non-link word count of the block's container,
    as a fraction of the highest such count on the page.
    """
    blocks = _BlockParser().blocks_of(page)
    non_boilerplate = {None, _find_content_wrapper(blocks)}
    words_by_container = Counter()
    words_by_mark = Counter()
    for block in blocks:
        if block.element.furniture in non_boilerplate:
            words_by_container[block.element.container] += block.prose
            words_by_mark[block.element.mark] += block.prose
    max_container_words = max([1, *words_by_container.values()])
    word_threshold = _MIN_ARTICLE_SHARE * words_by_mark.total()
    best_mark = max(
        (mark for mark, words in words_by_mark.items() if words > word_threshold),
        default=UNMARKED,
    )

    def get_zone(element: _Element) -> int:
        if element.furniture not in non_boilerplate:
            return IN_FURNITURE
        if best_mark == UNMARKED:
            return ON_UNMARKED_PAGE
        return IN_ARTICLE if element.mark >= best_mark else BESIDE_ARTICLE

    metrics = [
        (0.0, 0),
        *((block.link_density, block.words) for block in blocks),
        (0.0, 0),
    ]
    results = []
    for block, previous, current, following in zip(
        blocks, metrics, metrics[1:], metrics[2:]
    ):
        element = block.element
        layout = (
            words_by_container[element.container] / max_container_words,
            element.tag in _HEADINGS,
        )
        results.append(
            (
                block.text,
                BlockFeatures(
                    get_zone(element), *current, *previous, *following, *layout
                ),
            )
        )
    return results


def _find_content_wrapper(blocks: list[_Block]) -> _Element | None:
    """Find an element named like boilerplate, e.g. 'has-sidebar', with an h1 and the most prose."""
    word_counts = Counter()
    for block in blocks:
        word_counts[block.element.furniture] += block.prose
    h1_ancestors = (
        block.element.furniture for block in blocks if block.element.tag == "h1"
    )
    wrappers = (
        elem.outer if elem and elem.is_header else elem for elem in h1_ancestors
    )
    candidates = [
        elem
        for elem in wrappers
        if elem and (elem.tag == "form" or elem.tag not in _BOILERPLATE_TAGS)
    ]
    largest = max([None, *candidates], key=word_counts.__getitem__)
    return largest if word_counts[largest] >= _MIN_WRAPPER_WORDS else None


class _BlockParser:
    """Single-pass HTML parser that tolerates unmatched start and end tags."""

    def __init__(self):
        self._open = [_Element("")]
        self._open_blocks = self._open[:]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._linked_characters = 0
        self._blocks: list[_Block] = []

    def blocks_of(self, page: str) -> list[_Block]:
        position = 0
        for markup in _MARKUP.finditer(page):
            if markup.start() > position:
                self._add_text(page[position : markup.start()])
            position = markup.end()
            if markup["end"]:
                self._close(markup["tag"].lower())
            elif markup["tag"]:
                self._start(markup["tag"].lower(), markup["attributes"])
        self._add_text(page[position:])
        self._end_block()
        return self._blocks

    def _add_text(self, source: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(
                html.unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", source))
            )
            if self._open[-1].link:
                self._linked_characters += len("".join(self._pieces[-1].split()))

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            density = self._linked_characters / (len(text) - len(words) + 1)
            self._blocks.append(
                _Block(text, len(words), density, self._open_blocks[-1])
            )
        self._pieces, self._linked_characters = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
            current = self._open_blocks[-1].tag
            if current == "p" or (
                current == tag and tag in ("li", "dd", "dt", "td", "th")
            ):
                self._close(current)
        elif tag == "a":
            self._close(tag)
        if tag == "br":
            self._pieces.append(" ")
        elif tag not in _VOID and not (
            tag in _NON_TEXT_TAGS and attributes.endswith("/")
        ):
            self._open.append(self._describe(tag, attributes))
            self._open_tags[tag] += 1
            if tag in _BLOCKS:
                self._open_blocks.append(self._open[-1])

    def _close(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
        while self._open_tags[tag]:
            element = self._open[-1]
            if element.tag in _BLOCKS:
                if tag not in _BLOCKS and tag not in _NON_TEXT_TAGS and tag != "a":
                    return
                self._end_block()
                self._open_blocks.pop()
            self._open_tags[self._open.pop().tag] -= 1
            if element.tag == tag:
                return

    def _describe(self, tag: str, attributes: str) -> _Element:
        parent = self._open[-1]
        block = self._open_blocks[-1]
        container = (
            block.container if block.tag in _PROSE or block.tag in _GROUPING else block
        )
        inherited = parent.mark, parent.furniture, parent.unseen, parent.link
        element = _Element(tag, container, *inherited)
        # Classes on html/body describe the whole layout, and those inside pre are syntax highlighting.
        if tag in ("html", "body") or self._open_tags["pre"]:
            return element
        keywords, hidden, has_href = _read_attributes(tag, attributes)

        is_comment = tag == "article" and self._open_tags["article"] > 0
        is_boilerplate = (
            is_comment
            or tag in _BOILERPLATE_TAGS
            or not keywords.isdisjoint(_BOILERPLATE_WORDS)
        )
        element.is_header = tag == "header" or "header" in keywords
        element.link |= tag == "a" and has_href
        element.unseen |= (
            hidden or tag in _NON_TEXT_TAGS or (is_boilerplate and tag not in _BLOCKS)
        )
        if tag == "main":
            # Ancestors of the main area are layout wrappers, even if named like boilerplate.
            element.mark, element.furniture = max(element.mark, MAIN_AREA), None
        elif is_boilerplate:
            element.furniture, element.outer = element, parent.furniture
        elif tag == "article" or not keywords.isdisjoint(_ARTICLE_WORDS):
            element.mark = ARTICLE
        elif not keywords.isdisjoint(_MAIN_WORDS):
            element.mark = max(element.mark, MAIN_AREA)
        if tag == "h1" and parent.mark and parent.is_header:
            # The headline is the only part of an article's header that counts as main text.
            element.furniture = parent.outer
        return element


def _read_attributes(tag: str, source: str) -> tuple[set[str], bool, bool]:
    """Return an element's attribute keywords, whether it is hidden, and whether it has an href."""
    if not source:
        return set(), False, False
    values = {
        name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(source)
    }
    if tag in _HEADINGS:
        # Ignore a heading's id, which is a slug of its text, such as 'related-work'.
        values.pop("id", None)
    identifiers = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    style = values.get("style", "").replace(" ", "").lower()
    hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or "display:none" in style
    )
    keywords = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", identifiers)}
    return keywords, hidden, "href" in values
