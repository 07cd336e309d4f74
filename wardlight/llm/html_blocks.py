"""Parse an HTML page into visible text blocks annotated with structural features."""

import html
import re
import zlib
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# HTML tags grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu "
    "nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = frozenset("article body div main section td".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th".split())

# Tags, ARIA roles and class name keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs "
    "comment comments consent cookie cookies copyright disqus foot footer gdpr masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
# Matches headings that start a user comments section.
_COMMENTS_HEADING = re.compile(
    r"(\d+ |reader |user )*comments?( \(\d+\))?:?|\d+ (responses?|repl(y|ies))"
    r"|leave a (comment|reply)",
    re.IGNORECASE,
)

# Every alternative also terminates at end of input, so malformed markup is parsed in linear time.
_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>])"
    rf"{_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as `has-sidebar` or `tag-social` describe content, not boilerplate.
_MODIFIER_CLASS = re.compile(r"(?<![^\s_-])(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Matches out-of-range decimal character references that may exceed Python's int conversion limit.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


class Block(NamedTuple):
    """A block of text, such as a paragraph, heading or list item."""

    text: str
    tag: str
    container: (
        int  # Index of the enclosing container element, such as a div or section.
    )
    chrome: bool  # Boilerplate: a menu, header, footer, sidebar, notice, ad, form or comment.
    linked: bool  # More than half of the text is link text.
    in_article: bool
    in_main: bool
    nearness: int  # Number of elements, excluding sections, that contain both the block and an h1.


class Page(NamedTuple):
    """A page's text blocks and a layout hash shared by pages with the same template."""

    layout: int
    blocks: list[Block]


@dataclass(slots=True)
class _Element:
    tag: str
    parent: int
    mark: str | None
    attribute_text: str = ""
    block: int = 0
    container: int = 0
    unseen: bool = False
    in_link: bool = False
    # Aggregated over the element and its descendants.
    chars: int = 0
    holds_title: bool = False
    holds_content: bool = False
    # Propagated from ancestors after the whole page is parsed.
    chrome: bool = False
    in_header: bool = False
    in_article: bool = False
    in_main: bool = False
    nearness: int = 0


def _classify_element(tag: str, attribute_text: str) -> str | None:
    """Classify an element by its start tag. `hinted` is boilerplate unless it wraps the content."""
    role, words = None, set()
    if attribute_text:
        matches = _ATTRIBUTE.findall(attribute_text)
        attrs = {name.lower(): value.strip("\"'") for name, value in matches}
        if "hidden" in attrs or (
            "style" in attrs and _HIDDEN_STYLE.search(attrs["style"])
        ):
            return "unseen"
        role = (
            "article" if attrs.get("itemprop") == "articleBody" else attrs.get("role")
        )
        if ("class" in attrs or "id" in attrs) and tag not in ("html", "body"):
            # Ignore heading IDs, which usually just repeat the heading text.
            names = attrs.get("class", ""), (
                "" if tag in _HEADING_TAGS else attrs.get("id", "")
            )
            name_words = _NAME_WORD.findall(_MODIFIER_CLASS.sub("", " ".join(names)))
            words = set(map(str.lower, name_words))
    if tag in _INVISIBLE_TAGS:
        return "unseen"
    if tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES:
        return "chrome"
    if "main" in (tag, role):
        return "main"
    if tag == "form" or words & _BOILERPLATE_WORDS:
        return "hinted"
    if "article" in (tag, role):
        return "article"
    return "header" if tag == "header" or "header" in words else None


class _PageParser:
    """Builds the element tree for one page, tolerating unclosed tags and unmatched end tags."""

    def __init__(self) -> None:
        self.elements = [_Element("", 0, None)]
        self.blocks: list[tuple[str, int, bool]] = []
        self._current = 0
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def text(self, raw: str) -> None:
        element = self.elements[self._current]
        if element.unseen:
            return
        piece = html.unescape(_OVERSIZED_CHAR_REF.sub("�", raw)) if "&" in raw else raw
        self._pieces.append(piece)
        self._link_chars += len(piece.strip()) if element.in_link else 0
        self._after_break &= piece.isspace()

    def _note_comments(self, block: _Element, text: str) -> None:
        if block.tag in _HEADING_TAGS and _COMMENTS_HEADING.fullmatch(text):
            is_first_in_container = (
                bool(self.blocks) and self.blocks[-1][1] < block.container
            )
            if is_first_in_container and block.tag != "h1":
                container = self.elements[block.container]
                container.mark = container.mark or "hinted"

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                block_idx = self.elements[self._current].block
                self.elements[block_idx].chars += len(text)
                self._note_comments(self.elements[block_idx], text)
                self.blocks.append((text, block_idx, 2 * self._link_chars > len(text)))
            self._pieces, self._link_chars = [], 0

    def start(self, tag: str, attribute_text: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
            enclosing_tag = self.elements[self.elements[self._current].block].tag
            if enclosing_tag == "p" or (
                enclosing_tag == tag and tag in _IMPLICITLY_CLOSED_TAGS
            ):
                self.end(enclosing_tag)
        elif tag == "br":
            if self._after_break:
                self.end_block()
            self._pieces.append(" ")
            self._after_break = True
        if tag in _VOID_TAGS or (
            tag != "a" and not is_block and attribute_text.endswith("/")
        ):
            return
        parent = self.elements[self._current]
        element_idx = len(self.elements)
        label = _classify_element(tag, attribute_text)
        # In syntax-highlighted code, a class such as `comment` is part of the content.
        is_inline_boilerplate = label in ("chrome", "hinted") and not (
            is_block or self._open["pre"]
        )
        self.elements.append(
            _Element(
                tag,
                self._current,
                label,
                attribute_text,
                block=element_idx if is_block else parent.block,
                container=element_idx if tag in _CONTAINER_TAGS else parent.container,
                unseen=parent.unseen or label == "unseen" or is_inline_boilerplate,
                in_link=parent.in_link or tag == "a",
            )
        )
        self._current = element_idx
        self._open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            element = self.elements[self._current]
            if element.tag in _BLOCK_TAGS:
                if tag not in _BLOCK_TAGS and tag != "a" and not element.unseen:
                    return
                self.end_block()
            closed_tag, self._current = element.tag, element.parent
            self._open[closed_tag] -= 1


def _assign_page_regions(elements: list[_Element]) -> None:
    """Aggregate subtree statistics bottom-up, then propagate page region flags top-down."""
    for element in reversed(elements[1:]):
        element.holds_title |= element.tag == "h1"
        element.holds_content |= element.mark == "main" or (
            element.tag == "article" and element.holds_title
        )
        parent = elements[element.parent]
        parent.chars += element.chars
        parent.holds_title |= element.holds_title
        parent.holds_content |= element.holds_content
    titled_article_sizes = (
        el.chars for el in elements if el.tag == "article" and el.holds_title
    )
    main_article_chars = max(titled_article_sizes, default=0)
    for element in elements[1:]:
        parent = elements[element.parent]
        label = element.mark
        # Small articles next to or inside the main article are treated as teasers or comments.
        if (
            element.tag == "article"
            and not element.holds_title
            and 2 * element.chars < main_article_chars
        ):
            label = "chrome"
        dominates_page = (
            element.holds_title and 3 * element.chars > 2 * elements[0].chars
        )
        if label in ("hinted", "header") and (element.holds_content or dominates_page):
            label = "article" if element.tag == "article" else None
        element.chrome = parent.chrome or label in ("chrome", "hinted")
        element.in_header = parent.in_header or label == "header"
        element.in_article = parent.in_article or label == "article"
        element.in_main = parent.in_main or label == "main"
        wraps_title = element.holds_title and element.tag not in ("h1", "section")
        element.nearness = parent.nearness + wraps_title


def _hash_layout(elements: list[_Element]) -> int:
    """Hash the tags and classes of the content's wrapper elements and the tags of their siblings.

    Page-specific details are excluded: the article body, tag repetition counts, and the numbers
    and topics in class names.
    """
    features = set()
    for element in elements[1:]:
        parent = elements[element.parent]
        if element.holds_title or element.holds_content:
            attrs = _ATTRIBUTE.findall(element.attribute_text)
            classes = " ".join(
                value.strip("\"'") for name, value in attrs if name.lower() == "class"
            )
            words = _NAME_WORD.findall(_MODIFIER_CLASS.sub("", classes))
            features.add((parent.tag, element.tag, *sorted(set(words))))
        elif element.tag in _BLOCK_TAGS and not (parent.in_article or parent.in_main):
            if parent.holds_title or parent.holds_content or parent.tag in ("", "body"):
                features.add((parent.tag, element.tag))
    return zlib.crc32(ascii(sorted(features)).encode())


def read_page(page: str) -> Page:
    """Parse an HTML page into its layout hash and text blocks, in document order.

    Character references are decoded and whitespace is collapsed. A single `<br>` counts as
    whitespace, and two in a row end a block. Scripts, styles, HTML comments, controls and hidden
    elements are skipped. In a header within the content, only headings count as content.
    """
    parser, position = _PageParser(), 0
    for match in _MARKUP.finditer(page):
        if match.start() > position:
            parser.text(page[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attribute_text = match.groups()
        if closing_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attribute_text)
    parser.text(page[position:])
    parser.end_block()
    _assign_page_regions(parser.elements)

    blocks = []
    for text, element_idx, is_link_heavy in parser.blocks:
        element = parser.elements[element_idx]
        is_content_heading = element.tag in _HEADING_TAGS and (
            element.in_article or element.in_main
        )
        is_boilerplate = element.chrome or (
            element.in_header and not is_content_heading
        )
        location = element.in_article, element.in_main, element.nearness
        blocks.append(
            Block(
                text,
                element.tag,
                element.container,
                is_boilerplate,
                is_link_heavy,
                *location,
            )
        )
    return Page(_hash_layout(parser.elements), blocks)


def visible_blocks(page: str) -> list[Block]:
    """Return the page's visible text blocks. See `read_page` for the parsing rules."""
    return read_page(page).blocks
