"""Parse HTML into blocks of visible text, dropping elements that the markup identifies as boilerplate."""

import html
import re
import zlib
from collections import Counter
from typing import NamedTuple

# Elements whose content is not readable text.
_SKIPPED_TAGS = (
    "script style title noscript template iframe textarea select svg".split()
)

# Container tags define page sections. Paragraph tags define paragraphs, lists and tables within a section.
_CONTAINER_TAGS = frozenset(
    "html body main article section div center header footer nav aside form menu dialog".split()
)
_PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre address figure figcaption details summary fieldset "
    "table caption thead tbody tfoot tr th td".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Open elements that each start tag implicitly closes, in addition to an open ``p``.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "th": "th td",
    "td": "th td",
    "tr": "th td tr",
}

# Tags, and keywords in a class, id or role attribute, that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "header footer nav aside form menu dialog button label".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)

_MARKUP_PATTERN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(_SKIPPED_TAGS)})(?=[\s>])[^>]*+(?<!/).*?(?:</\1\s*>|\Z)|<[!?][^>]*+>?"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([\w-]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Match words in a class or id, allowing a short numeric suffix but ignoring generated names like ``c3ad9f``.
_NAME_TOKEN_PATTERN = re.compile(r"(?<![a-z0-9])[a-z]++(?=\d{0,3}(?![a-z0-9]))")

# Names such as ``has-sidebar`` or ``tag-social`` describe a page, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")

_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}

BLOCK_SCHEMA = (
    "text string, slot long, home long, box int, depth int, shared_depth int, article int, heading int, "
    "link_share float"
)


class Block(NamedTuple):
    """A paragraph, a heading, a list item or a table cell."""

    text: str
    slot: int
    """Hash of the element's DOM path (tags and classes), which identifies its position in the site template."""
    home: int
    """Slot of the nearest enclosing container."""
    box: int
    """Container id, which distinguishes containers with the same slot on a page."""
    depth: int
    """Number of enclosing containers."""
    shared_depth: int
    """Number of enclosing containers shared with the previous block."""
    article: int
    """Id of the enclosing ``article`` element, or 0 if there is none."""
    heading: int
    """Heading level, or 0 if the block is not a heading."""
    link_share: float


class _Element(NamedTuple):
    tag: str = ""
    furniture: int = 0
    """Id of the element (itself or an ancestor) that marks it as boilerplate, or 0 if there is none."""
    slot: int = 0
    home: int = 0
    box: int = 0
    inner_box: int = 0
    depth: int = 0
    article: int = 0
    heading: int = 0


def parse_blocks(page_html: str) -> list[Block]:
    """Return blocks in document order, with entities decoded and whitespace collapsed. Tolerates malformed HTML."""
    parts = _MARKUP_PATTERN.split(page_html)
    parser = _BlockParser(parts)
    wrapper_id = parser.wrapper()
    return _BlockParser(parts, wrapper_id).blocks if wrapper_id else parser.blocks


class _BlockParser:
    def __init__(self, parts: list[str], wrapper_id: int = 0) -> None:
        self.blocks: list[Block] = []
        self._wrapper = wrapper_id
        self._open = [_Element()]
        self._open_tags = Counter[str]()
        self._pieces: list[str] = []
        self._link_chars = self._shared_depth = 0
        self._dropped_chars = Counter[int]()
        self._with_headline = set[int]()

        self._text(parts[0])
        for element_id, (slash, tag, raw_attrs, text) in enumerate(
            zip(*(parts[i::5] for i in range(2, 6))), start=1
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), raw_attrs, element_id)
            if text:
                self._text(text)
        self._end_block()

    def wrapper(self) -> int:
        """Return the id of a boilerplate element with a headline and most of the text (e.g. a page-wide form), or 0."""
        largest_id = max(
            self._with_headline, key=self._dropped_chars.__getitem__, default=0
        )
        total_chars = self._dropped_chars.total() + sum(
            len(block.text) for block in self.blocks
        )
        return largest_id if 2 * self._dropped_chars[largest_id] > total_chars else 0

    def _start(self, tag: str, raw_attrs: str, element_id: int) -> None:
        if tag in _CONTAINER_TAGS or tag in _PARAGRAPH_TAGS:
            self._end_block()
            self._end("p")
            for implied_tag in _IMPLIED_END_TAGS.get(tag, "").split():
                if self._open[-1].tag == implied_tag:
                    self._end(implied_tag)
        elif tag in ("br", "hr"):
            self._end_block()
        if tag not in _VOID_TAGS:
            attrs = {
                name: "".join(value)
                for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs.lower())
            }
            self._open.append(
                _create_child_element(
                    self._open[-1],
                    tag,
                    attrs,
                    element_id,
                    self._furniture(tag, attrs, element_id),
                )
            )
            self._open_tags[tag] += 1

    def _furniture(self, tag: str, attrs: dict[str, str], element_id: int) -> int:
        parent = self._open[-1]
        is_headline = (
            tag == "h1"
            and parent.article
            and self._open_tags["header"]
            and parent.furniture > parent.article
        )
        if (
            is_headline
            or tag in ("html", "body", "main")
            or attrs.get("role") == "main"
        ):
            return 0
        if (
            parent.furniture
            and tag == "h1"
            and (parent.article or not self._open_tags["header"])
        ):
            self._with_headline.add(parent.furniture)
        return parent.furniture or (
            element_id
            if element_id != self._wrapper and _is_boilerplate(tag, attrs)
            else 0
        )

    def _end(self, tag: str) -> None:
        while self._open_tags[tag]:
            closed_tag = self._open[-1].tag
            if closed_tag in _CONTAINER_TAGS or closed_tag in _PARAGRAPH_TAGS:
                self._end_block()
            self._open.pop()
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                self._shared_depth = min(self._shared_depth, self._open[-1].depth)
                return

    def _text(self, text: str) -> None:
        if self._open[-1].furniture:
            self._dropped_chars[self._open[-1].furniture] += len(text.strip())
        else:
            self._pieces.append(html.unescape(text))
            self._link_chars += len(text.strip()) if self._open_tags["a"] else 0

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._open[-1]
            link_share = min(self._link_chars / len(text), 1)
            position = (
                element.slot,
                element.home,
                element.box,
                element.depth,
                self._shared_depth,
                element.article,
            )
            self.blocks.append(Block(text, *position, element.heading, link_share))
            self._shared_depth = element.depth
        self._pieces, self._link_chars = [], 0


def _create_child_element(
    parent: _Element,
    tag: str,
    attrs: dict[str, str],
    element_id: int,
    boilerplate_id: int,
) -> _Element:
    if tag not in _CONTAINER_TAGS and tag not in _PARAGRAPH_TAGS:
        return _Element(tag, boilerplate_id, *parent[2:])
    name_tokens = _NAME_TOKEN_PATTERN.findall(attrs.get("class") or attrs.get("id", ""))
    slot = zlib.crc32(
        " ".join([tag, *(name_tokens or [attrs.get("class", "")])]).encode(),
        parent.slot,
    )
    if tag in _CONTAINER_TAGS:
        # Treat text directly inside a container as a paragraph of the parent container.
        article_id = element_id if tag == "article" else parent.article
        return _Element(
            tag,
            boilerplate_id,
            slot,
            slot,
            parent.inner_box,
            element_id,
            parent.depth + 1,
            article_id,
        )
    container_id = parent.inner_box
    heading_level = _HEADING_LEVELS.get(tag, 0)
    return _Element(
        tag,
        boilerplate_id,
        slot,
        parent.home,
        container_id,
        container_id,
        parent.depth,
        parent.article,
        heading_level,
    )


def _is_boilerplate(tag: str, attrs: dict[str, str]) -> bool:
    if tag in _BOILERPLATE_TAGS or not attrs:
        return tag in _BOILERPLATE_TAGS
    names = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    )
    is_hidden = (
        "hidden" in attrs
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")) is not None
    )
    return is_hidden or not _BOILERPLATE_KEYWORDS.isdisjoint(
        _NAME_TOKEN_PATTERN.findall(names)
    )
