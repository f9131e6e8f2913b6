"""Parse real-world HTML into block elements and text blocks, in linear time and without recursion.

Every tag and text block gets a *token*: a hash of its content and its DOM path from the root.
"""

import re
from collections import Counter
from html import unescape

import xxhash

ROOT_TOKEN = 0

# Block-level HTML elements: prose elements first, then the containers that group them.
PROSE_TAGS = frozenset(
    "address blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre ul".split()
)
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "article aside caption center dd details dialog div dt fieldset figcaption footer form header hgroup legend li "
    "main menu nav section summary table tbody td tfoot th thead tr".split()
)
# Elements without an end tag, elements that break a line, and inline elements whose content is not page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BREAK_TAGS = frozenset("body br hr".split())
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
# Maps each element to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), frozenset({"dd", "dt"})),
    **dict.fromkeys(("td", "th"), frozenset({"td", "th", "tr", "tbody", "tfoot"})),
    "tr": {"tr", "tbody", "tfoot"},
}

# Keywords in tag names, classes, ids and ARIA roles that identify adverts, page headers and other boilerplate.
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
HEADER_WORDS = frozenset("banner header masthead topbar".split())
BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "aside breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog "
    "disqus footer form gdpr menu menubar modal nav navbar navigation newsletter notice pager pagination popup related "
    "replies reply respond share sharing sidebar signup social subscribe toolbar widget".split()
)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])(?![^>]*/>).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Modifier classes such as "has-sidebar" or "tag-social" describe an element but do not identify its type.
_QUALIFIER = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Element:
    """A block element. ``labels`` holds the words in its tag, class, id and role; ``token`` is its start tag's hash."""

    __slots__ = ("children", "kinds", "labels", "number", "parent", "tag", "token")

    def __init__(
        self, number: int, parent: "Element | None", tag: str, labels: frozenset[str]
    ):
        self.number = number
        self.parent = parent
        self.tag = tag
        self.labels = labels
        self.children = []
        self.kinds = {}
        self.token = ROOT_TOKEN
        if parent:
            parent.children.append(self)
            parent.kinds[labels] = ordinal = parent.kinds.get(labels, 0) + 1
            # Unlabelled layout containers can only be distinguished by their position among siblings.
            position = (
                ordinal if tag in ("div", "table", "td") and len(labels) == 1 else 0
            )
            self.token = _token(
                parent.token, f"<{tag} {position} {' '.join(sorted(labels))}"
            )


class Block:
    """Text between two block boundaries, with character references decoded and whitespace collapsed."""

    __slots__ = ("element", "links", "own_chars", "text", "token")

    def __init__(self, element: Element, text: str, own_chars: int, links: int):
        self.element = element
        self.text = text
        self.own_chars = own_chars
        self.links = links
        self.token = _token(element.token, f" {text}")


class Page:
    """A parsed page: its ``elements`` (root first), text ``blocks`` and tag tokens (``tags``), in document order.

    Missing end tags are inferred and unmatched ones are ignored. A block's ``own_chars`` counts non-link characters.
    """

    def __init__(self, html: str):
        self.elements = [Element(0, None, "", frozenset())]
        self.blocks = []
        self.tags = [ROOT_TOKEN]
        # Stack of open elements. None marks an element whose content is skipped.
        self._stack: list[tuple[str, Element | None]] = [("", self.elements[0])]
        self._open = Counter()
        self._text = []
        self._in_link = False
        self._own_chars = 0
        self._links = 0
        position = 0
        for markup in _MARKUP.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            if markup["end"]:
                self._end_tag(markup["tag"].lower())
            elif markup["tag"]:
                self._start_tag(markup["tag"].lower(), markup["attributes"])
        self._add_text(html[position:])
        while self._stack:
            self._pop()

    def _add_text(self, raw_text: str) -> None:
        if raw_text and self._stack[-1][1]:
            self._text.append(text := _decode(raw_text))
            self._own_chars += 0 if self._in_link else len(text.strip())

    def _start_tag(self, tag: str, attributes: str) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self._stack[-1][0], ()):
            self._pop()
        parent = self._stack[-1][1]
        if tag in _BREAK_TAGS and parent:
            self._end_block(parent)
        if (
            tag in _VOID_TAGS
            or tag in ("html", "body")
            or (attributes.endswith("/") and tag not in _BLOCK_TAGS)
        ):
            return
        labels, is_hidden = _read_attributes(tag, attributes)
        is_block = tag in _BLOCK_TAGS or "-" in tag
        if (
            not parent
            or is_hidden
            or tag in _IGNORED_TAGS
            or (not is_block and labels & _ADVERT_WORDS)
        ):
            self._push(tag, None)
        elif is_block:
            self._end_block(parent)
            self.elements.append(
                element := Element(len(self.elements), parent, tag, labels)
            )
            self.tags.append(element.token)
            self._push(tag, element)
        elif tag == "a":
            self._in_link, self._links = True, self._links + 1

    def _end_tag(self, tag: str) -> None:
        if self._open[tag]:
            while self._pop() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag in ("p", "br") and (element := self._stack[-1][1]):
            self._end_block(element)

    def _push(self, tag: str, element: Element | None) -> None:
        self._stack.append((tag, element))
        self._open[tag] += 1

    def _pop(self) -> str:
        tag, element = self._stack.pop()
        self._open[tag] -= 1
        if element:
            self._end_block(element)
            self.tags.append(~element.token)
            self._in_link = False
        return tag

    def _end_block(self, element: Element) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                self.blocks.append(Block(element, text, self._own_chars, self._links))
            self._text, self._own_chars, self._links = [], 0, 0


def _token(path_hash: int, content: str) -> int:
    """Hash content with its DOM path. The result is non-negative, so its complement can represent an end tag."""
    return xxhash.xxh3_64_intdigest(content, path_hash) >> 1


def _decode(raw_text: str) -> str:
    if "&#" in raw_text:
        # Truncate numeric references: Python rejects thousands of digits, and eight significant ones are out of range.
        raw_text = re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", raw_text)
    return unescape(raw_text)


def _read_attributes(tag: str, attributes: str) -> tuple[frozenset[str], bool]:
    """Return an element's labels and whether it is hidden."""
    if not attributes:
        return frozenset(tag.split("-")), False
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    label_text = _QUALIFIER.sub(
        "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    labels = frozenset(
        [*tag.split("-"), *map(str.lower, _LABEL_WORD.findall(label_text))]
    )
    return labels, "hidden" in values or bool(
        _INVISIBLE.search(values.get("style", ""))
    )
