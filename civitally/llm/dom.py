"""A lenient DOM parser for web pages, built on the standard library's HTML tokenizer."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Element names from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])
# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "a": ({"a"}, BLOCKS),
}
_PARAGRAPH_SCOPE_TAGS = frozenset("button noscript object template svg".split())
# Python's int() rejects thousands of digits. Eight digits already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False, repr=False)
class Element:
    """An HTML element. ``content`` holds its text nodes and child elements in document order."""

    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None"
    content: "list[Element | str]" = field(default_factory=list)

    def children(self) -> "list[Element]":
        """Return the child elements."""
        return [node for node in self.content if not isinstance(node, str)]

    def subtree(self) -> "list[Element]":
        """Return this element and its descendants in breadth-first order."""
        elements = [self]
        for element in elements:
            elements += element.children()
        return elements

    def path_up(self) -> Iterator["Element"]:
        """Yield this element, then its ancestors up to the root."""
        element = self
        while element is not None:
            yield element
            element = element.parent


def parse_page(html: str) -> Element:
    """Parse a page and return its body with character references decoded. Accepts any string."""
    builder = _TreeBuilder()
    # Browsers treat marked sections as comments, but the tokenizer rejects unknown ones.
    builder.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html).replace("<![", "<! ["))
    builder.close()
    return builder.body


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.body = self._current = Element("body", {}, None)
        self._open: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag in BLOCKS:
            self._end({"p"}, _PARAGRAPH_SCOPE_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        element = Element(tag, dict(attrs), self._current)
        self._current.content.append(element)
        if tag not in _VOID_TAGS:
            self._current = element
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._end(HEADINGS if tag in HEADINGS else {tag})

    def handle_data(self, data: str) -> None:
        self._current.content.append(data)

    def _end(self, tags, scope_tags=()) -> None:
        """Close the innermost open element matching ``tags``, along with its open descendants."""
        if not any(map(self._open.get, tags)):
            return
        tags_to_close = []
        for element in self._current.path_up():
            if element.tag in scope_tags:
                return
            tags_to_close.append(element.tag)
            if element.tag in tags:
                for tag in tags_to_close:
                    self._open[tag] -= 1
                self._current = element.parent
                return
