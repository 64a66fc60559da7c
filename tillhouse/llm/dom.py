"""A lenient DOM tree builder based on the standard library's HTML tokenizer."""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

# HTML tag names by category.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark math nobr
    noscript output picture q rp rt ruby s samp script select small source span strike strong style sub sup svg
    template time tt u var wbr""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search for them.
IMPLIED_END_TAGS = {
    "a": (["a"], ["td", "th"]),
    "li": (["li"], ["ul", "ol", "menu"]),
    "dd": (["dd", "dt"], ["dl"]),
    "dt": (["dd", "dt"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
    "option": (["option"], ["select"]),
}


class Element:
    """A DOM element. `content` holds text nodes and children in order; its subtree spans indices [`place`, `end`)."""

    def __init__(
        self,
        tag: str,
        attributes: dict[str, str | None],
        parent: Element | None,
        place: int,
    ):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.place = place
        self.end = place + 1
        self.depth = parent.depth + 1 if parent else 0
        self.content: list[Element | str] = []


def parse(html: str) -> list[Element]:
    """Parse a page into a list of elements in document order, starting with a root `body` element.

    Missing end tags are inferred and unmatched ones ignored, in constant time per tag regardless of nesting depth.
    """
    builder = _TreeBuilder()
    # Truncate numeric character references: eight digits already exceed every code point, and Python refuses to
    # convert strings with thousands of digits to int.
    builder.feed(re.sub(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*", r"&#\1", html))
    builder.close()
    for element in reversed(builder.elements[1:]):
        element.parent.end = max(element.parent.end, element.end)
    return builder.elements


class _TreeBuilder(HTMLParser):
    def __init__(self):
        HTMLParser.__init__(self)
        self.elements = [Element("body", {}, None, 0)]
        self._path = [self.elements[0]]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag not in INLINE_TAGS and tag != "br":
            self._end(["p"], ["button", "svg", "template", "noscript", "object"])
        if tag in IMPLIED_END_TAGS:
            self._end(*IMPLIED_END_TAGS[tag])
        element = Element(tag, dict(attributes), self._path[-1], len(self.elements))
        self._path[-1].content.append(element)
        self.elements.append(element)
        if tag not in VOID_TAGS:
            self._depths[tag].append(len(self._path))
            self._path.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._end(
            HEADING_TAGS if tag in HEADING_TAGS else [tag],
            [] if tag == "table" else ["table"],
        )

    def handle_data(self, text: str) -> None:
        self._path[-1].content.append(text)

    def parse_marked_section(self, offset: int, report: bool = True) -> int:
        """Treat `<![` as the start of a comment, as browsers do; the inherited method fails on unknown keywords."""
        return self.parse_bogus_comment(offset, report)

    def _innermost(self, tags) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _end(self, tags, boundary_tags) -> None:
        depth = self._innermost(tags)
        if depth and depth > self._innermost(boundary_tags):
            while len(self._path) > depth:
                self._depths[self._path.pop().tag].pop()
