"""Stored HTML as a tree of elements, for jobs that need to know what encloses what.

``read_page`` reads one page in a single pass and forgives what browsers forgive: missing end tags,
stray end tags and pages that break off.  Character references are decoded.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

# Elements that never have an end tag.
VOID = frozenset("area base basefont bgsound br col embed frame hr img input link meta param source track wbr".split())
# Elements whose text isn't shown.
HIDDEN = frozenset("script style template noscript head iframe svg".split())
# Elements that begin a new block of text.
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section select summary"
    " table tbody td tfoot th thead tr ul".split()
)
# Elements that end where another of the first group begins, unless one of the second lies between.
_ENDS = {
    "li": ("li", "ul ol menu dir"),
    "dt": ("dt dd", "dl"),
    "dd": ("dt dd", "dl"),
    "option": ("option", "select datalist"),
    "optgroup": ("option optgroup", "select"),
    "tr": ("tr td th caption", "table"),
    "td": ("td th", "tr table"),
    "th": ("td th", "tr table"),
    "tbody": ("tbody thead tfoot tr td th caption", "table"),
    "thead": ("tbody thead tfoot tr td th caption", "table"),
    "tfoot": ("tbody thead tfoot tr td th caption", "table"),
}
_ENDS = {tag: (frozenset(ends.split()), frozenset(within.split())) for tag, (ends, within) in _ENDS.items()}
_PARAGRAPH = (frozenset(["p"]), frozenset("table td th caption button object".split()))


class Element:
    """One element: its lower-cased ``tag``, its ``attrs`` and its ``items`` (texts and elements)."""

    __slots__ = ("tag", "attrs", "parent", "items")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Element | None):
        self.tag, self.attrs, self.parent, self.items = tag, attrs, parent, []

    def classes(self) -> list[str]:
        return self.attrs.get("class", "").split()

    def walk(self) -> Iterator[Element]:
        """This element and all within it, in document order."""
        todo = [self]
        while todo:
            at = todo.pop()
            yield at
            todo.extend(x for x in reversed(at.items) if isinstance(x, Element))

    def text(self) -> str:
        """Shown texts of the element joined as they are, then white space collapsed and trimmed."""
        out, todo = [], [self]
        while todo:
            at = todo.pop()
            if isinstance(at, str):
                out.append(at)
            elif at.tag not in HIDDEN or at is self:
                todo.extend(reversed(at.items))
        return squash("".join(out))


def squash(text: str) -> str:
    """White space, no-break spaces included, collapsed to single spaces and trimmed."""
    return " ".join(text.split())


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("", {}, None)
        self.open: Counter[str] = Counter()

    def _leave(self, until: Element) -> None:
        """Close the open elements up to and including ``until``."""
        while True:
            at = self.at
            self.open[at.tag] -= 1
            self.at = at.parent
            if at is until:
                return

    def _end_before(self, ends: frozenset[str], within: frozenset[str]) -> None:
        if not any(self.open[tag] for tag in ends):
            return
        at, last = self.at, None
        while at.parent and at.tag not in within:
            if at.tag in ends:
                last = at
            at = at.parent
        if last:
            self._leave(last)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK:
            self._end_before(*_PARAGRAPH)
        if tag in _ENDS:
            self._end_before(*_ENDS[tag])
        # The first of several attributes of one name counts.
        new = Element(tag, {name: value or "" for name, value in reversed(attrs)}, self.at)
        self.at.items.append(new)
        if tag not in VOID:
            self.at = new
            self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.open[tag]:
            at = self.at
            while at.tag != tag:
                at = at.parent
            self._leave(at)

    def handle_data(self, data: str) -> None:
        self.at.items.append(data)


def read_page(html: str | None) -> Element:
    """The page as a tree below an element without a name; null and empty pages have nothing in it."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    return reader.root
