"""Field extraction from a rendered schedule page.

Fields sit at fixed places in the markup (found by class name and by child
position), so the page is parsed into a light element tree with the standard
library's HTML parser and a few positional lookups are made. This runs inside
Spark tasks on batches of pages (see ``contrail.sources.pages``).
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID_TAGS = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr",
}


class Element:
    """One element of a parsed page: tag, classes, child elements and text parts in order."""
    __slots__ = ("tag", "classes", "children", "parts")

    def __init__(self, tag: str, classes: set[str]):
        self.tag = tag
        self.classes = classes
        self.children: list[Element] = []
        self.parts: list = []  # text strings and child elements, in document order

    def text(self) -> str:
        out: list[str] = []
        # Depth-first text concatenation without recursion.
        pending: list = [iter(self.parts)]
        while pending:
            try:
                item = next(pending[-1])
            except StopIteration:
                pending.pop()
                continue
            if isinstance(item, str):
                out.append(item)
            else:
                pending.append(iter(item.parts))
        return "".join(out)

    def child(self, n: int) -> Element | None:
        """The n-th (1-based) element child."""
        return self.children[n - 1] if 0 < n <= len(self.children) else None

    def iter(self):
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.children))

    def find_class(self, cls: str) -> Element | None:
        for node in self.iter():
            if node is not self and cls in node.classes:
                return node
        return None

    def find_all_class(self, cls: str) -> list[Element]:
        return [n for n in self.iter() if n is not self and cls in n.classes]

    def find_tag(self, tag: str) -> Element | None:
        for node in self.iter():
            if node is not self and node.tag == tag:
                return node
        return None


class PageParser(HTMLParser):
    """The standard parser, for pages that hold anything."""

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skips a declaration such as ``<![foo[ x ]]>`` up to its ``>``, as browsers do; the library knows only some."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.rawdata.find(">", i) + 1 or -1


class _TreeBuilder(PageParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#root", set())
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        classes = set()
        for k, v in attrs:
            if k == "class" and v:
                classes.update(v.split())
        el = Element(tag, classes)
        parent = self.stack[-1]
        parent.children.append(el)
        parent.parts.append(el)
        if tag not in VOID_TAGS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].parts.append(data)


def parse_tree(html: str) -> Element:
    """Parse page markup into an element tree (lenient: unclosed tags are tolerated)."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def clean_text(el: Element | None) -> str | None:
    """Element text with non-breaking spaces as spaces and outer white space removed; '' becomes None."""
    if el is None:
        return None
    t = el.text().replace("\u00a0", " ").strip()
    return t or None


# Where each field sits. Airline: the link inside the 2nd child of the 9th child of the details block.
AIRLINE_ROW, AIRLINE_CELL = 9, 2
# Departure times: 2nd times block, 1st child of its times parent; arrival: 4th block, 2nd child.
DEPARTURE_BLOCK, DEPARTURE_CHILD = 2, 1
ARRIVAL_BLOCK, ARRIVAL_CHILD = 4, 2

FIELD_NAMES = [
    "airline_raw", "origin_raw", "destination_raw", "status_raw",
    "dep_sched_text", "dep_actual_text", "arr_sched_text", "arr_actual_text",
]


def _airport(root: Element, block_cls: str) -> str | None:
    block = root.find_class(block_cls)
    code = block.find_class("flightPageSummaryAirportCode") if block else None
    return clean_text(code.find_tag("span") if code else None)


def _times(root: Element, block_no: int, child_no: int) -> tuple[str | None, str | None]:
    blocks = root.find_all_class("timesBlock")
    if len(blocks) < block_no:
        return None, None
    parent = blocks[block_no - 1].find_class("flightPageDataTimesParent")
    cell = parent.child(child_no) if parent else None
    if cell is None:
        return None, None
    return (clean_text(cell.find_class("flightPageDataAncillaryText")),
            clean_text(cell.find_class("flightPageDataActualTimeText")))


def extract_fields(html: str | None) -> dict[str, str | None]:
    """The eight raw text fields of one page (all None for a failed page)."""
    if html is None:
        return dict.fromkeys(FIELD_NAMES)
    root = parse_tree(html)
    details = root.find_class("flightPageDetails")
    row = details.child(AIRLINE_ROW) if details else None
    cell = row.child(AIRLINE_CELL) if row else None
    airline = clean_text(cell.find_tag("a") if cell else None)
    dep_s, dep_a = _times(root, DEPARTURE_BLOCK, DEPARTURE_CHILD)
    arr_s, arr_a = _times(root, ARRIVAL_BLOCK, ARRIVAL_CHILD)
    return {
        "airline_raw": airline,
        "origin_raw": _airport(root, "flightPageSummaryOrigin"),
        "destination_raw": _airport(root, "flightPageSummaryDestination"),
        "status_raw": clean_text(root.find_class("flightPageSummaryStatus")),
        "dep_sched_text": dep_s,
        "dep_actual_text": dep_a,
        "arr_sched_text": arr_s,
        "arr_actual_text": arr_a,
    }
