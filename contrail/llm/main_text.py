"""Main text of web pages by scoring the containers of their paragraphs."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from contrail.functions.html import PageParser
from contrail.session import ship_package
from contrail.sources.tables import table_path

# Elements that never hold article text.
SKIPPED = frozenset("script style noscript template nav header footer aside form button select textarea iframe svg canvas object head title dialog menu".split())
# Words in a class, id or role that mark what surrounds an article.
FURNITURE = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus"
    " footer header masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo"
    " promoted recommended related replies share sharing sidebar skip social sponsor sponsored subscribe toolbar widget"
    " alert complementary contentinfo search".split()
)
# Names that begin with these words hold other texts than the article, however long.
OTHER_TEXTS = frozenset("comment comments consent cookie cookies disqus newsletter recommended related replies".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stand in a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Start tags that close an open element of the same kind first.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("ul ol dl table article section div main body".split())
LISTS = frozenset("ul ol dl".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# How far up a block's points reach. Further ones would get too little to matter, and pages nest to any depth.
SCORED_LEVELS = 50
SIBLING_SHARE = 0.2
# A sibling of another kind reads like the article with at most this share in links, and this many characters or a full sentence.
SIBLING_LINKS = 0.25
SIBLING_CHARS = 80
# The least share of a page's text in an article element that makes it the page's article.
ARTICLE_SHARE = 0.25


class Node:
    """An element: its parent, and in page order its texts and child elements."""

    __slots__ = ("tag", "parent", "skipped", "may_wrap", "parts", "score", "text_chars", "link_chars")

    def __init__(self, tag: str, parent: Node | None, skipped: bool = False):
        self.tag, self.parent, self.skipped = tag, parent, skipped
        self.may_wrap = False
        self.parts: list[str | Node] = []
        self.score, self.text_chars, self.link_chars = 0.0, 0, 0


def _is_furniture(attrs: list[tuple[str, str | None]]) -> bool:
    named = " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))
    return bool(named) and not FURNITURE.isdisjoint(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower()))


def _holds_other_texts(attrs: list[tuple[str, str | None]]) -> bool:
    names = " ".join(value for name, value in attrs if value and name in ("class", "id")).lower().split()
    return any(re.split(r"[^a-z]+", name)[0] in OTHER_TEXTS for name in names)


class TreeBuilder(PageParser):
    """A tolerant tree: unclosed elements end with their parent, stray end tags are ignored."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("root", None)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._close_open(tag)
        hidden = tag not in ("html", "body", "article", "main") and (tag in SKIPPED or _is_furniture(attrs))
        unseen = any(name == "hidden" for name, _ in attrs)
        node = Node(tag, self.at, hidden or unseen)
        node.may_wrap = hidden and not unseen and (tag == "form" or tag not in SKIPPED) and not _holds_other_texts(attrs)
        self.at.parts.append(node)
        if tag not in VOID:
            self.at = node

    def _close_open(self, tag: str) -> None:
        """Ends what ``tag`` cannot stand in: an open paragraph, or the item before this one."""
        closed = CLOSES.get(tag, set()) | {"p"}
        node = self.at
        while node.parent and node.tag not in CONTAINERS:
            if node.tag in closed:
                self.at = node.parent
            node = node.parent

    def handle_endtag(self, tag: str) -> None:
        node = self.at
        while node.parent and node.tag != tag:
            if node.tag in CONTAINERS and tag in INLINE | {"p"}:
                return
            node = node.parent
        if node.parent:
            self.at = node.parent

    def handle_data(self, data: str) -> None:
        self.at.parts.append(data)


def open_wrappers(root: Node) -> None:
    """Stops skipping the elements around the article, or around most of the page's text if no article is marked.

    A class such as ``has-sidebar`` or a form may enclose the whole page; what is furniture inside stays skipped.
    """
    order: list[Node] = []
    todo = [(root, False)]
    # Characters outside links, below each element.
    chars: dict[int, int] = {}
    while todo:
        node, in_link = todo.pop()
        order.append(node)
        in_link = in_link or node.tag == "a"
        chars[id(node)] = 0 if in_link else sum(len(" ".join(part.split())) for part in node.parts if isinstance(part, str))
        todo += [(part, in_link) for part in node.parts if isinstance(part, Node) and (part.may_wrap or not part.skipped)]
    if not any(node.may_wrap for node in order):
        return
    for node in reversed(order):
        if node.parent:
            chars[id(node.parent)] += chars[id(node)]
    marked = [node for node in order if node.tag in ("article", "main")]
    core = max(marked, key=lambda node: chars[id(node)], default=root)
    if chars[id(core)] < ARTICLE_SHARE * chars[id(root)]:
        core = root
    around = core.parent
    while around:
        around.skipped = around.skipped and not around.may_wrap
        around = around.parent
    inside = {id(core)}
    for node in order:
        if node.parent and id(node.parent) in inside:
            inside.add(id(node))
            if node.may_wrap and 2 * chars[id(node)] > chars[id(core)]:
                node.skipped = False


def blocks(top: Node) -> list[tuple[Node, str, int]]:
    """The text blocks below ``top`` in page order: the element each stands in, its text, and its characters in links."""
    found: list[tuple[Node, str, int]] = []
    line: list[str] = []
    linked = 0

    def end(owner: Node) -> None:
        nonlocal linked
        if text := " ".join("".join(line).split()):
            found.append((owner, text, min(linked, len(text))))
        line.clear()
        linked = 0

    # Iterative, since pages nest deeper than Python's stack.
    todo: list[tuple[Node, int, Node, bool]] = [(top, 0, top, False)]
    while todo:
        node, at, owner, in_link = todo.pop()
        if at == len(node.parts):
            if node is owner:
                end(owner)
            continue
        todo.append((node, at + 1, owner, in_link))
        part = node.parts[at]
        if isinstance(part, str):
            line.append(part)
            linked += len(part) if in_link else 0
        elif part.tag in ("br", "wbr"):
            line.append(" " if part.tag == "br" else "")
        elif not part.skipped:
            if part.tag in INLINE:
                todo.append((part, 0, owner, in_link or part.tag == "a"))
            else:
                end(owner)
                todo.append((part, 0, part, in_link))
    return found


def add_up(root: Node) -> None:
    """Adds each element's characters to those of all elements around it."""
    order = [root]
    for node in order:
        order += [part for part in node.parts if isinstance(part, Node)]
    for node in reversed(order):
        if node.parent:
            node.parent.text_chars += node.text_chars
            node.parent.link_chars += node.link_chars


def enclosing(best: Node) -> Node:
    """The outermost article around ``best``, or else the main element, or else the largest block that holds no other text."""
    around = [best]
    while around[-1].parent:
        around.append(around[-1].parent)
    for tag in ("article", "main"):
        if marked := [node for node in around if node.tag == tag]:
            return marked[-1]
    while best.parent and best.parent.tag not in ("root", "html", "body") and best.parent.text_chars == best.text_chars:
        best = best.parent
    return best


def reads_on(texts: list[tuple[str, int]]) -> bool:
    """Whether these blocks, each with its characters in links, read like part of an article."""
    chars, linked = sum(len(text) for text, _ in texts), sum(linked for _, linked in texts)
    return linked <= SIBLING_LINKS * chars and (chars >= SIBLING_CHARS or texts[-1][0].endswith((".", "!", "?", "。")))


def main_text(html: str | None) -> str:
    """The article's blocks, one a line; empty if the page has none.

    Each block passes points for its length and its commas to its parent, half of them to the grandparent and
    less further up. A container's points count by the share of its text outside links. The article or main element
    around the best container is kept whole. Without one it is the container itself, with
    the siblings of any kind that read like it and the headings before them; for a list also its parent's siblings.
    """
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    open_wrappers(builder.root)
    page = blocks(builder.root)
    scored: dict[int, Node] = {}
    for owner, text, linked in page:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        node = owner.parent if owner.tag not in CONTAINERS and owner.parent else owner
        share = 1.0
        depth = 1
        if node:
            node.text_chars += len(text)
            node.link_chars += linked
        while node and depth <= SCORED_LEVELS:
            node.score += points * share
            scored[id(node)] = node
            depth += 1
            share = 1 / (2 * depth - 2)
            node = node.parent
    if not scored:
        return ""
    add_up(builder.root)

    def worth(node: Node) -> float:
        return (node.score + 25 * (node.tag in ("article", "main"))) * (1 - node.link_chars / node.text_chars)

    best = enclosing(max(scored.values(), key=worth))
    bar = max(10.0, SIBLING_SHARE * worth(best))
    kept = {id(best)}
    level: Node | None = best
    while level and level.parent:
        leads = False
        for part in reversed(level.parent.parts):
            if isinstance(part, str) or part.skipped or part.tag in INLINE:
                continue
            if part is level:
                leads = True
            elif part.tag in HEADINGS:
                # A heading belongs to what follows it.
                if leads:
                    kept.add(id(part))
            elif texts := [(text, linked) for _, text, linked in blocks(part)]:
                alike = part.tag == best.tag and id(part) in scored and worth(part) >= bar
                leads = alike or best.tag not in ("article", "main") and reads_on(texts)
                if leads:
                    kept.add(id(part))
        level = level.parent if level.tag in LISTS and level.parent.tag not in ("html", "body") else None

    dropped: set[int] = set()

    def stays(node: Node | None) -> bool:
        passed = []
        while node and id(node) not in kept and id(node) not in dropped:
            passed.append(id(node))
            node = node.parent
        found = node is not None and id(node) in kept
        (kept if found else dropped).update(passed)
        return found

    return "\n".join(text for owner, text, _ in page if stays(owner))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column(2)]
        columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])


def extract_main_text(df: DataFrame) -> DataFrame:
    """The main text of each page and its length in characters.

    ``df`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Null and empty pages give an empty
    text, repeated rows stay, an empty table gives no rows.
    """
    ship_package(df.sparkSession)
    return df.select("page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_main_text(spark.read.parquet(table_path(base_dir, "pages")))
