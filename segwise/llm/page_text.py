"""Main text of web pages by minimum-cut labelling.

A page is a row of text blocks.  What speaks for or against each block (its place in the
document, class names, link share, length) becomes a capacity to the source (content) or the
sink (boilerplate); blocks that follow each other or share a parent are tied by smoothness
edges.  The minimum cut separates content from boilerplate at the least total cost, so a short
paragraph stays with the article around it and a long notice with the menu it belongs to.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segwise.session import ship_package

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr br img"
    " script style template noscript svg button select textarea".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("script style noscript template head title svg math textarea select button iframe object audio video canvas".split())
IN_HEAD = frozenset("title meta link script style base noscript template head".split())
#: Elements that an opening tag of the same set closes when it is still open.
CLOSED_BY_NEXT = ({"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"})
ASIDE = frozenset("nav footer aside form menu dialog".split())
MAIN = frozenset(["article", "main"])
#: Words in class, id or role that mark boilerplate, or the main text.
BOILERPLATE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|nav\w*|menu|breadcrumbs?"
    r"|footer|header|masthead|sidebar|aside|comments?|commentlist|disqus|repl(?:y|ies)|shar(?:e|ing)|social|related|recommended|newsletter"
    r"|subscribe|signup|login|search|popup|modal|widget|copyright|toolbar|complementary|contentinfo)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Names that say what an element has, shows or is about, not what it is: has-sidebar, comments-open, tag-social.
DESCRIBING_NAME = re.compile(
    r"^(?:has|with|without|no|is|show|hide|tag|category|type|format|status)[_-]|[_-](?:has|with|without|no)[_-]"
    r"|[_-](?:open|opened|closed|enabled|disabled|on|off|active|inactive|visible|hidden|collapsed|expanded|fixed|sticky)$",
    re.IGNORECASE,
)
MAIN_NAME = re.compile(r"(?:^|[\s_-])(?:article|content|entry|post|story|main|body|text)(?:$|[\s_-])", re.IGNORECASE)
TIED, TIED_APART = 1.5, 0.5
#: What marks an element or one above it as boilerplate: a form may hold the whole page, a named wrapper its main text.
UNMARKED, IN_FORM, IN_NAMED, IN_ASIDE = range(4)


def names_boilerplate(names: str) -> bool:
    """Whether one of the names, separated by white space, is that of a boilerplate element."""
    if not BOILERPLATE_NAME.search(names):
        return False
    return any(BOILERPLATE_NAME.search(name) and not DESCRIBING_NAME.search(name) for name in names.split())


@dataclass
class Block:
    parent: int
    place: float
    parts: list[str] = field(default_factory=list)
    linked: int = 0


class BlockReader(HTMLParser):
    """Collects the text blocks of a page; forgives missing and stray tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # Open elements: tag, number, evidence for content so far, unseen, inside main text, mark.
        self.open: list[tuple[str, int, float, bool, bool, int]] = [("", 0, 0.0, False, False, UNMARKED)]
        self.count, self.fresh = 0, True

    def _close(self, index: int) -> None:
        if any(tag not in INLINE for tag, *_ in self.open[index:]):
            self.fresh = True
        del self.open[index:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag not in INLINE:
            self.fresh = True
            ends = next((group for group in CLOSED_BY_NEXT if tag in group), ())
            for index in range(len(self.open) - 1, 0, -1):
                name = self.open[index][0]
                if name == "p" or name in ends or (name == "head" and tag not in IN_HEAD):
                    self._close(index)
                    break
                if name not in INLINE and name not in IN_HEAD:
                    break
        if tag in VOID:
            return
        _, _, place, unseen, main, mark = self.open[-1]
        named = dict(attrs)
        unseen = unseen or tag in UNSEEN or "hidden" in named
        if tag in MAIN:
            if mark <= IN_FORM or (mark == IN_NAMED and not main):
                place, mark = max(place, 0.0) + 4.0, UNMARKED
            main = True
        elif tag in ASIDE or (tag == "header" and not main):
            place, mark = min(place, 0.0) - 8.0, max(mark, IN_FORM if tag == "form" else IN_ASIDE)
        if attrs and tag not in ("html", "body"):
            names = " ".join(named.get(k) or "" for k in ("class", "id", "role"))
            if names_boilerplate(names):
                place, mark = min(place, 0.0) - 8.0, max(mark, IN_NAMED)
            elif place >= 0 and MAIN_NAME.search(names):
                place += 2.0
        self.count += 1
        self.open.append((tag, self.count, place, unseen, main, mark))

    def handle_endtag(self, tag: str) -> None:
        for index in range(len(self.open) - 1, 0, -1):
            if self.open[index][0] == tag:
                self._close(index)
                return
        if tag not in INLINE:
            self.fresh = True

    def handle_data(self, data: str) -> None:
        if self.open[-1][3]:
            return
        if self.fresh:
            if data.isspace():
                return
            number, place = next((n, p) for t, n, p, *_ in reversed(self.open) if t not in INLINE)
            above = next((n for t, n, *_ in reversed(self.open) if t not in INLINE and n != number), 0)
            self.blocks.append(Block(above, place))
            self.fresh = False
        self.blocks[-1].parts.append(data)
        if any(tag == "a" for tag, *_ in reversed(self.open)):
            self.blocks[-1].linked += len(data)


def evidence(block: Block, text: str) -> float:
    """What speaks for content (above 0) or boilerplate (below 0)."""
    linked = min(1.0, block.linked / max(1, len(text)))
    return block.place + min(2.0, len(text) / 100) + 0.1 - 4.0 * linked


def minimum_cut(terminal: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the source's side.

    ``terminal`` is each node's capacity from the source (above 0) or to the sink (below 0);
    edges have the same capacity both ways.  Flow is pushed along shortest augmenting paths.
    """
    room: list[dict[int, float]] = [{} for _ in terminal]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0.0) + capacity
        room[b][a] = room[b].get(a, 0.0) + capacity
    left = list(terminal)
    while True:
        came: dict[int, int] = {i: -1 for i, capacity in enumerate(left) if capacity > 1e-9}
        queue, end = deque(came), -1
        while queue and end < 0:
            a = queue.popleft()
            for b, capacity in room[a].items():
                if capacity > 1e-9 and b not in came:
                    came[b] = a
                    if left[b] < -1e-9:
                        end = b
                        break
                    queue.append(b)
        if end < 0:
            return [i in came for i in range(len(terminal))]
        path = [end]
        while came[path[-1]] >= 0:
            path.append(came[path[-1]])
        flow = min(left[path[-1]], -left[end], *(room[a][b] for b, a in zip(path, path[1:])))
        left[path[-1]] -= flow
        left[end] += flow
        for b, a in zip(path, path[1:]):
            room[a][b] -= flow
            room[b][a] += flow


def main_text(html: str | None) -> str:
    """The content blocks of a page, one per line (null or nothing found: empty)."""
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    blocks = [(b, text) for b in reader.blocks if (text := " ".join("".join(b.parts).split()))]
    last: dict[int, int] = {}
    edges = []
    for i, (block, _) in enumerate(blocks):
        before = last.get(block.parent)
        if i and before != i - 1:
            edges.append((i - 1, i, TIED_APART))
        if before is not None:
            edges.append((before, i, TIED))
        last[block.parent] = i
    content = minimum_cut([evidence(b, text) for b, text in blocks], edges)
    return "\n".join(text for (_, text), kept in zip(blocks, content) if kept)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages(page_id, url, <html>, ...)``.

    Null html counts as empty and gives an empty text; other columns are ignored.
    """
    ship_package(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(2)]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col(html).cast("string"))
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
