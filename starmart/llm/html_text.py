"""The visible text of web pages, laid out as a browser shows it.

A tree is built from the tags, with the end tags that HTML lets authors leave
out.  Hidden elements are passed over; all other text is kept: blocks stand on
lines of their own, paragraphs are set apart, list items are marked, and the
cells of a table are padded to columns.  Preformatted text keeps its lines and spaces.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict, deque
from collections.abc import Generator
from dataclasses import dataclass, field
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from starmart.llm.text_map import map_texts

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head script style template noscript title datalist iframe video audio canvas".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
BLOCK = SPACED | frozenset(
    "address article aside body caption details dd dialog div dt fieldset figcaption footer form header hr html legend li main nav section summary tr".split()
)
# Elements that a start tag ends, up to the nearest element that may hold both.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, {"html"}),
}
# Parts of a table, and what may hold them.  Whatever else is open in between, such
# as a form around cells, ends there.
ROW_GROUPS = frozenset({"thead", "tbody", "tfoot"})
TABLE_PARTS = {
    **dict.fromkeys(("td", "th"), ROW_GROUPS | {"table", "tr"}),
    "tr": ROW_GROUPS | {"table"},
    **dict.fromkeys((*ROW_GROUPS, "caption"), frozenset({"table"})),
}
# A block ends an open paragraph, unless one of these stands between them.
PARAGRAPH_HOLDERS = frozenset({"td", "th", "table", "button", "object"})
# Lists and tables inside this many others are written line by line, without marks
# and columns: their indentation would grow with the square of the depth.
DEEPEST_LAYOUT = 100
# Columns are at most this wide, and so is any gap in a row; longer cells push the
# rest of their own row aside.  So a table takes no more room than its page accounts for.
WIDEST_COLUMN = 80
# The most columns and rows that HTML lets a cell reach over.
MOST_COLUMNS, MOST_ROWS = 1_000, 65_534
INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
SPACE = re.compile(r"[ \t\n\f\r]+")


@dataclass
class Node:
    tag: str
    hidden: bool = False
    children: list[Node | str] = field(default_factory=list)
    columns: int = 1  # that a table cell reaches over
    rows: int = 1


def _reach(value: str | None, most: int) -> int:
    return min(int(value), most) or 1 if value and len(value) < 10 and value.isascii() and value.isdigit() else 1


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Node("")]
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # of the open elements, by tag

    def _open(self, node: Node) -> None:
        self.places[node.tag].append(len(self.open))
        self.open.append(node)

    def _close(self, at: int) -> None:
        while len(self.open) > at:
            self.places[self.open.pop().tag].pop()

    def _nearest(self, tags: set[str] | frozenset[str]) -> int:
        """The place of the innermost open element with one of the tags; 0 if there is none."""
        return max([self.places[t][-1] for t in tags if self.places[t]], default=0)

    def _end(self, tags: set[str] | frozenset[str], holders: set[str] | frozenset[str]) -> None:
        at = self._nearest(tags)
        if at and at >= self._nearest(holders):
            self._close(at)

    def _enter_table(self, tag: str) -> None:
        """Go back to the element of the open table that may hold ``tag``; cells get a row if they have none."""
        at = self._nearest(TABLE_PARTS[tag])
        if at > self._nearest(HIDDEN):
            self._close(at + 1)
            if tag in ("td", "th") and self.open[-1].tag != "tr":
                row = Node("tr")
                self.open[-1].children.append(row)
                self._open(row)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ENDS:
            self._end(*ENDS[tag])
        if tag in BLOCK:
            self._end({"p"}, PARAGRAPH_HOLDERS)
            if self.open[-1].tag == "head":
                self._close(len(self.open) - 1)
        if tag in TABLE_PARTS:
            self._enter_table(tag)
        values = dict(attrs)
        hidden = tag in HIDDEN or "hidden" in values or bool(INVISIBLE.search(values.get("style") or ""))
        hidden |= (tag == "input" and values.get("type") == "hidden") or (tag == "dialog" and "open" not in values)
        node = Node(tag, hidden)
        if tag in ("td", "th"):
            node.columns, node.rows = _reach(values.get("colspan"), MOST_COLUMNS), _reach(values.get("rowspan"), MOST_ROWS)
        self.open[-1].children.append(node)
        if tag not in VOID:
            self._open(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        self._end({tag}, {"td", "th", "table"} - {tag} if tag not in ("table", "tr", "tbody", "thead", "tfoot", "body", "html") else set())

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)


def _width(text: str) -> int:
    """Columns that a text takes; East Asian wide characters take two."""
    return len(text) if text.isascii() else sum(1 + (unicodedata.east_asian_width(c) in "WF") for c in text if not unicodedata.combining(c))


class Layout:
    """Lines of text; ``gap`` is the number of line ends due before the next text."""

    def __init__(self, depth: int = 0):
        self.depth = depth  # lists and tables around it
        self.parts: list[str] = []
        self.gap, self.space = 0, False

    def block(self, lines: int) -> None:
        if lines:
            self.gap, self.space = max(self.gap, lines), False

    def write(self, text: str) -> None:
        if self.gap and self.parts:
            self.parts.append("\n" * self.gap)
        elif self.space and self.parts and not self.parts[-1].endswith((" ", "\n")):
            self.parts.append(" ")
        self.gap, self.space = 0, False
        self.parts.append(text)

    def inline(self, text: str) -> None:
        words = SPACE.sub(" ", text)
        self.space |= words.startswith(" ")
        if stripped := words.strip(" "):
            self.write(stripped)
            self.space = words.endswith(" ")

    def text(self) -> str:
        return "".join(self.parts)


# Elements nest to any depth, so what renders them does not call itself: it yields
# the steps for inner elements to ``_run``, which sends back their results.
Steps = Generator["Steps", object, object]


def _run(steps: Steps) -> object:
    waiting, result = [steps], None
    while waiting:
        try:
            waiting.append(waiting[-1].send(result))
            result = None
        except StopIteration as end:
            waiting.pop()
            result = end.value
    return result


def _rows(table: Node) -> tuple[list[list[Node]], list[Node | str]]:
    """The cells of each row, and what stands outside of cells."""
    rows, loose = [], []
    for child in table.children:
        if isinstance(child, str) or (child.tag != "tr" and child.tag not in ROW_GROUPS):
            loose.append(child)
        elif child.hidden:
            continue
        elif child.tag == "tr":
            rows.append([c for c in child.children if isinstance(c, Node) and c.tag in ("td", "th") and not c.hidden])
            loose += [c for c in child.children if isinstance(c, str) or c.tag not in ("td", "th")]
        else:
            inner, outside = _rows(child)
            rows += inner
            loose += outside
    return rows, loose


def _columns(rows: list[list[Node]]) -> list[list[int]]:
    """The column that each cell begins in, past those taken by cells that reach over several columns or rows."""
    free_from: dict[int, int] = {}  # rows by column
    places = []
    for at, cells in enumerate(rows):
        places.append([])
        column = 0
        for cell in cells:
            while free_from.get(column, 0) > at:
                column += 1
            places[-1].append(column)
            if cell.rows > 1:
                free_from.update(dict.fromkeys(range(column, column + cell.columns), at + cell.rows))
            column += cell.columns
    return places


def _table(node: Node, out: Layout) -> Steps:
    found, loose = _rows(node)
    yield _render(Node("", children=loose), out)  # browsers show it before the table
    places, texts = _columns(found), []
    needed: defaultdict[tuple[int, int], int] = defaultdict(int)  # width, by the column after a cell and its own
    for cells, columns in zip(found, places, strict=True):
        texts.append([])
        for cell, column in zip(cells, columns, strict=True):
            text = yield _text(cell, out.depth + 1)
            texts[-1].append([(line, _width(line)) for line in text.split("\n")])
            reach = (column + cell.columns, column)
            needed[reach] = max(needed[reach], *[w for _, w in texts[-1][-1] if w <= WIDEST_COLUMN], 0)
    begins, edge, waiting = {}, 0, deque(sorted(needed.items()))
    for column in sorted({c for columns in places for c in columns}):
        while waiting and waiting[0][0][0] <= column:
            (_, start), width = waiting.popleft()
            edge = max(edge, begins[start] + width + 2)
        begins[column] = edge
    for columns, row in zip(places, texts, strict=True):
        for at in range(max(map(len, row), default=0)):
            line, end = [], 0
            for column, lines in zip(columns, row, strict=True):
                text, width = lines[at] if at < len(lines) else ("", 0)
                if text:
                    gap = max(min(begins[column] - end, WIDEST_COLUMN + 2), 2 if line else 0)
                    line.append(" " * gap + text)
                    end += gap + width
            if line:
                out.block(1)
                out.write("".join(line).rstrip())


def _render(node: Node, out: Layout, preformatted: bool = False) -> Steps:
    number = 0
    for child in node.children:
        if isinstance(child, str):
            if preformatted:
                out.write(child)
            else:
                out.inline(child)
            continue
        if child.hidden:
            continue
        tag = child.tag
        if tag == "br":
            out.gap += 1
            continue
        lines = 2 if tag in SPACED and node.tag != "li" else int(tag in BLOCK)
        out.block(lines)
        if out.depth >= DEEPEST_LAYOUT and tag in ("table", "li", "td", "th"):
            out.space = True  # between cells
            yield _render(child, out)
        elif tag == "table":
            yield _table(child, out)
        elif tag == "li":
            number += 1
            mark = f"{number}. " if node.tag == "ol" else "- "
            if item := (yield _text(child, out.depth + 1)):
                out.write(mark + item.replace("\n", "\n" + " " * len(mark)))
        elif tag == "pre" and not preformatted:
            text = yield _text(child, out.depth, preformatted=True)
            if text.strip():
                out.write(text.strip("\n"))
        else:
            yield _render(child, out, preformatted)
        out.block(lines)


def _text(node: Node, depth: int = 0, preformatted: bool = False) -> Steps:
    out = Layout(depth)
    yield _render(node, out, preformatted)
    return out.text()


def visible_text(html: str) -> str:
    """The text that a reader of the page sees."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return _run(_text(builder.open[0]))


def extract_text(pages: DataFrame, html: str = "html", keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """The ``keep`` columns and ``text``, the visible text; empty for a NULL or empty page."""
    return map_texts(pages, lambda texts: ([visible_text(t) for t in texts],), T.StructType([T.StructField("text", T.StringType())]), html, keep)
