"""Visible text of web pages, laid out like the page.

A page is read into a tree first.  Tags that HTML lets authors leave out are
implied: a new paragraph, list item, table row or cell ends an open one, and the end
of an element ends all that is still open in it.  Then the tree is written as text:
hidden elements are skipped, blocks stand on lines of their own, paragraphs and headings
between blank lines, list items get marks and indents, and the cells of a table are
padded to columns.  All visible text is kept, menus and footers included.

Time and output grow in line with the page, whatever its markup: no part is read again
after a tag that never ends, and padding stops where it would outgrow the text.

Defined results: a null or empty page gives an empty text; broken markup never
fails; text outside any element is visible, and so is a tag without an end; text in a
table but in no cell stands before the table.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
#: The end of a tag, or the start of a quoted value that may hold one.
TAG_END = re.compile(r">|=\s*([\"'])")
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noscript template iframe noembed noframes".split())
UNSEEN = RAW - {"textarea"} | set("head datalist object svg math audio video canvas".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 blockquote pre table ul ol dl figure".split())
BLOCK = SPACED | set(
    "html body address article aside details dialog dd div dt fieldset figcaption footer form header hr legend li main "
    "nav section summary tr caption thead tbody tfoot option".split()
)
#: Elements that an opening tag ends, and the elements in which the search for them stops.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"tr", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tr", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
}
_ENDS_PARAGRAPH = BLOCK - {"html", "body", "tr", "thead", "tbody", "tfoot", "caption", "option"}
_PARAGRAPH_SCOPE = {"td", "th", "table", "caption", "button", "object"}
ATTRIBUTE = re.compile(r"([^\s/=][^\s/=]*)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'][^\s]*)))?")
DECLARATION = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([\w-]+)\s*(!\s*important)?\s*(?=;|$)", re.I)

#: Longer cells do not widen their column; they push the rest of their own line.
WIDEST_COLUMN = 80
#: Deeper lists are indented like this, and tables nested deeper are written without columns.
DEEPEST = 20


def read_attributes(text: str) -> dict[str, str]:
    """Attributes by lower-case name; the first of equal names counts."""
    values: dict[str, str] = {}
    for name, *quoted in ATTRIBUTE.findall(text):
        values.setdefault(name.lower(), html.unescape("".join(quoted)))
    return values


def visibility(tag: str, attributes: dict[str, str]) -> str:
    """'none' for an element out of view with all it holds; else 'hidden', 'visible' or '' (as around it)."""
    if "hidden" in attributes or (tag == "input" and attributes.get("type", "").strip().lower() == "hidden"):
        return "none"
    style: dict[str, tuple[str, str]] = {}
    for name, value, important in DECLARATION.findall(re.sub(r"(?s)/\*.*?\*/", "", attributes.get("style", ""))):
        if important or not style.get(name.lower(), ("", ""))[1]:
            style[name.lower()] = (value.lower(), important)
    if style.get("display", ("",))[0] == "none":
        return "none"
    value = style.get("visibility", ("",))[0]
    return "hidden" if value == "collapse" else value if value in ("hidden", "visible") else ""


def build_tree(page: str) -> list:
    """Nested [tag, attributes, children] lists; text is a plain string."""
    root = ["html", "", []]
    stack, at, text_from = [root], 0, 0
    open_at: defaultdict[str, list[int]] = defaultdict(list)  # places in the stack, by tag
    last_end = page.rfind(">")
    last_quote = {quote: page.rfind(quote) for quote in "\"'"}

    def innermost(tags: set[str]) -> int:
        return max((open_at[tag][-1] for tag in tags if open_at[tag]), default=0)

    def end(tags: set[str], scope: set[str]) -> None:
        place = innermost(tags)
        if place > innermost(scope):
            for node in stack[place:]:
                open_at[node[0]].pop()
            del stack[place:]

    def tag_end(start: int) -> int:
        """Where the tag's ``>`` stands: the first outside quotes, or the first of all if quotes hide every one."""
        i = start
        while found := TAG_END.search(page, i):
            quote = found[1]
            if not quote:
                return found.start()
            i = page.find(quote, found.end()) + 1 if found.end() <= last_quote[quote] else found.end()
        last_quote.update(dict.fromkeys(last_quote, -1))  # from here on quotes hide nothing
        return page.find(">", start)

    while 0 <= (at := page.find("<", at)) < last_end:
        tag = TAG.match(page, at)
        if not tag and page[at + 1] not in "!?":
            at += 1
            continue
        if at > text_from:
            stack[-1][2].append(html.unescape(page[text_from:at]))
        if not tag:
            comment = page.startswith("<!--", at)
            stop = page.find("-->", at + 2) if comment else page.find(">", at)
            at = text_from = len(page) if stop < 0 else stop + (3 if comment else 1)
            continue
        stop = tag_end(tag.end())
        attributes, name = page[tag.end() : stop], tag[2].lower()
        at = text_from = stop + 1
        if tag[1]:
            end({name}, {"table"} if name not in ("table", "body", "html") else set())
            continue
        if name in _ENDS_PARAGRAPH:
            end({"p"}, _PARAGRAPH_SCOPE)
        if name in ENDED_BY:
            end(*ENDED_BY[name])
        node = [name, attributes, []]
        stack[-1][2].append(node)
        if name in RAW:
            close = re.compile(rf"</{re.escape(name)}[\s/>]", re.I).search(page, at)
            stop = close.start() if close else len(page)
            node[2].append(html.unescape(page[at:stop]) if name == "textarea" else page[at:stop])
            at = text_from = page.find(">", stop) + 1 if close and page.find(">", stop) >= 0 else len(page)
        elif name not in VOID:
            open_at[name].append(len(stack))
            stack.append(node)
    if text_from < len(page):
        rest = page[text_from:]
        comment = rest.find("<!--")
        stack[-1][2].append(html.unescape(rest if comment < 0 else rest[:comment]))
    return root


class Layout:
    """Lines of text with pending breaks; one for the page and one for each table cell."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.blank = False
        self.exact = False
        self.mark = ""
        self.indent = 0

    def text(self, value: str, exact: bool) -> None:
        if exact:
            first, *rest = value.split("\n")
            self.exact = True
            self.line.append(first)
            for part in rest:
                self.end_line(keep_empty=True)
                self.exact = True
                self.line.append(part)
        else:
            self.line.append(re.sub(r"[ \t\n\r\f]+", " ", value))

    def end_line(self, keep_empty: bool = False) -> None:
        joined = "".join(self.line)
        joined = joined.rstrip() if keep_empty or self.exact else re.sub(r"  +", " ", joined).strip(" ")
        self.line, self.exact = [], False
        if joined or keep_empty:
            if self.blank and self.lines:
                self.lines.append("")
            self.blank = False
            self.lines.append("  " * min(self.indent, DEEPEST) + self.mark + joined if joined else "")
            self.mark = ""

    def space(self) -> None:
        self.end_line()
        self.blank = True

    def result(self) -> list[str]:
        self.end_line()
        return self.lines


@dataclass
class Cell:
    lines: list[str]
    columns: int = 1
    rows: int = 1


def _span(attributes: dict[str, str], name: str, most: int) -> int:
    digits = re.match(r"\s*\+?(\d{1,9})", attributes.get(name, ""))
    return min(int(digits[1]), most) if digits else 1


def _placed(rows: list[list[Cell]]) -> list[list[tuple[int, Cell]]] | None:
    """Each row's cells with their columns, past cells that reach in from above; None for a mostly empty grid."""
    room = 10_000 + 8 * sum(1 + len(cell.lines) for row in rows for cell in row)
    taken: dict[int, int] = {}  # column: the row from which it is free again
    out = []
    for r, row in enumerate(rows):
        column, placed = 0, []
        for cell in row:
            while taken.get(column, 0) > r:
                column, room = column + 1, room - 1
                if room < 0:
                    return None
            placed.append((column, cell))
            if cell.rows != 1:
                room -= cell.columns
                until = r + cell.rows if cell.rows else len(rows)
                taken.update((column + k, until) for k in range(cell.columns))
            column += cell.columns
        room -= column * max((len(cell.lines) for cell in row), default=0)
        if room < 0:
            return None
        out.append(placed)
    return out


def _aligned(rows: list[list[Cell]]) -> Iterator[str]:
    """Table rows with every column as wide as its widest cell; one line after the other if most of the grid is empty."""
    grid = _placed(rows)
    if grid is None:
        for row in rows:
            for cell in row:
                yield from cell.lines
        return
    # Columns in which no cell starts take no room.
    width = {column: 0 for row in grid for column, _ in row}
    for row in grid:
        for column, cell in row:
            if cell.columns == 1:
                width[column] = max([width[column], *(len(x) for x in cell.lines if len(x) <= WIDEST_COLUMN)])
    start, left = {}, 0
    for column in sorted(width):
        start[column] = left
        left += width[column] + 2
    for row in grid:
        for i in range(max((len(cell.lines) for _, cell in row), default=0)):
            line = ""
            for column, cell in row:
                if i < len(cell.lines) and cell.lines[i]:
                    line = (line + "  " if line else "").ljust(start[column]) + cell.lines[i]
            yield line


def render(page: str | None) -> str:
    """The visible text of a page."""
    # Each entry is a node to enter, or a function to call when its content is done.
    layouts, tables, lists = [Layout()], [], []
    todo: list = [(build_tree(page or ""), False, True, False)]
    while todo:
        item = todo.pop()
        if callable(item):
            item()
            continue
        node, exact, seen, flat = item
        here = layouts[-1]
        if isinstance(node, str):
            if seen:
                here.text(node, exact)
            continue
        name, text, children = node
        attributes = read_attributes(text) if text else {}
        state = visibility(name, attributes) if text else ""
        if name in UNSEEN or state == "none":
            continue
        seen = state == "visible" if state else seen
        after = []
        if name == "br":
            here.end_line(keep_empty=exact)
        elif name in ("td", "th"):
            if tables and not flat:
                layouts.append(Layout())
                row = tables[-1]
                if not row:
                    row.append([])
                spans = _span(attributes, "colspan", 1000) or 1, _span(attributes, "rowspan", 65534)
                after.append(lambda row=row, spans=spans: row[-1].append(Cell(layouts.pop().result(), *spans)))
            else:
                here.text(" ", False)
                after.append(lambda here=here: here.text(" ", False))
        elif name == "table" and len(tables) < DEEPEST:
            here.space()
            tables.append([])

            def done(here: Layout = here) -> None:
                here.space()  # ends what stood in the table but in no cell
                for line in _aligned(tables.pop()):
                    here.line.append(line)
                    here.exact = True
                    here.end_line(keep_empty=True)
                here.space()

            after.append(done)
        elif name == "tr" and tables and not flat:
            tables[-1].append([])
        elif name in ("ul", "ol", "menu"):
            here.end_line()
            if not lists:
                here.space()
            lists.append(0 if name == "ol" else None)
            here.indent += len(lists) > 1

            def close(here: Layout = here) -> None:
                here.end_line()
                here.indent -= len(lists) > 1
                lists.pop()
                if not lists:
                    here.space()

            after.append(close)
        elif name == "li":
            here.end_line()
            if lists and lists[-1] is not None:
                lists[-1] += 1
                here.mark = f"{lists[-1]}. "
            else:
                here.mark = "- "

            def finish(here: Layout = here) -> None:
                here.end_line()
                here.mark = ""

            after.append(finish)
        elif name in BLOCK:
            flat = flat or name == "table"
            step = here.space if name in SPACED else here.end_line
            step()
            after.append(step)
        todo.extend(after)
        exact = exact or name in ("pre", "textarea")
        todo.extend((child, exact, seen, flat) for child in reversed(children))
    return "\n".join(layouts[0].result())


def extract_text(pages: DataFrame, source: str = "html", column: str = "text") -> DataFrame:
    """Add the visible text of each page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((render(page.as_py()) for page in batch.column(source)), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, column])

    return pages.mapInArrow(run, StructType([*pages.schema.fields, StructField(column, StringType())]))


def page_texts(spark, folder: str) -> DataFrame:
    """Visible text of every row of ``pages``."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return extract_text(pages.select("page_id", "url", "html")).drop("html")
