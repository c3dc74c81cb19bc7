"""Visible text of web pages, laid out as a browser would.

A tree builder closes tags that pages leave open and drops what is not shown.
The renderer keeps blocks on lines of their own, marks list items and aligns
the cells of tables.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
UNSEEN = {"head", "script", "style", "template", "noscript", "title", "datalist", "object", "iframe", "audio", "video",
          "canvas", "svg", "math"}
# Any other tag or text ends an open head.
IN_HEAD = {"base", "basefont", "bgsound", "head", "html", "link", "meta", "noframes", "noscript", "script", "style",
           "template", "title"}
FOREIGN = {"svg", "math"}
PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "blockquote", "pre", "figure", "hr"}
BLOCKS = PARAGRAPHS | {
    "address", "article", "aside", "body", "caption", "center", "dd", "details", "dialog", "div", "dt", "fieldset",
    "figcaption", "footer", "form", "header", "html", "legend", "li", "main", "nav", "option", "section", "summary", "tr"}
# A new tag ends open ones of these kinds, unless a tag of the last kinds stands between.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"})),
    "body": ({"head"}, set()),
}
# Wider columns are not aligned, and deeper lists not indented further.
WIDEST_COLUMN = 60
DEEPEST_LIST = 8
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_SPACE = re.compile(r"[ \t\n\r\f]+")


class Element:
    __slots__ = ("tag", "children", "shown", "start")

    def __init__(self, tag: str, shown: bool, start: int = 1):
        self.tag, self.shown, self.start = tag, shown, start
        self.children: list[Element | str] = []


class TreeBuilder(HTMLParser):
    """Elements and text of a page, below ``root``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", True)
        self._open = [self.root]
        # Where open elements of each tag stand, so that none is searched for.
        self._at: defaultdict[str, list[int]] = defaultdict(list)

    def _innermost(self, tags: set[str]) -> int:
        """Place of the innermost open element with one of the tags, 0 if there is none."""
        return max((self._at[tag][-1] for tag in tags if self._at[tag]), default=0)

    def _end_from(self, place: int) -> None:
        for element in self._open[place:]:
            self._at[element.tag].pop()
        del self._open[place:]

    def _end(self, tags: set[str], limits: set[str]) -> bool:
        """End the innermost open element with one of the tags, unless a limit is open inside it."""
        place = self._innermost(tags)
        if place <= self._innermost(limits):
            return False
        self._end_from(place)
        return True

    def _end_head(self) -> None:
        if self._open[-1].tag == "head":
            self._end_from(len(self._open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag in BLOCKS:
            self._end({"p"}, {"table", "td", "th", "li", "div", "section", "article", "button"})
        if tag in IMPLIED_ENDS:
            while self._end(*IMPLIED_ENDS[tag]):
                pass
        named = dict(attrs)
        start = named.get("start") or ""
        shown = tag not in UNSEEN and "hidden" not in named and not _HIDDEN.search(named.get("style") or "") \
            and not (tag == "input" and named.get("type") == "hidden")
        element = Element(tag, shown, int(start) if re.fullmatch(r"\d{1,9}", start, re.ASCII) else 1)
        self._open[-1].children.append(element)
        if tag not in VOID:
            self._at[tag].append(len(self._open))
            self._open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        # Only drawings and formulas, and what they hold, can be closed this way.
        if tag not in VOID and self._innermost(FOREIGN):
            self._end_from(len(self._open) - 1)

    def handle_endtag(self, tag: str) -> None:
        self._end({tag}, set() if tag == "table" else {"table"})

    def handle_data(self, data: str) -> None:
        if data.strip(" \t\n\r\f"):
            self._end_head()
        self._open[-1].children.append(data)


class Lines:
    """Text that grows by words and line breaks; breaks between blocks do not add up."""

    def __init__(self):
        self._parts: list[str] = []
        self._breaks = 0
        self._space = False

    def text(self, data: str, keep_space: bool = False) -> None:
        if keep_space:
            self._write(data)
            return
        words = _SPACE.sub(" ", data)
        if words.startswith(" "):
            self._space = True
        if body := words.strip(" "):
            self._write(body)
            self._space = words.endswith(" ")

    def _write(self, data: str) -> None:
        if self._breaks and self._parts:
            self._parts.append("\n" * self._breaks)
        elif self._space and self._parts and not self._parts[-1].endswith((" ", "\n")):
            self._parts.append(" ")
        self._breaks, self._space = 0, False
        self._parts.append(data)

    def new_line(self, breaks: int = 1) -> None:
        self._breaks, self._space = max(self._breaks, breaks), False

    def line_break(self) -> None:
        self._breaks, self._space = self._breaks + 1, False

    def whole(self) -> str:
        return "".join(self._parts)


def _aligned(rows: list[list[str]]) -> str:
    """Cells in columns of equal width.

    Columns with a wide cell are not padded, and a row with a cell of several
    lines has its cells one below the other: the text grows with the page only.
    """
    widths: dict[int, int] = {}
    for row in rows:
        if not any("\n" in cell for cell in row):
            for k, cell in enumerate(row[:-1]):
                widths[k] = max(widths.get(k, 0), len(cell))
    lines = []
    for row in filter(None, rows):
        if any("\n" in cell for cell in row):
            lines += [cell for cell in row if cell]
            continue
        padded = [cell.ljust(widths[k]) if widths[k] <= WIDEST_COLUMN else cell for k, cell in enumerate(row[:-1])]
        lines.append("  ".join([*padded, row[-1]]).rstrip())
    return "\n".join(lines)


def render(root: Element) -> str:
    """Text of a tree. Works with a stack of its own, as pages nest deeply."""
    outputs, tables, lists = [Lines()], [], []
    pre = 0
    steps: list[tuple[Element | str, bool]] = [(root, True)]
    while steps:
        item, entering = steps.pop()
        if isinstance(item, str):
            outputs[-1].text(item, pre > 0)
            continue
        tag = item.tag
        if entering:
            if not item.shown:
                continue
            if tag == "br":
                outputs[-1].line_break()
                continue
            if tag in BLOCKS:
                outputs[-1].new_line(2 if tag in PARAGRAPHS and not lists else 1)
            if tag == "pre":
                pre += 1
            elif tag in ("ul", "ol"):
                lists.append(item.start if tag == "ol" else None)
            elif tag == "li":
                mark = "- "
                if lists and lists[-1] is not None:
                    mark, lists[-1] = f"{lists[-1]}. ", lists[-1] + 1
                outputs[-1].text("  " * min(len(lists) - 1, DEEPEST_LIST) + mark, True)
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in ("td", "th") and tables:
                outputs.append(Lines())
            steps.append((item, False))
            steps += [(child, True) for child in reversed(item.children)]
            continue
        if tag == "pre":
            pre -= 1
        elif tag in ("ul", "ol"):
            lists.pop()
        elif tag in ("td", "th") and tables:
            cell = outputs.pop().whole()
            if not tables[-1]:
                tables[-1].append([])
            tables[-1][-1].append(cell)
        elif tag == "table" and (text := _aligned(tables.pop())):
            outputs[-1].new_line()
            outputs[-1].text(text, True)
        if tag in BLOCKS:
            outputs[-1].new_line(2 if tag in PARAGRAPHS and not lists else 1)
    return outputs[0].whole()


def visible_text(html: str | None) -> str:
    """The text that a reader of the page sees; null gives an empty text."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return render(builder.root)


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the visible text of each page instead of its source. Repeated rows stay."""
    rest = [f for f in pages.schema if f.name not in (html, text)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = pa.array([visible_text(h) for h in part[html].to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*(part[f.name] for f in rest), texts], [*(f.name for f in rest), text])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rest]
    return pages.select(*(f"`{f.name}`" for f in rest), html).mapInArrow(run, ", ".join([*fields, f"`{text}` string"]))
