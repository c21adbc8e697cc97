"""Visible text of web pages, laid out as a reader sees it.

A tree is built from the tags, with the end tags that HTML lets authors leave out. Elements
that browsers do not show are skipped. The rest is rendered: blocks on lines of their own,
paragraphs apart, list items with their marks, table cells in aligned columns and
preformatted text as it is. All visible text is kept, navigation included.

Null and empty pages give an empty text. Broken markup never fails: unknown end tags are
ignored and open elements end with their parents. Elements nested deeper than ``DEEPEST``
are laid out side by side.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.sources.tables import load_table

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl",
          "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header",
          "hgroup", "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "ul",
          "caption", "thead", "tbody", "tfoot", "tr"}
# Blocks with an empty line before and after them.
APART = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "blockquote", "pre", "figure"}
HIDDEN = {"head", "title", "script", "style", "template", "noscript", "datalist", "iframe", "object", "svg",
          "audio", "video", "canvas", "rp"}
RAW = {"script", "style", "textarea", "title", "iframe", "noscript"}
# An opening tag ends these open elements, up to the nearest of the limits.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"}), "body": ({"head"}, {"html"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"})),
}
DEEPEST = 100

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_UNSEEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|visibility\s*:\s*hidden"
                     r"|type\s*=\s*[\"']?hidden", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")


def build_tree(page: str) -> tuple:
    """Elements as ``(name, attributes, children)``; a child may be a string of text."""
    root = ("html", "", [])
    path, at = [root], 0

    def close(names: set[str], limits: set[str]) -> None:
        for depth in range(len(path) - 1, 0, -1):
            if path[depth][0] in limits:
                return
            if path[depth][0] in names:
                del path[depth:]

    while match := _TAG.search(page, at):
        if match.start() > at:
            path[-1][2].append(html.unescape(page[at:match.start()]))
        at = match.end()
        if not match[2]:
            continue
        name, ends = match[2].lower(), match[1]
        if ends:
            if any(x[0] == name for x in path[1:]):
                while path.pop()[0] != name:
                    pass
            continue
        if name in IMPLIED:
            close(*IMPLIED[name])
        elif name in BLOCKS:
            close({"p"}, {"table", "li", "td", "th", "div", "blockquote"})
        node = (name, match[3], [])
        path[-1][2].append(node)
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            node[2].append(html.unescape(page[at:end.start() if end else len(page)]))
            at = end.end() if end else len(page)
        elif name not in VOID and not match[3].endswith("/") and len(path) < DEEPEST:
            path.append(node)
    path[-1][2].append(html.unescape(page[at:]))
    return root


class _Lines:
    """Text laid out line by line; spaces and empty lines never double."""

    def __init__(self):
        self.lines: list[str] = [""]
        self.apart = False

    def text(self, text: str) -> None:
        text = _SPACE.sub(" ", text)
        if not self.lines[-1] or self.lines[-1][-1] == " ":
            text = text.lstrip(" ")
        if text:
            if self.apart and len(self.lines) > 1 and not self.lines[-1]:
                self.lines.append("")
            self.apart = False
            self.lines[-1] += text

    def end_line(self, apart: bool = False) -> None:
        if self.lines[-1]:
            self.lines[-1] = self.lines[-1].rstrip(" ")
            self.lines.append("")
        self.apart |= apart

    def block(self, lines: list[str], first: str = "", rest: str = "") -> None:
        """Add whole lines with what stands before the first and the others."""
        self.end_line()
        for i, line in enumerate(lines):
            if i == 0 and self.apart and len(self.lines) > 1:
                self.lines.append("")
            self.lines[-1] = ((rest if i else first) + line).rstrip()
            self.lines.append("")
        self.apart = False

    def done(self) -> list[str]:
        lines = [line.rstrip() for line in self.lines]
        while lines and not lines[-1]:
            lines.pop()
        return lines


def _rows(node: tuple) -> Iterator[tuple]:
    for child in node[2]:
        if not isinstance(child, str) and not _UNSEEN.search(child[1]):
            if child[0] == "tr":
                yield child
            elif child[0] in ("thead", "tbody", "tfoot"):
                yield from _rows(child)


def _table(node: tuple, out: _Lines) -> None:
    """Cells of a column start at the same place; cells of several lines keep them."""
    rows = list(_rows(node))
    held = {id(r) for r in rows}
    for child in node[2]:  # captions and text that stands outside of rows
        if isinstance(child, str) or (id(child) not in held and child[0] not in ("thead", "tbody", "tfoot")):
            _render(child, out)
    grid = [[_lay_out(c[2]) for c in row[2] if not isinstance(c, str) and c[0] in ("td", "th")
             and not _UNSEEN.search(c[1])] for row in rows]
    widths = [max((len(line) for row in grid if i < len(row) for line in row[i]), default=0)
              for i in range(max(map(len, grid), default=0))]
    lines = []
    for row in grid:
        for i in range(max(map(len, row), default=0)):
            lines.append("  ".join((cell[i] if i < len(cell) else "").ljust(width)
                                   for cell, width in zip(row, widths, strict=False)).rstrip())
    out.block(lines)


def _render(node: tuple | str, out: _Lines) -> None:
    if isinstance(node, str):
        out.text(node)
        return
    name, attributes, children = node
    if name in HIDDEN or (attributes and _UNSEEN.search(attributes)):
        return
    if name == "br":
        out.lines[-1] = out.lines[-1].rstrip(" ")
        out.lines.append("")
    elif name == "img" and (alt := re.search(r"\balt\s*=\s*(?:\"([^\"]*)\"|'([^']*)')", attributes)):
        out.text(html.unescape(alt[1] or alt[2] or ""))
    elif name not in BLOCKS:
        for child in children:
            _render(child, out)
        if name in ("td", "th", "option", "button"):
            out.text(" ")
    else:
        out.end_line(name in APART)
        if name == "table":
            _table(node, out)
        elif name == "pre":
            text = "".join(_plain(children))
            out.block(text.removeprefix("\n").rstrip("\n").split("\n"))
        elif name in ("ul", "ol", "menu"):
            number = 0
            for child in children:
                if isinstance(child, str) or child[0] != "li":
                    _render(child, out)
                elif not _UNSEEN.search(child[1]):
                    number += 1
                    mark = f"{number}. " if name == "ol" else "- "
                    out.block(_lay_out(child[2]) or [""], mark, " " * len(mark))
        else:
            for child in children:
                _render(child, out)
        out.end_line(name in APART)


def _plain(children: list) -> Iterator[str]:
    for child in children:
        if isinstance(child, str):
            yield child
        elif child[0] == "br":
            yield "\n"
        elif child[0] not in HIDDEN and not _UNSEEN.search(child[1]):
            yield from _plain(child[2])


def _lay_out(children: list) -> list[str]:
    out = _Lines()
    for child in children:
        _render(child, out)
    return out.done()


def page_text(page: str | None) -> str:
    return "\n".join(_lay_out([build_tree(page or "")]))


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """The visible ``text`` of every page, beside its id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [page_text(page.as_py()) for page in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(texts, pa.string())], names=["id", "text"])

    kind = pages.schema[id_col].dataType.simpleString()
    return (pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))
            .mapInArrow(run, f"id {kind}, text string").withColumnRenamed("id", id_col))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of every page."""
    return extract_text(load_table(spark, tables_dir, "pages"))
