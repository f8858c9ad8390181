"""Visible text of HTML pages, laid out as a reader sees it.

A tree is built with the end tags that HTML lets authors leave out; what a browser hides is left out.
Rendering keeps the space between blocks, marks and indents list items, and aligns table cells.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.frames import map_batches, replace_columns
from ledgerline.sources import read_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head title script style template noscript iframe object audio video canvas datalist".split())
RAW = frozenset("script style textarea title".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
BLOCKS = SPACED | frozenset(
    "address article aside body caption center dd details dialog div dt fieldset figcaption footer form header hgroup html legend li main menu nav option section summary tr td th tbody thead tfoot".split()
)

# An opening tag ends these open elements, if no element of the last column stands between.
IMPLIED_ENDS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "option": (("option",), ("select",)),
    "optgroup": (("option", "optgroup"), ("select",)),
    "td": (("td", "th"), ("table", "tr")),
    "th": (("td", "th"), ("table", "tr")),
    "tr": (("td", "th", "tr"), ("table",)),
    "tbody": (("td", "th", "tr", "tbody", "thead", "tfoot", "caption"), ("table",)),
    "thead": (("td", "th", "tr", "tbody", "thead", "tfoot", "caption"), ("table",)),
    "tfoot": (("td", "th", "tr", "tbody", "thead", "tfoot", "caption"), ("table",)),
    "body": (("head",), ()),
}
ENDS_PARAGRAPH = BLOCKS - frozenset("html body td th tr tbody thead tfoot option caption".split()) | {"hr"}
# An end tag does not reach beyond these elements.
SCOPES = frozenset("table td th caption html".split())

DEEPEST = 150
WIDEST_CELL = 40
TAG = re.compile(r"</?([a-zA-Z][^\s/>]*)")
TAG_PARTS = re.compile(r"[>\"']")
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+)))?")
UNSEEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
SPACE = re.compile(r"[ \t\r\n\f]+")


@dataclass(slots=True)
class Node:
    """An element; its children are elements and strings."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Node | str] = field(default_factory=list)

    @property
    def hidden(self) -> bool:
        own = self.attributes
        return self.tag in HIDDEN or "hidden" in own or bool(UNSEEN_STYLE.search(own.get("style", ""))) or (self.tag == "dialog" and "open" not in own)


def attributes(text: str) -> dict[str, str]:
    found: dict[str, str] = {}
    for name, double, single, bare in ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), unescape(double or single or bare))
    return found


def parse(html: str) -> Node:
    """Build the tree. Anything can be parsed; what is left open at the end is closed there.

    Elements nested deeper than ``DEEPEST`` become siblings, as browsers do with such pages.
    """
    root = Node("html")
    open_: list[Node] = [root]
    last_quote = {q: html.rfind(q) for q in "\"'"}
    last_comment_end = html.rfind("-->")

    def close(names: tuple[str, ...], fence: tuple[str, ...] | frozenset[str]) -> None:
        """Close the outermost open element of ``names`` on this side of the fence."""
        found = None
        for i in range(len(open_) - 1, 0, -1):
            if open_[i].tag in names:
                found = i
            elif open_[i].tag in fence:
                break
        if found:
            del open_[found:]

    at = 0
    while at < len(html):
        begin = html.find("<", at)
        if begin < 0:
            begin = len(html)
        if begin > at:
            open_[-1].children.append(unescape(html[at:begin]))
        if begin == len(html):
            break
        if html.startswith("<!--", begin):
            at = html.index("-->", begin) + 3 if last_comment_end >= begin + 2 else len(html)
            continue
        tag = TAG.match(html, begin)
        if not tag:
            if html.startswith(("<!", "<?", "</"), begin):
                end = html.find(">", begin)
                at = end + 1 if end >= 0 else len(html)
            else:
                open_[-1].children.append("<")
                at = begin + 1
            continue
        end = tag.end()
        while (part := TAG_PARTS.search(html, end)) and part[0] != ">":
            end = html.index(part[0], part.end()) + 1 if last_quote[part[0]] > part.start() else part.end()
        at = part.end() if part else len(html)
        name = tag[1].lower()
        if html[begin + 1] == "/":
            if name not in ("html", "body"):
                _close_named(open_, name)
            continue
        if name in IMPLIED_ENDS:
            close(*IMPLIED_ENDS[name])
        if name in ENDS_PARAGRAPH:
            close(("p",), SCOPES)
        node = Node(name, attributes(html[tag.end() : part.start() if part else len(html)]))
        if name == "html":
            continue
        open_[-1].children.append(node)
        if name in RAW:
            stop = re.compile(f"</{name}", re.I).search(html, at)
            until = stop.start() if stop else len(html)
            node.children.append(unescape(html[at:until]) if name == "textarea" else html[at:until])
            end = html.find(">", until)
            at = end + 1 if end >= 0 else len(html)
        elif name not in VOID and len(open_) < DEEPEST:
            open_.append(node)
    return root


def _close_named(open_: list[Node], name: str) -> None:
    """Close the innermost open element called ``name``, with all that it holds."""
    for i in range(len(open_) - 1, 0, -1):
        if open_[i].tag == name:
            del open_[i:]
            return
        if open_[i].tag in SCOPES and name not in ("table", "tr", "tbody", "thead", "tfoot"):
            return


class Page:
    """Text under construction: runs of white space become one space, and blocks start new lines."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks = 0
        self.space = False

    def write(self, text: str) -> None:
        words = SPACE.sub(" ", text)
        body = words.strip(" ")
        if not body:
            self.space |= bool(words)
            return
        self._begin(words[0] == " ")
        self.parts.append(body)
        self.space = words[-1] == " "

    def exact(self, text: str) -> None:
        """Write text with its own spaces and lines."""
        if text:
            self._begin(False)
            self.parts.append(text)

    def _begin(self, spaced: bool) -> None:
        if self.parts:
            self.parts.append("\n" * self.breaks if self.breaks else " " * (self.space or spaced))
        self.breaks, self.space = 0, False

    def line(self, breaks: int = 1) -> None:
        self.breaks, self.space = max(self.breaks, breaks), False

    def text(self) -> str:
        return "".join(self.parts)


def render(node: Node) -> str:
    """Visible text of an element's children."""
    page = Page()
    _render(node, page)
    return page.text()


def _render(node: Node, page: Page) -> None:
    number = int(node.attributes["start"]) if node.attributes.get("start", "").isdecimal() and len(node.attributes["start"]) < 10 else 1
    for child in node.children:
        if isinstance(child, str):
            page.write(child)
            continue
        if child.hidden:
            continue
        if child.tag in ("br", "hr"):
            page.breaks, page.space = page.breaks + 1 if child.tag == "br" else max(page.breaks, 1), False
            continue
        if child.tag == "img":
            page.write(child.attributes.get("alt", ""))
            continue
        if child.tag == "input":
            if child.attributes.get("type", "text").lower() in ("text", "submit", "button", "reset", "search", "email", "url", "tel", "number"):
                page.write(child.attributes.get("value", ""))
            continue
        inner = node.tag in ("li", "dd", "dt") and child.tag in ("ul", "ol", "dl")
        breaks = 0 if child.tag not in BLOCKS else 2 if child.tag in SPACED and not inner else 1
        if breaks:
            page.line(breaks)
        if child.tag == "li":
            mark = f"{number}. " if node.tag == "ol" else "- "
            number += 1
            page.exact(mark + render(child).replace("\n", "\n" + " " * len(mark)))
        elif child.tag in ("dd", "blockquote"):
            if body := render(child):
                page.exact("  " + body.replace("\n", "\n  "))
        elif child.tag == "pre":
            page.exact(_plain(child).strip("\n"))
        elif child.tag == "table":
            page.exact(table(child))
        else:
            _render(child, page)
        if breaks:
            page.line(breaks)


def _plain(node: Node) -> str:
    """Text of an element with its own white space."""
    return "".join(c if isinstance(c, str) else "\n" if c.tag == "br" else "" if c.hidden else _plain(c) for c in node.children)


def table(node: Node) -> str:
    """Rows of a table with the cells of a column starting at the same place.

    Columns are padded up to ``WIDEST_CELL`` characters; longer cells push the rest of their row.
    Text outside any cell stands above the table.
    """
    loose, rows = Page(), []

    def walk(part: Node, row: list[list[str]] | None) -> None:
        for child in part.children:
            if isinstance(child, str):
                loose.write(child)
            elif child.hidden:
                continue
            elif child.tag == "tr":
                rows.append([])
                walk(child, rows[-1])
            elif child.tag in ("td", "th"):
                if row is None:
                    rows.append(row := [])
                row.append(render(child).split("\n"))
                span = child.attributes.get("colspan", "")
                row += [[""]] * (min(int(span), 100) - 1 if span.isdecimal() and len(span) < 5 else 0)
            elif child.tag in ("tbody", "thead", "tfoot"):
                walk(child, None)
            else:
                loose.line()
                loose.exact(render(Node("div", {}, [child])))
                loose.line()

    walk(node, None)
    widths: dict[int, int] = {}
    for row in rows:
        for i, lines in enumerate(row):
            widths[i] = min(WIDEST_CELL, max(widths.get(i, 0), *map(len, lines)))
    out = [loose.text()] if loose.parts else []
    for row in rows:
        for n in range(max(map(len, row), default=0)):
            out.append("  ".join((lines[n] if n < len(lines) else "").ljust(widths[i]) for i, lines in enumerate(row)).rstrip())
    return "\n".join(out)


def visible_text(html: str | None) -> str | None:
    """Visible text of a page; NULL stays NULL."""
    return None if html is None else render(parse(html))


def extract(df: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """Replace the column ``html`` by the page's visible text.

    Other columns stay, one called ``out`` is replaced. NULL pages give NULL and empty ones an empty
    text. Each row gives one row.
    """
    kept = [f for f in df.schema if f.name not in (html, out)]

    def start():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [visible_text(v.as_py()) for v in batch.column(batch.schema.names.index(html))]
            return replace_columns(batch, {out: pa.array(found, pa.string())}, drop=(html,))

        return work

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), f"`{out}` string"])
    return map_batches(df.select(*(F.col(f"`{f.name}`") for f in kept), html), schema, start)


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """Visible text of every page."""
    return extract(read_table(spark, root, "pages").select("page_id", "url", "html"))
