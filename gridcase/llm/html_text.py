"""Visible text of web pages, laid out as a reader sees it.

A page becomes a tree, with the end tags that HTML lets authors leave out put
in. Rendering drops what is not shown (scripts, styles, hidden elements) and
keeps the layout: blocks on their own lines, paragraphs apart, list items
with bullets or numbers, preformatted text as it is, and table cells in
aligned columns.
"""

from __future__ import annotations

import re
from html import unescape
from unicodedata import east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gridcase.llm.textbatch import add_columns

TAG = re.compile(r"<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|(/?)([a-zA-Z][^\s/>]*)([^>]*)>"
                 r"|!--.*?(?:-->|\Z)|[!?/][^>]*(?:>|\Z))", re.DOTALL)
# What counts as markup without a closing bracket: a comment or declaration up to the page's end.
UNCLOSED = re.compile(r"<[!?/].*\Z", re.DOTALL)
# A name, and a value in double, single or no quotes.
ATTRIBUTE = re.compile(r"([^\s/>][^\s/>=]*)(?:\s*=\s*(?:\"([^\"]*)\"?|'([^']*)'?|([^\s>]*)))?")
MAY_HIDE = re.compile("hidden|style", re.IGNORECASE)
UNSHOWN = re.compile(r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)(?![\w-])", re.IGNORECASE)
START = re.compile(r"\s*(\d{1,9})")
WHITE = re.compile(r"[ \t\n\r\f\v]+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = frozenset("head script style template noscript iframe noembed noframes object audio video canvas svg "
                   "datalist textarea select title".split())
# Elements that may stand in a head; any other one, and text, ends it.
HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
BLOCKS = PARAGRAPHS | frozenset("html body address article aside center details dd dialog div dt fieldset figcaption "
                                "footer form header hgroup hr legend li main menu nav section summary tr thead tbody "
                                "tfoot caption option optgroup".split())
# Start tags that end an open element, up to the element that bounds the search.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption", "colgroup"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "body": ({"head"}, {"html"}),
}
for _name in ("thead", "tbody", "tfoot"):
    ENDS[_name] = ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption", "colgroup"}, {"table"})
for _name in (BLOCKS - {"html", "body", "li", "dt", "dd", "tr", "thead", "tbody", "tfoot", "caption", "option", "optgroup"}):
    ENDS[_name] = ({"p"}, {"td", "th", "table", "button", "li", "div", "section", "article"})


class Element:
    __slots__ = ("name", "attributes", "children")

    def __init__(self, name: str, attributes: str = ""):
        self.name, self.attributes, self.children = name, attributes, []


def attributes(raw: str) -> dict[str, str]:
    """Values by name in small letters, from the inside of a start tag; of equal names the first counts."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(raw):
        found.setdefault(name.lower(), unescape("".join(values)))
    return found


def hidden(raw: str) -> bool:
    """Whether a start tag's attributes keep its element from being shown."""
    if not MAY_HIDE.search(raw):
        return False
    named = attributes(raw)
    return "hidden" in named or bool(UNSHOWN.search(named.get("style", "")))


def parse(html: str) -> Element:
    """The element tree; children are elements and strings with entities decoded."""
    root = Element("html")
    stack, open_names, at = [root], {"html": 1}, 0

    def close(depth: int) -> None:
        for element in stack[depth:]:
            open_names[element.name] -= 1
        del stack[depth:]

    def end_head() -> None:
        while stack[-1].name == "head":
            close(len(stack) - 1)

    def text(raw: str) -> None:
        if raw:
            if stack[-1].name == "head" and WHITE.sub("", raw):
                end_head()
            stack[-1].children.append(unescape(raw) if "&" in raw else raw)

    closed = html.rfind(">")  # no tag starts after it, so none is looked for
    while match := (TAG if at <= closed else UNCLOSED).search(html, at):
        text(html[at:match.start()])
        at = match.end()
        if match.re is UNCLOSED:
            continue
        name = match[2] or match[5]
        if not name:
            continue
        name = name.lower()
        if match[1] or match[4]:
            if open_names.get(name) and name != "html":
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name))
            continue
        if name == "html":
            continue
        if name not in HEAD:
            end_head()
        if name in ENDS:
            ended, bounds = ENDS[name]
            if any(open_names.get(e) for e in ended):
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth].name in bounds:
                        break
                    if stack[depth].name in ended:
                        close(depth)
        element = Element(name, match[3] or match[6] or "")
        stack[-1].children.append(element)
        if name in RAW:
            end = re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.IGNORECASE).search(html, at)
            element.children.append(html[at:end.start() if end else len(html)])
            at = end.end() if end else len(html)
        elif name not in VOID:
            stack.append(element)
            open_names[name] = open_names.get(name, 0) + 1
    text(html[at:])
    return root


class Lines:
    """Text under layout: collapses white space, and keeps lines and gaps between blocks.

    A list item is one entry of ``lines``, its marker and its own entries, and is
    indented by ``flat`` only: deep lists are not copied at every level.
    """

    def __init__(self) -> None:
        self.lines: list[str | tuple[str, list]] = []
        self.parts: list[str] = []
        self.space = self.gap = False

    def write(self, text: str) -> None:
        words = WHITE.sub(" ", text)
        if words == " " or not words:
            self.space |= bool(words)
            return
        if self.parts and (self.space or words[0] == " "):
            self.parts.append(" ")
        self.parts.append(words.strip(" "))
        self.space = words[-1] == " "

    def end_line(self, keep_empty: bool = False) -> None:
        if self.parts or keep_empty:
            self.add(["".join(self.parts)])
        self.parts, self.space = [], False

    def add(self, lines: list) -> None:
        """Whole lines or items, after the gap that is due."""
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines += lines

    def flat(self) -> list[str]:
        """All lines, items with their marker before the first line and the others indented."""
        out: list[str] = []
        todo = [[iter(self.lines), "", ""]]  # entries, and what goes before the next line and later ones
        while todo:
            entries, before, later = level = todo[-1]
            entry = next(entries, None)
            if entry is None:
                todo.pop()
                continue
            level[1] = later
            if isinstance(entry, str):
                out.append(before + entry if entry else entry)
            else:
                marker, inner = entry
                todo.append([iter(inner), before + marker, later + " " * len(marker)])
        return out

    def paragraph(self) -> None:
        self.end_line()
        self.gap = True


def _width(text: str) -> int:
    """Columns that a text takes on screen; wide characters take two."""
    return len(text) if text.isascii() else sum(2 if east_asian_width(c) in "WF" else 1 for c in text)


def align(rows: list[list[list[str]]]) -> list[str]:
    """Table rows of cells of lines, in columns as wide as their widest line."""
    columns = max(map(len, rows), default=0)
    widths = [max((_width(line) for row in rows if i < len(row) for line in row[i]), default=0) for i in range(columns)]
    out = []
    for row in rows:
        for number in range(max(map(len, row), default=0)):
            cells = [cell[number] if number < len(cell) else "" for cell in row]
            out.append("  ".join(c + " " * (w - _width(c)) for c, w in zip(cells, widths)).rstrip(" "))
    return out


def render(root: Element) -> str:
    """The visible text of a tree. Works without recursion, so depth has no limit."""
    page = Lines()
    outputs, tables, lists, preformatted = [page], [], [], 0
    todo: list = [(root, False)]
    while todo:
        node, leaving = todo.pop()
        out = outputs[-1]
        if isinstance(node, str):
            if preformatted:
                first, *rest = node.replace("\r\n", "\n").split("\n")
                out.parts.append(first)
                for line in rest:
                    out.end_line(keep_empty=True)
                    out.parts.append(line)
            else:
                out.write(node)
            continue
        name = node.name
        if not leaving:
            if name in UNSEEN or node.attributes and hidden(node.attributes):
                continue
            if name == "br":
                out.end_line(keep_empty=True)
                continue
            if name in PARAGRAPHS and not (name in ("ul", "ol") and lists):
                out.paragraph()
            elif name in BLOCKS:
                out.end_line()
            if name == "pre":
                preformatted += 1
            elif name in ("ul", "ol", "menu"):
                start = START.match(attributes(node.attributes).get("start", ""))
                lists.append([name, int(start[1]) if start else 1])
            elif name == "table":
                tables.append([])
            elif name == "tr" and tables:
                tables[-1].append([])
            if name in ("td", "th") and tables or name == "li":
                outputs.append(Lines())
            todo.append((node, True))
            todo += [(c, False) for c in reversed(node.children)]
            continue
        if name in ("td", "th") and tables:
            out.end_line()
            outputs.pop()
            if not tables[-1]:
                tables[-1].append([])
            tables[-1][-1].append(out.flat())
        elif name == "li":
            out.end_line()
            outputs.pop()
            kind = lists[-1] if lists else ["ul", 1]
            marker = f"{kind[1]}. " if kind[0] == "ol" else "- "
            kind[1] += 1
            outputs[-1].add([(marker, out.lines)] if out.lines else [])
        elif name == "table":
            out.end_line()
            out.add(align(tables.pop()))
        elif name in ("ul", "ol", "menu"):
            lists.pop()
        elif name == "pre":
            out.end_line()
            preformatted -= 1
        if name in PARAGRAPHS and not (name in ("ul", "ol") and lists):
            out = outputs[-1]
            out.paragraph()
        elif name in BLOCKS:
            outputs[-1].end_line()
    page.end_line()
    return "\n".join(page.flat()).strip("\n")


def extract(pages: DataFrame, html: str = "html", drop: tuple[str, ...] = ()) -> DataFrame:
    """``pages`` with ``content``: the visible text of each whole page.

    A null page has null content, an empty one or one with nothing visible has
    empty content. Broken markup never fails: unclosed elements end with the
    page. A column ``content`` is replaced.
    """

    def compute(column: pa.Array) -> list:
        return [pa.array([None if h is None else render(parse(h)) for h in column.to_pylist()], pa.string())]

    return add_columns(pages, html, "content string", compute, drop)


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every page."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "html")
    return extract(pages, drop=("html",))
