"""The visible text of web pages, laid out as it would be seen.

Markup is read into a tree, with the end tags that authors may leave out. Then
the tree is walked: hidden elements are left out, blocks stand on lines of
their own, list items get marks and indents, and table cells are aligned in
columns.

Hidden are elements that never show (head, script, style, template and the
like), those with the ``hidden`` attribute, and those that a style attribute or
a simple rule of a style sheet (tag, class or id) hides. Of several rules the one holds that
would in a browser: important ones first, then style attributes, ids, classes and tags, then
the last. What is visible inside something invisible shows. Pages are read whole, however long; other columns are ignored. Null html gives null,
empty html an empty text. Repeated rows are read each on its own, and an empty
table gives no rows.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A quote opens a string only at the start of an attribute's value.
VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)"""
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)"
    rf"((?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+{VALUE}?+)?+)*+)>|[^<]+|<",
    re.DOTALL,
)
ATTRIBUTE = re.compile(rf"([^\s/>][^\s/>=]*+)(?:\s*+=\s*+({VALUE}))?")
DISPLAY = re.compile(r"(?i)(?<![\w-])(display|visibility)\s*:\s*([\w-]+)\s*(!\s*important)?")
#: How the rule of a style attribute ranks beside those for ids (3), classes (2) and tags (1).
OWN_STYLE = 4

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noscript".split())
NEVER_SHOWN = frozenset("head script style template title noscript iframe datalist object audio video canvas".split())
#: Parts of a drawing that are not drawn where they stand.
UNDRAWN = frozenset("title desc defs metadata symbol".split())
#: An ordinary screen in pixels, and what else media queries may ask of it.
SCREEN = {"width": 1280, "height": 800}
SCREEN_HAS = frozenset(
    "all|screen|only all|only screen|(orientation:landscape)|(hover:hover)|(hover)|(pointer:fine)|(prefers-color-scheme:light)|(color)".split("|")
)
#: Blocks with a blank line around them, and those that only start a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure fieldset".split())
LINES = frozenset(
    "address article aside body caption dd details dialog div dt figcaption footer form header hgroup hr html legend li "
    "main menu nav option search section summary text tr".split()
)
#: Tags that end an open element, unless one of the elements after them lies between.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "caption", "colgroup"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "body": ({"head"}, set()),
}
ENDS_PARAGRAPH = (SPACED | LINES) - {"option", "text", "tr", "body", "html", "caption"}


class Element:
    """A tag with its attributes, and its texts and elements in order."""

    __slots__ = ("tag", "attributes", "inside", "drawn")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes, self.inside, self.drawn = tag, attributes, [], True

    def attribute(self, name: str) -> str | None:
        if name in self.attributes.lower():
            for key, value in ATTRIBUTE.findall(self.attributes):
                if key.lower() == name:
                    return html.unescape(value[1:-1] if value[:1] in {'"', "'"} else value)
        return None


def parse(page: str) -> Element:
    """The tree of a page's elements, below an element without a tag."""
    root = Element("")
    open_elements, at = [root], 0
    held: Counter[str] = Counter()  # open elements by tag
    last_tag = page.rfind(">")

    def close(tags: set[str] | frozenset[str], barriers: set[str]) -> None:
        """End the innermost open element of ``tags`` and all in it, if no barrier is inside it."""
        if not any(map(held.__getitem__, tags)):
            return
        for n in range(len(open_elements) - 1, 0, -1):
            if open_elements[n].tag in tags:
                held.subtract(element.tag for element in open_elements[n:])
                del open_elements[n:]
                return
            if open_elements[n].tag in barriers:
                return

    while at <= last_tag and (found := MARKUP.match(page, at)):
        at = found.end()
        end, tag, attributes = found.groups()
        if tag is None:
            if page[found.start()] != "<" or at - found.start() == 1:
                open_elements[-1].inside.append(html.unescape(found[0]))
            continue
        tag = tag.lower()
        if end:
            close({tag}, set() if tag in {"table", "body", "html"} else {"table"} if tag in {"tr", "tbody", "thead", "tfoot"} else {"td", "th", "table"} - {tag})
            continue
        if tag in ENDS_PARAGRAPH:
            close({"p"}, {"td", "th", "table", "button", "object"})
        if tag in IMPLIED_ENDS:
            close(*IMPLIED_ENDS[tag])
            if tag == "tr":
                close({"tr"}, {"table"})
        element = Element(tag, attributes)
        open_elements[-1].inside.append(element)
        if held["svg"]:
            element.drawn = tag not in UNDRAWN and element.attribute("display") != "none" and element.attribute("visibility") != "hidden"
        if attributes.endswith("/") and (held["svg"] or tag == "svg"):
            continue
        if tag in RAW:
            stop = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.IGNORECASE).search(page, at)
            raw = page[at : stop.start() if stop else len(page)]
            element.inside.append(html.unescape(raw) if tag in {"textarea", "title"} else raw)
            at = stop.end() if stop else len(page)
        elif tag not in VOID:
            open_elements.append(element)
            held[tag] += 1
    open_elements[-1].inside.append(html.unescape(page[at:]))
    return root


class Text:
    """Text under layout: white space collapses, and blocks begin on new lines."""

    def __init__(self) -> None:
        self.lines: list[str] = [""]
        self.indent, self.mark = 0, ""

    def add(self, text: str) -> None:
        words = text.split()
        line = self.lines[-1]
        if not words:
            self.lines[-1] = line + " " if line and not line.endswith(" ") else line
            return
        if not line:
            line, self.mark = " " * max(self.indent - len(self.mark), 0) + self.mark, ""
        elif text[0].isspace() and not line.endswith(" "):
            line += " "
        self.lines[-1] = line + " ".join(words) + " " * text[-1].isspace()

    def add_lines(self, lines: list[str]) -> None:
        """Lines whose white space stays as it is."""
        for line in lines:
            self.new_line()
            self.lines[-1] = " " * self.indent + line
            self.lines.append("")

    def new_line(self, blank: bool = False) -> None:
        if self.lines[-1]:
            self.lines.append("")
        if blank and len(self.lines) > 1 and self.lines[-2]:
            self.lines.append("")

    def result(self) -> list[str]:
        lines = [line.rstrip() for line in self.lines]
        while lines and not lines[-1]:
            lines.pop()
        return lines


def spans(cell: Element) -> tuple[int, int]:
    """How many columns and rows a table cell takes."""
    across, down = (re.match(r"\s*(\d{1,5})", cell.attribute(name) or "") for name in ("colspan", "rowspan"))
    rows = int(down[1]) if down else 1
    return min(max(int(across[1]), 1), 1000) if across else 1, rows or 1 << 16  # no rows: all that follow


def aligned(rows: list[list[tuple[list[str], int, int]]]) -> list[str]:
    """Table rows with their cells in columns; a cell is a list of lines and how many columns and rows it takes."""
    placed, taken, widths = [], {}, Counter()
    for row in rows:
        column, cells, below = 0, [], {c: n - 1 for c, n in taken.items() if n > 1}
        for lines, across, down in row:
            while column in taken:
                column += 1
            cells.append((column, across, lines))
            if across == 1:
                widths[column] = max(widths[column], *map(len, lines), 0)
            below |= {c: down - 1 for c in range(column, column + across) if down > 1}
            column += across
        placed.append(cells)
        taken = below
    gaps = {column: 2 for cells in placed for column, _, _ in cells}  # none after a column in which no cell starts
    for column, across, lines in sorted((cell for cells in placed for cell in cells if cell[1] > 1), key=lambda cell: cell[1]):
        held = sum(widths[c] + gaps.get(c, 0) for c in range(column, column + across)) - 2
        widths[column + across - 1] += max(max(map(len, lines), default=0) - held, 0)
    starts = list(accumulate((widths[c] + gaps.get(c, 0) for c in range(max(gaps, default=0))), initial=0))
    out = []
    for cells in placed:
        for k in range(max((len(lines) for _, _, lines in cells), default=0)):
            line = ""
            for column, _, lines in cells:
                if k < len(lines) and lines[k]:
                    line = line.ljust(starts[column]) + lines[k]
            out.append(line.rstrip())
    return out


def on_screen(media: str) -> bool:
    """Whether one of the media queries in ``media`` holds on an ordinary screen; unknown conditions don't."""

    def holds(condition: str) -> bool:
        limit = re.fullmatch(r"\((?:(min|max)-)?(width|height)(:|<=?|>=?)([\d.]+)(px|r?em)\)", condition.replace(" ", ""))
        if not limit:
            return condition in SCREEN_HAS or condition.replace(" ", "") in SCREEN_HAS
        bound, side, sign, number, unit = limit.groups()
        size = float(number) * (1 if unit == "px" else 16)
        return SCREEN[side] >= size if bound == "min" or sign[0] == ">" else SCREEN[side] <= size if bound or sign[0] == "<" else SCREEN[side] == size

    queries = [" ".join(query.split()) for query in media.lower().split(",")]
    return not media.strip() or any(
        query.startswith("not ") != all(map(holds, query.removeprefix("not ").split(" and "))) for query in queries
    )


def _applies(start: str) -> bool:
    """Whether the rules in a style sheet's block count, by what stands before the block."""
    if not start.startswith("@"):
        return True
    kind, condition = re.match(r"@([\w-]*)(.*)", start, re.DOTALL).groups()
    return on_screen(condition) if kind.lower() == "media" else kind == "layer" or kind == "supports" and "not" not in condition


#: Whether something hides an element, after what decides between several such rules: importance, kind of selector and place.
Rule = tuple[bool, int, int, bool]


def _rules(style: str, rank: int, place: int) -> dict[str, Rule]:
    """What a list of declarations says about ``display`` and ``visibility``."""
    found: dict[str, Rule] = {}
    for kind, value, important in DISPLAY.findall(style):
        rule = (bool(important), rank, place, value.lower() in {"none", "hidden", "collapse"})
        if kind.lower() not in found or rule[0] >= found[kind.lower()][0]:  # the last one holds, unless an earlier one is important
            found[kind.lower()] = rule
    return found


def _sheet_rules(root: Element) -> dict[str, dict[str, Rule]]:
    """What the page's style sheets say on a screen, by tag, class (with a dot) and id (with a number sign)."""
    named: dict[str, dict[str, Rule]] = {}
    waiting, place = [root], 0
    while waiting:
        element = waiting.pop()
        if element.tag == "style" and on_screen(element.attribute("media") or ""):
            sheet = re.sub(r"(?s)/\*.*?(?:\*/|\Z)|<!--|-->", " ", "".join(part for part in element.inside if isinstance(part, str)))
            parts, blocks = re.split(r"([{}])", sheet), []
            for text, mark in zip(parts[::2], parts[1::2]):
                if mark == "{":
                    start = text.rpartition(";")[2].strip()
                    inside = not blocks or blocks[-1][1] and blocks[-1][0].startswith("@")
                    blocks.append((start, inside and _applies(start)))
                elif blocks:
                    selectors, counts = blocks.pop()
                    for name in map(str.strip, selectors.split(",") if counts else ()):
                        if re.fullmatch(r"[.#]?[\w-]+", name):
                            place += 1
                            for kind, rule in _rules(text, {"#": 3, ".": 2}.get(name[0], 1), place).items():
                                own = named.setdefault(name if name[0] in ".#" else name.lower(), {})
                                own[kind] = max(own.get(kind, rule), rule)
        waiting += [child for child in reversed(element.inside) if isinstance(child, Element)]
    return named


def visible_text(page: str | None) -> str | None:
    """The text that a reader of ``page`` would see."""
    if page is None:
        return None
    root = parse(page)
    sheet = _sheet_rules(root) if re.search("(?i)<style", page) else {}

    def visible(element: Element, inherited: bool) -> bool | None:
        """Whether texts directly in ``element`` are visible; None if nothing in it is displayed."""
        if not element.drawn or element.tag in NEVER_SHOWN:
            return None
        rules = [sheet[element.tag]] if element.tag in sheet else []
        if element.attributes:
            if sheet:
                names = ["." + c for c in (element.attribute("class") or "").split()] + [f"#{element.attribute('id')}"]
                rules += [sheet[name] for name in names if name in sheet]
            rules.append(_rules(element.attribute("style") or "", OWN_STYLE, 0))
            if element.attribute("hidden") is not None:
                rules.append({"display": (False, 0, 0, True)})
        if max((r["display"] for r in rules if "display" in r), default=(False,))[-1]:
            return None
        own = max((r["visibility"] for r in rules if "visibility" in r), default=None)
        return inherited if own is None else not own[-1]

    texts, tables, lists = [Text()], [], []
    steps: list[tuple[bool, Element | str, bool]] = [(True, root, True)]
    while steps:
        entering, node, shows = steps.pop()
        text = texts[-1]
        if isinstance(node, str):
            if shows:
                text.add(node)
            continue
        tag = node.tag
        if entering:
            shows = visible(node, shows)
            if shows is None:
                continue
            if tag in {"td", "th"} and tables:
                texts.append(Text())
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in SPACED or tag in LINES:
                text.new_line(tag in SPACED and not (lists and tag in {"ul", "ol"}))
            if tag == "br":
                text.lines.append("")
            elif tag == "table":
                tables.append([])
            elif tag in {"ul", "ol", "menu"}:
                lists.append(0 if tag == "ol" else None)
                text.indent += 2 if tag != "ol" else 3
            elif tag in {"dd", "blockquote"}:
                text.indent += 2
            elif tag == "li" and lists:
                lists[-1] = lists[-1] if lists[-1] is None else lists[-1] + 1
                text.mark = "- " if lists[-1] is None else f"{lists[-1]}. "
            elif tag == "img" and shows:
                text.add(node.attribute("alt") or "")
            elif tag == "pre":
                text.add_lines(_all_text(node, shows, visible).strip("\n").split("\n"))
                text.new_line(blank=True)
                continue
            steps.append((False, node, shows))
            steps += [(True, child, shows) for child in reversed(node.inside)]
            continue
        if tag in {"td", "th"} and tables:
            cell = texts.pop().result()
            if not tables[-1]:
                tables[-1].append([])
            tables[-1][-1].append((cell, *spans(node)))
            continue
        if tag == "table":
            text.add_lines(aligned(tables.pop()))
        elif tag in {"ul", "ol", "menu"}:
            text.indent -= 2 if tag != "ol" else 3
            lists.pop()
        elif tag in {"dd", "blockquote"}:
            text.indent -= 2
        elif tag == "li":
            text.mark = ""
        if tag in SPACED or tag in LINES:
            text.new_line(tag in SPACED and not (lists and tag in {"ul", "ol"}))
    return "\n".join(texts[0].result()).lstrip("\n")


def _all_text(element: Element, shows: bool, visible: Callable[[Element, bool], bool | None]) -> str:
    """Every visible text below ``element``, with its white space."""
    parts, waiting = [], [(node, shows) for node in reversed(element.inside)]
    while waiting:
        node, shows = waiting.pop()
        if isinstance(node, str):
            parts.append(node if shows else "")
        elif node.tag == "br":
            parts.append("\n")
        elif (inner := visible(node, shows)) is not None:
            waiting += [(child, inner) for child in reversed(node.inside)]
    return "".join(parts)


def text_of_html(page: Column) -> Column:
    @F.arrow_udf("string")
    def render(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([visible_text(one.as_py()) for one in batch], pa.string())

    return render(page)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page of ``folder``."""
    return spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", text_of_html(F.col("html")).alias("text"))
