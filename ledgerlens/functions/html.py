"""Field extraction from stored data-dictionary pages (standard-library parser).

Pages are parsed into a small element tree that tolerates omitted end tags
(``</td>``, ``</tr>``) and an absent ``tbody``, the two forms stored pages
come in.  Element text includes descendants with entities decoded and
Unicode white space stripped at both ends.  These helpers run per page inside
Spark tasks; Spark distributes the pages.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

from pyspark.cloudpickle import register_pickle_by_value

_VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
                   "source", "track", "wbr"))
_SECTIONS = frozenset(("tbody", "thead", "tfoot"))


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def iter(self, tag: str | None = None):
        """Descendant elements in document order, optionally of one tag."""
        waiting = self.children[::-1]
        while waiting:
            child = waiting.pop()
            if isinstance(child, Element):
                if tag is None or child.tag == tag:
                    yield child
                waiting.extend(reversed(child.children))

    def find(self, tag: str, attr: str | None = None) -> "Element | None":
        for el in self.iter(tag):
            if attr is None or el.attrs.get(attr) is not None:
                return el
        return None

    def child_elements(self, tag: str) -> list["Element"]:
        return [c for c in self.children if isinstance(c, Element) and c.tag == tag]

    def text(self) -> str:
        return _ordered_text(self)


def _ordered_text(el: Element) -> str:
    out: list[str] = []
    waiting: list = [el]
    while waiting:
        node = waiting.pop()
        if isinstance(node, Element):
            waiting.extend(reversed(node.children))
        else:
            out.append(node)
    return "".join(out).strip()


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.current = self.root

    def _close_nearest(self, targets: frozenset | set, stops: frozenset | set) -> None:
        node = self.current
        while node is not None and node is not self.root:
            if node.tag in targets:
                self.current = node.parent
                return
            if node.tag in stops:
                return
            node = node.parent

    def handle_starttag(self, tag, attrs):
        if tag in ("td", "th"):
            self._close_nearest({"td", "th"}, {"tr", "table"})
        elif tag == "tr":
            self._close_nearest({"tr"}, {"table"} | _SECTIONS)
        elif tag in _SECTIONS:
            node = self.current
            while node is not None and node is not self.root and node.tag != "table":
                node = node.parent
            if node is not None and node is not self.root:
                self.current = node
        element = Element(tag, dict(attrs), self.current)
        self.current.children.append(element)
        if tag not in _VOID:
            self.current = element

    def handle_startendtag(self, tag, attrs):
        self.current.children.append(Element(tag, dict(attrs), self.current))

    def handle_endtag(self, tag):
        node = self.current
        while node is not None and node is not self.root:
            if node.tag == tag:
                self.current = node.parent
                return
            if tag in ("tr", "td", "th") and node.tag == "table":
                return
            node = node.parent

    def handle_data(self, data):
        self.current.children.append(data)


def parse(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def table_rows(table: Element) -> list[Element]:
    """Rows of a table itself, directly or inside tbody/thead/tfoot."""
    rows = []
    for child in table.children:
        if isinstance(child, Element):
            if child.tag == "tr":
                rows.append(child)
            elif child.tag in _SECTIONS:
                rows.extend(child.child_elements("tr"))
    return rows


def index_entries(doc: Element) -> list[tuple[str, str]]:
    """(table name, href) per table row with bold text and a link, in document order."""
    out = []
    for row in doc.iter("tr"):
        bold = row.find("b")
        link = row.find("a", "href")
        if bold is None or link is None:
            continue
        name = _ordered_text(bold)
        if name:
            out.append((name, link.attrs["href"]))
    return out


def definition(doc: Element) -> str | None:
    """Text of cell 2 (td) of row 2 of the second table directly under body."""
    body = doc.find("body")
    scope = body if body is not None else doc
    tables = scope.child_elements("table")
    if len(tables) < 2:
        return None
    rows = table_rows(tables[1])
    if len(rows) < 2:
        return None
    cells = rows[1].child_elements("td")
    return _ordered_text(cells[1]) if len(cells) >= 2 else None


# Cell (0-based td index) of each field of a column-grid row.
GRID_FIELDS = (("column_name", 0), ("data_type", 2), ("nullable", 3), ("col_description", 4))


def grid_rows(doc: Element) -> list[dict]:
    """Fields of every row but the first of the fourth table in document order."""
    tables = list(doc.iter("table"))
    if len(tables) < 4:
        return []
    out = []
    for position, row in enumerate(list(tables[3].iter("tr"))[1:], start=1):
        cells = list(row.iter("td"))
        fields = {"position": position}
        for name, index in GRID_FIELDS:
            fields[name] = _ordered_text(cells[index]) if index < len(cells) else None
        out.append(fields)
    return out


# Python workers receive this module by value, so executors need no install.
register_pickle_by_value(sys.modules[__name__])
