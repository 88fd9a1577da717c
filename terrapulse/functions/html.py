"""Table rows out of saved web pages, run on the executors page by page.

Spark's XML functions reject ordinary HTML (``<br>`` is never closed), so a
small tree builder on the standard library's ``html.parser`` reads each page.
It repairs the markup the pages use: void elements, and ``tr``/``td``/``th``/
``p``/``li`` elements left unclosed. The extractors are called through
``mapInPandas``, one page per row; nothing leaves the executor but the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd

from terrapulse.functions import ship_with_tasks

# Elements that never have content.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Opening the key closes any open element of the listed kinds, up to a stop element.
_IMPLIED_END = {
    "tr": ({"tr", "td", "th"}, {"table", "tbody", "thead", "tfoot"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"tr", "td", "th", "tbody", "thead", "tfoot"}, {"table"}),
    "thead": ({"tr", "td", "th", "tbody", "thead", "tfoot"}, {"table"}),
    "tfoot": ({"tr", "td", "th", "tbody", "thead", "tfoot"}, {"table"}),
    "li": ({"li"}, {"ul", "ol"}),
    "p": ({"p"}, {"div", "td", "th", "body"}),
}
# Text that is not content.
_SKIPPED = frozenset({"script", "style"})


class Element:
    __slots__ = ("tag", "classes", "children", "parent")

    def __init__(self, tag: str, classes: tuple[str, ...], parent: Element | None):
        self.tag = tag
        self.classes = classes
        self.children: list[Element | str] = []
        self.parent = parent

    def elements(self) -> list[Element]:
        return [c for c in self.children if isinstance(c, Element)]

    def text(self) -> str:
        if self.tag in _SKIPPED:
            return ""
        return "".join(c if isinstance(c, str) else c.text() for c in self.children)

    def iter(self) -> Iterator[Element]:
        """This element and its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.elements()))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.after_comment = False  # a comment ends a text node
        self.root = Element("#document", (), None)
        self.stack = [self.root]

    def _close_implied(self, tag: str) -> None:
        rule = _IMPLIED_END.get(tag)
        if not rule:
            return
        closes, stops = rule
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t in stops:
                return
            if t in closes:
                del self.stack[i:]
                return

    def handle_starttag(self, tag, attrs):
        self._close_implied(tag)
        classes = ()
        for k, v in attrs:
            if k == "class" and v:
                classes = tuple(v.split())
        node = Element(tag, classes, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID_ELEMENTS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_comment(self, data):
        self.after_comment = True

    def handle_data(self, data):
        children = self.stack[-1].children
        parted, self.after_comment = self.after_comment, False
        if children and isinstance(children[-1], str) and not parted:
            children[-1] += data
        else:
            children.append(data)


def parse(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def fragments(cell: Element) -> list[str]:
    """One fragment per direct child node: a text node's text or an element's whole text."""
    return [c if isinstance(c, str) else c.text() for c in cell.children]


def country_table_rows(page: str | Element) -> list[list[list[str]]]:
    """Data rows of ``div.mw-parser-output > table.wikitable`` tables, in document order.

    A row is every ``tr`` in such a table that is not the first element child
    of its parent; it becomes one fragment list per ``td`` child (``th`` cells
    are ignored).
    """
    root = page if isinstance(page, Element) else parse(page)
    rows, seen = [], set()
    for node in root.iter():
        if node.tag != "table" or "wikitable" not in node.classes:
            continue
        parent = node.parent
        if parent is None or parent.tag != "div" or "mw-parser-output" not in parent.classes:
            continue
        for tr in node.iter():
            if tr.tag != "tr" or id(tr) in seen:
                continue
            siblings = tr.parent.elements()
            if siblings and siblings[0] is tr:
                continue
            seen.add(id(tr))
            rows.append([fragments(td) for td in tr.elements() if td.tag == "td"])
    return rows


def _strip(text: str) -> str:
    return text.strip()


def name_list_cells(page: str | Element, column: int = 2) -> list[str]:
    """The stripped text of each ``tr``'s ``column``-th child element in ``table.table tbody``, where that is a ``td``."""
    root = page if isinstance(page, Element) else parse(page)
    names, seen = [], set()
    for table in root.iter():
        if table.tag != "table" or "table" not in table.classes:
            continue
        for tbody in table.iter():
            if tbody.tag != "tbody":
                continue
            for tr in tbody.iter():
                if tr.tag != "tr" or id(tr) in seen:
                    continue
                seen.add(id(tr))
                cells = tr.elements()
                if len(cells) >= column and cells[column - 1].tag == "td":
                    names.append(_strip(cells[column - 1].text()))
    return names


def page_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: (page_id, html) -> (page_id, row_ord, cells, name), with either cells or a name."""
    for batch in batches:
        out = []
        for page_id, html in zip(batch["page_id"], batch["html"]):
            root = parse(html)
            out += [(page_id, i, cells, None) for i, cells in enumerate(country_table_rows(root))]
            out += [(page_id, i, None, name) for i, name in enumerate(name_list_cells(root))]
        rows = pd.DataFrame(out, columns=["page_id", "row_ord", "cells", "name"], dtype="object")
        yield rows.astype({"page_id": "int64", "row_ord": "int32"})


ship_with_tasks(__name__)
