"""Per-page listing extraction from stored HTML, run inside Spark tasks.

A small element tree is built with the standard library's ``html.parser``
the way a forgiving HTML reader builds it: void elements close at once, an
end tag closes the most recent open element of that name (and everything
opened inside it), an unmatched end tag is ignored, and elements left open
close at the end. Text of ``script`` and ``style`` elements and comments
never counts as text.

Two extraction rules read that tree:

* table layout: every ``tr`` under a ``table`` whose class list holds the
  token ``tb``, with at least four ``td`` descendants, the first holding an
  ``a``;
* card layout: every ``li`` (nested ones included) whose class attribute
  contains ``item``, with a title element (first ``h2``/``h3`` or element
  whose class contains ``title``) and an ``a``.

Text is entities decoded, each text fragment stripped, fragments joined with
no separator: ``Senior <b>Dev</b>`` reads ``SeniorDev``.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID_ELEMENTS = frozenset([
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link",
    "menuitem", "meta", "param", "source", "track", "wbr",
    "basefont", "bgsound", "command", "frame", "image", "isindex", "nextid", "spacer",
])
# Elements whose strings never count as text of an enclosing element.
NON_TEXT_ELEMENTS = frozenset(["script", "style", "template", "rt", "rp"])


_BOUNDARY = object()


class Element:
    """An element and what is in it; without a link upwards, so a tree is freed as soon as it is no longer used."""

    __slots__ = ("tag", "attrs", "children", "in_tb_table")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.in_tb_table = parent is not None and (
            parent.in_tb_table or (parent.tag == "table" and "tb" in parent.classes()))

    def iter(self):
        """Descendant elements in document order (not the element itself)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))

    def find(self, predicate):
        for node in self.iter():
            if predicate(node):
                return node
        return None

    def text(self) -> str:
        """Entities decoded, fragments stripped, joined with no separator."""
        parts = []
        stack = [self]
        while stack:
            node = stack.pop()
            if node is _BOUNDARY:
                continue
            if isinstance(node, str):
                stripped = node.strip()
                if stripped:
                    parts.append(stripped)
            elif node.tag not in NON_TEXT_ELEMENTS:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def class_text(self) -> str:
        return " ".join(self.classes())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        attributes = {}
        for name, value in attrs:
            attributes[name] = value if value is not None else ""  # last one wins
        node = Element(tag, attributes, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID_ELEMENTS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        # Adjacent runs form one string; script and style content is kept
        # under its element, which Element.text skips.
        children = self.stack[-1].children
        if children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)

    def parse_marked_section(self, i, report=1):
        # Unknown sections such as <![foo[x]]> are comments, not errors.
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def _boundary(self, *_):
        # Comments and declarations are not text but separate the strings
        # around them.
        self.stack[-1].children.append(_BOUNDARY)

    handle_comment = handle_decl = handle_pi = unknown_decl = _boundary


def parse(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


VACANCY_ID = re.compile(r"VacancyID=(\d+)")
AD_ID = re.compile(r"-(\d+)\.html")


def _absolute(href: str, host: str) -> str:
    return host + href if href.startswith("/") else href


def table_rows(html: str, host: str) -> list[tuple]:
    """Records of a table-layout page: (ordinal, source_job_id, title, company, job_url)."""
    root = parse(html)
    rows = [node for node in root.iter() if node.tag == "tr" and node.in_tb_table]
    out = []
    for tr in rows:
        cells = [n for n in tr.iter() if n.tag == "td"]
        if len(cells) < 4:
            continue
        link = cells[0].find(lambda n: n.tag == "a")
        if link is None:
            continue
        href = link.attrs.get("href", "")
        match = VACANCY_ID.search(href)
        out.append((len(out), match.group(1) if match else "", link.text(), cells[1].text(),
                    _absolute(href, host)))
    return out


def _is_title(node: Element) -> bool:
    return node.tag in ("h2", "h3") or "title" in node.class_text()


def card_rows(html: str, host: str) -> list[tuple]:
    """Records of a card-layout page: (ordinal, source_job_id, title, location, job_url)."""
    root = parse(html)
    out = []
    for li in root.iter():
        if li.tag != "li" or "item" not in li.class_text():
            continue
        title = li.find(_is_title)
        link = li.find(lambda n: n.tag == "a")
        if title is None or link is None:
            continue
        location = li.find(lambda n: "location" in n.class_text())
        href = link.attrs.get("href", "")
        match = AD_ID.search(href)
        out.append((len(out), match.group(1) if match else href, title.text(),
                    location.text() if location is not None else "", _absolute(href, host)))
    return out
