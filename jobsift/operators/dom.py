"""Per-page DOM helper used inside the extraction pass.

Pages are not well-formed XML (unclosed tags, ``"</p>"`` inside scripts), so
Spark's XML functions cannot read them.  This module builds a light element
tree with the standard library's ``html.parser`` and answers the few selector
forms the site layouts need: tag, ``#id``, ``.class``, ``[attr='v']``,
``[attr*='v']``, their combinations, the descendant combinator and comma
groups.  Text extraction skips comments, scripts and styles.

The page keeps an index of its elements by tag, id, class and attribute, filled while the
tree is built, so a selector looks only at the elements that its rarest part names.

Tree rules: void elements hold no children; an end tag closes the nearest
open element of that name (and everything opened inside it); a stray end tag
is ignored.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
        "param", "source", "track", "wbr", "keygen", "command", "basefont", "frame", "isindex"}
# Text under these elements is not page text.
HIDDEN_TEXT = {"script", "style"}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent", "place")

    def __init__(self, tag: str, attrs: dict[str, str], parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []      # Node or str (text) items
        self.parent = parent
        self.place = 0                # in document order

    def child_elements(self):
        return [c for c in self.children if isinstance(c, Node)]

    # -- text --------------------------------------------------------------
    def strings(self):
        """Page text nodes under this element, in order, however deep."""
        pending: list = [self]
        while pending:
            item = pending.pop()
            if isinstance(item, str):
                yield item
            elif item.tag not in HIDDEN_TEXT:
                pending.extend(reversed(item.children))

    def raw_text(self) -> str:
        """All character data directly inside (for script bodies)."""
        return "".join(c for c in self.children if isinstance(c, str))

    def text(self, sep: str = "") -> str:
        """Stripped text nodes joined by ``sep``, empty ones left out."""
        return sep.join(s for s in (t.strip() for t in self.strings()) if s)


class Page(Node):
    """The root of a page; ``index`` lists its elements, in order, by what selectors ask for."""

    __slots__ = ("index", "size")

    def __init__(self):
        super().__init__("#document", {}, None)
        self.index: dict[tuple[str, str | None], list[Node]] = {}
        self.size = 0

    def add(self, node: Node):
        self.size += 1
        node.place = self.size
        keys = {("tag", node.tag), *(("has", name) for name in node.attrs),
                *(("class", name) for name in node.attrs.get("class", "").split())}
        if "id" in node.attrs:
            keys.add(("id", node.attrs["id"]))
        for key in keys:
            self.index.setdefault(key, []).append(node)


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Page()
        self.open: list[Node] = [self.root]

    def _begin(self, tag, attrs) -> Node:
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.open[-1])
        self.open[-1].children.append(node)
        self.root.add(node)
        return node

    def handle_starttag(self, tag, attrs):
        node = self._begin(tag, attrs)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self._begin(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse(html: str) -> Page:
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return builder.root


# ---------------------------------------------------------------- selectors

_SIMPLE = re.compile(
    r"(?P<tag>[a-zA-Z][\w-]*)?"
    r"(?P<rest>(?:#[\w-]+|\.[\w-]+|\[[\w-]+(?:[*]?=(?:'[^']*'|\"[^\"]*\"|[^\]]*))?\])*)$")
_PART = re.compile(r"#([\w-]+)|\.([\w-]+)|\[([\w-]+)(?:([*]?=)(?:'([^']*)'|\"([^\"]*)\"|([^\]]*)))?\]")


def _compile_simple(text: str):
    m = _SIMPLE.match(text)
    if not m:
        raise ValueError(f"unsupported selector: {text!r}")
    tag = (m.group("tag") or "").lower() or None
    tests = []
    for p in _PART.finditer(m.group("rest")):
        if p.group(1):
            tests.append(("eq", "id", p.group(1)))
        elif p.group(2):
            tests.append(("class", "class", p.group(2)))
        else:
            value = next((v for v in p.group(5, 6, 7) if v is not None), None)
            op = {"=": "eq", "*=": "contains", None: "has"}[p.group(4)]
            tests.append((op, p.group(3).lower(), value))
    return tag, tests


def _keys(simple) -> list[tuple[str, str | None]]:
    """The lists of a page's index that hold every element a simple selector matches."""
    tag, tests = simple
    keys = [("tag", tag)] if tag else []
    for op, name, value in tests:
        keys.append((name, value) if op == "class" or (op, name) == ("eq", "id") else ("has", name))
    return keys


def _matches(node: Node, simple) -> bool:
    tag, tests = simple
    if tag is not None and node.tag != tag:
        return False
    for op, name, value in tests:
        have = node.attrs.get(name)
        if have is None:
            return False
        if op == "eq" and have != value:
            return False
        if op == "contains" and (not value or value not in have):
            return False
        if op == "class" and value not in have.split():
            return False
    return True


class Selector:
    """A comma group of descendant chains of simple selectors."""

    def __init__(self, text: str):
        chains = [[_compile_simple(s) for s in part.split()] for part in text.split(",") if part.strip()]
        self.chains = [(chain, _keys(chain[-1])) for chain in chains]

    def _chain_matches(self, node: Node, chain) -> bool:
        if not _matches(node, chain[-1]):
            return False
        i = len(chain) - 2
        anc = node.parent
        while i >= 0 and anc is not None:
            if anc.tag != "#document" and _matches(anc, chain[i]):
                i -= 1
            anc = anc.parent
        return i < 0

    def select(self, page: Page) -> list[Node]:
        """The elements that match, in document order."""
        found = {}
        for chain, keys in self.chains:
            named = min((page.index.get(k, ()) for k in keys), key=len)
            found.update((n.place, n) for n in named if self._chain_matches(n, chain))
        return [found[place] for place in sorted(found)]

    def select_one(self, page: Page) -> Node | None:
        firsts = []
        for chain, keys in self.chains:
            named = min((page.index.get(k, ()) for k in keys), key=len)
            firsts.append(next((n for n in named if self._chain_matches(n, chain)), None))
        return min(filter(None, firsts), key=lambda n: n.place, default=None)


_CACHE: dict[str, Selector] = {}


def selector(text: str) -> Selector:
    found = _CACHE.get(text)
    if found is None:
        found = _CACHE[text] = Selector(text)
    return found


def first_text(root: Page, selectors: list[str]) -> str | None:
    """Text of the first element of the first selector that yields text;
    each selector looks only at its first match."""
    for sel in selectors:
        node = selector(sel).select_one(root)
        if node is not None:
            t = node.text()
            if t:
                return t
    return None
