"""A small, tolerant HTML tree and the selector forms the extraction jobs use.

Runs inside Spark tasks (``mapInArrow``), one document at a time, on the
standard library's ``html.parser``. It understands void and unclosed
tags, entities and script text, and matches selectors made of tag names,
``.class``, ``#id``, ``[attr]``, ``[attr="v"]``, ``[attr^="v"]`` and the
descendant combinator.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW_TEXT = frozenset(("script", "style", "template"))

# Open elements that a new start tag closes implicitly (the outermost one
# found, with everything inside it), and the elements that stop the search.
_AUTO_CLOSE = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "p": ({"p"}, {"div", "section", "article", "td", "th", "li", "body"}),
    "option": ({"option"}, {"select"}),
    "tr": ({"tr", "td", "th"}, {"table", "thead", "tbody", "tfoot"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
}


class Node:
    """An element: tag, attributes, parent and children (nodes or text)."""

    __slots__ = ("tag", "attrs", "parent", "children", "classes", "_flat")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.parent = parent
        self.children: list = []
        self.classes = frozenset((attrs.get("class") or "").split())
        self._flat = None

    def elements(self) -> list["Node"]:
        """Descendant elements in document order (computed once per node)."""
        if self._flat is None:
            flat = []
            stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
            while stack:
                node = stack.pop()
                flat.append(node)
                stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))
            self._flat = flat
        return self._flat

    def strings(self, skip=None):
        """Descendant text nodes in document order, outside raw-text elements.

        ``skip(node)`` may exclude whole subtrees.
        """
        stack = [self]
        out = []
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                out.append(item)
                continue
            if item is not self and (item.tag in RAW_TEXT or (skip is not None and skip(item))):
                continue
            stack.extend(reversed(item.children))
        return out

    def text(self) -> str:
        """Text nodes stripped one by one and joined with nothing between."""
        return "".join(s.strip() for s in self.strings())

    def full_text(self) -> str:
        """All text joined as it is, stripped at the ends only."""
        return "".join(self.strings()).strip()

    def select(self, selector: str) -> list["Node"]:
        return select(self, selector)

    def select_one(self, selector: str) -> "Node | None":
        found = select(self, selector)
        return found[0] if found else None


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack = [self.root]

    def _close_implied(self, tag: str) -> None:
        """Close the outermost open element the new tag ends, up to its container."""
        rule = _AUTO_CLOSE.get(tag)
        if rule is None:
            return
        closes, stops = rule
        cut = None
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t in stops:
                break
            if t in closes:
                cut = i
        if cut is not None:
            del self.stack[cut:]

    def handle_starttag(self, tag, attrs):
        self._close_implied(tag)
        parent = self.stack[-1]
        node = Node(tag, {k: ("" if v is None else v) for k, v in attrs}, parent)
        parent.children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self._close_implied(tag)
        parent = self.stack[-1]
        parent.children.append(Node(tag, {k: ("" if v is None else v) for k, v in attrs}, parent))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str | None) -> Node:
    """The document tree of ``html`` (empty for null input)."""
    builder = _Builder()
    if html:
        builder.feed(html)
        builder.close()
    return builder.root


# ------------------------------------------------------------- selectors

_TOKEN = re.compile(
    r"""(?P<tag>[a-zA-Z][\w-]*)|\.(?P<cls>[\w-]+)|\#(?P<id>[\w-]+)"""
    r"""|\[(?P<attr>[\w-]+)(?:(?P<op>\^?=)["']?(?P<val>[^"'\]]*)["']?)?\]"""
)


def _compile_compound(text: str):
    tests = []
    pos = 0
    while pos < len(text):
        m = _TOKEN.match(text, pos)
        if m is None:
            raise ValueError(f"unsupported selector: {text!r}")
        pos = m.end()
        if m.group("tag"):
            t = m.group("tag").lower()
            tests.append(lambda n, t=t: n.tag == t)
        elif m.group("cls"):
            c = m.group("cls")
            tests.append(lambda n, c=c: c in n.classes)
        elif m.group("id"):
            i = m.group("id")
            tests.append(lambda n, i=i: n.attrs.get("id") == i)
        else:
            a, op, v = m.group("attr"), m.group("op"), m.group("val")
            if op is None:
                tests.append(lambda n, a=a: a in n.attrs)
            elif op == "=":
                tests.append(lambda n, a=a, v=v: n.attrs.get(a) == v)
            else:
                tests.append(lambda n, a=a, v=v: a in n.attrs and n.attrs[a].startswith(v))
    return lambda n: all(t(n) for t in tests)


_CACHE: dict = {}


def _compile(selector: str):
    parts = _CACHE.get(selector)
    if parts is None:
        parts = [_compile_compound(p) for p in selector.split()]
        _CACHE[selector] = parts
    return parts


def _matches(node: Node, parts) -> bool:
    if not parts[-1](node):
        return False
    i = len(parts) - 2
    anc = node.parent
    while i >= 0 and anc is not None:
        if parts[i](anc):
            i -= 1
        anc = anc.parent
    return i < 0


def select(scope: Node, selector: str) -> list[Node]:
    """Descendants of ``scope`` matching ``selector``, in document order.

    As in CSS, the ancestors named by the selector may lie outside ``scope``.
    """
    parts = _compile(selector)
    return [n for n in scope.elements() if _matches(n, parts)]
