"""Small HTML tree helper used inside Arrow batches.

Saved pages are HTML, not XML: tags are left open, ``</html>`` is missing,
scripts contain markup-looking strings and entities appear in text and
attributes.  Spark has no HTML reader, so each page is tokenised with the
standard library's ``html.parser`` and folded into a minimal element tree
with the usual forgiving rules:

* void elements (``img``, ``meta``, ``input`` ...) never take children;
* an end tag closes the most recent open element of the same name together
  with everything opened after it, and is ignored when no such element is
  open;
* the bodies of ``script``, ``style`` and ``template`` are raw text: their
  markup is not parsed and their text is not part of an element's text;
* entities are decoded in text and in attribute values.

The functions here only extract what the listing jobs select on; all
grouping, joining and ordering happens in Spark.
"""

from __future__ import annotations

from html.parser import HTMLParser

# Elements that never have content (HTML void elements plus obsolete ones).
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr "
    "basefont bgsound command frame image isindex keygen menuitem nextid spacer".split()
)
# Elements whose body is raw text rather than markup or visible text.
RAW_TEXT_ELEMENTS = frozenset(("script", "style", "template"))


class Comment(str):
    """A comment node: kept in the tree so it counts as a child, never as text."""


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def get(self, name: str) -> str | None:
        return self.attrs.get(name)

    def has_class_token(self, token: str) -> bool:
        cls = self.attrs.get("class")
        return cls is not None and token in cls.split()

    def iter_elements(self):
        """Descendant elements in document order (self excluded)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            el = stack.pop()
            yield el
            kids = [c for c in el.children if isinstance(c, Element)]
            stack.extend(reversed(kids))

    def find(self, pred):
        for el in self.iter_elements():
            if pred(el):
                return el
        return None

    def find_all(self, pred):
        return [el for el in self.iter_elements() if pred(el)]

    def text_nodes(self):
        """Visible text nodes below this element, in document order."""
        out = []
        stack = [iter(self.children)]
        while stack:
            for node in stack[-1]:
                if isinstance(node, Element):
                    if node.tag not in RAW_TEXT_ELEMENTS:
                        stack.append(iter(node.children))
                        break
                elif not isinstance(node, Comment):
                    out.append(node)
            else:
                stack.pop()
        return out

    def text(self) -> str:
        return "".join(self.text_nodes())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]

    def _attach(self, tag, attrs):
        parent = self.stack[-1]
        # A repeated attribute keeps its last value; a bare attribute is "".
        el = Element(tag, {k: ("" if v is None else v) for k, v in attrs}, parent)
        parent.children.append(el)
        return el

    def handle_starttag(self, tag, attrs):
        el = self._attach(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self._attach(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        kids = self.stack[-1].children
        if kids and type(kids[-1]) is str:
            kids[-1] = kids[-1] + data
        else:
            kids.append(data)

    def handle_comment(self, data):
        self.stack[-1].children.append(Comment(data))


def parse_html(html: str) -> Element:
    """Build the element tree of one page; never raises on malformed markup."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root
