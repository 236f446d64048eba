"""The HTML pass: one Python parse per captured page, emitting the facts extraction needs.

Spark has no HTML parser, so this is the single place where page markup is read in Python. It runs
inside ``mapInArrow`` tasks, one Arrow batch at a time, and returns a compact struct per page; all
rules that decide what those facts mean (classification, validity, which card wins, defaults) are
Spark expressions elsewhere.

The tree is built the way a forgiving parser repairs markup: an end tag closes the most recent open
element of that name and everything opened after it; an end tag with no open element is ignored;
void elements (``img``, ``br`` ...) never hold children; unclosed elements stay open. Element text
is all descendant text with entities decoded, concatenated without separators, leaving out comments
and ``script``/``style`` content. The *sole string* of an element exists only when its content is a
single node, possibly under a chain of single-child elements.

This module imports nothing from the package so that it can be shipped to Python workers by value.
"""

from __future__ import annotations

import bisect
import html as markup
import re
from html.parser import HTMLParser

import pyarrow as pa

# Elements that never hold children.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)

# Ids, classes and card titles of the directory site's pages.
LOCATOR_CLASS = "hospital-locator"
RESULTS_LIST_ID = "hospitalLocatorResultsList"
LISTING_CLASS = "recno-lookup"
ABOVE_MAP_ID = "hospitalLocatorDetailsAboveMap"
BELOW_MAP_ID = "HospitalLocatorDetailsBelowMap"
CARD_BODY_CLASS = "card-body"
SOCIALS_CLASS = "socials1-items"
CARD_CLASS = "card"
CARD_HEADER_CLASS = "card-header"

# Pages turned into facts at a time, which bounds a worker's memory however many pages a batch holds.
PAGES_AT_A_TIME = 64

# Markup in its usual forms: text, end tags, start tags with quoted attributes, the document type and plain comments.
_ATTRIBUTE = r"""[ \t\n]+([a-zA-Z][a-zA-Z-]*)=(?:"([^"&<>]*)"|'([^'&<>]*)')"""
_ATTRIBUTES = re.compile(_ATTRIBUTE)
_USUAL = re.compile(
    r"([^<]+)|</([a-zA-Z][a-zA-Z0-9]*)>"
    rf"|<([a-zA-Z][a-zA-Z0-9]*)((?:{re.sub(r'[(](?![?])', '(?:', _ATTRIBUTE)})*)[ \t\n]*(/?)>"
    r"|<!(?:doctype|DOCTYPE) html>|<!--([^<>-]*)-->"
)
# Elements whose content is text up to their own end tag, and those among them that are left to the library's parser.
_TEXT_ONLY = frozenset(("script", "style", "title"))
_UNUSUAL = frozenset(("textarea", "iframe", "noembed", "noframes", "noscript", "xmp", "plaintext"))


class _Comment(str):
    """A comment node: counts as a child, never as text."""


class _RawText(str):
    """Script or style content: counts as a child, never as text."""


class _Node:
    __slots__ = ("tag", "attrs", "children", "order", "classes")

    def __init__(self, tag, attrs, order):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.order = order
        cls = attrs.get("class")
        self.classes = cls.split() if cls else ()

    def text(self):
        return "".join(_iter_text(self))

    def sole_string(self):
        node = self
        while True:
            if len(node.children) != 1:
                return None
            child = node.children[0]
            if isinstance(child, _Node):
                node = child
            else:
                return str(child)

    def descendants(self):
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, _Node):
                yield node
                stack.extend(reversed(node.children))


def _iter_text(node):
    stack = list(reversed(node.children))
    while stack:
        child = stack.pop()
        if isinstance(child, _Node):
            stack.extend(reversed(child.children))
        elif type(child) is str:
            yield child


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {}, 0)
        self.stack = [self.root]
        self.open_counts = {}
        self.count = 0
        self.elements = []
        self.in_text = False  # whether the last event was text of the same node

    def read_usual(self, page):
        """Build the tree of a page whose markup has the usual forms only, several times faster than ``feed``. False if
        it has others; the tree is of no use then."""
        at, inside = 0, None
        for found in _USUAL.finditer(page):
            if found.start() != at:
                return False
            at = found.end()
            text, end, tag, attrs, closed, comment = found.groups()
            if text is not None:
                self.handle_data(markup.unescape(text) if "&" in text and inside in (None, "title") else text)
            elif end is not None:
                end = end.lower()
                if inside not in (None, end):
                    return False
                inside = None
                self.handle_endtag(end)
            elif inside is not None:
                return False
            elif tag is not None:
                tag = tag.lower()
                pairs = [(name.lower(), a or b) for name, a, b in _ATTRIBUTES.findall(attrs)] if attrs else ()
                if tag in _UNUSUAL or closed and tag in _TEXT_ONLY:
                    return False
                if closed:
                    self.handle_startendtag(tag, pairs)
                else:
                    self.handle_starttag(tag, pairs)
                    inside = tag if tag in _TEXT_ONLY else None
            elif comment is not None:
                self.handle_comment(comment)
        return at == len(page) and inside is None

    def _push(self, tag, attrs):
        self.in_text = False
        self.count += 1
        node = _Node(tag, dict((k, v if v is not None else "") for k, v in attrs), self.count)
        self.stack[-1].children.append(node)
        self.elements.append(node)
        return node

    def handle_starttag(self, tag, attrs):
        node = self._push(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.stack.append(node)
            self.open_counts[tag] = self.open_counts.get(tag, 0) + 1

    def handle_startendtag(self, tag, attrs):
        self._push(tag, attrs)

    def handle_endtag(self, tag):
        self.in_text = False
        if not self.open_counts.get(tag):
            return
        while len(self.stack) > 1:
            node = self.stack.pop()
            self.open_counts[node.tag] -= 1
            if node.tag == tag:
                break

    def handle_data(self, data):
        parent = self.stack[-1]
        if parent.tag in ("script", "style"):
            parent.children.append(_RawText(data))
        elif self.in_text:  # the parser delivers text around a bare "<" in pieces
            parent.children[-1] += data
        else:
            parent.children.append(data)
            self.in_text = True

    def parse_marked_section(self, i, report=1):
        """Sections other than CDATA and the like are comments, as in browsers."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def handle_comment(self, data):
        self.in_text = False
        self.stack[-1].children.append(_Comment(data))


def _parse(html):
    builder = _TreeBuilder()
    if not builder.read_usual(html):
        builder = _TreeBuilder()
        builder.feed(html)
        builder.close()
    return builder


def links_of_names(names, links):
    """For each name, stripped, the position (from 1) of the first link text that contains it, or None.

    Links are indexed by their three-letter pieces. A name can only be in the links that its rarest piece leads to, so a long
    list isn't read again for every name. Names of one or two letters are looked up in all links.
    """
    holders = {}
    for i, text in enumerate(links):
        for piece in {text[j:j + 3] for j in range(len(text) - 2)} if text else ():
            holders.setdefault(piece, []).append(i)
    found = {}
    for name in {n.strip() for n in names}:
        pieces = [holders.get(name[j:j + 3], ()) for j in range(len(name) - 2)]
        candidates = min(pieces, key=len) if pieces else range(len(links))
        found[name] = next((i + 1 for i in candidates if links[i] is not None and name in links[i]), None)
    return [found[n.strip()] for n in names]


def _first(nodes, pred):
    for node in nodes:
        if pred(node):
            return node
    return None


def _first_at_or_after(starts, nodes, order):
    i = bisect.bisect_right(starts, order)
    return nodes[i] if i < len(nodes) else None


def search_facts(html):
    """Facts of a search or refresh page."""
    b = _parse(html)
    elements = b.elements
    locator = _first(elements, lambda n: LOCATOR_CLASS in n.classes)
    results_any = _first(elements, lambda n: n.attrs.get("id") == RESULTS_LIST_ID) is not None
    results_div = _first(elements, lambda n: n.tag == "div" and n.attrs.get("id") == RESULTS_LIST_ID)
    names = None
    if results_div is not None:
        names = [n.text() for n in results_div.descendants() if LISTING_CLASS in n.classes]
    links = []
    for n in elements:
        if n.tag == "a" and LISTING_CLASS in n.attrs.get("class", ""):
            for child in n.children:
                if isinstance(child, _Node) and child.tag == "strong":
                    first_text = _first(child.children, lambda c: type(c) is str)
                    links.append(first_text)
    return {
        "locator_found": locator is not None,
        "locator_text": locator.text() if locator is not None else None,
        "results_list": results_any,
        "results_div": results_div is not None,
        "list_names": names,
        "link_texts": links,
        "name_links": None if names is None else links_of_names(names, links),
        "error": None,
    }


def detail_facts(html):
    """Facts of a hospital detail page."""
    b = _parse(html)
    elements = b.elements
    out = {"above": False, "card_bodies": 0, "website_href": None, "phone_text": None,
           "mail_hrefs": None, "socials": None, "below": False, "cards": None, "error": None}
    above = _first(elements, lambda n: n.tag == "div" and n.attrs.get("id") == ABOVE_MAP_ID)
    if above is not None:
        out["above"] = True
        bodies = [n for n in above.descendants() if n.tag == "div" and CARD_BODY_CLASS in n.classes]
        out["card_bodies"] = len(bodies)
        if bodies:
            contact = bodies[-1]
            inside = list(contact.descendants())
            site = _first(inside, lambda n: n.tag == "a" and "href" in n.attrs
                          and ":" in (n.sole_string() or ""))
            out["website_href"] = site.attrs["href"] if site is not None else None
            phone = _first(inside, lambda n: n.tag == "div" and "Phone" in (n.sole_string() or ""))
            out["phone_text"] = phone.text() if phone is not None else None
            out["mail_hrefs"] = [n.attrs["href"] for n in inside
                                 if n.tag == "a" and "mailto:" in n.attrs.get("href", "")]
            # an a inside nested socials lists is listed once, in document order
            seen = set()
            unique = []
            for ul in inside:
                if ul.tag == "ul" and SOCIALS_CLASS in ul.classes:
                    for a in ul.descendants():
                        if a.tag == "a" and id(a) not in seen:
                            seen.add(id(a))
                            unique.append({"label": a.text(), "href": a.attrs.get("href")})
            out["socials"] = unique
    below = _first(elements, lambda n: n.tag == "div" and n.attrs.get("id") == BELOW_MAP_ID)
    if below is not None:
        out["below"] = True
        uls = [n for n in elements if n.tag == "ul"]
        ul_starts = [n.order for n in uls]
        ps = [n for n in elements if n.tag == "p"]
        p_starts = [n.order for n in ps]
        cards = []
        for card in below.descendants():
            if CARD_CLASS not in card.classes:
                continue
            inside = list(card.descendants())
            header = _first(inside, lambda n: CARD_HEADER_CLASS in n.classes)
            table = _first(inside, lambda n: n.tag == "table")
            rows = None
            if table is not None:
                rows = [[td.text() for td in tr.descendants() if td.tag == "td"]
                        for tr in table.descendants() if tr.tag == "tr"]
            ul = _first_at_or_after(ul_starts, uls, card.order)
            items = None
            if ul is not None:
                items = [li.text() for li in ul.descendants() if li.tag == "li"]
            p = _first_at_or_after(p_starts, ps, card.order)
            cards.append({
                "title": header.text() if header is not None else None,
                "rows": rows,
                "items": items,
                "paragraph": p.text() if p is not None else None,
            })
        out["cards"] = cards
    return out


SEARCH_TYPE = pa.struct([
    ("locator_found", pa.bool_()),
    ("locator_text", pa.string()),
    ("results_list", pa.bool_()),
    ("results_div", pa.bool_()),
    ("list_names", pa.list_(pa.string())),
    ("link_texts", pa.list_(pa.string())),
    ("name_links", pa.list_(pa.int32())),
    ("error", pa.string()),
])

SEARCH_DDL = (
    "struct<locator_found:boolean,locator_text:string,results_list:boolean,results_div:boolean,"
    "list_names:array<string>,link_texts:array<string>,name_links:array<int>,error:string>"
)

DETAIL_TYPE = pa.struct([
    ("above", pa.bool_()),
    ("card_bodies", pa.int32()),
    ("website_href", pa.string()),
    ("phone_text", pa.string()),
    ("mail_hrefs", pa.list_(pa.string())),
    ("socials", pa.list_(pa.struct([("label", pa.string()), ("href", pa.string())]))),
    ("below", pa.bool_()),
    ("cards", pa.list_(pa.struct([
        ("title", pa.string()),
        ("rows", pa.list_(pa.list_(pa.string()))),
        ("items", pa.list_(pa.string())),
        ("paragraph", pa.string()),
    ]))),
    ("error", pa.string()),
])

DETAIL_DDL = (
    "struct<above:boolean,card_bodies:int,website_href:string,phone_text:string,"
    "mail_hrefs:array<string>,socials:array<struct<label:string,href:string>>,below:boolean,"
    "cards:array<struct<title:string,rows:array<array<string>>,items:array<string>,"
    "paragraph:string>>,error:string>"
)


def page_facts(html, kind):
    """Facts of one page. A page that the parser fails on has none but the ``error``: half a page must not pass for a whole."""
    try:
        return search_facts(html) if kind == "search" else detail_facts(html)
    except Exception as e:
        facts = search_facts("") if kind == "search" else detail_facts("")
        return facts | {"error": f"{type(e).__name__}: {e}"}


def facts_batches(batches, html_col, out_col, kind):
    """``mapInArrow`` body: replace the html column with a struct of page facts. Rows come out in batches of a few pages."""
    arrow_type = SEARCH_TYPE if kind == "search" else DETAIL_TYPE
    for whole in batches:
        names = whole.schema.names
        keep = [i for i, n in enumerate(names) if n != html_col]
        for start in range(0, whole.num_rows, PAGES_AT_A_TIME):
            batch = whole.slice(start, PAGES_AT_A_TIME)
            pages = batch.column(names.index(html_col)).to_pylist()
            facts = [page_facts(h, kind) if h is not None else None for h in pages]
            arrays = [batch.column(i) for i in keep] + [pa.array(facts, type=arrow_type)]
            yield pa.RecordBatch.from_arrays(arrays, names=[names[i] for i in keep] + [out_col])
