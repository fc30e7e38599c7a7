"""Element-tree questions about HTML pages that regular expressions cannot answer.

Which elements are nested in which (the card around a link, the text of one
container) needs a tree.  Pages are parsed with the standard library's
``html.parser`` inside Arrow-batched pandas functions, so the work runs on the
executors, one batch of pages at a time; everything else stays in Spark
expressions.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements that never have content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
        "track", "wbr"}
# Elements whose text is not page text.
RAW_TEXT = {"script", "style"}

# Elements whose end tag may be left out: what a start tag closes, and the elements that it doesn't reach beyond.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table", "thead", "tbody", "tfoot"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "p": ({"p"}, {"div", "li", "dd", "td", "th", "section", "article", "body", "button", "table"}),
}

_WS = re.compile(r"\s+")


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent

    def get(self, name):
        return self.attrs.get(name)

    def iter(self):
        """This element and its descendant elements in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Node))

    def text(self, br="", sep=""):
        """Text content; ``br`` stands for <br>, ``sep`` is put at element boundaries."""
        out = []
        stack = [self]
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                out.append(item)
                continue
            if item.tag == "br":
                out.append(br)
                continue
            if item.tag in RAW_TEXT:
                continue
            if sep:
                stack.append(sep)
            stack.extend(reversed(item.children))
            if sep:
                out.append(sep)
        return "".join(out)


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.cur = self.root

    def close_implied(self, tag):
        ended, bounds = IMPLIED_END.get(tag, ((), ()))
        node = self.cur if ended else None
        while node is not None and node.tag not in bounds:
            if node.tag in ended:
                self.cur = node.parent
            node = node.parent

    def handle_starttag(self, tag, attrs):
        self.close_implied(tag)
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)

    def handle_endtag(self, tag):
        node = self.cur
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.cur = node.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse(html: str | None) -> Node:
    b = _Builder()
    if html:
        try:
            b.feed(html)
            b.close()
        except Exception:  # a malformed page keeps what was parsed so far
            pass
    return b.root


def _strip(s: str) -> str:
    return s.strip()


# Description containers of detail pages: attribute tests in selector order.
BLOCK_SELECTORS = [
    ("data-selector", "=", "job-intro-content"),
    ("class", "~", "job-summary"),
    ("class", "~", "describ"),
    ("class", "~", "detail-content"),
    ("class", "~", "job-detail"),
]
INTRO_SELECTOR = ("dd", "data-selector", "job-intro-content")


def _matches(node: Node, sel) -> bool:
    attr, op, value = sel
    v = node.get(attr)
    if v is None:
        return False
    return v == value if op == "=" else value in v


def detail_blocks(html: str | None) -> dict:
    """The first intro block's text (<br> as line feed) and the longest container text."""
    root = parse(html)
    nodes = list(root.iter())
    intro = None
    for n in nodes:
        if n.tag == INTRO_SELECTOR[0] and n.get(INTRO_SELECTOR[1]) == INTRO_SELECTOR[2]:
            intro = n.text(br="\n")
            break
    best = None
    for sel in BLOCK_SELECTORS:
        for n in nodes:
            if _matches(n, sel):
                t = _strip(n.text(br="\n"))
                if best is None or len(t) > len(best):
                    best = t
    return {"intro": intro, "longest": best}


DETAIL_BLOCKS_TYPE = T.StructType([T.StructField("intro", T.StringType()),
                                   T.StructField("longest", T.StringType())])


@F.pandas_udf(DETAIL_BLOCKS_TYPE)
def detail_blocks_udf(html: pd.Series) -> pd.DataFrame:
    rows = [detail_blocks(h) if isinstance(h, str) else {"intro": None, "longest": None} for h in html]
    return pd.DataFrame(rows, columns=["intro", "longest"])


# Job-link anchor selectors of result pages: substrings of href, in selector order.
ANCHOR_SELECTORS = ["jobs.board-b.example", "job_detail", "/job/"]
CARD_TAGS = ("li", "div")
COMPANY_TEXT_MAX = 40

ANCHOR_TYPE = T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("selector_no", T.IntegerType()),
    T.StructField("href", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("card_text", T.StringType()),
    T.StructField("company_candidates", T.ArrayType(T.StringType())),
    T.StructField("img_srcs", T.ArrayType(T.StringType())),
])


def _card(node: Node) -> Node | None:
    p = node.parent
    while p is not None and p.tag not in CARD_TAGS:
        p = p.parent
    return p


def page_anchors(html: str | None, base_url: str | None = None, selectors=ANCHOR_SELECTORS) -> list[dict]:
    """Anchors matched by each selector in document order, with facts about their card.

    Image sources are resolved against ``base_url`` as a browser does.
    """
    root = parse(html)
    anchors = [n for n in root.iter() if n.tag == "a"]
    out = []
    for sel_no, needle in enumerate(selectors, start=1):
        for a in anchors:
            href = a.get("href")
            if href is None or needle not in href:
                continue
            card = _card(a)
            if card is not None:
                inner = list(card.iter())[1:]
                groups = ([n for n in inner if "company" in (n.get("class") or "")]
                          + [n for n in inner if n.tag == "a" and "company" in (n.get("href") or "")]
                          + [n for n in inner if n.tag == "span"])
                cands = [n.text().strip() for n in groups]
                imgs = [urljoin(base_url, n.get("src")) if base_url else n.get("src")
                        for n in inner if n.tag == "img" and n.get("src") is not None]
                card_text = card.text(br=" ", sep=" ")
            else:
                cands, imgs, card_text = [], [], None
            out.append({"selector_no": sel_no, "href": href.strip(), "text": a.text().strip(),
                        "card_text": card_text, "company_candidates": cands, "img_srcs": imgs})
    for i, row in enumerate(out):
        row["pos"] = i
    return out


def anchors_of_pages(pages, key_cols: list[str]):
    """``mapInPandas`` body: one output row per anchor of every page in the batches."""
    names = key_cols + [f.name for f in ANCHOR_TYPE.fields]

    def run(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.itertuples(index=False):
                d = rec._asdict()
                for a in page_anchors(d["html"], d.get("url")):
                    rows.append([d[k] for k in key_cols] + [a[f.name] for f in ANCHOR_TYPE.fields])
            yield pd.DataFrame(rows, columns=names)

    schema = T.StructType([pages.schema[k] for k in key_cols] + ANCHOR_TYPE.fields)
    return pages.select(*key_cols, "html").mapInPandas(run, schema)


@F.pandas_udf(T.StringType())
def html_unescape_udf(text: pd.Series) -> pd.Series:
    """Decode named and numeric HTML character references."""
    import html as _html
    return text.map(lambda s: _html.unescape(s) if isinstance(s, str) else s)
