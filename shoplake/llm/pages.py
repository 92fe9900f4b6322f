"""Main text of web pages, with the template of each site removed.

Every element of a page gets a hash of its subtree: its tag and text and those of
all elements in it.  Spark counts on how many pages of a host each subtree occurs.
One that recurs on pages with different contents belongs to the site's template and
is deleted, however large the site is, as are elements that say themselves that they
are not content (menus, footers, scripts and so on).  Recurring text inside an
``article`` element is kept: a sentence that many articles quote is still part of
each.  Recurring boxes beside it, also in a ``main`` element, are not.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.storage import stored

TEMPLATE_PAGES = 5       # least number of different contents of a host that share a template part
# Phrases of fewer words, such as a heading "Contents" or a price, recur by chance, the
# more often the larger the site.  They need a share of the host's contents as well.
PHRASE_WORDS = 5
PHRASE_SHARE = 0.1

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|template|noscript|textarea|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)/?>|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_CLASSES = re.compile(r"""\b(?:class|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
# Elements that hold no article text, by tag and by words in their class, id or role.
NO_CONTENT = {"nav", "footer", "aside", "form", "head", "title", "button", "select", "menu", "dialog", "object", "canvas", "video", "audio"}
NO_CONTENT_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|sidebar|footer|header|masthead"
    r"|cookies?|consent|notice|popup|modal|newsletter|subscribe|social|share|sharing|related|recommended|comments?"
    r"|disqus|replies|reply|complementary|contentinfo|navigation|search)(?:$|[\s_-])", re.I)
# Inside an article only a whole class or role counts: an ``entry-header`` there is the
# article's own, and an ``id`` names what the section is about.
NO_CONTENT_IN_ARTICLE = re.compile(
    r"(?:^|\s)(?:ads?|advert(?:s|isement)?|ad-\w+|sponsored|promo|breadcrumbs?|sidebar|cookie-notice|popup|modal|newsletter|subscribe|social|share"
    r"|sharing|share-buttons|related|related-posts|recommended|comments?|comments-area|comment-list|disqus|navigation|complementary|contentinfo)(?:$|\s)", re.I)
BLOCKS = {"address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "ol", "p", "pre",
          "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"} | NO_CONTENT
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# An opening tag of the key ends an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}


class Element:
    """``marked`` is true in ``article`` and ``main`` elements, ``article`` only in the former."""
    __slots__ = ("tag", "parts", "dropped", "marked", "article")

    def __init__(self, tag: str, dropped: bool, marked: bool, article: bool):
        self.tag, self.parts, self.dropped, self.marked, self.article = tag, [], dropped, marked, article


def parse(html: str) -> Element:
    """A tree of elements and strings.  Unclosed elements end with their parent;
    closing tags without an open element are ignored."""
    root = Element("html", False, False, False)
    stack, at, open_tags = [root], 0, Counter()
    for token in _TOKEN.finditer(html):
        if token.start() > at:
            stack[-1].parts.append(html[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if token[2]:
            while open_tags[tag]:
                open_tags[stack[-1].tag] -= 1
                if stack.pop().tag == tag:
                    break
            continue
        ends = ENDS.get(tag) or ({"p"} if tag in BLOCKS else ())
        while len(stack) > 1 and (stack[-1].tag in ends or "p" in ends and stack[-1].tag not in BLOCKS
                                  and open_tags["p"]):
            open_tags[stack.pop().tag] -= 1
        inside = stack[-1].marked
        find, unwanted = (_CLASSES, NO_CONTENT_IN_ARTICLE) if stack[-1].article else (_NAMES, NO_CONTENT_NAMES)
        names = " ".join(find.findall(token[4])) if token[4] else ""
        element = Element(tag, tag in NO_CONTENT or tag == "header" and not inside
                          or bool(names and tag not in ("html", "body", "article", "main") and unwanted.search(names.replace('"', " ").replace("'", " ")))
                          or bool(token[4] and _HIDDEN.search(token[4])), inside or tag in ("article", "main"),
                          stack[-1].article or tag == "article")
        stack[-1].parts.append(element)
        if tag not in VOID:
            stack.append(element)
            open_tags[tag] += 1
    if at < len(html):
        stack[-1].parts.append(html[at:])
    return root


def subtree_hashes(root: Element) -> tuple[dict[int, tuple[bytes, bool]], bytes]:
    """Of every block element with text that could be a template part, by ``id()``: its
    hash and whether it is a short phrase.  Then the hash of the page's content: its
    articles, or else its main elements, or else all that is not dropped.

    What lies in or around an article or main element is no template part: it would
    take the article with it."""
    found: dict[int, tuple[bytes, bool]] = {}
    order, todo = [], [root]
    while todo:
        element = todo.pop()
        order.append(element)
        todo += [x for x in element.parts if isinstance(x, Element) and not x.dropped]
    own: dict[int, bytes] = {}
    words: dict[int, int] = {}
    around: set[int] = set()
    for element in reversed(order):
        content, n = hashlib.blake2b(element.tag.encode(), digest_size=12), 0
        for x in element.parts:
            if isinstance(x, Element):
                content.update(own.get(id(x), b""))
                n += words.get(id(x), 0)
            else:
                text = x.split()
                content.update(" ".join(text).encode("utf-8", "replace"))
                n += len(text)
        own[id(element)], words[id(element)] = content.digest(), n
        if element.article or element.tag == "main" or any(id(x) in around for x in element.parts):
            around.add(id(element))
        elif n and element.tag in BLOCKS and element.tag not in ("html", "body"):
            found[id(element)] = own[id(element)], n < PHRASE_WORDS
    for tag in ("article", "main"):
        marked = sorted({own[id(x)] for x in order if x.tag == tag and words[id(x)]})
        if marked:
            return found, hashlib.blake2b(b"".join(marked), digest_size=12).digest()
    return found, own[id(root)]


def main_text(root: Element, template: set[bytes]) -> str:
    """Text outside dropped elements and template parts: from the page's articles,
    or from the whole page if it marks none."""
    hashes = subtree_hashes(root)[0] if template else {}
    blocks: list[list[str]] = [[]]
    marked: list[list[str]] = [[]]
    todo: list = [root]
    while todo:
        x = todo.pop()
        if x is None:
            blocks.append([])
            marked.append([])
        elif isinstance(x, tuple):
            blocks[-1].append(x[0])
            if x[1]:
                marked[-1].append(x[0])
        elif x.tag == "br":
            todo.append((" ", x.marked))
        elif id(x) in hashes and hashes[id(x)][0] in template:
            todo.append(None)
        elif not x.dropped:
            parts = [p if isinstance(p, Element) else (p, x.marked) for p in reversed(x.parts)]
            todo += [None, *parts, None] if x.tag in BLOCKS else parts
    for chosen in (marked, blocks):
        lines = (" ".join(unescape("".join(block)).split()) for block in chosen)
        text = " ".join(line for line in lines if line)
        if text:
            return text
    return ""


def _part_finder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, parts, phrases, contents = [], [], [], []
        for row, html in enumerate(batch.column("html").to_pylist()):
            if html:
                found, content = subtree_hashes(parse(html))
                for part, phrase in set(found.values()):
                    rows.append(row)
                    parts.append(part)
                    phrases.append(phrase)
                    contents.append(content)
        at = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(at), batch.column(1).take(at), pa.array(parts, pa.binary()), pa.array(phrases, pa.bool_()),
             pa.array(contents, pa.binary())], ["row_key", "host", "part", "phrase", "content"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(parse(html), set(template or ())) if html else ""
                 for html, template in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def host_of(url: Column) -> Column:
    """The host in lower case without ``www.`` and port; empty if there is none."""
    return F.coalesce(F.regexp_extract(F.lower(url), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)", 1), F.lit(""))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` (the main text, empty if there is none) and
    ``n_chars`` for every row of ``pages``.  Character references are decoded, white
    space within a block becomes one space, and blocks are joined by one space.

    Null html gives an empty text.  Pages without a host share the empty one.  What
    recurs only in copies of one page is not taken for a template."""
    id_type = pages.schema["page_id"].dataType.simpleString()
    host = host_of(F.col("url"))
    rows = pages.select("page_id", "url", F.xxhash64("page_id", "url", "html").alias("row_key"), F.xxhash64(host).alias("host"), "html")
    parts = rows.select("row_key", "host", "html").mapInArrow(
        _part_finder, "row_key bigint, host bigint, part binary, phrase boolean, content binary")
    parts = stored(parts, "page-parts")
    shared = parts.select("host", "part", "phrase", "content").distinct().groupBy("host", "part", "phrase").agg(
        F.count("*").alias("times")).filter(F.col("times") >= TEMPLATE_PAGES)
    contents = parts.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("contents"))
    # Stored, so that the joins see their real sizes and can split a host with a third of all pages.
    template = stored(shared.join(contents, "host").filter(
        ~F.col("phrase") | (F.col("times") >= PHRASE_SHARE * F.col("contents"))).select("host", "part"), "page-template")
    by_row = stored(parts.select("row_key", "host", "part").join(template, ["host", "part"]).groupBy("row_key").agg(
        F.collect_set("part").alias("template")), "page-template-parts")  # bounded by the page's own parts
    return rows.join(by_row, "row_key", "left").select("page_id", "url", "html", "template").mapInArrow(
        _extract, f"page_id {id_type}, url string, text string").withColumn("n_chars", F.char_length("text").cast("bigint"))
