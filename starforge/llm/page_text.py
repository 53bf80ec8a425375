"""Main text of web pages by consensus of a host's pages.

One page alone can mislead: a short article beside long furniture looks like
furniture.  Pages of a host share their layout, so each page scores its
containers by their text and by how much of it is links, and votes for the best
one's path, written with tags and classes but without digits
(``html>body>div.post``).  It also names its smaller boxes; those with the same
text on most pages of a host are furniture, whatever they are called.  Every
page is then extracted again from its host's winning path, or from its own best
container where that path is missing.  The best container is the smallest with
all text that is left without furniture, so the vote only chooses between
containers that compete.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
and reader comments never count, by their tags or the words of their classes.
A form around the page's text is none of these.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starforge.llm.components import stored

#: Elements whose content is not text of the page.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "select", "object"}
FURNITURE = RAW | {"nav", "header", "footer", "aside", "form", "button", "dialog", "menu", "head"}
FURNITURE_CLASSES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "consent", "cookie", "cookies", "discussion", "disqus", "footer", "gdpr", "header",
    "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup", "promo",
    "promotion", "related", "replies", "respond", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
    "subscribe", "toolbar", "complementary", "contentinfo"}

#: Words that go with those in longer names, such as ``main-nav`` or ``commentlist``.  Other words make
#: it the name of a layout (``has-sidebar``, ``content-sidebar``) or of a part of the text.
COMPANIONS = {
    "area", "article", "articles", "bar", "block", "bottom", "box", "button", "buttons", "container", "desktop", "entry",
    "footer", "form", "global", "google", "icons", "inner", "item", "items", "left", "links", "list", "main", "message",
    "mobile", "outer", "page", "panel", "post", "posts", "primary", "right", "secondary", "section", "signup", "site",
    "slot", "small", "thread", "top", "unit", "user", "widget", "widgets", "wrap", "wrapper"}

#: Names that layouts around a page's text have too, such as ``right-sidebar``.
LAYOUT = {"banner", "header", "menu", "nav", "navbar", "navigation", "footer", "sidebar", "toolbar"}

#: Articles in elements with such names are comments and teasers, not the page's own.
OTHERS = {"comment", "comments", "discussion", "disqus", "related", "replies", "respond"}

#: With these words a header is that of a text: it holds the title.
TITLED = {"article", "entry", "page", "post", "section"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {"address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p",
          "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"} | FURNITURE
CONTAINERS = {"article", "blockquote", "body", "center", "div", "main", "section", "table", "tbody", "td", "tr"}

#: Elements that an opening tag of the same group closes.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}, **{tag: {"p"} for tag in BLOCKS - {"li", "dt", "dd", "tr", "td", "th"}}}

#: A block this short is a stray mark, such as a cross to close a box, and decides nothing.
CRUMB = 1

#: Times that a page is read again for elements named like furniture around its text.
MOST_READS = 8

#: Pages of one host that are extracted in one place.
PLACE_PAGES = 10_000

#: Boxes with more links than this, and with this share of their text in links, are menus.
MENU_LINKS, MENU_SHARE = 2, 0.6

#: Pages, and share of a host's pages, on which a box has the same text if it is furniture.
SAME_PAGES, SAME_SHARE = 3, 0.5

#: Parts of a page that can be menus or the same everywhere.
BOXES = CONTAINERS | {"ul", "ol", "dl", "p"}

#: A comment or declaration, or a tag's start.  The third group holds the attributes of a tag that is plain enough
#: to be taken whole: no bare or single-quoted values, and no angle brackets inside.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?
                         |<(/?)([a-zA-Z][^\s/>]*)(?:([^<>=]*+(?:=\s*"[^"<>]*+"[^<>=]*+)*+)>)?""", re.S | re.X)
_STOP = re.compile(r">|=\s*([\"'])")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_GLUED = re.compile(f"(?:advert|comment|cookie|newsletter|sidebar)s?(?:{'|'.join(sorted(COMPANIONS | FURNITURE_CLASSES))})?")


@dataclass(slots=True)
class Element:
    tag: str
    step: str
    parent: int
    dropped: bool
    #: Characters of text, and those of them in links; their number; and a sum that tells texts apart.
    text: int = 0
    linked: int = 0
    links: int = 0
    digest: int = 0
    #: The outermost element that is dropped for its name and holds this one, or 0.
    named: int = 0


def _names(attributes: str) -> list[str]:
    found = re.sub(r"\d+", "", " ".join("".join(x) for x in _NAMES.findall(attributes))).lower().split()
    return [name.strip("-_") for name in found]


def _names_furniture(name: str) -> bool:
    if name in FURNITURE_CLASSES or _GLUED.fullmatch(name):
        return True
    parts = re.split("[-_]+", name)
    if parts[0] in ("comment", "comments"):
        return True
    words = FURNITURE_CLASSES.intersection((parts[0], parts[-1]))
    return bool(words) and COMPANIONS.union(FURNITURE_CLASSES).issuperset(parts) and not (
        words == {"header"} and not TITLED.isdisjoint(parts))


def _is_furniture(tag: str, attributes: str) -> bool:
    if tag in FURNITURE:
        return True
    if not attributes or tag in ("html", "body", "main", "article"):
        return False
    return any(map(_names_furniture, _names(attributes)))


def _may_be_layout(attributes: str) -> bool:
    """Whether all names that make an element furniture are compounds that layouts have too."""
    found = [re.split("[-_]+", name) for name in _names(attributes) if _names_furniture(name)]
    return all(len(parts) > 1 and not LAYOUT.isdisjoint(parts) for parts in found)


class _Tags:
    """Finds where tags end.  Quotes matter after an equals sign only, and only if they are closed."""

    def __init__(self, html: str):
        self.html, self.unclosed, self.last = html, set(), html.rfind(">")

    def end(self, at: int) -> int:
        """The place of the ``>`` of the tag that ``at`` is in; the end of the page if there is none."""
        while at <= self.last and (found := _STOP.search(self.html, at)):
            if not found[1]:
                return found.start()
            at = found.end()
            if found[1] not in self.unclosed:
                closing = self.html.find(found[1], at)
                if closing < 0:
                    self.unclosed.add(found[1])
                else:
                    at = closing + 1
        return len(self.html)


def _step(tag: str, attributes: str) -> str:
    found = _CLASS.search(attributes) if attributes else None
    names = re.sub(r"\d+", "", "".join(x or "" for x in found.groups())).lower().split() if found else []
    return ".".join([tag, *sorted(names)])


def parse(html: str, spared: frozenset[int] = frozenset(), again: int = 0) -> tuple[list[Element], list[tuple[int, str]]]:
    """Elements of a page, and its blocks of text, (element, text) in page order.

    An element named like furniture stays if the page's article or most of its
    text lies inside; the page is then read again with that element ``spared``.
    Where such elements are nested too deep for that, names count no more.

    Missing and wrongly nested end tags are taken as browsers take them, in
    the main: a block ends an open paragraph, an end tag without a start is
    ignored, and the end of the page closes what is open.
    """
    elements = [Element("", "", -1, False)]
    blocks: list[tuple[int, str]] = []
    stack, held, at, end = [0], [], 0, len(html)
    tags, opened, in_links = _Tags(html), defaultdict(int), 0
    hidden: dict[int, int] = {}  # characters, without links, in elements dropped for their names
    layouts: set[int] = set()
    others: set[int] = set()
    links: set[int] = set()
    articles: set[int] = set()  # where articles are: in one of those elements, or 0

    prose: set[int] = set()  # forms with paragraphs, titles or articles inside

    def flush() -> None:
        nonlocal in_links
        text = " ".join("".join(held).split())
        held.clear()
        if text:
            inside = next(i for i in reversed(stack) if elements[i].tag in BLOCKS or i == 0)
            block = elements[inside]
            if not block.dropped:
                blocks.append((inside, text))
                if len(text) > CRUMB:
                    block.text += len(text)
                    block.linked += min(in_links, len(text))
                    block.digest += xxh64_intdigest(text)
        in_links = 0

    def close(depth: int) -> None:
        closed = [elements[i].tag for i in stack[depth:]]
        if held and not BLOCKS.isdisjoint(closed):
            flush()
        for tag in closed:
            opened[tag] -= 1
        del stack[depth:]

    while at < end:
        found = _MARKUP.search(html, at)
        inner = elements[stack[-1]]
        if text := html[at:found.start() if found else end]:
            if not inner.dropped:
                held.append(unescape(text))
                if stack[-1] in links:
                    in_links += len(held[-1].strip())
            elif inner.named and stack[-1] not in links:
                hidden[inner.named] += len(text.strip())
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        attributes = found[3]
        if attributes is None:
            stop = tags.end(at)
            if stop == end:  # no tag, but a sign in the text
                if not inner.dropped:
                    held.append(html[found.start():at])
                continue
            attributes, at = html[at:stop], stop + 1
        if found[1]:
            if inner.tag == tag:
                close(len(stack) - 1)
            elif opened[tag] > 0:
                close(next(d for d in range(len(stack) - 1, 0, -1) if elements[stack[d]].tag == tag))
            continue
        if tag == "br":
            held.append(" ")
            continue
        ends = _CLOSES.get(tag, ())
        if any([opened[name] for name in ends]):
            for depth in range(len(stack) - 1, 0, -1):
                if elements[stack[depth]].tag in ends:
                    close(depth)
                    break
                if elements[stack[depth]].tag in CONTAINERS or elements[stack[depth]].tag in ("ul", "ol", "dl"):
                    break
        if held and tag in BLOCKS:
            flush()
        if tag in VOID or attributes.endswith("/") and tag in ("svg", "path"):
            continue
        above = elements[stack[-1]]
        element = Element(tag, _step(tag, attributes) if tag in CONTAINERS or tag == "html" else "", stack[-1], above.dropped)
        elements.append(element)
        opened[tag] += 1
        if tag == "a" or stack[-1] in links:
            links.add(len(elements) - 1)
            element.links += tag == "a"
        stack.append(len(elements) - 1)
        if tag in FURNITURE and tag != "form":
            element.dropped = True
        elif above.dropped:
            element.named = above.named
            if tag in ("p", "h1", "h2", "article", "main"):
                prose.add(above.named)
        elif stack[-1] not in spared and (again < MOST_READS or tag == "form") and _is_furniture(tag, attributes):
            element.dropped, element.named = True, stack[-1]
            hidden[stack[-1]] = 0
            if tag == "form" or _may_be_layout(attributes):
                layouts.add(stack[-1])
            if any(not OTHERS.isdisjoint(re.split("[-_]+", name)) or name.startswith("comment") for name in _names(attributes)):
                others.add(stack[-1])
        if tag == "main" or tag == "article" and element.named not in others and not any(
                map(_names_furniture, _names(attributes))):
            if element.named or not element.dropped:
                articles.add(element.named)
        if tag in RAW:
            stop = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = stop.start() if stop else end
    close(1)
    flush()
    most = (sum(len(text) for _, text in blocks) + sum(hidden.values())) / 2
    more = {i for i, n in hidden.items() if i in articles and 0 not in articles or i in layouts and n > most
            and (elements[i].tag != "form" or i in prose)}
    return parse(html, spared | more, again + 1) if more else (elements, blocks)


def without_menus(elements: list[Element], blocks: list[tuple[int, str]], same: frozenset[int] = frozenset(),
                  ) -> list[tuple[int, str]]:
    """Add up the text of all elements, and leave out the blocks of menus and of boxes with a key in ``same``.

    A menu is a box with several links and little text besides.  What stands in
    an article stays, and so does everything on a page of nothing else.
    """
    for i in range(len(elements) - 1, 0, -1):
        e, above = elements[i], elements[elements[i].parent]
        above.text, above.linked, above.links = above.text + e.text, above.linked + e.linked, above.links + e.links
        above.digest += e.digest
    own, gone = [False] * len(elements), [False] * len(elements)
    keys = box_keys(elements) if same else {}
    for i, e in enumerate(elements[1:], 1):
        own[i] = own[e.parent] or e.tag in ("article", "main")
        menu = e.tag in BOXES and e.links > MENU_LINKS and e.linked >= MENU_SHARE * e.text > 0
        gone[i] = gone[e.parent] or not own[i] and (menu or keys.get(i) in same)
    kept = [block for block in blocks if not gone[block[0]]]
    if len(kept) in (0, len(blocks)):
        return blocks
    for i, e in enumerate(elements):
        if gone[i] and not gone[e.parent]:
            lost, above = e.text, e.parent
            while above >= 0:
                elements[above].text -= lost
                above = elements[above].parent
    for i, e in enumerate(elements):
        e.text = 0 if gone[i] else e.text
    return kept


def box_keys(elements: list[Element]) -> dict[int, int]:
    """A key for the place and text of each box with less than half of the page's text."""
    return {i: xxh64_intdigest(f"{e.tag} {elements[e.parent].step} {e.digest}") >> 1 for i, e in enumerate(elements)
            if i and e.tag in BOXES and 0 < 2 * e.text < elements[0].text}


def path_of(elements: list[Element], i: int) -> str:
    steps = []
    while i > 0:
        steps.append(elements[i].step)
        i = elements[i].parent
    return ">".join(step for step in reversed(steps) if step)


def at_path(elements: list[Element], path: str | None) -> set[int]:
    """The containers at a path."""
    steps, depth, found = (path or "").split(">"), [0] * len(elements), set()
    for i, e in enumerate(elements[1:], 1):
        above = depth[e.parent]
        depth[i] = above if not e.step or above < 0 else above + 1 if steps[above:above + 1] == [e.step] else -1
        if e.step and depth[i] == len(steps):
            found.add(i)
    return found


def best_container(elements: list[Element]) -> int:
    """The innermost container with all of the page's text but stray marks; 0 (the page) if there is none."""
    whole = [i for i, e in enumerate(elements) if e.tag in CONTAINERS and e.text and e.text == elements[0].text]
    return whole[-1] if whole else 0


def widened(elements: list[Element], blocks: list[tuple[int, str]], chosen: set[int]) -> set[int]:
    """The containers that ``chosen`` are parts of.

    A title or a lead often stands before the box with the other paragraphs.
    So the article or main element around a container counts as a whole, and
    so does any container around it that has text of its own.
    """
    whole = {i for i, e in enumerate(elements) if e.tag in ("article", "main")}
    for element, text in blocks:
        while element > 0 and elements[element].tag not in CONTAINERS:
            element = elements[element].parent
        if len(text) > CRUMB:
            whole.add(element)
    found = set()
    for i in chosen:
        widest = i
        while i > 0:
            i = elements[i].parent
            widest = i if i in whole else widest
        found.add(widest)
    return found


def vote(html: str | None) -> tuple[str, int, list[int], int]:
    """The path of a page's best container and the length of its text; the keys of its boxes, and one of its whole text."""
    elements, blocks = parse(html or "")
    without_menus(elements, blocks)
    best = best_container(elements)
    return path_of(elements, best), elements[best].text, list(set(box_keys(elements).values())), elements[0].digest % (1 << 63)


def extract(html: str | None, path: str | None, same: frozenset[int] = frozenset()) -> str:
    """A page's text from what the containers at ``path`` belong to, or from its best one if it has none there.

    Boxes with a key in ``same`` are left out.
    """
    elements, blocks = parse(html or "")
    blocks = without_menus(elements, blocks, same)
    filled = {i for i, _ in blocks}
    for i in range(len(elements) - 1, 0, -1):
        if i in filled:
            filled.add(elements[i].parent)
    chosen = widened(elements, blocks, filled & at_path(elements, path))
    inside = [False] * len(elements)

    def texts() -> str:
        for i, e in enumerate(elements):
            inside[i] = i in chosen or (e.parent >= 0 and inside[e.parent])
        return " ".join(text for element, text in blocks if inside[element])

    found = texts()
    if not found:
        chosen = {best_container(elements)}
        found = texts()
    return found


def host_layouts(pages: DataFrame) -> DataFrame:
    """Each host's winning ``path`` (most pages, then most text, then first by name), its boxes that are the ``same``
    on most of its pages, and its number of pages, ``n``.

    Pages with the same text count as one where boxes are compared, so copies of a page don't make furniture of it.
    """
    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [vote(x.as_py()) for x in batch.column("html")]
            path, score, boxes, page = zip(*found) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("host"), pa.array(path, pa.string()), pa.array(score, pa.int64()),
                 pa.array(boxes, pa.list_(pa.int64())), pa.array(page, pa.int64())],
                names=["host", "path", "score", "boxes", "page"])

    voted = stored(pages.select("host", "html").mapInArrow(
        votes, "host string, path string, score long, boxes array<long>, page long").filter("score > 0"), "page-votes")
    counted = voted.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("score").alias("score"))
    paths = counted.groupBy("host").agg(F.min_by("path", F.struct(-F.col("n"), -F.col("score"), "path")).alias("path"),
                                        F.sum("n").alias("n"))
    texts = voted.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("texts"))
    boxes = (voted.select("host", "page", F.explode("boxes").alias("box")).distinct()
             .groupBy("host", "box").agg(F.count("*").alias("on")).filter(F.col("on") >= SAME_PAGES)
             .join(texts, "host").filter(F.col("on") > SAME_SHARE * F.col("texts"))
             .groupBy("host").agg(F.collect_list("box").alias("same")))
    return paths.join(boxes, "host", "left")


def main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` and ``n_chars`` for each input row.
    White space within a block becomes one space, and blocks are joined by one.
    A null or empty page, or one of furniture only, has an empty text.  Pages
    without a host in their URL vote together.  Other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][^:/?#]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))
    rows = pages.select("page_id", "url", host.alias("host"), "html")
    key_type = rows.schema["page_id"].dataType.simpleString()

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [extract(x.as_py(), p.as_py(), frozenset(same.as_py() or ()))
                     for x, p, same in zip(batch.column("html"), batch.column("path"), batch.column("same"))]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"),
                                              pa.array(found, pa.string())], names=["page_id", "url", "text"])

    # One host can have a large share of the pages: these meet a copy of its layout in as many places as they need.
    # There is at most one such host for every PLACE_PAGES pages.
    places = F.ceil(F.col("n") / PLACE_PAGES).cast("int")
    layouts = stored(host_layouts(rows).withColumn("places", places), "host-layouts")
    large = layouts.filter("places > 1").select("host", "places")
    place = F.pmod(F.xxhash64("page_id", "url"), F.coalesce("places", F.lit(1))).cast("int").alias("place")
    dealt = rows.join(F.broadcast(large), "host", "left").select("page_id", "url", "host", "html", place)
    copies = layouts.select("host", "path", "same", F.explode(F.sequence(F.lit(0), F.col("places") - 1)).alias("place"))
    return (dealt.join(copies, ["host", "place"], "left").select("page_id", "url", "html", "path", "same")
            .mapInArrow(texts, f"page_id {key_type}, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))
