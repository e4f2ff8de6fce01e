"""Main text of web pages, found where the pages of a host agree that it lies.

Each page scores its containers by the text that they hold outside links, and votes for the
generalised path (tags and classes from the body down, numbers left out) of the best one.
Spark adds up the votes of each host. Every page is then read again at its host's winning
path; a page where that path is missing or leaves out part of the article uses its own best
container.

A tag soup parser splits a page into tags and text. Its work is in proportion to the page's
length, also for unclosed quotes and for elements nested thousands deep.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm import arrays

MARKUP = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][^\s/>]*))")
QUOTE_OR_END = re.compile("[>\"']")
CLASSES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't markup.
RAW = frozenset("script style textarea title noscript template iframe noembed noframes xmp svg annotation annotation-xml".split())
#: Elements that never hold an article's text.
OUTSIDE = frozenset("nav header footer aside form button select dialog menu head".split()) | RAW
#: Elements that may hold an article.
CONTAINERS = frozenset("body main article section div td".split())
INLINE = frozenset(
    """a abbr b bdi bdo cite code data dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr
    math menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms msqrt mstyle msub msubsup msup
    mtext munder munderover semantics""".split()
)
#: Elements that end an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
#: Words in a class, id or role that mark page furniture, adverts, notices and comments.
FURNITURE = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    promoted promotion related replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
#: Furniture words for readers' comments, which can be longer than the article.
COMMENTS = frozenset("comment comments disqus replies respond".split())
#: First words of names like ``entry-header``, which mark the article's own heading.
ARTICLE_WORDS = frozenset("article content entry post story".split())
#: Share of a page's text by which the innermost container holding the article is found.
NEARLY_ALL = 0.9


class Element:
    """``limit`` is the share of the page's text up to which the element is furniture: 0 for never, 1 for always.

    ``step`` is a container's part of the path, None for other elements; ``holder`` is the next container
    around it, ``level`` the number of them.
    Its text is that of the page's pieces from ``first`` to ``end`` that lie outside furniture.
    """

    __slots__ = ("tag", "step", "holder", "level", "limit", "parent", "covered", "outside", "weight", "furniture", "text", "linked", "first", "end")

    def __init__(self, tag: str, step: str | None, limit: float, parent: Element | None, first: int):
        self.tag, self.step, self.limit, self.parent, self.first, self.end = tag, step, limit, parent, first, None
        self.holder = parent if parent is None or parent.step is not None else parent.holder
        self.level = self.holder.level + 1 if self.holder else 0
        self.covered = limit > 0 or parent is not None and parent.covered
        self.outside = False
        self.weight = self.furniture = self.text = self.linked = 0

    @property
    def path(self) -> str:
        """The steps from the body down, joined by blanks, which no step holds."""
        steps, element = [], self
        while element:
            steps.append(element.step)
            element = element.holder
        return " ".join(reversed(steps))


class Page:
    """The containers outside furniture, in page order, and the page's pieces of text ("" inside furniture)."""

    __slots__ = ("found", "pieces")

    def __init__(self, found: list[Element], pieces: list[str]):
        self.found, self.pieces = found, pieces

    def text(self, element: Element) -> str:
        return " ".join("".join(self.pieces[element.first : element.end]).split())

    def at(self, path: str | None) -> list[Element]:
        """The containers at the path that hold text."""
        steps = path.split(" ") if path else []
        on_path, out = set(), []
        for e in self.found:
            if e.level < len(steps) and e.step == steps[e.level] and (e.holder is None or e.holder in on_path):
                on_path.add(e)
                if e.level == len(steps) - 1 and e.text:
                    out.append(e)
        return out


def furniture_limit(tag: str, names: list[str], in_article: bool) -> float:
    """``Element.limit`` by tag and class names. A name can also be that of a wrapper, like ``has-sidebar``."""
    words = set()
    for name in names:
        parts = re.split(r"[^a-z]+", name)
        in_article |= "header" in parts and parts[0] in ARTICLE_WORDS
        words.update(FURNITURE.intersection(parts))
    if in_article:
        words.discard("header")
    if tag in OUTSIDE and tag != "form" and not (tag == "header" and in_article):
        return 1
    return NEARLY_ALL if words & COMMENTS else 0.5 if words or tag == "form" else 0


def settle(elements: list[Element], pieces: list[tuple[Element, str, bool]]) -> Page:
    """The page with its containers outside furniture.

    An element named like furniture is a wrapper if it holds most of the page's text and no
    article lies elsewhere.
    """
    sizes = [0 if text.isspace() else len(text) for _, text, _ in pieces]
    for (element, _, linked), size in zip(pieces, sizes, strict=True):
        element.weight += size * (not linked)
    for element in reversed(elements[1:]):
        if element.limit < 1:
            element.parent.weight += element.weight
    elsewhere = any(e.tag in ("article", "main") and e.weight and not e.covered for e in elements)
    for element in elements[1:]:
        furniture = element.limit > 0 and (elsewhere or element.limit == 1 or element.weight <= element.limit * elements[0].weight)
        element.outside = element.parent.outside or furniture
        element.furniture = int(furniture and not element.parent.outside)
    for element in reversed(elements[1:]):
        element.parent.furniture += element.furniture
    for (element, _, linked), size in zip(pieces, sizes, strict=True):
        element.text += size * (not element.outside)
        element.linked += size * (linked and not element.outside)
    for element in reversed(elements[1:]):
        element.parent.text += element.text
        element.parent.linked += element.linked
    return Page([e for e in elements if e.step is not None and not e.outside], ["" if e.outside else text for e, text, _ in pieces])


def markup(page: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Begin, end, "/" of an end tag, name and attributes of every tag; comments and declarations have no name.

    A tag ends at the first ``>`` outside quotes or, if a quote is never closed, at the first of all.
    The content of ``RAW`` elements counts to their start tag.
    """
    last, at = page.rfind(">"), 0
    unclosed: set[int] = set()  # quotes from which no end of a tag is reached

    def tag_end(at: int) -> int:
        passed = []
        while (found := QUOTE_OR_END.search(page, at)) and found.start() not in unclosed:
            if found[0] == ">":
                return found.start()
            passed.append(found.start())
            at = page.find(found[0], found.end()) + 1
            if not at:
                break
        unclosed.update(passed)
        return -1

    while found := MARKUP.search(page, at):
        begin, at = found.span()
        if found[1]:
            end = page.find("-->", at)
            at = end + 3 if end >= 0 else len(page)
            yield begin, at, "", "", ""
            continue
        if at > last:
            return
        end = tag_end(at) if found[3] else -1
        end = end if end >= 0 else page.index(">", at)
        name, attributes, at = (found[3] or "").lower(), page[at:end], end + 1
        if name in RAW and not found[2]:
            close = re.compile(f"</{re.escape(name)}\\s*>", re.I).search(page, at)
            at = close.end() if close else len(page)
        yield begin, at, found[2] or "", name, attributes


def containers(page: str) -> Page:
    """The page's containers in page order, with their text and how much of it is links."""
    root = Element("body", "body", 0, None, 0)
    found, stack, at = [root], [root], 0
    places: dict[str, list[int]] = defaultdict(list)  # where in the stack each tag is open
    around = [0]  # where containers are
    pieces: list[tuple[Element, str, bool]] = []

    def add(text: str) -> None:
        if text:
            pieces.append((stack[-1], text, bool(places["a"])))

    def close(depth: int) -> None:
        while len(stack) > depth:
            element = stack.pop()
            element.end = len(pieces)
            places[element.tag].pop()
            if element.step is not None:
                around.pop()

    for begin, end, closing, tag, attributes in markup(page):
        add(unescape(page[at:begin]))
        at = end
        if not tag:
            continue
        if tag not in INLINE:
            add(" ")
        if tag in ("html", "body"):
            continue
        if closing:
            if places[tag]:
                close(places[tag][-1])
            continue
        if tag in RAW or tag in VOID or attributes.endswith("/") and tag not in CONTAINERS:
            continue
        if tag in ENDS_PARAGRAPH and places["p"] and places["p"][-1] > around[-1]:
            close(places["p"][-1])
        names = [w for m in CLASSES.finditer(attributes) for w in next(filter(None, m.groups()), "").lower().split()] if attributes else []
        step = ".".join([tag, *sorted({re.sub(r"\d+", "#", n) for n in names})]) if tag in CONTAINERS else None
        in_article = (tag in OUTSIDE or bool(names)) and bool(places["article"])
        element = Element(tag, step, furniture_limit(tag, names, in_article), stack[-1], len(pieces))
        places[tag].append(len(stack))
        if step is not None:
            around.append(len(stack))
        stack.append(element)
        found.append(element)
    add(unescape(page[at:]))
    close(1)
    return settle(found, pieces)


def score(element: Element) -> int:
    return element.text - 2 * element.linked


def article_core(found: list[Element]) -> Element:
    """The innermost container that holds nearly all text outside links, but no part of an article element."""
    nested = [e for e in found if score(e) >= NEARLY_ALL * score(found[0])]
    return next((e for e in nested if e.tag == "article"), nested[-1] if nested and score(found[0]) > 0 else found[0])


def best_container(found: list[Element]) -> Element:
    """The article element, or the outermost container around the core that adds no furniture or lists of links."""
    best = article_core(found)
    around = best.parent if best.tag != "article" else None
    while around:
        if around.step is not None:
            if around.furniture > best.furniture or 2 * (around.linked - best.linked) > around.text - best.text:
                break
            best = around
        around = around.parent
    return best


def text_at(page: Page, path: str | None) -> str:
    """Text of the containers at the path, or of the page's own best one if they don't cover it.

    Where no container of the page stands out, half of the page's text is enough.
    """
    chosen, own = page.at(path), best_container(page.found)
    needed = own.text if article_core(page.found) is not page.found[0] else own.text / 2
    if not chosen or sum(e.text for e in chosen) < needed:
        chosen = [own]
    return " ".join(filter(None, map(page.text, chosen)))


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total: dict[tuple[str, str], float] = defaultdict(float)
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
            best = best_container(containers(page.as_py() or "").found)
            total[host, best.path] += best.text
        hosts, paths = zip(*total, strict=True) if total else ((), ())
        yield pa.RecordBatch.from_pydict({"host": pa.array(hosts, pa.string()), "path": pa.array(paths, pa.string()), "score": pa.array(total.values(), pa.float64())})


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text_at(containers(page.as_py() or ""), path) for page, path in zip(batch.column("html"), batch.column("path").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def with_host(pages: DataFrame) -> DataFrame:
    host = F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), r"^[a-z][a-z0-9+.-]*://([^/?#:]*)", 1)
    return pages.select("page_id", "url", "html", host.alias("host"))


def host_paths(pages: DataFrame) -> DataFrame:
    """The path with the highest score for each host. Votes are added up before the shuffle."""
    cast = arrays.map_batches(with_host(pages).select("host", "html"), _vote, "host string, path string, score double")
    total = cast.groupBy("host", "path").agg(F.sum("score").alias("score"))
    return total.groupBy("host").agg(F.max_by("path", F.struct("score", "path")).alias("path"))


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) for every row of ``pages``.

    A NULL page or one without an article gives an empty text. Pages without a host in their
    URL vote together.
    """
    joined = with_host(pages).join(host_paths(pages), "host", "left").select("page_id", "url", "html", "path")
    kind = pages.schema["page_id"].dataType.simpleString()
    read = arrays.map_batches(joined, _read, f"page_id {kind}, url string, text string")
    return read.withColumn("n_chars", F.length("text").cast("long"))
