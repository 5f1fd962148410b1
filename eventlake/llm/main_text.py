"""Main text of web pages, by a minimum cut between content and boilerplate.

A page becomes a row of text blocks. A small classifier (`EVIDENCE`) says what it costs to
call a block main text or boilerplate, from the elements around it, its links and its
length. Neighbouring blocks also pay for being told apart, the more the closer they lie in
the document tree, so a short line between paragraphs stays with them. The cheapest
labelling of all blocks together is a minimum cut: terminal capacities are the classifier's
costs, links between blocks those of telling them apart. Each page is worked out on its own.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
comments are boilerplate. References such as `&amp;` are decoded, white space within a
block becomes one space, and blocks follow each other on lines of their own.

Results for unusual rows: a null or empty page, or one without main text, has an empty
text; broken or unclosed markup is read as far as it goes; repeated rows and rows without
an id are separate pages; further columns play no part.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.shared import SPACES, filled

#: What it costs to call a block with some evidence main text, and to call it boilerplate.
EVIDENCE = {
    "boilerplate": (20, 0),  # in a menu, footer, advert ...
    "article": (0, 10),  # in the article
    "outside": (10, 0),  # elsewhere, on a page that marks its article
    "text": (0, 2),
    "ten words": (0, 1),  # for each ten words, four times at most
    "sentence": (0, 1),  # ends like one
    "links": (4, 0),  # half of it or more is links
}
#: What it costs to tell two neighbours apart, and more if they share a parent element.
NEIGHBOURS, SIBLINGS = 1, 1

#: Elements whose text is never shown as text, or belongs to a form's controls.
_SILENT = set("script style title template noscript iframe object svg math button select textarea datalist".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text; all others begin and end a block.
_INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp
small span strike strong sub sup time tt u var wbr""".split())
#: A new one of these ends an open one: within its list, table or section at the latest.
_ENDS = {t: {t} for t in ("li", "option", "tr")} | {"dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}}
_HOLDS = set("ul ol dl table article section div main aside nav body".split())

_ARTICLE = {"article", "main"}
#: Elements that hold boilerplate: those that keep it even around an article, then those that an article may lie in.
_NEVER, _SELDOM = {"nav", "aside", "footer", "menu", "dialog"}, {"form", "header", "fieldset"}
#: Words of class, id and role names that mark reader comments and other boilerplate.
_COMMENTS = set("comment comments commentlist disqus replies respond".split())
_NAMES = set("""ad ads adslot advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies copyright
disclaimer footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notification pager pagination popup
promo promotion recommended related search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar
widget""".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACE = re.compile(f"[{SPACES}]{{2,}}|[{SPACES.strip(' ')}]")

#: A comment, declaration, tag with its attributes, or what stands for one; the last may lack its end.
_TAG = re.compile(r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*>?|/(?![A-Za-z])[^>]*>?
|(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*)(?P<attributes>(?:[^'">]++|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*+)>?)""".replace("\n", ""), re.S)
_NAMED = re.compile(r"""(?i)(?<![^\s"'/])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""")
#: Elements that hold no tags, and where each ends.
_RAW = {t: re.compile(rf"(?i)</{t}(?=[\s/>])") for t in ("script", "style", "title", "textarea", "iframe", "noscript")}


class _Page:
    """A page as elements (tag, names, parent, whether it holds a top heading) and blocks (text, its characters in links, element)."""

    def __init__(self, html: str):
        self.elements, self.blocks = [["", (), -1, False]], []
        self.open, self.silent, self.in_link, self.text, self.linked = [0], 0, False, [], 0
        at = 0
        while tag := _TAG.search(html, at):
            self.add(html[at : tag.start()])
            at, name = tag.end(), tag["name"]
            if name is None:
                continue
            name = name.lower()
            if tag["end"]:
                self.end(name)
            else:
                self.start(name, tag["attributes"])
                if name in _RAW:
                    close = _RAW[name].search(html, at)
                    at = close.start() if close else len(html)
        self.add(html[at:])
        self.end_block()

    def add(self, text: str):
        if text and not self.silent:
            text = unescape(text) if "&" in text else text
            self.text.append(text)
            if self.in_link:
                self.linked += len(text)

    def end_block(self):
        if self.text:
            if text := _SPACE.sub(" ", "".join(self.text)).strip(" "):
                self.blocks.append((text, self.linked, self.open[-1]))
            self.text, self.linked = [], 0

    def leave(self, depth: int):
        for k in self.open[depth:]:
            self.silent -= self.elements[k][0] in _SILENT
        del self.open[depth:]

    def start(self, tag: str, attributes: str):
        if tag == "a":
            self.in_link = True
        if tag == "br":
            self.text.append(" ")
        if tag in _INLINE or tag in _VOID and tag != "hr":
            return
        if tag in _SILENT:  # breaks no line
            self.elements.append([tag, (), self.open[-1], False])
            self.open.append(len(self.elements) - 1)
            self.silent += 1
            return
        self.end_block()
        if tag == "hr":
            return
        ends = _ENDS.get(tag, ())
        for depth in range(len(self.open) - 1, 0, -1):
            other = self.elements[self.open[depth]][0]
            if other == "p" or other in ends:
                self.leave(depth)
                if other in ends:
                    break
            elif other in _HOLDS:
                break
        names = " ".join(_NAMED.findall(attributes)) if attributes else ""
        if tag == "h1":
            for k in self.open:
                self.elements[k][3] = True
        self.elements.append([tag, {w.lower() for w in _WORD.findall(names)}, self.open[-1], False])
        self.open.append(len(self.elements) - 1)

    def end(self, tag: str):
        if tag == "a":
            self.in_link = False
        if tag in _INLINE or tag in _VOID:
            return
        if tag not in _SILENT:
            self.end_block()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.elements[self.open[depth]][0] == tag:
                return self.leave(depth)


def _surroundings(elements: list) -> list[str]:
    """For each element what it lies in: "boilerplate", for good if "never" an article, "article" or "outside"."""
    marked = any(tag in _ARTICLE for tag, *_ in elements)
    found = []
    for tag, names, parent, holds_heading in elements:
        around = found[parent] if parent >= 0 else "outside" if marked else ""
        # What holds the top heading isn't boilerplate by name: pages name their outermost elements after all they hold.
        named = () if holds_heading or tag in ("html", "body") else names
        if around == "never":
            pass
        elif tag in _NEVER or not _COMMENTS.isdisjoint(named):
            around = "never"
        elif tag in _ARTICLE:
            around = "article"
        elif (tag in _SELDOM and not (tag == "header" and around == "article")) or not _NAMES.isdisjoint(named):
            around = "boilerplate"
        found.append(around)
    return found


def smallest_cut(surplus: list[int], links: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes stay with the source in a minimum cut.

    `surplus` is each node's capacity from the source less that to the sink; links (a, b, capacity) go both ways.
    Flow goes from nodes with a surplus along shortest ways to those that lack some, until none is left.
    """
    n, left = len(surplus), list(surplus)
    out: list[list[int]] = [[] for _ in range(n)]
    to, room = [], []
    for a, b, capacity in links:
        for x, y in ((a, b), (b, a)):
            out[x].append(len(to))
            to.append(y)
            room.append(capacity)
    while True:
        sources = [i for i in range(n) if left[i] > 0]
        level, queue, lacking = [-1] * n, list(sources), False
        for i in sources:
            level[i] = 0
        for i in queue:
            lacking |= left[i] < 0
            for e in out[i]:
                if room[e] and level[to[e]] < 0:
                    level[to[e]] = level[i] + 1
                    queue.append(to[e])
        if not lacking:
            return [x >= 0 for x in level]
        tried = [0] * n
        for source in sources:
            at, way = source, []
            while left[source] > 0:
                if left[at] < 0:
                    flow = min(left[source], -left[at], *(room[e] for e in way))
                    for e in way:
                        room[e] -= flow
                        room[e ^ 1] += flow
                    left[source] -= flow
                    left[at] += flow
                    at, way = source, []
                elif tried[at] < len(out[at]):
                    e = out[at][tried[at]]
                    if room[e] and level[to[e]] == level[at] + 1:
                        way.append(e)
                        at = to[e]
                    else:
                        tried[at] += 1
                elif way:
                    at = to[way.pop() ^ 1]
                    tried[at] += 1
                else:
                    break


def main_text(html: str) -> str:
    """The blocks of a page that are main text, one per line."""
    page = _Page(html)
    around = _surroundings(page.elements)
    surplus, links, last_child = [], [], {}
    for i, (text, linked, element) in enumerate(page.blocks):
        words = text.count(" ") + 1
        place = {"never": "boilerplate"}.get(around[element], around[element])
        known = ["text", *["ten words"] * min(words // 10, 4)]
        known += [place] * bool(place) + ["sentence"] * (text[-1] in ".!?…。！？") + ["links"] * (2 * linked >= len(text))
        surplus.append(sum(EVIDENCE[k][1] - EVIDENCE[k][0] for k in known))
        parent = page.elements[element][2]
        sibling = last_child.get(parent)
        if i:
            links.append((i - 1, i, NEIGHBOURS + SIBLINGS * (sibling == i - 1)))
        if sibling is not None and sibling < i - 1:
            links.append((sibling, i, SIBLINGS))
        last_child[parent] = i
    kept = smallest_cut(surplus, links)
    return "\n".join(text for (text, _, _), keep in zip(page.blocks, kept, strict=True) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page, from rows with page_id, url and html."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield batch.select(["page_id", "url"]).append_column("text", pa.array(texts, pa.string()))

    kind = pages.schema["page_id"].dataType.simpleString()
    found = pages.select("page_id", "url", filled("html").alias("html")).mapInArrow(read, f"page_id {kind}, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))
