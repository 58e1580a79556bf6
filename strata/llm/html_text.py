"""Main text of web pages by tag-path ratios.

Every block of text has a path of tags from the root. A path whose blocks hold much text and
punctuation carries the article; one that holds short labels carries menus. Both ratios are
smoothed along the page, multiplied, and compared with a threshold to select content blocks.
The element around nearly all selected text is the article. Selected blocks are returned with
the headings, lists and short lines that stand among them in the article.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strata.llm.texts import map_texts

# Elements that run within a line of text; all others begin a new block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i ins kbd label
    mark nobr q rb rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript template xmp iframe noembed noframes".split())
# Elements that never hold the article.
ASIDE = frozenset("""head nav footer aside form menu dialog button select option fieldset object svg
    canvas audio video map""".split()) | RAW
# Words of class, id and role attributes that mark what stands around an article.
ASIDE_WORDS = frozenset("""ad ads adv advert adverts advertisement advertising banner sponsor sponsored
    promo promotion nav navbar navigation menu breadcrumb breadcrumbs sidebar aside widget related
    recommended footer masthead cookie cookies consent notice alert popup modal overlay newsletter
    subscribe signup login share sharing social toolbar pagination pager comment comments commentlist
    discussion disqus respond reply replies complementary contentinfo search""".split())
# Those that mark what readers wrote.
COMMENT_WORDS = frozenset("comment comments commentlist discussion disqus respond reply replies".split())
# An open element of the first kind ends where one of the second kind begins.
_CLOSED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
              "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}

# Comments, declarations, tags, and tags that are broken off or miss a quotation mark.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>
    |<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<[/a-zA-Z!?][^>]*(?:>|\Z)""", re.S | re.X)
_MARKING = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SENTENCE = re.compile(r"[.!?。！？؟](?:\s|\Z)")
_PUNCTUATION = re.compile(r"[.,;:!?。、，；：！？؟،]")


@dataclass
class Block:
    node: int
    text: str


# How much an element's names speak against an article in it.
PLAIN, MENTIONS, NAMED, COMMENTS = range(4)


class Page:
    """The blocks of text of a page in order, and the elements around them.

    Elements are numbered from 1 as they open, so each comes after its parent; element 0 is the
    page. Each keeps only a link to its parent, so that broken pages with thousands of elements
    inside each other take no longer than others.
    """

    def __init__(self, page: str):
        self.tag, self.parent, self.path = [""], [0], [0]
        self.aside, self.article, self.mark = [False], [False], [PLAIN]
        self.blocks: list[Block] = []
        self._paths: dict[tuple[int, str], int] = {}
        self._read(page)

    def _open(self, tag: str, parent: int, aside: bool, mark: int) -> int:
        self.tag.append(tag)
        self.parent.append(parent)
        self.path.append(self._paths.setdefault((self.path[parent], tag), len(self._paths) + 1))
        self.aside.append(aside or self.aside[parent])
        self.article.append(tag in ("article", "main") or self.article[parent])
        self.mark.append(mark)
        return len(self.tag) - 1

    def _read(self, page: str) -> None:
        at, node, pieces = 0, 0, []
        within: dict[str, int] = defaultdict(int)  # open elements by tag

        def end_block() -> None:
            text = " ".join(html.unescape("".join(pieces)).split())
            pieces.clear()
            if text:
                self.blocks.append(Block(node, text))

        def close(node: int) -> int:
            within[self.tag[node]] -= 1
            return self.parent[node]

        while m := _TAG.search(page, at):
            pieces.append(page[at:m.start()])
            at = m.end()
            tag = (m[2] or "").lower()
            if not tag:
                continue
            if m[1]:
                if tag not in INLINE or within[tag]:
                    end_block()
                if within[tag]:
                    while self.tag[node] != tag:
                        node = close(node)
                    node = close(node)
                continue
            aside = tag in ASIDE or tag == "header" and not self.article[node]
            mark = _mark(tag, m[3])
            if tag in INLINE and (tag in VOID or not aside and mark == PLAIN):
                if tag in VOID:
                    pieces.append(" ")
                continue
            end_block()
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
                continue
            if tag in VOID:
                continue
            while node and self.tag[node] in _CLOSED_BY and (
                    _CLOSED_BY[self.tag[node]] is None or tag in _CLOSED_BY[self.tag[node]]):
                node = close(node)
            node = self._open(tag, node, aside, mark)
            within[tag] += 1
        pieces.append(page[at:])
        end_block()

    def sums(self, values: dict[int, int], below: bool = False) -> list[int]:
        """What stands in each element, given what stands directly in some; ``below`` leaves that out."""
        total = [0] * len(self.tag)
        for node in range(len(self.tag) - 1, 0, -1):
            own = values.get(node, 0)
            total[self.parent[node]] += total[node] + own
            if not below:
                total[node] += own
        if not below:
            total[0] += values.get(0, 0)
        return total

    def inside(self, chosen: set[int]) -> list[bool]:
        """Whether each element is one of the chosen or in one."""
        found = [0 in chosen]
        for node in range(1, len(self.tag)):
            found.append(found[self.parent[node]] or node in chosen)
        return found


def _mark(tag: str, attributes: str) -> int:
    """Whether the names of an element mention an aside, begin with one, or begin with comments.

    "sidebar-left" names an aside, "has-sidebar" may describe what is around the article.
    """
    if not attributes or tag in ("html", "body", "article", "main"):
        return PLAIN
    names = [re.findall(r"[a-z0-9]+", name) for m in _MARKING.finditer(attributes)
             for name in (m[1] or m[2] or m[3] or "").lower().split()]
    first = {name[0] for name in names if name}
    if first & COMMENT_WORDS:
        return COMMENTS
    if first & ASIDE_WORDS:
        return NAMED
    return MENTIONS if any(word in ASIDE_WORDS for name in names for word in name) else PLAIN


def _without_asides(page: Page) -> list[Block]:
    """Drop the blocks of asides by tag, and by name unless the element holds the article.

    An element that mentions an aside holds the article if most of the text is in it. One named as
    an aside does if no sentence stands elsewhere, and comments are the text only of a page that has
    no other. Text in an article element always comes before text outside.
    """
    found = [b for b in page.blocks if not page.aside[b.node]]
    outer, worst = [0], [PLAIN]  # the nearest marked element, and the strongest mark around
    for node in range(1, len(page.tag)):
        outer.append(node if page.mark[node] else outer[page.parent[node]])
        worst.append(max(page.mark[node], worst[page.parent[node]]))
    texts: dict[int, int] = defaultdict(int)
    direct: dict[int, list[Block]] = defaultdict(list)
    for b in found:
        texts[b.node] += len(b.text)
        direct[outer[b.node]].append(b)
    held = page.sums(texts)
    total = [sum(size for n, size in texts.items() if worst[n] <= mark) for mark in range(COMMENTS + 1)]
    articles = page.sums({n: size for n, size in texts.items() if page.article[n]})
    opened, size, sentences, in_article = {0}, 0, False, False

    def add(blocks: list[Block]) -> None:
        nonlocal size, sentences, in_article
        size += sum(len(b.text) for b in blocks)
        sentences = sentences or any(_SENTENCE.search(b.text) for b in blocks)
        in_article = in_article or any(page.article[b.node] for b in blocks)

    add(direct[0])
    for node in sorted((n for n in range(1, len(page.tag)) if page.mark[n]), key=lambda n: (worst[n], n)):
        if outer[page.parent[node]] not in opened or 10 * held[node] <= total[worst[node]] or in_article and not articles[node]:
            continue
        if (held[node] > size, not sentences, not size)[worst[node] - 1]:
            opened.add(node)
            add(direct[node])
    return [b for b in found if outer[b.node] in opened]


def _smooth(values: np.ndarray) -> np.ndarray:
    """A weighted mean over two blocks to either side."""
    kernel = np.exp(-np.arange(-2, 3) ** 2 / 2)
    weights = np.convolve(np.ones(len(values)), kernel)[2:-2]
    return np.convolve(values, kernel)[2:-2] / weights


def main_text(page: str | None) -> str:
    """The article of a page, one line per block; empty if the page has none."""
    tree = Page(page or "")
    kept = _without_asides(tree)
    if not kept:
        return ""
    paths = [tree.path[b.node] for b in kept]
    size, marks, nodes = defaultdict(int), defaultdict(int), defaultdict(int)
    for b, path in zip(kept, paths, strict=True):
        size[path] += len(b.text)
        marks[path] += len(_PUNCTUATION.findall(b.text))
        nodes[path] += 1
    length = _smooth(np.array([size[p] / nodes[p] for p in paths]))
    stops = _smooth(np.array([(marks[p] + 1) / nodes[p] for p in paths]))
    score = length * stops
    chosen = score >= min(score.std(), score.max())
    selected: dict[int, int] = defaultdict(int)
    for b, own in zip(kept, chosen, strict=True):
        selected[b.node] += own * len(b.text)
    # the innermost element around nearly all selected text; inner elements come after outer ones
    held, total = tree.sums(selected, below=True), sum(selected.values())
    article = max((n for n in range(len(held)) if 10 * held[n] >= 9 * total), default=0)
    within = tree.inside({article})
    own = [i for i, b in enumerate(kept) if chosen[i] and within[b.node]]
    # elements whose other blocks belong to the article as well: around a selected block
    homes = {tree.parent[kept[i].node] for i in own} - {0}
    filled = tree.sums({kept[i].node: 1 for i in own})
    homes |= {n for n, tag in enumerate(tree.tag) if tag == "article" and filled[n]}
    shared = tree.inside(homes)
    return "\n".join(b.text for i, b in enumerate(kept) if chosen[i] or shared[b.node]
                     or within[b.node] and own[0] < i < own[-1])


def extract_texts(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text and n_chars (code points).

    Reads page_id, url and html only. A null or empty page, or one without an article, gets an
    empty text; repeated rows are extracted each.
    """
    def run(batch: pa.RecordBatch) -> dict:
        texts = [main_text(p.as_py()) for p in batch.column("html")]
        return {"page_id": batch.column("page_id"), "url": batch.column("url"),
                "text": pa.array(texts, pa.string()),
                "n_chars": pa.array([len(t) for t in texts], pa.int64())}

    return map_texts(pages.select("page_id", "url", "html"), run,
                     "page_id long, url string, text string, n_chars long", text="html")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_texts(spark.read.parquet(f"{tables}/pages.parquet"))
