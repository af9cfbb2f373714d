"""Main text of web pages by a maximum-scoring subsequence.

A page is a row of text blocks with tags between them.  Every word outside links scores one point, every
tag that is crossed costs points, and one scan finds the run of blocks with the highest score: the long
stretches of text that few tags interrupt.  What the tags cost is learned from pages that label their own
article.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecoweave.functions.markup import BLOCK, HIDDEN, Element, read_page, squash

#: Pages to learn from at most, chosen by a hash of the id, and the longest of them in characters.
SAMPLE_PAGES, SAMPLE_LENGTH = 400, 100_000
LABELS = frozenset(["article", "main"])
#: Costs before anything is learned: tags that articles are made of cost little, the edges of a labelled
#: article as much as a paragraph.
FIRST_COSTS = dict.fromkeys("b blockquote br code em figcaption figure h1 h2 h3 h4 h5 h6 i li ol p pre small span strong sub sup u ul".split(), 0.1)
FIRST_COSTS |= dict.fromkeys(LABELS, 30.0)
OTHER_COST = 1.5
#: Elements, and words in the class, id or role of any element, that hold no part of an article.
ASIDE = frozenset("aside button dialog footer form header input label menu nav select textarea".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments contentinfo consent cookie cookies"
    " disclaimer disqus footer header masthead menu modal nav navbar navigation navigator newsletter notice outbrain pager pagination"
    " popup promo promotion related reactions replies search share sharing sidebar signup skip social sponsor sponsored"
    " subscribe taboola teaser toolbar widget complementary".split()
)
_RATE, _PASSES = 0.1, 30


class Block:
    """One block of text: the tags crossed since the last block, those within it, its words outside links, its text."""

    __slots__ = ("before", "within", "words", "text", "labelled")

    def __init__(self, before: Counter[str], within: Counter[str], words: int, text: str, label: Element | None):
        self.before, self.within, self.words, self.text, self.labelled = before, within, words, text, label


def _holds_article(page: Element) -> set[Element]:
    """Elements around an article, a main element or a first heading."""
    out: set[Element] = set()
    for element in page.walk():
        if element.tag in LABELS or element.tag == "h1":
            while element and element not in out:
                out.add(element)
                element = element.parent
    return out


def _is_aside(element: Element, around: set[Element], in_article: bool) -> bool:
    if element.tag in LABELS or element.tag in ("html", "body"):
        # An article may be a reader's comment, but the page itself is never left out.
        return in_article and element.tag in LABELS and _has_aside_word(element)
    if element in around and (in_article or element.tag != "header"):
        return False
    return element.tag in ASIDE or _has_aside_word(element)


def _has_aside_word(element: Element) -> bool:
    for name in ("class", "id", "role"):
        for word in element.attrs.get(name, "").lower().replace("_", "-").split():
            # A page "with-sidebar" is no sidebar.
            if not word.startswith(("has-", "no-", "with-")) and not ASIDE_WORDS.isdisjoint(word.split("-")):
                return True
    return False


def text_blocks(html: str | None) -> list[Block]:
    """Blocks of shown text in page order, without menus, forms, adverts, comments and other asides.

    """
    page = read_page(html)
    around = _holds_article(page)
    out: list[Block] = []
    before, within, parts, unlinked, links = Counter(), Counter(), [], [], 0
    label: Element | None = None

    def end_block() -> None:
        nonlocal before, within, parts, unlinked
        text = squash("".join(parts))
        if text:
            out.append(Block(before, within, len("".join(unlinked).split()), text, label))
            before, within = Counter(), Counter()
        else:
            before += within
            within = Counter()
        parts, unlinked = [], []

    todo: list[tuple[Element | str, bool]] = [(x, True) for x in reversed(page.items)]
    while todo:
        at, opening = todo.pop()
        if isinstance(at, str):
            parts.append(at)
            unlinked.append(" " if links else at)
            continue
        block = at.tag in BLOCK
        if block:
            end_block()
        if opening and (at.tag in HIDDEN or _is_aside(at, around, label is not None)):
            continue
        (before if block else within)[at.tag] += 1
        links += (at.tag == "a") * (1 if opening else -1)
        if not opening:
            if at is label:
                label = None
        elif at.tag == "br":
            parts.append(" ")
            unlinked.append(" ")
        else:
            if at.tag in LABELS and label is None:
                label = at
            todo.append((at, False))
            todo.extend((x, True) for x in reversed(at.items))
    end_block()
    return out


def _cost(costs: dict[str, float], tags: Counter[str]) -> float:
    return sum(n * costs.get(tag, OTHER_COST) for tag, n in tags.items())


def best_region(blocks: list[Block], costs: dict[str, float], words: list[float] | None = None) -> tuple[int, int]:
    """First and end place of the blocks with the highest score; the first of equal ones.

    Tags before a region cost nothing.  ``words`` are the points of each block instead of its words.
    """
    best, found, score, first = 0.0, (0, 0), 0.0, 0
    for k, block in enumerate(blocks):
        score -= _cost(costs, block.before)
        if score <= 0:
            score, first = 0.0, k
        score += (words[k] if words else block.words) - _cost(costs, block.within)
        if score > best:
            best, found = score, (first, k + 1)
    return found


def _tags(blocks: list[Block], region: tuple[int, int]) -> Counter[str]:
    out: Counter[str] = Counter()
    for k in range(*region):
        out.update(blocks[k].within)
        if k > region[0]:
            out.update(blocks[k].before)
    return out


def learn_costs(pages: list[str]) -> dict[str, float]:
    """Costs of tags with which the scan finds the articles that pages label.

    A page's article is its labelled element with the most words.  Where the scan finds another region,
    tags of the article become cheaper and tags of that region dearer.  While learning, words of the
    article count half and others twice, so that the result holds with a margin.
    """
    costs = dict(FIRST_COSTS)
    sample = []
    for html in pages:
        blocks = text_blocks(html)
        sizes: Counter[Element] = Counter()
        for block in blocks:
            if block.labelled:
                sizes[block.labelled] += block.words
        if sizes:
            label = sizes.most_common(1)[0][0]
            inside = [k for k, block in enumerate(blocks) if block.labelled is label]
            words = [block.words * (0.5 if block.labelled is label else 2) for block in blocks]
            sample.append((blocks, words, (inside[0], inside[-1] + 1)))
    for _ in range(_PASSES):
        errors = 0
        for blocks, words, wanted in sample:
            found = best_region(blocks, costs, words)
            if found == wanted:
                continue
            errors += 1
            step = _tags(blocks, found)
            step.subtract(_tags(blocks, wanted))
            for tag, n in step.items():
                if n:
                    costs[tag] = costs.get(tag, OTHER_COST) * (1 + _RATE if n > 0 else 1 - _RATE)
        if not errors:
            break
    return costs


def main_text(html: str | None, costs: dict[str, float]) -> str:
    """The blocks of a page's best region, one a line; empty if it has no text."""
    blocks = text_blocks(html)
    return "\n".join(block.text for block in blocks[slice(*best_region(blocks, costs))])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    The text is the article without menus, headers, footers, sidebars, notices, adverts, forms, scripts
    and reader comments; character references are decoded and white space within a block is one space.
    Pages that are null, empty or without text have an empty text.  Rows don't affect each other beyond
    the learned costs; without labelled pages the costs are fixed.  Repeated rows stay, other columns are
    not read, and an empty table gives no rows.
    """
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).cast("string").alias("html"))
    labelled = pages.where((F.length("html") <= SAMPLE_LENGTH) & F.col("html").rlike("(?i)<(article|main)\\b"))
    # Only ids are compared between tasks; the pages themselves are read for the chosen ones.
    chosen = [row["page_id"] for row in labelled.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_PAGES).collect()]
    sample = labelled.where(F.col("page_id").isin(chosen)).limit(SAMPLE_PAGES).select("html").collect() if chosen else []
    costs = learn_costs(sorted(row["html"] for row in sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [main_text(html, costs) for html in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    schema = pages.select("page_id", "url", F.lit("").alias("text")).schema
    return pages.mapInArrow(run, schema).withColumn("n_chars", F.length("text").cast("long"))
