"""Main text of web pages as the maximum-scoring run of their blocks.

A page becomes a row of blocks: the words between two block-level tags, and
the tags that lead to them.  Words score positive and tags negative, and one
linear scan finds the contiguous run with the highest sum: the article.

The weights of the tags are learned from pages that mark their article
themselves.  Those marks are never used as a feature, so the weights hold
for pages without them.  Elements that can't hold article text by their
meaning or by their name (scripts, menus, adverts, comments of readers) are
left out before the scan.  A name can mislead, as "has-sidebar" on the frame
of a whole page, and so can a form around it: where such an element holds far
more words than the article found without it, or a main heading and more
words, the scan is repeated with its content.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bound of the training sample, and characters of a page that may join it.
TRAINING_PAGES = 400
TRAINING_CHARACTERS = 200_000
_ROUNDS = 12
_LEAST_COST = 0.01

#: Elements without article text.
_SKIPPED = frozenset("""script style head title noscript template iframe object svg math canvas nav
    header footer aside button select option textarea input label dialog menu""".split())
#: Words in class or id names of elements without article text.
_SKIPPED_NAMES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies disqus footer masthead menu nav navbar navigation newsletter
    notice popup promo promoted related replies respond share sharing sidebar skip social sponsor
    sponsored subscribe toolbar widget""".split())
#: Words that begin the names of readers' comments, which can be longer than the article.
_READERS = re.compile(r"(?:^|\s)(?:comments?|disqus|replies|respond)(?![a-z])")
#: An element without a main heading counts as misnamed from so many times the article's words on.
_FAR_MORE = 10
#: Elements whose content is plain text up to their end tag.
_RAW = frozenset("script style title textarea noscript iframe template".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that stay inside a line of text.
_INLINE = frozenset("""a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp
    small span strike strong sub sup time tt u var wbr""".split())
_MARKS = frozenset(["article", "main"])
#: What a page's head may hold; any other element ends it.
_IN_HEAD = frozenset("base link meta noscript script style template title".split())
_ENDS_PARAGRAPH = frozenset("""address article aside blockquote center details dialog dir div dl
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre
    search section summary table ul li dt dd""".split())
#: By start tag, the open elements that it ends, and those that it can't see beyond.
_CELLS, _TABLE = frozenset(["td", "th"]), frozenset(["table"])
_ENDS = {name: (frozenset("p"), frozenset("td th caption table button object".split()))
         for name in _ENDS_PARAGRAPH} | {
    "li": (frozenset(["li", "p"]), frozenset("ul ol menu td th table".split())),
    "dt": (frozenset(["dt", "dd", "p"]), frozenset("dl td th table".split())),
    "dd": (frozenset(["dt", "dd", "p"]), frozenset("dl td th table".split())),
    "td": (_CELLS, _TABLE), "th": (_CELLS, _TABLE), "tr": (_CELLS | {"tr"}, _TABLE),
    "option": (frozenset(["option"]), frozenset(["select"])),
} | {name: (_CELLS | {"tr", "thead", "tbody", "tfoot"}, _TABLE)
     for name in ("thead", "tbody", "tfoot")}
#: Quotation marks count only behind an equals sign.  A tag without end reaches to the page's end.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)
                      |<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|))*+)(?:>|\Z)""",
                  re.S | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_NAME_PARTS = re.compile(r"[^a-z]+")


@dataclass
class LeftOut:
    """An element that was left out for its name, or for being a form."""

    place: int
    is_form: bool
    of_readers: bool
    words: int = 0
    has_heading: bool = False

    def may_hold_article(self, found: int) -> bool:
        """Whether it may hold the article, if ``found`` words are the best run without it."""
        if self.has_heading and self.words > found:
            return True
        return not self.of_readers and self.words > _FAR_MORE * max(found, not self.is_form)


def _names(attributes: str) -> str:
    return " ".join("".join(found) for found in _NAMES.findall(attributes)).lower()


def _is_skipped(name: str, attributes: str) -> bool:
    if name in _SKIPPED or name == "form":
        return True
    if not attributes or name in ("html", "body", *_MARKS):
        return False
    return not _SKIPPED_NAMES.isdisjoint(_NAME_PARTS.split(_names(attributes)))


class _Open:
    """The open elements of a page, with the end tags that HTML lets authors omit."""

    def __init__(self):
        self.names: list[str] = []
        self.count: Counter = Counter()

    def _cut(self, place: int) -> None:
        for name in self.names[place:]:
            self.count[name] -= 1
        del self.names[place:]

    def start(self, name: str) -> None:
        """End what a start tag ends."""
        if self.count["head"] and name not in _IN_HEAD and name != "head":
            self._cut(self.names.index("head"))
        ended, walls = _ENDS.get(name, ((), ()))
        if any(self.count[x] for x in ended):
            last = None
            for place in range(len(self.names) - 1, -1, -1):
                if self.names[place] in walls:
                    break
                if self.names[place] in ended:
                    last = place
            if last is not None:
                self._cut(last)

    def push(self, name: str) -> None:
        self.names.append(name)
        self.count[name] += 1

    def end(self, name: str) -> None:
        """End the innermost element of that name, and all inside it."""
        if self.count[name]:
            place = len(self.names) - 1
            while self.names[place] != name:
                place -= 1
            self._cut(place)


def _after_raw(page: str, name: str, position: int) -> int:
    """Where the page goes on after the plain text of an element."""
    end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, position)
    return end.end() if end else len(page)


def blocks(page: str, everything: bool = False, kept: Collection[int] = (),
           left_out: list[LeftOut] | None = None) -> Iterator[tuple[list[str], str, bool]]:
    """(tags before it, text, inside a marked article) of every block of a page.

    ``everything`` keeps the elements that are left out by meaning or name,
    except those that hold no text to read.  ``kept`` has the places of elements
    to keep in spite of their name; the others are added to ``left_out``.
    """
    pieces: list[str] = []
    tags: list[str] = []
    position, skipping, depth, marked = 0, None, 0, 0
    opened, named = _Open(), None

    def block():
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        return text

    while True:
        found = _TAG.search(page, position)
        if skipping is None:
            pieces.append(page[position:found.start() if found else len(page)])
        elif named:
            named.words += len(page[position:found.start() if found else len(page)].split())
        if found is None:
            break
        position = found.end()
        closing, name, attributes = found[1], (found[2] or "").lower(), found[3]
        if not name:
            continue
        # Tags inside a line count only where the skipped element is one.
        nests = (name not in _INLINE or name == skipping) and name not in _VOID
        if closing and nests:
            opened.end(name)
        elif not closing:
            opened.start(name)
        if skipping is not None:
            if len(opened.names) > depth:
                if named and name == "h1":
                    named.has_heading = True
                if not closing and name in _RAW:
                    position = _after_raw(page, name, position)
                elif not closing and nests and not attributes.endswith("/"):
                    opened.push(name)
                continue
            itself = closing and name == skipping and len(opened.names) == depth
            skipping = None
            if itself:
                continue
        if name not in _INLINE:
            text = block()
            if text:
                yield tags, text, marked > 0
                tags = []
        if not closing and (name in _RAW if everything else (
                found.start() not in kept and _is_skipped(name, attributes))):
            if name in _RAW:
                position = _after_raw(page, name, position)
            elif name not in _VOID and not attributes.endswith("/"):
                skipping, depth, named = name, len(opened.names), None
                if left_out is not None and name not in _SKIPPED:
                    named = LeftOut(found.start(), name == "form",
                                    bool(_READERS.search(_names(attributes))))
                    left_out.append(named)
                opened.push(name)
            tags.append(name)
            continue
        if not closing and nests and not attributes.endswith("/"):
            opened.push(name)
        if name in _MARKS:
            marked += -1 if closing else 1
        else:
            tags.append(closing + name)
    text = block()
    if text:
        yield tags, text, marked > 0


def best_run(scores: list[tuple[float, float]]) -> tuple[int, int]:
    """Start and end of the run with the highest sum; (0, 0) if there is no block.

    Each block has the cost of the tags before it and the gain of its words.
    A run doesn't pay for the tags that lead to its first block.
    """
    best, chosen, total, start = 0.0, (0, 0), 0.0, 0
    for place, (cost, gain) in enumerate(scores):
        if total <= cost:
            total, start = gain, place
        else:
            total += gain - cost
        if total > best:
            best, chosen = total, (start, place + 1)
    return chosen


def _scores(found: list, costs: dict[str, float], unknown: float) -> list[tuple[float, float]]:
    return [(sum(costs.get(t, unknown) for t in tags), float(len(text.split())))
            for tags, text, _ in found]


def learn_costs(pages: list[list]) -> dict[str, float]:
    """Cost of every tag, in words, from the blocks of marked pages.

    A tag starts at the share of its uses that lie outside of articles.  Then
    a structured perceptron corrects: where the best run misses the marked
    article, tags that it should not have crossed become dearer, and tags
    that it should have crossed cheaper, mostly those found outside.
    """
    uses, outside = Counter(), Counter()
    for found in pages:
        for tags, _, marked in found:
            uses.update(tags)
            outside.update([] if marked else tags)
    share = {tag: outside[tag] / uses[tag] for tag in uses}
    costs = {tag: max(_LEAST_COST, part) for tag, part in share.items()}
    for step in range(_ROUNDS):
        missed = 0
        for found in pages:
            inside = [place for place, (_, _, marked) in enumerate(found) if marked]
            if not inside:
                continue
            wanted = (inside[0], inside[-1] + 1)
            run = best_run(_scores(found, costs, 1.0))
            if run == wanted:
                continue
            missed += 1
            for (start, end), change in ((run, 1.0), (wanted, -1.0)):
                for tags, _, _ in found[start + 1:end]:
                    for tag in tags:
                        costs[tag] = max(_LEAST_COST,
                                         costs[tag] + change * share[tag] ** 2 / (step + 1))
        if not missed:
            break
    return costs


def main_text(page: str, costs: dict[str, float]) -> str:
    """Article text of one page: its blocks in order, joined by a space."""
    kept: set[int] = set()
    while True:
        left_out: list[LeftOut] = []
        found = list(blocks(page, kept=kept, left_out=left_out))
        start, end = best_run(_scores(found, costs, 1.0))
        text = " ".join(text for _, text, _ in found[start:end])
        words = len(text.split()) if left_out else 0
        misnamed = {x.place for x in left_out if x.may_hold_article(words)}
        if not misnamed:
            return text
        kept |= misnamed


def train(pages: DataFrame, id_column: str = "page_id", html_column: str = "html",
          sample: int = TRAINING_PAGES) -> dict[str, float]:
    """Learn the costs from at most ``sample`` pages that mark one article, spread by hash.

    Without such pages every tag costs one word.
    """
    marks = F.regexp_count(F.col("page"), F.lit("(?i)<(article|main)[\\s>]"))
    chosen = (pages.select(F.col(id_column).alias("id"), F.col(html_column).alias("page"))
              .where((F.length("page") <= TRAINING_CHARACTERS) & (marks == 1)))
    rows = chosen.orderBy(F.xxhash64("id"), "id").limit(sample).select("page").collect()
    return learn_costs([list(blocks(row["page"], everything=True)) for row in rows])


def article_text(pages: DataFrame, costs: dict[str, float], html_column: str = "html") -> Column:
    """Column of the main text of each page; empty for null, empty and wordless pages.

    Character references are decoded, white space inside a block becomes one
    space, and nothing else is changed or cut.
    """
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page or "", costs) for page in batch], dtype=object)

    return extract(pages[html_column])
