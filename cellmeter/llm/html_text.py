"""The main text of a web page.

The page is read as a stream of parser events, which gives lines: the text of
one block each, with the tags seen in it. Running text has much text for each
tag, menus little. The ratio, smoothed over neighbouring lines, parts the lines
into content and the rest, and the element that holds most of the content is
the article. All its lines are the text, short ones too. Elements whose name or
class says that they are something else (menus, adverts, comments) don't count,
unless they hold nearly the whole page.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin and end a line.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
#: Elements that never hold main text.
SKIPPED = frozenset("aside button canvas dialog footer head iframe menu nav noscript object script select style svg template textarea title".split())
#: Blocks that an element of the same name or of one of these ends, since their end tags may be left out.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Words that mark something else than the article, if a class, id or role consists of them and of plain ones.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs comment comments commentlist complementary consent contentinfo "
    "cookie cookies disclaimer disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted "
    "recommended related replies respond share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget widgets".split()
)
PLAIN = frozenset(
    "area article articles bar block bottom box button buttons container content entry form global icons inner item left link links list main message outer page "
    "post posts primary right secondary section side site slot stories text top unit wrap wrapper zone".split()
)
OWN = frozenset(("article", "entry", "post"))
NAME_WORDS = re.compile(r"[^\W\d_]+")
ARTICLE, MAIN = "article", "main"
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
#: Lines over which the ratio is smoothed, and the share of the content that the article's element holds at least.
WIDTH, MOST = 1.0, 0.8
#: Difference between the two clusters' mean ratios, as a logarithm, from which on there are two.
APART = 1.0
#: A form, or an element with a marking name, that holds this share of a page's text and so many characters is the page itself.
WHOLE, LONG = 0.9, 250
NEVER, DOUBTED = 1, 2


def marking(name: str) -> bool:
    """Whether a class, id or role says that the element is something else than the article or its header."""
    words = set(NAME_WORDS.findall(name.lower()))
    return not words.isdisjoint(MARKS) and words <= MARKS | PLAIN and not ("header" in words and words & OWN)


class Page(HTMLParser):
    """Collects the lines of a page: the text of one block each.

    Elements are numbered in the order of their start tags, so those inside
    another one follow it without a gap. Element 0 is the page.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.names, self.parents = [""], [0]
        #: For each element the innermost one around it, or itself, that may be dropped, and why.
        self.doubts, self.reasons = [0], {0: 0}
        self.open, self.open_blocks = [0], [0]
        self.open_by_name: dict[str, list[int]] = defaultdict(list)
        #: Texts as (line, element in doubt, text); for each line its element and number of tags.
        self.texts: list[tuple[int, int, str]] = []
        self.elements, self.line_tags = [], []
        self.tags, self.ended = 0, True

    def _line(self) -> None:
        """End the line; the next one begins with its first text."""
        if not self.ended:
            self.line_tags[-1] += self.tags
        self.tags, self.ended = 0, True

    def _close(self, place: int) -> None:
        """End the open elements from `place` on."""
        while len(self.open) > place:
            self.open_by_name[self.names[self.open.pop()]].pop()
        while self.open_blocks[-1] >= place:
            self.open_blocks.pop()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.tags += 1
        if tag in VOID:
            if tag == "br":
                self.handle_data("\n")
            elif tag == "hr":
                self._line()
            return
        if tag in BLOCKS:
            closes = {"p"} | CLOSES.get(tag, set())
            while self.names[self.open[self.open_blocks[-1]]] in closes:
                self._close(self.open_blocks[-1])
        number, around = len(self.names), self.doubts[self.open[-1]]
        reason = self._reason(tag, attrs)
        if reason:
            self.reasons[number] = reason
        self.names.append(tag)
        self.parents.append(self.open[-1])
        self.doubts.append(number if reason else around)
        self.open_by_name[tag].append(len(self.open))
        if tag in BLOCKS:
            self.open_blocks.append(len(self.open))
            self._line()
        self.open.append(number)

    def _reason(self, tag: str, attrs: list) -> int:
        """Whether an element is dropped (NEVER main text), may be (DOUBTED) or stays (0)."""
        inside = self.open_by_name[ARTICLE] or self.open_by_name[MAIN]
        if tag in SKIPPED or any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs):
            return NEVER
        if tag == "header":  # an article's own header holds its title
            return 0 if inside else NEVER
        if tag in (ARTICLE, MAIN, "html", "body"):
            return 0
        names = [name for k, v in attrs if v and k in ("class", "id", "role") for name in v.split()]
        marks = [name for name in names if marking(name) and not (inside and "header" in name.lower())]
        return DOUBTED if tag == "form" or marks else 0

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        places = self.open_by_name[tag]
        # An inline end tag doesn't end the blocks around it.
        if places and (tag in BLOCKS or places[-1] > self.open_blocks[-1]):
            self._close(places[-1])
        if tag in BLOCKS:
            self._line()

    def handle_data(self, data: str) -> None:
        if self.ended:
            self.elements.append(self.open[-1])
            self.line_tags.append(1)
            self.ended = False
        self.texts.append((len(self.elements) - 1, self.doubts[self.open[-1]], data))

    def dropped(self) -> set[int]:
        """The elements in doubt whose text doesn't count."""
        sizes = dict.fromkeys(self.reasons, 0)
        for _, element, text in self.texts:
            sizes[element] += len(text.strip())
        out = set()
        for element in sorted(self.reasons, reverse=True):
            if element and self.reasons[element] != NEVER:
                sizes[self.doubts[self.parents[element]]] += sizes[element]
        for element in sorted(self.reasons):
            whole = sizes[element] >= max(LONG, WHOLE * sizes[0])
            if element and (self.doubts[self.parents[element]] in out or self.reasons[element] == NEVER or not whole):
                out.add(element)
        return out


def content_lines(sizes: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Which lines are content: those on the upper side of the smoothed text-to-tag ratio's two clusters."""
    ratio = np.log1p(sizes / tags)
    reach = np.arange(-3, 4)
    kernel = np.exp(-0.5 * (reach / WIDTH) ** 2)
    smooth = np.convolve(np.pad(ratio, 3, mode="edge"), kernel / kernel.sum(), mode="valid")
    threshold, apart = smooth.mean(), 0.0
    for _ in range(20):  # the middle between the means of the two sides
        low, high = smooth[smooth < threshold], smooth[smooth >= threshold]
        if not len(low) or not len(high):
            break
        moved, apart = (low.mean() + high.mean()) / 2, high.mean() - low.mean()
        if moved == threshold:
            break
        threshold = moved
    # Where the two differ little, all lines are of one kind.
    return smooth >= (threshold if apart > APART else 0)


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by an empty line; empty if there is none.

    Character references are decoded and white space inside a block becomes one
    space. A page without an article or main element gives the lines within the
    element that holds most of its content lines, and within those around it, as
    long as what they add is mostly content too.
    """
    if not html:
        return ""
    page = Page()
    page.feed(html)
    page.close()
    dropped = page.dropped()
    parts: list[list[str]] = [[] for _ in page.elements]
    for line, element, text in page.texts:
        if element not in dropped:
            parts[line].append(text)
    lines = [(page.elements[i], page.line_tags[i], text) for i, own in enumerate(parts) if (text := " ".join("".join(own).split()))]
    if not lines:
        return ""
    elements, tags, texts = zip(*lines)
    sizes = np.array([len(text) for text in texts])
    content = sizes * content_lines(sizes, np.array(tags))
    headings = np.array([size * (page.names[e] in HEADINGS) for e, size in zip(elements, sizes.tolist())])
    # The content, the text that may belong to it, and all text inside each element; and the last element inside it.
    held, last = np.zeros((len(page.names), 3), np.int64), list(range(len(page.names)))
    np.add.at(held, list(elements), np.column_stack([content, np.maximum(content, headings), sizes]))
    for element in range(len(held) - 1, 0, -1):
        parent = page.parents[element]
        held[parent] += held[element]
        last[parent] = max(last[parent], last[element])
    # Elements are numbered in order, so the last one that holds enough is the innermost.
    path = [int(np.flatnonzero(held[:, 0] >= MOST * held[0, 0])[-1])]
    while path[-1]:
        path.append(page.parents[path[-1]])
    outermost = {page.names[e]: e for e in path}
    found = outermost.get(ARTICLE, outermost.get(MAIN))
    if found is None:
        path = path[next(i for i, e in enumerate(path) if page.names[e] not in ("p", "li", "td", "blockquote", "pre", *HEADINGS)) :]
        found = path[0]
        for around in path[1:]:
            _, fitting, more = held[around] - held[found]
            if page.names[around] in ("body", "html", "") or 2 * fitting < more:
                break
            found = around
    return "\n\n".join(text for element, text in zip(elements, texts) if found <= element <= last[found])


def extracted(html: Column) -> Column:
    """string: the main text of each page; empty for a null page."""

    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return text(html)
