"""Main text of web pages by tag-path ratios."""

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.shared import batch_udf

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = frozenset("""address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre search
    section select summary table tbody td tfoot th thead title tr ul""".split())
#: Elements whose text is not read.
DROPPED = frozenset("""audio button canvas datalist head iframe map math noscript object script select style svg template
    textarea title video""".split())
#: Elements beside an article.
OUTSIDE = frozenset("aside dialog footer form header menu nav search".split())
#: Words in a class, id or role that mark such elements too, except in names like ``no-sidebar``.
OUTSIDE_WORDS = frozenset("""ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies disqus footer gdpr masthead menu menubar modal nav navbar
    navigation newsletter notice notification pagination popup promo promoted promotion related replies reply respond search
    share sharing sidebar skip social sponsor sponsored subscribe toolbar widget""".split())
#: What an opening tag closes when it is still open: (these, up to the nearest of those).
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
          "option": ({"option"}, {"select"})}
WORD = re.compile(r"(?:(no|has|with|without)[-_]+)?([a-z]+)")
PUNCTUATION = re.compile(r"[.,;:!?。，、；：！？]")


def set_apart(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether an element's tag or attributes say that it lies beside the article."""
    if tag in OUTSIDE:
        return True
    return tag not in ("html", "body", "article", "main") and any(
        name in ("class", "id", "role") and value and any(not prefix and word in OUTSIDE_WORDS for prefix, word in WORD.findall(value.lower()))
        or name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs)


class PathReader(HTMLParser):
    """Reads a page into a tree of elements and blocks of text.

    ``parents``, ``tags`` and ``apart`` describe the elements in page order, the
    page itself first.  A block is (its element, text, whether most of it is
    links).  Memory grows with the page, however deep its elements lie.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.apart = [0], [""], [False]
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, element, whether its text is dropped
        self.counts = Counter()
        self.blocks: list[tuple[int, str, bool]] = []
        self.text: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        if self.text and (text := " ".join("".join(self.text).split())):
            self.blocks.append((self.open[-1][1], text, 2 * self.linked > len(text)))
        self.text, self.linked = [], 0

    def close_from(self, i: int) -> None:
        if self.open[-1][1] != self.open[i - 1][1]:
            self.end_block()
        self.counts.subtract(tag for tag, _, _ in self.open[i:])
        del self.open[i:]

    def close_to(self, tags: set, barrier: set) -> None:
        if any(self.counts[t] for t in tags):
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] in tags:
                    return self.close_from(i)
                if self.open[i][0] in barrier:
                    return

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES:
            self.close_to(*CLOSES[tag])
        elif tag in BLOCK and tag != "br":
            self.close_to({"p"}, {"div", "article", "section", "td", "li", "blockquote", "body"})
        apart = set_apart(tag, attrs)
        if tag in BLOCK or apart:
            self.end_block()
        if tag not in VOID:
            _, element, dropped = self.open[-1]
            if tag in BLOCK or apart:
                self.parents.append(element)
                self.tags.append(tag)
                self.apart.append(apart)
                element = len(self.parents) - 1
            self.counts[tag] += 1
            self.open.append((tag, element, dropped or tag in DROPPED))

    def handle_endtag(self, tag):
        if self.counts[tag]:
            self.close_from(next(i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag))

    def handle_data(self, data):
        if not self.open[-1][2]:
            self.text.append(data)
            self.linked += len(data.strip()) if self.counts["a"] else 0

    def within(self, values: dict[int, int]) -> list[int]:
        """For every element, the sum of the values of all elements in it and its own."""
        total = [values.get(i, 0) for i in range(len(self.parents))]
        for i in range(len(total) - 1, 0, -1):
            total[self.parents[i]] += total[i]
        return total

    def readable(self) -> list[tuple[int, str, bool]]:
        """The blocks that do not lie in an element set apart.

        An element with most of the page's sentences is no such element if it is a
        form or holds the main heading or all articles: it wraps the page.
        """
        sentences = Counter()
        for element, text, _ in self.blocks:
            sentences[element] += len(text) if PUNCTUATION.search(text) else 0
        sentences = self.within(sentences)
        titles = self.within({i: 1 for i, tag in enumerate(self.tags) if tag in ("h1", "main")})
        articles = self.within({i: 1 for i, tag in enumerate(self.tags) if tag == "article"})
        outside = [False]
        for i in range(1, len(self.parents)):
            wraps = 2 * sentences[i] > sentences[0] and (self.tags[i] == "form" or titles[i] or 0 < articles[i] == articles[0])
            outside.append(outside[self.parents[i]] or self.apart[i] and not wraps)
        return [block for block in self.blocks if not outside[block[0]]]


def content_blocks(page: PathReader, share: float, core: float = 0.8) -> list[str]:
    """The texts of the blocks that belong to the article, in page order.

    Text length and punctuation are summed for each path of tags and divided by
    the number of its blocks, smoothed over paths that follow each other and
    multiplied.  Paths with at least ``share`` of the best score hold content.  The
    article is the smallest element around ``core`` of their text.  It grows to the
    element around it while that adds content and no menus, and to an
    ``article`` or ``main`` around it, and keeps all blocks in it.
    """
    blocks, parents = page.readable(), page.parents
    if not blocks:
        return []
    numbers, paths = {}, [0]
    for parent, tag in zip(parents[1:], page.tags[1:]):
        paths.append(numbers.setdefault((paths[parent], tag), len(numbers) + 1))
    measures = {}
    for element, text, _ in blocks:
        measures.setdefault(paths[element], np.zeros(3))
        measures[paths[element]] += (len(text), 1 + len(PUNCTUATION.findall(text)), 1)
    table = np.array(list(measures.values()))
    ratios = table[:, :2] / table[:, 2:]
    near = np.pad(ratios, ((1, 1), (0, 0)), "edge")
    score = (0.25 * near[:-2] + 0.5 * ratios + 0.25 * near[2:]).prod(axis=1) * np.sqrt(table[:, 0])
    chosen = {path for path, s in zip(measures, score) if s >= share * score.max()}
    every, content, held, menus = Counter(), Counter(), Counter(), Counter()
    for element, text, links in blocks:
        every[element] += len(text)
        menus[element] += links
        if paths[element] in chosen:
            content[element] += len(text)
            held[parents[element]] += len(text)
    every, content, held, menus = map(page.within, (every, content, held, menus))
    article = max(i for i, size in enumerate(held) if size >= core * held[0])  # these elements lie in each other
    while article:
        up = parents[article]
        if menus[up] > menus[article] or content[up] - content[article] < 0.75 * (every[up] - every[article]):
            break
        article = up
    up = article
    while up:
        article = up if page.tags[up] in ("article", "main") else article
        up = parents[up]
    inside = [article == 0]
    for i in range(1, len(parents)):
        inside.append(i == article or inside[parents[i]])
    return [text for element, text, _ in blocks if inside[element]]


def main_text(html: Column, share: float = 0.2) -> Column:
    """The article of a page: references decoded, white space in a block made one space, blocks joined by one space."""
    def make():
        def one(html: str) -> str:
            reader = PathReader()
            reader.feed(html)
            reader.close()
            reader.end_block()
            return " ".join(content_blocks(reader, share))

        return lambda pages: pa.array([one(p) for p in pages.to_pylist()], pa.string())

    return batch_udf(make, "string")(html)


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page; a null, empty or text-free page has an empty text.

    Pages with the same or no id are read each on their own; other columns are left out.
    """
    return pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                        main_text(F.coalesce(F.col(html_col), F.lit(""))).alias("text"))
