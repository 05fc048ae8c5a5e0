"""Main text of web pages by text-to-tag ratios.

The standard library's parser streams a page's events into lines, one per block
of text. Each line's ratio of characters to tags is smoothed with a Gaussian, so
that a short paragraph between long ones isn't lost, and lines above a threshold
form the content clusters. The article is the container that holds most of
the clustered text; all its blocks are returned, short ones too, without the
elements that are never part of an article (menus, forms, notices, ...).

Such elements are known by their tag or name. Names also stand on wrappers around
whole pages (``header-fixed``), so an element is left out of what surrounds it, but
never hides the article inside it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstats.sources.tables import read_table

# Elements that never hold an article's text.
SKIPPED_TAGS = frozenset("button canvas head iframe input label math noscript object option script select style svg template textarea title".split())
# Elements that aren't part of the article around them.
SURROUNDING_TAGS = frozenset("aside dialog footer form header menu nav".split())
# First or last words of class names and roles that mark surroundings.
SKIPPED_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "copyright disqus footer form header masthead menu nav navbar navigation newsletter notice pagination popup "
    "promo promoted related search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)
# Further words of such elements' ids. Ids are often made from headings ("related-work"), so every word must be known.
ID_WORDS = frozenset("area bar bottom box buttons container global left links list main page posts primary right secondary site slot top wrapper".split())
# Names that mark such elements even in an article, where "search" or "copyright" can be a section's heading.
SKIPPED_IN_ARTICLES = frozenset(
    "ad ad-slot ads advert advertisement breadcrumbs comment-form comment-list comments comments-area cookie-banner cookie-notice "
    "disqus disqus-thread navbar newsletter-signup related-posts share-buttons sidebar social-links social-share sponsored".split()
)
COMMENTS = frozenset("comment comments disqus".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that start a new block of text.
BLOCK_TAGS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html "
    "li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset("article main".split())
BLOCKS = BLOCK_TAGS | SKIPPED_TAGS | SURROUNDING_TAGS
BOXES = frozenset("body div section td".split())
SPREAD = 1.5
THRESHOLD = 0.5


def _words(name: str | None) -> list[str]:
    return [w for w in (name or "").lower().replace("_", "-").split("-") if w and not w.isdigit()]


def _marks_surroundings(tag: str, key: str, name: str, in_article: bool) -> bool:
    """Whether an element with this id, or with this one of its classes or roles, isn't part of the article around it."""
    words = _words(name)
    if not words or (key == "id" and tag in HEADINGS):
        return False
    if in_article or tag == "section":
        return "-".join(words) in SKIPPED_IN_ARTICLES or "-".join(w for w in words if w not in ID_WORDS) in SKIPPED_IN_ARTICLES
    if key == "id":
        return not SKIPPED_NAMES.isdisjoint(words) and all(w in SKIPPED_NAMES or w in ID_WORDS for w in words)
    return words[0] in SKIPPED_NAMES or (words[-1] in SKIPPED_NAMES and words[0] not in ("has", "no", "with"))


class _Lines(HTMLParser):
    """Collects blocks as [texts, tags, element], and each element's tag, parent and whether it is a surrounding."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags = [""]
        self.parents = [0]
        self.surrounds = [False]
        self.in_comments = [False]
        self.open = [0]
        self.open_tags: Counter[str] = Counter()
        self.skipping = 0
        self.lines: list[list] = [[[], 1, 0]]

    def _new_line(self) -> None:
        if self.lines[-1][0]:
            self.lines.append([[], 1, self.open[-1]])
        else:
            self.lines[-1][2] = self.open[-1]

    def _close_last(self) -> str:
        tag = self.tags[self.open.pop()]
        self.open_tags[tag] -= 1
        if self.skipping >= len(self.open):
            self.skipping = 0
        return tag

    def _add(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        names = [(key, name) for key, value in attrs if value and key in ("class", "role", "id") for name in value.split()]
        in_article = any(self.open_tags[c] for c in CONTAINERS)
        surrounds = tag in SURROUNDING_TAGS or any(_marks_surroundings(tag, key, name, in_article) for key, name in names)
        surrounds = surrounds and tag not in ("html", "body", "main")
        comments = surrounds and any(not COMMENTS.isdisjoint(_words(name)) for _, name in names)
        self.in_comments.append(comments or self.in_comments[self.open[-1]])
        self.surrounds.append(surrounds)
        self.parents.append(self.open[-1])
        self.tags.append("main" if ("role", "main") in attrs else tag)
        self.open.append(len(self.tags) - 1)
        self.open_tags[self.tags[-1]] += 1
        if not self.skipping and tag in SKIPPED_TAGS:
            self.skipping = len(self.open) - 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        last = self.tags[self.open[-1]]
        if tag in BLOCKS and last == "p" or tag in ("li", "td", "tr", "dt", "dd") and last == tag:
            self._close_last()  # an end tag left out
        if tag == "br":
            self.handle_data("\n")
        if tag not in VOID_TAGS:
            self._add(tag, attrs)
        if tag in BLOCKS:
            self._new_line()
        self.lines[-1][1] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self.open_tags[tag] and self.open_tags["main"] and self.tags[self.open[-1]] == "main":
            self._close_last()  # another element with the role of main
        while self.open_tags[tag] and self._close_last() != tag:
            pass
        if tag in BLOCKS:
            self._new_line()
        else:
            self.lines[-1][1] += 1

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.lines[-1][0].append(data)


def _clustered(ratios: np.ndarray) -> np.ndarray:
    """Lines whose smoothed text-to-tag ratio exceeds the threshold."""
    reach = np.arange(-4, 5)
    window = np.exp(-0.5 * (reach / SPREAD) ** 2)
    smooth = np.convolve(ratios, window / window.sum(), mode="full")[4:-4]
    return smooth >= min(smooth.max(), THRESHOLD * smooth.std() + THRESHOLD * smooth.mean())


def main_text(html: str) -> str:
    """The article's blocks, each with single spaces, joined by one space."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    lines = [(" ".join("".join(texts).split()), tags, element) for texts, tags, element in parser.lines]
    lines = [x for x in lines if x[0]]
    if not lines:
        return ""
    lengths = np.array([len(t) for t, _, _ in lines], dtype=float)
    content = _clustered(lengths / np.array([tags for _, tags, _ in lines]))
    weight = np.zeros(len(parser.tags))
    np.add.at(weight, [e for _, _, e in lines], lengths * content)
    for element in range(len(weight) - 1, 0, -1):
        if not parser.surrounds[element]:
            weight[parser.parents[element]] += weight[element]
    within = _container(parser, weight)
    inside = [element == within for element in range(len(weight))]
    for element in range(within + 1, len(weight)):
        inside[element] = inside[parser.parents[element]] and not parser.surrounds[element]
    return " ".join(text for text, _, element in lines if inside[element])


def _container(parser: _Lines, weight: np.ndarray) -> int:
    """The heaviest article or main element, else the smallest box with all clustered text.

    Those inside menus, sidebars and the like count only if there is no other, and
    those in reader comments never."""
    hidden = [False] * len(weight)
    for element in range(1, len(weight)):
        hidden[element] = parser.surrounds[element] or hidden[parser.parents[element]]
    named = [e for e, tag in enumerate(parser.tags) if tag in CONTAINERS and weight[e] > 0 and not parser.in_comments[e]]
    if named:
        return max(named, key=lambda e: (not hidden[e], weight[e], parser.tags[e] == "article", -e))
    top = 0
    if not weight[0]:
        wrappers = [e for e, surrounds in enumerate(parser.surrounds) if surrounds and parser.tags[e] in BOXES and not parser.in_comments[e]]
        top = max(wrappers, key=lambda e: (weight[e], -e), default=0)
    under = [e == top for e in range(len(weight))]
    for element in range(top + 1, len(weight)):
        under[element] = under[parser.parents[element]] and not parser.surrounds[element]
    return max((e for e, tag in enumerate(parser.tags) if under[e] and tag in BOXES and weight[e] == weight[top]), default=top)


def extract_pages(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text, n_chars (code points of the text).

    NULL and empty pages, and pages without an article, have an empty text.
    Character references are decoded; pages with missing end tags or cut short
    are read as far as they go. Repeated rows are each returned.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(html or "") for html in batch["html"]]
            yield batch[["page_id", "url"]].assign(text=texts, n_chars=[len(t) for t in texts])

    types = dict(pages.dtypes)
    return pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).mapInPandas(
        extract, f"page_id {types['page_id']}, url {types['url']}, text string, n_chars long"
    )


def text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_pages(read_table(spark, tables_dir, "pages"))
