"""Main text of web pages by tag-path ratios.

Every piece of text hangs on a path of tags from the root. Article text has long pieces
with much punctuation under few paths; menus and notices have short pieces under paths of
their own. Text length and punctuation are summed by path and divided by its pieces, the
ratios smoothed over neighbouring pieces in page order and fused with the path's own, and
the element that holds all paths above a threshold holds the content, with its headings and
short pieces.

Names such as "sidebar" or "comments" mark elements that rarely belong to the article, and
so does a form. Their text counts in the ratios all the same, since such an element may be
a wrapper of the whole page; it is left out unless it holds the content. Inside an article,
a header stays if it holds the title, and a name that only describes something else, such
as "share-price", removes no paragraph.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlake.llm.workers import python_session

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style noscript template svg iframe object canvas audio video textarea select math".split())
BOILERPLATE = frozenset("nav header footer aside button menu dialog".split())
UNBROKEN = INLINE | HIDDEN | {"button"}
"""Tags that do not end the paragraph they stand in."""
CONTAINERS = frozenset("html body main article section div td".split())
BESIDE = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre".split())
"""Title, lead and last words may stand beside the container of the long text."""
CLOSES_ITSELF = frozenset("li dt dd tr td th option".split())
MARKED = re.compile(
    r"(?:^|\s|(?<!\bwith)(?<!\bhas)(?<!\bno)[_-])(ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|header|footer|side-?bar|cookies?|consent|notice|popup|modal"
    r"|comments?|replies|disqus|share|social|related|newsletter|subscribe|login|signup|form|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
"""Names of elements beside the article; "with-sidebar" only says what stands next to an element."""
REPLIES = re.compile("comment|repl|disqus")
SECOND = re.compile(r"[_-]+([a-z]+)", re.IGNORECASE)
PARTS_OF_PAGES = frozenset(
    "area bar block body bottom box button buttons col column container content count feed field footer grid group head header heading icon icons inner item items label left"
    " link links list main media menu module nav outer overlay panel posts region right row section slot stories strip tab text thread title toggle top unit widget wrap wrapper".split()
)
"""In a name of two parts the second says what the element is: a "share-button" is for sharing, a "share-price" is not."""
TITLE_HEADER = re.compile(r"(?:^|[\s_-])(?:post|entry|article|story)[_-]+header(?:$|[\s_-])", re.IGNORECASE)
HEADER, DESCRIBED = "header of the article", "described"
"""Kinds of marked elements that are judged by their title, or text by text."""
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")
SPACE = re.compile(r"\s+")
LEAST_SCORE = 0.2
"""A path is content if its score is at least this share of the page's highest."""
HOLDING_SHARE = 0.5
"""An <article>, or marked elements with a title or an article, hold the content from this share of it on."""
WRAPPER_SHARE, WRAPPER_PIECES = 0.8, 3
"""Marked elements without either need this share of the content, and so many pieces of it."""

MOST_MARKS = 16
"""Marked elements around a text that are told apart; those further inside count as part of the last."""

Mark = tuple[int, str, int]
"""Marked elements around it, the word that marks it, its number."""
Block = tuple[int, str, tuple[Mark, ...]]


def mark_of(names: str, in_article: bool) -> str | None:
    """The word that marks an element with these names as no part of the article."""
    found, described = MARKED.search(names), None
    while found:
        second = SECOND.match(names, found.end(1))
        if not in_article or not second or second[1].lower() in PARTS_OF_PAGES:
            return found[1].lower()
        found, described = MARKED.search(names, found.end(1)), DESCRIBED
    return described


class _Paths:
    """Tag paths as numbers, each with its parent's; a container has a path of its own."""

    def __init__(self) -> None:
        self.tags, self.parents = [""], [-1]
        self.containers, self.articles = [0], [-1]  # innermost container and outermost article around each path
        self.known: dict[tuple[int, str], int] = {}

    def below(self, parent: int, tag: str, container: bool) -> int:
        if not container and (parent, tag) in self.known:
            return self.known[parent, tag]
        number = len(self.tags)
        self.tags.append(tag)
        self.parents.append(parent)
        self.containers.append(number if tag in CONTAINERS else self.containers[parent])
        self.articles.append(number if tag == "article" and self.articles[parent] < 0 else self.articles[parent])
        if not container:
            self.known[parent, tag] = number
        return number


class _Page(HTMLParser):
    """Text blocks in page order: path, text and the marked elements around it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.paths = _Paths()
        self.open: list[tuple[str, int, bool, bool, tuple[Mark, ...]]] = [("", 0, False, False, ())]  # tag, path, left out, in an article, marks
        self.blocks: list[Block] = []
        self.titled: set[Mark] = set()  # marked elements with a title
        self.with_article: set[Mark] = set()
        self.free_article = False
        self.text: list[str] = []
        self.path, self.marks = 0, ()
        self.serial = 0

    def end_block(self) -> None:
        if self.text:
            text = SPACE.sub(" ", "".join(self.text)).strip()
            if text:
                self.blocks.append((self.path, text, self.marks))
            self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ") if self.text else None
            return
        if tag == "body":
            del self.open[2:]
        if tag not in UNBROKEN:
            self.end_block()
            self._close_implied(tag)
        if tag in VOID:
            return
        _, path, out, in_article, marks = self.open[-1]
        if tag not in INLINE and tag not in ("html", "body"):
            names = " ".join(value for key, value in attrs if key in ("class", "id", "role") and value)
            word = mark_of(names, in_article) if names and tag not in ("article", "main") else None
            if in_article and "header" in (tag, word) or names and TITLE_HEADER.search(names):
                word = HEADER
            out = out or tag in HIDDEN or tag in BOILERPLATE and word != HEADER or any(key == "hidden" for key, _ in attrs)
            word = word or (tag if tag == "form" else None)
            if word and not out and len(marks) < MOST_MARKS:
                self.serial += 1
                marks = (*marks, (len(marks), word, self.serial))
            if word != HEADER:
                # a title in a header stands beside the text as if it had none
                path = self.paths.below(path, tag, tag in CONTAINERS or bool(word and not out))
            if not out and tag in ("h1", "article", "main"):
                (self.titled if tag == "h1" else self.with_article).update(marks)
                self.free_article |= tag != "h1" and not marks
            elif tag == "h2":
                self.titled.update(mark for mark in marks if mark[1] == HEADER)
        elif tag not in INLINE:
            path = self.paths.below(path, tag, False)
        self.open.append((tag, path, out, in_article or tag in ("article", "main"), marks))

    def _close_implied(self, tag: str) -> None:
        """End tags that HTML lets authors leave out."""
        for at in range(len(self.open) - 1, 0, -1):
            above = self.open[at][0]
            if above == "p" or above == tag and tag in CLOSES_ITSELF or {above, tag} == {"dt", "dd"}:
                del self.open[at:]
                return
            if above not in INLINE:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in UNBROKEN:
            self.end_block()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return
            if tag in INLINE and self.open[at][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        _, path, out, _, marks = self.open[-1]
        if not out:
            if not self.text:
                self.path, self.marks = path, marks
            self.text.append(data)


def _is_content(blocks: list[Block]) -> list[bool]:
    """Whether each block's ratio is above the threshold."""
    length, points, pieces = defaultdict(int), defaultdict(int), defaultdict(int)
    for path, text, _ in blocks:
        length[path] += len(text)
        points[path] += len(PUNCTUATION.findall(text))
        pieces[path] += 1
    own = [length[path] / pieces[path] * (1 + points[path] / pieces[path]) for path, _, _ in blocks]
    padded = [own[0], *own, own[-1]]
    fused = [(value * (padded[k] + 2 * value + padded[k + 2]) / 4) ** 0.5 for k, value in enumerate(own)]
    least = LEAST_SCORE * max(fused)
    return [score >= least for score in fused]


def _without_marked(page: _Page) -> list[Block]:
    """The blocks outside marked elements, and those in marked elements that hold the content.

    Elements marked by the same word at the same depth are judged together, inner ones first:
    some sites wrap each paragraph on its own. Those between the first and the last with
    content or title stay. Replies hold the content only with the title.
    """
    kinds = {mark[:2] for _, _, marks in page.blocks for mark in marks}
    if not kinds:
        return page.blocks
    left = list(zip(page.blocks, _is_content(page.blocks)))
    for kind in sorted(kinds, reverse=True):
        numbers = [next((mark[2] for mark in marks if mark[:2] == kind), None) for (_, _, marks), _ in left]
        inside = [(number, len(text)) for number, ((_, text, _), content) in zip(numbers, left) if content and number is not None]
        share = sum(size for _, size in inside) / max(1, sum(len(text) for (_, text, _), content in left if content))
        titled = {mark[2] for mark in page.titled if mark[:2] == kind}
        if kind[1] in (HEADER, DESCRIBED):
            stays = [number is None or number in titled or kind[1] == DESCRIBED and content for number, (_, content) in zip(numbers, left)]
            left = [each for each, good in zip(left, stays) if good]
            continue
        replies = REPLIES.match(kind[1])
        if titled or not replies and any(mark[:2] == kind for mark in page.with_article):
            holds = share >= HOLDING_SHARE
        else:
            holds = share >= WRAPPER_SHARE and len(inside) >= WRAPPER_PIECES and not page.free_article and not replies
        kept = titled.union(number for number, _ in inside) if holds else set()
        left = [each for number, each in zip(numbers, left) if number is None or kept and min(kept) <= number <= max(kept)]
    return [block for block, _ in left]


def _article(paths: _Paths, blocks: list[Block]) -> list[str]:
    """Texts of the blocks that belong to the content."""
    tags, parents = paths.tags, paths.parents
    content = _is_content(blocks)
    places = [paths.containers[path] for path, _, _ in blocks]
    sizes: dict[int, int] = defaultdict(int)
    for place, (_, text, _), good in zip(places, blocks, content):
        if good:
            sizes[place] += len(text)
    articles: dict[int, int] = defaultdict(int)
    for place, size in sizes.items():
        articles[paths.articles[place]] += size
    root = max(articles, key=lambda article: articles[article] if article >= 0 else 0)
    if root < 0 or articles[root] < HOLDING_SHARE * sum(sizes.values()):
        # the innermost element that holds all of them; an element has a larger number than what it stands in
        held = [int(number in sizes) for number in range(len(tags))]
        for number in range(len(tags) - 1, 0, -1):
            held[parents[number]] += held[number]
        root = max(number for number, n in enumerate(held) if n == len(sizes))
    roots, between = {root}, range(0)
    if tags[root] in ("", "html", "body") and sizes[root] <= (1 - WRAPPER_SHARE) * sum(sizes.values()):
        # content in parts of the page: these, and what stands between them
        part = [-1] * len(tags)
        for number in range(root + 1, len(tags)):
            part[number] = number if parents[number] == root else part[parents[number]]
        roots = {part[place] for place in sizes if place != root}
        good = [k for k, each in enumerate(content) if each]
        between = range(good[0], good[-1] + 1)
    above: set[int] = set()
    for number in roots:
        while (number := parents[number]) >= 0 and number not in above:
            above.add(number)
    inside = [number in roots for number in range(len(tags))]
    for number in range(1, len(tags)):
        inside[number] |= inside[parents[number]]

    def belongs(k: int) -> bool:
        return k in between or places[k] in above and tags[blocks[k][0]] in BESIDE or inside[places[k]]

    return [text for k, (_, text, _) in enumerate(blocks) if belongs(k)]


def extract(html: str) -> str:
    """Blocks of the page's article, separated by an empty line; '' if there is none."""
    page = _Page()
    page.feed(html)
    page.close()
    page.end_block()
    blocks = _without_marked(page)
    return "\n\n".join(_article(page.paths, blocks)) if blocks else ""


def main_text(html: str | Column) -> Column:
    """The article text of each page; a null page has the empty text."""
    python_session()
    return F.arrow_udf(lambda column: pa.array([extract(page or "") for page in column.to_pylist()], pa.string()), "string")(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (characters of the text) of every page."""
    return pages.select("page_id", "url", main_text("html").alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))
