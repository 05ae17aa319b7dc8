"""Main text of web pages by scoring the tree of their elements.

Every paragraph passes points for its length and its commas to the elements
around it, fewer the further away.  An element's points are discounted by the
share of its text that stands in links.  The best element and those beside it
that score well hold the article.  Forms, and elements whose names may speak of
the subject or of the page's frame, are judged by the prose in them.  Where the page does not mark its article,
headings, paragraphs and short sections beside it belong to it too if they read
as text and hold few links.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectra.llm import texts

#: Elements whose text stands on its own.
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption caption summary address".split())
CONTAINERS = set("html body main article section div ul ol dl table thead tbody tfoot tr figure details center "
                 "hgroup fieldset".split())
#: Elements that never belong to an article.
UNWANTED = set("head nav header footer aside menu dialog button select iframe object canvas audio video".split())
#: Elements whose content is not markup.
RAW = set("script style noscript template svg math textarea title xmp".split())
VOID = set("br hr img input meta link area base col embed source track wbr param".split())
BLOCKS = PARAGRAPHS | CONTAINERS | UNWANTED | {"form"}
#: An opening tag of these ends an open one of the same group within the same container.
REPLACES = {**{t: {"p"} for t in BLOCKS}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"},
            "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "tr": {"tr", "td", "th", "p"}}

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/><]*+)((?:[^<>"']|"[^"]*"|'[^']*')*+)>""")
_ROLE = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""\bhidden\b(?!\s*=\s*["']?(?:false|until))|display\s*:\s*none""", re.I)
#: Words in the name of an element that say it is no part of an article.
_UNWANTED_ROLE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|login|masthead|modal|nav\w*|"
    r"newsletter|pager|pagination|popup|repl(?:y|ies)|respond|sidebar|signup|sponsor\w*|subscribe|toolbar)(?=$|[\s_-])", re.I)
#: Words that say so by themselves, but may also belong to the subject, as in ``notice-of-sale``.
_DOUBTFUL_ROLE = re.compile(
    r"(?:^|[\s_-])(?:banner|discussion|header|menu|notices?|notification|promo\w*|related|share|sharing|social|widget)"
    r"(?=$|[\s_-])", re.I)
#: Words that add no subject to such a name.
_PLAIN_NAME = re.compile(
    r"(?:(?:^|[_-]+)(?:area|articles?|bar|block|bottom|box|buttons?|container|content|icons?|inner|items?|left|links?|list|main|"
    r"media|outer|page|posts?|right|row|section|site|stories|story|top|wrap|wrapper|\d+|banner|discussion|header|menu|notices?|"
    r"notification|promo[a-z]*|related|share|sharing|social|widget))+[_-]*", re.I)
#: Names of reader comments and teasers, which pages often write as articles of their own.
_MINOR_ARTICLE = re.compile(
    r"(?:(?:^|[_-]+)(?:articles?|body|box|card|comments?|entry|items?|posts?|promo|related|repl(?:y|ies)|reader|story|"
    r"teaser|user|\d+))*[_-]*", re.I)
_MINOR_WORD = re.compile(r"(?:^|[_-])(?:comments?|promo|related|repl(?:y|ies)|teaser)(?=$|[_-])", re.I)
#: Names that tell how an element is laid out, such as ``has-sidebar``, not what it is.
_LAYOUT = re.compile(
    r"(?:^|[_-])(?:has|with|without|hide|(?:no|content|layout)(?=[_-]+(?:\w+[_-]+)?sidebar))[_-]|"
    r"^comments?[_-](?:open|closed)$", re.I)

#: Beside the best element, one with this share of its points is kept too.
SIBLING_SHARE = 0.2
#: Text with a larger share in links is no part of an article by itself.
LINKED_SHARE = 0.25
#: Characters of prose that a form, or an element with a doubtful name, must hold to be part of an article.
MIN_PROSE = 80
#: Outside marked articles, a list of links with fewer characters each is a menu.
MENU_LINK = 25
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_SENTENCE_END = tuple(".!?…:;\"'”’»)。！？")


def _role(tag: str, attributes: str) -> int:
    """What the attributes of an element say of it: 0 for nothing, 1 for no part of an article, 2 for doubtful."""
    if _HIDDEN.search(attributes):
        return 1
    names = [name for role in _ROLE.findall(attributes) for name in "".join(role).split() if not _LAYOUT.search(name)]
    if tag in ("article", "main"):
        return int(any(_MINOR_WORD.search(name) and _MINOR_ARTICLE.fullmatch(name) for name in names))
    if any(_UNWANTED_ROLE.search(name) for name in names):
        return 1
    doubtful = [name for name in names if _DOUBTFUL_ROLE.search(name)]
    return 1 if any(map(_PLAIN_NAME.fullmatch, doubtful)) else 2 if doubtful else 0


class _Page:
    """The block elements of a page, and its text blocks with the element each stands in."""

    def __init__(self, html: str):
        self.tags, self.parents, self.unwanted, self.doubtful = ["#page"], [-1], [False], []
        self.blocks: list[tuple[int, str, int]] = []
        self._stack, self._pieces, self._link, self._linked = [0], [], False, 0
        self._open: dict[str, int] = {}
        self._read(html)
        self._end_block()
        if self.doubtful:
            self._judge()

    def _judge(self) -> None:
        """Drop forms and elements with doubtful names, but for those that hold prose.

        A form must hold most of the page's prose too, as one around the whole page does.
        """
        n = len(self.tags)
        prose, length, linked = [0] * n, [0] * n, [0] * n
        for element, text, links in self.blocks:
            length[element] += len(text)
            linked[element] += links
            if links <= LINKED_SHARE * len(text) and text.endswith(_SENTENCE_END):
                prose[element] += len(text)
        for element in range(n - 1, 0, -1):
            for sums in (prose, length, linked):
                sums[self.parents[element]] += sums[element]
        for element in self.doubtful:
            enough = prose[element] >= MIN_PROSE and linked[element] <= LINKED_SHARE * length[element]
            self.unwanted[element] = not (
                2 * prose[element] > prose[0] and prose[element] >= MIN_PROSE if self.tags[element] == "form" else enough)
        for element in range(1, n):
            self.unwanted[element] |= self.unwanted[self.parents[element]]
        self.blocks = [block for block in self.blocks if not self.unwanted[block[0]]]

    def _end_block(self) -> None:
        text = " ".join(unescape("".join(self._pieces)).split()) if self._pieces else ""
        if text and not self.unwanted[self._stack[-1]]:
            self.blocks.append((self._stack[-1], text, min(self._linked, len(text))))
        self._pieces, self._linked = [], 0

    def _text(self, text: str) -> None:
        self._pieces.append(text)
        if self._link:
            self._linked += len(text)

    def _close(self, tag: str) -> None:
        while True:
            closed = self.tags[self._stack.pop()]
            self._open[closed] -= 1
            if closed == tag:
                return

    def _begin(self, tag: str, attributes: str) -> None:
        self._end_block()
        ends = REPLACES.get(tag, ())
        while len(self._stack) > 1 and self.tags[self._stack[-1]] in ends:
            self._close(self.tags[self._stack[-1]])
        unwanted = self.unwanted[self._stack[-1]] or tag in UNWANTED
        role = _role(tag, attributes) if attributes and not unwanted and tag not in ("html", "body") else 0
        if not unwanted and role != 1 and (role or tag == "form"):
            self.doubtful.append(len(self.tags))
        unwanted |= role == 1
        self.tags.append(tag)
        self.parents.append(self._stack[-1])
        self.unwanted.append(unwanted)
        self._stack.append(len(self.tags) - 1)
        self._open[tag] = self._open.get(tag, 0) + 1

    def _read(self, html: str) -> None:
        at = 0
        while (mark := html.find("<", at)) >= 0:
            if mark > at:
                self._text(html[at:mark])
            if html.startswith("<!--", mark):
                end = html.find("-->", mark + 4)
                at = end + 3 if end >= 0 else len(html)
                continue
            found = _TAG.match(html, mark)
            if not found:
                if html.startswith(("<!", "<?"), mark):
                    end = html.find(">", mark)
                    at = end + 1 if end >= 0 else len(html)
                else:  # a plain less-than sign
                    self._text("<")
                    at = mark + 1
                continue
            at, tag = found.end(), found[2].lower()
            if found[1]:
                if tag == "a":
                    self._link = False
                elif tag in BLOCKS:
                    self._end_block()
                    if self._open.get(tag):
                        self._close(tag)
            elif tag in RAW:
                end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            elif tag == "br":
                self._text(" ")
            elif tag == "a":
                self._link = True
            elif tag == "hr":
                self._end_block()
            elif tag in BLOCKS:
                self._begin(tag, found[3])
        if at < len(html):
            self._text(html[at:])


def main_text(html: str) -> str:
    """The article of a page as text blocks joined by blank lines; empty if there is none."""
    page = _Page(html)
    n = len(page.tags)
    points, length, linked, pieces = [0.0] * n, [0] * n, [0] * n, [0] * n
    # whether an element holds prose, and how much of its text belongs to an article by itself
    prose, readable = [False] * n, [0] * n
    for element, text, links in page.blocks:
        if links <= LINKED_SHARE * len(text) and (page.tags[element] in PARAGRAPHS or text.endswith(_SENTENCE_END)):
            prose[element] |= page.tags[element] not in HEADINGS
            readable[element] += len(text)
        length[element] += len(text)
        linked[element] += links
        pieces[element] += 1
        worth = 1 + text.count(",") + min(len(text) / 100, 3)
        at = page.parents[element] if page.tags[element] in PARAGRAPHS else element
        for share in (1.0, 0.5, 0.25):
            if at < 0:
                break
            points[at] += worth * share
            at = page.parents[at]
    reads = [False] * n
    for element in range(n - 1, 0, -1):
        parent = page.parents[element]
        reads[element] = (linked[element] <= LINKED_SHARE * length[element]
                          and (prose[element] or page.tags[element] in HEADINGS and length[element] > 0))
        length[parent] += length[element]
        linked[parent] += linked[element]
        pieces[parent] += pieces[element]
        prose[parent] |= prose[element]
        readable[parent] += length[element] if reads[element] else 0
    scores = [p * (1 - links / chars) if chars else 0.0 for p, links, chars in zip(points, linked, length, strict=True)]
    best = max(range(n), key=scores.__getitem__)
    if not page.blocks:
        return ""
    above = best
    while above >= 0 and page.tags[above] not in ("article", "main"):
        above = page.parents[above]
    marked = above >= 0
    if marked:
        best = above
    else:  # an element belongs to the article as a whole if all beside the best one does
        while best and readable[page.parents[best]] + (0 if reads[best] else length[best]) == length[page.parents[best]]:
            best = page.parents[best]
    kept = [False] * n
    beside = page.parents[best]
    for element in range(n):
        parent = page.parents[element]
        kept[element] = (element == best or parent >= 0 and kept[parent]
                         or best and parent == beside and (
                             scores[element] > SIBLING_SHARE * max(scores[best], 1) or not marked and reads[element]))
        menu = (page.tags[best] != "article" and page.tags[element] in ("ul", "ol", "div", "table")
                and linked[element] > 0.8 * length[element] > 0 and length[element] < MENU_LINK * pieces[element])
        kept[element] &= not menu or element == best
    return "\n\n".join(
        text for element, text, links in page.blocks
        if kept[element] or not marked and element == beside and links <= LINKED_SHARE * len(text)
        and text.endswith(_SENTENCE_END))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, _, _ in texts.slices(batch["text"], 8 << 20):
            part = batch.slice(first, last - first)
            found = [main_text(html) for html in part["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part["page_id"], part["url"], pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])


def page_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` and ``n_chars`` (code points).

    White space inside a block becomes one blank, character references are
    decoded.  A null or empty page, or one without article text, gives an empty
    text.  Pages are independent: repeated rows get equal results.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("text"))
    return rows.mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
