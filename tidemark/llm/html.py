"""Main text of web pages, from the roles their markup gives to each part.

Text counts by where it stands: menus, page headers and footers, sidebars,
notices, adverts, forms and reader comments are left out, and the article is
preferred to what surrounds it. How often a passage repeats over pages plays
no part, since articles quote each other and a menu may occur once.

Elements and roles say what a part is. A class or an id only hints at it, as a
section about a "notice of appeal" and a page with a "sidebar-left" show. So
the parts that a name makes suspect are judged when the whole page is read, by
the rest of the name, their share of link text and what else the page has.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements whose text is never part of an article.
LEFT_OUT = frozenset("""head title script style template noscript nav footer aside form button select
textarea svg math canvas iframe object audio video dialog menu""".split())
#: Values of role with the same meaning.
LEFT_OUT_ROLES = frozenset("""navigation banner contentinfo complementary search form alert dialog
menu menubar tablist toolbar""".split())
#: Words in class and id that hint at such parts.
LEFT_OUT_NAMES = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo
promotion banner sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead cookie cookies
consent gdpr notice notices newsletter subscribe subscription paywall comment comments disqus respond
related recommended share sharing social popup modal toolbar pagination pager""".split())
#: Words that say no more about a part than where or what kind of box it is.
BOX_WORDS = frozenset("""area bar block body bottom box button buttons center column container content desktop
first footer form global header inner item items last left link links list main message mobile outer page panel
post posts primary right secondary section side site slot thread top unit widget wrap wrapper""".split())
#: First words of names that describe a layout rather than a part, as in "has-sidebar".
LAYOUT_WORDS = frozenset("has with no without is".split())
#: Elements that start and end a block of text.
BLOCKS = frozenset("""address article blockquote body caption center dd details div dl dt fieldset
figcaption figure h1 h2 h3 h4 h5 h6 header hgroup hr li main ol p pre section summary table tbody tfoot
thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
FOREIGN = frozenset(("svg", "math"))
#: Elements that may stand in a head.
IN_HEAD = frozenset("base link meta title noscript noframes style script template".split())
#: Elements that end tags and implied ends inside them don't reach beyond.
_SCOPE = frozenset("html table td th caption template object button".split())
_ROWS = frozenset("table tbody thead tfoot tr".split())
#: Elements that end with everything inside them; blocks outlast the end of any other.
_WHOLE = BLOCKS | LEFT_OUT | {"td", "th"}
_P = (frozenset(("p",)), _SCOPE)
#: Start tags that end open elements: which ones, and within what these are looked for.
_ENDS = {
    **dict.fromkeys((BLOCKS | set("aside dialog footer form menu nav search".split()))
                    - _ROWS - {"body", "caption"} | {"table"}, [_P]),
    "li": [(frozenset(("li",)), _SCOPE | {"ul", "ol", "menu"}), _P],
    **dict.fromkeys(("dt", "dd"), [(frozenset(("dt", "dd")), _SCOPE | {"dl"}), _P]),
    **dict.fromkeys(("td", "th"), [(frozenset(("td", "th")), frozenset(("table", "tr")))]),
    "tr": [(frozenset(("tr",)), frozenset(("table",)))],
    **dict.fromkeys(("tbody", "thead", "tfoot"),
                    [(frozenset(("tbody", "thead", "tfoot")), frozenset(("table",)))]),
}


def _hints(names: str) -> tuple[bool, bool]:
    """Whether class and id hint at a part to leave out, and whether one says nothing else."""
    hinted = clear = False
    for name in names.lower().replace("_", "-").split():
        words = [w for w in name.split("-") if w and not w.isdigit()]
        if words and words[0] not in LAYOUT_WORDS and (words[0] in LEFT_OUT_NAMES or words[-1] in LEFT_OUT_NAMES):
            hinted, clear = True, clear or LEFT_OUT_NAMES.union(BOX_WORDS).issuperset(words)
    return hinted, clear


@dataclass
class _Part:
    """An element whose name makes it suspect, and what stands in it."""

    parent: int
    at: int                # where in the stack it stands
    clear: bool            # its name says nothing else
    inline: bool = False   # stands within a line of text
    chars: int = 0
    link_chars: int = 0
    article_chars: int = 0
    leading: bool = False  # has the main part or the page's heading
    left_out: bool = False


class _Page(HTMLParser):
    """Collects the blocks of text of a page, each with the place where it stands."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Whether a block stands in an article and in the main part, and its text by part; None ends a block.
        self.blocks: list[tuple[bool, bool, list[tuple[str | None, int]]]] = []
        self.parts = [_Part(-1, -1, False)]  # the first one is the page itself
        self._text: list[tuple[str | None, int]] = []
        self._open = {"article": 0, "main": 0, "header": 0, "a": 0}
        self._stack: list[str] = []
        self._where: defaultdict[str, list[int]] = defaultdict(list)  # the open elements of each name
        self._part = 0
        self._skipped_at = -1  # where in the stack the element stands whose content is left out
        self._heading = 0

    def end_block(self) -> None:
        if self.parts[self._part].inline:  # only if the part stays
            self._text.append((None, self._part))
        elif self._text:
            self.blocks.append((self._open["article"] > 0, self._open["main"] > 0, self._text))
            self._text = []

    def end_page(self) -> None:
        self._end(0)
        self.end_block()

    def _end(self, at: int) -> None:
        """End the open element at ``at`` of the stack and all inside it."""
        for i in range(len(self._stack) - 1, at - 1, -1):
            tag = self._stack.pop()
            if not tag:
                continue
            self._where[tag].pop()
            if i == self.parts[self._part].at:
                self._part = self.parts[self._part].parent
            if i == self._skipped_at:
                self._skipped_at = -1
            elif self._skipped_at < 0:
                self._count(tag, -1)

    def _count(self, tag: str, by: int) -> None:
        if tag in self._open:
            self._open[tag] += by
        elif tag in HEADINGS:
            self._heading += by

    def _last(self, tags: frozenset[str], within: frozenset[str] = frozenset()) -> int:
        """Where the innermost open element of ``tags`` stands, or -1; not beyond one of ``within``."""
        at = max((self._where[t][-1] for t in tags if self._where[t]), default=-1)
        return at if at < 0 or all(not self._where[t] or self._where[t][-1] <= at for t in within) else -1

    def _end_implied(self, tag: str) -> None:
        if self._stack and self._stack[-1] == "head" and tag not in IN_HEAD:
            self._end(len(self._stack) - 1)
        for ended in _ENDS.get(tag, ()):
            at = self._last(*ended)
            # A block inside an advert that stands in a paragraph still belongs to the advert.
            if at >= 0 and (ended is not _P or at >= max(self._skipped_at, self.parts[self._part].at)):
                self._end(at)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_implied(tag)
        if self._skipped_at < 0:
            if tag in BLOCKS:
                self.end_block()
            elif tag in ("br", "td", "th"):
                self._text.append((" ", self._part))
        if tag in VOID:
            return
        self._where[tag].append(len(self._stack))
        self._stack.append(tag)
        if self._skipped_at >= 0:
            return
        given = {k: v or "" for k, v in attrs}
        if tag in LEFT_OUT or tag not in ("html", "body", "main") and (
                given.get("role", "").lower() in LEFT_OUT_ROLES or "hidden" in given):
            self._skipped_at = len(self._stack) - 1
            return
        self._count(tag, 1)
        if tag in ("main", "h1"):
            self.parts[self._part].leading = True
        elif attrs and tag not in HEADINGS and tag not in ("html", "body"):
            hinted, clear = _hints(given.get("class", "") + " " + given.get("id", ""))
            if hinted:
                inline = self.parts[self._part].inline or tag not in _WHOLE
                self.parts.append(_Part(self._part, len(self._stack) - 1, clear, inline))
                self._part = len(self.parts) - 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Only drawings and formulas have empty elements of this form; elsewhere the slash means nothing.
        if tag not in FOREIGN and not any(self._where[t] for t in FOREIGN):
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._skipped_at < 0 and tag in BLOCKS:
            self.end_block()
        if tag in ("body", "html"):  # what follows still belongs to the page
            return
        if self._stack and self._stack[-1] == tag:
            self._end(len(self._stack) - 1)
            return
        within = frozenset(("table",)) if tag in _ROWS else _ENDS["li"][0][1] if tag == "li" else _SCOPE
        at = self._last(frozenset((tag,)), within)
        left = max(self._skipped_at, self.parts[self._part].at)
        if at < 0 <= left and self._stack[left] == tag and self._where[tag][-1] == left:
            at = left
        if at < 0:
            return
        if tag in _WHOLE or at == left or self._last(_WHOLE) < at:
            self._end(at)
        else:  # its blocks outlast it
            self._where[tag].pop()
            self._stack[at] = ""
            if self._skipped_at < 0:
                self._count(tag, -1)

    def handle_data(self, data: str) -> None:
        if self._stack and self._stack[-1] == "head" and data.strip():
            self._end(len(self._stack) - 1)
        # Of a header, only the headings of an article belong to it.
        if self._skipped_at >= 0 or self._open["header"] and not (self._open["article"] and self._heading):
            return
        self._text.append((data, self._part))
        part, size = self.parts[self._part], len("".join(data.split()))
        part.chars += size
        part.link_chars += size * (self._open["a"] > 0)
        part.article_chars += size * (self._open["article"] + self._open["main"] > 0)

    def judge_parts(self) -> None:
        """Decide which suspect parts are left out."""
        for part in reversed(self.parts[1:]):  # parents come first
            above = self.parts[part.parent]
            above.chars += part.chars
            above.link_chars += part.link_chars
            above.article_chars += part.article_chars
            above.leading |= part.leading
        page = self.parts[0]
        for part in self.parts[1:]:
            most = 2 * part.chars > page.chars and part.article_chars == page.article_chars
            part.left_out = self.parts[part.parent].left_out or (
                not part.leading and not most and (part.clear or 2 * part.link_chars > part.chars))


def main_text(html: str | None) -> str:
    """The article of a page: blocks in page order, joined by an empty line.

    Articles in the main part come first, unless most of its text stands
    outside them; then the main part, then articles anywhere, and at last all
    text that is not left out. Null, empty and text-free pages give the empty
    string.
    """
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_page()
    page.judge_parts()
    blocks = []
    for in_article, in_main, pieces in page.blocks:
        kept = [t for t, part in pieces if not page.parts[part].left_out]
        for ended, lines in groupby(kept, lambda t: t is None):
            if not ended and (text := " ".join("".join(lines).split())):
                blocks.append((in_article, in_main, text))
    main = [b for b in blocks if b[1]]
    articles = [b for b in main or blocks if b[0]]
    if main and 2 * sum(len(b[2]) for b in articles) < sum(len(b[2]) for b in main):
        articles = main
    return "\n\n".join(b[2] for b in articles or main or blocks)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    ``n_chars`` counts code points. Nulls in page_id and url pass through;
    repeated rows each give a row; an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch["html"]]
            yield pa.record_batch({"page_id": batch["page_id"], "url": batch["url"],
                                   "text": pa.array(texts, pa.string()),
                                   "n_chars": pa.array([len(t) for t in texts], pa.int64())})
    return pages.select("page_id", "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
