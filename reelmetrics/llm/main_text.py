"""Main text of web pages, by page structure and by comparison with the nearest page of the host.

A page is read as blocks of text.  Menus, headers, footers, sidebars, notices,
adverts, forms, scripts, styles and comments are left out by their elements and
by their class, id or role, but labels of the page or around its article don't hide
the article.  If a page marks its article, that is the main text.
If it doesn't, it is compared with the page of the same host whose URL path is
nearest: their blocks are aligned by longest common subsequence, and blocks that
both have are the template's, not the page's.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
LABEL = re.compile(r"""(?<![\w-])(class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "select", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
ASIDE = {"nav", "footer", "aside", "button", "menu", "dialog", "head"} | RAW
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Words in a class, id or role that name something other than the article.
OTHER = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disclaimer|disqus|footer|menu|nav\w*|newsletter|"
                   r"notice|pagination|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
#: Class names as has-sidebar or no-menu tell what else the page has, not what the element is.
HAS = re.compile(r"(?<![\w-])(?:has|with|without|no)[_-][\w-]+", re.I)
#: Whole class names, ids or roles of an article and of the page's main part.
ARTICLE = {"article", "articlebody", "article-body", "article_body"}
MAIN = {"main", "main-content", "main_content", "maincontent"}
HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
SPACE = re.compile(r"\s+")


@dataclass(eq=False, slots=True)
class Element:
    """An open element: never part of the text, labelled as something else, an article, or the page's main part."""

    name: str
    hidden: bool = False
    labelled: bool = False
    article: bool = False
    main: bool = False


@dataclass
class Place:
    """Where text stands: its article or main part, and the nearest labelled element around that."""

    article: bool
    part: Element | None
    around: Element | None


def _place(stack: list[Element]) -> Place | None:
    """Place of text in the innermost element, or None if it isn't read."""
    if any(e.hidden for e in stack):
        return None
    start = next((k for k, e in enumerate(stack) if e.article), None)
    if start is None:
        start = next((k for k, e in enumerate(stack) if e.main), None)
    if any(e.labelled for e in stack[start or 0:]):
        return None
    if start is None:
        return Place(False, None, None)
    return Place(stack[start].article, stack[start], next((e for e in reversed(stack[:start]) if e.labelled), None))


def _element(name: str, attributes: str, inside: bool) -> Element:
    """An element by its name and labels; ``inside`` tells of a header whether it is in an article or main part."""
    if name in ("html", "body"):
        return Element(name)
    labels = [(kind.lower(), value.strip("\"'")) for kind, value in LABEL.findall(attributes)] if attributes else []
    article, main = name == "article", name == "main"
    if name not in INLINE:
        names = {x.lower() for kind, value in labels if kind != "aria-label" for x in value.split()}
        article |= bool(names & ARTICLE)
        main |= bool(names & MAIN)
    other = name == "form" or any(OTHER.search(HAS.sub(" ", value)) for _, value in labels)
    return Element(name, name in ASIDE or (name == "header" and not inside), other and not article and not main, article, main)


def blocks(page: str) -> tuple[list[str], bool]:
    """Blocks of text outside of anything that isn't the article, and whether the page marks an article."""
    out: list[tuple[str, Place]] = []
    current: list[str] = []
    stack: list[Element] = []
    place: Place | None = Place(False, None, None)
    at = 0

    def close() -> None:
        text = SPACE.sub(" ", html.unescape("".join(current))).strip()
        current.clear()
        if text:
            out.append((text, block))

    block = place
    # No tag ends after the last ">", so the search for one stops there.
    last = page.rfind(">") + 1
    comment = page.find("<!--", last)
    page = page[:comment] if comment >= 0 else page
    while at < len(page):
        if stack and stack[-1].name in RAW:
            end = re.compile(rf"</{re.escape(stack[-1].name)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            stack.pop()
            place = _place(stack)
            continue
        tag = TAG.search(page, at, last) if at < last else None
        if place:
            if not current:
                block = place
            current.append(page[at:tag.start() if tag else len(page)])
        if not tag:
            break
        at = tag.end()
        if at == last and page.startswith("<!--", tag.start()) and not page.endswith("-->", tag.start() + 4, at):
            break  # a comment that never ends
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close()
        gone: list[Element] = []
        if tag[1]:
            k = next((k for k in range(len(stack) - 1, -1, -1) if stack[k].name == name), len(stack))
            # The end of an inline element leaves blocks open that began inside of it.
            to = k + 1 if name in INLINE else len(stack)
            gone, stack[k:to] = stack[k:to], []
        elif name in VOID:
            if name == "br" and place:
                current.append(" ")
        elif not tag[3].endswith("/"):
            if name not in INLINE:
                k = next((k for k in range(len(stack) - 1, -1, -1) if stack[k].name not in INLINE), -1)
                # These end without an end tag: the head, and a paragraph or list item before the next one.
                if k >= 0 and (stack[k].name == name in ("p", "li") or (stack[k].name == "head" and name not in HEAD)):
                    gone, stack[k:] = stack[k:], []
            gone.append(_element(name, tag[3], name == "header" and any(e.article or e.main for e in stack)))
            stack.append(gone[-1])
        if any(e.hidden or e.labelled or e.article or e.main for e in gone):
            place = _place(stack)
    close()
    return _article(out)


def _article(found: list[tuple[str, Place]]) -> tuple[list[str], bool]:
    """The article's blocks, or all that stand in no labelled element; and whether an article is marked.

    Labels around an article don't hide it, as they may name the page's layout.
    If all articles have such labels, the longest is the page's if it is longer
    than the text elsewhere; a teaser in a list of related pages is not.
    """
    own = [(text, p) for text, p in found if not p.around]
    text = [(t, p) for t, p in own if p.part] or own
    if not any(p.article for _, p in own):
        lengths: dict[int, int] = {}
        for t, p in found:
            if p.around:
                lengths[id(p.part)] = lengths.get(id(p.part), 0) + len(t)
        longest = max(lengths, key=lengths.get, default=None)
        if longest and lengths[longest] > sum(len(t) for t, _ in text):
            around = next(p.around for _, p in found if id(p.part) == longest)
            text = [(t, p) for t, p in found if p.part and p.around in (None, around)]
    return [t for t, _ in text], any(p.part for _, p in text)


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence with ``b``.

    A row of the table of lengths is one integer: a bit is 0 where the length
    grows by one with that line of ``b``.
    """
    where: dict[str, int] = {}
    for k, line in enumerate(b):
        where[line] = where.get(line, 0) | 1 << k
    places = [k for k, line in enumerate(a) if line in where]
    full = (1 << len(b)) - 1
    rows = [full]
    for k in places:
        same = rows[-1] & where[a[k]]
        rows.append((rows[-1] + same | rows[-1] - same) & full)
    found, row, column = set(), len(places), len(b)
    while row and column:
        bit = 1 << column - 1
        if rows[row] & bit:
            column -= 1
        elif rows[row - 1] & bit:
            found.add(places[row - 1])
            row, column = row - 1, column - 1
        else:
            row -= 1
    return found


def own_blocks(lines: list[str], neighbour: list[str]) -> list[str]:
    """Blocks without those that the longest alignment with another page has in common; all, if nothing else is left."""
    same = shared_lines(lines, neighbour)
    return [line for k, line in enumerate(lines) if k not in same] or lines


def _nearness(a: tuple[str, str], b: tuple[str, str] | None) -> int:
    """Length of the common start of two URL paths of one host; -1 for another host."""
    if b is None or a[0] != b[0]:
        return -1
    return next((k for k, (x, y) in enumerate(zip(a[1], b[1])) if x != y), min(len(a[1]), len(b[1])))


def main_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of (page_id, url, html).

    Pages are put in order of host and path, so that the nearest ones are next
    to each other; the pages at the edge of a partition look to one side only.
    Null html is an empty page, with an empty text.  Pages without a URL count
    as pages of one host without a name.
    """
    url = F.coalesce("url", F.lit(""))
    ordered = (pages.select("page_id", "url", "html", F.lower(F.regexp_extract(url, r"^[a-zA-Z]+://([^/?#]*)", 1)).alias("host"),
                            F.regexp_extract(url, r"^(?:[a-zA-Z]+://[^/?#]*)?([^?#]*)", 1).alias("path"))
               .repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read():
            for batch in batches:
                for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "host", "path"))):
                    page_id, url, page, host, path = (x.as_py() for x in row)
                    yield page_id, url, (host, path), *blocks(page or "")
            yield None

        out, before, page = [], None, None
        for after in read():
            if page:
                page_id, url, place, lines, marked = page
                if not marked:
                    near = max((x for x in (before, after) if x), key=lambda x: _nearness(place, x[2]), default=None)
                    if near and _nearness(place, near[2]) >= 0:
                        lines = own_blocks(lines, near[3])
                out.append((page_id, url, "\n".join(lines)))
            if out and (after is None or len(out) == 500):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.string(), pa.string()))],
                                                 ["page_id", "url", "text"])
                out = []
            before, page = page, after

    return ordered.mapInArrow(extract, "page_id long, url string, text string")
