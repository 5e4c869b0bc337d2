"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped into lines, one for each block element. Lines of page
furniture (menus, headers, footers, sidebars, notices, adverts, forms and
reader comments, told by element, role, class and id) keep no length, nor does
link text outside an article. Text lengths are summed over a sliding window of
lines: where the sum surges from nothing a stretch of text begins, and where
it dives back to nothing it ends. The stretch with the most text is the
article; all its lines are kept, however short, and where no element tells the
article, so are the other stretches in the container around it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 3

#: A tag; only tried where a ``>`` follows.
TAG = re.compile(
    r"""<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([A-Za-z][^\s/>]*)([^>]*)>"""
)
NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre search section summary table tbody tfoot "
    "thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("iframe noembed noframes script style template textarea title xmp".split())
SPACED = frozenset("br td th img option".split())
CONTENT = frozenset(("article", "main"))
#: Elements that are furniture wherever they stand, and those that are unless they hold or belong to an article.
FURNITURE = frozenset("aside button dialog footer head menu nav noscript object search select svg".split())
WRAPPERS = frozenset(("form", "header"))
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split())
#: Words of a class or id that mark furniture, and those that also occur on what wraps an article.
WORDS = frozenset(
    "ad ads adsense advert advertisement advertisements advertising adverts breadcrumb breadcrumbs comment comments consent "
    "cookie cookies cta disqus gdpr newsletter notice notices notification pagination popup promo promotion recommendation "
    "recommendations recommended related replies respond share sharing signup social sponsor sponsored subscribe".split()
)
LAYOUT_WORDS = frozenset("banner footer header masthead menu modal nav navbar navigation sidebar toolbar widget".split())
#: Words that mark lists of other people's or other pages' articles.
LISTS = frozenset("comment comments disqus recommended related replies respond".split())
#: Words that tell nothing at the end of a name: ``related-posts`` is furniture, ``related-work`` is not.
NEUTRAL = frozenset(
    "area article articles bar block blog body bottom box btn button buttons container content entry form google heading icons "
    "inline inner item items label left link links list main outer page panel placeholder post posts right section site slot "
    "stories text this thread title top unit us wrap wrapper".split()
)
#: First words of names that only describe a page, such as ``has-ads``.
STATES = frozenset("has is no with without".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose text belongs together, even around an advert.
CONTAINERS = frozenset("article body div main section td".split())
BLOCKS_BUT_P = BLOCKS - {"p"}
RAW_ENDS = {tag: re.compile(rf"</{tag}\b[^>]*>", re.I) for tag in RAW}
#: An element that closes an open one of its kind, up to the enclosing element named.
CLOSES = {
    "li": (("li",), frozenset(("ul", "ol", "menu"))),
    "dd": (("dd", "dt"), frozenset(("dl",))),
    "dt": (("dd", "dt"), frozenset(("dl",))),
    "tr": (("tr",), frozenset(("table",))),
}


class _Mark:
    """An element that may be furniture (``kind`` as in ``_furniture``), and the one around it."""

    __slots__ = ("kind", "outer", "cleared", "plain")

    def __init__(self, kind: int, outer: "_Mark | None"):
        self.kind, self.outer, self.cleared, self.plain = kind, outer, False, 0


class _Line:
    __slots__ = ("parts", "plain", "mark", "content", "around")

    def __init__(self, mark: _Mark | None, content: int, around: tuple):
        self.parts, self.plain, self.mark, self.content, self.around = [], 0, mark, content, around


def _furniture(tag: str, attributes: str, inside: int) -> int:
    """3 for furniture, 2 for furniture unless an article is found in it, 1 if most of the text also tells against it, 0 for neither.

    A name is judged by its last telling word. The id of a heading in an article, which repeats its words, tells nothing.
    """
    if tag in FURNITURE:
        return 3
    if tag in CONTENT or tag in ("html", "body"):
        return 0
    if tag in WRAPPERS and not (tag == "header" and inside):
        return 1
    kind = 0
    for attribute, *values in NAMES.findall(attributes) if attributes else ():
        attribute = attribute.lower()
        if inside and attribute == "id" and tag in HEADINGS:
            continue
        for name in "".join(values).split():
            split = re.split(r"[^a-z0-9]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower())
            words = [w for w in split if w and not w.isdigit()]
            if attribute == "role":
                if not ROLES.isdisjoint(words):
                    kind = max(kind, 2)
                continue
            telling = next((w for w in reversed(words) if w not in NEUTRAL), None)
            if WORDS.isdisjoint(words) and (LAYOUT_WORDS.isdisjoint(words) or inside and "header" in words):
                continue
            if telling in WORDS | LAYOUT_WORDS and words[0] not in STATES:
                kind = max(kind, 3 if telling in LISTS or inside and telling in WORDS else 2)
            elif not inside:
                kind = max(kind, 1)
    return kind


def lines_of(page: str) -> tuple[list[tuple[str, int, int, tuple]], list[tuple]]:
    """The page's lines as (text, length that counts, number of the article it lies in or 0, container), and the articles' containers.

    A container is its number and the container around it, or nothing.
    Furniture is left out; empty lines stand for it where it parts two containers.
    """
    lines = [_Line(None, 0, ())]
    stack: list[tuple[str, _Mark | None, int, tuple, bool]] = []  # tag; furniture, article, containers and link around it
    opened: defaultdict[str, int] = defaultdict(int)
    marks: list[_Mark] = []
    parents: list[tuple] = [()]
    mark: _Mark | None = None
    around: tuple = ()
    content = number = at = 0
    link = False
    last = page.rfind(">")

    def close(tags: tuple, limit: frozenset) -> None:
        """End the innermost open element among ``tags``, unless one of ``limit`` lies further in."""
        nonlocal mark, content, around, link
        if not any(opened[t] for t in tags):
            return
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth][0] in tags:
                for element in stack[depth:]:
                    opened[element[0]] -= 1
                _, mark, content, around, link = stack[depth]
                del stack[depth:]
                return
            if stack[depth][0] in limit:
                return

    def add(text: str) -> None:
        lines[-1].parts.append(text)
        if content or not link:
            lines[-1].plain += len(text.strip())

    while at < len(page):
        start = page.find("<", at)
        comment = start >= 0 and page.startswith("<!--", start)
        found = TAG.match(page, start) if 0 <= start < last and not comment else None
        if not found and not comment:  # text, with or without a sign that opens no tag
            end = start + 1 if 0 <= start < last else len(page)
            add(page[at:end])
            at = end
            continue
        if start > at:
            add(page[at:start])
        if comment:
            end = page.find("-->", start)
            at = end + 3 if end >= 0 else len(page)
            continue
        at = found.end()
        tag = (found[2] or found[5] or "").lower()
        if not tag:
            continue
        attributes = found[3] or found[6] or ""
        if found[1] or found[4]:
            close((tag,), frozenset())
        elif tag in RAW:
            end = RAW_ENDS[tag].search(page, at)
            at = end.end() if end else len(page)
            continue
        else:
            if tag in BLOCKS:
                close(("p",), BLOCKS_BUT_P)
            if tag in CLOSES:
                close(*CLOSES[tag])
            if tag not in VOID:
                stack.append((tag, mark, content, around, link))
                opened[tag] += 1
                number += 1
                if tag in CONTENT and not content:
                    parents.append(around)
                if tag in CONTAINERS:
                    around = (number, around)
                if kind := _furniture(tag, attributes, content):
                    mark = _Mark(kind, mark)
                    marks.append(mark)
                elif tag in CONTENT:
                    outer = mark
                    while outer and not outer.cleared:
                        outer.cleared = True
                        outer = outer.outer
                    if not content:
                        content = len(parents) - 1
                link = link or tag == "a"
        if tag in BLOCKS:
            lines.append(_Line(mark, content, around))
        elif tag in SPACED:
            lines[-1].parts.append(" ")
        elif lines[-1].mark is not mark:  # furniture inside a block
            lines.append(_Line(mark, content, around))
    _clear_doubtful(lines, marks)
    dropped: set[int] = set()
    for m in marks:  # outer ones come first
        if m.kind == 3 or not m.cleared or id(m.outer) in dropped:
            dropped.add(id(m))
    out, before, furniture = [], (), False
    for line in lines:
        if id(line.mark) in dropped:
            furniture = True
        elif text := " ".join(unescape("".join(line.parts)).split()):
            if furniture and before is not line.around:
                out += [("", 0, line.content, line.around)] * WINDOW
            out.append((text, line.plain, line.content, line.around))
            before, furniture = line.around, False
    return out, parents


def _clear_doubtful(lines: list[_Line], marks: list[_Mark]) -> None:
    """Clear elements of doubtful names that hold most of the text outside of furniture."""
    if not any(m.kind == 1 for m in marks):
        return
    closed = set()
    for m in marks:
        if m.kind == 3 or not (m.cleared or m.kind == 1) or id(m.outer) in closed:
            closed.add(id(m))
    total = 0
    for line in lines:
        if id(line.mark) not in closed:
            total += line.plain
            if line.mark:
                line.mark.plain += line.plain
    for m in reversed(marks):
        if id(m) not in closed:
            if m.outer:
                m.outer.plain += m.plain
            m.cleared = m.cleared or 2 * m.plain > total


def main_text(page: str | None) -> str:
    """The article of a page, its blocks joined by line feeds; empty if there is none."""
    lines, parents = lines_of(page or "")
    told = any(text and content for text, _, content, _ in lines)
    if told:
        spread = []
        for i, (text, length, content, around) in enumerate(lines):
            if i and content != lines[i - 1][2]:
                spread += [("", 0, 0, ())] * WINDOW
            if text and content:
                spread.append((text, max(length, 1), content, around))
        lines = spread
    lengths = np.array([line[1] for line in lines], np.int64)
    if not lengths.any():
        return ""
    sums = np.convolve(lengths, np.ones(WINDOW, np.int64))[: len(lengths)]  # over the lines up to this one
    edges = np.diff(np.r_[0, sums > 0, 0])
    surges, dives = np.flatnonzero(edges > 0), np.flatnonzero(edges < 0)
    total = np.r_[0, np.cumsum(lengths)]
    best = int(np.argmax(total[dives] - total[surges]))
    stretches = []
    for surge, dive in zip(surges, dives):
        inside = np.flatnonzero(lengths[surge:dive]) + surge
        stretches.append(lines[inside[0] : inside[-1] + 1])
    if told:
        parent = parents[stretches[best][0][2]]
        kept = [s for s in stretches if parents[s[0][2]] is parent]
    else:
        kept = _together(stretches, best)
    return "\n".join(text for stretch in kept for text, *_ in stretch if text)


def _together(stretches: list[list[tuple]], best: int) -> list[list[tuple]]:
    """The stretches in the smallest container that holds the whole best one and any other."""
    starts: dict[int, int] = {}  # the first stretch in each container
    ends: dict[int, int] = {}
    for found, order in ((starts, range(len(stretches))), (ends, range(len(stretches))[::-1])):
        for i in order:
            for *_, around in stretches[i]:
                while around and around[0] not in found:
                    found[around[0]] = i
                    around = around[1]
    whole, around = set(), stretches[best][-1][3]
    while around:
        whole.add(around[0])
        around = around[1]
    around = stretches[best][0][3]
    while around and (around[0] not in whole or starts[around[0]] == ends[around[0]]):
        around = around[1]
    return stretches[starts[around[0]] : ends[around[0]] + 1] if around else stretches


def extract(html: Column) -> Column:
    """The main text of each whole page; null and empty pages, and pages without text, give an empty text."""
    return F.arrow_udf(lambda pages: pa.array([main_text(p) for p in pages.to_pylist()], pa.string()), "string")(html)
