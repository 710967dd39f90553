"""Main text of web pages by the distribution of text over their lines.

Markup is stripped so that each block element (paragraph, heading, list item)
becomes a line; menus, adverts and the like leave nothing, so they do not part the
text around them.  The text lengths summed over a sliding window of lines surge
where the article begins and dive to nothing where it ends, at the edge of its
element or in a list of links; the text between those points is kept, and so is
other text in the element that holds it.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from pomona.llm.frames import with_text_columns

#: Lines in a window, and so the blank lines that end an article.
WINDOW = 3

#: A region also counts as text if its peak reaches this share of the page's highest.
PEAK_SHARE = 0.25

#: How much more a character inside an ``article`` or ``main`` element weighs.
ARTICLE_WEIGHT = 8

_tag = re.compile(r"<!--|<(?P<close>/?)(?P<name>[A-Za-z][^\s/>]*)|<[!?][^>]*>?")
_value_or_end = re.compile(r"""=\s*+(?:(?P<quote>["'])|[^\s>]*+)|>""")
_attribute = re.compile(r"""([^\s=/>"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]++)))?""")
_TELLING = frozenset("class id role style aria-hidden hidden".split())

#: Elements whose content is no text of the page.
_UNREAD = frozenset("script style noscript template title textarea select svg math iframe object canvas audio video".split())
_APART = frozenset("nav aside form footer dialog menu button".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rp rt s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
_NESTED = frozenset("div section center table".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCKS = _HEADINGS | frozenset(
    "address article aside blockquote details dialog div dl fieldset figure footer form header hr main menu nav ol p"
    " pre section table ul".split()
)
_HOLDERS = _BLOCKS - {"p", "hr"} | {"tbody", "thead", "tfoot"}
#: Elements whose end tag may be missing: the start tags that end them, and the end tags of what holds them.
_ENDED_BY = {
    "p": (_BLOCKS, _HOLDERS | {"li", "dt", "dd", "td", "th", "tr"}),
    "li": ({"li"}, _HOLDERS),
    "dt": ({"dt", "dd"}, _HOLDERS),
    "dd": ({"dt", "dd"}, _HOLDERS),
    "tr": ({"tr", "tbody", "tfoot"}, _HOLDERS),
    "td": ({"td", "th", "tr"}, _HOLDERS | {"tr"}),
    "th": ({"td", "th", "tr"}, _HOLDERS | {"tr"}),
}
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Words in class names, ids and roles of elements that are not the article.
_OTHER = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored sponsors promo promotion"
    " sidebar complementary widget widgets comment comments disqus respond replies"
    " cookie cookies consent gdpr notice notices banner alert popup modal overlay paywall"
    " menu menus nav navbar navigation navi breadcrumb breadcrumbs pagination pager toolbar"
    " footer contentinfo copyright share sharing social related recommended newsletter subscribe signup login search".split()
)
_OUTSIDE_ARTICLE = frozenset("header masthead".split())
#: Words that may stand beside these in a label.  Others, as in ``category-social``, tell what the text is about.
_BESIDE = frozenset(
    "main site page post posts article articles content entry blog global primary secondary left right top bottom upper"
    " lower mobile desktop bar box list links link buttons button icons block blocks area section container wrapper wrap"
    " inner outer row column col item items body text title form info panel group slot unit zone strip media user reader"
    " more read latest popular stories story news the and to us box header head layer message dialog table image".split()
)


def _is_other(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds something else than the article."""
    if name in _APART or (name == "header" and not in_article):
        return True
    if name in ("html", "body", "main") or name in _HEADINGS or not attributes.strip(" />"):
        return False
    for key, *values in _attribute.findall(attributes):
        key = key.lower()
        if key not in _TELLING:
            continue
        value = "".join(values).lower()
        if key == "hidden" or (key == "aria-hidden" and value == "true"):
            return True
        if key == "style":
            if re.search(r"display\s*:\s*none", value):
                return True
            continue
        for label in value.split():
            words = re.findall(r"[a-z]+", label)
            other = _OTHER if in_article else _OTHER | _OUTSIDE_ARTICLE
            if not other.isdisjoint(words) and all(word in other or word in _BESIDE for word in words):
                return True
    return False


def _tag_end(page: str, at: int, unclosed: set[int]) -> int:
    """The place after the ``>`` that ends a tag whose name ends at ``at``.

    A ``>`` in a quoted value does not end it, unless the page has no other end for
    the tag.  ``unclosed`` collects the quotes that lead to none, so that each is
    followed once and the time stays linear in the page.
    """
    quotes = []
    here = at
    while found := _value_or_end.search(page, here):
        here = found.end()
        if found[0] == ">":
            return here
        if found["quote"]:
            if here in unclosed:
                break
            quotes.append(here)
            here = page.find(found["quote"], here) + 1
            if not here:
                break
    unclosed.update(quotes)
    return page.find(">", at) + 1 or len(page)


class Line(NamedTuple):
    """A block of a page; ``depth`` counts the elements around it, ``gap`` the fewest since the line before."""

    text: str
    weight: int
    depth: int
    gap: int


#: Stands at the edges of an ``article`` or ``main`` element; no element holds both its sides.
_EDGE = Line("", 0, -1, -1)


def page_lines(page: str) -> list[Line]:
    """The page's blocks with the weight of their length; blank lines surround an article element."""
    lines: list[Line] = []
    parts: list[str] = []
    linked = 0  # characters inside links
    skip, depth = "", 0  # the element left out just now, and how deep it is nested in its own kind
    article = in_link = at = nested = gap = 0
    unclosed: set[int] = set()

    def end_line() -> None:
        nonlocal linked, gap
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            outside_links = 0 if linked * 2 > sum(map(len, parts)) and not article else len(text)
            lines.append(Line(text, outside_links * (ARTICLE_WEIGHT if article else 1), nested, gap))
            gap = nested
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if not skip and text:
            parts.append(text)
            linked += len(text) * bool(in_link)

    while found := _tag.search(page, at):
        add(page[at : found.start()])
        at = found.end()
        if page.startswith("<!--", found.start()):
            end = page.find("-->", found.start() + 4)
            at = len(page) if end < 0 else end + 3
            continue
        if found["name"] is None:
            continue
        name, closing = found["name"].lower(), bool(found["close"])
        at = _tag_end(page, found.end(), unclosed)
        rest = page[found.end() : at]
        if name in _UNREAD:
            if not closing and not rest.endswith("/>"):
                end = re.compile(rf"</{name}\b[^>]*>?", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if skip:
            if skip in _ENDED_BY:
                if depth == 1 and name in _ENDED_BY[skip][closing]:
                    skip = ""  # its end tag is missing, and this tag belongs to what follows
                elif depth == 1 and closing and name == skip:
                    skip = ""
                    continue
                elif name in _HOLDERS:
                    depth += -1 if closing else 1
            elif name == skip:
                depth += -1 if closing else 1
                if not depth:
                    skip = ""
                    continue
            elif name in ("article", "main") and not closing and skip not in ("aside", "dialog"):
                skip = ""  # an unclosed element before the article
            if skip:
                continue
        if name in _VOID:
            add(" ")
            continue
        if not closing and _is_other(name, rest[:-1], article > 0):
            if name not in _INLINE and name not in ("td", "th"):
                end_line()
            skip, depth = name, 1
            continue
        if name == "a":
            in_link = not closing
        if name in _INLINE:
            continue
        if name in ("td", "th"):
            add(" ")
            continue
        end_line()
        if name in _NESTED:
            nested = max(0, nested + (-1 if closing else 1))
            gap = min(gap, nested)
        if name in ("article", "main"):
            lines += [_EDGE] * (WINDOW * (article == closing))
            article = max(0, article + (-1 if closing else 1))
    add(page[at:])
    end_line()
    return lines


def main_text(page: str) -> str:
    """The article's blocks, joined by an empty line; empty if the page has no text."""
    lines = page_lines(page)
    weights = [line.weight for line in lines] + [0] * WINDOW
    regions: list[tuple[int, int, int]] = []  # surge point, dive point, highest window
    start, peak = -1, 0
    for i in range(len(lines) + 1):
        total = sum(weights[i : i + WINDOW])
        if start < 0 and weights[i]:
            start, peak = i, 0
        if start >= 0:
            peak = max(peak, total)
            if not total:
                regions.append((start, i, peak))
                start = -1
    if not regions:
        return ""
    first, last, highest = max(regions, key=lambda region: region[2])
    # the innermost element around the main region, as far as it reaches
    around = min([lines[first].depth, *(line.gap for line in lines[first + 1 : last])])
    while first and lines[first].gap >= around:
        first -= 1
    while last < len(lines) and lines[last].gap >= around:
        last += 1
    return "\n\n".join(
        line.text
        for start, end, peak in regions
        if peak >= PEAK_SHARE * highest or first <= start < last
        for line in lines[start:end]
        if line.text
    )


def extract_main_text(pages: DataFrame, html_column: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page and ``n_chars``, its length.

    A null or empty page gives an empty text.  New columns replace columns of the
    same names.
    """

    def prepare():
        def extract(column: pa.Array) -> list[pa.Array]:
            texts = [main_text(page or "") for page in column.to_pylist()]
            return [pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())]

        return extract

    return with_text_columns(pages, html_column, f"`{text}` string, n_chars long", prepare)
