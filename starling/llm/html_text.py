"""Extract the article from web pages by scoring the tree of their elements.

Blocks of text pass points for their length and commas to the elements around
them, halved at each step outwards and discounted by the share of linked text.
The element with the most points is the article's container; siblings that
score well too belong to it.  Elements that are never part of an article
(scripts, menus, forms, adverts and so on) are left out before.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling._shipping import ship_with_tasks

ship_with_tasks(__name__)

# A tag ends at the first ">" outside a quoted attribute value.  No part can fail after it has matched, so the search never goes back.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<attributes>(?:[^>=]|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL,
)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"(?<![\w-])hidden(?![\w-])", re.IGNORECASE)
_UNSHOWN = re.compile(r"""(?<![\w-])style\s*=\s*["'][^"']*display\s*:\s*none""", re.IGNORECASE)

#: Elements whose content is text up to their own end tag, whatever it looks like.
_RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in ("script", "style", "textarea", "title", "noscript", "iframe", "xmp", "noembed", "noframes")}
#: Elements that have no content.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are never part of an article's text.
_APART = frozenset(
    "aside audio button canvas datalist dialog footer form frameset head header menu nav object option select svg template video".split()
)
#: Elements that begin and end a block of text.
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody tfoot thead tr ul".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
_PARAGRAPHS = _HEADINGS | frozenset("p pre li dd dt".split())
_TABLE = frozenset("caption table tbody td tfoot th thead tr".split())
#: Elements that an opening tag of the given kind ends, up to the nearest element that can hold them.
_ENDS = {
    **{tag: ({"p"}, {"button", "table", "td", "th"}) for tag in _BLOCKS - {"body", "html", "head", "li", "dd", "dt", "tr", "tbody", "thead", "tfoot", "caption", "legend", "summary"}},
    "li": ({"li", "p"}, {"ol", "ul", "menu", "table"}),
    "dd": ({"dd", "dt", "p"}, {"dl", "table"}),
    "dt": ({"dd", "dt", "p"}, {"dl", "table"}),
    "tr": ({"tr", "td", "th", "p"}, {"table"}),
    "td": ({"td", "th", "p"}, {"tr", "table"}),
    "th": ({"td", "th", "p"}, {"tr", "table"}),
    "tbody": ({"tbody", "thead", "tfoot", "tr", "td", "th", "p", "caption"}, {"table"}),
    "tfoot": ({"tbody", "thead", "tfoot", "tr", "td", "th", "p", "caption"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}),
}
#: Words in an element's class, id or role that mark it as no part of an article.
_APART_NAMES = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs captcha comment comments complementary
    consent contentinfo cookie cookies disqus footer gdpr header masthead menu menubar menus modal nav navbar navigation newsletter notice notices
    outbrain pager pagination popup promo promos promoted promotion recommended related replies search share sharebar sharing shoutbox sidebar
    sidebars signup skip skyscraper social sponsor sponsored sponsors subscribe subscription taboola toolbar widget widgets""".split()
)
#: The same for an ``article`` element, told by the first word of a class alone.
_APART_ARTICLES = frozenset("ad advert advertisement comment comments promo related reply sponsored teaser".split())
_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
#: Elements nested deeper than this count as part of the one around them, as in browsers.
_DEPTH = 512
_QUOTED = re.compile(r"\"[^\"]*\"|'[^']*'")


class _Element:
    __slots__ = ("tag", "parent", "apart", "score", "text", "linked", "holds")

    def __init__(self, tag: str, parent: _Element | None, apart: bool):
        self.tag, self.parent, self.apart = tag, parent, apart
        self.score, self.text, self.linked = 0.0, 0, 0
        # Which of the elements article, main and h1 it contains.
        self.holds: set[str] = set()


def _decoded(text: str) -> str:
    if "&" not in text:
        return text
    if "&#" in text:  # references to numbers of any length
        text = re.sub(r"&#0+(?=[0-9])", "&#", text)
        text = re.sub(r"&#[0-9]{8,};?", "\N{REPLACEMENT CHARACTER}", text)
    return html.unescape(text)


def _named_apart(tag: str, attributes: str) -> bool:
    """Whether an element's attributes say that it is no part of an article."""
    if not attributes:
        return False
    if _HIDDEN.search(_QUOTED.sub("", attributes)) or _UNSHOWN.search(attributes):
        return True
    for found in _NAMES.finditer(attributes):
        names = found[1] or found[2] or found[3] or ""
        if tag == "article":
            if any(name.split("-")[0].lower() in _APART_ARTICLES for name in names.split()):
                return True
        elif any(word.lower() in _APART_NAMES for word in _WORDS.findall(names)):
            return True
    return False


def _blocks(page: str) -> list[tuple[_Element, str, int]]:
    """The page's blocks of text in order: the innermost element around each, its text, and how much of it is linked."""
    root = _Element("html", None, False)
    opened, blocks, pieces, holder = [root], [], [], root
    at = linked = links = skipped = 0

    def end_block():
        nonlocal pieces, linked
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append((holder, text, min(linked, len(text))))
        pieces, linked = [], 0

    def leave(depth: int):
        nonlocal links, skipped
        if any(e.tag in _BLOCKS for e in opened[depth:]):
            end_block()
        links -= sum(e.tag == "a" for e in opened[depth:])
        skipped -= sum(e.apart and e.tag not in _BLOCKS for e in opened[depth:])
        del opened[depth:]

    while at < len(page):
        found = _MARKUP.search(page, at)
        text = page[at : found.start() if found else len(page)]
        if text and not skipped:
            if not pieces:
                holder = next(e for e in reversed(opened) if e.tag in _BLOCKS)
            pieces.append(_decoded(text))
            linked += len(text) if links else 0
        if not found:
            break
        at = found.end()
        if found["tag"] is None:
            continue
        tag = found["tag"].lower()
        if tag == "br":
            pieces.append(" ")
        elif found["close"]:
            within = () if tag in _TABLE else ("table", "td", "th", "caption")
            for i in range(len(opened) - 1, 0, -1):
                if opened[i].tag == tag:
                    leave(i)
                    break
                # An end tag ends nothing outside the table cell it is in, and an inline one nothing outside its block.
                if opened[i].tag in within or (tag not in _BLOCKS and opened[i].tag in _BLOCKS):
                    break
            else:
                if tag == "p":
                    end_block()
        elif tag in _RAW:
            ended = _RAW[tag].search(page, at)
            close = page.find(">", ended.end()) if ended else -1
            at = close + 1 if close >= 0 else len(page)
        elif tag in _VOID:
            if tag == "hr":
                end_block()
        elif tag != "html" and len(opened) < _DEPTH:
            ended, held_by = _ENDS.get(tag, ((), ()))
            for i in range(len(opened) - 1, 0, -1):
                if opened[i].tag == "head" or opened[i].tag in ended:
                    leave(i)
                elif opened[i].tag in held_by or opened[i].tag in _BLOCKS:
                    break
            if tag in _BLOCKS:
                end_block()
            elif tag in ("td", "th"):
                pieces.append(" ")
            apart = tag in _APART or (tag in _BLOCKS and tag not in ("body", "main") and _named_apart(tag, found["attributes"]))
            if tag in ("main", "h1") or (tag == "article" and not apart):
                for above in opened:
                    above.holds.add(tag)
            skipped += apart and tag not in _BLOCKS
            links += tag == "a"
            opened.append(_Element(tag, opened[-1], apart))
    end_block()
    return blocks


def _kept(element: _Element | None) -> bool:
    """Whether no element around a block sets it apart from the article."""
    heading = False
    while element is not None:
        heading = heading or element.tag in _HEADINGS
        # Some pages are one form, or name the element around everything after one of its parts.
        wraps = element.holds & {"article", "main"} if element.tag != "form" else element.holds
        # A header inside the article holds the article's own heading.
        own_heading = element.tag == "header" and heading and _around(element, "article") is not None
        if element.apart and not wraps and not own_heading:
            return False
        element = element.parent
    return True


def _around(element: _Element | None, tag: str) -> _Element | None:
    """The outermost element of the given kind around ``element``, or itself."""
    found = None
    while element is not None:
        if element.tag == tag:
            found = element
        element = element.parent
    return found


def _container(blocks: list[tuple[_Element, str, int]]) -> tuple[_Element, set[int]]:
    """The element with the most points, and the ids of the elements that make up the article: itself and its good siblings."""
    scored: dict[int, _Element] = {}
    for holder, text, linked in blocks:
        points = 0.5 if holder.tag in _HEADINGS else 1 + min(len(text) / 100, 3) + sum(map(text.count, ",،，、"))
        # A paragraph passes its points on; a container with text of its own takes them itself.
        element = holder.parent if holder.tag in _PARAGRAPHS else holder
        while element is not None:
            element.score += points
            element.text += len(text)
            element.linked += linked
            scored[id(element)] = element
            points /= 2
            element = element.parent

    def worth(element: _Element) -> float:
        return element.score * (1 - element.linked / element.text)

    best = max(scored.values(), key=worth)
    # Where a page marks its article, the container is never just a part of it.
    marked = _around(best, "article") or _around(best, "main")
    if marked is not None:
        return marked, {id(marked)}
    return best, {id(best)} | {key for key, e in scored.items() if e.parent is best.parent and worth(e) >= max(2, worth(best) / 5)}


def extract_article(page: str | None) -> str:
    """The text of a page's article: its blocks in page order, one in each line.

    White space inside a block becomes one space.  Null, empty and textless
    pages give an empty text.  Pages may be cut off anywhere, lack end tags or
    nest elements wrongly.
    """
    blocks = [block for block in _blocks(page or "") if _kept(block[0])]
    if not blocks:
        return ""
    best, article = _container(blocks)
    marked, chosen = best.tag in ("article", "main"), []
    for holder, text, linked in blocks:
        element, menu = holder, False
        while element is not None and id(element) not in article:
            # In a page that doesn't mark its article, a list of nothing but links is a menu.
            menu = menu or (not marked and element.tag in ("ul", "ol") and element.linked >= 0.9 * element.text > 0)
            if not marked and element.parent is best.parent and (element.tag in _HEADINGS or (element.tag == "p" and linked < len(text) / 3)):
                break
            element = element.parent
        if element is not None and not menu:
            chosen.append(text)
    return "\n".join(chosen)


def article_texts(pages: DataFrame, html_col: str = "html", to: str = "text") -> DataFrame:
    """Add the column ``to`` with the article text of each page (see ``extract_article``); every row stays.

    An existing column of that name is replaced.
    """

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(extract_article)

    extracted = F.pandas_udf(extract, "string")
    return pages.withColumn(to, extracted(F.col(html_col)))

