"""The main text of web pages, by two passes over their text blocks.

The first pass decides blocks by link density, length and the density of
function words. Short or doubtful blocks stay undecided; the second pass gives
them the label of the nearest decided block. What the markup itself declares to
be a menu, footer, advert, form or comment never takes part. Names in a class or
id only count as such where they do not cover the article itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.functionwords import FUNCTION_WORDS
from vitrine.session import ship_package

STOP_WORDS = frozenset(w for words in FUNCTION_WORDS.values() for w in words)
MAX_LINKS, SHORT, DENSE = 0.33, 70, 0.2

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(script|style|noscript|template|svg|iframe|object|select|textarea|button|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^"'>])*+)>|</?[a-z][^>]*>""", re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(class|id|role|style|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
WORD = re.compile(r"[^\W\d_]+")

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset(["article", "main"])
ASIDE = frozenset("nav footer aside form dialog menu".split())
#: Words in a class, id or role that mark an element as no part of the article.
ASIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo consent cookie cookies dialog disqus footer form hidden login menu modal nav navbar navigation newsletter "
    "notice notices pagination popup promo promoted related replies search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget alert".split())
#: Words that only say what kind of box an element is. Inside an article a name counts if it has no others:
#: "share-buttons" and "related-posts" do, "market-share" and "widget-text" do not.
BOX_NAMES = frozenset(
    "area article articles bar block bottom box btn button buttons container cta group icons inline inner item items left link links "
    "list module panel post posts right row section slot stories tools top unit wrap wrapper".split())
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
HEADER_NAMES = frozenset(["header", "masthead", "topbar"])
#: Names of what readers write, which can be longer than the article.
TALK_NAMES = frozenset(["comment", "comments", "disqus", "replies"])


@dataclass(eq=False)
class Named:
    """An element whose class or id names it as no part of the article."""
    parent: Named | None
    talk: bool
    articles: int = 0  # article elements in it, itself included
    mains: int = 0
    size: int = 0  # characters in it outside links
    aside: bool = True

    def holds_article(self, articles: int) -> bool:
        """Whether a main element or the only one of the page's ``articles`` lies in it."""
        return self.mains > 0 or self.articles == articles == 1

    def around(self) -> Iterator[Named]:
        """The element and all named ones that it lies in."""
        at = self
        while at:
            yield at
            at = at.parent


@dataclass
class Block:
    in_article: bool
    pieces: list[tuple[str, bool, Named | None]] = field(default_factory=list)  # text, in a link, innermost named element
    linked: int = 0
    text: str = ""

    def join(self) -> None:
        """Set ``text`` and ``linked`` from the pieces that no named element sets aside."""
        kept = [(text, link) for text, link, named in self.pieces if not (named and any(n.aside for n in named.around()))]
        self.text = " ".join("".join(text for text, _ in kept).split())
        self.linked = sum(len(text.strip()) for text, link in kept if link)


def sets_aside(tag: str, attributes: str, in_article: bool) -> tuple[bool, frozenset[str]]:
    """Whether an element is no part of the article, and the words of its class and id that say so."""
    names = frozenset()
    if tag in ASIDE or tag == "header" and not in_article:
        return True, names
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True, names
        if name == "style":
            if re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
                return True, names
        elif name in ("class", "id", "role"):
            if tag in HEADINGS and name != "role":
                continue  # named after what it says
            words = set()
            for part in value.split():
                own = set(re.split(r"[^a-z0-9]+", part)) - {""}
                if not in_article or all(w in ASIDE_NAMES or w in BOX_NAMES or w.isdigit() for w in own):
                    words |= own
            found = words & ASIDE_NAMES | (frozenset() if in_article else words & HEADER_NAMES)
            if found and name == "role":
                return True, names
            names |= found
    return False, names


def settle_names(blocks: list[Block], elements: list[Named], articles: int) -> None:
    """Decide which named elements are set aside, and join the blocks' texts accordingly.

    Names do not count on an element that holds the article (a main element or
    the only article element) or most of the page's text outside links. What
    readers write may be most of the text: it is set aside if there is running
    text besides it.
    """
    if any(e.talk for e in elements):
        for element in elements:
            element.talk = element.talk and not element.holds_article(articles)
            element.aside = False
        for block in blocks:
            block.join()
        listed = in_listed_language(blocks)
        for element in elements:
            element.aside = element.talk
        for block in blocks:
            block.join()
        if not any(first_label(b, listed) for b in blocks):
            for element in elements:
                element.talk = False
    total = 0
    for block in blocks if elements else ():
        for text, link, named in block.pieces:
            around = list(named.around()) if named else []
            if not link and not any(e.talk for e in around):
                size = len(text.strip())
                total += size
                for element in around:
                    element.size += size
    for element in elements:
        covers = element.holds_article(articles) or element.size >= SHORT and 2 * element.size > total
        element.aside = element.talk or not covers
    for block in blocks:
        block.join()


def text_blocks(html: str) -> list[Block]:
    """The blocks outside all elements that are set aside, in page order."""
    blocks, open_tags = [], []  # of each open element: tag, set aside, in an article, innermost named element
    elements, articles = [], 0
    block = Block(False)
    links = 0

    def add(text: str) -> None:
        if text and not (open_tags and open_tags[-1][1]):
            block.pieces.append((unescape(text), bool(links), open_tags[-1][3] if open_tags else None))

    at = 0
    for found in MARKUP.finditer(html):
        add(html[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        aside, in_article, named = open_tags[-1][1:] if open_tags else (False, False, None)
        if tag == "a":
            links = 0 if found[2] else 1
        if tag == "br":
            add(" ")
        if tag in INLINE and not (tag == "span" or tag == "label"):
            continue
        if found[2]:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if depth is not None:
                del open_tags[depth:]
        elif tag not in VOID:
            if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and open_tags and open_tags[-1][0] == tag:
                open_tags.pop()  # its end tag was left out
                aside, in_article, named = open_tags[-1][1:] if open_tags else (False, False, None)
            inside = in_article or tag in ARTICLE
            if not aside:
                aside, names = sets_aside(tag, found[4] or "", inside)
                if names and not aside and tag not in ("html", "body"):
                    named = Named(named, bool(names & TALK_NAMES))
                    elements.append(named)
                if tag in ARTICLE and not aside:
                    articles += tag == "article"
                    for element in named.around() if named else ():
                        element.articles += tag == "article"
                        element.mains += tag == "main"
            open_tags.append((tag, aside, inside, named))
        if tag not in INLINE:
            blocks.append(block)
            block, links = Block(open_tags[-1][2] if open_tags else False), 0
    add(html[at:])
    blocks.append(block)
    settle_names(blocks, elements, articles)
    return [b for b in blocks if b.text]


def function_words(text: str) -> tuple[int, int]:
    """How many words are function words of the listed languages, and how many there are."""
    words = WORD.findall(text.lower())
    return sum(w in STOP_WORDS for w in words), len(words)


def is_running(block: Block) -> bool:
    """Whether a block is long and has few links."""
    return len(block.text) >= SHORT and block.linked <= MAX_LINKS * len(block.text)


def in_listed_language(blocks: list[Block]) -> bool:
    """Whether the long blocks with few links, taken together, have the function words of a listed language."""
    counts = [function_words(b.text) for b in blocks if is_running(b)]
    return sum(c[0] for c in counts) >= DENSE * sum(c[1] for c in counts)


def in_latin_letters(text: str) -> bool:
    letters = "".join(WORD.findall(text))
    return 2 * sum(c < "\u0250" for c in letters) >= len(letters)


def first_label(block: Block, listed: bool = True) -> bool | None:
    """True for article text, False for anything else, None if the block alone does not tell.

    Function words say nothing in other scripts, or where the page's language is not
    ``listed``: there every long block with few links is text.
    """
    if block.linked > MAX_LINKS * len(block.text):
        return None if block.in_article else False  # an author's name or a source; menus are set aside as elements
    if len(block.text) < SHORT:
        return None
    found, words = function_words(block.text)
    if found >= DENSE * max(1, words) or words and not (listed and in_latin_letters(block.text)):
        return True
    return None if block.in_article else False


def main_text(html: str | None) -> str:
    """The article's blocks joined by line feeds; empty if the page has none.

    An undecided block takes the label of the nearest decided one; between two
    equally near, or without any, it counts as text if it lies in an article
    element. Where a page has such elements, nothing outside them is text. Long
    blocks without running text, such as code, count as text only between two blocks that are.
    """
    blocks = text_blocks(html or "")
    if any(b.in_article for b in blocks):
        blocks = [b for b in blocks if b.in_article]
    labels = [first_label(b) for b in blocks]
    if any(not label and is_running(b) for b, label in zip(blocks, labels)) and not in_listed_language(blocks):
        labels = [first_label(b, listed=False) for b in blocks]
    between = [label is False and is_running(b) for b, label in zip(blocks, labels)]
    labels = [None if b else label for b, label in zip(between, labels)]
    far = len(blocks) + 1
    before, after = [], []
    for out, order in ((before, labels), (after, labels[::-1])):
        distance, label = far, None
        for own in order:
            distance, label = (0, own) if own is not None else (distance + 1, label)
            out.append((distance, label))
    kept = []
    for block, left, right, both in zip(blocks, before, after[::-1], between):
        if both:
            if left[1] and right[1]:
                kept.append(block.text)
            continue
        near = {label for distance, label in (left, right) if label is not None and distance == min(left[0], right[0])}
        if near == {True} or near != {False} and block.in_article:
            kept.append(block.text)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``, and ``n_chars``, its code points.

    A null page gives an empty text. Columns of those two names are replaced;
    all others, and repeated rows, stay.
    """
    ship_package(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in html], pa.string())

    return (pages.drop("text", "n_chars").withColumn("text", extract(F.col("html").cast("string")))
            .withColumn("n_chars", F.length("text").cast("long")))
