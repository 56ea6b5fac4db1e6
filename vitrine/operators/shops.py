"""Shop pages: where each shop prints price, stock, SKU and specifications, and which value counts.

The readers run inside Spark tasks, one page at a time, and only gather what a
page holds: every candidate of a field in order, null where its element is
absent. Spark expressions then choose among the candidates, so a rule such as
"the first that is not empty" is stated once for all pages.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions import strip_brackets
from vitrine.operators.htmldom import Node, parse

OUT_OF_STOCK = "rupture de stock"
UNSPECIFIED = "non spécifiée"
STOCK_KEY_NEEDLE = "disponibilité"
STORE_STOCK_KEY = "Disponibilité magasin"


class Place(NamedTuple):
    """Where a value stands: an attribute of the first match, or its text (that of ``inner`` if there is one)."""

    selector: str
    attribute: str | None = None
    inner: str | None = None


# Selectors of each shop's pages, as the shops print them.
PROFILES = {
    "a": {
        "host": "shop-a.example.com",
        "max_pages": 200,
        "page_param": "?p=",
        "first_page_bare": True,
        "prices": (
            Place('meta[itemprop="price"]', "content"),
            Place('span[id^="product-price-"]', "data-price-amount"),
            Place('span[id^="product-price-"]', inner="span.price"),
            Place(".price-box.price-final_price .special-price .price"),
        ),
        "old_price": Place(".price-box.price-final_price .old-price .price"),
        "ref": Place("div.skuDesktop"),
        "specs_table": "table#product-attribute-specs-table",
        "card": "li.item.product.product-item",
        "card_name": Place("h2.product.name.product-item-name"),
        "card_links": ("a.product.photo.product-item-photo",),
        "card_prices": (
            Place('meta[itemprop="price"]', "content"), Place(".special-price .price"), Place(".price"),
        ),
    },
    "b": {
        "host": "shop-b.example.com",
        "max_pages": 49,
        "page_param": "?page=",
        "first_page_bare": False,
        "prices": (
            Place('span[itemprop="price"]', "content"),
            Place('span[itemprop="price"]'),
            Place(".product-price-and-shipping .price"),
        ),
        "ref": Place("span.product-reference"),
        "stock": Place("#stock_availability span"),
        "store_stock": Place("#stock_availability"),
        "specs_terms": "section.product-features dl.data-sheet dt.name",
        "card": "article.product-miniature",
        "card_name": Place("h2.h3.product-title"),
        "card_links": ("a.product-thumbnail", "a.product-title"),
        "card_prices": (
            Place('span[itemprop="price"]', "content"),
            Place('span[itemprop="price"]'),
            Place(".product-price-and-shipping .price"),
        ),
    },
}


# ------------------------------------------------------ readers, per page

def _value(scope: Node, place: Place | None) -> str | None:
    found = scope.select_one(place.selector) if place else None
    if found is None:
        return None
    if place.attribute:
        return found.attrs.get(place.attribute)
    inner = found.select_one(place.inner) if place.inner else None
    return (inner or found).text()


def _table_pairs(doc: Node, selector: str) -> list[dict]:
    """The first ``th`` and ``td`` of every body row of the first such table, where both exist."""
    rows = [row for table in doc.select(selector)[:1] for row in table.select("tbody tr")]
    cells = [(row.select_one("th"), row.select_one("td")) for row in rows]
    return [{"key": th.full_text(), "value": td.full_text()} for th, td in cells if th and td]


def _term_pairs(doc: Node, selector: str) -> list[dict]:
    """Every term with the next ``dd.value`` after it, found in one pass from the end of the page."""
    terms = set(map(id, doc.select(selector)))
    pairs, value = [], None
    for node in reversed(doc.elements()):
        if node.tag == "dd" and "value" in node.classes:
            value = node.text()
        elif id(node) in terms:
            pairs.append({"key": node.text(), "value": value})
    return pairs[::-1]


def read_prices(shop: str, html: str | None) -> list[str | None]:
    """The price candidates of a product page."""
    doc = parse(html)
    return [_value(doc, place) for place in PROFILES[shop]["prices"]]


def read_product(shop: str, html: str | None) -> dict:
    """The candidates of every field of one product page; ``pairs`` are its specifications, blank ones too."""
    doc, profile = parse(html), PROFILES[shop]
    pairs = _table_pairs(doc, profile["specs_table"]) if "specs_table" in profile else _term_pairs(doc, profile["specs_terms"])
    fields = {name: _value(doc, profile.get(name)) for name in ("old_price", "stock", "ref", "store_stock")}
    return {"prices": [_value(doc, place) for place in profile["prices"]], "pairs": pairs, **fields}


def read_listing(shop: str, html: str | None) -> list[dict]:
    """The product cards of one listing page in page order, with their price candidates."""
    profile = PROFILES[shop]
    cards = []
    for card in parse(html).select(profile["card"]):
        links = [link for selector in profile["card_links"] for link in card.select(selector)[:1]]
        cards.append({
            "name": _value(card, profile["card_name"]),
            "url": links[0].attrs.get("href") if links else None,
            "prices": [_value(card, place) for place in profile["card_prices"]],
            "ref": _value(card, profile["ref"]),
        })
    return cards


# ------------------------------------------------- choices, as expressions

def _filled(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def _span_price(prices: Column) -> Column:
    """Shop B: the price element's content, else its text even if blank; the last candidate only without one."""
    return F.coalesce(_filled(F.get(prices, 0)), F.get(prices, 1), F.get(prices, 2))


def page_price(shop: Column, prices: Column) -> Column:
    """The displayed price of a product page; shop A's is the first candidate that is not empty."""
    first_filled = F.get(F.filter(prices, lambda p: _filled(p).isNotNull()), 0)
    return F.when(shop == "a", first_filled).otherwise(_span_price(prices))


def card_price(shop: Column, prices: Column) -> Column:
    """The price of a listing card; shop A's is the first candidate present, even if empty."""
    first_present = F.get(F.filter(prices, lambda p: p.isNotNull()), 0)
    return F.when(shop == "a", first_present).otherwise(_span_price(prices))


def shop_ref(shop: Column, ref: Column) -> Column:
    """The shop's SKU; shop A prints it in square brackets."""
    return F.when(shop == "a", strip_brackets(ref)).otherwise(ref)


def page_stock(shop: Column, pairs: Column, stock: Column) -> Column:
    """The stock label: shop A's first specification named for availability, shop B's own element."""
    named = F.filter(pairs, lambda p: F.lower(p["key"]).contains(STOCK_KEY_NEEDLE))
    return F.coalesce(F.when(shop == "a", _filled(F.get(named, 0)["value"])).otherwise(stock), F.lit(UNSPECIFIED))


def kept_specs(pairs: Column) -> Column:
    """The specifications that have a value."""
    return F.filter(pairs, lambda p: _filled(p["value"]).isNotNull())
