"""Reading shop pages: fallback chains, specification pairs, cards.

Every page below is made up for the test.
"""

from __future__ import annotations

import datetime as dt

from vitrine.functions import decimal_price
from vitrine import schemas
from vitrine.operators import discover as X
from vitrine.operators import pages as P
from vitrine.operators.htmldom import parse
from vitrine.operators.shops import OUT_OF_STOCK, UNSPECIFIED


def page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><script>var x = '<td>';</script></head><body>{body}</body></html>"


def read_product(spark, shop, status, html) -> dict:
    """The details of one captured page."""
    captured = spark.createDataFrame([(shop, "https://s/1", None, status, html)],
                                     "shop string, url string, captured_at timestamp, status int, html string")
    details = P.read_pages(captured).first().asDict()
    return details | {"specs": [tuple(pair) for pair in details["specs"]]}


def read_listing(spark, shop, status, html) -> list[dict]:
    """The cards of one captured listing page."""
    pages = spark.createDataFrame([(1, shop, 1, "https://s/l")], "seed_id long, shop string, page_no int, page_url string")
    captures = spark.createDataFrame([("https://s/l", dt.datetime(2026, 1, 1), status, html)], schemas.PAGE_SNAPSHOTS)
    return [card.asDict() for card in X.listing_pages(pages, captures).first()["cards"]]


def test_selectors_and_text_modes():
    doc = parse(page('<div class="a b" id="x"><span data-k="v1">  Hello </span><br><span> wörld&amp;</span></div>'))
    div = doc.select_one("div.a.b#x")
    assert div is not None and div.text() == "Hellowörld&"
    assert div.full_text() == "Hello  wörld&"
    assert doc.select_one('span[data-k="v1"]').text() == "Hello"
    assert doc.select_one('span[data-k^="v"]') is not None
    assert doc.select("script") and doc.text().startswith("Hello")


def test_unclosed_and_void_tags():
    doc = parse("<ul><li>one<li>two</ul><p>a<p>b<img src=x>c")
    assert [li.text() for li in doc.select("ul li")] == ["one", "two"]
    assert [p.text() for p in doc.select("p")] == ["a", "bc"]


def test_shop_a_price_chain_moves_on_empty_values(spark):
    # empty meta content, then the span's data attribute is empty, then its inner price
    html = page('<meta itemprop="price" content=""><span id="product-price-9" data-price-amount="">'
                '<span class="price">1 200,000 DT</span></span>')
    d = read_product(spark, "a", 200, html)
    # one text node is stripped at its ends only
    assert d["price"] == "1 200,000 DT"
    html = page('<meta itemprop="price" content="339.000">')
    assert read_product(spark, "a", 200, html)["price"] == "339.000"
    html = page('<span id="product-price-1" data-price-amount="250"></span>')
    assert read_product(spark, "a", 200, html)["price"] == "250"
    html = page('<span id="product-price-1">77 DT</span>')
    assert read_product(spark, "a", 200, html)["price"] == "77 DT"
    html = page('<div class="price-box price-final_price"><span class="special-price"><span class="price">'
                '55</span></span><span class="old-price"><span class="price">66</span></span></div>')
    d = read_product(spark, "a", 200, html)
    assert (d["price"], d["list_price"]) == ("55", "66")


def test_shop_a_stock_sku_and_specs(spark):
    html = page(
        '<div class="skuDesktop">[AB-12.x]</div>'
        '<table id="product-attribute-specs-table"><tbody>'
        '<tr><th> Poids </th><td>\n  1,2 kg </td></tr>'
        '<tr><td colspan="2">no header</td></tr>'
        '<tr><th>Disponibilité</th><td> </td></tr>'
        '<tr><th>Couleur</th><td>Noir <b>mat</b></td></tr>'
        '<tr><th>Disponibilité magasin</th><td>En stock</td></tr>'
        '</tbody></table>')
    d = read_product(spark, "a", 200, html)
    assert d["ref"] == "AB-12.x"
    # the first availability row has a blank value, so the default applies
    assert d["stock"] == UNSPECIFIED
    assert d["specs"] == [("Poids", "1,2 kg"), ("Couleur", "Noir mat"), ("Disponibilité magasin", "En stock")]
    assert d["list_price"] is None and d["price"] is None


def test_failed_capture_reads_out_of_stock(spark):
    assert read_product(spark, "a", 404, "<html></html>")["stock"] == OUT_OF_STOCK
    d = read_product(spark, "b", None, None)
    assert (d["stock"], d["price"], d["specs"], d["fetch_ok"]) == (OUT_OF_STOCK, None, [], False)


def test_shop_b_price_only_falls_back_when_span_is_absent(spark):
    html = page('<span itemprop="price" content="">12,5 DT</span>'
                '<div class="product-price-and-shipping"><span class="price">99</span></div>')
    assert read_product(spark, "b", 200, html)["price"] == "12,5 DT"
    html = page('<div class="product-price-and-shipping"><span class="price">99</span></div>')
    d = read_product(spark, "b", 200, html)
    assert d["price"] == "99" and d["list_price"] == "99"
    assert read_product(spark, "b", 200, page('<span itemprop="price" content="40.0">40,000</span>'))["price"] == "40.0"


def test_shop_b_stock_specs_and_store_block(spark):
    html = page(
        '<span class="product-reference">[pr-1]</span>'
        '<div id="stock_availability"><i></i><span class="stock"> </span> <small>central</small></div>'
        '<section class="product-features"><dl class="data-sheet">'
        '<dt class="name">Poids</dt><dt class="name">Taille</dt><dd class="value">15 pouces</dd>'
        '<dt class="name">Vide</dt><dd class="value"> </dd>'
        '<dt class="name">Dernier</dt></dl></section>'
        '<dd class="value">hors liste</dd>')
    d = read_product(spark, "b", 200, html)
    assert d["ref"] == "[pr-1]"
    assert d["stock"] == ""  # the block exists, so a blank label stays blank
    # a term without its own value takes the next value element in the document
    assert d["specs"] == [("Poids", "15 pouces"), ("Taille", "15 pouces"), ("Dernier", "hors liste")]
    assert d["store_stock"] == "central"
    no_block = read_product(spark, "b", 200, page("<p>rien</p>"))
    assert no_block["stock"] == UNSPECIFIED and no_block["store_stock"] is None


def test_listing_cards_of_both_shops(spark):
    a = page(
        '<li class="item product product-item"><a class="product photo product-item-photo" href="https://s/1">'
        '</a><h2 class="product name product-item-name"> One </h2><meta itemprop="price" content="">'
        '<span class="price">9</span><div class="skuDesktop">[X1]</div></li>'
        '<li class="item product product-item"><a class="product photo product-item-photo"></a>'
        '<h2 class="product name product-item-name">Two</h2><span class="special-price"><span class="price">'
        '5</span></span><span class="price">6</span></li>')
    cards = read_listing(spark, "a", 200, a)
    assert cards[0] == {"name": "One", "url": "https://s/1", "price": "", "ref": "X1"}
    assert cards[1] == {"name": "Two", "url": None, "price": "5", "ref": None}
    b = page(
        '<article class="product-miniature"><a class="product-title" href="/rel">t</a>'
        '<h2 class="h3 product-title">Three</h2><span itemprop="price">7,000</span>'
        '<span class="product-reference">[r3]</span></article>')
    assert read_listing(spark, "b", 200, b) == [{"name": "Three", "url": "/rel", "price": "7,000", "ref": "[r3]"}]
    assert read_listing(spark, "b", 500, b) == []


def test_malformed_markup_is_tolerated():
    # stray end tags, unclosed cells and rows, and an unclosed nested table
    doc = parse("<div></span><table><tr><td>a<td>b<tr><td>c</div><p>after")
    rows = doc.select("table tr")
    assert [[c.text() for c in r.select("td")] for r in rows] == [["a", "b"], ["c"]]
    assert doc.select_one("p").text() == "after"
    assert parse(None).select("p") == [] and parse("").text() == ""


def test_entities_and_raw_text():
    doc = parse("<style>.x{}</style><p title='a&amp;b'>caf&eacute; &lt;3&nbsp;</p><script>if (a<b) {}</script>")
    p = doc.select_one("p")
    assert p.attrs["title"] == "a&b"
    assert p.text() == "café <3"
    assert doc.text() == "café <3"
