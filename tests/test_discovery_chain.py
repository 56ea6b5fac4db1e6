"""The whole discovery chain over a small hand-built table folder.

Shop pages, listings and products below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from conftest import rows_of
from vitrine import schemas
from vitrine.plans import shops
from vitrine.sources import tables as store

A = "https://shop-a.example.com"
B = "https://shop-b.example.com"
T0 = dt.datetime(2026, 5, 1, 10, 0)


def page(body):
    return f"<html><body>{body}</body></html>"


def card_a(href, name, price, sku):
    link = f'<a class="product photo product-item-photo" href="{href}"></a>' if href else ""
    return (f'<li class="item product product-item">{link}<h2 class="product name product-item-name">{name}</h2>'
            f'<meta itemprop="price" content="{price}"><div class="skuDesktop">[{sku}]</div></li>')


def card_b(href, name, price, sku):
    return (f'<article class="product-miniature"><a class="product-thumbnail" href="{href}"></a>'
            f'<h2 class="h3 product-title">{name}</h2><span itemprop="price" content="{price}">x</span>'
            f'<span class="product-reference">[{sku}]</span></article>')


def product_a(price, rows):
    trs = "".join(f"<tr><th>{k}</th><td>{v}</td></tr>" for k, v in rows)
    return page(f'<meta itemprop="price" content="{price}"><div class="skuDesktop">[SKU-A]</div>'
                f'<table id="product-attribute-specs-table"><tbody>{trs}</tbody></table>')


def product_b(price, pairs, stock):
    dl = "".join(f'<dt class="name">{k}</dt><dd class="value">{v}</dd>' for k, v in pairs)
    return page(f'<span itemprop="price" content="{price}">p</span><span class="product-reference">[sku-b]</span>'
                f'<div id="stock_availability"><span>{stock}</span></div>'
                f'<section class="product-features"><dl class="data-sheet">{dl}</dl></section>')


def build(spark, folder):
    catalog = [
        (1, None, "Known A", None, None, 7, None, None, None, None, None, f"{A}/p1.html",
         None, None, None, None, None),
        (5, None, "Known B", None, None, 8, None, None, None, None, None, None,
         None, None, None, None, f"{B}/p9.html"),
    ]
    store.write_table(spark.createDataFrame(catalog, schemas.CATALOG), folder, "catalog")
    store.write_table(spark.createDataFrame([(10, "Poids", 7), (11, "poids ", 7)], schemas.ATTRIBUTES),
                      folder, "attributes")
    store.write_table(spark.createDataFrame([(1, 10, "2 kg")], schemas.ATTRIBUTE_VALUES), folder,
                      "attribute_values")
    seeds = [(1, "cat a", 7, f"{A}/cat.html"), (2, "cat b", 8, "HTTPS://SHOP-B.example.com/c2"),
             (3, "no url", 9, None), (4, "no subcategory", None, f"{A}/x.html")]
    store.write_table(spark.createDataFrame(seeds, schemas.SEEDS), folder, "seeds")

    def ts(minutes):
        return T0 + dt.timedelta(minutes=minutes)

    snaps = [
        (f"{A}/cat.html", ts(0), 200, page(card_a(f"{A}/p1.html", "One", "10", "S1")
                                          + card_a(f"{A}/p2.html", "Two", "20", "S2")
                                          + card_a("/p3.html", "Three", "30", "S3")
                                          + card_a(f"{A}/p4.html", "Four", "40", "S4"))),
        (f"{A}/cat.html?p=2", ts(1), 200, page(card_a(f"{A}/p2.html", "Two again", "21", "S2")
                                               + card_a(f"{A}/p5.html", "Five", "50", "S5"))),
        (f"{A}/cat.html?p=3", ts(2), 200, page("<p>no products</p>")),
        (f"{A}/cat.html?p=4", ts(3), 200, page(card_a(f"{A}/p6.html", "Six", "60", "S6"))),
        ("HTTPS://SHOP-B.example.com/c2?page=1", ts(4), 200,
         page(card_b(f"{B}/p9.html", "Nine", "90", "s9") + card_b(f"{B}/p7.html", "Seven", "70", "s7"))),
        (f"{A}/p2.html", ts(-60), 200, product_a("19", [("Poids", "1 kg")])),
        (f"{A}/p2.html", ts(10), 200, product_a("22", [("Poids", "1 kg"), ("Couleur", "Noir"),
                                                       ("Disponibilité", "En stock")])),
        (f"{A}/p5.html", ts(11), 404, "<html>not found</html>"),
        (f"{B}/p7.html", ts(12), 200, product_b("75.5", [("Taille", "15"), ("Vide", " ")], "En stock")),
    ]
    store.write_table(spark.createDataFrame(snaps, schemas.PAGE_SNAPSHOTS), folder, "page_snapshots")


def test_discovery_end_to_end(spark, tmp_path):
    folder = str(tmp_path / "tables")
    build(spark, folder)
    pages = rows_of(shops.cut_pagination(spark, folder).select("seed_id", "page_no"))
    assert pages == [(1, 1), (1, 2), (2, 1)]
    first = rows_of(shops.first_seen_url(spark, folder).select("seed_id", "page_no", "item_no", "url"))
    assert first == [(1, 1, 1, f"{A}/p2.html"), (1, 1, 3, f"{A}/p4.html"), (1, 2, 1, f"{A}/p5.html"),
                     (2, 1, 1, f"{B}/p7.html")]
    rows = {r["id"]: r for r in shops.build_discovered_rows(spark, folder).collect()}
    assert sorted(rows) == [6, 7, 8]  # p4 has no capture and waits
    assert (rows[6]["url_a"], rows[6]["price_a"], rows[6]["list_price_a"], rows[6]["stock_a"], rows[6]["ref_a"],
            rows[6]["subcategory_id"], rows[6]["name"]) == (f"{A}/p2.html", "22", "22", "En stock", "SKU-A", 7, "Two")
    # a failed detail page keeps the card price and reads as out of stock
    assert (rows[7]["price_a"], rows[7]["list_price_a"], rows[7]["stock_a"], rows[7]["ref_a"]) == (
        "50", "50", "rupture de stock", None)
    assert (rows[8]["url_b"], rows[8]["price_b"], rows[8]["stock_b"], rows[8]["ref_b"], rows[8]["url_a"]) == (
        f"{B}/p7.html", "75.5", "En stock", "[sku-b]", None)
    registered = rows_of(shops.register_attributes(spark, folder))
    assert registered == [(12, "Couleur", 7), (13, "Disponibilité", 7), (14, "Taille", 8),
                          (15, "Disponibilité magasin", 8)]
    values = rows_of(shops.resolve_attribute_values(spark, folder))
    assert values == [(6, 0, 11, "1 kg"), (6, 1, 12, "Noir"), (6, 2, 13, "En stock"),
                      (8, 0, 14, "15"), (8, 1, 15, "En stock")]
    result = shops.run_competitor_refresh(spark, folder, str(tmp_path / "out"))
    assert result["catalog"].count() == 5
    assert rows_of(result["missing"]) == [(1, "a", f"{A}/p1.html"), (5, "b", f"{B}/p9.html")]
