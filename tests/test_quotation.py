"""The quotation price list and the rules of the price refresh, from hand-built pages made up for the test."""

from __future__ import annotations

import datetime as dt
from vitrine import schemas
from vitrine.plans import shops
from vitrine.sources import tables as store

A, B = "https://shop-a.example.com/", "https://shop-b.example.com/"
AT = dt.datetime(2026, 1, 5)


def tables(spark, root):
    rows = [{"id": 1, "name": " One ", "cost": "5", "price_a": "100", "url_a": A + "1", "price_b": "90,5", "url_b": B + "1", "stock_b": "old", "ref_a": "K1"},
            {"id": 2, "name": "Two", "cost": "7", "supplier_stock": "S", "price_a": "30", "list_price_a": "31", "url_a": A + "2", "stock_a": "old", "ref_a": None},
            {"id": 3, "name": "Three", "price_a": "8", "price_b": "8", "url_a": A + "never", "stock_a": "kept"}, {"id": 4, "name": " ", "price_a": "1"}, {"id": 5, "name": "Five"}]
    catalog = [tuple(r.get(c) for c in schemas.CATALOG_COLUMNS) for r in rows]
    pages = [(A + "1", AT, 200, '<meta itemprop="price" content="80"><div class="skuDesktop">[NEW]</div>'),
             (A + "2", AT, 200, '<div class="skuDesktop">[K-2]</div><table id="product-attribute-specs-table"><tbody><tr><th>Disponibilité</th><td>Sur commande</td></tr></tbody></table>'),
             (B + "1", AT, 404, "gone"), (B + "1", AT - dt.timedelta(1), 200, '<span itemprop="price" content="1"></span>')]
    lines = [("m", AT, 1, 0, 1, "k-1", None, None, "33,000", " in "), ("m", AT, 1, 0, 2, "K2", None, None, "44,000", "in")]
    attributes = [(1, "RAM", 1), (2, None, 1)]
    values = [(1, 2, "x"), (1, 1, "8"), (1, 1, "16"), (1, 1, " "), (2, 9, "lost")]
    for name, data in {"catalog": catalog, "page_snapshots": pages, "price_lines": lines, "attributes": attributes, "attribute_values": values}.items():
        store.write_table(spark.createDataFrame(data, schemas.TABLES[name]), root, name)


def test_refresh_rules_per_column(spark, tmp_path):
    tables(spark, str(tmp_path))
    found = {r.id: (r.price_a, r.list_price_a, r.stock_a, r.ref_a, r.price_b, r.stock_b) for r in shops.refresh_competitor_prices(spark, str(tmp_path)).collect()}
    assert found[1] == ("80", "80", "non spécifiée", "K1", "90,5", "rupture de stock")  # a stored SKU stays, a failed page is out of stock
    assert found[2] == ("30", "31", "Sur commande", "K-2", None, None)  # no price on the page
    assert found[3] == ("8", None, "kept", None, "8", None)  # never captured
