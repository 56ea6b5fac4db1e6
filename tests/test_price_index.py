"""Median price over cost per subcategory and month, from hand-built captures.

The shop pages below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from conftest import rows_of
from vitrine import schemas
from vitrine.plans import shops
from vitrine.sources import tables as store

A = "https://shop-a.example.com"


def product_page(price):
    return f'<html><body><meta itemprop="price" content="{price}"></body></html>'


def test_monthly_median_ratio(spark, tmp_path):
    folder = str(tmp_path / "tables")
    cat = [
        (1, None, "P1", "100,000", None, 7, None, None, None, None, None, f"{A}/p1.html", None, None, None, None, None),
        (2, None, "P2", "200,000", None, 7, None, None, None, None, None, f"{A}/p2.html", None, None, None, None, None),
        (3, None, "P3", "sur demande", None, 7, None, None, None, None, None, f"{A}/p3.html",
         None, None, None, None, None),
    ]
    store.write_table(spark.createDataFrame(cat, schemas.CATALOG), folder, "catalog")
    jan, feb = dt.datetime(2026, 1, 5), dt.datetime(2026, 2, 5)
    snaps = [
        (f"{A}/p1.html", jan, 200, product_page("110")),
        (f"{A}/p1.html", jan + dt.timedelta(days=1), 200, product_page("120")),
        (f"{A}/p1.html", jan + dt.timedelta(days=1), 200, product_page("120")),  # a stored copy
        (f"{A}/p1.html", feb, 200, product_page("130")),
        (f"{A}/p1.html", feb + dt.timedelta(days=1), 500, None),
        (f"{A}/p2.html", jan, 200, product_page("300")),
        (f"{A}/p3.html", jan, 200, product_page("999")),
    ]
    store.write_table(spark.createDataFrame(snaps, schemas.PAGE_SNAPSHOTS), folder, "page_snapshots")
    got = rows_of(shops.shop_price_index(spark, folder))
    assert got == [(7, dt.date(2026, 1, 1), "a", 3, 1.2), (7, dt.date(2026, 2, 1), "a", 1, 1.3)]
