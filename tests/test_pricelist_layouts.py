"""Price-list layout steps over small hand-built table rows."""

from __future__ import annotations

import datetime as dt

from conftest import rows_of
from vitrine.operators import pricelists as L

SCHEMA = "message_id string, sent_at timestamp, table_no int, row_no int, cells array<string>"
T0 = dt.datetime(2026, 3, 1, 12, 0)


def frame(spark, rows):
    return spark.createDataFrame([("m1", T0, t, r, c) for t, r, c in rows], SCHEMA)


def test_header_row_dropped_only_when_first_and_known(spark):
    rows = frame(spark, [
        (0, 0, ["Réf.", "Prix HT"]),
        (0, 1, ["prix", "10"]),
        (1, 0, ["AB1", "12"]),
        (2, 0, [None, "Désignation"]),
    ])
    kept = rows_of(L.drop_header_row(rows).select("table_no", "row_no"))
    assert kept == [(0, 1), (1, 0)]


def test_widths_name_cells_by_position(spark):
    rows = frame(spark, [
        (0, 0, ["A", "1"]),
        (1, 0, ["B", "fam", "2"]),
        (2, 0, ["C", "fam", "desc", "3"]),
        (3, 0, ["D", "fam", "desc", "4", "EN STOCK"]),
        (4, 0, ["E"]),
    ])
    got = rows_of(L.map_columns_by_width(rows).select("table_no", "ref", "family", "description", "price", "stock"))
    assert got == [
        (0, "A", None, None, "1", None),
        (1, "B", "fam", None, "2", None),
        (2, "C", "fam", "desc", "3", None),
        (3, "D", "fam", "desc", "4", "EN STOCK"),
    ]


def test_wide_tables_narrowed_split_or_quarantined(spark):
    rows = frame(spark, [
        # 7 wide with an empty spacer column: narrows to 6 and splits
        (0, 0, ["A", "f", "1", None, "B", "g", "2"]),
        (0, 1, ["C", "f", "3", None, "", "g", None]),
        # 8 wide with no empty column: rejected
        (1, 0, ["A", "f", "d", "1", "B", "g", "e", "2"]),
    ])
    narrowed = L.drop_empty_columns(rows)
    assert rows_of(narrowed.select("table_no", "row_no", "width")) == [(0, 0, 6), (0, 1, 6), (1, 0, 8)]
    split = rows_of(L.split_wide_table(narrowed).select("side", "row_no", "ref", "family", "price"))
    assert split == [(0, 0, "A", "f", "1"), (0, 1, "C", "f", "3"), (1, 0, "B", "g", "2"), (1, 1, "", "g", None)]
    rejects = rows_of(L.quarantine_tables(narrowed).select("table_no", "width", "width_after", "reason"))
    assert rejects == [(1, 8, 8, "layout")]


def test_offers_drop_rows_without_sku_and_format_cost(spark):
    rows = frame(spark, [
        (0, 0, ["A1", "Onduleur", "d", "1 244,500 DT", " en stock "]),
        (0, 1, ["", "Onduleur", "d", "5", None]),
        (0, 2, [None, "Onduleur", "d", "5", None]),
        (0, 3, ["B2", "Onduleur", "d", "sur demande", None]),
    ])
    offers = L.offers_from_rows(rows)["offers"]
    assert rows_of(offers.select("ref", "cost", "supplier_stock")) == [
        ("A1", "1244,000", "EN STOCK"), ("B2", None, None)]
