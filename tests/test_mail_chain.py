"""Supplier mail to staged offers over a small hand-built mailbox.

Every message below is made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import rows_of
from vitrine import schemas
from vitrine.plans import mail
from vitrine.sources import tables as store

T1 = dt.datetime(2026, 3, 1, 8, 0)
T2 = dt.datetime(2026, 3, 2, 8, 0)


def raw(mid, sender, subject, html, date="Sun, 01 Mar 2026 09:00:00 +0100"):
    head = (f"Message-ID: {mid}\nDate: {date}\nFrom: {sender}\nSubject: {subject}\nMIME-Version: 1.0\n"
            'Content-Type: multipart/alternative; boundary="B"\n\n')
    body = ("--B\nContent-Type: text/plain; charset=utf-8\n\nplain\n"
            f"--B\nContent-Type: text/html; charset=utf-8\nContent-Transfer-Encoding: 8bit\n\n{html}\n--B--\n")
    return (head + body).encode("utf-8")


FIVE = ("<table><tr><td>Réf</td><td>Famille</td><td>Désignation</td><td>Prix HT</td><td>Stock</td></tr>"
        "<tr><td>AB-1</td><td>PC Portable</td><td>PC Portable X</td><td>1 244,500 DT</td><td> en stock </td></tr>"
        "<tr><td></td><td>Onduleur</td><td>Sans réf</td><td>10</td><td>N/A</td></tr></table>")
WIDE = ("<table><tr><td>C-1</td><td>Onduleur</td><td>339,000</td><td></td>"
        "<td>D-2</td><td>Projecteur</td><td>500</td></tr>"
        "<tr><td>C-3</td><td>Onduleur</td><td>12</td><td></td><td>D-4</td><td>Projecteur</td><td>N/A</td></tr></table>")
BAD = ("<table><tr><td>a</td><td>b</td><td>c</td><td>d</td><td>e</td><td>f</td><td>g</td><td>h</td></tr>"
       "</table>")


def build(spark, folder, with_tables=True):
    msgs = [
        ("<m1@x>", T1, "tarifs@supplier-one.example.com", "TARIF 1",
         raw("<m1@x>", "tarifs@supplier-one.example.com", "TARIF 1", FIVE if with_tables else "<p>none</p>")),
        ("<m2@x>", T2, "News <news@promo.example.net>", "Arrivage NORVIK",
         raw("<m2@x>", "News <news@promo.example.net>", "Arrivage NORVIK", WIDE + BAD)),
        ("<m3@x>", T2, "other@example.org", "hello", raw("<m3@x>", "other@example.org", "hello", FIVE)),
    ]
    msgs.append(msgs[0])  # the same message fetched twice
    store.write_table(spark.createDataFrame(msgs, schemas.MESSAGES), folder, "messages")


def test_offers_from_mail(spark, tmp_path):
    folder = str(tmp_path / "tables")
    build(spark, folder)
    offers = rows_of(mail.supplier_offers(spark, folder).select(
        "message_id", "table_no", "side", "row_no", "ref", "family", "description", "cost", "supplier_stock"))
    assert offers == [
        # row numbers count data rows before the header row is dropped
        ("<m1@x>", 0, 0, 1, "AB-1", "PCPortable", "PCPortableX", "1244,000", "ENSTOCK"),
        ("<m2@x>", 0, 0, 0, "C-1", "Onduleur", None, "339,000", None),
        ("<m2@x>", 0, 0, 1, "C-3", "Onduleur", None, "12,000", None),
        ("<m2@x>", 0, 1, 0, "D-2", "Projecteur", None, "500,000", None),
        ("<m2@x>", 0, 1, 1, "D-4", "Projecteur", None, None, None),
    ]
    rejects = rows_of(mail.quarantine_tables(spark, folder))
    assert rejects == [("<m2@x>", 1, 8, 8, "layout")]
    store.write_table(spark.createDataFrame([(1,)], "id bigint"), folder, "catalog")
    checks = dict(rows_of(mail.require_input(spark, folder)))
    assert checks == {"messages": True, "tables": True, "name_column": False}


def test_job_fails_without_readable_tables(spark, tmp_path):
    folder = str(tmp_path / "tables")
    build(spark, folder, with_tables=False)
    store.write_table(spark.createDataFrame([], schemas.MESSAGES), str(tmp_path / "empty"), "messages")
    with pytest.raises(mail.NoInputError):
        mail.run_supplier_offers(spark, store.scan_table(spark, str(tmp_path / "empty"), "messages"),
                                 str(tmp_path / "out1"))
    # m2's only readable tables stay, so the run still succeeds with them
    result = mail.run_supplier_offers(spark, store.scan_table(spark, folder, "messages"), str(tmp_path / "out2"))
    assert result["offers"].count() == 4


def test_sync_stops_when_the_catalog_has_no_name_column(spark, tmp_path):
    from vitrine.plans import supplier

    folder = str(tmp_path / "tables")
    store.write_table(spark.createDataFrame([(1, "[A1]")], "id bigint, ref_a string"), folder, "catalog")
    store.write_table(spark.createDataFrame([], schemas.PRICE_LINES), folder, "price_lines")
    with pytest.raises(store.EmptyInputError):
        supplier.supplier_sync(spark, folder)


def test_new_products_keep_the_words_of_their_family(spark, tmp_path):
    folder = str(tmp_path / "tables")
    build(spark, folder)
    names = [(1, "PC Portable Norvik A123", 4, "C1"), (2, "pc portable", 4, None), (3, "Onduleur 1", 9, None), (4, "PCPortable", 7, None)]
    catalog = spark.createDataFrame(names, "id long, name string, subcategory_id long, ref_a string")
    store.write_table(catalog, folder, "catalog")
    assert rows_of(mail.new_mail_products(spark, folder)) == [
        ("AB1", "PC Portable", "1244,000", "EN STOCK", 4), ("C3", "Onduleur", "12,000", None, 9),
        ("D2", "Projecteur", "500,000", None, -1), ("D4", "Projecteur", None, None, -1)]


def test_synced_mail_reaches_the_exported_catalog(spark, tmp_path):
    folder = str(tmp_path / "tables")
    build(spark, folder)
    store.write_table(spark.createDataFrame([(1, "Onduleur X", 9, "c.1", "kept")], "id long, name string, subcategory_id long, ref_a string, note string"), folder, "catalog")
    found = {r.id: (r.name, r.cost, r.supplier_stock, r.subcategory_id, r.ref_a, r.note) for r in mail.supplier_mail_sync(spark, folder).collect()}
    assert found == {1: ("Onduleur X", "339,000", None, 9, "C1", "kept"), 2: ("PCPortable", "1244,000", "ENSTOCK", -1, "AB1", None),
                     3: ("Onduleur", "12,000", None, 9, "C3", None), 4: ("Projecteur", "500,000", None, -1, "D2", None)}
    assert [r.ref for r in mail.preview_offers(spark, folder, 2).collect()] == ["AB-1", "C-1"]
