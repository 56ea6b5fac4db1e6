"""Reading stored e-mail: headers, the first HTML part and its tables.

Every message below is made up for the test.
"""

from __future__ import annotations

import base64
import datetime as dt

from vitrine.operators import pricelists as L
from vitrine.operators.mail import read_headers, read_html_body, read_tables


def clean(spark, cells: list) -> list:
    return L.clean_cells(spark.createDataFrame([(cells,)], "cells array<string>")).first()["cells"]


def message(headers: str, body: str) -> bytes:
    return (headers.strip("\n") + "\n\n" + body).encode("utf-8")


def test_headers_decoded_unfolded_and_in_utc():
    raw = message(
        "Message-ID:  <abc@example.org> \n"
        "Date: Sun, 18 Jan 2026 20:47:08 +0100\n"
        'From: "Équipe Ventes" <ventes@supplier-one.example.com>\n'
        "Subject: =?utf-8?b?VGFyaWYgbWlzIMOgIGpvdXI=?=\n =?utf-8?q?_semaine_2?=\n",
        "hello")
    h = read_headers(raw)
    assert h["message_id"] == "<abc@example.org>"
    assert h["sender"] == '"Équipe Ventes" <ventes@supplier-one.example.com>'
    assert h["subject"] == "Tarif mis à jour semaine 2"
    assert h["sent_at"] == dt.datetime(2026, 1, 18, 19, 47, 8, tzinfo=dt.timezone.utc)


def test_missing_or_bad_date_and_subject():
    h = read_headers(message("Message-ID: <x@y>\nDate: not a date\nFrom: a@b", ""))
    assert h["sent_at"] is None and h["subject"] is None


def test_first_html_part_with_its_charset():
    latin = "<p>Caf=E9 cr=E8me</p>"
    utf8 = base64.b64encode("<p>deuxième</p>".encode("utf-8")).decode("ascii")
    raw = message(
        'Message-ID: <m@x>\nMIME-Version: 1.0\nContent-Type: multipart/mixed; boundary="B"',
        "--B\nContent-Type: text/plain\n\nplain text\n"
        "--B\nContent-Type: text/html; charset=\"iso-8859-1\"\nContent-Transfer-Encoding: quoted-printable\n\n"
        f"{latin}\n"
        "--B\nContent-Type: text/html; charset=\"utf-8\"\nContent-Transfer-Encoding: base64\n\n"
        f"{utf8}\n--B--\n")
    assert read_html_body(raw).strip() == "<p>Café crème</p>"
    only_text = message("Message-ID: <t@x>\nContent-Type: text/plain", "no html")
    assert read_html_body(only_text) is None
    unknown = message("Message-ID: <u@x>\nContent-Type: text/html; charset=no-such-charset", "<b>ok</b>")
    assert read_html_body(unknown) == "<b>ok</b>"


def test_tables_headers_spans_padding_hidden_and_missing_tokens(spark):
    html = (
        "<table><thead><tr><th>Réf</th><th>Prix</th><th>Stock</th></tr></thead>"
        "<tr><td rowspan=2>A1</td><td colspan=2>10 DT</td></tr>"
        "<tr><td>N/A</td></tr>"
        "<tr style='display:none'><td>hidden</td><td>1</td><td>2</td></tr>"
        "<tr><td>B&amp;2</td><td> 1 244,500 </td><td><span style='display: none'>x</span>En  stock</td></tr>"
        "</table>")
    rows = read_tables(html)
    assert [r["row_no"] for r in rows] == [0, 1, 2]
    assert clean(spark, rows[0]["cells"]) == ["A1", "10DT", "10DT"]
    assert clean(spark, rows[1]["cells"]) == ["A1", None, None]
    assert clean(spark, rows[2]["cells"]) == ["B&2", "1244,500", "Enstock"]


def test_leading_th_rows_nested_tables_and_numbering():
    html = (
        "<table><tr><th>Code</th><th>Prix</th></tr>"
        "<tr><td>X<table><tr><td>inner</td><td>9</td></tr></table></td><td>5</td></tr></table>"
        "<table style='display:none'><tr><td>a</td><td>b</td></tr></table>"
        "<table><tr><th>only header</th></tr></table>")
    rows = read_tables(html)
    # table 0 holds one data row; its nested table (table 1) holds its own row
    assert [(r["table_no"], r["row_no"], r["cells"]) for r in rows] == [
        (0, 0, ["X", "5"]),
        (1, 0, ["inner", "9"]),
    ]


def test_spans_are_repeated_in_full_and_hidden_parents_hide_their_tables():
    html = ("<div style='display:none'><table><tr><td>unseen</td></tr></table></div>"
            "<table><tr><td colspan=1500>wide</td></tr></table>")
    rows = read_tables(html)
    assert [(r["table_no"], set(r["cells"]), len(r["cells"])) for r in rows] == [(1, {"wide"}, 1500)]


def test_cells_in_normal_form_without_separators(spark):
    html = "<table><tr><td>En stock</td><td>ＡＢ１</td><td>1\u00a0244,500\u202fDT</td><td>NaN</td></tr></table>"
    once = clean(spark, read_tables(html)[0]["cells"])
    assert once == ["Enstock", "AB1", "1244,500DT", None]
    assert clean(spark, once) == once
    assert clean(spark, [" a\tb \n", ""]) == ["a\tb", ""]
